"""DataFrame operators of the fault study: labelling, statistics, cleaning,
daily profiles, sampling, evaluation, features and models."""
