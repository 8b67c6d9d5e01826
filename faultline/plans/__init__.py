"""Ready-made jobs over a study folder of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The modules
group them by stage: :mod:`~faultline.plans.labelling` (inputs, intervals,
labels), :mod:`~faultline.plans.cleaning` (channel statistics, fences,
clipping, imputation), :mod:`~faultline.plans.daily` (daily roll-up, class
index, splits, samples), :mod:`~faultline.plans.rules` (threshold
baselines), :mod:`~faultline.plans.models` (features and classifiers),
:mod:`~faultline.plans.report` (the whole study) and
:mod:`~faultline.plans.streams` (streaming jobs). :class:`~faultline.plans.study.Study`
builds each stage once for callers that need several.
"""
