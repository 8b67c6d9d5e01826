"""faultline: fault detection on electricity-meter time series with PySpark.

The package labels 10-minute meter readings from a register of fault
intervals, profiles and cleans the channels, rolls readings up into one
feature row per meter and UTC day, draws reproducible samples and splits,
ranks features and trains and compares binary and multiclass classifiers.

Every operator is a function from DataFrames to DataFrames built on
Spark SQL and MLlib; nothing is collected to the driver except small,
size-bounded summaries (fences, counts per class, model metrics).
"""

from faultline.schema import CHANNELS, FEATURE_STATS, daily_feature_names

__all__ = ["CHANNELS", "FEATURE_STATS", "daily_feature_names"]
__version__ = "0.1.0"
