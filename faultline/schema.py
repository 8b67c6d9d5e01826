"""Column names and schemas shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

# The six normalised channels of a reading: three phase voltages, then three phase currents.
CHANNELS = ["u1_norm", "u2_norm", "u3_norm", "i1_norm", "i2_norm", "i3_norm"]

# The per-day statistics computed for every channel, in column order.
FEATURE_STATS = ["avg", "max", "min", "skewness", "kurtosis"]

# Names given, by position, to the first four columns of the fault register.
REGISTER_COLUMNS = ["eic", "fault_start", "fault_end", "fault_type"]

KEY = "eic"
TIME = "t_utc"
DEVICE = "elektromer"

LABEL_COLUMNS = ["fault_types", "target_binary", "target_multiclass"]


def readings_schema(time_type: T.DataType = T.TimestampType()) -> T.StructType:
    """Schema of a readings table; the raw delivery stores ``t_utc`` as bigint nanoseconds."""
    return T.StructType(
        [
            T.StructField(KEY, T.StringType()),
            T.StructField(DEVICE, T.LongType()),
            T.StructField(TIME, time_type),
        ]
        + [T.StructField(c, T.DoubleType()) for c in CHANNELS]
    )


RAW_READINGS_SCHEMA = readings_schema(T.LongType())
READINGS_SCHEMA = readings_schema(T.TimestampType())


def daily_feature_names(channels: list[str] | None = None) -> list[str]:
    """The 31 day features in their canonical order: ``n_samples``, then per channel
    ``_avg``, ``_max``, ``_min``, ``_skewness`` and ``_kurtosis``."""
    channels = CHANNELS if channels is None else channels
    return ["n_samples"] + [f"{c}_{s}" for c in channels for s in FEATURE_STATS]
