"""Column expressions used across the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from faultline.functions.columns import (
    MICROS_PER_DAY,
    clip,
    encode_label_set,
    floor_div,
    instant_from_wall_clock,
    is_missing,
    nan_to_null,
    safe_ratio,
    utc_day,
    utc_day_number,
)

__all__ = [
    "MICROS_PER_DAY",
    "clip",
    "encode_label_set",
    "floor_div",
    "instant_from_wall_clock",
    "is_missing",
    "nan_to_null",
    "safe_ratio",
    "utc_day",
    "utc_day_number",
]
