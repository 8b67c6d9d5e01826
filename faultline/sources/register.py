"""Readers for the fault register and the fault-type dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.schema import REGISTER_COLUMNS


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a small table kept as Parquet, or as CSV with a header row."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def bind_by_position(df: DataFrame, names: list[str] = REGISTER_COLUMNS) -> DataFrame:
    """Name the first ``len(names)`` columns by position and drop the rest."""
    if len(df.columns) < len(names):
        raise ValueError(f"the register needs at least {len(names)} columns, found {len(df.columns)}")
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in zip(df.columns, names)])


def _wall_clock(c: Column, dtype: T.DataType) -> Column:
    """A register bound as UTC wall clock (``timestamp_ntz``)."""
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.TimestampType):
        return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))
    if isinstance(dtype, T.DateType):
        return c.cast("timestamp_ntz")
    return F.to_timestamp_ntz(c.cast("string"))


def _fault_type(c: Column, dtype: T.DataType, name: str) -> Column:
    """The fault type as a bigint truncated toward zero; text that is not a number fails the job."""
    if isinstance(dtype, T.NumericType):
        as_double = c.cast("double")
    else:
        as_double = F.trim(c.cast("string")).try_cast("double")
        as_double = F.when(
            c.isNotNull() & as_double.isNull(),
            F.raise_error(F.concat(F.lit(f"{name} is not a number: "), c.cast("string"))),
        ).otherwise(as_double)
    return as_double


def coerce_fault_columns(bound: DataFrame) -> DataFrame:
    """Type the bound register: NTZ bounds and a double fault type (not yet truncated)."""
    types = {f.name: f.dataType for f in bound.schema.fields}
    return bound.select(
        F.col("eic").cast("string").alias("eic"),
        _wall_clock(F.col("fault_start"), types["fault_start"]).alias("fault_start"),
        _wall_clock(F.col("fault_end"), types["fault_end"]).alias("fault_end"),
        _fault_type(F.col("fault_type"), types["fault_type"], "fault_type").alias("fault_type"),
    )


def _complete() -> Column:
    return F.col("eic").isNotNull() & F.col("fault_type").isNotNull() & ~F.isnan("fault_type")


def drop_incomplete_faults(typed: DataFrame) -> DataFrame:
    """Drop register rows without a meter or a fault type (NULL or NaN); open bounds stay."""
    return typed.where(_complete())


def dropped_faults(register: DataFrame) -> DataFrame:
    """The stored register rows that :func:`load_fault_register` drops, typed but otherwise unchanged."""
    return coerce_fault_columns(bind_by_position(register)).where(~_complete())


def load_fault_register(register: DataFrame) -> DataFrame:
    """Load the fault register by column position.

    The first four columns become ``eic``, ``fault_start``, ``fault_end`` and
    ``fault_type``; later columns (such as free-text notes) are dropped.
    Rows without ``eic`` or with a NULL/NaN ``fault_type`` are unusable and
    dropped; repeated rows, open bounds and inverted intervals are kept.
    ``eic`` is kept exactly as written and ``fault_type`` becomes a bigint
    truncated toward zero.
    """
    usable = drop_incomplete_faults(coerce_fault_columns(bind_by_position(register)))
    return usable.withColumn("fault_type", F.col("fault_type").cast("long"))


def read_fault_register(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read and load a fault register stored as Parquet or CSV."""
    return load_fault_register(read_table(spark, path, fmt))


def load_fault_types(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The fault-type dictionary as stored: ``fault_type`` and ``description``."""
    df = read_table(spark, path, fmt)
    return df.select(F.col("fault_type").cast("long").alias("fault_type"), F.col("description").cast("string"))
