"""Outlier clipping at Tukey fences and median imputation of the channels.

Fences and medians are fitted once over all rows (global across meters and
classes) and applied as literals, so the clipping and filling stay plain
column expressions inside whole-stage code generation. Fitting is kept
separate from applying, so a caller can fit on training rows only.

NaN policy: by default (``nan="missing"``) NaN is turned into NULL before
clipping and is imputed like NULL. With ``nan="keep"`` NaN is left in
place; Spark orders NaN above every number, so clipping then moves it to
the upper fence, which is what a plain chain of comparisons does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions import clip, nan_to_null
from faultline.operators.quantiles import approx_quantiles, exact_quantiles
from faultline.schema import CHANNELS

FENCE_SCHEMA = T.StructType(
    [
        T.StructField("attribute", T.StringType()),
        T.StructField("q1", T.DoubleType()),
        T.StructField("q3", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class Fence:
    attribute: str
    q1: float
    q3: float
    lower: float
    upper: float


def quartiles(
    df: DataFrame, cols: list[str] = CHANNELS, rel_error: float = 0.01, exact: bool = False
) -> dict[str, tuple[float, float]]:
    """First and third quartile of every column, approximate (rank error ``rel_error``) or exact."""
    if exact:
        q = exact_quantiles(df, cols, [0.25, 0.75])
    else:
        q = approx_quantiles(df, cols, [0.25, 0.75], rel_error)
    return {c: (q[c][0], q[c][1]) for c in cols}


def iqr_fences(
    df: DataFrame, cols: list[str] = CHANNELS, k: float = 1.5, rel_error: float = 0.01, exact: bool = False
) -> list[Fence]:
    """Tukey fences ``q1 - k*IQR`` and ``q3 + k*IQR`` of every column."""
    out = []
    for c, (q1, q3) in quartiles(df, cols, rel_error, exact).items():
        iqr = q3 - q1
        out.append(Fence(c, q1, q3, q1 - k * iqr, q3 + k * iqr))
    return out


def fences_table(spark: SparkSession, fences: list[Fence]) -> DataFrame:
    """The fences as a small table ``attribute, q1, q3, lower, upper``."""
    return spark.createDataFrame([(f.attribute, f.q1, f.q3, f.lower, f.upper) for f in fences], FENCE_SCHEMA)


def quartiles_table(spark: SparkSession, fences: list[Fence]) -> DataFrame:
    return fences_table(spark, fences).select("attribute", "q1", "q3")


def clip_outliers(df: DataFrame, fences: list[Fence], nan: str = "missing") -> DataFrame:
    """Cap every fenced column into ``[lower, upper]``; no row is removed.

    Missing values are never set to a fence, except NaN under ``nan="keep"``.
    """
    if nan not in ("missing", "keep"):
        raise ValueError(f"unknown NaN policy {nan!r}")
    cols = {}
    for f in fences:
        v = nan_to_null(f.attribute) if nan == "missing" else F.col(f.attribute)
        cols[f.attribute] = clip(v, f.lower, f.upper)
    return df.withColumns(cols)


def channel_medians(
    df: DataFrame, cols: list[str] = CHANNELS, rel_error: float = 0.001, exact: bool = False
) -> dict[str, float]:
    """Median of every column over its non-missing values, approximate or exact (discrete)."""
    if exact:
        q = exact_quantiles(df, cols, [0.5])
    else:
        q = approx_quantiles(df, cols, [0.5], rel_error)
    return {c: q[c][0] for c in cols}


def impute_median(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Replace NULL and NaN in each column by its median; other values are unchanged."""
    return df.withColumns({c: F.coalesce(nan_to_null(c), F.lit(float(m))) for c, m in medians.items()})


@dataclass
class Cleaned:
    """Cleaned rows with the fitted fences and medians that produced them."""

    rows: DataFrame
    fences: list[Fence]
    medians: dict[str, float]


def clean_channels(
    df: DataFrame,
    cols: list[str] = CHANNELS,
    k: float = 1.5,
    exact: bool = False,
    nan: str = "missing",
    fence_error: float = 0.01,
    median_error: float = 0.001,
    fit_on: DataFrame | None = None,
) -> Cleaned:
    """Clip each channel at its global fences, then fill missing values with the clipped median.

    Fences and medians are fitted on ``fit_on`` (default: ``df`` itself),
    reading only the channel columns. Labelling does not change channel
    values, so callers pass the unlabelled readings here and the fitting
    passes skip the label join entirely.

    Clipping is monotone, so the median of the clipped values is the clipped
    median of the raw values (the same order statistic). Quartiles and median
    therefore come from one pass, at the finer of the two rank errors. Only
    ``nan="keep"``, where NaN joins the clipped values at the upper fence,
    needs a second pass over the clipped channels.
    """
    channels = (df if fit_on is None else fit_on).select(*cols)
    if nan == "missing":
        probs = [0.25, 0.5, 0.75]
        if exact:
            q = exact_quantiles(channels, cols, probs)
        else:
            q = approx_quantiles(channels, cols, probs, min(fence_error, median_error))
        fences, medians = [], {}
        for c in cols:
            q1, med, q3 = q[c]
            iqr = q3 - q1
            f = Fence(c, q1, q3, q1 - k * iqr, q3 + k * iqr)
            fences.append(f)
            medians[c] = min(max(med, f.lower), f.upper)
    else:
        fences = iqr_fences(channels, cols, k, fence_error, exact)
        medians = channel_medians(clip_outliers(channels, fences, nan), cols, median_error, exact)
    clipped = clip_outliers(df, fences, nan)
    return Cleaned(impute_median(clipped, medians), fences, medians)
