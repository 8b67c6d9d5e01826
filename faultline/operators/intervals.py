"""Point-in-interval labelling of readings against the fault register.

A reading ``(eic, t)`` is affected by a fault when the fault is registered
for the same ``eic`` and ``start <= t < end``. Spark has no interval join,
so the intervals are cut into time buckets (UTC days by default): each
interval is listed under every bucket it overlaps, and the intervals of
one ``(eic, bucket)`` are packed into one array. Readings then meet their
candidates through an equi-join on ``(eic, bucket)`` and keep the entries
whose bounds contain their time.

* An interval that overlaps very many buckets, such as a fault "until 9999",
  is listed under longer spans instead: 512 buckets each, or 512 * 512. A
  reading looks into the spans of every length in use, which is one join for
  registers without such intervals. So an interval never costs more than a
  few hundred rows, whatever its length, in streams too.
* The packed side has one row per key, so the join never multiplies the
  readings and needs no row id or second aggregation.
* When the packed register is below a size limit it is broadcast and the
  readings are not shuffled at all; above it, both sides are shuffled on
  ``(eic, bucket)`` and a salt, which spreads even a meter holding a large
  share of the rows over its days, and the rows of one day over several tasks.
* Open bounds stay open (NULL). Buckets are clamped to a finite range
  ``[lo, hi]`` that covers every finite bound of the register, so an open
  interval is listed only within that range and a reading outside it is
  looked up at the nearest end of the range, where every open interval
  that could contain it is listed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import MICROS_PER_DAY, encode_label_set, floor_div, instant_from_wall_clock
from faultline.schema import KEY, TIME
from faultline.storage import materialize


def time_bounds(readings: DataFrame, time_col: str = TIME) -> DataFrame:
    """Earliest and latest non-NULL reading time: one row ``min_time, max_time``."""
    return readings.agg(F.min(time_col).alias("min_time"), F.max(time_col).alias("max_time"))


def register_micros(register: DataFrame) -> DataFrame:
    """Register bounds as microseconds since the epoch, NULL meaning open.

    ``start_us`` is the instant of ``fault_start`` read as UTC wall clock;
    ``end_us`` is midnight (UTC) after the calendar date of ``fault_end``,
    exclusive, so the whole end day is covered.
    """
    start_us = F.unix_micros(instant_from_wall_clock(F.col("fault_start")))
    end_us = (F.unix_date(F.to_date(F.col("fault_end"))).cast("long") + 1) * F.lit(MICROS_PER_DAY)
    return register.select(KEY, start_us.alias("start_us"), end_us.alias("end_us"), "fault_type")


def close_intervals(register: DataFrame, min_time: Column, max_time: Column) -> DataFrame:
    """Close every loaded register row into a half-open interval ``[start_time, end_time)``.

    An open start becomes ``min_time``; an open end becomes ``max_time`` plus
    one second, so the last reading is covered. Repeated and inverted rows
    are kept.
    """
    micros = register_micros(register)
    start = F.coalesce(F.timestamp_micros(F.col("start_us")), min_time)
    end = F.coalesce(F.timestamp_micros(F.col("end_us")), max_time + F.make_dt_interval(secs=F.lit(1)))
    return micros.select(KEY, start.alias("start_time"), end.alias("end_time"), "fault_type")


def fault_intervals(register: DataFrame, readings: DataFrame, time_col: str = TIME) -> DataFrame:
    """Close the loaded register with the time range of ``readings``.

    The range is a scalar subquery over the readings' time column, so it is
    computed once, inside the same plan.
    """
    bounds = time_bounds(readings, time_col)
    return close_intervals(
        register,
        bounds.select("min_time").scalar(),
        bounds.select("max_time").scalar(),
    )


@dataclass(frozen=True)
class BucketRange:
    """Inclusive range of bucket numbers that the packed register covers."""

    lo: int
    hi: int
    #: Number of span lengths in use; spans of level n are SPAN ** n buckets long.
    levels: int = 1


#: An interval that overlaps more buckets or spans than this is listed under spans that many times longer.
SPAN = 512


def span_levels(buckets: int) -> int:
    """How many span lengths an interval over so many buckets needs at most."""
    levels = 1
    while buckets > SPAN:
        buckets, levels = -(-buckets // SPAN) + 1, levels + 1
    return levels


def bucket_range(
    intervals: DataFrame,
    bucket_micros: int = MICROS_PER_DAY,
    time_range: tuple[int, int] | None = None,
) -> BucketRange:
    """Choose ``[lo, hi]`` from the finite bounds of ``intervals``.

    ``time_range`` (micros of the earliest and latest reading) narrows the
    range when the caller knows it; every reading must then lie inside it.
    The result is one small aggregate over the register.
    """
    first_start = floor_div(F.col("start_us"), bucket_micros)
    last_end = floor_div(F.col("end_us") - 1, bucket_micros)
    row = intervals.agg(
        F.least(F.min(first_start), F.min(last_end)).alias("lo"),
        F.greatest(F.max(first_start), F.max(last_end)).alias("hi"),
        F.max(last_end - first_start + 1).alias("longest"),
        F.count_if(F.col("start_us").isNull() | F.col("end_us").isNull()).alias("open"),
    ).first()
    reg_lo, reg_hi = row["lo"], row["hi"]

    def covered(lo: int, hi: int) -> BucketRange:
        most = hi - lo + 1
        return BucketRange(int(lo), int(hi), span_levels(most if row["open"] else min(most, row["longest"] or 1)))

    if time_range is not None and time_range[0] is not None and time_range[1] is not None:
        r_lo, r_hi = time_range[0] // bucket_micros, time_range[1] // bucket_micros
        lo = r_lo if reg_lo is None else max(reg_lo, r_lo)
        hi = r_hi if reg_hi is None else min(reg_hi, r_hi)
        if lo <= hi:
            return covered(lo, hi)
    if reg_lo is None:
        return BucketRange(0, 0)
    return covered(reg_lo, reg_hi)


def pack_intervals(
    intervals: DataFrame,
    fields: list[str],
    rng: BucketRange,
    key: str = KEY,
    bucket_micros: int = MICROS_PER_DAY,
    distinct: bool = False,
) -> DataFrame:
    """List each interval under every bucket or longer span it overlaps within ``rng`` and pack per key.

    ``intervals`` has ``key``, ``start_us`` and ``end_us`` (NULL = open) and
    the payload ``fields``. Empty and inverted intervals match nothing and
    are left out. With ``distinct`` the packed arrays are sets, so repeated
    register rows collapse.
    """
    lo, hi = F.lit(rng.lo), F.lit(rng.hi)
    first = F.greatest(F.coalesce(floor_div(F.col("start_us"), bucket_micros).cast("int"), lo), lo)
    last = F.least(F.coalesce(floor_div(F.col("end_us") - 1, bucket_micros).cast("int"), hi), hi)
    nonempty = F.col("start_us").isNull() | F.col("end_us").isNull() | (F.col("start_us") < F.col("end_us"))
    span = F.lit(1)
    for level in range(1, rng.levels):
        span = F.when(floor_div(last, SPAN ** (level - 1)) - floor_div(first, SPAN ** (level - 1)) >= SPAN, SPAN**level).otherwise(span)
    listed = intervals.where(F.col(key).isNotNull() & nonempty & (first <= last)).select(
        key,
        span.alias("_span"),
        F.explode(F.sequence(*(F.floor(x / span).cast("int") for x in (first, last)))).alias("_bucket"),
        F.struct("start_us", "end_us", *fields).alias("_iv"),
    )
    collect = F.collect_set if distinct else F.collect_list
    return listed.groupBy(key, "_span", "_bucket").agg(collect("_iv").alias("_ivs"))


def packed_size_bytes(packed: DataFrame, key: str = KEY, n_fields: int = 1) -> int:
    """Upper estimate of the in-memory size of a packed register, from one small aggregate."""
    row = packed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.size("_ivs")), F.lit(0)).alias("entries"),
        F.coalesce(F.sum(F.length(key)), F.lit(0)).alias("key_chars"),
    ).first()
    return int(row["rows"]) * 64 + int(row["key_chars"]) * 2 + int(row["entries"]) * (32 + 16 * n_fields)


#: Parts into which the rows of one key and bucket are dealt when they are shuffled.
SALT = 8

_SIZE_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def _broadcast_limit(df: DataFrame, limit: int | None) -> int:
    """The byte limit for broadcasting the packed register: ``limit`` or the session's threshold."""
    if limit is not None:
        return limit
    text = str(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    number = text.rstrip("bkmg")
    unit = text[len(number):] or "b"
    try:
        return int(float(number) * _SIZE_UNITS.get(unit, 1))
    except ValueError:
        return 10 << 20


def attach_intervals(
    points: DataFrame,
    packed: DataFrame,
    rng: BucketRange,
    key: str = KEY,
    time_col: str = TIME,
    bucket_micros: int = MICROS_PER_DAY,
    strategy: str = "auto",
    broadcast_limit_bytes: int | None = None,
    n_fields: int = 1,
    salt: int = SALT,
) -> DataFrame:
    """Add ``_active``: the packed intervals whose bounds contain each point's time.

    ``strategy`` is ``"broadcast"``, ``"shuffle"`` or ``"auto"``; ``auto``
    broadcasts only when the estimated size of ``packed`` is within
    ``broadcast_limit_bytes`` (default: the session's broadcast threshold).
    One output row per input row.

    With the shuffle strategy, every ``(key, bucket)`` of the points is split
    into ``salt`` sub-keys and the packed intervals are listed once per
    sub-key, so a bucket holding a large share of the rows is spread over
    ``salt`` tasks even without adaptive skew handling. The packed side grows
    ``salt`` times; it is the small side.
    """
    if strategy not in ("auto", "broadcast", "shuffle"):
        raise ValueError(f"unknown strategy {strategy!r}")
    if strategy == "auto":
        limit = _broadcast_limit(points, broadcast_limit_bytes)
        strategy = "broadcast" if limit >= 0 and packed_size_bytes(packed, key, n_fields) <= limit else "shuffle"
    t_us = F.unix_micros(F.col(time_col))
    # greatest/least skip NULLs, so a reading without a time must be kept out of the buckets explicitly.
    bucket = F.when(
        t_us.isNotNull(),
        F.least(F.greatest(floor_div(t_us, bucket_micros).cast("int"), F.lit(rng.lo)), F.lit(rng.hi)),
    )
    joined = points.withColumn("_t_us", t_us)
    salted = strategy == "shuffle" and salt > 1
    if salted:
        # By position even exact copies are spread; a stream has no positions, there the content decides.
        spread = F.xxhash64(*points.columns) if points.isStreaming else F.monotonically_increasing_id()
        joined = joined.withColumn("_salt", F.pmod(spread, F.lit(salt)))
    lists = []
    for level in range(rng.levels):
        ivs = f"_ivs{level}"
        right = packed.where(F.col("_span") == SPAN**level).select(key, "_bucket", F.col("_ivs").alias(ivs))
        on = [key, "_bucket"]
        if strategy == "broadcast":
            right = F.broadcast(right)
        elif salted:
            right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt - 1).cast("long"))))
            on.append("_salt")
        joined = joined.withColumn("_bucket", floor_div(bucket, SPAN**level).cast("int")).join(right, on=on, how="left")
        lists.append(F.coalesce(ivs, F.array()))
    active = F.filter(
        F.concat(*lists) if len(lists) > 1 else lists[0],
        lambda iv: (iv["start_us"].isNull() | (iv["start_us"] <= F.col("_t_us")))
        & (iv["end_us"].isNull() | (F.col("_t_us") < iv["end_us"])),
    )
    cols = [F.col(c) for c in points.columns]
    return joined.select(*cols, active.alias("_active"))


def label_readings(
    readings: DataFrame,
    register: DataFrame,
    key: str = KEY,
    time_col: str = TIME,
    time_range: tuple[int, int] | None = None,
    bucket_micros: int = MICROS_PER_DAY,
    strategy: str = "auto",
    broadcast_limit_bytes: int | None = None,
    salt: int = SALT,
) -> DataFrame:
    """Attach to every reading the set of faults active at its time.

    ``register`` is a loaded fault register (see
    :func:`faultline.sources.load_fault_register`). Adds ``fault_types``
    (distinct types, ascending, empty when none), ``target_binary`` (1 when
    any fault is active) and ``target_multiclass`` (``'0'`` or the types
    joined by ``'+'`` in numeric order, e.g. ``'2+10'``). Exactly one output
    row per reading, repeated readings included; a reading with a NULL key
    or time matches nothing.

    Open bounds are treated as unbounded, which is the same as closing them
    with the readings' earliest time and latest time plus one second, so no
    scan of the readings is needed for them. ``time_range`` optionally gives
    the micros of the earliest and latest reading to keep long open
    intervals from being listed under buckets no reading falls into.
    """
    ivs = register_micros(register)
    rng = bucket_range(ivs, bucket_micros, time_range)
    packed = pack_intervals(ivs, ["fault_type"], rng, key, bucket_micros, distinct=True)
    attached = attach_intervals(
        readings, packed, rng, key, time_col, bucket_micros, strategy, broadcast_limit_bytes, n_fields=1, salt=salt
    )
    return with_fault_targets(attached.withColumn("fault_types", F.array_sort(F.array_distinct(F.transform("_active", lambda iv: iv["fault_type"]))))).drop("_active")


def with_fault_targets(df: DataFrame, types_col: str = "fault_types") -> DataFrame:
    """Derive ``target_binary`` and ``target_multiclass`` from a sorted set of fault types."""
    return df.withColumn("target_binary", (F.size(types_col) > 0).cast("int")).withColumn(
        "target_multiclass", encode_label_set(F.col(types_col))
    )


def fault_matches(
    readings: DataFrame,
    intervals: DataFrame,
    key: str = KEY,
    time_col: str = TIME,
    bucket_micros: int = MICROS_PER_DAY,
    strategy: str = "auto",
    broadcast_limit_bytes: int | None = None,
    time_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Left interval join: one row per reading and matching interval, or one unmatched row.

    ``intervals`` has ``key``, ``start_time``, ``end_time`` and
    ``fault_type`` (see :func:`fault_intervals`). A reading with ``k``
    matches appears ``k`` times, so repeated intervals give repeated rows;
    a reading without a match appears once with NULL interval columns.
    ``time_range`` works as in :func:`label_readings`.
    """
    ivs = intervals.select(
        key,
        F.unix_micros("start_time").alias("start_us"),
        F.unix_micros("end_time").alias("end_us"),
        "fault_type",
        "start_time",
        "end_time",
    )
    rng = bucket_range(ivs, bucket_micros, time_range)
    fields = ["fault_type", "start_time", "end_time"]
    packed = pack_intervals(ivs, fields, rng, key, bucket_micros, distinct=False)
    attached = attach_intervals(
        readings, packed, rng, key, time_col, bucket_micros, strategy, broadcast_limit_bytes, n_fields=3
    )
    out = attached.select(*readings.columns, F.explode_outer("_active").alias("_m"))
    return out.select(
        *readings.columns,
        F.col("_m.fault_type").alias("fault_type"),
        F.col("_m.start_time").alias("start_time"),
        F.col("_m.end_time").alias("end_time"),
    )


def with_row_id(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Add a unique id per row, so repeated readings stay apart through a join and a group-by.

    The id depends on the partitioning, so callers cut the lineage right
    after adding it (see :func:`label_by_matches`).
    """
    return df.withColumn(id_col, F.monotonically_increasing_id())


def collapse_matches(matches: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Per reading id: the sorted distinct matched fault types and the any-fault flag."""
    grouped = matches.groupBy(id_col).agg(
        F.array_sort(F.array_compact(F.collect_set("fault_type"))).alias("fault_types")
    )
    return with_fault_targets(grouped)


def attach_labels(readings: DataFrame, labels: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Join collapsed labels back to the readings on their id (one row per reading)."""
    return readings.join(labels, on=id_col, how="inner").drop(id_col)


def label_by_matches(readings: DataFrame, register: DataFrame, key: str = KEY, time_col: str = TIME) -> DataFrame:
    """Label readings the explicit way: left interval join, collapse per reading, join back.

    Gives the same rows as :func:`label_readings` but shuffles the readings
    twice (group-by and join on the row id); it is kept as an independent
    statement of the labelling rule to check the packed join against.
    """
    ided = materialize(with_row_id(readings), "readings-with-id")
    bounds = ided.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    closed = close_intervals(register, F.lit(bounds["lo"]), F.lit(bounds["hi"]))
    matches = fault_matches(ided.select(key, time_col, "row_id"), closed, key, time_col, strategy="shuffle")
    return attach_labels(ided, collapse_matches(matches))
