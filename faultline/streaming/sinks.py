"""Restartable sinks for streaming jobs.

* Row streams are appended with Spark's Parquet file sink, whose commit log
  (kept beside the checkpoint) makes each micro-batch visible exactly once,
  also after a restart.
* Running aggregates are written in update mode: every micro-batch appends
  the groups it changed, tagged with its batch id. Reading the log back
  keeps, per group, the version of the latest batch, so a batch that is
  replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "_batch"


def append_rows(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a row stream to a Parquet table at ``path``."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def upsert_log(aggregate: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write a streaming aggregate in update mode as a log of changed groups per batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    writer = aggregate.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The latest version of every group in an update log (one row per group)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    log = reader.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, "_v.*")


def run(query: StreamingQuery) -> None:
    """Wait until a query with an available-now trigger has processed everything and stopped."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
