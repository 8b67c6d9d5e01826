"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before has written. ``run`` keeps every
stage's table below the shared checkpoint folder, so a stopped run can be
examined and a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.jaccard_join import keep_one_of_each
from faultline.llm.jobs import tokenizer_file
from faultline.llm.line_dedup import remove_repeated_lines
from faultline.llm.packing import pack_documents
from faultline.llm.quality_model import keep_good_texts
from faultline.llm.suffix_dedup import remove_shared_bytes
from faultline.storage import work_dir


def counted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents table, with n_chars counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(columns)


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good_texts(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has; a later copy keeps its row with an empty text."""
    return counted(remove_repeated_lines(docs), docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, and none that has no word left."""
    return keep_one_of_each(docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out strings of 200 bytes that occur more than once."""
    kept = remove_shared_bytes(docs, as_text=True)
    return counted(kept.withColumn("text", F.col("kept")), docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_copies", near_copies),
    ("passages", passages),
    ("sequences", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
