"""Jobs over a folder of Parquet tables: ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.anchor_dedup import remove_shared_passages
from faultline.llm.chunk_bpe import encode_texts
from faultline.llm.decontamination import mark_benchmark_passages
from faultline.llm.id_files import read_id_files, write_id_files
from faultline.llm.jaccard_join import near_duplicates
from faultline.llm.line_dedup import remove_repeated_lines
from faultline.llm.neighbour_graph import nearest
from faultline.llm.packing import pack_documents
from faultline.llm.quality_model import quality_scores
from faultline.llm.quality_rules import passes, rule_ledger
from faultline.llm.suffix_dedup import remove_shared_bytes
from faultline.llm.term_ranking import rank_documents
from faultline.storage import work_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def passage_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document when 35-word passages found elsewhere are removed."""
    kept = remove_shared_passages(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def byte_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document when 200-byte strings found elsewhere are removed."""
    kept = remove_shared_bytes(documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_file(name: str) -> str:
    """A tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files and report what reading them back gives."""
    path = work_dir(spark, "ids")
    write_id_files(documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"))
    ids = read_id_files(spark, path)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packing_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = pack_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
    crc = F.crc32("ids").alias("ids_crc32")
    place = ("doc_tokens", "sequence_id", "offset", "sequence_length", "step_group")
    return packed.select("doc_id", "start", "length", crc, *place)


def byte_bpe_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to, as hashes."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return encode_texts(docs, tokenizer_file("byte_bpe_50k.json"), decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def quality_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of each document, the rules that it fails, and whether it stays under the current policy."""
    ledger = rule_ledger(documents(spark, data_dir))
    base_failed = ~passes("base")
    return ledger.withColumns({"base_failed": base_failed, "kept": ~base_failed & passes("v1")})


def quality_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; those of 0.3 or more are taken for good."""
    scores = quality_scores(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 20 = 0")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of lines that stand earlier in the corpus."""
    return remove_repeated_lines(documents(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of each document and its number of links."""
    return near_duplicates(documents(spark, data_dir))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by their terms."""
    return rank_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def contamination_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which of its items."""
    marked = mark_benchmark_passages(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
