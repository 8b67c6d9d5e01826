"""The rule ledger against a direct count, and the classifier's held-out accuracy."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from faultline.llm.jobs import quality_classifier_scores
from faultline.llm.quality_model import keep_good_texts, quality_scores
from faultline.llm.quality_rules import ablations, mask, passes, rule_ledger
from .conftest import rows


def measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
    count = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if count[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_ledger(docs, texts, no_docs):
    ledger = rule_ledger(docs)
    want = sorted(((k, *measured(x)) for k, x in texts), key=repr)
    assert rows(ledger, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == want
    failed = {r.rule: r.n_failed for r in ablations(ledger, "base").collect()}
    assert failed == {"few_words": sum(x[1] < 20 for x in want), "repeated_words": sum(100 * x[5] > 30 * x[1] for x in want)}
    assert mask("base") == 3 and ledger.where(passes("base")).count() == sum(x[1] >= 20 and 100 * x[5] <= 30 * x[1] for x in want)
    assert rule_ledger(no_docs).count() == 0


def test_classifier_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = quality_classifier_scores(spark, folder).where("held_out")
    known = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert known.where("predicted = quality").count() >= 0.97 * known.count()


def test_classifier_takes_awkward_rows(spark, docs, no_docs):
    labels = spark.createDataFrame([(10, 1), (11, 0), (7, 1), (7, 0), (None, 1), (12, None)], "doc_id bigint, quality int")
    scores = quality_scores(docs, labels)
    assert scores.where("score between 0 and 1").count() == docs.count()
    assert quality_scores(docs, labels.limit(0)).where("score = 0.5").count() == docs.count()
    assert quality_scores(no_docs, labels).count() == 0
    assert keep_good_texts(docs, labels.limit(0)).count() == docs.count()


def test_a_million_different_words_repeat_nothing(spark):
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1_500_000)), lambda i: F.hex(i)), " ")
    ledger = rule_ledger(spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert rows(ledger, "n_words", "n_repeat_words") == [(1_500_000, 0)]


def test_good_texts_keep_all_columns(spark, docs):
    labels = spark.createDataFrame([(10, 1), (11, 0)], "doc_id bigint, quality int")
    named = docs.withColumn("Measures", F.lit("own"))
    kept = keep_good_texts(named, labels, least=0.0)
    assert kept.schema == named.schema and rows(kept, *named.columns) == rows(named, *named.columns)
