"""The corpus pipeline from documents to packed sequences, over the tests' awkward rows."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_awkward_rows_through_every_stage(spark, docs, scratch):
    columns = "doc_id", "text", "lang", "source", "n_chars"
    table = docs.selectExpr("doc_id", "text", "lang", "'own' as source", "cast(length(text) as bigint) as n_chars")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    counts = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = f"{scratch}/{i}"
        stage(spark, table, scratch).write.parquet(path)
        table = spark.read.parquet(path)
        assert i == len(corpus_pipeline.STAGES) - 1 or tuple(table.columns) == columns
        counts.append(table.count())
    assert counts[0] == counts[1] == docs.count() > counts[2] == counts[3] > 0
    pieces = table.select("sequence_id", "offset", "length", "sequence_length").toPandas().sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id").agg({"length": "sum", "sequence_length": "first"})
    assert (pieces.offset == pieces.groupby("sequence_id").length.cumsum() - pieces.length).all()
    assert np.all(ends.length <= ends.sequence_length) and ends.sequence_length.max() <= 2048


def test_empty_documents_give_no_sequences(spark, no_docs, scratch):
    empty = no_docs.selectExpr("doc_id", "text", "lang", "'own' as source", "cast(0 as bigint) as n_chars")
    empty.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
