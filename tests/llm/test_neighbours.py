"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from faultline.llm.neighbour_graph import nearest


def test_recall_and_scores(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 16))
    vectors *= rng.uniform(0.99, 1.01, (1500, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[200:260] = vectors[200]  # copies tie
    table = [(i, x.tolist()) for i, x in enumerate(vectors)]
    table += [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (None, [1.0] * 16)]
    found = nearest(spark.createDataFrame(table, "vec_id bigint, embedding array<double>"), "vec_id % 20 = 0", 10).collect()
    by_query: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append(r)
    assert sorted(by_query) == list(range(0, 1500, 20))
    hits = 0
    for query, got in by_query.items():
        scores = vectors @ vectors[query]
        assert np.allclose([r.score for r in got], scores[[r.vec_id for r in got]])
        scores[query] = -np.inf
        best = np.lexsort([np.arange(1500), -np.round(scores, 9)])[:10]
        hits += len(set(best) & {r.vec_id for r in got})
    assert hits >= 0.9 * 10 * len(by_query)


def test_recall_without_clusters(spark):
    vectors = np.random.default_rng(8).normal(size=(6000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest(table, "vec_id % 60 = 0").collect()}
    scores = vectors[::60] @ vectors.T
    scores[np.arange(100), np.arange(0, 6000, 60)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert sum((60 * i, int(x)) in found for i, own in enumerate(best) for x in own) >= 0.95 * best.size


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0])], "vec_id bigint, embedding array<double>")
    assert [tuple(r) for r in nearest(table, "vec_id = 0").collect()] == [(0, 1, 1, 0.5)]
    assert nearest(table.limit(0), "vec_id = 0").count() == 0
