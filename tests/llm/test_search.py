"""Ranked search, benchmark passages and periodic runs against direct definitions."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultline.llm.decontamination import mark_benchmark_passages
from faultline.llm.periodic_runs import collapse_runs, find_runs
from faultline.llm.term_ranking import rank_documents
from .conftest import rows

CAPITALS = {ord(x): x.lower() for x in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))


@pytest.fixture(scope="module")
def items(spark, texts):
    """A made-up benchmark: passages of the documents, one short item, one repeated, one NULL, one without words, one foreign."""
    long = texts[0][1].split()
    rows = [(1, " ".join(long[5:40])), (2, " ".join(long[30:60]).upper()), (3, "ONE"), (4, "kalo, ROINE"), (4, "kalo, ROINE")]
    rows += [(5, None), (6, " ... "), (7, "no such words in any document at all, not even in parts"), (None, texts[3][1])]
    return spark.createDataFrame(rows, "item_id int, text string")


@pytest.mark.parametrize("entries", [2_000_000, 100])
def test_ranking(docs, texts, items, entries):
    counts = [(k, Counter(terms(x))) for k, x in texts]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    want = []
    for item, text in items.collect():
        scores = []
        for k, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            scores += [(-score, k is not None, k)] if score > 0 else []
        want += [(item, i + 1, k, -score) for i, (score, _, k) in enumerate(sorted(scores)[:5])]
    got = rank_documents(docs, items, k=5, index_entries=entries)
    assert rows(got, "item_id", "rank", "doc_id", "score") == sorted(want, key=repr)


def test_benchmark_passages(docs, texts, items):
    windows = defaultdict(set)
    for item, text in items.collect():
        w = terms(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])] |= {str(item)} - {"None"}
    want = []
    for k, text in texts:
        w, hit, found = terms(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        want.append((k, len(w), len(hit), sorted(found)))
    got = rows(mark_benchmark_passages(docs, items), "doc_id", "n_words", "n_hit", "items")
    assert got == sorted(want, key=repr) and any(x[2] for x in got)


def plain_runs(w: list) -> set[tuple[int, int, int]]:
    """All runs (start, stop, period), tried period by period."""
    out = {}
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i < len(w) - q:
            j = i
            while j < len(w) - q and w[j] == w[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                out.setdefault((i, j + q), q)
            i = j + 1
    return {(*span, q) for span, q in out.items()}


repeats = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(1, 9)).map(lambda x: x[0] * x[1])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(repeats, max_size=4).map(lambda x: sum(x, [])), min_size=1, max_size=4))
def test_runs(texts):
    starts = np.cumsum([0, *map(len, texts)])
    got = find_runs(np.array(sum(texts, []), np.int64), starts)
    want = {(a + s, b + s, q) for x, s in zip(texts, starts.tolist()) for a, b, q in plain_runs(x)}
    assert len(got) == len(want) and set(map(tuple, got.tolist())) == want


def test_collapsed_texts(docs, texts):
    want = []
    for k, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        random = len(w) > 2000  # the long text has no runs, and the search by periods would take minutes
        runs = [] if random else sorted((a, b - a, q) for a, b, q in plain_runs(w))
        gone = {i for a, n, q in runs for i in range(a + q, a + n)}
        want.append((k, len(w), runs, " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = [(k, n, [tuple(r) for r in runs], x) for k, n, runs, x in rows(collapse_runs(docs), "doc_id", "n_words", "runs", "collapsed")]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_tables(no_docs, items):
    assert rank_documents(no_docs, items).count() == 0
    assert mark_benchmark_passages(no_docs, items).count() == 0
    assert collapse_runs(no_docs).count() == 0


def test_empty_benchmark(docs, items):
    assert rank_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert mark_benchmark_passages(docs, items.limit(0)).where("n_hit = 0 and size(items) = 0").count() == docs.count()
