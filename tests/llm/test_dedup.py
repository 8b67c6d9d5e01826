"""Deduplication operators against direct definitions of what they remove."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from faultline.llm.anchor_dedup import COVERS, remove_shared_passages
from faultline.llm.jaccard_join import keep_one_of_each, near_duplicates
from faultline.llm.line_dedup import remove_repeated_lines
from faultline.llm.suffix_dedup import remove_shared_bytes
from .conftest import rows

WORD = r"[^\x20\x09-\x0D]+"


def shared(sequences: list, length: int) -> list[list[bool]]:
    """Which items lie in a window that occurs twice or more."""
    count = Counter(s[i : i + length] for s in sequences for i in range(len(s) - length + 1))
    out = []
    for s in sequences:
        gone, end = [False] * len(s), 0
        for i in range(len(s) - length + 1):
            if count[s[i : i + length]] > 1:
                for j in range(max(i, end), i + length):
                    gone[j] = True
                end = i + length
        out.append(gone)
    return out


def test_covers_give_every_shift():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [35, 4])
def test_shared_passages(docs, texts, window):
    words = [tuple(re.findall(WORD, x or "")) for _, x in texts]
    want = [
        (k, len(w), sum(g), " ".join(x for x, y in zip(w, g, strict=True) if not y))
        for (k, _), w, g in zip(texts, words, shared(words, window), strict=True)
    ]
    assert rows(remove_shared_passages(docs, window=window), "doc_id", "n_words", "n_removed", "kept") == sorted(want, key=repr)


@pytest.mark.parametrize("window", [200, 17])
def test_shared_bytes(docs, texts, window):
    raw = [(x or "").encode() for _, x in texts]
    want = []
    for (k, _), x, g in zip(texts, raw, shared(raw, window), strict=True):
        spans = sum(y and not (i and g[i - 1]) for i, y in enumerate(g))
        want.append((k, "xx", len(x), sum(g), spans, bytearray(b for b, y in zip(x, g, strict=True) if not y)))
    got = remove_shared_bytes(docs, window=window)
    assert rows(got, "doc_id", "lang", "n_bytes", "n_removed", "n_spans", "kept") == sorted(want, key=repr)


def test_shared_bytes_as_text(spark):
    same = "é" + "x" * 20  # from the second byte of é on, both texts agree
    docs = spark.createDataFrame([(1, f"a{same}"), (2, "b©" + same[1:])], "doc_id int, text string").coalesce(1)
    kept = {k: bytes(x) for k, x in rows(remove_shared_bytes(docs, window=21), "doc_id", "kept")}
    assert kept[1] == b"a\xc3" and kept[2] == b"b\xc2"
    got = remove_shared_bytes(docs, window=21, as_text=True)
    assert dict(rows(got, "doc_id", "kept")) == {k: x.decode("utf-8", "ignore") for k, x in kept.items()}


def test_repeated_lines_keep_the_first_copy(spark):
    a, b, c = "a long first line of more than ten words, as it were, here", "short one", "short two"
    table = [(1, f"{a}\n{b}"), (2, f"x\n{a}\ny"), (3, None), (4, a), (5, f"{b}\n\n{a}\nend"), (6, b)]
    docs = spark.createDataFrame(table, "doc_id int, text string").coalesce(1)
    got = dict(rows(remove_repeated_lines(docs), "doc_id", "text"))
    assert got == {1: f"{a}\n{b}", 2: "x\ny", 3: None, 4: "", 5: f"{b}\n\nend", 6: b}
    # Lines that are short by themselves go as a run.
    run = "\n".join(f"{b} {i}\n{c} {i}" for i in range(4))
    docs = spark.createDataFrame([(1, run), (2, f"new\n{run}")], "doc_id int, text string").coalesce(1)
    assert dict(rows(remove_repeated_lines(docs), "doc_id", "text")) == {1: run, 2: "new\n"}


def test_repeated_runs_of_any_length(spark):
    lines = ["one two three four", "five six seven", "eight nine ten eleven", "twelve", "thirteen fourteen"]
    for n in (3, 5):
        run = "\n".join(lines[:n])
        docs = spark.createDataFrame([(1, f"{run}\nx"), (2, f"new\n{run}\ny")], "doc_id int, text string").coalesce(1)
        assert dict(rows(remove_repeated_lines(docs), "doc_id", "text")) == {1: f"{run}\nx", 2: "new\ny"}


def test_short_lines_go_if_too_frequent_for_chance(spark):
    line = "All rights are reserved by us"
    table = [(i, f"text {i}\n{line}\n{'Yes' if i < 12 else 'rare short line' if i < 14 else i}") for i in range(60)]
    docs = spark.createDataFrame(table, "doc_id int, text string").coalesce(1)
    want = {i: x if i == 0 else x.replace(f"{line}\n", "") for i, x in table}
    assert dict(rows(remove_repeated_lines(docs), "doc_id", "text")) == want


def test_near_duplicates(docs, texts):
    sets = []
    for _, x in texts:
        w = re.findall(WORD, x or "")
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = defaultdict(int)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            links[i] += i != j and bool(a) and len(a & b) >= 0.8 * len(a | b)
    got = near_duplicates(docs)
    assert rows(got, "doc_id", "n_links") == sorted(((k, links[i]) for i, (k, _) in enumerate(texts)), key=repr)
    classes = len(texts) - 3  # one class of two copies and a near copy, one of a passage and the passage twice
    assert got.where("is_first").count() == classes
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == classes


def test_empty_tables(no_docs):
    assert remove_shared_passages(no_docs).count() == 0
    assert remove_shared_bytes(no_docs).count() == 0
    assert remove_repeated_lines(no_docs).count() == 0
    assert near_duplicates(no_docs).count() == 0
