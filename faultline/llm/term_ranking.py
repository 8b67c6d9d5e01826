"""Ranked search turned round: documents stream past an index of the queries.

A query set is small, a corpus is not. So the inverted index is built over the
items' terms and sent to every task; each document's term counts run through it
and leave a score for every item that shares a term. A task keeps the best
documents of each item and nothing else, and the tasks' lists are merged.

Items come in blocks whose index has a bounded size, so any number of items can
be searched: each block takes one more pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.llm.blocks import pieces, utf8
from faultline.llm.words import TERM_BYTES, split_words
from faultline.storage import materialize

#: Entries (term, item) of the index that is sent to every task at once.
INDEX_ENTRIES = 2_000_000
TEXT_BYTES = 4 << 20
#: Scores that a task holds at once, items times documents.
SCORES = 1 << 21


@dataclass
class ItemIndex:
    """Inverted index: term ``t`` stands in ``items[starts[t]:starts[t + 1]]``."""

    terms: pa.Array
    starts: np.ndarray
    items: np.ndarray
    n_items: int


def build_index(texts: list[str | None]) -> ItemIndex:
    """Index the terms of some items by their places in the list."""
    words, starts = split_words(pa.array(texts, pa.string()), TERM_BYTES)
    coded = words.dictionary_encode()
    item = np.repeat(np.arange(len(texts)), np.diff(starts))
    pairs = np.unique(np.asarray(coded.indices).astype(np.int64) * max(1, len(texts)) + item)
    term, item = np.divmod(pairs, max(1, len(texts)))
    return ItemIndex(coded.dictionary, np.searchsorted(term, np.arange(len(coded.dictionary) + 1)), item, len(texts))


def item_blocks(items: DataFrame, item: str, text: str, entries: int) -> Iterator[tuple[list, list]]:
    """Ids and texts of the items in blocks that hold at most ``entries`` words (or one item)."""
    ids, texts, held = [], [], 0
    for row in items.select(item, text).toLocalIterator():
        size = len(row[1] or "") // 2 + 1
        if ids and held + size > entries:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        held += size
    if ids:
        yield ids, texts


def term_counts(batch: pa.RecordBatch, terms: pa.Array) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of a batch with each text's number of terms, and (row, term, count) for those in ``terms``."""
    _, offsets = utf8(batch["text"])
    for piece, _ in pieces(batch, offsets, TEXT_BYTES):
        words, starts = split_words(piece["text"], TERM_BYTES)
        found = pc.index_in(words, value_set=terms)
        row = np.repeat(np.arange(piece.num_rows), np.diff(starts))
        known = np.asarray(found.is_valid())
        pairs = row[known] * max(1, len(terms)) + np.asarray(found.drop_null())
        pairs, counts = np.unique(pairs, return_counts=True)
        rows, at = np.divmod(pairs, max(1, len(terms)))
        yield piece, np.diff(starts), rows, at, counts


def corpus_statistics(docs: DataFrame, terms: pa.Array) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the number of documents that hold each of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value) + 2, np.int64)
        for batch in batches:
            for _, lengths, _, at, _ in term_counts(batch, shared.value):
                held[:-2] += np.bincount(at, minlength=len(held) - 2)
                held[-2:] += np.count_nonzero(lengths), lengths.sum()
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["at", "n"])

    out = np.zeros(len(terms) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row["at"]] = row["n"]
    return int(out[-2]), int(out[-1]), out[:-2]


def best_per_item(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the first ``k`` of their item: high scores first, then small ids."""
    order = np.lexsort((doc, -score, item))
    ordered = item[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", item: str = "item_id", text: str = "text",
    index_entries: int = INDEX_ENTRIES,
) -> DataFrame:
    """The ``k`` best documents of every item: ``item``, rank (from 1), ``key`` (an integer), score.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII; only A-Z are lower-cased. A term that few documents hold weighs more,
    one that fills a short document scores higher, as in BM25, but in whole
    numbers, so that every cluster gives the same scores. Each item's terms
    count once. Equal scores rank by ``key``, NULL first. Documents without a
    common term are left out. NULL and empty texts, in either table, match
    nothing. Repeated rows are documents and items of their own.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    ranked = Window.partitionBy("place").orderBy(F.desc("score"), F.asc("key"))
    out = None
    for ids, texts in item_blocks(items, item, text, index_entries):
        best = _search(rows, build_index(texts), k).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        names = items.sparkSession.createDataFrame(list(enumerate(ids)), T.StructType().add("place", "integer").add(items.schema[item]))
        block = best.join(names, "place").select(item, "rank", F.col("key").alias(key), "score")
        # With many blocks, each is done before the next index is built.
        out = block if out is None else materialize(out.unionByName(block), "ranked")
    return items.select(item, F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias(key), F.lit(0).cast("bigint").alias("score")).limit(0) if out is None else out


def _search(docs: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """Each task's best documents for each indexed item: place (of the item), key, score."""
    n_docs, n_terms, holders = corpus_statistics(docs, index.terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((index, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = shared.value
        kept = [np.zeros(0, np.int64)] * 3
        least = np.ones(index.n_items, np.int64)  # what a document must score to enter an item's list
        width = max(1, SCORES // max(1, index.n_items))
        for batch in batches:
            for piece, lengths, rows, terms, counts in term_counts(batch, index.terms):
                keys = np.asarray(piece["key"].fill_null(np.iinfo(np.int64).min))
                norm = 10 + 90 * lengths[rows] * n_docs // max(1, n_terms)
                gain = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm))
                for first in range(0, piece.num_rows, width):
                    lo, hi = np.searchsorted(rows, (first, first + width))
                    size = index.starts[terms[lo:hi] + 1] - index.starts[terms[lo:hi]]
                    skip = np.repeat(index.starts[terms[lo:hi]] - (np.cumsum(size) - size), size)
                    at = np.repeat(rows[lo:hi] - first, size) * index.n_items + index.items[np.arange(size.sum()) + skip]
                    scores = np.zeros((min(width, piece.num_rows - first), index.n_items), np.int64)
                    np.add.at(scores.reshape(-1), at, np.repeat(gain[lo:hi], size))
                    row, item = np.nonzero(scores >= least)
                    kept = [np.concatenate(x) for x in zip(kept, (item, scores[row, item], keys[row + first]), strict=True)]
                    best = best_per_item(*kept, k)
                    kept = [x[best] for x in kept]
                    full = np.bincount(kept[0], minlength=index.n_items) == k
                    lowest = np.full(index.n_items, np.iinfo(np.int64).max)
                    np.minimum.at(lowest, kept[0], kept[1])
                    least = np.where(full, lowest, 1)
        null = pa.array(kept[2] == np.iinfo(np.int64).min)
        key = pc.if_else(null, pa.scalar(None, pa.int64()), pa.array(kept[2]))
        yield pa.RecordBatch.from_arrays([pa.array(kept[0].astype(np.int32)), key, pa.array(kept[1])], ["place", "key", "score"])

    return docs.mapInArrow(search, "place int, key bigint, score bigint")
