"""Periodic runs of words: stretches in which a text says the same thing four times or more.

A run of period q repeats every block of 2**k >= q words at distance q. So it is
enough to ask, for blocks that start at multiples of their own length, where
their next and previous occurrences begin, and to look no further than one block
length. An occurrence that near continues a progression with the distance as its
step, which makes the distance a period.

* Blocks of 2, 4, 8, ... words are told apart by prefix doubling, which also
  sorts the suffixes: all occurrences of a block lie side by side in the suffix
  array. Suffixes leave the sort as soon as nothing else starts as they do.
* "The smallest position after this one within that part of the suffix array"
  is a range successor query, which a wavelet tree over the array answers. All
  blocks are asked at once, one level of the tree after the other.
* Each period found is extended to the run's ends by comparing words.

A run of at least four periods holds such a block with another occurrence on at
least one side, so none is missed. Texts are taken together up to a few hundred
thousand words; nothing crosses from one to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.blocks import pieces, utf8
from faultline.llm.words import split_words

#: A run is at least so many periods long, and so many words.
PERIODS = 4
LEAST = 6
TEXT_BYTES = 1 << 20
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def groups(fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each entry's group begins and how large it is; ``fresh`` marks the first entry of each group."""
    bounds = np.append(np.flatnonzero(fresh), len(fresh))
    sizes = np.diff(bounds)
    return np.repeat(bounds[:-1], sizes), np.repeat(sizes, sizes)


def repeated_blocks(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of all places whose next two words occur again in their text, and the blocks to ask for.

    ``text`` says to which text each word belongs. Blocks have four columns:
    place, length, and the part [first, last) of the array that lists the
    block's occurrences.
    """
    n, kinds = len(words), int(words.max(initial=0)) + 1
    places = np.flatnonzero(text[1:] == text[:-1])
    pairs = (text[places] * kinds + words[places]) * kinds + words[places + 1]
    order = np.argsort(pairs)
    suffixes, pairs = places[order], pairs[order]
    fresh = np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]
    shared = groups(fresh)[1] > 1
    suffixes = suffixes[shared]
    slots = np.arange(len(suffixes))  # of suffixes that share their next ``length`` words with another
    first, sizes = groups(fresh[shared])
    group = np.full(n, -1)  # for each place, where its group begins in the array
    blocks, length = [np.zeros((4, 0), np.int64)], 2
    while len(slots):
        at = suffixes[slots]
        group[at] = first
        whole = at % length == 0
        blocks.append(np.stack([at[whole], np.full(whole.sum(), length), first[whole], (first + sizes)[whole]]))
        beyond = at + length
        after = np.where(beyond < n, group[np.minimum(beyond, n - 1)], -1)
        keys = first * (len(suffixes) + 1) + after + 1
        order = np.argsort(keys)
        group[at] = -1
        suffixes[slots] = at[order]
        keys, after = keys[order], after[order]
        start, sizes = groups(np.append(True, (keys[1:] != keys[:-1]) | (after[1:] < 0)))
        shared = sizes > 1
        first, sizes, slots = slots[start[shared]], sizes[shared], slots[shared]
        length *= 2
    return suffixes, np.concatenate(blocks, 1)


class WaveletTree:
    """Order statistics of any part of an array of numbers, for many parts at once."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            high = values >> bit & 1 == 1
            self.levels.append((bit, np.append(0, np.cumsum(high)), len(values) - np.count_nonzero(high)))
            values = np.concatenate((values[~high], values[high]))

    def count_below(self, first: np.ndarray, last: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values of each part [first, last) are below its bound."""
        found = np.zeros(len(first), np.int64)
        for bit, ones, zeros in self.levels:
            a, b = ones[first], ones[last]
            high = bound >> bit & 1 == 1
            found += np.where(high, last - b - first + a, 0)
            first, last = np.where(high, zeros + a, first - a), np.where(high, zeros + b, last - b)
        return found

    def smallest(self, first: np.ndarray, last: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of each part [first, last) that ``rank`` others precede in ascending order."""
        value = np.zeros(len(first), np.int64)
        for bit, ones, zeros in self.levels:
            a, b = ones[first], ones[last]
            low = last - b - first + a
            high = rank >= low
            rank = np.where(high, rank - low, rank)
            value |= high.astype(np.int64) << bit
            first, last = np.where(high, zeros + a, first - a), np.where(high, zeros + b, last - b)
        return value


def near_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Stretches [start, stop) that have a period, as three columns: period, start, stop."""
    suffixes, (place, length, first, last) = repeated_blocks(words, text)
    tree = WaveletTree(suffixes)
    before = tree.count_below(first, last, place)
    found = [np.zeros((3, 0), np.int64)]
    for step in (-1, 1):
        there = (before + step >= 0) & (before + step < last - first)
        other = tree.smallest(first[there], last[there], before[there] + step)
        own, size = place[there], length[there]
        gap = np.abs(other - own)
        near = gap <= size
        found.append(np.stack([gap, np.minimum(own, other), np.maximum(own, other) + size])[:, near])
    return np.concatenate(found, 1)


def same_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """How many first items two sequences have in common."""
    n, done, step = min(len(left), len(right)), 0, 16
    while done < n:
        differ = np.flatnonzero(left[done : min(n, done + step)] != right[done : min(n, done + step)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 2
    return n


def find_runs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All runs as rows of (start, stop, period), by start, then period.

    ``words`` are the words' numbers, text after text; ``starts`` says where
    each text begins (one more entry at the end).
    """
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    period, start, stop = near_repeats(words, text)
    if not len(period):
        return np.zeros((0, 3), np.int64)
    order = np.lexsort((start, period))
    period, start, stop = period[order], start[order], stop[order]
    # Stretches of one period that share that many words are parts of one run.
    shift = np.cumsum(np.append(0, period[1:] != period[:-1])) * (len(words) + 1)
    reach = np.maximum.accumulate(stop + shift)
    chain = np.flatnonzero(np.append(True, (start + period + shift)[1:] > reach[:-1]))
    stop = (reach - shift)[np.append(chain[1:], len(start)) - 1]
    runs = set()
    for q, a, b in zip(period[chain].tolist(), start[chain].tolist(), stop.tolist(), strict=True):
        lo, hi = starts[text[a]], starts[text[a] + 1]
        b += same_ahead(words[b:hi], words[b - q : hi - q])
        a -= same_ahead(words[lo:a][::-1], words[lo : a + q][::-1])
        if b - a >= max(LEAST, PERIODS * q):
            runs.add((a, b, q))
    return np.array(sorted(runs, key=lambda x: (x[0], x[2])), np.int64).reshape(-1, 3)


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find each text's runs and keep one period of each: ``key``, n_words, runs, collapsed.

    ``runs`` lists (start, length, period), by start, then period; starts count
    words from 0. A run has its smallest period, is at least four periods and
    six words long, and no word beside it continues it. ``collapsed`` is the
    text's words, joined by a space, without those that a run has after its
    first period. Words are runs of anything but ASCII white space. NULL and
    empty texts have no words and no runs; NULL or repeated keys are rows like
    any other, and other columns play no part.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, _ in pieces(batch, utf8(batch["text"])[1], TEXT_BYTES):
                words, starts = split_words(piece["text"])
                runs = find_runs(np.asarray(words.dictionary_encode().indices).astype(np.int64), starts)
                first, stop, period = runs.T
                dropped = np.bincount(first + period, minlength=len(words) + 1) - np.bincount(stop, minlength=len(words) + 1)
                kept = np.cumsum(dropped)[:-1] == 0
                lists = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(kept))[starts], words.filter(pa.array(kept)))
                begins = np.searchsorted(first, starts)
                own = starts[np.searchsorted(starts, first, "right") - 1]
                each = pa.StructArray.from_arrays([pa.array(x) for x in (first - own, stop - first, period)], ["start", "length", "period"])
                columns = {
                    "key": piece["key"],
                    "n_words": pa.array(np.diff(starts)),
                    "runs": pa.ListArray.from_arrays(begins.astype(np.int32), each),
                    "collapsed": pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, n_words bigint, runs {RUNS}, collapsed string"
    return rows.mapInArrow(collapse, schema).withColumnRenamed("key", key)
