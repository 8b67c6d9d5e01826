"""Remove passages of words that also occur elsewhere, found through difference-cover anchors.

A difference cover is a set of residues modulo a period such that every shift
is the difference of two of them. So two equal passages, wherever they start,
both have a cover position at one common distance from their starts. It is
enough to hash short windows (anchors) at cover positions, a quarter of all
positions, to find every place where a long passage may repeat. Only there are
the anchors extended to the passage's full length and compared again.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from faultline.llm.blocks import (
    bucket_count,
    covered,
    key_flags,
    map_blocks,
    shared_keys,
    strings,
    text_blocks,
    unpack,
    utf8,
)
from faultline.llm.hashing import span_hashes, window_hashes

#: Period -> residues whose differences give every shift modulo the period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in a column's bytes, and the number of words before each row."""
    gap = np.ones(len(raw) + 1, bool)
    gap[:-1] = SPACES[raw]
    border = np.zeros(len(raw) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(~gap[:-1] & (np.concatenate([[True], gap[:-2]]) | border[:-1]))
    ends = np.flatnonzero(~gap[:-1] & (gap[1:] | border[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class Passages:
    """The words of one block and their windows."""

    def __init__(self, row: dict, window: int):
        self.table = unpack(row["payload"])
        self.raw, self.offsets = utf8(self.table.column(1))
        self.starts, self.ends, self.first = word_spans(self.raw, self.offsets)
        self.window = window
        self.codes = span_hashes(self.raw, self.starts, self.ends)
        counts = np.diff(self.first)
        self.left = np.repeat(self.first[1:], counts) - np.arange(len(self.starts))  # words to the document's end

    def anchors(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Positions and hashes of the anchors, and the period of the cover."""
        period = max(x for x in COVERS if x == 1 or x <= 0.62 * self.window)
        length = self.window - period + 1
        chosen = np.isin(np.arange(period), COVERS[period])
        at = np.flatnonzero(np.resize(chosen, len(self.starts)) & (self.left >= length))
        return at, window_hashes(self.codes, length)[at], period

    def candidates(self, row: dict) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the full windows that hold a shared anchor where the cover wants it."""
        at, keys, period = self.anchors()
        seen = np.zeros(len(self.starts) + period + 1, np.int32)
        seen[at[key_flags(keys[:, None], row["anchors"])[0]] + 1] = 1
        seen = np.cumsum(seen, dtype=np.int32)
        n = len(self.starts)
        starts = np.flatnonzero((seen[period : n + period] > seen[:n]) & (self.left >= self.window))
        return starts, window_hashes(self.codes, self.window)[starts]


def remove_shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """Drop every word that lies in a window of ``window`` words found anywhere else as well.

    All copies go, the first too, and windows are judged on the input. Words
    are runs of anything but ASCII white space. Returns ``key``, n_words,
    n_removed and kept (the words left, joined by one space) for every input
    row. A NULL or empty text has no words and an empty ``kept``; NULL or
    repeated keys are rows like any other; other columns are not carried.
    """
    blocks = text_blocks(docs.select(key, text), text)
    buckets = bucket_count(blocks)

    def anchor_keys(row: dict) -> np.ndarray:
        return Passages(row, window).anchors()[1][:, None]

    def window_keys(row: dict) -> np.ndarray:
        return Passages(row, window).candidates(row)[1][:, None]

    def clean(row: dict) -> pa.Table:
        block = Passages(row, window)
        starts, keys = block.candidates(row)
        gone = covered(starts[key_flags(keys[:, None], row["windows"])[0]], window, len(block.starts))
        before = np.concatenate([[0], np.cumsum(gone)])
        removed = before[block.first[1:]] - before[block.first[:-1]]
        raw, kept = block.raw.tobytes(), []
        for i, n in enumerate(removed):
            words = raw[block.offsets[i] : block.offsets[i + 1]].split()
            if n:
                words = compress(words, (~gone[block.first[i] : block.first[i + 1]]).tolist())
            kept.append(b" ".join(words))
        return pa.table(
            [block.table.column(0), pa.array(np.diff(block.first)), pa.array(removed), strings(kept)],
            [key, "n_words", "n_removed", "kept"],
        )

    found = shared_keys(blocks, anchor_keys, "anchors", buckets)
    found = shared_keys(found, window_keys, "windows", buckets)
    kind = docs.schema[key].dataType.simpleString()
    return map_blocks(found, clean, f"`{key}` {kind}, n_words bigint, n_removed bigint, kept string")
