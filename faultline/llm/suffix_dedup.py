"""Remove byte strings that also occur elsewhere, by refining buckets of suffixes.

Suffixes are sorted by bucket pointers: a suffix's place is first the bucket
of its leading q bytes; a bucket with several suffixes is then refined by the
bucket identifiers that its suffixes have further on. Since only equality up to
``window`` bytes counts, an identifier is a fingerprint of the bytes, which
every task can name by itself, and buckets with one suffix are dropped at once.

1. The first buckets hold only sampled suffixes: those whose first eight bytes
   hash to a fixed value. Equal strings have their samples at equal places. With
   its bucket each sample sends one identifier for the whole stretch of windows
   that lead up to it. Stretches with equal identifiers repeat as a whole.
2. A bucket whose suffixes have different stretches, mostly at the edges of
   repeats, is refined window by window, on the identifiers of the windows'
   first and second half.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from faultline.llm.blocks import (
    bucket_count,
    key_flags,
    map_blocks,
    schema_with,
    set_columns,
    shared_keys,
    text_blocks,
    unpack,
    utf8,
)
from faultline.llm.hashing import BASE, mix, sampled, span_hashes

#: One suffix in 2**SAMPLE_BITS is sampled.
SAMPLE_BITS = 5
ADDED = "n_bytes bigint, n_removed bigint, n_spans bigint, kept"


def ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [first, last), one range after another."""
    size = np.maximum(last - first, 0)
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


class Stretches:
    """The bytes of one block, cut into stretches of window starts that end at a sampled suffix."""

    def __init__(self, row: dict, column: str, window: int):
        self.table = unpack(row["payload"])
        self.raw, self.offsets = utf8(self.table.column(column))
        self.window, self.q = window, max(8, window // 3)
        ends, lengths = self.offsets[1:], np.diff(self.offsets)
        samples = sampled(self.raw, SAMPLE_BITS)
        doc = np.searchsorted(self.offsets, samples, "right") - 1
        samples = samples[(samples + self.q <= ends[doc]) & (lengths[doc] >= window)]
        # Behind its last sample, a document's windows form a stretch of their own, which names no bucket.
        tails = (ends - window)[lengths >= window]
        final = np.concatenate([[-1], samples])[np.searchsorted(samples, ends[lengths >= window])]
        tails = tails[final < tails]
        at = np.concatenate([samples, tails])
        named = np.arange(len(at)) < len(samples)
        order = np.argsort(at)
        at, named = at[order], named[order]
        doc = np.searchsorted(self.offsets, at, "right") - 1
        first = np.maximum(self.offsets[doc], np.concatenate([[-1], at[:-1]]) + 1)
        last = np.minimum(at, ends[doc] - window) + 1
        used = last > first
        #: Window starts [first, last) of each stretch, the sample behind them, and whether it names a bucket.
        self.first, self.last, self.at, self.named = first[used], last[used], at[used], named[used]

    def keys(self) -> np.ndarray:
        """Bucket of each stretch's sample, and identifier of the whole stretch."""
        whole = span_hashes(self.raw, self.first, self.last + self.window - 1)
        bucket = whole.copy()
        at = self.at[self.named]
        bucket[self.named] = span_hashes(self.raw, at, at + self.q)
        return np.stack([bucket, whole], axis=1)

    def open_windows(self, row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each stretch repeats as a whole; starts and keys of the windows to be refined."""
        repeats, mixed, _ = key_flags(self.keys(), row["buckets"])
        # Windows far ahead of their sample don't hold its q bytes, so the bucket tells nothing about them.
        far = np.minimum(self.last, self.at - (self.window - self.q))
        starts = ranges(self.first, np.where(self.named & ~mixed, far, self.last))
        half = (self.window + 1) // 2
        second = starts + self.window - half
        keys = span_hashes(self.raw, starts, starts + half) * np.uint64(BASE)
        return repeats, starts, mix(keys + span_hashes(self.raw, second, second + half))[:, None]


def remove_shared_bytes(docs: DataFrame, text: str = "text", window: int = 200, as_text: bool = False) -> DataFrame:
    """Drop every byte that lies in a string of ``window`` bytes found anywhere else as well.

    Texts count as UTF-8 bytes; matches never cross documents, overlapping ones
    count, all copies go, and strings are judged on the input. Returns all
    columns of ``docs`` with n_bytes, n_removed, n_spans (removed runs) and
    kept (the bytes left; a removal may cut a character in two). With ``as_text``
    kept is a string, without what is left of such characters. Input columns
    of these names are replaced. NULL counts as empty. ``window`` is at least 16.
    """
    if window < 16:
        raise ValueError("window must be at least 16 bytes")
    blocks = text_blocks(docs, text)
    buckets = bucket_count(blocks)

    def bucket_keys(row: dict) -> np.ndarray:
        return Stretches(row, text, window).keys()

    def window_keys(row: dict) -> np.ndarray:
        return Stretches(row, text, window).open_windows(row)[2]

    def clean(row: dict) -> pa.Table:
        block = Stretches(row, text, window)
        repeats, starts, keys = block.open_windows(row)
        starts = starts[key_flags(keys, row["windows"])[0]]
        edge = np.zeros(len(block.raw) + 1, np.int32)
        for a, b in ((starts, starts + window), (block.first[repeats], block.last[repeats] + window - 1)):
            np.add.at(edge, a, 1)
            np.add.at(edge, b, -1)
        gone = np.cumsum(edge[:-1], dtype=np.int32) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = block.offsets[:-1][np.diff(block.offsets) > 0]
        begins[inner] = gone[inner]
        removed, spans = (
            np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[block.offsets]) for x in (gone, begins)
        )
        kept = []
        for i, n in enumerate(removed):
            a, b = block.offsets[i], block.offsets[i + 1]
            kept.append((block.raw[a:b][~gone[a:b]] if n else block.raw[a:b]).tobytes())
        if as_text:
            kept = [x.decode("utf-8", "ignore") for x in kept]
        kept = pa.array(kept, pa.string() if as_text else pa.binary())
        new = [pa.array(np.diff(block.offsets)), pa.array(removed), pa.array(spans), kept]
        return set_columns(block.table, dict(zip(("n_bytes", "n_removed", "n_spans", "kept"), new, strict=True)))

    found = shared_keys(blocks, bucket_keys, "buckets", buckets)
    found = shared_keys(found, window_keys, "windows", buckets)
    return map_blocks(found, clean, schema_with(docs, f"{ADDED} {'string' if as_text else 'binary'}"))
