"""Delete runs of lines that the corpus has had before, through suffixes of line numbers.

A line counts as one symbol, its fingerprint, and a document as a sequence of
symbols. Prefix doubling sorts the suffixes of these sequences by their first 1,
2, 4, ... symbols: a suffix's name at one length is made of the names of its two
halves, and only suffixes whose halves both repeat go on to the next length.
Suffixes with equal names share that many leading lines. Two overlapping names
give the name of a run of any length between. The shortest runs that have enough
words cover every longer repeated run whole, and all its copies but the first go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.anchor_dedup import word_spans
from faultline.llm.blocks import (
    bucket_count,
    distinct,
    key_flags,
    map_blocks,
    schema_with,
    set_columns,
    shared_keys,
    strings,
    text_blocks,
    unpack,
    utf8,
)
from faultline.llm.hashing import BASE, mix, span_hashes
from faultline.storage import materialize

#: Even likely words follow each other by chance in no more than this share of cases, so a line of n words
#: makes up no more than its n-th power of all lines by chance. Fewer copies than LEAST_COPIES prove nothing.
LIKELY, LEAST_COPIES = 0.25, 10


def line_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every line with a word, its end behind its line feed, and its number of words."""
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    cut[1:] |= raw == 0x0A
    edges = np.flatnonzero(cut)
    words = np.searchsorted(word_spans(raw, offsets)[0], edges)
    words = np.diff(words)
    used = words > 0
    starts, ends = edges[:-1][used], edges[1:][used]
    return starts, ends, words[used]


def windows(row: dict, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and names of the runs of 2**level lines that can still repeat."""
    codes, left = (np.frombuffer(row[x], np.uint64) for x in ("codes", "left"))
    starts, names = np.arange(len(codes)), codes
    for step in range(level):
        again = np.zeros(len(codes) + (1 << step), bool)
        again[starts] = key_flags(names[:, None], row[f"level{step}"])[0]
        name = np.zeros(len(again), np.uint64)
        name[starts] = names
        half = 1 << step
        starts = np.flatnonzero(again[: len(codes)] & again[half : len(codes) + half] & (left >= 2 * half))
        names = mix(name[starts] * np.uint64(BASE) + name[starts + half])
    return starts, names


def runs(row: dict, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and names of the shortest runs of ``min_words`` words from and up to each line, if they can repeat."""
    left, words = np.frombuffer(row["left"], np.uint64).astype(np.int64), np.frombuffer(row["words"], np.int64)
    total = np.concatenate([[0], np.cumsum(words)])
    count = len(words)
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.searchsorted(total, total[1:] - min_words, "right") - 1
    pairs = np.stack([np.append(np.arange(count), starts), np.append(ends, np.arange(count) + 1)], axis=1)
    pairs = np.unique(pairs[(pairs[:, 0] >= 0) & (pairs[:, 1] <= count)], axis=0)
    starts, ends = pairs[pairs[:, 1] - pairs[:, 0] <= left[pairs[:, 0]]].T
    size = ends - starts
    names, again = np.zeros(len(size), np.uint64), np.zeros(len(size), bool)
    for level in range(min_words.bit_length()):
        first, name = windows(row, level)
        repeats = key_flags(name[:, None], row[f"level{level}"])[0]
        known, at = np.zeros(count, bool), np.zeros(count, np.uint64)
        known[first], at[first] = repeats, name
        own = size >> level == 1
        a, b = starts[own], ends[own] - (1 << level)
        again[own] = known[a] & known[b]
        names[own] = mix(at[a] * np.uint64(BASE) + at[b] + size[own].astype(np.uint64))
    return starts[again], ends[again], names[again]


def frequent_lines(lines: DataFrame, min_words: int) -> DataFrame:
    """For each block its lines of under ``min_words`` words that the corpus has more often than chance explains."""
    total = lines.agg(F.sum(F.length("codes") / 8)).first()[0] or 0

    def short(row: dict) -> pa.Table:
        codes, words = np.frombuffer(row["codes"], np.uint64), np.frombuffer(row["words"], np.int64)
        used = (words < min_words) & key_flags(codes[:, None], row["level0"])[0]
        found, at, count = distinct(codes[used][:, None])
        size = np.zeros(len(found), np.int64)
        size[at] = words[used]
        columns = [found[:, 0].view(np.int64), size, count, np.full(len(found), row["block"])]
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["code", "words", "n", "block"])

    found = map_blocks(lines, short, "code bigint, words bigint, n bigint, block bigint")
    found = found.groupBy("code", "words").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks"))
    found = found.where((F.col("n") >= LEAST_COPIES) & (F.col("n") > total * F.pow(F.lit(LIKELY), "words")))
    return found.select("code", F.explode("blocks").alias("block")).groupBy("block").agg(F.collect_list("code").alias("frequent"))


def remove_repeated_lines(docs: DataFrame, text: str = "text", min_words: int = 10) -> DataFrame:
    """Delete every line in a run of lines that also stands earlier in the corpus.

    A run of any number of lines counts if it has ``min_words`` words, so short
    lines that recur by chance stay. A shorter line goes as well if the corpus has
    it too often for chance. Earlier means stored
    earlier; of several copies the first stays. Lines must be equal to the byte;
    blank lines are no part of runs and stay. Returns all rows and columns of
    ``docs`` with ``text`` last; a text whose lines all go is empty, NULL stays NULL.
    """
    blocks = text_blocks(docs, text)
    buckets = bucket_count(blocks)

    def number(row: dict) -> pa.Table:
        raw, offsets = utf8(unpack(row["payload"])[text])
        starts, ends, words = line_spans(raw, offsets)
        last = np.searchsorted(starts, offsets)[np.searchsorted(offsets, starts, "right")]
        codes = span_hashes(raw, starts, ends - (raw[ends - 1] == 0x0A))
        parts = [codes, (last - np.arange(len(starts))).astype(np.uint64), words.astype(np.int64)]
        values = [pa.array([x.tobytes()], pa.binary()) for x in parts]
        return pa.table([pa.array([row["block"]]), *values], ["block", "codes", "left", "words"])

    lines = materialize(map_blocks(blocks, number, "block bigint, codes binary, left binary, words binary"), "lines")
    for level in range(min_words.bit_length()):
        names = lambda row, level=level: windows(row, level)[1][:, None]
        lines = shared_keys(lines, names, f"level{level}", buckets)
        lines = materialize(lines, "lines")
    lines = shared_keys(lines, lambda row: runs(row, min_words)[2][:, None], "runs", buckets)
    lines = lines.join(materialize(frequent_lines(lines.drop("runs"), min_words), "frequent").hint("shuffle_hash"), "block", "left")

    def clean(row: dict) -> pa.Table:
        table = unpack(row["payload"])
        raw, offsets = utf8(table[text])
        starts, ends, _ = line_spans(raw, offsets)
        codes = np.frombuffer(row["codes"], np.uint64)
        gone = key_flags(codes[:, None], row["level0"])[2] & np.isin(codes.view(np.int64), row["frequent"] or [])
        first, end, names = runs(row, min_words)
        earlier = key_flags(names[:, None], row["runs"])[2]
        cover = np.zeros(len(starts) + 1, np.int32)
        np.add.at(cover, first[earlier], 1)
        np.add.at(cover, end[earlier], -1)
        gone |= np.cumsum(cover[:-1]) > 0
        edge = np.zeros(len(raw) + 1, np.int32)
        np.add.at(edge, starts[gone], 1)
        np.add.at(edge, ends[gone], -1)
        keep = np.cumsum(edge) == 0
        kept = []
        for a, b, valid in zip(offsets[:-1], offsets[1:], table[text].is_valid().to_pylist(), strict=True):
            kept.append(raw[a:b][keep[a:b]].tobytes() if valid else None)
        return set_columns(table, {text: strings(kept)})

    found = blocks.join(lines.hint("shuffle_hash"), "block")
    return map_blocks(found, clean, schema_with(docs, f"`{text}` string"))
