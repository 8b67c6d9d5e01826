"""Near-duplicate texts by the Jaccard similarity of their word shingles, with a MinHash LSH forest.

1. Each text's set of shingles gets a MinHash signature. Texts with equal sets
   form a class, which goes on as one.
2. A forest of tries holds the signatures, a few values per trie. Classes whose
   labels share a prefix are candidates. The prefix is shortened until pairs at
   the threshold share one with the wanted recall; all deeper matches lie inside.
   Signatures of candidates are compared with a leader's, which rules out most.
3. Candidates that hang together meet once more, with their whole sets, and every
   pair among them is verified exactly. Large gatherings are cut into tiles that
   different tasks verify. Only counts and one link per class leave a tile, not
   all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.anchor_dedup import word_spans
from faultline.llm.blocks import map_blocks, text_blocks, tidy, unpack, utf8
from faultline.llm.hashing import mix, span_hashes, window_hashes
from faultline.llm.neighbour_graph import binary, grouped, rows_of
from faultline.storage import materialize

TREES, LABEL = 16, 6
#: Signatures are compared on these of their values, in 16 bits.
COMPARED = slice(0, None, 2)
#: Share of equal values from which a class hangs with a leader, and from which it needs no look of its own.
LINKED, COVERED = 0.42, 0.85
#: Classes on a side of a tile.
TILE = 1024


def prefix_depth(threshold: float, recall: float = 0.999) -> int:
    """The longest prefix with which pairs at the threshold meet in some trie with the wanted recall."""
    depth = LABEL
    while depth > 1 and 1 - (1 - threshold**depth) ** TREES < recall:
        depth -= 1
    return depth


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text's different shingles, ascending, and where each text's begin.

    A text with fewer than ``size`` words has one shingle, all its words.
    """
    raw, offsets = utf8(column)
    starts, ends, first = word_spans(raw, offsets)
    codes = span_hashes(raw, starts, ends)
    count = np.diff(first)
    doc = np.repeat(np.arange(len(count)), count)
    inside = np.flatnonzero(doc[size - 1 :] == doc[: max(0, len(doc) - size + 1)])
    keys, owner = window_hashes(codes, size)[inside], doc[inside]
    short = np.flatnonzero((count > 0) & (count < size))
    keys = np.concatenate([keys, span_hashes(codes, first[short], first[short + 1])])
    owner = np.concatenate([owner, short])
    order = np.lexsort([keys, owner])
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], np.searchsorted(owner[new], np.arange(len(count) + 1))


def signatures(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """TREES * LABEL minimum hashes of each non-empty set."""
    rng = np.random.default_rng(7)
    out = np.empty((len(starts) - 1, TREES * LABEL), np.uint32)
    for i, factor in enumerate(rng.integers(1, 1 << 62, TREES * LABEL, dtype=np.uint64) * np.uint64(2) + np.uint64(1)):
        out[:, i] = np.minimum.reduceat(keys * factor >> np.uint64(32), starts[:-1])
    return out


def candidate_links(table: pa.Table) -> pa.Table:
    """Link the classes in each bucket that may hang together, each to the smallest of its kind.

    A leader is compared with the whole bucket. What is close to it becomes no
    leader itself: anything at the threshold from there is near enough to the
    leader to be linked to it. So a bucket full of near copies takes few leaders.
    """
    table = table.combine_chunks().sort_by([("bucket", "ascending"), ("id", "ascending")])
    buckets, ids = table["bucket"].to_numpy(), table["id"].to_numpy()
    marks = rows_of(table["marks"], np.uint16)
    borders = np.flatnonzero(np.diff(buckets, prepend=buckets[0] - 1, append=buckets[-1] + 1))
    found = [np.zeros((0, 2), np.int64)]
    for a, b in zip(borders[:-1], borders[1:], strict=True):
        left, root = np.arange(b - a), np.arange(b - a)
        while len(left) > 1:
            like = (marks[a:b] == marks[a + left[0]]).mean(axis=1)
            joined = np.zeros(b - a, bool)
            joined[root[like >= LINKED]] = True
            joined = joined[root]
            root[joined] = root[joined].min()
            left = left[1:][like[left[1:]] < COVERED]
        own = ids[a:b]
        found.append(np.stack([own[root], own], axis=1)[root != np.arange(b - a)])
    links = np.unique(np.concatenate(found), axis=0)
    return pa.table([links[:, 1], links[:, 0]], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each id of the links (a, b) hangs together with: id, root.

    Every round links all neighbours of an id to the smallest of them, which at
    least halves the longest way, until nothing changes.
    """
    links = materialize(links.distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        least = materialize(least, "roots")
        onward = both.join(least, "a").where("b != root").select(F.greatest("b", "root").alias("a"), F.least("b", "root").alias("b"))
        own = least.where("a != root").select("a", F.col("root").alias("b"))
        new = materialize(onward.union(own).distinct(), "links")
        # A star has each id once, and no centre is linked to another.
        if new.groupBy("a").count().where("count > 1").isEmpty() and new.join(new.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            return new.select(F.col("a").alias("id"), F.col("b").alias("root")).union(new.select("b", "b").distinct())
        links = new


def verify(table: pa.Table, threshold: float) -> pa.Table:
    """Count the texts that each class is linked to within a tile, and name the smallest class that it hangs with."""
    table = table.combine_chunks()
    tiles, ids, side, copies = (table[x].to_numpy() for x in ("tile", "id", "side", "copies"))
    borders = np.flatnonzero(np.diff(tiles, prepend=tiles[0] - 1, append=tiles[-1] + 1))
    sets = table["shingles"].to_pylist()
    found = [np.zeros((0, 3), np.int64)]
    for a, b in zip(borders[:-1], borders[1:], strict=True):
        own = [np.frombuffer(x, np.uint64) for x in sets[a:b]]
        sizes = np.array([len(x) for x in own])
        _, column, count = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(b - a), sizes)
        shared = count[column] > 1
        row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((b - a, b - a), np.float32)
        for first in range(0, int((count > 1).sum()), 4096):
            part = slice(*np.searchsorted(column, [first, first + 4096]))
            held = np.zeros((b - a, 4096), np.float32)
            held[row[part], column[part] - first] = 1
            common += held @ held.T
        linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(linked, False)
        if side[a]:  # between two parts of a large gathering; pairs within a part have their own tile
            linked &= side[a:b][:, None] != side[a:b]
        root, last = ids[a:b].copy(), None
        while last is None or (root != last).any():
            last = root
            root = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        found.append(np.stack([ids[a:b], linked @ copies[a:b], root], axis=1)[linked.any(axis=1)])
    out = np.concatenate(found)
    return pa.table([out[:, 0], out[:, 1], out[:, 2]], ["id", "n_links", "root"])


def duplicate_rows(blocks: DataFrame, text: str, threshold: float, size: int) -> DataFrame:
    """Row numbers of the texts in ``blocks`` with their classes: block, id, root (the class's first row), n_links."""
    depth = prefix_depth(threshold)

    def sketch(row: dict) -> pa.Table:
        table = unpack(row["payload"])
        keys, starts = shingle_sets(table[text], size)
        full = np.flatnonzero(np.diff(starts))
        ids = row["block"] + np.arange(len(table))
        marks, twin = np.full(len(table), None, object), mix(ids.astype(np.uint64))
        if len(full):
            begin = np.append(starts[full], len(keys))
            marks[full] = binary(signatures(keys, begin)).to_pylist()
            twin[full] = mix(np.add.reduceat(mix(keys), begin[:-1]))
        block = pa.array(np.full(len(table), row["block"]))
        columns = [block, pa.array(ids), pa.array(twin.view(np.int64)), pa.array(marks.tolist(), pa.binary())]
        return pa.table(columns, ["block", "id", "twin", "marks"])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = rows_of(batch.column(1), np.uint32).reshape(-1, TREES * LABEL)
            seen = binary(marks[:, COMPARED].astype(np.uint16))
            for tree in range(TREES):
                bucket = np.full(len(marks), tree, np.uint64)
                for i in range(tree * LABEL, tree * LABEL + depth):
                    bucket = mix(bucket + marks[:, i])
                yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), batch.column(0), seen], ["bucket", "id", "marks"])

    texts = materialize(map_blocks(blocks, sketch, "block bigint, id bigint, twin bigint, marks binary"), "texts")
    classes = texts.groupBy("twin").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *(F.min_by(x, "id").alias(x) for x in ("block", "marks"))
    )
    classes = materialize(classes, "classes")
    labelled = classes.where("marks is not null").select("id", "marks").mapInArrow(tidy(label), "bucket bigint, id bigint, marks binary")
    gathered = components(grouped(labelled, "bucket", candidate_links, "a bigint, b bigint"))

    # A large gathering is dealt to parts; each pair of parts, and each part by itself, is a tile.
    parts = F.ceil(F.col("n") / F.lit(TILE // 2)).cast("int")
    part = F.pmod(F.xxhash64("id"), F.when(F.col("n") <= TILE, 1).otherwise(parts))
    sized = gathered.join(gathered.groupBy("root").agg(F.count("*").alias("n")), "root")
    tiles = sized.withColumn("part", part).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.when(F.col("n") <= TILE, 0).otherwise(parts - 1)))
    )
    tiles = tiles.join(classes.select("id", "block", "copies"), "id").select(
        "block",
        F.struct(
            "id",
            F.xxhash64("root", F.least("part", "with"), F.greatest("part", "with")).alias("tile"),
            F.when(F.col("part") == F.col("with"), 0).otherwise(F.col("part") + 1).cast("bigint").alias("side"),
            "copies",
        ).alias("place"),
    )
    wanted = tiles.groupBy("block").agg(F.collect_list("place").alias("places"))

    def gather(row: dict) -> pa.Table:
        places = row["places"]
        rows = unpack(row["payload"])[text].combine_chunks().take(pa.array([x["id"] - row["block"] for x in places]))
        keys, starts = shingle_sets(rows, size)
        raw, ends = keys.tobytes(), (8 * starts).tolist()
        columns = [pa.array([x[name] for x in places], pa.int64()) for name in ("tile", "id", "side", "copies")]
        sets = pa.array([raw[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
        return pa.table([*columns, sets], ["tile", "id", "side", "copies", "shingles"])

    sets = map_blocks(
        blocks.join(wanted.hint("shuffle_hash"), "block"), gather, "tile bigint, id bigint, side bigint, copies bigint, shingles binary"
    )
    links = grouped(sets, "tile", lambda x: verify(x, threshold), "id bigint, n_links bigint, root bigint")
    links = materialize(links, "links")
    counts = links.groupBy("id").agg(F.sum("n_links").alias("linked"))
    roots = components(links.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = classes.select("twin", "id", "copies").join(counts, "id", "left").join(roots, "id", "left")
    classes = classes.select(
        "twin",
        F.coalesce("root", "id").alias("root"),
        (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
    )
    return texts.select("block", "id", "twin").join(classes, "twin").drop("twin")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, size: int = 5
) -> DataFrame:
    """Classes of texts that hang together by links of Jaccard similarity ``threshold`` or more.

    The sets compared are those of ``size`` consecutive words. Returns for every
    input row ``key``, class_id (the ``key`` of the class's first stored text),
    is_first (whether this row is that text) and n_links (other texts at the
    threshold or above, exact copies included). A text without words is a class
    of its own; NULL or repeated keys are rows like any other.
    """
    blocks = text_blocks(docs.select(key, text), text)
    rows = materialize(duplicate_rows(blocks, text, threshold, size), "classes")

    def number(row: dict) -> pa.Table:
        keys = unpack(row["payload"])[key]
        return pa.table([pa.array(row["block"] + np.arange(len(keys))), keys], ["id", "key"])

    keys = map_blocks(blocks, number, f"id bigint, key {docs.schema[key].dataType.simpleString()}")
    first = keys.select(F.col("id").alias("root"), F.col("key").alias("class_id"))
    found = rows.join(keys, "id").join(first, "root")
    return found.select(F.col("key").alias(key), "class_id", (F.col("id") == F.col("root")).alias("is_first"), "n_links")


def keep_one_of_each(docs: DataFrame, text: str = "text", threshold: float = 0.8, size: int = 5) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text is the first of its near-duplicate class."""
    blocks = text_blocks(docs, text)
    rows = duplicate_rows(blocks, text, threshold, size)
    later = rows.where("id != root").groupBy("block").agg(F.collect_list("id").alias("later"))

    def keep(row: dict) -> pa.Table:
        table = unpack(row["payload"])
        kept = np.ones(len(table), bool)
        kept[np.array(row["later"] or [], np.int64) - row["block"]] = False
        return table.filter(pa.array(kept))

    return map_blocks(blocks.join(later.hint("shuffle_hash"), "block", "left"), keep, docs.schema)
