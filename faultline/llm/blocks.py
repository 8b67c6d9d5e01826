"""Documents in blocks of a few megabytes, and keys that several blocks share.

The deduplication operators look at every position of every text. One Spark
row per position would cost far more than the texts themselves, so documents
are packed into blocks (one row each, holding an Arrow table), tasks work on a
block with numpy, and only sorted 64-bit keys are shuffled.

The blocks are written once to the shared checkpoint folder. Later passes meet
the same blocks whatever the cluster looks like by then.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline.storage import materialize

BLOCK_BYTES = 4 << 20
#: Text bytes whose keys share a bucket, so that a bucket fits a task at any size of the corpus.
BUCKET_BYTES = 64 << 20

BLOCK_SCHEMA = "block bigint, n_bytes bigint, payload binary"


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``work`` for ``mapInArrow``, which gives freed memory back to the machine when a task ends.

    Python workers outlive their tasks. What they hold on to is missing in the
    next job, whose tasks may need it elsewhere.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
            if trim:
                trim(0)

    return run


def pack(table: pa.Table | pa.RecordBatch) -> bytes:
    """An Arrow table as compressed bytes."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def unpack(payload: bytes) -> pa.Table:
    """The table that ``pack`` made."""
    with pa.ipc.open_stream(payload) as reader:
        return reader.read_all()


def utf8(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each row starts in them (NULL: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Consecutive rows of a batch that together span at most ``most`` (or one row), and how much they span.

    ``offsets`` says where each row's bytes or items start. Arrow batches hold
    thousands of texts; smaller pieces keep a task's memory small.
    """
    first = 0
    while first < batch.num_rows:
        last = max(int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1, first + 1)
        yield batch.slice(first, last - first), int(offsets[last] - offsets[first])
        first = last


def text_blocks(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write the documents as blocks with all their columns; see the module's description.

    Columns: block (the number of its first row; the next rows have the next
    numbers), n_bytes (of text), payload (for ``unpack``). Numbers ascend in the
    order in which the documents are stored. A document longer than ``block_bytes`` is a block of its own.
    """
    at = docs.columns.index(text)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for piece, size in pieces(batch, utf8(batch.column(at))[1], block_bytes):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([size]), pa.array([pack(piece)], pa.binary())],
                    ["block", "n_bytes", "payload"],
                )
                number += piece.num_rows

    return materialize(docs.mapInArrow(tidy(split), BLOCK_SCHEMA), "blocks")


def bucket_count(blocks: DataFrame) -> int:
    """Key buckets for these blocks: several for each shuffle partition, and none too large for a task."""
    size = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    return max(4 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different rows of ``keys`` in order, where each row went, and how often each occurs."""
    order = np.lexsort(keys.T[::-1])
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    at = np.empty(len(keys), np.int64)
    at[order] = np.cumsum(new) - 1
    return keys[new], at, np.diff(np.append(np.flatnonzero(new), len(keys)))


def shared_keys(
    blocks: DataFrame, keys: Callable[[dict], np.ndarray], name: str, buckets: int
) -> DataFrame:
    """Add a column ``name`` that says which keys of a block also lie in another block.

    ``keys`` gets a row of ``blocks`` as a dict and returns an array of uint64
    with one row per key and one or two columns; what the second column holds is
    the key's value. ``key_flags`` reads the new column. Each block sends a row
    once however often it has it, so a key that fills a third of the corpus
    costs a few bytes per block.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                mine = distinct(keys(row))[0]
                cuts = np.concatenate([[0], np.searchsorted(mine[:, 0], edges), [len(mine)]])
                used = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(used, pa.int32()),
                        pa.array([row["block"]] * len(used), pa.int64()),
                        pa.array(np.diff(cuts)[used], pa.int32()),
                        pa.array([mine[cuts[b] : cuts[b + 1]].tobytes() for b in used], pa.binary()),
                    ],
                    ["bucket", "block", "n", "keys"],
                )

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        sizes = group["n"].to_numpy()
        every = np.frombuffer(b"".join(group["keys"].to_pylist()), np.uint64).reshape(sizes.sum(), -1)
        rows, at, count = distinct(every)
        first = np.full(len(rows), len(every))
        np.minimum.at(first, at, np.arange(len(every)))
        _, key, values = distinct(rows[:, :1])
        flags = np.stack([count[at] > 1, values[key][at] > 1, first[at] < np.arange(len(every))])
        bits = [np.packbits(x).tobytes() for x in np.split(flags, np.cumsum(sizes)[:-1], axis=1)]
        return group.select(["block", "bucket", "n"]).append_column("bits", pa.array(bits, pa.binary()))

    found = (
        blocks.mapInArrow(tidy(send), "bucket int, block bigint, n int, keys binary")
        .groupBy("bucket")
        .applyInArrow(compare, "block bigint, bucket int, n int, bits binary")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "bits"))).alias(name))
    )
    return blocks.join(materialize(found, "flags").hint("shuffle_hash"), "block", "left")


def key_flags(keys: np.ndarray, flags: list[dict] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of a block's keys, given as to ``shared_keys``, what that found out.

    First, whether the row also stands anywhere else, in this block or another;
    then, whether its key also occurs with another value; last, whether the row
    also stands before, in this block or an earlier one.
    """
    if not len(keys):
        return np.zeros(0, bool), np.zeros(0, bool), np.zeros(0, bool)
    _, at, count = distinct(keys)
    bits = [np.unpackbits(np.frombuffer(x["bits"], np.uint8), count=3 * x["n"]).reshape(3, -1) for x in flags]
    elsewhere, other, earlier = np.concatenate(bits, axis=1).astype(bool)
    first = np.full(len(count), len(keys))
    np.minimum.at(first, at, np.arange(len(keys)))
    return (elsewhere | (count > 1))[at], other[at], earlier[at] | (first[at] < np.arange(len(keys)))


def map_blocks(blocks: DataFrame, work: Callable[[dict], pa.Table], schema) -> DataFrame:
    """Apply ``work`` to every block (a row as a dict) and return the rows of all its tables."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from work(batch.slice(i, 1).to_pylist()[0]).to_batches()

    return blocks.mapInArrow(tidy(run), schema)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window of ``length`` that starts at one of ``starts``."""
    edge = np.zeros(size + 1, np.int32)
    edge[starts] += 1
    edge[starts + length] -= 1
    return np.cumsum(edge[:-1], dtype=np.int32) > 0


def set_columns(table: pa.Table, new: dict[str, pa.Array]) -> pa.Table:
    """The table with these columns at its end; columns of the same names, in any case, go."""
    names = {x.lower() for x in new}
    keep = [i for i, x in enumerate(table.column_names) if x.lower() not in names]
    return pa.Table.from_arrays(
        [table.column(i) for i in keep] + list(new.values()), [table.column_names[i] for i in keep] + list(new)
    )


def schema_with(df: DataFrame, new: str) -> StructType:
    """The Spark schema of ``set_columns`` applied to a table of ``df``."""
    added = StructType.fromDDL(new)
    names = {x.name.lower() for x in added}
    return StructType([x for x in df.schema if x.name.lower() not in names] + added.fields)


def strings(rows: list[bytes | None]) -> pa.Array:
    """UTF-8 byte strings as a string column."""
    return pa.array(rows, pa.binary()).view(pa.string())
