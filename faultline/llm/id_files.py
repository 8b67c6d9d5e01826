"""Files of token ids: sorted by document, range-coded in checksummed blocks.

A file is a Parquet table whose rows are segments of whole documents:

- part, first: the file's place in the order, and the ids of the file before the segment;
- keys, lengths: the segment's documents and their numbers of ids;
- n, counts, checksums, sizes, words: the ids as ``range_coder`` codes them.

Segments are read independently, so a large file is shared among tasks and a
damaged block is noticed without reading the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import range_coder
from faultline.llm.blocks import pieces, tidy, utf8
from faultline.llm.chunk_bpe import ChunkEncoder

#: Text bytes of a segment.
SEGMENT_BYTES = 12 << 20
CODED = "n bigint, counts binary, checksums binary, sizes binary, words binary"


def write_id_files(
    docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 1
) -> None:
    """Encode all texts, close each with ``end_id`` and write the ids to ``path`` in ascending order of ``key``.

    NULL keys come first, rows with equal keys stay side by side, and a NULL
    text has only its ``end_id``. Columns other than these two are not written.
    Ids must be below 2**20, else the job fails.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        texts = (x for batch in batches for x, _ in pieces(batch, utf8(batch.column(1))[1], SEGMENT_BYTES))
        coder = ChunkEncoder(tokenizer)
        for batch in texts:
            ids, starts = coder.encode(batch.column(1))
            coded = range_coder.encode(np.insert(ids, starts[1:], end_id))
            lists = [batch.column(0), pa.array(np.diff(starts) + 1)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part]),
                    pa.array([before]),
                    *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists),
                    *(pa.array([x]) for x in coded.values()),
                ],
                ["part", "first", "keys", "lengths", *coded],
            )
            before += coded["n"]

    wanted = docs.select(F.col(key), F.col(text))
    spread = F.xxhash64(F.col(text))  # lets a key with very many rows fill several files
    (
        wanted.repartitionByRange(F.col(key), spread)
        .sortWithinPartitions(key)
        .mapInArrow(tidy(run), f"part bigint, first bigint, keys array<{kind}>, lengths array<bigint>, {CODED}")
        .write.parquet(path)
    )


def read_id_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document of ``write_id_files``: ``key``, start, n_tokens and ids.

    start counts the ids of all documents before it; ids are little-endian
    unsigned 32-bit integers. Raises an error if a block is damaged.
    """
    segments = spark.read.parquet(path)
    kind = segments.schema["keys"].dataType.elementType.simpleString()
    sizes = segments.groupBy("part").agg(F.sum("n").alias("n")).collect()  # one row per file
    total, starts = 0, {}
    for part, n in sorted(map(tuple, sizes)):
        starts[part], total = total, total + n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                part, first, lengths, *coded = (row.column(x)[0].as_py() for x in ("part", "first", "lengths", *names))
                keys = row.column("keys").flatten()
                ids = range_coder.decode(dict(zip(names, coded, strict=True))).astype("<u4")
                ends = np.concatenate([[0], np.cumsum(lengths)])
                texts = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(keys), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(ends[:-1] + first + starts[part]), pa.array(lengths), texts.cast(pa.binary())],
                    [key, "start", "n_tokens", "ids"],
                )

    names = ["n", "counts", "checksums", "sizes", "words"]
    return segments.mapInArrow(tidy(run), f"`{key}` {kind}, start bigint, n_tokens bigint, ids binary")
