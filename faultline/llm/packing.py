"""Pack tokenized documents into training sequences of several lengths.

1. Documents are cut into full windows of the longest length; what is left of
   each, or the whole document if shorter, goes to the tier of the smallest
   length that holds it.
2. Remainders of the longest tier get a window each. Its gap is filled exactly
   from the shorter tiers, shortest documents first, cutting the last one.
3. What then remains of each shorter tier is packed into full sequences of the
   tier's own length, and the tiers' ends into the fewest longer ones.
4. Sequences are dealt to step groups of equal numbers of tokens.

Documents are packed some megabytes at a time. Only the last sequence of these
can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from faultline.llm.blocks import pieces, tidy, utf8
from faultline.llm.chunk_bpe import ChunkEncoder

TIERS = (256, 512, 1024, 2048)
#: Tokens of one training step.
STEP_TOKENS = 1 << 16
COLUMNS = (
    "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "sequence_length int, step_group bigint"
)


def plan(sizes: np.ndarray, tiers: tuple[int, ...] = TIERS) -> tuple[np.ndarray, ...]:
    """Where the tokens of documents with these sizes go.

    Returns for each piece its document, start, length, sequence and offset, and
    for each sequence its length: a tier's, or the longest with padding.
    """
    longest = tiers[-1]
    full, rest = sizes // longest, sizes % longest
    doc = np.repeat(np.arange(len(sizes)), full)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)) * longest
    pieces = [(doc, start, np.full(len(doc), longest), np.arange(len(doc)), np.zeros(len(doc), np.int64))]
    lengths = [np.full(len(doc), longest)]

    # The longest remainders get windows, as many as the others can fill up.
    order = np.argsort(-rest, kind="stable")
    order = order[rest[order] > 0]
    size = rest[order]
    gaps, others = np.cumsum(longest - size), size.sum() - np.cumsum(size)
    own = int(((size > tiers[-2]) & (gaps <= others)).sum())
    windows = len(doc) + np.arange(own)
    pieces.append((order[:own], full[order[:own]] * longest, size[:own], windows, np.zeros(own, np.int64)))
    lengths.append(np.full(own, longest))

    # The others form a stream, shortest first, that runs through the gaps and then through the tiers' sequences.
    order, size = order[own:][::-1], size[own:][::-1]
    ends = np.cumsum(size)
    gap = longest - rest[pieces[1][0]]
    left = int(size.sum() - gap.sum())
    tier = np.minimum(np.searchsorted(tiers, size), len(tiers) - 1)
    beyond = np.minimum(size, np.maximum(ends - gap.sum(), 0))  # of each document, what the gaps leave over
    counts = np.bincount(tier, beyond, len(tiers)).astype(np.int64) // tiers
    slots = np.repeat(tiers, counts)
    left -= int(slots.sum())
    tail = []
    for length in reversed(tiers):
        tail += [length] * (left // length)
        left %= length
    tail += [longest] * (left > 0)
    slots = np.concatenate([slots, tail]).astype(np.int64)
    sequence = np.concatenate([windows, len(doc) + own + np.arange(len(slots))])
    lengths.append(slots)
    room = np.concatenate([gap, slots])
    offset = np.concatenate([longest - gap, np.zeros(len(slots), np.int64)])
    room_ends = np.cumsum(room)
    cuts = np.unique(np.concatenate([[0], ends, room_ends[room_ends < size.sum()]]))
    a, b = cuts[:-1], cuts[1:]
    which, where = np.searchsorted(ends, a, "right"), np.searchsorted(room_ends, a, "right")
    begin = full[order[which]] * longest + a - (ends - size)[which]
    pieces.append((order[which], begin, b - a, sequence[where], offset[where] + a - (room_ends - room)[where]))
    return *(np.concatenate(x).astype(np.int64) for x in zip(*pieces, strict=True)), np.concatenate(lengths)


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 1
) -> DataFrame:
    """Pack all documents, each closed by ``end_id``, into sequences of 256 to 2,048 tokens.

    Returns one row per piece of a document: ``key``, start (its document's ids
    before it), length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id, offset in the sequence, sequence_length and step_group. Every
    id lies in exactly one piece. NULL and empty texts consist of ``end_id``;
    NULL or repeated keys are documents of their own; other columns are dropped.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = TaskContext.get().partitionId() << 32
        texts = (x for batch in batches for x, _ in pieces(batch, utf8(batch.column(1))[1]))
        coder = ChunkEncoder(tokenizer)
        for batch in texts:
            ids, starts = coder.encode(batch.column(1))
            ids = np.insert(ids, starts[1:], end_id).astype("<u4")
            starts = starts + np.arange(len(starts))
            sizes = np.diff(starts)
            doc, start, length, sequence, offset, lengths = plan(sizes)
            by_length = np.argsort(-lengths, kind="stable")
            group = np.empty(len(lengths), np.int64)
            group[by_length] = (np.cumsum(lengths[by_length]) - 1) // STEP_TOKENS
            raw, begin = ids.tobytes(), 4 * (starts[doc] + start)
            own = [raw[a:b] for a, b in zip(begin.tolist(), (begin + 4 * length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(doc)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(own, pa.binary()),
                    pa.array(sizes[doc]),
                    pa.array(before + sequence),
                    pa.array(offset),
                    pa.array(lengths[sequence], pa.int32()),
                    pa.array(before + group[sequence]),
                ],
                [key, *(x.split()[0] for x in COLUMNS.split(", "))],
            )
            before += len(lengths)

    return docs.select(key, text).mapInArrow(tidy(run), f"`{key}` {kind}, {COLUMNS}")
