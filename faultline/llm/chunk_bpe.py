"""Encode texts with a byte-pair tokenizer by encoding every distinct chunk of a batch once.

A rolling hash of eight bytes marks where chunks end, so a passage is cut alike
in every document, and a chunk is encoded once for all documents of a batch that
share it. A join of two chunks is exact if the tokenizer never builds a token across
it: before white space or punctuation that follows a letter or digit. Any other
join is repaired: the chunk takes in what follows, up to the next exact join, and
is encoded as a whole. Inside a chunk, the parts between exact joins are mostly
single words, which a worker process remembers from chunk to chunk and task to task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from faultline.llm.blocks import pieces, schema_with, set_columns, tidy, utf8
from faultline.llm.hashing import sampled

#: A chunk ends at one position in 2**CHUNK_BITS.
CHUNK_BITS = 8
#: Distinct words that a process remembers; beyond them it keeps those of the latest text.
MOST_KNOWN = 1 << 19
#: Bytes of these words; text without white space or punctuation makes long ones.
MOST_KNOWN_BYTES = 32 << 20
#: Words handed to the tokenizer in one call, and in one text.
AT_ONCE, TOGETHER = 1 << 12, 64
#: Parts ordinary words in such a text.
MARK = "|"


def _classes() -> np.ndarray:
    """For each byte value: 1, it may end a word; 2, it may end punctuation; 4, a word ends before it; 8, both do."""
    byte = np.arange(256)
    space = np.isin(byte, [0x20, *range(0x09, 0x0E)])
    word = np.array([chr(x).isalnum() for x in range(128)] + [False] * 128)
    mark = (byte > 0x20) & (byte < 0x7F) & ~word
    return (word * 1 + mark * 2 + (space | mark) * 4 + space * 8).astype(np.uint8)


CLASSES = _classes()


def take(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``values`` with these starts and sizes, one after another."""
    shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return values[shift + np.arange(len(shift))]


def cut_at(raw: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes between consecutive positions as a column."""
    buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(raw)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, buffers)


class Words:
    """Words with their token ids, as Arrow and numpy arrays: about 20 MB at ``MOST_KNOWN`` ordinary words."""

    def __init__(self):
        self.known = pa.array([], pa.large_binary())
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)


@lru_cache(maxsize=1)
def remembered(path: str) -> Words:
    """The words that this process has encoded with a tokenizer file; later tasks go on with them."""
    return Words()


@lru_cache(maxsize=1)
def loaded(path: str):
    """A tokenizer file, read once for all tasks of this process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ChunkEncoder:
    """A tokenizer file with the words that it has encoded so far."""

    def __init__(self, path: str):
        self.tokenizer = loaded(path)
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = [x.content.encode() for x in added.values()]
        #: An added token that parts the texts beside it and takes nothing from them, and its id.
        alone = (x for x in added.items() if x[1].special and not (x[1].lstrip or x[1].rstrip or x[1].single_word or x[1].normalized))
        self.border = next(((x.content, i) for i, x in alone), None)
        alone = self.ids_of([MARK])[0]
        self.mark = alone[0] if len(alone) == 1 else None
        self.memory = remembered(path)

    def exact_joins(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Positions across which no token reaches, with those where rows begin and end."""
        kind = CLASSES[raw]
        join = np.zeros(len(raw) + 1, bool)
        join[1:-1] = (kind[:-1] & (kind[1:] >> 2)) > 0
        # Letters from U+00C0 to U+00FF, two bytes each, end words too.
        join[2:-1] |= (raw[:-2] == 0xC3) & (raw[1:-1] != 0x97) & (raw[1:-1] != 0xB7) & (kind[2:] >= 4)
        text = raw.tobytes()
        for token in self.added:  # added tokens are found before the text is split
            at = text.find(token)
            while at >= 0:
                join[at + 1 : at + len(token)] = False
                at = text.find(token, at + len(token))
        join[offsets] = True
        return np.flatnonzero(join)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some words and the number of ids of each. Many words to a text take far less time than a text each."""
        if self.border and len(words) > 1:
            token, border = self.border
            texts = [token.join([*words[i : i + TOGETHER], ""]) for i in range(0, len(words), TOGETHER)]
            ids = self.ids_of(texts)[0]
            ends = np.flatnonzero(ids == border)
            if len(ends) == len(words):  # else a word holds that token itself
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        return self.ids_of(words)

    def encode_new(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode_words`` for words as bytes, none of them empty.

        No token reaches across a mark between a letter or digit and white space.
        Words that begin and end so go to the tokenizer as plain text, which it
        reads faster than text that added tokens cut up.
        """
        raw, ends = utf8(words.view(pa.large_string()))
        plain = (CLASSES[raw[ends[:-1]]] & 8 > 0) & (CLASSES[raw[ends[1:] - 1]] & 1 > 0)
        plain[np.searchsorted(ends, np.flatnonzero(raw == ord(MARK)), "right") - 1] = False
        raw, ends = utf8(words.filter(pa.array(plain)).view(pa.large_string()))
        text, count = np.insert(raw, ends[1:], ord(MARK)), len(ends) - 1
        cuts = (ends + np.arange(count + 1))[[*range(0, count, TOGETHER), count]].tolist()
        ids = self.ids_of([text[a:b].tobytes().decode("utf-8", "replace") for a, b in pairwise(cuts)])[0]
        marks = np.flatnonzero(ids == self.mark)
        if self.mark is None or len(marks) != count:  # another character became a mark
            return self.encode_words([x.decode("utf-8", "replace") for x in words.to_pylist()])
        rest = words.filter(pa.array(~plain)).to_pylist()
        more, sizes = self.encode_words([x.decode("utf-8", "replace") for x in rest])
        ids, sizes = np.concatenate([np.delete(ids, marks), more]), np.append(np.diff(marks, prepend=-1) - 1, sizes)
        place = np.where(plain, np.cumsum(plain) - 1, count + np.cumsum(~plain) - 1)
        return take(ids, (np.cumsum(sizes) - sizes)[place], sizes[place]), sizes[place]

    def ids_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of ids of each."""
        lists = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(lists), np.uint32), np.fromiter(map(len, lists), np.int64)

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and the number of ids of each."""
        coded = words.dictionary_encode()
        names, memory = coded.dictionary, self.memory
        found = pc.index_in(names, memory.known)
        unknown = found.is_null()
        new, ids, sizes = names.filter(unknown), [memory.ids], [np.diff(memory.starts)]
        for i in range(0, len(new), AT_ONCE):  # the library's results take far more room than the ids
            more = self.encode_new(new[i : i + AT_ONCE])
            ids.append(more[0])
            sizes.append(more[1])
        place = found.fill_null(0).to_numpy().astype(np.int64)
        place[unknown.to_numpy(zero_copy_only=False)] = len(memory.known) + np.arange(len(new))
        ids, sizes = np.concatenate(ids), np.concatenate(sizes)
        starts = np.cumsum(sizes) - sizes
        known = pa.concat_arrays([memory.known, new])
        if len(known) > MOST_KNOWN or known.nbytes > MOST_KNOWN_BYTES:  # go on with the words at hand
            ids, sizes, known = take(ids, starts[place], sizes[place]), sizes[place], names
            starts, place = np.cumsum(sizes) - sizes, np.arange(len(names))
        memory.known, memory.ids, memory.starts = known, ids, np.append(starts, len(ids))
        place = place[coded.indices.to_numpy()]
        return take(ids, starts[place], sizes[place]), sizes[place]

    def encode(self, column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column, and where each row starts in them (NULL: no ids)."""
        raw, offsets = utf8(column)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        joins = self.exact_joins(raw, offsets)
        used = np.zeros(len(joins), bool)
        used[np.searchsorted(joins, sampled(raw, CHUNK_BITS))] = True
        used[np.searchsorted(joins, offsets)] = True
        ends = joins[used]
        chunks = cut_at(raw, ends).dictionary_encode()

        own, borders = utf8(chunks.dictionary.view(pa.large_string()))
        joins = self.exact_joins(own, borders)
        ids, sizes = self.words(cut_at(own, joins))
        starts = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(joins, borders)]

        chunk = chunks.indices.to_numpy()
        sizes = np.diff(starts)[chunk]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return take(ids, starts[chunk], sizes), before[np.searchsorted(ends, offsets)]


def list_ends(column: pa.Array) -> np.ndarray:
    """Where each row's items start among all items, and where the last end."""
    return np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])


@lru_cache(maxsize=2)
def vocabulary(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ids of a byte-level tokenizer file, one after another, and where each id starts."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [x for x in range(256) if x not in plain]
    byte = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(other)}
    size = tokenizer.get_vocab_size(with_added_tokens=True)
    tokens = [bytes(byte[c] for c in tokenizer.id_to_token(i) or "") for i in range(size)]
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def encode_column(texts: pa.Array, coder: ChunkEncoder) -> pa.ListArray:
    """The token ids of each text, as the tokenizer file gives them without special tokens (NULL: none)."""
    found, starts = coder.encode(texts)
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(found.view(np.int32)))


def decode_column(ids: pa.ListArray, tokenizer: str) -> pa.Array:
    """The text of token ids of a byte-level tokenizer; special tokens appear by name.

    Bytes that form no character become U+FFFD. NULL has no text.
    """
    raw, starts = vocabulary(tokenizer)
    found = ids.flatten().to_numpy()
    sizes = np.diff(starts)[found]
    texts = cut_at(take(raw, starts[found], sizes), np.concatenate([[0], np.cumsum(sizes)])[list_ends(ids)])
    try:
        texts = texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = pa.array([x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.large_string())
    return texts.cast(pa.string())


def encode_texts(
    docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", decoded: str | None = None
) -> DataFrame:
    """Replace ``text`` by an array of token ids; see ``encode_column``.

    ``decoded`` names a further column for the text that the ids decode to.
    Input columns of these names are replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (x for batch in batches for x, _ in pieces(batch, utf8(batch.column(text))[1], 1 << 20))
        coder = ChunkEncoder(tokenizer)
        for batch in texts:
            new = {ids: encode_column(batch.column(text), coder)}
            if decoded:
                new[decoded] = decode_column(new[ids], tokenizer)
            yield from set_columns(pa.Table.from_batches([batch]).drop_columns([text]), new).to_batches()

    added = f"`{ids}` array<int>" + (f", `{decoded}` string" if decoded else "")
    return docs.mapInArrow(tidy(run), schema_with(docs.drop(text), added))
