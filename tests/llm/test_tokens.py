"""Token ids, their files and sequences, compared with the tokenizers library."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from faultline.llm import chunk_bpe, range_coder
from faultline.llm.chunk_bpe import ChunkEncoder, encode_texts
from faultline.llm.id_files import read_id_files, write_id_files
from faultline.llm.packing import pack_documents, plan
from .conftest import rows


def encoded(path: str, texts: list) -> list[list[int]]:
    return [x.ids for x in Tokenizer.from_file(path).encode_batch([x or "" for _, x in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(docs, texts, tokenizers, name):
    want = [(k, x) for (k, _), x in zip(texts, encoded(f"{tokenizers}/{name}", texts), strict=True)]
    assert rows(encode_texts(docs, f"{tokenizers}/{name}"), "doc_id", "ids") == sorted(want, key=repr)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encoded_together(tokenizers, name, monkeypatch):
    coder = ChunkEncoder(f"{tokenizers}/{name}")
    words = [f" word{i}" for i in range(200)] + ["", "é", "(Zoë", "\u0301a"]
    for some in (words, [*words, f"a{coder.border[0]}b"]):
        ids, sizes = coder.encode_words(some)
        want = encoded(f"{tokenizers}/{name}", [*enumerate(some)])
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want
    # A process that may remember few words goes on with those of the latest text.
    monkeypatch.setattr(chunk_bpe, "MOST_KNOWN", 3)
    for text in ("one two three four five", "four five six seven"):
        ids, _ = coder.encode(pa.array([text]))
        assert ids.tolist() == encoded(f"{tokenizers}/{name}", [(0, text)])[0]
        assert len(coder.memory.known) == len(text.split())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ordinary_words_are_encoded_as_plain_text(tokenizers, name, monkeypatch):
    coder, given = ChunkEncoder(f"{tokenizers}/{name}"), []
    ids_of = coder.ids_of
    monkeypatch.setattr(coder, "ids_of", lambda texts: given.extend(texts) or ids_of(texts))
    text = " ".join(f"ordinary{i}" for i in range(200))
    assert coder.encode(pa.array([text]))[0].tolist() == encoded(f"{tokenizers}/{name}", [(0, text)])[0]
    assert 0 < len(given) < 10 and not any(coder.border[0] in x for x in given)
    # Other words keep their places among these, also if no mark can part them.
    words = [" one", "|", " a|b", "two", "\nThree", " é", ",", " 12", f" {coder.border[0]}x", " last"]
    for mark in (coder.mark, None):
        coder.mark = mark
        ids, sizes = coder.encode_new(pa.array([x.encode() for x in words], pa.large_binary()))
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == encoded(f"{tokenizers}/{name}", [*enumerate(words)])


def test_byte_level_ids_decode_to_the_text(docs, texts, tokenizers):
    got = encode_texts(docs, f"{tokenizers}/byte_bpe_50k.json", decoded="back")
    assert rows(got, "doc_id", "back") == sorted(((k, x or "") for k, x in texts), key=repr)


@pytest.mark.parametrize("ids", [[], [5], [(1 << 20) - 1] * 3000, list(range(0, 1 << 20, 7)), list(range(5000)), [i * i % 977 for i in range(9000)]])
def test_range_coder_round_trip(ids):
    coded = range_coder.encode(np.array(ids, np.uint32))
    assert range_coder.decode(coded).tolist() == ids


def test_range_coder_refuses_ids_beyond_its_limit():
    with pytest.raises(ValueError, match="too large"):
        range_coder.encode(np.array([1 << 20], np.uint32))


def test_coded_ids_are_smaller_than_zstandard_makes_them():
    ids = np.random.default_rng(1).zipf(1.3, 200_000).clip(1, 40_000).astype(np.uint32)
    coded = range_coder.encode(ids)
    size = sum(len(x) for x in coded.values() if isinstance(x, bytes))
    assert size < len(zstandard.compress(ids.astype("<u2").tobytes()))


def test_a_damaged_block_is_noticed():
    coded = range_coder.encode(np.arange(3000, dtype=np.uint32))
    coded["words"] = coded["words"][:100] + bytes([coded["words"][100] ^ 1]) + coded["words"][101:]
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode(coded)


def test_id_files_round_trip(spark, docs, texts, tokenizers, scratch):
    path = f"{tokenizers}/word_bpe_49k.json"
    write_id_files(docs, f"{scratch}/ids", path)
    got = read_id_files(spark, f"{scratch}/ids").orderBy("start").collect()
    keys = [r.doc_id for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    sizes = [r.n_tokens for r in got]
    assert [r.start for r in got] == [sum(sizes[:i]) for i in range(len(sizes))]
    want = [(k, [*x, 1]) for (k, _), x in zip(texts, encoded(path, texts), strict=True)]
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("sizes", [[1], [2048], [2049, 5], [3000, 100, 100, 1900, 1500], list(range(1, 3000, 7)), [1100] * 9])
def test_plan_places_every_token_once(sizes):
    doc, start, length, sequence, offset, lengths = plan(np.array(sizes))
    pieces, places = defaultdict(list), defaultdict(list)
    for d, s, n, q, o in zip(doc, start, length, sequence, offset, strict=True):
        pieces[d].append((s, n))
        places[q].append((o, n))
    whole = lambda spans: sum(n for _, n in spans) if all(a + n == b for (a, n), (b, _) in zip(sorted(spans), sorted(spans)[1:], strict=False)) and min(spans)[0] == 0 else None
    assert [whole(pieces[i]) for i in range(len(sizes))] == sizes
    used = [whole(places[i]) for i in range(len(lengths))]
    assert sum(a != b for a, b in zip(used, lengths, strict=True)) <= 1 and all(a <= b for a, b in zip(used, lengths, strict=True))


def test_packed_ids_are_the_documents(docs, texts, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    packed = pack_documents(docs.where("doc_id <> 7"), path).orderBy("doc_id", "start").collect()
    got = defaultdict(list)
    for r in packed:
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == {k: [*x, 1] for (k, _), x in zip(texts, encoded(path, texts), strict=True) if k not in (None, 7)}


def test_empty_tables(spark, no_docs, tokenizers, scratch):
    path = f"{tokenizers}/word_bpe_49k.json"
    write_id_files(no_docs, f"{scratch}/ids", path)
    assert read_id_files(spark, f"{scratch}/ids").count() == 0
    assert pack_documents(no_docs, path).count() == encode_texts(no_docs, path).count() == 0
