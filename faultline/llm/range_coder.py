"""A range coder for token ids that codes thousands of blocks side by side.

Every block starts from the same model and can be decoded alone, so numpy codes
the n-th id of all blocks in one step. The model predicts one id from the last
two ids (order 2), one from the last id (order 1), and any id by how often it
occurs in the whole segment (order 0; these counts are stored with the blocks).
How far orders 2 and 1 are trusted follows their hits in the block. The mixed
prediction is the interval that the coder narrows.

Divisions are between integers that a double holds exactly, and their quotients
are too small to be rounded up, so a file reads the same on every machine.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 1024
#: Ids must be smaller.
MOST_IDS = 1 << 20
SLOT_BITS = 9
#: The coder divides its interval into 2**PART_BITS parts; trust is given in 2**TRUST_BITS.
PART_BITS, TRUST_BITS = 24, 16
FINE = PART_BITS - TRUST_BITS
#: Trust that a prediction tends to after hits and after misses, and the most that both may have together.
SURE, UNSURE, MOST_TRUST = 56000, 200, 61440
U = np.uint64
LEAST_WIDTH = U(1 << 32)


class Frequencies:
    """Order 0: the shares of all ids that occur, which add up to 2**bits."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        self.ids = ids.astype(np.uint32)
        self.bits = max(TRUST_BITS, (2 * len(ids)).bit_length())
        if self.bits > PART_BITS - 4:
            raise ValueError(f"{len(ids)} different token ids are too many for one segment")
        room, counts = (1 << self.bits) - len(ids), counts.astype(np.int64)
        shares = 1 + counts * room // max(1, counts.sum())
        if len(ids):
            shares[np.argmax(counts)] += (1 << self.bits) - shares.sum()
        self.borders = np.concatenate([[0], np.cumsum(shares)]).astype(U)
        #: Two bytes are enough for the places of most segments' ids, and twice as many blocks then fit the processor's cache.
        self.kind = np.uint16 if len(ids) <= 1 << 16 else np.uint32
        self.symbols = np.repeat(np.arange(len(ids), dtype=self.kind), shares)


class Model:
    """The predictions for the next id of each block."""

    def __init__(self, blocks: int, frequencies: Frequencies):
        self.borders, self.scale = frequencies.borders, U(frequencies.bits - FINE)
        self.slots = np.arange(blocks, dtype=np.int64) << SLOT_BITS
        self.after = np.zeros((2, blocks << SLOT_BITS), frequencies.kind)
        self.trust = np.full((2, blocks), 4000, np.int32)
        self.last, self.mixed = np.zeros(blocks, np.uint32), np.zeros(blocks, np.uint32)

    def predict(self) -> None:
        """Set the two predicted ids and the borders of their parts of the interval."""
        one = self.last.astype(np.uint32) * np.uint32(0x9E3779B1)
        two = (one ^ self.mixed) * np.uint32(0x85EBCA6B)
        self.mixed = one >> np.uint32(7)
        self.slot = [self.slots + (x >> np.uint32(32 - SLOT_BITS)) for x in (two, one)]
        self.guess = [self.after[k].take(self.slot[k], mode="clip") for k in (0, 1)]
        first = self.trust[0]
        second = first + ((MOST_TRUST - first) * (self.trust[1] >> 2) >> (TRUST_BITS - 2))
        self.first, self.second = first.astype(U) << U(FINE), second.astype(U) << U(FINE)
        self.rest = ((1 << TRUST_BITS) - second).astype(U)

    def interval(self, now: np.ndarray, two: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the part of each outcome: the order-2 guess, the order-1 guess, or an id by order 0."""
        place = now.astype(np.intp)
        start = self.second + (self.rest * self.borders.take(place, mode="clip") >> self.scale)
        end = self.second + (self.rest * self.borders.take(place + 1, mode="clip") >> self.scale)
        np.copyto(start, self.first, where=one)
        np.copyto(end, self.second, where=one)
        np.copyto(start, U(0), where=two)
        np.copyto(end, self.first, where=two)
        end -= start
        return start, end

    def learn(self, now: np.ndarray, two: np.ndarray, one: np.ndarray) -> None:
        """Take in the ids that came; order 1 is judged only where order 2 was wrong."""
        for k, hit in enumerate((two, one)):
            self.after[k][self.slot[k]] = now
            change = hit * np.int32(SURE - UNSURE)
            change += np.int32(UNSURE)
            change -= self.trust[k]
            change >>= 4
            if k:
                change *= ~two
            self.trust[k] += change
        self.last = now


def encode(ids: np.ndarray) -> dict[str, bytes | int]:
    """Code ids below ``MOST_IDS`` in blocks of ``BLOCK``.

    Returns their number, the order-0 counts, and the blocks' checksums, sizes in 16-bit words and words.
    """
    n = len(ids)
    if n and ids.max() >= MOST_IDS:
        raise ValueError(f"token id {ids.max()} is too large, the limit is {MOST_IDS - 1}")
    counts = np.bincount(ids, minlength=1)
    present = np.flatnonzero(counts)
    frequencies = Frequencies(present, counts[present])
    symbol = np.zeros(len(counts), np.uint32)
    symbol[present] = np.arange(len(present))
    count = -(-n // BLOCK)
    whole = np.zeros(count * BLOCK, np.uint32)
    whole[:n] = symbol[ids]
    by_block = whole.reshape(count, BLOCK)
    by_step = np.ascontiguousarray(by_block.astype(frequencies.kind).T)
    model = Model(count, frequencies)
    low, width = np.zeros(count, U), np.full(count, (1 << 48) - 1, U)
    words = np.zeros((2 * BLOCK + 3) * count, np.uint32)  # the n-th words of all blocks lie side by side
    at = np.arange(count)

    def shift(who: np.ndarray) -> None:
        lows, place = low[who], at[who]
        words[place] = lows >> U(32)  # a 17th bit is carried on below
        at[who] = place + count
        low[who] = (lows & U(0xFFFFFFFF)) << U(16)
        width[who] <<= U(16)

    for now in by_step:
        model.predict()
        two, one = now == model.guess[0], now == model.guess[1]
        start, share = model.interval(now, two, one)
        width >>= U(PART_BITS)
        low += width * start
        width *= share
        while len(who := np.flatnonzero(width < LEAST_WIDTH)):
            shift(who)
        model.learn(now, two, one)
    for _ in range(3):
        shift(np.arange(count))
    used = at // max(1, count)
    words = np.ascontiguousarray(words.reshape(2 * BLOCK + 3, count)[: used.max(initial=0)].T)
    flat = words.reshape(-1)
    over = np.flatnonzero(flat >> np.uint32(16))
    while len(over):
        flat[over] &= np.uint32(0xFFFF)
        over -= 1
        flat[over] += np.uint32(1)
        over = over[flat[over] > 0xFFFF]
    inside = np.arange(words.shape[1]) < used[:, None]
    return {
        "n": n,
        "counts": zlib.compress(np.stack([np.diff(present, prepend=0), counts[present]]).astype("<u4").tobytes()),
        "checksums": np.array([zlib.crc32(x) for x in by_block], "<u4").tobytes(),
        "sizes": used.astype("<u2").tobytes(),
        "words": words[inside].astype("<u2").tobytes(),
    }


def decode(coded: dict[str, bytes | int]) -> np.ndarray:
    """The ids that ``encode`` coded. Raises ValueError if a block's checksum doesn't match."""
    sizes = np.frombuffer(coded["sizes"], "<u2").astype(np.int64)
    count = len(sizes)
    if not count:
        return np.zeros(0, np.uint32)
    steps, counts = np.frombuffer(zlib.decompress(coded["counts"]), "<u4").reshape(2, -1)
    frequencies = Frequencies(np.cumsum(steps), counts)
    source = np.append(np.frombuffer(coded["words"], "<u2").astype(U), np.zeros(2 * BLOCK, U))
    at = np.cumsum(sizes) - sizes
    model = Model(count, frequencies)
    code = source[at] << U(32) | source[at + 1] << U(16) | source[at + 2]
    at += 3
    width = np.full(count, (1 << 48) - 1, U)
    by_step = np.zeros((BLOCK, count), frequencies.kind)

    def shift(who: np.ndarray) -> None:
        place = at[who]
        code[who] = code[who] << U(16) | source.take(place, mode="clip")
        at[who] = place + 1
        width[who] <<= U(16)

    for step in range(BLOCK):
        model.predict()
        width >>= U(PART_BITS)
        value = np.minimum((code / width).astype(U), U((1 << PART_BITS) - 1))
        two = value < model.first
        one = (value < model.second) & ~two
        inside = np.maximum(value, model.second) - model.second + U(1)
        place = ((inside << model.scale) - U(1)) / model.rest
        now = frequencies.symbols.take(place.astype(np.intp), mode="clip")
        np.copyto(now, model.guess[1], where=one)
        np.copyto(now, model.guess[0], where=two)
        one = now == model.guess[1]
        start, share = model.interval(now, two, one)
        code -= width * start
        width *= share
        while len(who := np.flatnonzero(width < LEAST_WIDTH)):
            shift(who)
        model.learn(now, two, one)
        by_step[step] = now
    by_block = np.ascontiguousarray(by_step.T).astype(np.uint32)
    wrong = np.flatnonzero(np.array([zlib.crc32(x) for x in by_block], np.uint32) != np.frombuffer(coded["checksums"], "<u4"))
    if len(wrong):
        raise ValueError(f"{len(wrong)} blocks of token ids are damaged, the first is block {wrong[0]}")
    return frequencies.ids[by_block.ravel()[: coded["n"]]]
