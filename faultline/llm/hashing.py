"""Hashes of all windows of a sequence, by numpy.

A window's hash is a polynomial in a fixed odd base over 64-bit integers. It
depends on the window's content alone, so it can be compared between tasks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all its bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: One random-looking odd number for each byte value.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


@lru_cache(maxsize=8)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    inverse = pow(BASE, -1, 1 << 64)
    up, down = np.full(n, BASE, np.uint64), np.full(n, inverse, np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _room(n: int) -> int:
    return 1 << max(16, int(n).bit_length())


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end) of ``codes``; bytes or 64-bit numbers; starts and ends must ascend.

    Works through the sequence in pieces, so memory follows the spans, not the sequence.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        lo = int(starts[first])
        last = max(int(np.searchsorted(ends, lo + 2 * PIECE, "right")), first + 1)
        hi = int(ends[last - 1])
        up, down = powers(_room(hi - lo + 1))
        part = codes[lo:hi]
        part = BYTE_CODES[part] if part.dtype == np.uint8 else part
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(part * up[: hi - lo], out=total[1:])
        a = starts[first:last] - lo
        out[first:last] = (total[ends[first:last] - lo] - total[a]) * down[a]
        first = last
    return mix(out)


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the windows of ``length`` at every position where one fits."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, np.uint64)
    up, down = powers(_room(PIECE + length))
    for lo in range(0, n, PIECE):
        hi = min(n, lo + PIECE)
        part = codes[lo : hi + length - 1]
        part = BYTE_CODES[part] if part.dtype == np.uint8 else part
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=total[1:])
        out[lo:hi] = mix((total[length:] - total[:-length]) * down[: hi - lo])
    return out


def sampled(raw: np.ndarray, bits: int) -> np.ndarray:
    """Positions whose next eight bytes hash to zero; one in 2**bits of all."""
    found = [np.zeros(0, np.int64)]
    for shift in range(min(8, max(0, len(raw) - 7))):
        grams = raw[shift : shift + (len(raw) - shift) // 8 * 8].view(np.uint64)
        hit = np.flatnonzero((grams * np.uint64(BASE)) >> np.uint64(64 - bits) == 0)
        found.append(hit * 8 + shift)
    return np.sort(np.concatenate(found))
