"""Words of many texts at once, as Arrow arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faultline.llm.blocks import utf8

#: Which byte stands for which when terms are compared: capitals become small letters, other ASCII marks become gaps.
#: Bytes of characters beyond ASCII stay as they are.
TERM_BYTES = np.full(256, 32, np.uint8)
TERM_BYTES[128:] = np.arange(128, 256)
for kind in (b"0123456789", b"abcdefghijklmnopqrstuvwxyz"):
    TERM_BYTES[list(kind)] = list(kind)
    TERM_BYTES[list(kind.upper())] = list(kind)


def split_words(texts: pa.Array | pa.ChunkedArray, mapped: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in one array, and where each text's words start in it (one more entry at the end).

    Words are runs of anything but ASCII white space; NULL has none. ``mapped``
    replaces bytes beforehand (see ``TERM_BYTES``).
    """
    raw, offsets = utf8(texts)
    if mapped is not None:
        raw = mapped[raw]
    rows = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(raw))
    lists = pc.ascii_split_whitespace(rows)
    words = lists.flatten()
    full = np.asarray(pc.greater(pc.binary_length(words), 0))
    before = np.concatenate(([0], np.cumsum(full)))
    return words.filter(pa.array(full)), before[np.asarray(lists.offsets)]
