"""Terms of Arrow text columns: maximal runs of bytes of one class, A-Z lowered.

Terms keep their spelling, so looking them up in a vocabulary is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from audiencelens.llm.words import text_bytes

LETTERS = np.array([97 <= b < 123 or 65 <= b < 91 or b >= 128 for b in range(256)])
LETTERS_AND_DIGITS = LETTERS | np.array([48 <= b < 58 for b in range(256)])

_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += 32


@dataclass
class Terms:
    """Terms of several texts: their lowered bytes, byte spans and, for each text,
    the number of its first term (with the total at the end)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def places(self, vocabulary: pa.Array, letters: int | None = None) -> np.ndarray:
        """Each term's place in the vocabulary (of large_binary), or -1. With
        ``letters``, only that many first characters of a term are looked up."""
        if not len(self.start):
            return np.zeros(0, np.int64)
        end = self.end
        if letters is not None:
            heads = np.flatnonzero(np.append((self.data & 0xC0) != 0x80, [True] * letters))
            end = np.minimum(end, heads[np.searchsorted(heads, self.start) + letters])
        # Terms and the gaps between them are neighbouring strings of one buffer.
        offsets = np.stack([self.start, end], axis=1).ravel().astype(np.int64)
        strings = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        )
        return pc.index_in(strings, vocabulary).fill_null(-1).to_numpy()[::2].astype(np.int64)


def terms(texts: pa.Array, inside: np.ndarray) -> Terms:
    """The terms of the texts; null counts as empty. ``inside`` says for each byte
    whether terms hold it."""
    data, offsets = text_bytes(texts)
    padded = np.zeros(len(data) + 2, bool)
    padded[1:-1] = own = inside[data]
    begins, ends = own & ~padded[:-2], own & ~padded[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[cuts] = own[cuts]
    ends[cuts - 1] = own[cuts - 1]
    start = np.flatnonzero(begins)
    return Terms(_LOWERED[data], start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))
