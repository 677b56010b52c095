"""Vectorised words, word hashes and shingles of Arrow text columns.

Words are maximal runs of bytes other than ASCII white space, with A-Z lowered.
Every function works on the concatenated UTF-8 bytes of many texts at once, so
the cost per text is small and very long texts need no special care.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_POWER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def place_factors(count: int) -> np.ndarray:
    """Odd factors by which hashes of words in a row are weighted by place."""
    return mixed(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_POWER))
    values[65:91] = values[97:123]
    return values


_BYTES = _byte_values()
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the multiplier and of its inverse, kept between calls."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, 1 << 16)
        for name, base in (("up", _POWER), ("down", pow(_POWER, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


_factors = {"known": np.ones(0, np.uint64)}


def random_factors(n: int) -> np.ndarray:
    """At least ``n`` odd factors, always the same ones, kept between calls."""
    if len(_factors["known"]) < n:
        _factors["known"] = place_factors(max(2 * n, 1 << 12))
    return _factors["known"]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, and
    one row at least."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated UTF-8 bytes of the texts (null: empty), and where each
    text begins, with the end of the last one."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1 + texts.offset)[texts.offset :]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts: byte spans, 64-bit hashes and, for each text,
    the number of its first word (with the total at the end)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, end_marks: bool = False) -> Words:
    """Words of the texts; with ``end_marks``, a full stop or comma that ends a
    word after an ASCII letter is a word of its own."""
    n = len(data)
    inside = np.ones(n + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < n)]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    if end_marks:
        marks = np.flatnonzero(ends & ((data == 44) | (data == 46)) & ~begins)
        before = data[marks - 1] | 32
        marks = marks[(before >= 97) & (before <= 122)]
        begins[marks] = True
        ends[marks - 1] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # Each place in a word has a random factor. With powers of one number, some words of
    # two letters would have the hash of their mirror image.
    begun = np.zeros(n, np.int64)
    begun[start] = np.diff(start, prepend=0)
    place = np.arange(n) - np.cumsum(begun)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTES[data] * random_factors(int(place.max(initial=0)) + 1)[place], out=sums[1:])
    hashes = mixed(sums[end] - sums[start])
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, in order, and the number of each
    text's first one. A text with fewer words has one: all of its words."""
    counts = np.diff(found.first)
    out = np.zeros(len(found.hash), np.uint64)
    padded = np.concatenate([found.hash, np.zeros(size, np.uint64)])
    factors = place_factors(size)
    for k in range(size):
        out += padded[k : k + len(out)] * factors[k]
    keep = np.ones(len(out), bool)
    tails = np.minimum(counts, size - 1)
    last = found.first[1:]
    for k in range(1, size):
        keep[last[tails >= k] - k] = False
    short = np.flatnonzero((counts > 0) & (counts < size))
    for t in short:
        a, b = found.first[t], found.first[t + 1]
        out[a] = (found.hash[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
        keep[a] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return mixed(out[keep]), kept[found.first]


def distinct_sets(values: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct values, sorted."""
    out = []
    for a, b in zip(first[:-1], first[1:]):
        own = np.sort(values[a:b])
        out.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return out
