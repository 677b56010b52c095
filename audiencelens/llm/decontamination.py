"""Benchmark passages in training documents, by spaced seeds.

A seed is the hash of a few words at fixed distances, so words in between may
differ. Seeds that a document shares with a benchmark item say how the two line up;
there the words are compared one by one, and a stretch that mostly agrees is an
overlap even when some of its words were replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from audiencelens.llm.words import mixed, place_factors, slices, text_bytes, words
from audiencelens.runtime import dense_ordinal

# 1: the word counts; 0: it may differ. However the other words of an overlap are
# spread, one of these masks fits it.
MASKS = ("110111", "11010011", "11111", "111101", "10001111", "11100101", "10101011")
LEAST_ITEM = 8
LEAST_WORDS = 13
LEAST_SHARE = 0.75
BLOCK_ITEMS = 20_000
_SLOTS = 1 << 22

_OVERLAP = "array<struct<item_id long, first_word long, n_words long, n_equal long>>"
_ARROW = pa.list_(pa.struct([(n, pa.int64()) for n in ("item_id", "first_word", "n_words", "n_equal")]))


def _seeds(hashes: np.ndarray, first: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """The seed at each word from which a whole mask lies in the word's text."""
    room = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    at = np.flatnonzero(room >= len(mask))
    out = np.full(len(at), int(mask, 2), np.uint64)
    factors = place_factors(len(mask))
    for k in (k for k, use in enumerate(mask) if use == "1"):
        out += hashes[at + k] * factors[k]
    return mixed(out), at


class Benchmark:
    """The words and seeds of a block of benchmark items."""

    def __init__(self, item_ids: list[int], texts: list[str | None]):
        found = words(*text_bytes(pa.array(texts, pa.string())))
        self.ids, self.hashes, self.first = np.array(item_ids, np.int64), found.hash, found.first
        seeds, at = map(np.concatenate, zip(*(_seeds(found.hash, found.first, m) for m in MASKS)))
        long = np.diff(self.first)[np.searchsorted(self.first, at, side="right") - 1] >= LEAST_ITEM
        seeds, at = seeds[long], at[long]
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.at = seeds[order], at[order]
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[(self.seeds % np.uint64(_SLOTS)).astype(np.int64)] = True

    def overlaps(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, where it agrees with an item, at most once per item."""
        found = words(*text_bytes(texts))
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        lines = []
        for mask in MASKS:
            seeds, at = _seeds(found.hash, found.first, mask)
            some = np.flatnonzero(self.slots[(seeds % np.uint64(_SLOTS)).astype(np.int64)])
            low = np.searchsorted(self.seeds, seeds[some])
            many = np.searchsorted(self.seeds, seeds[some], side="right") - low
            place = self.at[np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())]
            item = np.searchsorted(self.first, place, side="right") - 1
            lines.append(np.stack([np.repeat(at[some], many), place, item], axis=1))
        hits = np.concatenate(lines)
        if not len(hits):
            return out
        text = np.searchsorted(found.first, hits[:, 0], side="right") - 1
        lines = np.unique(np.stack([text, hits[:, 2], hits[:, 0] - hits[:, 1]], axis=1), axis=0)
        best: dict[tuple[int, int], dict] = {}
        for t, i, shift in lines.tolist():
            a = max(int(self.first[i]), int(found.first[t]) - shift)
            b = min(int(self.first[i + 1]), int(found.first[t + 1]) - shift)
            same = self.hashes[a:b] == found.hash[a + shift : b + shift]
            start, stop = _best_stretch(same)
            equal, size = int(same[start:stop].sum()), int(self.first[i + 1] - self.first[i])
            if equal >= min(LEAST_WORDS, LEAST_SHARE * size) and equal > best.get((t, i), {"n_equal": 0})["n_equal"]:
                best[t, i] = {"item_id": int(self.ids[i]), "first_word": a + shift + start - int(found.first[t]),
                              "n_words": stop - start, "n_equal": equal}
        for (t, _), overlap in sorted(best.items()):
            out[t].append(overlap)
        return out


def _best_stretch(same: np.ndarray) -> tuple[int, int]:
    """The stretch with most equal words of those where three quarters are equal: at
    +1 for equal and -3 for other words, its sum isn't negative."""
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -3))])
    equal = np.concatenate([[0], np.cumsum(same)])
    start = np.searchsorted(-np.minimum.accumulate(total), -total)  # the first one for each end
    stop = int(np.argmax(equal - equal[start]))
    start = int(start[stop])
    return start + int(np.argmax(same[start:stop])) if stop > start else start, stop


def _search(known: Benchmark):
    def overlaps(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.array([o for part in slices(batch, "text") for o in known.overlaps(part["text"])], _ARROW)

    return arrow_udf(overlaps, _OVERLAP)


def benchmark_overlaps(text: Column, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> Column:
    """The benchmark items that each text repeats: an array of (item_id,
    first_word, n_words, n_equal), one per item.

    An overlap needs 13 equal words, or three quarters of a shorter item, and three
    quarters of its words must be equal. ``benchmark`` has item_id and text. Items
    are sent to all tasks in blocks of ``block_items``. Items of fewer than 8 words
    and null or empty texts overlap with nothing; repeated items are each reported.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    count = items.count()
    if count > block_items:
        items = dense_ordinal(items, [F.col("item_id"), F.col("text")], "_at")
        blocks = [items.where(F.floor(F.col("_at") / block_items) == b) for b in range(-(-count // block_items))]
    else:
        blocks = [items]
    found = []
    for block in blocks:
        rows = block.where("item_id is not null").orderBy("item_id", "text").toPandas()
        if rows.empty:
            continue
        known = Benchmark(rows["item_id"].tolist(), rows["text"].tolist())
        found.append(_search(known)(text.cast("string")))
    return F.concat(*found) if found else F.array().cast(_OVERLAP)
