"""A quality classifier for documents: gradient-boosted trees over text statistics.

The trees grow by histograms of binned features. Each has a fixed depth and lies in
flat arrays, so a batch of documents goes down all of them by numpy indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from audiencelens.llm.words import SLICE_BYTES, slices, text_bytes, words

SAMPLE_ROWS = 20_000
TREES, DEPTH, BINS = 80, 4, 64
RATE, PENALTY, LEAST_ROWS = 0.15, 1.0, 10


def _byte_classes() -> np.ndarray:
    """For each class of bytes, whether each byte belongs to it."""
    sets = [range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n", b".", b",", b"!?", b"|", b"#$%&*+=<>@^~\\/_{}[]",
            b"\"'():;-`", range(128, 256)]
    return np.array([[b in set(s) for b in range(256)] for s in sets])


_CLASSES = _byte_classes()


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; null counts as empty."""
    data, offsets = text_bytes(texts)
    found = words(data, offsets)
    size = np.maximum(np.diff(offsets), 1)
    columns = [np.log1p(np.diff(offsets))]
    columns += [_sums(own[data], offsets) / size for own in _CLASSES]

    count = np.diff(found.first)
    some = np.maximum(count, 1)
    length = (found.end - found.start).astype(np.float64)
    mean = _sums(length, found.first) / some
    columns += [np.log1p(count), mean, np.sqrt(np.maximum(_sums(length**2, found.first) / some - mean**2, 0))]
    columns += [_sums(length <= 3, found.first) / some, _sums(length > 20, found.first) / some]
    initial, last = data[found.start], data[found.end - 1]
    columns.append(_sums((initial >= 65) & (initial < 91), found.first) / some)
    columns.append(_sums((last < 48) | (last > 57) & (last < 65), found.first) / some)
    # Words that repeat: the one before, the one two before, any in the text.
    owner = np.repeat(np.arange(len(count)), count)
    for step in (1, 2):
        same = np.zeros(len(owner), bool)
        same[step:] = (found.hash[step:] == found.hash[:-step]) & (owner[step:] == owner[:-step])
        columns.append(_sums(same, found.first) / some)
    order = np.lexsort((found.hash, owner))
    new = np.ones(len(order), bool)
    new[1:] = (found.hash[order][1:] != found.hash[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    columns.append(_sums(new, found.first) / some)
    runs = np.diff(np.append(np.flatnonzero(new), len(order)))
    most = np.zeros(len(count))
    np.maximum.at(most, owner[order][new], runs)
    columns.append(most / some)
    return np.stack(columns, axis=1)


@dataclass
class Trees:
    """Boosted trees of one depth. Node ``k`` has the children ``2k+1`` and
    ``2k+2``; the last level holds the leaves' values."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        total = np.full(len(rows), self.start)
        at_row = np.arange(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at_row, feature[node]] > limit[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boost trees on logistic loss. Without rows of both labels, the score is
    the share of label 1, or one half without any rows."""
    inner = (1 << DEPTH) - 1
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    trees = Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), float(np.log(rate / (1 - rate))))
    if labels.min(initial=1) == labels.max(initial=0) or not len(labels):
        return trees
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in rows.T]
    binned = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T)], axis=1)
    width = rows.shape[1]
    places = binned + np.arange(width) * BINS
    total = np.full(len(rows), trees.start)
    made = []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        feature, limit, value = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            first, many = (1 << level) - 1, 1 << level
            spot = ((node - first)[:, None] * (width * BINS) + places).ravel()
            sums = [
                np.bincount(spot, np.repeat(w, width), many * width * BINS).reshape(many, width, BINS).cumsum(axis=2)
                for w in (slope, bend, np.ones(len(rows)))
            ]
            (g, h, n), (gs, hs, ns) = sums, [s[:, :, -1:] for s in sums]
            gain = g**2 / (h + PENALTY) + (gs - g) ** 2 / (hs - h + PENALTY) - gs**2 / (hs + PENALTY)
            gain[(n < LEAST_ROWS) | (ns - n < LEAST_ROWS)] = 0
            best = gain.reshape(many, -1).argmax(axis=1)
            for k in np.flatnonzero(gain.reshape(many, -1).max(axis=1) > 1e-9):
                feature[first + k], cut = divmod(int(best[k]), BINS)
                limit[first + k] = cuts[feature[first + k]][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > limit[node])
        leaf = node - inner
        value = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + PENALTY)
        total += value[leaf]
        made.append((feature, limit, value))
    trees.feature, trees.limit, trees.value = map(np.stack, zip(*made))
    return trees


def _statistics(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            rows = text_statistics(part["text"])
            yield pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64())),
                 part["label"]], names=["row", "label"]
            )


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit the classifier to labelled documents.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (0 or 1). At
    most ``sample_rows`` labelled rows are used, chosen by a hash of doc_id. Rows
    with a null or another label are ignored.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(sample_rows)
    )
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    sample = joined.mapInArrow(_statistics, "row array<double>, label int").toPandas()
    rows = np.stack(sample["row"].to_numpy()) if len(sample) else np.zeros((0, 1))
    order = np.lexsort((*rows.T, sample["label"].to_numpy()))  # the same trees in any order of arrival
    return fit_trees(rows[order], sample["label"].to_numpy(float)[order])


def quality_score(text: Column, trees: Trees) -> Column:
    """Each text's chance of being of good quality, 0 to 1. Null counts as empty,
    and empty texts are scored by their statistics like any others."""

    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.array(np.concatenate(
            [trees.score(text_statistics(part["text"])) for part in slices(batch, "text", SLICE_BYTES)] or [np.zeros(0)]
        ))

    return arrow_udf(scored, "double")(text.cast("string"))
