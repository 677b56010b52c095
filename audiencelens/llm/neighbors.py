"""Nearest neighbours of query vectors by multiprobe p-stable hashing.

Each hash table cuts a few random projections into intervals; their combination is
a vector's bucket. A neighbour's projections differ from the query's by normal
deviates whose scale is the distance, so the chance that they lie within some radius
is known, whatever the vectors are like. A sample bounds the distance of each query's
last neighbour. The query visits all buckets within the radius that follows, and all
vectors in them are ranked by their exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES = 4
PROJECTIONS = 4
INTERVALS = 8
SAMPLE = 2_000
QUERY_BLOCK = 2_048

_FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and vector, as doubles, of the rows whose vector isn't null, empty
    or zero and holds finite numbers only."""
    v = F.col("vector")
    return (
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
        .where(
            F.col("vec_id").isNotNull()
            & v.isNotNull()
            & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
            & F.exists(v, lambda x: x != 0)
        )
    )


class Buckets:
    """Hash tables fitted to a sample of vectors of one length."""

    def __init__(self, ids: np.ndarray, sample: np.ndarray, neighbors: int, found: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.planes = rng.standard_normal((TABLES, sample.shape[1], PROJECTIONS))
        shadows = np.einsum("nd,tdp->tpn", sample, self.planes)
        inner = np.linspace(0, 1, INTERVALS + 1)[1:-1]
        self.edges = np.quantile(shadows, inner, axis=2).transpose(1, 2, 0)
        self.radius = _radius(1 - (1 - found) ** (1 / TABLES))  # to be found in each table
        self.ids, self.sample, self.neighbors = ids, sample, neighbors

    def bounds(self, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """A distance within which each query has all its neighbours: that of as many
        vectors of the sample, or infinite if the sample has fewer."""
        out = np.full(len(queries), np.inf)
        for at in range(0, len(queries), 256):
            part = slice(at, at + 256)
            apart = distances(queries[part], self.sample)
            apart[ids[part, None] == self.ids] = np.inf
            if self.neighbors <= len(self.sample):
                out[part] = np.partition(apart, self.neighbors - 1, axis=1)[:, self.neighbors - 1]
        return out + 1e-6 * np.sqrt((queries * queries).sum(axis=1))  # for rounding

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        out = np.zeros((TABLES, len(vectors)), np.int64)
        for t in range(TABLES):
            shadow = vectors @ self.planes[t]
            for p in range(PROJECTIONS):
                out[t] = out[t] * INTERVALS + np.searchsorted(self.edges[t, p], shadow[:, p])
        return out

    def visits(self, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Whether each query visits each bucket of each table."""
        out = np.zeros((TABLES, len(queries), INTERVALS**PROJECTIONS), bool)
        limit = (self.radius * self.bounds(ids, queries)) ** 2
        for t in range(TABLES):
            shadow = queries @ self.planes[t]
            apart = np.zeros((len(queries), 1))
            for p in range(PROJECTIONS):
                edges = np.concatenate([[-np.inf], self.edges[t, p], [np.inf]])
                gap = np.maximum(np.maximum(edges[:-1] - shadow[:, p, None], shadow[:, p, None] - edges[1:]), 0)
                apart = (apart[:, :, None] + (gap**2)[:, None]).reshape(len(queries), -1)
            out[t] = apart <= limit[:, None]
        return out


def _radius(share: float) -> float:
    """The radius that holds this share of standard normal points of 4 dimensions."""
    low, high = 0.0, 40.0
    for _ in range(60):
        half = (low + high) / 2
        inside = 1 - math.exp(-half * half / 2) * (1 + half * half / 2)
        low, high = (half, high) if inside < share else (low, half)
    return high


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All Euclidean distances, to rounding error; for choosing, not for results."""
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def _nearest(frames: Iterator[pd.DataFrame], ids, queries, buckets: Buckets, k: int) -> Iterator[pd.DataFrame]:
    visits = buckets.visits(ids, queries)
    for frame in frames:
        for at in range(0, len(frame), 4096):
            part = frame.iloc[at : at + 4096].sort_values("vec_id")
            vectors = np.stack(part["vector"].to_numpy())
            # Of equal vectors, only the first few can be among the nearest.
            same = pd.Series([v.tobytes() for v in vectors + 0.0])
            keep = (same.groupby(same).cumcount() <= k).to_numpy()
            vectors, own = vectors[keep], part["vec_id"].to_numpy()[keep]
            codes = buckets.codes(vectors)
            out = []
            for q, query in enumerate(queries):
                near = np.flatnonzero(np.logical_or.reduce([visits[t, q][codes[t]] for t in range(TABLES)]) & (own != ids[q]))
                score = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
                best = np.lexsort((own[near], score))[:k]
                out.append(pd.DataFrame({"query_id": ids[q], "vec_id": own[near[best]], "score": score[best]}))
            yield pd.concat(out)


def nearest_neighbors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, found: float = 0.97, query_block: int = QUERY_BLOCK
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank (from 1),
    vec_id and score, the Euclidean distance in double precision.

    Both tables have vec_id and embedding; a vector isn't its own neighbour. Ties
    go to the smaller vec_id. Vectors that are null, empty, zero or not finite take
    no part, and vectors are compared with those of their own length only. Repeated
    rows of ``vectors`` are found repeatedly. Empty tables give no rows.

    ``found`` is the least chance of each neighbour to be found. Queries are taken in blocks
    of ``query_block``, each sent to all tasks; the hash tables are fitted to 2,000
    vectors, while all vectors are hashed and searched.
    """
    pool, asked = usable_vectors(vectors), usable_vectors(queries).dropDuplicates(["vec_id"])
    spark = vectors.sparkSession
    result = spark.createDataFrame([], _FOUND)
    sizes = [r[0] for r in asked.select(F.size("vector")).distinct().collect()]
    for size in sorted(sizes):
        alike = pool.where(F.size("vector") == size)
        sample = alike.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
        if sample.empty:
            continue
        buckets = Buckets(sample["vec_id"].to_numpy(), np.stack(sample["vector"].to_numpy()), k, found)
        own = asked.where(F.size("vector") == size)
        blocks = max(1, math.ceil(own.count() / query_block * 1.2))
        for b in range(blocks):
            block = own.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toPandas()
            if block.empty:
                continue
            ids, points = block["vec_id"].to_numpy(), np.stack(block["vector"].to_numpy())
            result = result.unionByName(
                alike.mapInPandas(lambda f, ids=ids, points=points, buckets=buckets: _nearest(f, ids, points, buckets, k), _FOUND)
            )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return result.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
