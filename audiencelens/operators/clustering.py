"""Behavior clusters of heavy visitors: count vectors, k-means and PCA."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audiencelens.functions import labels as L
from audiencelens.runtime import materialized, rank_within

# Vocabulary of the count vectors, in alphabetical order.
VECTOR_LABELS = tuple(sorted(L.USE_CASES))


def use_case_vectors(sessions: DataFrame, min_sessions: int = 5,
                     max_sessions: int | None = None) -> DataFrame:
    """Per heavy visitor, sessions per three-way use case plus ``other``."""
    per = sessions.groupBy("dg_id").agg(
        *[F.count_if(F.col("use_case") == lab).alias(lab) for lab in VECTOR_LABELS],
        F.count(F.lit(1)).alias("_total"),
    )
    per = per.filter(F.col("_total") >= min_sessions)
    if max_sessions is not None:
        per = per.filter(F.col("_total") <= max_sessions)
    return per.select("dg_id", *VECTOR_LABELS)


def cluster_visitors(vectors: DataFrame, k: int = 3, max_iter: int = 100, seed: int = 7) -> DataFrame:
    """K-means (k-means|| start) over the count vectors.

    Cluster numbers are reassigned by sorting the centroids, so the labels do
    not depend on the random start.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=list(VECTOR_LABELS), outputCol="_features").transform(vectors)
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="_features",
                   predictionCol="_raw_cluster").fit(assembled)
    centers = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    order = sorted(range(len(centers)), key=lambda i: centers[i])
    relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    total = sum((F.col(c) for c in VECTOR_LABELS), F.lit(0))
    return model.transform(assembled).select(
        "dg_id",
        relabel[F.col("_raw_cluster")].cast("int").alias("cluster"),
        *VECTOR_LABELS,
        total.alias("total_sessions"),
    )


def behavior_groups(segments: DataFrame, columns: Sequence[str], k: int = 3, seed: int = 7, starts: int = 5) -> DataFrame:
    """The k-means group of each visitor, from 0, by the counts in ``columns``: dg_id, cluster.

    Many visitors have the same few counts, so the model is fitted to the distinct ones,
    weighted by their visitors. The best of several starts without an empty group is
    taken. With fewer than ``k`` distinct rows of counts, each is a group.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = materialized(segments.groupBy(*columns).agg(F.count(F.lit(1)).alias("_weight")))
    distinct = points.count()
    if distinct <= k:
        rank = F.row_number().over(Window.orderBy(*columns)) - 1  # at most k rows
        groups = points.select(*columns, rank.alias("cluster"))
        return segments.join(F.broadcast(groups), on=list(columns), how="inner").select("dg_id", "cluster")
    assembler = VectorAssembler(inputCols=list(columns), outputCol="_features")
    best = None
    for start in range(starts):
        model = KMeans(k=k, maxIter=100, tol=0.0, seed=seed + start, initMode="random", featuresCol="_features",
                       predictionCol="cluster", weightCol="_weight").fit(assembler.transform(points))
        found = (min(model.summary.clusterSizes) > 0, -model.summary.trainingCost)
        if best is None or found > best[0]:
            best = found, model
    return best[1].transform(assembler.transform(segments)).select("dg_id", "cluster")


def cluster_profile(clustered: DataFrame, examples: int = 10, seed: int = 7) -> DataFrame:
    """Per cluster: size, mean sessions and ``examples`` members chosen by a
    seeded hash. Members are ranked by one distributed sort, so a large
    cluster is never gathered into a single task."""
    stats = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("visitors"), F.avg("total_sessions").alias("mean_sessions")
    )
    keyed = clustered.select(
        "cluster", "dg_id", F.xxhash64(F.col("dg_id"), F.lit(seed)).alias("_h")
    )
    picks = rank_within(keyed, ["cluster"], [F.col("_h"), F.col("dg_id")], "_r").filter(
        F.col("_r") <= examples
    )
    members = picks.groupBy("cluster").agg(
        F.sort_array(F.collect_list(F.struct("_r", "dg_id"))).alias("_m")
    ).select("cluster", F.transform("_m", lambda m: m["dg_id"]).alias("examples"))
    return stats.join(members, on="cluster", how="left")


def project_pca(vectors: DataFrame) -> DataFrame:
    """First two principal components of the centered count vectors.

    Means and the covariance matrix come from one distributed aggregation;
    only the 4 x 4 matrix reaches the driver for its eigen decomposition.
    Each axis is signed so its largest entry is positive.
    """
    cols = list(VECTOR_LABELS)
    d = len(cols)
    sums = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    prods = [
        F.avg(F.col(a) * F.col(b)).alias(f"p{i}_{j}")
        for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i
    ]
    row = vectors.agg(F.count(F.lit(1)).alias("n"), *sums, *prods).first()
    n = row["n"]
    if not n:
        return vectors.select("dg_id", F.lit(None).cast("double").alias("pc1"),
                              F.lit(None).cast("double").alias("pc2"))
    means = np.array([row[f"m{i}"] for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] - means[i] * means[j]
    if n > 1:
        cov *= n / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    axes = vecs[:, np.argsort(vals)[::-1][:2]]
    for a in range(axes.shape[1]):
        if axes[np.argmax(np.abs(axes[:, a])), a] < 0:
            axes[:, a] = -axes[:, a]
    centered = [F.col(c) - F.lit(float(means[i])) for i, c in enumerate(cols)]

    def project(a):
        return sum((centered[i] * F.lit(float(axes[i, a])) for i in range(d)), F.lit(0.0))

    return vectors.select("dg_id", project(0).alias("pc1"), project(1).alias("pc2"))
