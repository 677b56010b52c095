"""Jobs without an exact SQL statement: checked against brute force, planted
structure, or their stated error bounds. Rows are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiencelens import schemas
from audiencelens.operators import clustering, cohorts, profiling, reach, trends
from audiencelens.plans import jobs


def _vectors(spark, rows):
    return spark.createDataFrame(
        [(f"v{i}", *r) for i, r in enumerate(rows)],
        "dg_id string, other bigint, pharma_device bigint, professional_social_media bigint, "
        "publications_ed_tools bigint",
    )


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 20, size=(60, 4)) + np.outer(rng.integers(0, 10, 60), [3, 1, 0, 2])
    got = clustering.project_pca(_vectors(spark, x.tolist())).toPandas().set_index("dg_id")
    c = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(c, rowvar=False))
    axes = vecs[:, np.argsort(vals)[::-1][:2]]
    for a in range(2):
        if axes[np.argmax(np.abs(axes[:, a])), a] < 0:
            axes[:, a] *= -1
    want = c @ axes
    for i in range(len(x)):
        assert got.loc[f"v{i}", "pc1"] == pytest.approx(want[i, 0], abs=1e-7)
        assert got.loc[f"v{i}", "pc2"] == pytest.approx(want[i, 1], abs=1e-7)
    assert abs(got.pc1.mean()) < 1e-9 and abs(np.corrcoef(got.pc1, got.pc2)[0, 1]) < 1e-6


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(5)
    centers = np.array([[40, 0, 0, 0], [0, 40, 0, 0], [0, 0, 0, 40]])
    rows, truth = [], []
    for k, c in enumerate(centers):
        for _ in range(30):
            rows.append((c + rng.integers(0, 3, 4)).tolist())
            truth.append(k)
    clustered = clustering.cluster_visitors(_vectors(spark, rows), seed=11).toPandas()
    clustered["truth"] = [truth[int(d[1:])] for d in clustered.dg_id]
    assert clustered.groupby("truth").cluster.nunique().max() == 1
    assert clustered.cluster.nunique() == 3
    profile = clustering.cluster_profile(clustering.cluster_visitors(_vectors(spark, rows), seed=11))
    sizes = sorted(r.visitors for r in profile.collect())
    assert sizes == [30, 30, 30]
    assert all(len(r.examples) == 10 for r in profile.collect())


def test_sample_cohort_is_exact_reproducible_and_partition_free(spark, sf001):
    visitors = spark.read.schema(schemas.VISITORS).parquet(f"{sf001}/visitors.parquet")
    eligible = visitors.filter(F.col("npi_number").isNotNull()).count()
    a = {r.dg_id for r in cohorts.sample_cohort(visitors, 50, seed=9).collect()}
    b = {r.dg_id for r in cohorts.sample_cohort(visitors.repartition(7), 50, seed=9).collect()}
    c = {r.dg_id for r in cohorts.sample_cohort(visitors, 50, seed=10).collect()}
    assert len(a) == 50 and a == b and a != c
    assert cohorts.sample_cohort(visitors, 10 ** 9, seed=1).count() == eligible
    onc = cohorts.sample_cohort(visitors, 10 ** 9, seed=1, filter="oncology").collect()
    assert all("Onc" in r.primary_specialty for r in onc)


def test_approx_top_hosts_within_bounds(spark, sf001):
    clean = jobs.drop_bot_events(spark, sf001)
    exact = {r.host: r.sessions for r in trends.host_sessions(clean).collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    got = trends.approx_top_hosts(clean).collect()
    assert [r.rank for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r.sessions - exact[r.host]) <= 0.02 * exact[r.host]
        assert exact[r.host] >= 0.98 * tenth


def test_approx_reach_within_bounds(spark, sf001):
    from audiencelens.plans.workload import Workload
    from audiencelens.runtime import join_null_safe

    w = Workload(spark, sf001)
    keys = ["url_category_id", "primary_specialty_group", "month"]
    exact = reach.site_npis(w.categorized, w.visitors).join(
        w.tables.url_categories.select("url_category_id", F.col("url").alias("category_url")),
        "category_url").select(*keys, "npis").filter("npis > 0")
    approx = jobs.approx_reach_by_site(spark, sf001)
    rows = join_null_safe(approx, exact, keys, "left").collect()
    assert approx.count() == exact.count() == len(rows)
    assert all(r.npis is not None for r in rows)
    errors = [abs(r.approx_npis - r.npis) / r.npis for r in rows]
    assert all(r.approx_npis == r.npis for r in rows if r.npis <= 100)
    assert max(errors, default=0) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_describe_rank_error(spark, sf001):
    sess = jobs.aggregate_sessions(spark, sf001)
    values = np.sort(np.array([r.page_views for r in sess.select("page_views").collect()], dtype=float))
    got = profiling.approx_describe_column(sess, "page_views").first()
    n = len(values)
    assert got.n == n and got.mean == pytest.approx(values.mean())
    for q, v in ((0.25, got.p25), (0.5, got.p50), (0.75, got.p75)):
        lo = np.searchsorted(values, v, side="left")
        hi = np.searchsorted(values, v, side="right")
        target = q * (n - 1)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_value_counts_ranks_whole_groups(spark):
    df = spark.createDataFrame(
        [("a", "x"), ("a", "x"), ("a", "y"), ("b", "y"), (None, "z"), ("a", None)], "g string, v string")
    got = {(r.grp, r.rank): (r.value, r.n_rows) for r in profiling.value_counts(df, "v", "g").collect()}
    assert got == {("a", 1): ("x", 2), ("a", 2): ("y", 1), ("b", 1): ("y", 1), (None, 1): ("z", 1)}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "x double")
    got = {r.bin: r.n_rows for r in profiling.histogram(df, "x", 4).collect()}
    assert got == {0: 1, 1: 0, 2: 1, 3: 1}
    same = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert {r.bin: r.n_rows for r in profiling.histogram(same, "x", 3).collect()} == {0: 2, 1: 0, 2: 0}


def test_reach_universe_join_repeats_per_type(spark):
    universe = spark.createDataFrame(
        [("Physician", "Oncology", 10, 100), ("NP", "Oncology", 5, 50)],
        "practitioner_type string, primary_specialty_group string, tagged_individuals bigint, "
        "total_universe bigint")
    cov = {r.practitioner_type: r.coverage for r in reach.universe_coverage(universe).collect()}
    assert cov == {"Physician": 0.1, "NP": 0.1}


def test_sample_event_visitors(spark, sf001):
    clean = jobs.drop_bot_events(spark, sf001)
    visitors = jobs.flag_excluded_visitors(spark, sf001).drop("exclude")
    a = {r.dg_id for r in cohorts.sample_event_visitors(clean, visitors, 200, seed=3).collect()}
    b = {r.dg_id for r in cohorts.sample_event_visitors(clean.repartition(5), visitors, 200, seed=3).collect()}
    assert a == b and 0 < len(a) <= 200
    every = cohorts.sample_event_visitors(clean, visitors, 10 ** 9, seed=3)
    listed = clean.join(visitors.filter(F.col("npi_number").isNotNull()), "dg_id", "left_semi")
    assert every.count() == listed.select("dg_id").distinct().count()
