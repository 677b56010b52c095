"""Behavior groups, random cohorts, the universe report, and how often jobs read the
page views. Rows given here are made up for the tests."""

import re
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiencelens.functions import labels as L
from audiencelens.operators import clustering
from audiencelens.operators.personas import BRANDED_COUNTS
from audiencelens.plans import jobs
from audiencelens.plans.workload import Workload
from audiencelens.sources.universe import load_universe_report

COUNTS = list(BRANDED_COUNTS)


def test_behavior_segments(spark, sf0001):
    rows = jobs.behavior_segments_report(spark, sf0001).toPandas()
    sessions = Workload(spark, sf0001).sessions.select(
        "dg_id", L.use_case_branded("site_category", "site_sub_category").alias("use")
    ).toPandas()
    totals = sessions.groupby("dg_id").size()
    used = sessions.groupby(["dg_id", "use"]).size()
    assert sorted(rows.dg_id) == sorted(totals.index)
    for r in rows.itertuples():
        own = {label: used.get((r.dg_id, label), 0) for label in BRANDED_COUNTS.values()}
        assert [getattr(r, c) for c in COUNTS] == list(own.values())
        names = [label for label, n in own.items() if n]
        assert (r.total_sessions, r.number_use_cases) == (totals[r.dg_id], len(names))
        assert r.sole_use_case == (names[0] if len(names) == 1 else None)
        assert (r.heavy, r.light) == (r.total_sessions >= 5, r.total_sessions <= 3)
    heavy = rows[rows.heavy == 1]
    assert rows[rows.heavy == 0].cluster.isna().all() and set(heavy.cluster) == {0, 1, 2}
    centres = heavy.groupby("cluster")[COUNTS].mean().to_numpy()
    distance = ((heavy[COUNTS].to_numpy()[:, None] - centres) ** 2).sum(axis=2)
    own = distance[np.arange(len(heavy)), heavy.cluster.astype(int)]
    assert (own <= distance.min(axis=1) + 1e-9).mean() >= 0.99


@pytest.mark.parametrize("vectors", [[], [(1, 0)] * 5, [(1, 0), (0, 3)] * 4, [(1, 0), (0, 3), (9, 9)], [(k, 1) for k in range(4)] * 9])
def test_no_behavior_group_is_empty(spark, vectors):
    table = spark.createDataFrame([(str(k), *v) for k, v in enumerate(vectors)], "dg_id string, a long, b long")
    found = {r.dg_id: r.cluster for r in clustering.behavior_groups(table, ["a", "b"]).collect()}
    assert len(found) == len(vectors)
    assert set(found.values()) == set(range(min(3, len(set(vectors)))))


def test_random_view_cohort(spark, sf0001):
    summary = {r.dg_id: r for r in Workload(spark, sf0001).summary_of(Workload(spark, sf0001).visitors).collect()}
    found = jobs.random_view_cohort(spark, sf0001, n=40, seed=3).collect()
    assert found and {r.dg_id for r in found} == {r.dg_id for r in jobs.random_view_cohort(spark, sf0001, n=40, seed=3).collect()}
    for row in found:
        assert tuple(row) == tuple(summary[row.dg_id][c] for c in row.__fields__)
    active = {r.npi_number for r in found if r.has_event == 1}
    assert active == {r.npi_number for r in found} == {r.npi_number for r in summary.values() if r.npi_number in active}
    assert jobs.random_view_cohort(spark, sf0001, n=0).count() == 0


def test_universe_report_is_loaded_by_its_headings(spark, tmp_path):
    (tmp_path / "report.csv").write_text(
        "Unnamed: 0,Unnamed: 1,Unnamed: 2,Unnamed: 3,Unnamed: 4\n"
        "Total Universe,Note,Practitioner Type, type ,Total Tagged Individuals\n"
        "7,x,Physician,Oncology,7\n"
        "100.0,,Physician,Oncology,10\n20,,Physician,Oncology,\n20,,Physician,Oncology,\n"
        "many,,Physician,Oncology,5\n5,,,Oncology,5\n,,NP,\" a, b\",\n")
    root = str(tmp_path / uuid.uuid4().hex)
    found = load_universe_report(spark, root, str(tmp_path / "report.csv"))
    assert sorted(map(tuple, found.collect())) == [("NP", " a, b", None, None), ("Physician", "Oncology", 10, 140)]
    refused = spark.read.parquet(f"{root}/quarantine").collect()
    assert [(r[0], r.total_universe) for r in refused] == [("unparseable_total_universe", "many")]
    (tmp_path / "bad.csv").write_text("a,b\nType,Note\nx,y\n1,2\n")
    with pytest.raises(ValueError, match="lacks headings"):
        load_universe_report(spark, root + "2", str(tmp_path / "bad.csv"))


READS = {
    "visitor_summary_extract": 1, "visitor_summary_by_list": 1, "cohort_overview": 1, "specialty_frequency": 1,
    "favorite_category": 1, "visitor_interest_extract": 1, "target_list_engagement": 1, "firm_audience_personas": 1,
    "content_by_frequency": 1, "target_lookalikes": 1, "audience_retention": 1, "persona_shift": 1, "auth_share_trend": 1,
    "behavior_segments_report": 1, "event_validation_report": 2,
}


@pytest.mark.parametrize("name", READS)
def test_jobs_read_the_page_views_once(spark, sf0001, name, monkeypatch):
    """Each materialized intermediate and the result are a plan of their own."""
    from pyspark.sql.classic.dataframe import DataFrame

    plans, checkpoint = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, eager=True: plans.append(df) or checkpoint(df, eager))
    monkeypatch.setattr(jobs, "_export", lambda spark, name, df: df)
    plans.append(getattr(jobs, name)(spark, sf0001))
    text = "\n".join(df._jdf.queryExecution().optimizedPlan().toString() for df in plans)
    assert len(re.findall(r"Relation \[event_id", text)) == READS[name]


def test_disease_terms_meet_sites_by_equal_keys(spark):
    from audiencelens.operators import share

    names = ["ms, cancer", "ms", "lung cancer,", "Cancer of lung, MS", "asthma", "cms"]
    sites = spark.createDataFrame(
        [(k, f"s{k}.com", "x", d, 1, k + 1) for k, d in enumerate(names)],
        "pharma_id long, url string, disease_category string, disease string, authorized_visits long, total_visits long",
    )
    found = share.peer_benchmark(sites, min_sites=1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    terms = {(r.pharma_id, r.name): r.number_of_sites for r in found.collect() if r.level == "disease"}
    lowered = [n.lower() for n in names]
    expected = {(k, t.strip()): sum(t.strip() in n for n in lowered) for k, d in enumerate(lowered) for t in d.split(",") if t.strip()}
    assert terms == expected


def test_sub_categories_are_trimmed_of_all_white_space(spark):
    rows = spark.createDataFrame([("Pharma", "\tBranded HCP \n"), ("Pharma", "Branded\tHCP")], "a string, b string")
    assert [r[0] for r in rows.select(L.use_case_branded(F.col("a"), F.col("b"))).collect()] == ["Branded Pharma", None]
