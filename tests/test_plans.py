"""Plan checks: no job evaluates Python per row, filters reach the scans,
and the taxonomy match does not shuffle the page views."""

import inspect

import pytest

from audiencelens.plans import jobs
from audiencelens.plans.workload import Workload

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")

JOB_NAMES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_")
)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_in_plans(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_filters_and_columns_reach_scan(spark, sf0001):
    import re

    w = Workload(spark, sf0001)
    plan = _plan(w.pharma_daily)
    # Only bot visitors are read for the bot list: the filter is pushed into the scan.
    assert "EqualTo(suspected_bot,Y)" in plan
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    event_scans = [s for s in schemas if "event_id" in s]
    assert event_scans and all("host" not in s and "fragment" not in s for s in event_scans)


def test_taxonomy_join_is_broadcast(spark, sf0001):
    plan = _plan(Workload(spark, sf0001).categorized)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def _joined_page_views(plan, found, key=None):
    """Collect the keys of joins that page views reach without an aggregate in between."""
    name = plan.nodeName()
    if name == "Aggregate":
        key = None
    elif name == "Join" and plan.condition().isDefined():
        text = plan.condition().get().toString()
        key = next((k for k in ("dg_id", "machine_fingerprint") if k in text), key)
    elif name == "LogicalRelation" and key and "event_id" in plan.output().toString():
        found.add(key)
    for i in range(plan.children().size()):
        _joined_page_views(plan.children().apply(i), found, key)
    return found


def test_page_views_are_aggregated_before_joins(spark, sf0001, monkeypatch):
    from audiencelens.operators import cleaning, cohorts, trends
    from audiencelens.plans import workload

    monkeypatch.setattr(workload, "fits_broadcast", lambda df: False)
    monkeypatch.setattr(cleaning, "fits_broadcast", lambda df, n: False)
    w = Workload(spark, sf0001)
    devices = w.tables.devices
    for df in (w.visitor_days, w.urls_per_session, w.visitor_summary(), w.visitor_summary_by_list(),
               cohorts.favorite_category(w.categorized_views, w.visitors), trends.platform_breakdown(w.clean_events, devices),
               trends.device_trend(w.clean_views, devices), trends.content_breakdown(w.tagged, w.visitors)):
        assert not _joined_page_views(df._jdf.queryExecution().optimizedPlan(), set())


def test_bots_are_dropped_alike_without_broadcast(spark, sf0001):
    from audiencelens.operators.cleaning import drop_bot_views

    w = Workload(spark, sf0001)
    few, many = (drop_bot_views(w.tables.web_events, w.visitors, n) for n in (200_000, 0))
    assert many.filter("dg_id is null").count() > 0
    assert few.exceptAll(many).count() == many.exceptAll(few).count() == 0


def test_dashboard_profile(spark, sf0001):
    profile = {(r.extract_name, r.column_name): r for r in jobs.dashboard_refresh(spark, sf0001).collect()}
    for name in ("visitor_summary_extract", "session_extract", "persona_extract", "monthly_auth_share_extract"):
        table = getattr(jobs, name)(spark, sf0001).toPandas()
        assert {c for n, c in profile if n == name} == set(table.columns)
        for column, values in table.items():
            row, kept = profile[name, column], values.dropna()
            assert (row.n_rows, row.n_values) == (len(values), len(kept))
            if isinstance(next(iter(kept), None), str):
                counts = kept.value_counts()
                assert (row.top_value, row.top_rows) == (min(counts[counts == counts.max()].index), counts.max())
                assert row.mean_value is None
            elif values.dtype.kind in "if" and len(kept):
                assert (row.min_value, row.max_value) == (kept.min(), kept.max())
                assert row.mean_value == pytest.approx(kept.mean())
