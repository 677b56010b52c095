"""Each job with reference SQL returns the same rows as DuckDB over the same
tables, on a regular scale and on a small copy with nulls, repeated rows and
repeated keys."""

import math
import os

import duckdb
import pytest

from audiencelens.plans import jobs, stored
from audiencelens.plans.reference_sql import reference_sql
from audiencelens.schemas import TABLES

SQL = reference_sql()


def _job(name):
    return getattr(jobs, name, None) or getattr(stored, name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, duck, folder, name):
    got_df = _job(name)(spark, folder)
    got = got_df.collect()
    want = duck.execute(SQL[name]).fetchall()
    want_cols = [d[0] for d in duck.description]
    assert got_df.columns == want_cols
    assert len(got) == len(want)
    g, w = _rows(got), _rows(want)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-9, abs=1e-12), (name, a, b)
            else:
                assert x == y, (name, a, b)


def test_visitor_summary_for_a_target_list(spark, duck, folder):
    cohort = "cohort AS (SELECT * FROM flagged WHERE exclude = 0)"
    listed = ("cohort AS (SELECT * FROM flagged WHERE npi_number IN (SELECT npi_number FROM target_npis "
              "WHERE list_name = 'oncology_targets' AND npi_number IS NOT NULL))")
    sql = SQL["visitor_summary_extract"]
    assert cohort in sql
    want = duck.execute(sql.replace(cohort, listed)).fetchall()
    got = jobs.visitor_summary_extract(spark, folder, list_name="oncology_targets").collect()
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("name", ["select_cohort", "cohort_event_extract"])
def test_list_cohorts(spark, duck, folder, name):
    default = "WHERE f.exclude = 0"
    listed = ("WHERE f.npi_number IN (SELECT npi_number FROM target_npis "
              "WHERE list_name = 'cardio_q3' AND npi_number IS NOT NULL)")
    sql = SQL[name]
    assert default in sql
    want = duck.execute(sql.replace(default, listed)).fetchall()
    got = _job(name)(spark, folder, list_name="cardio_q3").collect()
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("name", ["reach_by_site_extract", "reach_by_firm_extract"])
def test_all_time_reach(spark, duck, folder, name):
    monthly = "month(timestamp) AS month"
    sql = SQL[name]
    assert monthly in sql
    want = duck.execute(sql.replace(monthly, "NULL::INTEGER AS month")).fetchall()
    got = _job(name)(spark, folder, monthly=False).collect()
    assert all(r.month is None for r in got)
    assert _rows(got) == _rows(want)


def test_any_column_can_be_profiled(spark, duck, folder):
    counts = jobs.value_counts(spark, folder, None, "devices", "platform", None)
    want = duck.execute("SELECT platform, count(*) FROM devices WHERE platform IS NOT NULL GROUP BY 1").fetchall()
    assert sorted((r["value"], r.n_rows) for r in counts.collect()) == sorted(want)
    assert jobs.histogram(spark, folder, 4, "sessions", "page_views").count() == 4
    mean = duck.execute("SELECT count(birth_year), avg(birth_year) FROM visitors").fetchone()
    found = jobs.describe_column(spark, folder, "visitors", "birth_year").collect()[0]
    assert mean == pytest.approx((found["n"], found["mean"]))


def test_weekly_device_trend(spark, duck, folder):
    sql = SQL["device_trend"]
    assert "month(c.timestamp) AS period" in sql
    want = duck.execute(sql.replace("month(c.timestamp) AS period", "weekofyear(c.timestamp) AS period")).fetchall()
    got = _job("device_trend")(spark, folder, grain="week").collect()
    assert _rows(got) == _rows(want)
