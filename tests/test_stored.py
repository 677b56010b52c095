"""Stored tables and streams: reruns, late extracts, restarts and equality
with the batch jobs over the same rows."""

import os

import pytest
from pyspark.sql import functions as F

from audiencelens import schemas
from audiencelens.operators import categorize as cat
from audiencelens.operators import cleaning, linking, share, trends
from audiencelens.plans import jobs
from audiencelens.plans.stored import load_raw_extracts, table_fingerprint, upsert_categorized_events
from audiencelens.sources import erasure
from audiencelens.sources.ingest import EventStore, ingest_events, upsert_visitors
from audiencelens.sources.store import VersionedTable
from audiencelens.schemas import TABLES
from audiencelens.sources.tables import Tables
from audiencelens.sources.taxonomy import taxonomy_refresh
from audiencelens.streaming import rollups


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return Tables(spark, sf0001)


@pytest.fixture(scope="module")
def event_parts(spark, tables, tmp_path_factory):
    """The page views split into four extracts by event id, the last one
    holding the lowest ids (it arrives late), plus a repeat of some rows."""
    root = tmp_path_factory.mktemp("parts")
    ev = tables.web_events
    paths = []
    for i, cond in enumerate([
        (F.col("event_id") % 4 == 1), (F.col("event_id") % 4 == 2),
        (F.col("event_id") % 4 == 3), (F.col("event_id") % 4 == 0),
    ]):
        p = str(root / f"part{i}.parquet")
        ev.filter(cond).write.parquet(p)
        paths.append(p)
    rep = str(root / "repeat.parquet")
    ev.filter(F.col("event_id") % 10 == 1).write.parquet(rep)
    return paths, rep


def test_event_ingest_rerun_and_append(spark, tables, event_parts, tmp_path):
    paths, rep = event_parts
    store = str(tmp_path / "events")
    first = ingest_events(spark, store, paths[:2])
    again = ingest_events(spark, store, paths[:2])
    assert _rows(first) == _rows(again)
    full = ingest_events(spark, store, paths + [rep])
    want = tables.web_events.dropDuplicates(["event_id"])
    assert full.count() == want.count()
    assert _rows(full) == _rows(want)


def test_csv_event_extract_with_padded_header_and_bad_rows(spark, tmp_path):
    # Made-up extract: padded headers, an unnamed index column, one
    # unparseable timestamp and one repeated row.
    csv = tmp_path / "extract.csv"
    csv.write_text(
        ", event_id , dg_id,session_id, timestamp ,url,host,fragment,machine_fingerprint\n"
        "0,10,a,s,2017-03-01 10:00:00,x.com,x.com,,fp\n"
        "1,11,a,s,not a time,x.com,x.com,,fp\n"
        "2,10,a,s,2017-03-01 10:00:00,x.com,x.com,,fp\n"
        "3,12,b,t,,y.com,y.com,,fp\n"
    )
    store = str(tmp_path / "events")
    got = ingest_events(spark, store, [str(csv)])
    assert sorted(r.event_id for r in got.collect()) == [10, 12]
    q = spark.read.parquet(store + "/quarantine")
    assert [r.reason for r in q.collect()] == ["unparseable_timestamp"]


def test_extracts_without_ids_are_all_kept(spark, tmp_path):
    # Made-up extracts: no event ids, the second one with a written row index.
    head = "dg_id,session_id,timestamp,url,host,fragment,machine_fingerprint\n"
    (tmp_path / "a.csv").write_text(head + "a,s,2017-03-01 10:00:00,x.com,x.com,,f\na,s,2017-03-01 10:01:00,x.com,x.com,,f\n")
    (tmp_path / "b.csv").write_text("," + head + "".join(f"{i},b,t,2017-03-0{i + 2} 10:00:00,y.com,y.com,,f\n" for i in range(3)))
    store, paths = str(tmp_path / "events"), [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]
    for _ in range(2):
        got = ingest_events(spark, store, paths)
        assert sorted((r.event_id, r.dg_id) for r in got.collect()) == [(0, "a"), (1, "a"), (2, "b"), (3, "b"), (4, "b")]
    events = EventStore(spark, store)
    assert events.quarantine().count() == 0
    assert events.read(first_date="2017-03-02", last_date="2017-03-03").count() == 2


@pytest.mark.parametrize("order", ["abc", "bac", "cab", "cba"])
def test_received_ids_do_not_meet_those_given_here(spark, tmp_path, order):
    # Made-up extracts: two without event ids, one with ids that start from 0 too.
    head, row = "dg_id,timestamp\n", "{},2017-03-01 10:00:0{}\n"
    (tmp_path / "a.csv").write_text(head + "".join(row.format("a", i) for i in range(3)))
    (tmp_path / "b.csv").write_text("event_id," + head + "".join(f"{i}.0," + row.format("b", i) for i in range(5)))
    (tmp_path / "c.csv").write_text(head + row.format("c", 0))
    paths = [str(tmp_path / f"{name}.csv") for name in order]
    store = str(tmp_path / "events")
    for _ in range(2):
        got = ingest_events(spark, store, paths).collect()
        assert len({r.event_id for r in got}) == 9
        assert sorted(r.dg_id for r in got) == ["a"] * 3 + ["b"] * 5 + ["c"]
    # The same page views delivered again, and one more in the range of the moved ones.
    (tmp_path / "again.csv").write_text((tmp_path / "b.csv").read_text() + "".join(f"{i}," + row.format("d", i) for i in (5, 6, 7, 8)))
    got = ingest_events(spark, store, [*paths, str(tmp_path / "again.csv")]).collect()
    assert sorted(r.dg_id for r in got) == ["a"] * 3 + ["b"] * 5 + ["c"] + ["d"] * 4
    assert len({r.event_id for r in got}) == 13
    assert EventStore(spark, store).quarantine().count() == 0


def test_a_delivery_is_compared_with_extracts_of_its_range_only(spark, tables, tmp_path, monkeypatch):
    paths = []
    for k, (low, high) in enumerate([(0, 99), (100, 199), (200, 299), (150, 210)]):
        paths.append(str(tmp_path / f"{k}.parquet"))
        tables.web_events.filter(F.col("event_id").between(low, high)).write.parquet(paths[-1])
    store = EventStore(spark, str(tmp_path / "events"))
    read, seen = EventStore._read, []
    monkeypatch.setattr(EventStore, "_read", lambda self, folders, *dates: seen.append(folders) or read(self, folders, *dates))
    ids = store.ingest(paths)
    compared = [[ids.index(folder.split("extract=")[1].split("/")[0]) for folder in folders] for folders in seen]
    # One read per extract is that of its own rows.
    assert compared == [[0], [1], [2], [1, 2], [3]]
    assert store.read().count() == tables.web_events.filter("event_id < 300").select("event_id").distinct().count()


def test_rows_of_several_files_are_numbered_in_file_order(spark, tmp_path):
    # Made-up revision of the taxonomy in two files, the second one larger.
    names = ["seen", "page", "kind", "sub", "area", "disease", "detail", "notes"]
    for k, sites in enumerate([["a.com", "b.com"], [f"site{i}.com" for i in range(500)]]):
        rows = [("2017-01-01", site, "Pharma", None, None, None, None, "note") for site in sites]
        made = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).coalesce(1)
        made.write.parquet(str(tmp_path / f"made{k}"))
        (tmp_path / "revision").mkdir(exist_ok=True)
        (tmp_path / "csv").mkdir(exist_ok=True)
        next((tmp_path / f"made{k}").glob("*.parquet")).rename(tmp_path / "revision" / f"part-{k}.parquet")
        text = "dt_first_view,url\n" + "".join(f"2017-01-01,{site}\n" for site in sites)
        (tmp_path / "csv" / f"part-{k}.csv").write_text(text)
    expected = ["a.com", "b.com", *(f"site{i}.com" for i in range(500))]
    new = taxonomy_refresh(spark.read.parquet(str(tmp_path / "revision")), spark.createDataFrame([], TABLES["url_categories"]))
    assert [r.url for r in new.orderBy("url_category_id").collect()] == expected
    load_raw_extracts(spark, str(tmp_path / "stored"), {"url_categories": str(tmp_path / "csv")})
    stored = spark.read.parquet(str(tmp_path / "stored" / "url_categories"))
    assert [(r.url_category_id, r.url) for r in stored.orderBy("url_category_id").collect()] == list(enumerate(expected))


def test_timestamps_do_not_depend_on_the_session_zone(spark, tmp_path):
    (tmp_path / "a.csv").write_text("event_id,dg_id,timestamp\n1,a,2017-03-12 02:30:00\n2,a,2017-03-12T02:30:00.5\n3,a,noon\n")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = ingest_events(spark, str(tmp_path / "events"), [str(tmp_path / "a.csv")])
        assert sorted(r[0] for r in got.select(F.col("timestamp").cast("string")).collect()) == [
            "2017-03-12 02:30:00", "2017-03-12 02:30:00.5"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_numbers_written_with_a_decimal_point(spark, tmp_path):
    # Made-up visitors; the second one's NPI is no number.
    (tmp_path / "v.csv").write_text(",dg_id,npi_number,birth_year\n0,a,1538163264.0,1960.0\n1,b,12x,\n2,c,,\n")
    store = str(tmp_path / "visitors")
    got = {r.dg_id: (r.npi_number, r.birth_year) for r in upsert_visitors(spark, store, [str(tmp_path / "v.csv")]).collect()}
    assert got == {"a": (1538163264, 1960), "c": (None, None)}
    assert [r.reason for r in spark.read.parquet(store + "/quarantine").collect()] == ["unparseable_npi_number: 12x"]


def test_fingerprint_sees_a_value_move_to_the_next_column(spark):
    a, b = (spark.createDataFrame([row], "x string, y string") for row in (("v", None), (None, "v")))
    assert table_fingerprint(a) != table_fingerprint(b)


def test_revision_columns_go_by_position(spark):
    old = spark.createDataFrame([], TABLES["url_categories"])
    row = ("2017-01-01", "x.com", "Pharma", None, None, None, None, "note")
    columns = ["seen", "page", "kind", "sub", "area", "disease", "detail", "notes"]
    new = taxonomy_refresh(spark.createDataFrame([row], ", ".join(f"{c} string" for c in columns)), old)
    assert [(r.url, r.site_category) for r in new.collect()] == [("x.com", "Pharma")]
    with pytest.raises(ValueError, match="7 columns"):
        taxonomy_refresh(spark.createDataFrame([("x.com",)], "site string"), old)


def test_visitor_upsert(spark, tables, tmp_path):
    store = str(tmp_path / "visitors")
    v = tables.visitors
    base = str(tmp_path / "v1.parquet")
    v.write.parquet(base)
    # Made-up later extract: one changed visitor, one new, one key twice.
    changed = v.limit(1).withColumn("identity_type", F.lit("PRB"))
    key = changed.first().dg_id
    newer = changed.unionByName(
        v.limit(1).withColumn("dg_id", F.lit("new-visitor")).withColumn("visitor_id", F.lit(-1).cast("long"))
    ).unionByName(v.filter(F.col("dg_id") != key).limit(1)).unionByName(
        v.filter(F.col("dg_id") != key).limit(1))
    later = str(tmp_path / "v2.parquet")
    newer.write.parquet(later)
    out = upsert_visitors(spark, store, [base])
    assert _rows(out) == _rows(v)
    out = upsert_visitors(spark, store, [base, later])
    assert out.count() == v.count() + 1
    assert out.filter(F.col("dg_id") == key).first().identity_type == "PRB"
    assert _rows(upsert_visitors(spark, store, [base, later])) == _rows(out)


def test_categorized_upsert_matches_full_run(spark, tables, event_parts, tmp_path):
    paths, rep = event_parts
    store = str(tmp_path / "cat")
    visitors, tax = tables.visitors, tables.url_categories
    upsert_categorized_events(spark, store, paths[:3], visitors, tax)
    got = upsert_categorized_events(spark, store, paths + [rep], visitors, tax)
    want = cat.categorize_events(cleaning.drop_bot_events(tables.web_events, visitors), tax)
    assert _rows(got, want.columns) == _rows(want)
    # A visitor newly flagged as a bot loses its events.
    top = want.groupBy("dg_id").count().orderBy(F.desc("count")).first().dg_id
    flagged = visitors.withColumn(
        "suspected_bot", F.when(F.col("dg_id") == top, F.lit("Y")).otherwise(F.col("suspected_bot")))
    got = upsert_categorized_events(spark, store, paths, flagged, tax)
    assert got.filter(F.col("dg_id") == top).count() == 0
    want = cat.categorize_events(cleaning.drop_bot_events(tables.web_events, flagged), tax)
    assert _rows(got, want.columns) == _rows(want)
    # A changed taxonomy recategorizes everything.
    tax2 = tax.withColumn("site_category", F.when(F.col("site_category") == "Pharma", "Med Device")
                          .otherwise(F.col("site_category")))
    got = upsert_categorized_events(spark, store, paths, flagged, tax2)
    want = cat.categorize_events(cleaning.drop_bot_events(tables.web_events, flagged), tax2)
    assert _rows(got, want.columns) == _rows(want)


def _stream_dir(event_parts, tmp_path, n):
    """A folder receiving the extracts one at a time."""
    paths, rep = event_parts
    d = tmp_path / "incoming"
    d.mkdir(exist_ok=True)
    return str(d), paths + [rep]


def _deliver(spark, src, folder, i):
    spark.read.parquet(src).write.parquet(os.path.join(folder, f"batch{i}"))


def _run_in_two_parts(spark, event_parts, tmp_path, runner):
    """Run a stream over the first extracts, stop, deliver the rest, and
    resume from the saved progress."""
    folder, sources = _stream_dir(event_parts, tmp_path, 0)
    for i, s in enumerate(sources[:2]):
        _deliver(spark, s, folder, i)
    runner(folder + "/*")
    for i, s in enumerate(sources[2:], start=2):
        _deliver(spark, s, folder, i)
    return runner(folder + "/*")


def test_stream_categorize_restart(spark, tables, event_parts, tmp_path):
    root = str(tmp_path / "stream")
    got = _run_in_two_parts(
        spark, event_parts, tmp_path,
        lambda path: rollups.stream_categorize_events(spark, path, tables.visitors,
                                                      tables.url_categories, root, 1))
    want = cat.categorize_events(cleaning.drop_bot_events(tables.web_events, tables.visitors),
                                 tables.url_categories)
    assert _rows(got, want.columns) == _rows(want)


def test_stream_session_rollup_restart(spark, tables, event_parts, tmp_path):
    root = str(tmp_path / "sessions")
    got = _run_in_two_parts(
        spark, event_parts, tmp_path,
        lambda path: rollups.stream_session_rollup(spark, path, tables.visitors, root, 1))
    clean = cleaning.drop_bot_events(tables.web_events, tables.visitors).filter(
        F.col("session_id").isNotNull())
    want = clean.groupBy("session_id").agg(
        F.min_by("dg_id", "event_id").alias("dg_id"), F.min("event_id").alias("first_event_id"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("page_views"), F.count_distinct("url").alias("distinct_urls"))
    assert _rows(got) == _rows(want, got.columns)


def test_stream_firm_sessions_restart(spark, tables, event_parts, tmp_path):
    root = str(tmp_path / "firms")
    got = _run_in_two_parts(
        spark, event_parts, tmp_path,
        lambda path: rollups.stream_firm_sessions_daily(spark, path, tables.visitors,
                                                        tables.url_categories, root, 1))
    clean = cleaning.drop_bot_events(tables.web_events, tables.visitors)
    want = trends.firm_sessions_daily(cat.categorize_events(clean, tables.url_categories))
    assert _rows(got) == _rows(want, got.columns)


def test_stream_pharma_daily_restart(spark, tables, event_parts, tmp_path):
    root = str(tmp_path / "pharma")
    got = _run_in_two_parts(
        spark, event_parts, tmp_path,
        lambda path: rollups.stream_pharma_daily_activity(spark, path, tables.visitors,
                                                          tables.url_categories, root, 1))
    clean = cleaning.drop_bot_events(tables.web_events, tables.visitors)
    want = share.pharma_daily_activity(cat.categorize_events(clean, tables.url_categories),
                                       tables.visitors, tables.url_categories)
    assert _rows(got) == _rows(want, got.columns)


def test_schemas_are_declared():
    assert [f.name for f in schemas.WEB_EVENTS.fields] == schemas.EVENT_COLUMNS


def test_key_log_compaction(spark, tmp_path):
    from audiencelens.streaming.rollups import _KeyedRollup

    sink = _KeyedRollup(spark, str(tmp_path / "keys"), ["k"], lambda t: t, compact_every=2)
    for b, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)], [("a", 5)]]):
        sink(spark.createDataFrame(rows, "k string, v bigint"), b)
    sink(spark.createDataFrame([("a", 99)], "k string, v bigint"), 3)  # a replay changes nothing
    got = sorted(tuple(r) for r in sink.result("k string, v bigint").collect())
    assert got == [("a", 5), ("b", 4), ("c", 3)]


def test_raw_extracts_are_loaded_as_received(spark, tmp_path):
    # Made-up extract: a row index for the id, text to be kept as it is, a number that isn't one.
    (tmp_path / "v.csv").write_text(', dg_id ,npi_number,gender\n0," NA\\ ",7.0,""\n1,"b ""x""\nc",7,F\n2,c,x,F\n')
    root = str(tmp_path / "stored")
    report = {r.column_name: tuple(r)[2:] for r in load_raw_extracts(spark, root, {"visitors": str(tmp_path / "v.csv")}).collect()}
    assert report["dg_id"] == (2, 2, 2, 12) and report["npi_number"] == (2, 2, 1, None)
    assert report["gender"] == (2, 1, 1, 1) and report["suspected_bot"] == (2, 2, 1, 2)
    assert sorted(tuple(r)[:2] for r in spark.read.parquet(root + "/visitors").collect()) == [(0, " NA\\ "), (1, 'b "x"\nc')]
    assert [(r[0], r.npi_number) for r in spark.read.parquet(root + "/quarantine/visitors").collect()] == [("unparseable_npi_number", "x")]


def test_jobs_over_stored_views_do_not_remove_repeats_again(spark, tables, event_parts, sf0001, tmp_path):
    paths, repeat = event_parts
    folder = str(tmp_path / "tables")
    for name in ("visitors", "url_categories", "devices"):
        getattr(tables, name).write.parquet(f"{folder}/{name}.parquet")
    EventStore(spark, f"{folder}/web_events").ingest([*paths, repeat])
    for job in (jobs.drop_bot_events, jobs.aggregate_sessions, jobs.platform_breakdown, jobs.volume_ranking, jobs.lookup_rows):
        assert _rows(job(spark, folder)) == _rows(job(spark, sf0001))
    plans = [jobs.drop_bot_events(spark, f)._jdf.queryExecution().executedPlan().toString() for f in (folder, sf0001)]
    assert ["hashpartitioning(event_id" in plan for plan in plans] == [False, True]


def _erasure_tables(spark):
    """Made-up tables: visitors 1 and 2 share a number, 3 has one of its own, 4 none."""
    view = "event_id long, dg_id string, machine_fingerprint string"
    return {
        "visitors": spark.createDataFrame([("v1", 7), ("v2", 7), ("v3", 8), ("v4", None)], "dg_id string, npi_number long").repartition(3),
        "web_events": spark.createDataFrame(
            [(1, "v1", "own"), (1, "v1", "own"), (2, "v1", "shared"), (3, "v3", "shared"), (4, None, "other"), (5, "v2", None)], view
        ).repartition(4),
        "target_npis": spark.createDataFrame([(7, "a"), (7, "b"), (8, "a"), (None, "a"), (9, "a")], "npi_number long, list_name string"),
        "devices": spark.createDataFrame([("own",), ("own",), ("shared",), ("unseen",), (None,)], "machine_fingerprint string"),
    }


@pytest.mark.parametrize("stopped_after", [None, 1, 2, 3])
def test_erasure_can_be_repeated(spark, tmp_path, monkeypatch, stopped_after):
    root = str(tmp_path / "stored")
    erasure.store_tables(spark, root, _erasure_tables(spark))
    asked = spark.createDataFrame([(7,), (7,), (None,), (99,)], "npi_number long")
    expected = {"devices": (5, 2, 3), "web_events": (6, 4, 2), "target_npis": (5, 2, 3), "visitors": (4, 2, 2)}
    if stopped_after is not None:
        remove, calls = VersionedTable.remove, []

        def stopping(table, keys):
            calls.append(table)
            if len(calls) > stopped_after:
                raise RuntimeError("stopped")
            return remove(table, keys)

        with monkeypatch.context() as m:
            m.setattr(VersionedTable, "remove", stopping)
            with pytest.raises(RuntimeError, match="stopped"):
                erasure.erase_visitors(spark, root, asked)
    found = {r.table_name: tuple(r)[1:] for r in erasure.erase_visitors(spark, root, asked).collect()}
    assert {name: left for name, (_, _, left) in found.items()} == {name: left for name, (_, _, left) in expected.items()}
    assert stopped_after is not None or found == expected
    again = erasure.erase_visitors(spark, root, asked).collect()
    assert all(r.rows_removed == 0 and r.rows_before == r.rows_left for r in again)
    left = {name: VersionedTable(spark, f"{root}/{name}").read() for name in erasure.TABLES}
    assert sorted(r.event_id for r in left["web_events"].collect()) == [3, 4]
    assert sorted(r[0] or "" for r in left["devices"].collect()) == ["", "shared", "unseen"]
    if stopped_after is None:
        first = sorted((tmp_path / "stored" / "unmatched").iterdir(), key=lambda p: p.stat().st_mtime)[0]
        assert [r[0] for r in spark.read.parquet(str(first)).collect()] == [99]


def test_linked_visitors_follow_long_chains(spark):
    # Made up: a chain of 40 visitors by devices, a pair by number, and blank devices.
    visitors = spark.createDataFrame([(f"v{k:02}", 5 if k in (50, 51) else None) for k in range(60)], "dg_id string, npi_number long")
    views = [(f"v{k:02}", f"d{k + step}") for k in range(40) for step in (0, 1)]
    views += [(f"v{k}", device) for k in (55, 56) for device in ("", " \t", None)] + [("stranger", "d0"), (None, "d9"), ("v57", "d99")]
    found = linking.linked_visitors(visitors, spark.createDataFrame(views, "dg_id string, machine_fingerprint string")).collect()
    expected = [(f"v{k:02}", "v00", 40, 0) for k in range(40)] + [("v50", "v50", 2, 1), ("v51", "v50", 2, 1)]
    assert sorted(map(tuple, found)) == expected
