"""Hand-traced cases of the matching, session, persona, frequency, share and
peer rules, on small tables built here (all rows are made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from audiencelens import schemas
from audiencelens.operators import categorize as cat
from audiencelens.operators import cleaning, cohorts, personas, sessions, share
from audiencelens.runtime import one_of_each
from audiencelens.sources.taxonomy import explode_diseases


def _events(spark, rows):
    full = []
    for r in rows:
        d = dict(event_id=None, dg_id="v1", session_id="s1", timestamp=None, url=None, host=None,
                 fragment=None, machine_fingerprint=None)
        d.update(r)
        full.append(tuple(d[c] for c in schemas.EVENT_COLUMNS))
    return spark.createDataFrame(full, schemas.WEB_EVENTS)


def _taxonomy(spark, rows):
    full = []
    for r in rows:
        d = {c: None for c in schemas.TAXONOMY_COLUMNS}
        d.update(r)
        full.append(tuple(d[c] for c in schemas.TAXONOMY_COLUMNS))
    return spark.createDataFrame(full, schemas.URL_CATEGORIES)


def _visitors(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = {c: None for c in schemas.VISITOR_COLUMNS}
        d.update(visitor_id=i, suspected_bot="N")
        d.update(r)
        full.append(tuple(d[c] for c in schemas.VISITOR_COLUMNS))
    return spark.createDataFrame(full, schemas.VISITORS)


@pytest.fixture(scope="module")
def taxonomy(spark):
    return _taxonomy(spark, [
        dict(url_category_id=0, url="www.solo.com", site_category="Publisher"),
        dict(url_category_id=1, url="www.multi.com/a", site_category="Pharma"),
        dict(url_category_id=2, url="www.multi.com/b", site_category="Pharma"),
        dict(url_category_id=3, url="http://solo.com/", site_category="Pharma"),
        dict(url_category_id=4, url="www.multi.com/a/deep", site_category="Pharma"),
    ])


@pytest.mark.parametrize("url,ids", [
    ("solo.com/any", [0]),
    ("other.com", [None]),
    ("multi.com/b/x", [2]),
    ("multi.org/b", [2]),
    ("multi.com/a/y", [1, 4]),
    ("multi.com", [1, 2, 4]),
    ("multi.com/z", [1, 2, 4]),
    ("multi.com/b?x=1", [1, 2, 4]),
    (None, [None]),
    ("https://", [None]),
])
def test_taxonomy_match(spark, taxonomy, url, ids):
    ev = _events(spark, [dict(event_id=1, url=url)])
    got = sorted(
        (r.url_category_id for r in cat.categorize_events(ev, taxonomy).collect()),
        key=lambda x: -1 if x is None else x,
    )
    assert got == ids


def test_match_first_keeps_one_row(spark, taxonomy):
    ev = _events(spark, [dict(event_id=1, url="multi.com"), dict(event_id=2, url="other.com")])
    got = {r.event_id: r.url_category_id
           for r in cat.categorize_events(ev, taxonomy, ambiguous="first").collect()}
    assert got == {1: 1, 2: None}


def test_match_first_moves_no_events(spark, taxonomy):
    urls = ["multi.com/a/y", "multi.com/z", "multi.com", "solo.com/any", "other.com", None]
    ev = _events(spark, [dict(event_id=i, url=u) for i, u in enumerate(urls)])
    lowest = {}
    for r in cat.categorize_events(ev, taxonomy).collect():
        lowest[r.event_id] = min(lowest.get(r.event_id, r.url_category_id), r.url_category_id) if r.url_category_id is not None else None
    first = cat.categorize_events(ev, taxonomy, ambiguous="first")
    assert sorted((r.event_id, r.url_category_id) for r in first.collect()) == sorted(lowest.items())
    assert "hashpartitioning(event_id" not in first._jdf.queryExecution().executedPlan().toString()


def test_only_repeated_events_are_moved(spark):
    ev = _events(spark, [dict(event_id=i, url=str(i)) for i in (1, 2, 2, 2, 3, None, None)])
    for limit in (0, 10):
        assert sorted((r.event_id or 0, r.url) for r in one_of_each(ev, "event_id", limit).collect()) == [
            (0, "None"), (1, "1"), (2, "2"), (3, "3")]
    distinct = one_of_each(ev.filter("event_id in (1, 3)"), "event_id")
    assert distinct.count() == 2
    assert "Exchange" not in distinct._jdf.queryExecution().executedPlan().toString()


def test_salted_match_equals_broadcast_match(spark, taxonomy):
    urls = ["solo.com/any", "multi.com/a/y", "multi.com", "other.com", None, "multi.org/b"]
    ev = _events(spark, [dict(event_id=i, url=u) for i, u in enumerate(urls)])
    a = cat.categorize_events(ev, taxonomy).collect()
    b = cat.categorize_events(ev, taxonomy, max_broadcast_rows=0, salt_buckets=3).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    assert len(a) == 1 + 2 + 3 + 1 + 1 + 1


def test_exclusion_and_bots(spark):
    visitors = _visitors(spark, [
        dict(dg_id="a", npi_number=1, suspected_bot="Y"),
        dict(dg_id="b", npi_number=1),
        dict(dg_id="c", npi_number=None),
        dict(dg_id="d", npi_number=None),
        dict(dg_id="e", npi_number=2, suspected_bot=None),
    ])
    flags = {r.dg_id: r.exclude for r in cleaning.flag_excluded_visitors(visitors).collect()}
    assert flags == {"a": 1, "b": 1, "c": 0, "d": 0, "e": 0}
    ev = _events(spark, [dict(event_id=i, dg_id=d) for i, d in enumerate(["a", "b", "e", None, "zz", "a"])]
                 + [dict(event_id=1, dg_id="b")])
    kept = sorted(r.event_id for r in cleaning.drop_bot_events(ev, visitors).collect())
    assert kept == [1, 2, 3, 4]


def test_session_first_row_is_lowest_event_id(spark):
    tax = _taxonomy(spark, [dict(url_category_id=0, url="pub.com", site_category="Publisher"),
                            dict(url_category_id=1, url="drug.com", site_category="Pharma")])
    ev = _events(spark, [
        dict(event_id=1, timestamp=dt.datetime(2017, 3, 1, 10, 5), url="pub.com"),
        dict(event_id=2, timestamp=dt.datetime(2017, 3, 1, 10, 0), url="drug.com"),
    ])
    visitors = _visitors(spark, [dict(dg_id="v1")])
    tagged = sessions.tag_use_cases(cat.categorize_events(ev, tax))
    rows = sessions.aggregate_sessions(tagged, visitors).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.timestamp == dt.datetime(2017, 3, 1, 10, 5)
    assert (r.use_case, r.page_views, r.quarter) == ("publications_ed_tools", 2, "q1")
    # With the taxonomy, labels are added to sessions, not carried by page views.
    late = sessions.aggregate_sessions(tagged, visitors, url_categories=tax)
    assert late.collect() == rows and late.columns == list(r.asDict())


@pytest.mark.parametrize("counts,x,y,persona", [
    ((1, 0, 0), 0.0, 0.0, "unicorn"),
    ((0, 1, 0), 1.0, 0.0, "bookworm"),
    ((0, 0, 1), 0.5, 0.8660, "butterfly"),
    ((1, 1, 1), 0.5, 0.2887, "cat?"),
    ((1, 1, 0), 0.5, 0.0, "unicorn"),
    ((1, 0, 1), 0.25, 0.4330, "unicorn"),
    ((0, 1, 1), 0.75, 0.4330, "bookworm"),
])
def test_personas(spark, counts, x, y, persona):
    labels = ["pharma_device"] * counts[0] + ["publications_ed_tools"] * counts[1] + \
        ["professional_social_media"] * counts[2] + ["other"]
    sess = spark.createDataFrame([("v1", u) for u in labels], "dg_id string, use_case string")
    visitors = _visitors(spark, [dict(dg_id="v1", primary_specialty="Neurology (N)")])
    r = personas.assign_personas(personas.use_case_mix(sess), visitors).first()
    assert r.persona == persona
    assert r.ternary_x == pytest.approx(x, abs=1e-4) and r.ternary_y == pytest.approx(y, abs=1e-4)
    assert r.total_sessions == sum(counts) + 1
    assert r.pharma_pct + r.pubs_pct + r.social_pct == pytest.approx(1.0)


def test_no_persona_without_three_way_sessions(spark):
    sess = spark.createDataFrame([("v1", "other")], "dg_id string, use_case string")
    assert personas.use_case_mix(sess).count() == 0


@pytest.mark.parametrize("first,days,rate,band", [
    (dt.date(2017, 6, 1), 1, 0.5, "Less than 1 visit a month"),
    (dt.date(2017, 7, 1), 1, 1.0, "1-10 times per month"),
    (dt.date(2017, 7, 1), 10, 10.0, "1-10 times per month"),
    (dt.date(2017, 7, 31), 1, 30.0, "More than 10x per month"),
])
def test_visit_frequency(spark, first, days, rate, band):
    rows = [("v1", first + dt.timedelta(days=i)) for i in range(days)]
    days_df = spark.createDataFrame(rows, "dg_id string, dt date")
    r = cohorts.visit_frequency(days_df, F.lit(dt.date(2017, 7, 31))).first()
    assert r.sessions_per_month == pytest.approx(rate)
    assert r.frequency_category == band


def test_monthly_share(spark):
    tax = _taxonomy(spark, [dict(url_category_id=5, url="drug.com", site_category="Pharma")])
    daily = spark.createDataFrame(
        [(5, dt.date(2017, 3, 1), "drug.com", "drug", "", "", "", "", 2, 3),
         (5, dt.date(2017, 3, 2), "drug.com", "drug", "", "", "", "", 4, 4)],
        "url_category_id bigint, dt date, url string, stripped_url string, site_sub_category string, "
        "disease_category string, disease string, pharma_firm string, authorized_visits bigint, "
        "identified_visits bigint",
    )
    anon = spark.createDataFrame(
        [("drug", dt.date(2017, 3, 1), 7), ("drug", dt.date(2017, 3, 3), 50)],
        "stripped_url string, dt date, unk_sessions bigint",
    )
    r = share.monthly_auth_share(share.daily_auth_share(daily, anon), tax).first()
    assert (r.authorized_visits, r.identified_visits, r.unk_sessions, r.total_visits) == (6, 7, 7, 10)
    assert r.pct_authorized == pytest.approx(0.6)
    z = share.monthly_auth_share(share.daily_auth_share(daily, anon, "zero"), tax).first()
    assert z.total_visits == 14


def test_disease_labels(spark):
    tax = _taxonomy(spark, [
        dict(url_category_id=0, disease_category="Oncology,\n hiv/aids,,", disease="crohn's disease"),
        dict(url_category_id=1, disease_category=None, disease="Lung Cancer, lung cancer"),
    ])
    got = sorted((r.url_category_id, r.kind, r.label) for r in explode_diseases(tax).collect())
    assert got == [
        (0, "disease", "Crohn'S Disease"),
        (0, "disease_category", "Hiv/Aids"),
        (0, "disease_category", "Oncology"),
        (1, "disease", "Lung Cancer"),
        (1, "disease", "Lung Cancer"),
    ]


def _sites(spark, rows):
    return spark.createDataFrame(
        [(i, u, c, d, "f", a, t, a / t) for i, (u, c, d, a, t) in enumerate(rows)],
        "pharma_id bigint, url string, disease_category string, disease string, pharma_firm string, "
        "authorized_visits bigint, total_visits bigint, pct_authorized double",
    )


def test_peer_benchmark(spark):
    sites = _sites(spark, [("s1", "Oncology", "cancer", 1, 10), ("s2", "Oncology", "Lung Cancer", 2, 10),
                           ("s3", "Oncology", "Skin Cancer", 6, 20)])
    rows = {(r.url, r.level, r.name): (r.pct_authorized, r.number_of_sites)
            for r in share.peer_benchmark(sites).collect()}
    assert rows[("s1", "main pharma site", "s1")] == (10.0, None)
    assert rows[("s1", "disease category", "Oncology")] == (22.5, 3)
    assert rows[("s1", "disease", "cancer")] == (22.5, 3)
    assert ("s2", "disease", "lung cancer") not in rows
    loo = {r.url: (r.peer_sites, r.peer_authorized, r.peer_total)
           for r in share.leave_one_out_peers(sites).collect()}
    assert loo["s1"] == (2, 8, 30)
    two = _sites(spark, [("s1", "Oncology", "cancer", 1, 10), ("s2", "Oncology", "Lung Cancer", 2, 10)])
    assert {r.level for r in share.peer_benchmark(two).collect()} == {"main pharma site"}


def test_exact_url_match_rate(spark, taxonomy):
    ev = _events(spark, [dict(event_id=1, url="www.solo.com"), dict(event_id=2, url="solo.com/"),
                         dict(event_id=3, url="www.multi.com/a"), dict(event_id=4, url=None)])
    r = cat.exact_url_match_rate(ev, taxonomy).first()
    assert (r.all_rows, r.matched) == (4, 3) and r.match_rate == 0.75


def test_site_share_by_root(spark):
    tax = _taxonomy(spark, [dict(url_category_id=0, url="drug.com/hcp", site_category="Pharma"),
                            dict(url_category_id=1, url="drug.com/pro", site_category="Pharma")])
    visitors = _visitors(spark, [dict(dg_id="a", identity_type="AUT"), dict(dg_id="b", identity_type="aut")])
    ev = _events(spark, [dict(event_id=1, dg_id="a", url="drug.com/hcp/x"),
                         dict(event_id=2, dg_id="b", url="drug.com/pro"),
                         dict(event_id=3, dg_id="zz", url="drug.com/pro")])
    rows = share.site_auth_share_by_root(cat.categorize_events(ev, tax), visitors).collect()
    got = sorted((r.stripped_url, r.authorized_visits, r.total_visits) for r in rows)
    assert got == [("drug", 0, 1), ("drug/hcp", 1, 1)]


def test_monthly_share_by_year(spark):
    tax = _taxonomy(spark, [dict(url_category_id=5, url="drug.com", site_category="Pharma")])
    daily = spark.createDataFrame(
        [(5, dt.date(2017, 3, 1), "drug.com", "drug", "", "", "", "", 1, 2, 2, 4, 0.25),
         (5, dt.date(2018, 3, 1), "drug.com", "drug", "", "", "", "", 3, 3, 1, 4, 0.75)],
        "url_category_id bigint, dt date, url string, stripped_url string, site_sub_category string, "
        "disease_category string, disease string, pharma_firm string, authorized_visits bigint, "
        "identified_visits bigint, unk_sessions bigint, total_visits bigint, pct_authorized double",
    )
    merged = share.monthly_auth_share(daily, tax).collect()
    assert [(r.month, r.authorized_visits, r.total_visits) for r in merged] == [(3, 4, 8)]
    split = sorted((r.year, r.authorized_visits) for r in share.monthly_auth_share(daily, tax, by_year=True).collect())
    assert split == [(2017, 1), (2018, 3)]


def test_peer_benchmark_scope(spark):
    sites = _sites(spark, [
        ("s1", "Onc", "cancer", 1, 10), ("s2", "Onc", "lung cancer", 1, 10), ("s3", "Onc", "x", 1, 10),
        ("t1", "Derm", "skin cancer", 5, 10), ("t2", "Derm", "y", 5, 10), ("t3", "Derm", "z", 5, 10),
    ])
    every = {(r.url, r.name): r.number_of_sites for r in share.peer_benchmark(sites).collect()
             if r.level == "disease"}
    within = {(r.url, r.name): r.number_of_sites
              for r in share.peer_benchmark(sites, scope="category").collect() if r.level == "disease"}
    assert every[("s1", "cancer")] == 3
    assert ("s1", "cancer") not in within
