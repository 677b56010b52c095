"""Results do not depend on how the input is partitioned, and laws of the
products hold."""

from pyspark.sql import functions as F

from audiencelens.operators import categorize as cat
from audiencelens.operators import cleaning, personas, sessions, share
from audiencelens.sources.anonymous import anonymous_daily
from audiencelens.sources.tables import Tables


def _chain(events, t):
    clean = cleaning.drop_bot_events(events, t.visitors)
    tagged = sessions.tag_use_cases(cat.categorize_events(clean, t.url_categories))
    sess = sessions.aggregate_sessions(tagged, t.visitors)
    pers = personas.assign_personas(personas.use_case_mix(sess), t.visitors)
    monthly = share.monthly_auth_share(
        share.daily_auth_share(share.pharma_daily_activity(tagged, t.visitors, t.url_categories),
                               anonymous_daily(t.unknown_traffic)), t.url_categories)
    return sess, pers, monthly


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repartitioning_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    base = _chain(t.web_events, t)
    shuffled = _chain(t.web_events.repartition(7, F.rand(seed=1)), t)
    for a, b in zip(base, shuffled):
        assert _rows(a) == _rows(b)


def test_persona_laws(spark, sf001):
    t = Tables(spark, sf001)
    _, pers, _ = _chain(t.web_events, t)
    rows = pers.collect()
    assert rows
    for r in rows:
        assert abs(r.pharma_pct + r.pubs_pct + r.social_pct - 1) < 1e-12
        own = {"unicorn": r.pharma_pct, "bookworm": r.pubs_pct, "butterfly": r.social_pct}
        if r.persona in own:
            assert own[r.persona] >= 0.5
        if r.persona == "butterfly":
            assert r.social_pct > 0.5
