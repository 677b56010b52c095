"""Cohorts of visitors and their visit-frequency benchmarks.

Frequency metrics come from one visitor-day table (distinct active dates per
visitor), which partial aggregation keeps small even for the heaviest
visitor; the span of the data and the overall, quarterly and monthly bands are
all derived from it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.functions import labels as L
from audiencelens.operators.categorize import categorize_events
from audiencelens.runtime import bounded_broadcast, materialized

VISITOR_ATTRIBUTES = (
    "dg_id",
    "identity_type",
    "professional_designation",
    "npi_number",
    "primary_specialty",
    "primary_specialty_group",
    "birth_year",
    "grad_year",
    "gender",
)

MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june", "july",
    "august", "september", "october", "november", "december",
)


def listed_npis(target_npis: DataFrame, list_name: str | None) -> DataFrame:
    """Distinct non-null NPIs of one target list (or of all lists)."""
    rows = target_npis if list_name is None else target_npis.filter(F.col("list_name") == list_name)
    return rows.filter(F.col("npi_number").isNotNull()).select("npi_number").distinct()


def cohort_visitors(flagged_visitors: DataFrame, target_npis: DataFrame | None,
                    list_name: str | None) -> DataFrame:
    """Visitors whose NPI is on the list (exclusion ignored), or without a
    list all visitors with ``exclude = 0``."""
    if list_name is None:
        return flagged_visitors.filter(F.col("exclude") == 0)
    npis = bounded_broadcast(listed_npis(target_npis, list_name))
    return flagged_visitors.join(npis, on="npi_number", how="left_semi")


def select_cohort(flagged_visitors: DataFrame, target_npis: DataFrame, clean_events: DataFrame,
                  list_name: str | None = None) -> DataFrame:
    """Cohort visitors with their number of clean events (0 if none)."""
    cohort = cohort_visitors(flagged_visitors, target_npis, list_name)
    counts = clean_events.filter(F.col("dg_id").isNotNull()).groupBy("dg_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    return cohort.join(counts, on="dg_id", how="left").select(
        "dg_id", "npi_number", "exclude", F.coalesce(F.col("events"), F.lit(0)).alias("events")
    )


def sample_cohort(visitors: DataFrame, n: int, seed: int = 0, filter: str | None = None) -> DataFrame:
    """Exactly ``min(n, eligible)`` random visitors with an NPI.

    Each eligible visitor gets a pseudo-random key from a hash of its id and
    the seed, so the sample is uniform, reproducible and independent of
    partitioning. Keys are ranked by one distributed sort and the first
    ``n`` kept, so no task or driver buffer holds ``n`` rows, however large
    ``n`` is.
    """
    from audiencelens.runtime import rank_within

    from audiencelens.operators.cleaning import flag_excluded_visitors

    rows = flag_excluded_visitors(visitors).filter(F.col("npi_number").isNotNull())
    if filter == "physician":
        rows = rows.filter((F.col("exclude") == 0) & (F.col("professional_designation") == "Physician"))
    elif filter == "oncology":
        rows = rows.filter(F.col("primary_specialty").contains("Onc"))
    elif filter is not None:
        raise ValueError("filter must be None, 'physician' or 'oncology'")
    key = F.md5(F.concat_ws("|", F.col("dg_id"), F.lit(str(seed))))
    keyed = rows.select("dg_id", "npi_number", "professional_designation", "primary_specialty",
                        key.alias("_key"))
    ranked = rank_within(keyed, [], [F.col("_key"), F.col("dg_id")], "_rank")
    return ranked.filter(F.col("_rank") <= n).select(
        "dg_id", "npi_number", "professional_designation", "primary_specialty"
    )


def sample_event_visitors(clean_events: DataFrame, visitors: DataFrame, n: int,
                          seed: int = 0) -> DataFrame:
    """Visitors behind ``n`` page views drawn at random (reproducibly, by a
    seeded hash of the event id), with their NPI; a visitor behind several
    drawn views appears once."""
    from audiencelens.runtime import rank_within

    key = F.md5(F.concat_ws("|", F.col("event_id").cast("string"), F.lit(str(seed))))
    drawn = rank_within(
        clean_events.select("event_id", "dg_id", key.alias("_key")), [],
        [F.col("_key"), F.col("event_id")], "_rank",
    ).filter(F.col("_rank") <= n)
    ids = drawn.filter(F.col("dg_id").isNotNull()).select("dg_id").distinct()
    return visitors.join(ids, on="dg_id", how="left_semi").filter(
        F.col("npi_number").isNotNull()
    ).select("dg_id", "npi_number", "professional_designation", "primary_specialty")


def visitors_of_random_views(clean_events: DataFrame, visitors: DataFrame, n: int = 5, seed: int = 0) -> DataFrame:
    """Visitors whose NPI is that of someone behind one of ``n`` page views drawn at
    random.

    Each view has a pseudo-random key from a hash of its id and the seed, so the draw is
    uniform, reproducible and independent of partitioning. Only the ``n`` smallest keys of
    each task are kept, so ``n`` should be small. Views without a known visitor or NPI add
    nobody and are not replaced.
    """
    key = F.md5(F.concat_ws("|", F.col("event_id").cast("string"), F.lit(str(seed))))
    drawn = clean_events.select("event_id", "dg_id").orderBy(key, "event_id").limit(n)
    npis = visitors.join(F.broadcast(drawn.select("dg_id")), on="dg_id", how="left_semi").select("npi_number")
    return visitors.join(F.broadcast(npis), on="npi_number", how="left_semi").select(visitors.columns)


def listed_visitors(visitors: DataFrame, target_npis: DataFrame) -> DataFrame:
    """Each target list with the visitors on it, as ``list_name`` and the
    visitors' columns; a visitor on several lists has a row for each."""
    lists = target_npis.filter(F.col("npi_number").isNotNull()).select("list_name", "npi_number").distinct()
    return visitors.join(lists, on="npi_number", how="inner").select("list_name", *visitors.columns)


def flag_activity(visitors: DataFrame, clean_events: DataFrame) -> DataFrame:
    """``has_event`` 1 for visitors with any clean event, else 0."""
    active = clean_events.filter(F.col("dg_id").isNotNull()).select("dg_id").distinct()
    active = active.withColumn("_active", F.lit(1))
    return visitors.join(active, on="dg_id", how="left").select(
        "dg_id",
        "professional_designation",
        F.coalesce(F.col("_active"), F.lit(0)).cast("int").alias("has_event"),
    )


def active_days(clean_events: DataFrame) -> DataFrame:
    """Distinct (visitor, date) pairs of dated clean events. Events without a
    visitor count too, with a null ``dg_id``: the span of the data includes them."""
    return (
        clean_events.filter(F.col("timestamp").isNotNull())
        .select("dg_id", F.to_date("timestamp").alias("dt"))
        .distinct()
    )


def _rate_columns(first: Column, days: Column, end: Column) -> tuple[Column, Column]:
    span = F.greatest(F.lit(1), F.datediff(end, first))
    rate = (F.lit(30.0) * days) / span
    band = L.frequency_band_scaled(days * 30, span)
    return rate, band


def visit_frequency(days: DataFrame, end: Column) -> DataFrame:
    """Active days per month since each visitor's first visit, and its band."""
    per = days.groupBy("dg_id").agg(
        F.min("dt").alias("first_dt"), F.count(F.lit(1)).alias("active_days")
    )
    rate, band = _rate_columns(F.col("first_dt"), F.col("active_days"), end)
    return per.select(
        "dg_id", "first_dt", "active_days",
        rate.alias("sessions_per_month"), band.alias("frequency_category"),
    )


def frequency_by_quarter(days: DataFrame, end: Column, cuts=L.QUARTER_CUTS,
                         last=L.LAST_QUARTER) -> DataFrame:
    """Band per custom quarter, side by side; the rate still runs to the end
    date of all data. Quarters without activity are null."""
    per = (
        days.withColumn("quarter", L.quarter("dt", cuts, last))
        .groupBy("dg_id", "quarter")
        .agg(F.min("dt").alias("first_dt"), F.count(F.lit(1)).alias("active_days"))
    )
    _, band = _rate_columns(F.col("first_dt"), F.col("active_days"), end)
    per = per.withColumn("band", band)
    labels = L.quarter_labels(cuts, last)
    return per.groupBy("dg_id").agg(
        *[F.max(F.when(F.col("quarter") == q, F.col("band"))).alias(f"frequency_category_{q}")
          for q in labels]
    )


def month_span(first: dt.date, last: dt.date) -> list[tuple[int, int]]:
    """(year, month) pairs from the month of ``first`` to that of ``last``."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_column_names(months: Sequence[tuple[int, int]]) -> list[str]:
    """``frequency_category_<month>``, plus ``_<year>`` when years differ."""
    multi_year = len({y for y, _ in months}) > 1
    return [
        f"frequency_category_{MONTH_NAMES[m - 1]}" + (f"_{y}" if multi_year else "")
        for y, m in months
    ]


def frequency_by_month(days: DataFrame, months: Sequence[tuple[int, int]]) -> DataFrame:
    """Band of the count of active dates in every month of the data span.

    ``months`` fixes the columns, so no pivot-value discovery job runs. A
    month without activity gets the lowest band.
    """
    multi_year = len({y for y, _ in months}) > 1
    per = days.groupBy("dg_id", F.year("dt").alias("y"), F.month("dt").alias("m")).agg(
        F.count(F.lit(1)).alias("n")
    )
    cols = []
    for (y, m), name in zip(months, month_column_names(months)):
        hit = (F.col("m") == m) & ((F.col("y") == y) if multi_year else F.lit(True))
        cols.append(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias(name))
    wide = per.groupBy("dg_id").agg(*cols)
    names = month_column_names(months)
    return wide.select("dg_id", *[L.frequency_band_count(F.col(c)).alias(c) for c in names])


def session_visits(views: DataFrame, more: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per visitor and session (either may be null): ``days``, the dates of its
    views, and ``urls``, its number of distinct raw URLs. ``more`` names further
    aggregates of its views.

    What is known per visitor follows from this table, so a job that needs several such
    things reads the page views once. Views are combined map-side, and a session has few
    dates, so neither a busy visitor nor a long session makes a large row.
    """
    return views.groupBy("dg_id", "session_id").agg(
        F.collect_set(F.to_date("timestamp")).alias("days"),
        F.count_distinct("url").alias("urls"),
        *[c.alias(name) for name, c in (more or {}).items()],
    )


def days_of(visits: DataFrame) -> DataFrame:
    """The active days (see :func:`active_days`) in a table of visits."""
    return visits.select("dg_id", F.explode("days").alias("dt")).distinct()


def session_depth(visits: DataFrame) -> DataFrame:
    """Mean number of distinct raw URLs over each visitor's sessions. Visitors whose
    views have no session have null: they are active all the same."""
    own = F.col("session_id").isNotNull()
    return visits.filter(F.col("dg_id").isNotNull()).groupBy("dg_id").agg(
        F.count_if(own).alias("sessions"), F.avg(F.when(own, F.col("urls"))).alias("urls_per_session")
    )


def urls_per_session(clean_events: DataFrame) -> DataFrame:
    """Number of sessions and mean depth of each visitor who has sessions."""
    return session_depth(session_visits(clean_events.filter(F.col("session_id").isNotNull())))


def visitor_day_bands(days: DataFrame, end: Column, months: Sequence[tuple[int, int]],
                      cuts=L.QUARTER_CUTS, last=L.LAST_QUARTER) -> DataFrame:
    """Overall, quarterly and monthly frequency of each visitor from one
    aggregation of the visitor-day table (conditional aggregates per quarter
    and month), so the three products cost a single shuffle."""
    quarters = L.quarter_labels(cuts, last)
    multi_year = len({y for y, _ in months}) > 1
    q = L.quarter("dt", cuts, last)
    aggs = [F.min("dt").alias("first_dt"), F.count(F.lit(1)).alias("active_days")]
    for label in quarters:
        aggs.append(F.min(F.when(q == label, F.col("dt"))).alias(f"_first_{label}"))
        aggs.append(F.count_if(q == label).alias(f"_days_{label}"))
    names = month_column_names(months)
    for (y, m), name in zip(months, names):
        hit = (F.month("dt") == m) & ((F.year("dt") == y) if multi_year else F.lit(True))
        aggs.append(F.count_if(hit).alias(f"_n_{name}"))
    per = days.groupBy("dg_id").agg(*aggs)
    rate, band = _rate_columns(F.col("first_dt"), F.col("active_days"), end)
    cols = ["dg_id", rate.alias("sessions_per_month"), band.alias("frequency_category")]
    for label in quarters:
        _, qband = _rate_columns(F.col(f"_first_{label}"), F.col(f"_days_{label}"), end)
        cols.append(F.when(F.col(f"_days_{label}") > 0, qband).alias(f"frequency_category_{label}"))
    for name in names:
        cols.append(L.frequency_band_count(F.col(f"_n_{name}")).alias(name))
    return per.select(*cols)


def visitor_summary(cohort: DataFrame, visits: DataFrame, end: Column,
                    months: Sequence[tuple[int, int]], personas: DataFrame | None,
                    cuts=L.QUARTER_CUTS, last=L.LAST_QUARTER) -> DataFrame:
    """One row per cohort visitor: attributes, activity, frequency overall,
    per quarter and per month, URLs per session and persona.

    ``visits`` are those of :func:`session_visits`. Everything is one row
    per visitor before it is joined to the cohort. Inactive visitors keep null
    metrics. A cohort may have a ``list_name``: then it has a row for each
    list of a visitor, and so do the personas.
    """
    keys = [c for c in ("list_name", "dg_id") if c in cohort.columns]
    out = (
        cohort.select(*keys[:-1], *VISITOR_ATTRIBUTES)
        .join(session_depth(visits).withColumn("has_event", F.lit(1)), on="dg_id", how="left")
        .join(visitor_day_bands(days_of(visits), end, months, cuts, last), on="dg_id", how="left")
    )
    persona_col = F.lit(None).cast("string")
    if personas is not None:
        out = out.join(personas.select(*keys, "persona"), on=keys, how="left")
        persona_col = F.col("persona")
    qcols = [f"frequency_category_{q}" for q in L.quarter_labels(cuts, last)]
    mcols = month_column_names(months)
    return out.select(
        *keys[:-1],
        *VISITOR_ATTRIBUTES,
        F.coalesce(F.col("has_event"), F.lit(0)).cast("int").alias("has_event"),
        "sessions_per_month",
        "urls_per_session",
        "frequency_category",
        *qcols,
        *mcols,
        persona_col.alias("persona"),
    )


def cohort_overview(summary: DataFrame) -> DataFrame:
    """One-row summary of a visitor summary: activity, bands, depth."""
    act = F.col("has_event") == 1
    fc = F.col("frequency_category")
    return summary.agg(
        F.count(F.lit(1)).alias("submitted"),
        F.count_if(act).alias("active"),
        F.count_if(fc == L.BAND_LOW).alias("less_than_monthly"),
        F.count_if(fc == L.BAND_MID).alias("monthly_1_10"),
        F.count_if(fc == L.BAND_HIGH).alias("more_than_10"),
        F.count_if(act & (F.col("urls_per_session") > 1)).alias("_deep"),
        F.avg(F.when(act, F.col("urls_per_session"))).alias("mean_pages"),
    ).select(
        "submitted",
        "active",
        F.try_divide(F.col("active") * 100.0, F.col("submitted")).alias("pct_active"),
        "less_than_monthly",
        "monthly_1_10",
        "more_than_10",
        F.try_divide(F.col("_deep") * 100.0, F.col("active")).alias("pct_over_one_page"),
        "mean_pages",
    )


def specialty_frequency(summary: DataFrame, min_active: int = 10) -> DataFrame:
    """Per specialty with enough active visitors: count, mean rate, rank by
    active visitors, and flags on the least and most active specialties."""
    from pyspark.sql.window import Window

    per = (
        summary.filter((F.col("has_event") == 1) & F.col("primary_specialty").isNotNull())
        .groupBy("primary_specialty")
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.avg("sessions_per_month").alias("mean_sessions_per_month"),
        )
        .filter(F.col("active") >= min_active)
    )
    # One row per specialty: a bounded table, ranked in one partition.
    by_active = Window.orderBy(F.desc("active"), F.asc("primary_specialty"))
    low = Window.orderBy(F.asc("mean_sessions_per_month"), F.asc("primary_specialty"))
    high = Window.orderBy(F.desc("mean_sessions_per_month"), F.asc("primary_specialty"))
    return per.select(
        "primary_specialty",
        "active",
        "mean_sessions_per_month",
        F.row_number().over(by_active).alias("rank_by_active"),
        (F.row_number().over(low) == 1).cast("int").alias("least_active"),
        (F.row_number().over(high) == 1).cast("int").alias("most_active"),
    )


# The kinds of favorites: the labels that a visitor's views bear.
FAVORITES = ("site_category", "disease_category")


def session_labels() -> dict[str, Column]:
    """The labels of each kind that a session's views bear, for :func:`session_visits`."""
    return {kind: F.collect_set(kind) for kind in FAVORITES}


def favorite_labels(visits: DataFrame) -> DataFrame:
    """Each visitor's label of each kind with the most sessions; ties go to the
    smallest label."""
    kinds = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("labels")) for kind in FAVORITES]))
    per = (
        visits.filter(F.col("session_id").isNotNull() & F.col("dg_id").isNotNull())
        .select("dg_id", kinds.alias("_k"))
        .select("dg_id", "_k.kind", F.explode("_k.labels").alias("label"))
        .groupBy("dg_id", "kind", "label")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    best = F.min_by(F.struct("label", "sessions"), F.struct(-F.col("sessions"), F.col("label")))
    return per.groupBy("dg_id", "kind").agg(best.alias("_b")).select("dg_id", "kind", "_b.label", "_b.sessions")


def favorite_category(categorized: DataFrame, visitors: DataFrame) -> DataFrame:
    """Each listed visitor's site category and disease category with the most
    distinct sessions."""
    favorites = favorite_labels(session_visits(categorized, session_labels()))
    # An inner join, as Spark would move a semi join below the aggregates.
    return favorites.join(visitors.select("dg_id").distinct(), on="dg_id", how="inner")


def visitor_interest(frequency: DataFrame, depth: DataFrame, favorites: DataFrame,
                     visitors: DataFrame) -> DataFrame:
    """Frequency, depth and both favorites per visitor; missing any drops it."""
    site = favorites.filter(F.col("kind") == "site_category").select(
        "dg_id", F.col("label").alias("favorite_site_category")
    )
    disease = favorites.filter(F.col("kind") == "disease_category").select(
        "dg_id", F.col("label").alias("favorite_disease_category")
    )
    attrs = visitors.select("dg_id", "npi_number", "primary_specialty")
    return (
        frequency.select("dg_id", "sessions_per_month", "frequency_category")
        .join(depth.select("dg_id", "urls_per_session"), on="dg_id", how="inner")
        .join(site, on="dg_id", how="inner")
        .join(disease, on="dg_id", how="inner")
        .join(attrs, on="dg_id", how="inner")
        .select(
            "dg_id", "npi_number", "primary_specialty", "sessions_per_month",
            "frequency_category", "urls_per_session", "favorite_site_category",
            "favorite_disease_category",
        )
    )


def cohort_event_extract(views: DataFrame, cohort: DataFrame, url_categories: DataFrame) -> DataFrame:
    """Categorized views of cohort visitors with their attributes and the
    ``authorized`` flag (identity exactly ``AUT``).

    Views meet their visitors before they are categorized, as a view may then
    become several wide rows.
    """
    attrs = cohort.select(
        "dg_id", "npi_number", "primary_specialty", "professional_designation",
        (F.col("identity_type") == "AUT").cast("int").alias("_aut"),
    )
    own = views.select("event_id", "dg_id", "session_id", "timestamp", "url").join(bounded_broadcast(attrs), on="dg_id", how="inner")
    return categorize_events(own, url_categories).select(
        "event_id", "url_category_id", "dg_id", "session_id", "timestamp", "url",
        "npi_number", "primary_specialty", "professional_designation",
        "site_category", "site_sub_category", "disease_category", "disease", "pharma_firm",
        F.coalesce(F.col("_aut"), F.lit(0)).cast("int").alias("authorized"),
    )


def target_list_engagement(target_npis: DataFrame, visitors: DataFrame, activity: DataFrame,
                           sessions: DataFrame, personas: DataFrame) -> DataFrame:
    """Per target list: listed NPIs, matched and active visitors, their
    sessions, and how their personas split. A visitor on two lists counts in
    both."""
    lists = target_npis.filter(F.col("npi_number").isNotNull()).select(
        "list_name", "npi_number"
    ).distinct()
    listed = lists.groupBy("list_name").agg(F.count(F.lit(1)).alias("listed_npis"))
    matched = lists.join(
        visitors.select("dg_id", "npi_number").filter(F.col("npi_number").isNotNull()),
        on="npi_number", how="inner",
    ).select("list_name", "dg_id").distinct()
    per_visitor = (
        sessions.groupBy("dg_id").agg(
            F.count(F.lit(1)).alias("_sessions"),
            F.count_if(F.col("use_case") == L.USE_PHARMA).alias("_pharma_sessions"),
        )
    )
    enriched = (
        matched.join(activity.select("dg_id", "has_event"), on="dg_id", how="left")
        .join(per_visitor, on="dg_id", how="left")
        .join(personas.select("dg_id", "persona"), on="dg_id", how="left")
    )
    agg = enriched.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("matched_visitors"),
        F.count_if(F.col("has_event") == 1).alias("active_visitors"),
        F.coalesce(F.sum("_sessions"), F.lit(0)).alias("sessions"),
        F.coalesce(F.sum("_pharma_sessions"), F.lit(0)).alias("pharma_sessions"),
        *[F.count_if(F.col("persona") == p).alias(n) for p, n in (
            (L.UNICORN, "unicorn"), (L.BOOKWORM, "bookworm"), (L.BUTTERFLY, "butterfly"), (L.CAT, "cat"))],
    )
    names = target_npis.select("list_name").distinct()
    out = names.join(listed, on="list_name", how="left").join(agg, on="list_name", how="left")
    zero = F.lit(0).cast("long")
    cols = ["matched_visitors", "active_visitors", "sessions", "pharma_sessions",
            "unicorn", "bookworm", "butterfly", "cat"]
    out = out.select("list_name", *[F.coalesce(F.col(c), zero).alias(c) for c in ["listed_npis"] + cols])
    return out.select(
        "list_name", "listed_npis", "matched_visitors", "active_visitors",
        F.try_divide(F.col("active_visitors").cast("double"), F.col("matched_visitors")).alias("pct_active"),
        "sessions", "pharma_sessions", "unicorn", "bookworm", "butterfly", "cat",
    )


def site_labels(url_categories: DataFrame, bridges: DataFrame) -> DataFrame:
    """The labels of each taxonomy row: url_category_id, kind (``site_category`` or
    ``disease_category``) and label, each once."""
    own = url_categories.select("url_category_id", F.lit("site_category").alias("kind"), F.col("site_category").alias("label"))
    areas = bridges.filter(F.col("kind") == "disease_category").select("url_category_id", "kind", "label")
    return own.filter(F.col("label").isNotNull()).unionByName(areas).distinct()


def content_by_frequency(visits: DataFrame, frequency: DataFrame, labels: DataFrame) -> DataFrame:
    """Which labels the visitors of each frequency band look at.

    ``visits`` have ``sites``, the taxonomy rows that their views match. Sessions are
    counted once, also if several visitors share one.
    """
    bands = frequency.select("dg_id", "frequency_category")
    sizes = bands.groupBy("frequency_category").agg(F.count(F.lit(1)).alias("_size"))
    viewed = (
        visits.filter(F.col("dg_id").isNotNull())
        .select("dg_id", "session_id", F.explode("sites").alias("url_category_id"))
        .join(bounded_broadcast(labels), on="url_category_id", how="inner")
        .select("dg_id", "session_id", "kind", "label").distinct()
        .join(bands, on="dg_id", how="inner")
    )
    counts = viewed.groupBy("frequency_category", "kind", "label").agg(
        F.count_distinct("dg_id").alias("visitors"), F.count_distinct("session_id").alias("sessions")
    )
    return counts.join(F.broadcast(sizes), on="frequency_category", how="inner").select(
        "frequency_category", "kind", "label", "visitors", "sessions", (F.col("visitors") / F.col("_size")).alias("share_of_band")
    )


def sessions_by_label(visits: DataFrame, labels: DataFrame) -> DataFrame:
    """Per visitor and label, the sessions with a view that bears it: dg_id, label,
    sessions. ``visits`` have ``sites`` as for :func:`content_by_frequency`."""
    return (
        visits.filter(F.col("dg_id").isNotNull() & F.col("session_id").isNotNull())
        .select("dg_id", "session_id", F.explode("sites").alias("url_category_id"))
        .join(bounded_broadcast(labels), on="url_category_id", how="inner")
        .select("dg_id", "session_id", "label").distinct()
        .groupBy("dg_id", "label").agg(F.count(F.lit(1)).alias("sessions"))
    )


def target_lookalikes(interests: DataFrame, flagged_visitors: DataFrame, target_npis: DataFrame) -> DataFrame:
    """For each target list, how much the reading of every other practitioner is like
    that of the listed ones.

    ``interests`` has dg_id, label and sessions. Each visitor's counts are scaled to length
    1, and a list's profile is the mean of its visitors. ``similarity`` is the cosine of
    the angle to the profile. Excluded visitors count for profiles but are not returned.
    """
    lengths = interests.groupBy("dg_id").agg(F.sqrt(F.sum(F.col("sessions").cast("double") ** 2)).alias("_length"))
    scaled = interests.join(lengths, on="dg_id", how="inner").select("dg_id", "label", (F.col("sessions") / F.col("_length")).alias("weight"))
    known = flagged_visitors.filter(F.col("npi_number").isNotNull()).select("dg_id", "npi_number", "exclude")
    scaled = materialized(scaled.join(known, on="dg_id", how="inner"))

    lists = target_npis.filter(F.col("npi_number").isNotNull()).select("list_name", "npi_number").distinct()
    listed = scaled.join(bounded_broadcast(lists), on="npi_number", how="inner")
    # The angle doesn't change if the sum stands for the mean.
    profile = materialized(listed.groupBy("list_name", "label").agg(F.sum("weight").alias("share")))
    sizes = profile.groupBy("list_name").agg(F.sqrt(F.sum(F.col("share") ** 2)).alias("_size"))
    profile = profile.join(sizes, on="list_name", how="inner").select("list_name", "label", (F.col("share") / F.col("_size")).alias("share"))

    names = sorted(r.list_name for r in sizes.select("list_name").collect())  # one row per list
    others = scaled.filter(F.col("exclude") == 0)
    product = others.join(bounded_broadcast(profile), on="label", how="inner").groupBy("list_name", "dg_id").agg(
        F.sum(F.col("weight") * F.col("share")).alias("_cosine")
    )
    whole = (
        others.select("dg_id", "npi_number").distinct()
        .select("dg_id", "npi_number", F.explode(F.lit(names) if names else F.array().cast("array<string>")).alias("list_name"))
        .join(bounded_broadcast(lists), on=["list_name", "npi_number"], how="left_anti")
    )
    return whole.join(product, on=["list_name", "dg_id"], how="left").select(
        "list_name", "dg_id", "npi_number", F.least(F.coalesce("_cosine", F.lit(0.0)), F.lit(1.0)).alias("similarity")
    )
