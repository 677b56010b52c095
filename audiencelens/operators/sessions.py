"""Use-case tagging, calendar parts and one row per browsing session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audiencelens.functions import labels as L
from audiencelens.runtime import bounded_broadcast


def tag_use_cases(categorized: DataFrame) -> DataFrame:
    """Add the three-way, four-way and branded use case of each row."""
    return categorized.select(
        "*",
        L.use_case("site_category").alias("use_case"),
        L.use_case_four("site_category").alias("use_case_four"),
        L.use_case_branded("site_category", "site_sub_category").alias("use_case_branded"),
    )


def add_calendar(events: DataFrame, cuts=L.QUARTER_CUTS, last=L.LAST_QUARTER) -> DataFrame:
    """Calendar parts of each event's timestamp (no time zone is applied).

    Weekday counts Monday as 0; week is the ISO week number.
    """
    ts = F.col("timestamp")
    return events.filter(ts.isNotNull()).select(
        "event_id",
        "timestamp",
        F.to_date(ts).alias("dt"),
        F.hour(ts).alias("hour"),
        F.weekday(ts).alias("weekday"),
        F.weekofyear(ts).alias("week"),
        F.month(ts).alias("month"),
        F.date_format(ts, "MMMM").alias("month_name"),
        F.year(ts).alias("year"),
        L.quarter(ts, cuts, last).alias("quarter"),
    )


def first_row_order() -> F.Column:
    """Order that picks a session's first row: lowest event id, then lowest
    taxonomy id with null last. It follows delivery order, not time."""
    ucid = F.col("url_category_id")
    return F.struct(F.col("event_id"), ucid.isNull(), ucid)


SESSION_COLUMNS = (
    "dg_id",
    "timestamp",
    "url",
    "url_category_id",
    "site_category",
    "site_sub_category",
    "disease_category",
    "disease",
    "pharma_firm",
    "use_case",
)


def session_rollup(tagged: DataFrame, cuts=L.QUARTER_CUTS, last=L.LAST_QUARTER,
                   more: Mapping[str, Column] | None = None, url_categories: DataFrame | None = None) -> DataFrame:
    """One row per ``session_id`` with its first row's columns and its row
    count, before any visitor filter. ``more`` names further aggregates.

    ``min_by`` over a narrow struct is a declarative aggregate, so Spark
    combines map-side and only one row per session and task crosses the
    shuffle; long sessions cannot skew it.

    With the taxonomy in ``url_categories``, the sessions get their labels from it by
    ``url_category_id``, so that page views are sorted and shuffled without them.
    """
    kept = SESSION_COLUMNS if url_categories is None else SESSION_COLUMNS[:4]
    first = F.min_by(F.struct(*[F.col(c) for c in kept]), first_row_order())
    rolled = (
        tagged.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("page_views"),
             *[c.alias(name) for name, c in (more or {}).items()])
        .select("session_id", "_first.*", "page_views", *(more or {}))
    )
    if url_categories is not None:
        labels = url_categories.select("url_category_id", *SESSION_COLUMNS[4:-1])
        rolled = rolled.join(bounded_broadcast(labels), on="url_category_id", how="left").withColumn(
            "use_case", L.use_case("site_category")
        )
    return rolled.select(
        "session_id", *SESSION_COLUMNS, L.quarter(F.col("timestamp"), cuts, last).alias("quarter"), "page_views", *(more or {})
    )


def first_view() -> Column:
    """The first of a group of tagged rows in delivery order: its place and its use case."""
    return F.min(F.struct(
        "event_id", F.col("url_category_id").isNull().alias("no_site"), "url_category_id", "use_case"
    ))


def use_cases_of_sessions(visits: DataFrame) -> DataFrame:
    """The use case of each session and the visitor who has its first view: session_id,
    dg_id, use_case. ``visits`` has one row per visitor and session with its
    :func:`first_view` as ``first``."""
    return (
        visits.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min(F.struct("first", "dg_id")).alias("_f"))
        .select("session_id", "_f.dg_id", "_f.first.use_case")
    )


def sessions_of(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Sessions built from the members' own views alone, each belonging to the
    member who has its first one.

    ``visits`` are as in :func:`use_cases_of_sessions`. ``members`` has dg_id, and may have columns that name groups; sessions are
    then built for each group apart. Sessions are one row per visitor before the
    join, so a busy visitor's page views never meet there.
    """
    groups = [c for c in members.columns if c != "dg_id"]
    return (
        visits.filter(F.col("session_id").isNotNull())
        .join(members, on="dg_id", how="inner")
        .groupBy(*groups, "session_id")
        .agg(F.min(F.struct("first", "dg_id")).alias("_f"))
        .select(*groups, "session_id", "_f.dg_id", "_f.first.use_case")
    )


def aggregate_sessions(tagged: DataFrame, visitors: DataFrame, cuts=L.QUARTER_CUTS,
                       last=L.LAST_QUARTER, more: Mapping[str, Column] | None = None,
                       url_categories: DataFrame | None = None) -> DataFrame:
    """Sessions whose first row belongs to a listed visitor.

    Sessions are aggregated before the join, so the join sees one row per
    session rather than one per page view.
    """
    listed = visitors.select("dg_id").filter(F.col("dg_id").isNotNull()).distinct()
    return session_rollup(tagged, cuts, last, more, url_categories).join(listed, on="dg_id", how="left_semi").select(
        "session_id", *SESSION_COLUMNS[:-1], "use_case", "quarter", "page_views", *(more or {})
    )


# The column that holds each scheme's use case.
SCHEMES = {"three": "use_case", "four": "use_case_four", "branded": "use_case_branded"}


def sessions_with_use_cases(tagged: DataFrame, visitors: DataFrame) -> DataFrame:
    """Sessions with the distinct use cases of all their rows, one array for each
    scheme. The schemes have few labels, so the arrays are short."""
    return aggregate_sessions(tagged, visitors, more={s: F.collect_set(c) for s, c in SCHEMES.items()})


def use_case_report(sessions: DataFrame) -> DataFrame:
    """Sessions, visitors and page views per scheme and combination of use cases;
    a session with none but ``other`` is ``other``."""
    def combination(scheme: str) -> Column:
        named = F.array_sort(F.filter(scheme, lambda u: F.lower(u) != L.USE_OTHER))
        return F.struct(F.lit(scheme).alias("scheme"), F.array_join(named, " + ").alias("_named"),
                        F.size(named).alias("n_use_cases"))

    per_visitor = (
        sessions.select("dg_id", "page_views", F.explode(F.array(*[combination(s) for s in SCHEMES])).alias("_c"))
        .groupBy("_c.scheme", "_c._named", "_c.n_use_cases", "dg_id")
        .agg(F.count(F.lit(1)).alias("_sessions"), F.sum("page_views").alias("_views"))
    )
    per = per_visitor.groupBy("scheme", "_named", "n_use_cases").agg(
        F.sum("_sessions").alias("sessions"), F.count(F.lit(1)).alias("visitors"), F.sum("_views").alias("page_views")
    )
    # A scheme has one row per combination of its few labels.
    total = F.sum("sessions").over(Window.partitionBy("scheme"))
    return per.select(
        "scheme", F.when(F.col("n_use_cases") == 0, L.USE_OTHER).otherwise(F.col("_named")).alias("use_cases"),
        "n_use_cases", "sessions", "visitors", "page_views", (F.col("sessions") / total).alias("share"),
    )
