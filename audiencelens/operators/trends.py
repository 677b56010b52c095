"""Traffic trends: firm sessions over time, time slots, devices and hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audiencelens.functions import labels as L
from audiencelens.operators.categorize import categorize_events
from audiencelens.operators.sessions import first_row_order
from audiencelens.runtime import dense_ordinal


def firm_session_credits(categorized: DataFrame) -> DataFrame:
    """Each session credited to one firm: that of its first firm-labeled row
    (lowest event id, then taxonomy id), on that row's date."""
    firsts = (
        categorized.filter(F.col("pharma_firm").isNotNull() & F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min_by(F.struct("pharma_firm", "timestamp"), first_row_order()).alias("_f"))
    )
    return firsts.select(
        "session_id",
        F.col("_f.pharma_firm").alias("pharma_firm"),
        F.to_date("_f.timestamp").alias("dt"),
    ).filter(F.col("dt").isNotNull())


def firm_sessions_daily(categorized: DataFrame) -> DataFrame:
    """Sessions credited per (firm, day)."""
    return firm_session_credits(categorized).groupBy("pharma_firm", "dt").agg(
        F.count(F.lit(1)).alias("sessions")
    )


def firm_sessions_quarterly(categorized: DataFrame, cuts=L.QUARTER_CUTS,
                            last=L.LAST_QUARTER) -> DataFrame:
    """Credited sessions per firm and custom quarter side by side, plus one
    row with a null firm holding the totals over all firms."""
    credits = firm_session_credits(categorized).withColumn("quarter", L.quarter("dt", cuts, last))
    labels = L.quarter_labels(cuts, last)
    cols = [F.count_if(F.col("quarter") == q).alias(f"{q}_session_count") for q in labels]
    per_firm = credits.groupBy("pharma_firm").agg(*cols)
    totals = per_firm.agg(*[F.sum(f"{q}_session_count").alias(f"{q}_session_count") for q in labels])
    totals = totals.select(F.lit(None).cast("string").alias("pharma_firm"), *totals.columns)
    return per_firm.unionByName(totals)


def sessions_by_time_slot(clean_events: DataFrame) -> DataFrame:
    """Distinct sessions per hour of day and per weekday (Monday 0); a
    session counts in every slot it touches."""
    base = clean_events.filter(F.col("timestamp").isNotNull() & F.col("session_id").isNotNull())
    slots = base.select(
        "session_id",
        F.explode(
            F.array(
                F.struct(F.lit("hour").alias("slot_kind"), F.hour("timestamp").alias("slot")),
                F.struct(F.lit("weekday").alias("slot_kind"), F.weekday("timestamp").alias("slot")),
            )
        ).alias("_s"),
    ).select("_s.slot_kind", "_s.slot", "session_id")
    return slots.groupBy("slot_kind", "slot").agg(F.count_distinct("session_id").alias("sessions"))


def _with_device(counts: DataFrame, devices: DataFrame) -> DataFrame:
    """Aggregated views joined to their device; a fingerprint listed twice with
    the same attributes counts once."""
    dev = devices.dropDuplicates(["machine_fingerprint"])
    return counts.join(dev, on="machine_fingerprint", how="inner")


def platform_breakdown(clean_events: DataFrame, devices: DataFrame) -> DataFrame:
    """Page views and distinct visitors per device platform."""
    known = clean_events.filter(F.col("machine_fingerprint").isNotNull())
    per_pair = known.groupBy("machine_fingerprint", "dg_id").agg(F.count(F.lit(1)).alias("_n"))
    return _with_device(per_pair, devices).groupBy("platform").agg(
        F.sum("_n").alias("page_views"), F.count_distinct("dg_id").alias("visitors")
    )


def device_trend(clean_events: DataFrame, devices: DataFrame, grain: str = "month") -> DataFrame:
    """Per (mobile flag, month or ISO week): active visitors and their mean
    number of distinct sessions."""
    if grain == "month":
        period = F.month("timestamp")
    elif grain == "week":
        period = F.weekofyear("timestamp")
    else:
        raise ValueError("grain must be 'month' or 'week'")
    dated = clean_events.filter(
        F.col("timestamp").isNotNull() & F.col("dg_id").isNotNull() & F.col("machine_fingerprint").isNotNull()
    )
    sessions = dated.select("machine_fingerprint", period.alias("period"), "dg_id", "session_id").distinct()
    per_visitor = (
        _with_device(sessions, devices)
        .filter(F.col("mobile").isNotNull())
        .groupBy("mobile", "period", "dg_id")
        .agg(F.count_distinct("session_id").alias("_sessions"))
    )
    return per_visitor.groupBy("mobile", "period").agg(
        F.count(F.lit(1)).alias("visitors"), F.avg("_sessions").alias("mean_sessions")
    )


def host_sessions(clean_events: DataFrame) -> DataFrame:
    return (
        clean_events.filter(F.col("host").isNotNull() & F.col("session_id").isNotNull())
        .groupBy("host")
        .agg(F.count_distinct("session_id").alias("sessions"))
    )


def top_hosts(clean_events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most distinct sessions, ties by host."""
    ranked = host_sessions(clean_events).orderBy(F.desc("sessions"), F.asc("host")).limit(k)
    # At most k rows remain, so ranking them in one partition is bounded.
    w = Window.orderBy(F.desc("sessions"), F.asc("host"))
    return ranked.select(F.row_number().over(w).alias("rank"), "host", "sessions")


def approx_top_hosts(clean_events: DataFrame, k: int = 10, log_size: int = 15) -> DataFrame:
    """Top hosts by an approximate distinct count of sessions.

    Each host has a sketch that starts as a short list and grows to
    ``2 ** log_size`` slots (an error of about half a per cent). Sketches merge
    map-side, so no (host, session) pairs are shuffled.
    """
    est = (
        clean_events.filter(F.col("host").isNotNull() & F.col("session_id").isNotNull())
        .groupBy("host")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("session_id", log_size)).alias("sessions"))
    )
    ranked = est.orderBy(F.desc("sessions"), F.asc("host")).limit(k)
    w = Window.orderBy(F.desc("sessions"), F.asc("host"))
    return ranked.select(F.row_number().over(w).alias("rank"), "host", "sessions")


def sessions_per_visitor_by_specialty(clean_events: DataFrame, visitors: DataFrame) -> DataFrame:
    """Per specialty: distinct visitors, distinct sessions and their ratio."""
    spec = visitors.select("dg_id", "primary_specialty").filter(
        F.col("primary_specialty").isNotNull()
    )
    pairs = clean_events.filter(F.col("dg_id").isNotNull()).select("dg_id", "session_id").distinct()
    joined = pairs.join(spec, on="dg_id", how="inner")
    per = joined.groupBy("primary_specialty").agg(
        F.count_distinct("dg_id").alias("visitors"),
        F.count_distinct("session_id").alias("sessions"),
    )
    return per.withColumn(
        "sessions_per_visitor", F.try_divide(F.col("sessions").cast("double"), F.col("visitors"))
    )


BREAKDOWNS = ("category_sub", "category_disease", "use_case", "pharma_disease",
              "pharma_specialty_disease")


def content_breakdown(tagged: DataFrame, visitors: DataFrame) -> DataFrame:
    """Distinct sessions by content labels, for five breakdowns at once.

    Each row is exploded into its five (breakdown, label1, label2) keys and
    counted with one distinct aggregation; null labels become empty text.
    Each visitor's views are reduced to distinct labels before the join.
    """
    spec = visitors.select("dg_id", "primary_specialty")
    seen = tagged.filter(F.col("session_id").isNotNull() & F.col("dg_id").isNotNull()).select(
        "dg_id", "session_id", "site_category", "site_sub_category", "disease_category", "use_case"
    ).distinct()
    rows = seen.join(spec, on="dg_id", how="inner")

    def e(c):
        return F.coalesce(F.col(c), F.lit(""))

    empty = F.lit("")
    pharma = F.col("site_category") == "Pharma"

    def key(name, a, b, cond=None):
        s = F.struct(F.lit(name).alias("breakdown"), a.alias("label1"), b.alias("label2"))
        return s if cond is None else F.when(cond, s)

    keys = F.array(
        key("category_sub", e("site_category"), e("site_sub_category")),
        key("category_disease", e("site_category"), e("disease_category")),
        key("use_case", e("use_case"), empty),
        key("pharma_disease", e("disease_category"), empty, pharma),
        key("pharma_specialty_disease", e("primary_specialty"), e("disease_category"), pharma),
    )
    exploded = rows.select("session_id", F.explode(keys).alias("_k")).filter(
        F.col("_k").isNotNull()
    )
    return exploded.select("_k.*", "session_id").groupBy("breakdown", "label1", "label2").agg(
        F.count_distinct("session_id").alias("sessions")
    )


def traffic_sources(clean_views: DataFrame, url_categories: DataFrame) -> DataFrame:
    """What visitors viewed just before they reached each pharma firm's sites.

    A session's views follow each other by time, then event id. A view of a
    firm's site is an arrival unless the view before it was of the same firm.
    Repeated deliveries of a view lie side by side there, so they add no arrival.
    One distributed sort numbers all views, and each meets the one before it by
    its number, so a very long session is spread over many tasks.
    """
    views = clean_views.filter(F.col("session_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "event_id", "dg_id", "session_id", "timestamp", "url"
    )
    labeled = categorize_events(views, url_categories, ambiguous="first").select(
        "session_id", "timestamp", "event_id", "dg_id", "site_category",
        F.when(F.col("site_category") == "Pharma", F.col("pharma_firm")).alias("firm"),
    )
    ordered = dense_ordinal(labeled, [F.col("session_id"), F.col("timestamp"), F.col("event_id")], "_at")
    before = ordered.select(
        (F.col("_at") + 1).alias("_at"), F.col("session_id").alias("_session"), F.col("firm").alias("_firm"),
        F.coalesce("site_category", F.lit("uncategorized")).alias("_category"),
    )
    same_session = F.coalesce(F.col("_session") == F.col("session_id"), F.lit(False))
    arrivals = (
        ordered.filter(F.col("firm").isNotNull())
        .join(before, on="_at", how="left")
        .filter(~same_session | ~F.col("firm").eqNullSafe(F.col("_firm")))
        .groupBy(
            F.col("firm").alias("pharma_firm"),
            F.when(same_session, F.col("_category")).otherwise("session start").alias("source"),
            "session_id", "dg_id",
        )
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per = arrivals.groupBy("pharma_firm", "source").agg(
        F.sum("_n").alias("arrivals"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("dg_id").alias("visitors"),
    )
    # A firm has one row per kind of site, so its window is small.
    total = F.sum("arrivals").over(Window.partitionBy("pharma_firm"))
    return per.withColumn("share", F.col("arrivals") / total)
