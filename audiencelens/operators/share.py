"""Authenticated share of pharma-site traffic and its peer benchmarks.

Identified sessions come from categorized page views of listed visitors;
anonymous sessions come as daily counts per domain. Every job aggregates the
page views to sessions or sites before joining visitors or the taxonomy, so
the joins see small inputs and hot visitors are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audiencelens.functions.urls import site_root, clean_url
from audiencelens.runtime import bounded_broadcast

PHARMA = "Pharma"
AUTHENTICATED = "AUT"
TAXONOMY_LABELS = ("site_sub_category", "disease_category", "disease", "pharma_firm")


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    """num / den as a double; null when den is null or 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pharma_daily_activity(categorized: DataFrame, visitors: DataFrame,
                          url_categories: DataFrame) -> DataFrame:
    """Per pharma taxonomy row and day: identified sessions and how many were
    authenticated.

    A session counts once per site, on the date of its first row by event id.
    The first rows are found by one partial aggregation keyed by
    (visitor, session, site); only then are visitors and the taxonomy joined.
    """
    firsts = (
        categorized.filter(
            (F.col("site_category") == PHARMA)
            & F.col("timestamp").isNotNull()
            & F.col("dg_id").isNotNull()
        )
        .groupBy("dg_id", "session_id", "category_url")
        .agg(F.min_by(F.to_date("timestamp"), F.col("event_id")).alias("dt"))
    )
    ident = visitors.select("dg_id", (F.col("identity_type") == AUTHENTICATED).alias("_aut"))
    per_site = (
        firsts.join(ident, on="dg_id", how="inner")
        .groupBy("category_url", "dt")
        .agg(
            F.count_if(F.col("_aut")).alias("authorized_visits"),
            F.count(F.lit(1)).alias("identified_visits"),
        )
    )
    tax = bounded_broadcast(
        url_categories.select(
            "url_category_id",
            F.col("url").alias("category_url"),
            "url",
            *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TAXONOMY_LABELS],
        )
    )
    return per_site.join(tax, on="category_url", how="inner").select(
        "url_category_id",
        "dt",
        "url",
        site_root(clean_url("url")).alias("stripped_url"),
        *TAXONOMY_LABELS,
        "authorized_visits",
        "identified_visits",
    )


def daily_auth_share(daily_activity: DataFrame, anonymous: DataFrame,
                     missing_unknown: str = "null") -> DataFrame:
    """Daily rows with anonymous sessions of the same root and day.

    ``missing_unknown='zero'`` counts a day without anonymous rows as zero
    anonymous sessions instead of leaving its total null.
    """
    joined = daily_activity.join(anonymous, on=["stripped_url", "dt"], how="left")
    unk = F.col("unk_sessions")
    if missing_unknown == "zero":
        unk = F.coalesce(unk, F.lit(0).cast("long"))
    elif missing_unknown != "null":
        raise ValueError("missing_unknown must be 'null' or 'zero'")
    total = F.col("identified_visits") + F.col("unk_sessions")
    return joined.withColumn("unk_sessions", unk).select(
        "url_category_id",
        "dt",
        "url",
        "stripped_url",
        *TAXONOMY_LABELS,
        "authorized_visits",
        "identified_visits",
        "unk_sessions",
        total.alias("total_visits"),
        _ratio(F.col("authorized_visits"), total).alias("pct_authorized"),
    )


def monthly_auth_share(daily_share: DataFrame, url_categories: DataFrame,
                       by_year: bool = False) -> DataFrame:
    """Sum the daily rows per taxonomy row and month, with raw taxonomy columns.

    Months of different years merge unless ``by_year``; then a ``year``
    column is added to the key.
    """
    keys = ["url_category_id"] + (["year"] if by_year else []) + ["month"]
    monthly = (
        daily_share.withColumn("month", F.month("dt"))
        .withColumn("year", F.year("dt"))
        .groupBy(*keys)
        .agg(
            F.sum("authorized_visits").alias("authorized_visits"),
            F.sum("identified_visits").alias("identified_visits"),
            F.sum("unk_sessions").alias("unk_sessions"),
            F.sum("total_visits").alias("total_visits"),
        )
    )
    tax = bounded_broadcast(url_categories)
    return monthly.join(tax, on="url_category_id", how="inner").select(
        *url_categories.columns,
        *keys[1:],
        "authorized_visits",
        "identified_visits",
        "unk_sessions",
        "total_visits",
        _ratio(F.col("authorized_visits"), F.col("total_visits")).alias("pct_authorized"),
    )


def auth_share_trend(daily_share: DataFrame, url_categories: DataFrame) -> DataFrame:
    """Authenticated share of each pharma site per calendar month, beside that of the
    month just before (null if that month has no rows).

    Months of different years stay apart. ``daily_share`` should count missing anonymous
    days as zero, so that a month's total covers all its days.
    """
    counts = ("authorized_visits", "identified_visits", "unk_sessions", "total_visits")
    monthly = daily_share.groupBy("url_category_id", F.trunc("dt", "month").alias("month")).agg(*[F.sum(c).alias(c) for c in counts])
    share = _ratio(F.col("authorized_visits"), F.col("total_visits"))
    monthly = monthly.withColumn("pct_authorized", share)
    # A site has one row per month.
    before = Window.partitionBy("url_category_id").orderBy("month")
    adjacent = F.lag("month").over(before) == F.add_months("month", -1)
    monthly = monthly.withColumn("pct_before", F.when(adjacent, F.lag("pct_authorized").over(before)))
    sites = bounded_broadcast(url_categories.select("url_category_id", "url", "pharma_firm"))
    return monthly.join(sites, on="url_category_id", how="inner").select(
        "url_category_id", "month", "url", "pharma_firm", *counts, "pct_authorized", "pct_before"
    )


def site_auth_share(categorized: DataFrame, visitors: DataFrame) -> DataFrame:
    """All-time authenticated share of identified page views per pharma site.

    Page views are first counted per (site, visitor), so the visitor join sees
    one row per pair; ``pharma_id`` numbers sites by URL from 0 over the
    small per-site table.
    """
    per_pair = (
        categorized.filter((F.col("site_category") == PHARMA) & F.col("dg_id").isNotNull())
        .groupBy("category_url", "dg_id")
        .agg(
            F.count(F.lit(1)).alias("_views"),
            F.max("disease_category").alias("disease_category"),
            F.max("disease").alias("disease"),
            F.max("pharma_firm").alias("pharma_firm"),
        )
    )
    ident = visitors.select("dg_id", (F.col("identity_type") == AUTHENTICATED).alias("_aut"))
    per_site = (
        per_pair.join(ident, on="dg_id", how="inner")
        .groupBy(F.col("category_url").alias("url"))
        .agg(
            F.sum(F.when(F.col("_aut"), F.col("_views")).otherwise(0)).alias("authorized_visits"),
            F.sum("_views").alias("total_visits"),
            F.max("disease_category").alias("disease_category"),
            F.max("disease").alias("disease"),
            F.max("pharma_firm").alias("pharma_firm"),
        )
    )
    numbered = per_site.withColumn(
        "pharma_id",
        (F.row_number().over(_global_order("url")) - 1).cast("long"),
    )
    return numbered.select(
        "pharma_id",
        "url",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("disease_category", "disease", "pharma_firm")],
        F.col("authorized_visits").cast("long").alias("authorized_visits"),
        "total_visits",
        _ratio(F.col("authorized_visits"), F.col("total_visits")).alias("pct_authorized"),
    )


def site_auth_share_by_root(categorized: DataFrame, visitors: DataFrame) -> DataFrame:
    """All-time authenticated share of identified pharma page views per site
    root, pooling the taxonomy rows that share a root."""
    per_pair = (
        categorized.filter((F.col("site_category") == PHARMA) & F.col("dg_id").isNotNull())
        .groupBy("stripped_url", "dg_id")
        .agg(F.count(F.lit(1)).alias("_views"))
    )
    ident = visitors.select("dg_id", (F.col("identity_type") == AUTHENTICATED).alias("_aut"))
    return (
        per_pair.join(ident, on="dg_id", how="inner")
        .groupBy("stripped_url")
        .agg(
            F.sum(F.when(F.col("_aut"), F.col("_views")).otherwise(0)).cast("long").alias("authorized_visits"),
            F.sum("_views").alias("total_visits"),
        )
        .withColumn("pct_authorized", _ratio(F.col("authorized_visits"), F.col("total_visits")))
    )


def _global_order(col: str):
    from pyspark.sql.window import Window

    # Used only on per-site tables, whose size is bounded by the taxonomy.
    return Window.orderBy(col)


def auth_share_rollup(monthly: DataFrame, dimension: str, firm: str | None = None) -> DataFrame:
    """Pooled share of monthly rows by firm, raw disease category, or site."""
    if dimension not in ("pharma_firm", "disease_category", "url"):
        raise ValueError("dimension must be pharma_firm, disease_category or url")
    rows = monthly
    if dimension == "url" and firm is not None:
        rows = rows.filter(F.col("pharma_firm") == firm)
    return (
        rows.filter(F.col(dimension).isNotNull())
        .groupBy(F.col(dimension).alias("value"))
        .agg(
            F.sum("authorized_visits").alias("authorized_visits"),
            F.sum("total_visits").alias("total_visits"),
            F.count(F.lit(1)).alias("site_months"),
        )
        .select(
            F.lit(dimension).alias("dimension"),
            "value",
            "authorized_visits",
            "total_visits",
            "site_months",
            _ratio(F.col("authorized_visits"), F.col("total_visits")).alias("pct_authorized"),
        )
    )


def overall_auth_share(monthly: DataFrame) -> DataFrame:
    """Grand totals, pooled share, and the mean of monthly shares."""
    tot = F.col("total_visits")
    has_total = tot.isNotNull() & (tot != 0)
    return monthly.agg(
        F.sum("authorized_visits").alias("authorized_visits"),
        F.sum("identified_visits").alias("identified_visits"),
        F.sum("total_visits").alias("total_visits"),
        F.avg(F.when(has_total, F.col("authorized_visits") / tot)).alias("mean_monthly_share"),
        F.avg(F.when(has_total, F.col("identified_visits") / tot)).alias(
            "mean_monthly_identified_share"
        ),
    ).select(
        "authorized_visits",
        "identified_visits",
        "total_visits",
        _ratio(F.col("authorized_visits"), F.col("total_visits")).alias("pooled_share"),
        "mean_monthly_share",
        "mean_monthly_identified_share",
    )


def disease_auth_monthly(monthly: DataFrame, bridges: DataFrame) -> DataFrame:
    """Monthly share pooled per disease label over every site bearing it.

    ``bridges`` holds (url_category_id, kind, label) rows; a label listed twice
    for one site counts that site twice. ``num_sites`` counts the distinct
    sites bearing the label that have any monthly row.
    """
    joined = monthly.select(
        "url_category_id", "month", "authorized_visits", "identified_visits",
        "unk_sessions", "total_visits",
    ).join(bridges, on="url_category_id", how="inner")
    sums = joined.groupBy("kind", "label", "month").agg(
        F.sum("authorized_visits").alias("authorized_visits"),
        F.sum("identified_visits").alias("identified_visits"),
        F.sum("unk_sessions").alias("unk_sessions"),
        F.sum("total_visits").alias("total_visits"),
    )
    sites = joined.groupBy("kind", "label").agg(
        F.count_distinct("url_category_id").alias("num_sites")
    )
    return sums.join(sites, on=["kind", "label"], how="inner").select(
        "kind",
        "label",
        "month",
        "authorized_visits",
        "identified_visits",
        "unk_sessions",
        "total_visits",
        _ratio(F.col("authorized_visits"), F.col("total_visits")).alias("pct_authorized"),
        "num_sites",
    )


def leave_one_out_peers(site_share: DataFrame) -> DataFrame:
    """Per site, the pooled share of the other sites in its disease category.

    Category totals are one aggregate; each site then subtracts its own
    values, so no pairs of sites are formed.
    """
    cat = site_share.groupBy("disease_category").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("authorized_visits").alias("_auth"),
        F.sum("total_visits").alias("_total"),
    )
    joined = site_share.join(cat, on="disease_category", how="inner")
    peer_auth = F.col("_auth") - F.col("authorized_visits")
    peer_total = F.col("_total") - F.col("total_visits")
    return joined.filter(F.col("_n") > 1).select(
        "url",
        "disease_category",
        (F.col("_n") - 1).alias("peer_sites"),
        peer_auth.alias("peer_authorized"),
        peer_total.alias("peer_total"),
        _ratio(peer_auth, peer_total).alias("peer_pct_authorized"),
    )


def _pct100(num: F.Column, den: F.Column) -> F.Column:
    """Percentage rounded half-up to 2 decimals; null for a zero total."""
    return F.round(F.try_divide(num.cast("double") * 100.0, den.cast("double")), 2)


def _disease_terms(col: F.Column) -> F.Column:
    """Distinct lower-cased, trimmed, non-empty comma-separated terms."""
    from audiencelens.functions.urls import trim_whitespace

    pieces = F.transform(F.split(F.lower(col), ","), lambda p: trim_whitespace(p))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


GRAM = 3


def _grams(text: F.Column) -> F.Column:
    """The distinct substrings of up to ``GRAM`` characters."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    sizes = F.sequence(F.lit(1), F.lit(GRAM))
    return F.array_distinct(F.flatten(F.transform(places, lambda at: F.transform(sizes, lambda n: F.substring(text, at, n)))))


def peer_benchmark(site_share: DataFrame, min_sites: int = 3, scope: str = "all") -> DataFrame:
    """Per pharma site: its own share, its disease category's pooled share
    and the pooled share of each of its diseases, as percentages.

    Category peers share the raw category text (blank included) and need at
    least ``min_sites`` sites; only then are diseases benchmarked. A disease
    term's peers are the sites whose lower-cased disease text contains it
    (``scope='category'`` searches only inside the site's category). Peer
    totals are computed once per category or term and joined back, so no
    per-site loop and no pairs of sites are formed. Terms meet only the sites
    whose text has their first three letters.
    """
    if scope not in ("all", "category"):
        raise ValueError("scope must be 'all' or 'category'")
    sites = site_share.select(
        "pharma_id", "url", "disease_category", "disease", "authorized_visits", "total_visits"
    )
    own = sites.select(
        "pharma_id", "url", F.lit("main pharma site").alias("level"), F.col("url").alias("name"),
        _pct100(F.col("authorized_visits"), F.col("total_visits")).alias("pct_authorized"),
        F.lit(None).cast("long").alias("number_of_sites"),
    )
    cat_stats = sites.groupBy("disease_category").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("authorized_visits").alias("_a"),
        F.sum("total_visits").alias("_t"),
    ).filter(F.col("_n") >= min_sites)
    with_cat = sites.join(cat_stats, on="disease_category", how="inner")
    cat_rows = with_cat.select(
        "pharma_id", "url", F.lit("disease category").alias("level"),
        F.col("disease_category").alias("name"), _pct100(F.col("_a"), F.col("_t")).alias("pct_authorized"),
        F.col("_n").cast("long").alias("number_of_sites"),
    )
    # Terms of sites whose category qualified.
    site_terms = with_cat.select(
        "pharma_id", "url", "disease_category", F.explode(_disease_terms(F.col("disease"))).alias("term")
    )
    terms = site_terms.select("term", "disease_category", F.substring("term", 1, GRAM).alias("gram")).distinct()
    peers = sites.select(
        F.col("disease_category").alias("_peer_cat"), F.lower(F.col("disease")).alias("_peer_disease"),
        "authorized_visits", "total_visits", F.explode(_grams(F.lower(F.col("disease")))).alias("gram"),
    )
    cond = (terms["gram"] == peers["gram"]) & F.col("_peer_disease").contains(F.col("term"))
    if scope == "category":
        cond = cond & (F.col("_peer_cat") == F.col("disease_category"))
    term_stats = terms.join(peers, on=cond, how="inner").groupBy("term", "disease_category").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("authorized_visits").alias("_a"),
        F.sum("total_visits").alias("_t"),
    ).filter(F.col("_n") >= min_sites)
    disease_rows = site_terms.join(term_stats, on=["term", "disease_category"], how="inner").select(
        "pharma_id", "url", F.lit("disease").alias("level"), F.col("term").alias("name"),
        _pct100(F.col("_a"), F.col("_t")).alias("pct_authorized"),
        F.col("_n").cast("long").alias("number_of_sites"),
    )
    return own.unionByName(cat_rows).unionByName(disease_rows)


def peer_benchmark_monthly(monthly: DataFrame, bridges: DataFrame, min_sites: int = 4) -> DataFrame:
    """Per pharma site, its monthly series stacked with the pooled monthly
    series of each of its disease labels that enough taxonomy rows bear.

    Each label is aggregated once per month over all its sites and joined
    back to the sites bearing it.
    """
    rows = monthly.filter(F.col("site_category") == PHARMA)
    site_rows = rows.select(
        "url_category_id", F.lit("site").alias("level"), F.lit(None).cast("string").alias("label"),
        "month", F.col("url").alias("pharma_site"), "pharma_firm", "authorized_visits",
        "total_visits", "pct_authorized", F.lit(None).cast("long").alias("num_sites"),
    )
    sizes = bridges.groupBy("kind", "label").agg(F.count(F.lit(1)).alias("num_sites")).filter(
        F.col("num_sites") >= min_sites
    )
    # A site listed twice under a label counts twice in the label's sums.
    bearing = bridges.groupBy("url_category_id", "kind", "label").agg(F.count(F.lit(1)).alias("_times")).join(
        sizes.select("kind", "label"), on=["kind", "label"], how="left_semi"
    )
    pooled = rows.select("url_category_id", "month", "authorized_visits", "total_visits").join(
        bearing, on="url_category_id", how="inner"
    ).groupBy("kind", "label", "month").agg(
        F.sum(F.col("authorized_visits") * F.col("_times")).alias("authorized_visits"),
        F.sum(F.col("total_visits") * F.col("_times")).alias("total_visits"),
    ).join(sizes, on=["kind", "label"], how="inner")
    sites = rows.select("url_category_id", F.col("url").alias("pharma_site"), "pharma_firm").distinct()
    peer_rows = (
        sites.join(bearing, on="url_category_id", how="inner")
        .join(pooled, on=["kind", "label"], how="inner")
        .select(
            "url_category_id", F.col("kind").alias("level"), "label", "month", "pharma_site",
            "pharma_firm", "authorized_visits", "total_visits",
            _ratio(F.col("authorized_visits"), F.col("total_visits")).alias("pct_authorized"),
            "num_sites",
        )
    )
    return site_rows.unionByName(peer_rows)
