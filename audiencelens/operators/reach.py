"""Audience reach of pharma sites and firms against the practitioner universe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.runtime import bounded_broadcast

PHARMA = "Pharma"


def specialty_universe_load(specialty_universe: DataFrame) -> DataFrame:
    """Whole and tagged population per (practitioner type, specialty group)."""
    return (
        specialty_universe.filter(
            F.col("practitioner_type").isNotNull() & F.col("primary_specialty_group").isNotNull()
        )
        .groupBy("practitioner_type", "primary_specialty_group")
        .agg(
            F.sum("tagged_individuals").alias("tagged_individuals"),
            F.sum("total_universe").alias("total_universe"),
        )
    )


def universe_coverage(universe: DataFrame) -> DataFrame:
    """Share of each practitioner type's population with a known identity."""
    return universe.groupBy("practitioner_type").agg(
        F.sum("tagged_individuals").alias("tagged"), F.sum("total_universe").alias("total")
    ).withColumn("coverage", F.try_divide(F.col("tagged").cast("double"), F.col("total")))


def _pharma_visits(categorized: DataFrame, monthly: bool) -> DataFrame:
    """Distinct (site url, firm, visitor, month) of dated pharma page views.

    Page views collapse to this small table before the visitor join, so the
    join and the distinct count see at most one row per visitor, site and
    month, however heavy the visitor.
    """
    month = F.month("timestamp") if monthly else F.lit(None).cast("int")
    return (
        categorized.filter(
            (F.col("site_category") == PHARMA)
            & F.col("timestamp").isNotNull()
            & F.col("dg_id").isNotNull()
        )
        .select("category_url", "pharma_firm", "dg_id", month.alias("month"))
        .distinct()
    )


def _with_npis(visits: DataFrame, visitors: DataFrame) -> DataFrame:
    people = visitors.select("dg_id", "npi_number", "primary_specialty_group")
    return visits.join(people, on="dg_id", how="inner")


def _universe_join(counts: DataFrame, universe: DataFrame) -> DataFrame:
    uni = bounded_broadcast(universe)
    return counts.join(uni, on="primary_specialty_group", how="inner").withColumn(
        "pct_universe", F.try_divide(F.col("npis").cast("double"), F.col("total_universe"))
    ).withColumn("pct_tagged", F.try_divide(F.col("npis").cast("double"), F.col("tagged_individuals")))


def site_npis(categorized: DataFrame, visitors: DataFrame, monthly: bool = True) -> DataFrame:
    """Distinct NPIs per (site url, specialty group, month); 0 where no visitor
    of the group has one."""
    return _with_npis(_pharma_visits(categorized, monthly), visitors).groupBy(
        "category_url", "primary_specialty_group", "month"
    ).agg(F.count_distinct("npi_number").alias("npis"))


def reach_by_site(categorized: DataFrame, visitors: DataFrame, url_categories: DataFrame,
                  universe: DataFrame, monthly: bool = True) -> DataFrame:
    """Distinct practitioners per pharma taxonomy row, specialty group and
    month, as shares of the group's whole and tagged population.

    Taxonomy rows with the same exact url repeat the count; the universe joins
    on the group alone, so each practitioner type gets its own row.
    """
    counts = site_npis(categorized, visitors, monthly)
    tax = bounded_broadcast(
        url_categories.select(
            "url_category_id", F.col("url").alias("category_url"), "url", "site_category", "pharma_firm"
        )
    )
    per_row = counts.join(tax, on="category_url", how="inner")
    out = _universe_join(per_row, universe)
    return out.select(
        "url_category_id", "primary_specialty_group", "practitioner_type", "month", "url",
        "site_category", "pharma_firm", "npis", "tagged_individuals", "total_universe",
        "pct_universe", "pct_tagged",
    )


def reach_by_firm(categorized: DataFrame, visitors: DataFrame, universe: DataFrame,
                  monthly: bool = True) -> DataFrame:
    """Distinct practitioners per firm, counted once across all its sites."""
    rows = _with_npis(
        _pharma_visits(categorized, monthly).filter(F.col("pharma_firm").isNotNull()), visitors
    )
    counts = rows.groupBy(
        "pharma_firm", "primary_specialty_group", "month"
    ).agg(F.count_distinct("npi_number").alias("npis"))
    out = _universe_join(counts, universe)
    return out.select(
        "pharma_firm", "primary_specialty_group", "practitioner_type", "month", "npis",
        "tagged_individuals", "total_universe", "pct_universe", "pct_tagged",
    ).orderBy(F.desc_nulls_last("pct_universe"), "pharma_firm", "primary_specialty_group",
              "practitioner_type", "month")


def approx_reach_by_site(categorized: DataFrame, visitors: DataFrame, url_categories: DataFrame,
                         log_size: int = 15) -> DataFrame:
    """Approximate distinct NPIs per pharma taxonomy row, group and month.

    Each group has a sketch merged map-side, so no (group, NPI) pairs cross the
    network. Sketches of up to some thousand NPIs list them and are exact; larger
    ones have ``2 ** log_size`` slots and an error of about half a per cent.
    """
    rows = _with_npis(_pharma_visits(categorized, True), visitors).filter(F.col("npi_number").isNotNull())
    counts = rows.groupBy("category_url", "primary_specialty_group", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("npi_number", log_size)).alias("approx_npis")
    )
    tax = bounded_broadcast(
        url_categories.select("url_category_id", F.col("url").alias("category_url"))
    )
    return counts.join(tax, on="category_url", how="inner").select(
        "url_category_id", "primary_specialty_group", "month", "approx_npis"
    )


def pharma_firms() -> Column:
    """The firms whose pharma sites a group of categorized views reached."""
    return F.collect_set(F.when(F.col("site_category") == PHARMA, F.col("pharma_firm")))


def firm_audience_personas(audience: DataFrame, personas: DataFrame) -> DataFrame:
    """Persona mix of each firm's identified audience. ``audience`` has one row per
    pharma_firm and dg_id."""
    known = audience.join(personas.select("dg_id", "persona"), on="dg_id", how="inner")
    per = known.groupBy("pharma_firm", "persona").agg(F.count(F.lit(1)).alias("visitors"))
    sizes = per.groupBy("pharma_firm").agg(F.sum("visitors").alias("_size"))
    return per.join(sizes, on="pharma_firm", how="inner").select(
        "pharma_firm", "persona", "visitors", (F.col("visitors") / F.col("_size")).alias("share")
    )


def firm_overlap(categorized: DataFrame, visitors: DataFrame) -> DataFrame:
    """For each two pharma firms, the practitioners whom both reach.

    Practitioners who see the same set of firms are counted together before
    pairs are formed, so pairs grow with the sets of firms, not with people.
    """
    seen = (
        categorized.filter((F.col("site_category") == PHARMA) & F.col("pharma_firm").isNotNull()
                           & F.col("dg_id").isNotNull())
        .select("pharma_firm", "dg_id")
        .distinct()
    )
    people = visitors.filter(F.col("npi_number").isNotNull()).select("dg_id", "npi_number")
    sets = (
        seen.join(people, on="dg_id", how="inner")
        .groupBy("npi_number")
        .agg(F.sort_array(F.collect_set("pharma_firm")).alias("firms"))
        .groupBy("firms")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    sizes = sets.select(F.explode("firms").alias("firm"), "_n").groupBy("firm").agg(F.sum("_n").alias("npis"))
    pairs = (
        sets.select("firms", F.explode("firms").alias("firm_a"), "_n")
        .select("firm_a", F.explode("firms").alias("firm_b"), "_n")
        .filter(F.col("firm_a") < F.col("firm_b"))
        .groupBy("firm_a", "firm_b")
        .agg(F.sum("_n").alias("npis_both"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("firm").alias(f"firm_{side}"), F.col("npis").alias(f"npis_{side}")), on=f"firm_{side}")
    return pairs.select(
        "firm_a", "firm_b", "npis_a", "npis_b", "npis_both",
        (F.col("npis_both") / F.col("npis_a")).alias("share_a"), (F.col("npis_both") / F.col("npis_b")).alias("share_b"),
    )


def audience_retention(reached: DataFrame, visitors: DataFrame) -> DataFrame:
    """Of the practitioners a firm reached in a month, how many it reaches again in each
    later month of the data.

    ``reached`` has one row per visitor and month with views: dg_id, month and firms, the
    pharma firms whose sites they viewed (see :func:`pharma_firms`). Visitors who share an
    NPI are one practitioner.
    """
    months = sorted(r.month for r in reached.select("month").distinct().collect())  # one row per month of the data
    known = visitors.filter(F.col("npi_number").isNotNull()).select("dg_id", "npi_number")
    per_npi = (
        reached.filter(F.size("firms") > 0).join(known, on="dg_id", how="inner")
        .select("npi_number", "month", F.explode("firms").alias("pharma_firm"))
        .groupBy("pharma_firm", "npi_number").agg(F.collect_set("month").alias("months"))
    )
    every = F.lit(months) if months else F.array().cast("array<date>")
    grid = per_npi.select("pharma_firm", "months", F.explode("months").alias("month")).select(
        "pharma_firm", "months", "month", F.explode(F.filter(every, lambda m: m > F.col("month"))).alias("later_month")
    )
    counts = grid.groupBy("pharma_firm", "month", "later_month").agg(
        F.count(F.lit(1)).alias("npis"), F.count_if(F.array_contains("months", F.col("later_month"))).alias("npis_again")
    )
    return counts.withColumn("share", F.col("npis_again") / F.col("npis"))
