"""Approximate match of page-view URLs to the site taxonomy.

A taxonomy row lists a site by URL. Events and taxonomy rows are both keyed
by a clean URL and a short site root. An event's candidates are the taxonomy
rows sharing its root; a candidate matches when the clean URLs are equal or
both have the same first path segment. All matching candidates are kept, or
every candidate when none matches, and an event with no candidate keeps one
row with null labels. No event is lost, and some appear several times.

The taxonomy is grouped into one array of candidates per root. When the
taxonomy is proven small it is broadcast, so events are matched inside one
narrow stage with no shuffle of the fact table; otherwise events are salted
by event id and joined by (root, salt), which spreads popular roots over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.functions.urls import HCP_BRANDS, first_segment, with_url_keys
from audiencelens.runtime import DEFAULT_BROADCAST_ROWS, bounded_broadcast, fits_broadcast

LABEL_COLUMNS = (
    "site_category",
    "site_sub_category",
    "disease_category",
    "disease",
    "pharma_firm",
)

CATEGORY_COLUMNS = (
    "clean_url",
    "stripped_url",
    "url_category_id",
    "category_url",
) + LABEL_COLUMNS


def keyed_taxonomy(url_categories: DataFrame, brands: Sequence[str] = HCP_BRANDS) -> DataFrame:
    """Taxonomy rows with their URL keys, null keys dropped, and one row per
    clean URL: the one with the lowest ``url_category_id``."""
    keyed = with_url_keys(url_categories, "url", brands).filter(
        F.col("clean_url").isNotNull()
    )
    cols = [c for c in keyed.columns if c != "clean_url"]
    return (
        keyed.groupBy("clean_url")
        .agg(F.min_by(F.struct(*cols), F.col("url_category_id")).alias("_row"))
        .select("clean_url", "_row.*")
        .select(keyed.columns)
    )


def ambiguous_roots(url_categories: DataFrame, brands: Sequence[str] = HCP_BRANDS) -> DataFrame:
    """Roots shared by two or more deduplicated taxonomy rows, with their count."""
    return (
        keyed_taxonomy(url_categories, brands)
        .filter(F.col("stripped_url").isNotNull())
        .groupBy("stripped_url")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") >= 2)
    )


def _candidates(url_categories: DataFrame, brands: Sequence[str]) -> DataFrame:
    """One row per root: the array of its candidate taxonomy rows, and the
    arrays of their clean URLs and first path segments for fast tests."""
    cand = F.struct(
        F.col("url_category_id"),
        F.col("url").alias("category_url"),
        F.col("clean_url").alias("c_clean"),
        first_segment("clean_url").alias("c_seg"),
        *[F.col(c) for c in LABEL_COLUMNS],
    )
    return (
        keyed_taxonomy(url_categories, brands)
        .filter(F.col("stripped_url").isNotNull())
        .groupBy("stripped_url")
        .agg(F.sort_array(F.collect_list(cand)).alias("_cands"))
        .withColumn("_cleans", F.col("_cands.c_clean"))
        .withColumn("_segs", F.col("_cands.c_seg"))
    )


def categorize_events(
    events: DataFrame,
    url_categories: DataFrame,
    brands: Sequence[str] = HCP_BRANDS,
    ambiguous: str = "all",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salt_buckets: int = 16,
) -> DataFrame:
    """Attach taxonomy labels to each event (see module docstring).

    Whether any candidate matches is one ``array_contains`` test per event;
    candidates are then exploded and filtered row by row, so matching stays
    in generated code. ``ambiguous='first'`` keeps only the kept candidate
    with the lowest ``url_category_id``, so each row yields exactly one. It is
    picked in place, without a shuffle.
    """
    if ambiguous not in ("all", "first"):
        raise ValueError("ambiguous must be 'all' or 'first'")
    cands = _candidates(url_categories, brands)
    keyed = with_url_keys(events, "url", brands).withColumn(
        "_e_seg", first_segment("clean_url")
    )
    if fits_broadcast(url_categories, max_broadcast_rows):
        joined = keyed.join(F.broadcast(cands), on="stripped_url", how="left")
    else:
        salted = keyed.withColumn("_salt", F.pmod(F.xxhash64("event_id"), F.lit(salt_buckets)))
        spread = cands.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        joined = salted.join(spread, on=["stripped_url", "_salt"], how="left").drop("_salt")

    e_clean, e_seg = F.col("clean_url"), F.col("_e_seg")
    if ambiguous == "first":
        return _labeled(joined.withColumn("_m", _first_candidate(e_clean, e_seg)), events.columns)
    any_match = F.coalesce(F.array_contains("_cleans", e_clean), F.lit(False)) | (
        e_seg.isNotNull() & F.coalesce(F.array_contains("_segs", e_seg), F.lit(False))
    )
    exploded = joined.select(
        *[F.col(c) for c in events.columns],
        "clean_url",
        "stripped_url",
        "_e_seg",
        any_match.alias("_any"),
        F.explode_outer("_cands").alias("_m"),
    )
    m = F.col("_m")
    is_match = (m["c_clean"] == e_clean) | (
        e_seg.isNotNull() & m["c_seg"].isNotNull() & (m["c_seg"] == e_seg)
    )
    kept = exploded.filter(m.isNull() | ~F.col("_any") | is_match)
    return _labeled(kept, events.columns)


def _labeled(kept: DataFrame, event_columns: Sequence[str]) -> DataFrame:
    return kept.select(
        *event_columns,
        "clean_url",
        "stripped_url",
        F.col("_m.url_category_id").alias("url_category_id"),
        F.col("_m.category_url").alias("category_url"),
        *[F.col(f"_m.{c}").alias(c) for c in LABEL_COLUMNS],
    )


def _first_candidate(e_clean: Column, e_seg: Column) -> Column:
    """The matching candidate with the lowest id, or the first of all when none
    matches. Candidates are in the order of their ids."""
    places = [F.nullif(F.array_position(a, v), F.lit(0)) for a, v in (("_cleans", e_clean), ("_segs", e_seg))]
    return F.get("_cands", (F.coalesce(F.least(*places), F.lit(1)) - 1).cast("int"))


def category_match_rate(categorized: DataFrame) -> DataFrame:
    """Share of categorized rows that received a taxonomy row. One row."""
    return categorized.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count("url_category_id").alias("matched"),
    ).withColumn("match_rate", F.try_divide(F.col("matched"), F.col("all_rows")).cast("double"))


def exact_url_match_rate(events: DataFrame, url_categories: DataFrame) -> DataFrame:
    """Share of page views whose raw URL equals a taxonomy URL with only
    ``http://`` removed: the coverage of an exact join, to compare with the
    approximate match. One row."""
    keys = (
        url_categories.select(F.replace(F.col("url"), F.lit("http://"), F.lit("")).alias("url"))
        .filter(F.col("url").isNotNull())
        .distinct()
        .withColumn("_hit", F.lit(1))
    )
    joined = events.select("url").join(bounded_broadcast(keys), on="url", how="left")
    return joined.agg(
        F.count(F.lit(1)).alias("all_rows"), F.count("_hit").alias("matched")
    ).withColumn("match_rate", F.try_divide(F.col("matched").cast("double"), F.col("all_rows")))


def normalize_urls(
    web_events: DataFrame, url_categories: DataFrame, brands: Sequence[str] = HCP_BRANDS
) -> DataFrame:
    """Distinct URLs of events and taxonomy with their clean URL and root."""
    urls = (
        web_events.select(F.lit("web_events").alias("source"), "url")
        .unionByName(url_categories.select(F.lit("url_categories").alias("source"), "url"))
        .distinct()
    )
    keyed = with_url_keys(urls, "url", brands)
    return keyed.select(
        "source",
        "url",
        "clean_url",
        F.when(F.col("clean_url").isNotNull(), F.col("stripped_url")).alias("stripped_url"),
    )
