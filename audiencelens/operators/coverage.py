"""How well the site taxonomy covers the traffic: gaps, changes and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.functions.urls import trim_whitespace, with_url_keys
from audiencelens.runtime import bounded_broadcast

# Position in a taxonomy revision of each column that is compared.
COMPARED = {"site_category": 2, "site_sub_category": 3, "disease_category": 4, "disease": 5}


def _traffic_by_root(clean_events: DataFrame) -> DataFrame:
    return with_url_keys(clean_events.select("url", "session_id"), "url").groupBy("stripped_url").agg(
        F.count(F.lit(1)).alias("page_views"), F.count_distinct("session_id").alias("sessions")
    )


def taxonomy_changes(revision: DataFrame, url_categories: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Per site of the taxonomy or its revision: whether it is ``added``,
    ``removed``, ``relabeled`` or ``unchanged``, which columns differ, and the
    traffic of its root.

    Columns of the revision go by position. A column differs when the distinct
    values of the site's rows do, null being a value.
    """
    old = url_categories.select(F.lit("old").alias("side"), "url", *COMPARED)
    new = revision.select(
        F.lit("new").alias("side"), F.col(f"`{revision.columns[1]}`").alias("url"),
        *[F.col(f"`{revision.columns[at]}`").alias(c) for c, at in COMPARED.items()],
    )
    rows = with_url_keys(old.unionByName(new), "url").filter(F.col("clean_url").isNotNull())

    def values(side: str, column: str) -> Column:
        # A struct, as collect_set leaves out plain nulls.
        return F.sort_array(F.collect_set(F.when(F.col("side") == side, F.struct(column))))

    sites = rows.groupBy("clean_url", "stripped_url").agg(
        F.bool_or(F.col("side") == "old").alias("_old"),
        F.bool_or(F.col("side") == "new").alias("_new"),
        *[(values("old", c) != values("new", c)).alias(f"_{c}") for c in COMPARED],
    )
    differing = F.concat_ws(",", *[F.when(F.col(f"_{c}"), F.lit(c)) for c in COMPARED])
    change = (
        F.when(~F.col("_old"), "added").when(~F.col("_new"), "removed")
        .when(differing != "", "relabeled").otherwise("unchanged")
    )
    zero = F.lit(0).cast("long")
    return sites.join(_traffic_by_root(clean_events), on="stripped_url", how="left").select(
        "clean_url",
        change.alias("change"),
        F.when(change == "relabeled", differing).alias("changed_columns"),
        F.coalesce("page_views", zero).alias("page_views"),
        F.coalesce("sessions", zero).alias("sessions"),
    )


def unlisted_sites(clean_events: DataFrame, unknown_traffic: DataFrame, url_categories: DataFrame) -> DataFrame:
    """Traffic, identified and anonymous, of sites whose root the taxonomy lacks.

    A site is the host of the clean URL. Views are counted per (site, session,
    visitor) first, so that one popular site is many small rows.
    """
    listed = bounded_broadcast(
        with_url_keys(url_categories, "url").select("stripped_url").filter(F.col("stripped_url").isNotNull()).distinct()
    )

    def unlisted(rows: DataFrame, url: str) -> DataFrame:
        keyed = with_url_keys(rows, url).filter(F.col("stripped_url").isNotNull())
        host = trim_whitespace(F.regexp_replace("clean_url", r"(?s)[/?#].*", ""))
        return keyed.join(listed, on="stripped_url", how="left_anti").withColumn("site", host)

    views = (
        unlisted(clean_events.select("url", "session_id", "dg_id"), "url")
        .groupBy("site", "session_id", "dg_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("site")
        .agg(
            F.sum("_n").alias("page_views"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("dg_id").alias("visitors"),
        )
    )
    anonymous = (
        unlisted(unknown_traffic.select("domain", "sessions"), "domain")
        .groupBy("site")
        .agg(F.sum("sessions").alias("anonymous_sessions"))
    )
    counts = ("page_views", "sessions", "visitors", "anonymous_sessions")
    return (
        views.unionByName(anonymous, allowMissingColumns=True)
        .groupBy("site")
        .agg(*[F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c) for c in counts])
    )


def find_sites(term: str, url_categories: DataFrame, web_events: DataFrame, unknown_traffic: DataFrame,
               match: str = "contains") -> DataFrame:
    """Where a term occurs in the taxonomy, the hosts of page views and the
    anonymous domains, with the sessions found. Raw text is compared as it is."""
    if match not in ("contains", "exact"):
        raise ValueError("match must be 'contains' or 'exact'")

    def hit(column: str) -> Column:
        return F.col(column) == term if match == "exact" else F.contains(F.col(column), F.lit(term))

    none = F.lit(None).cast("long")
    listed = url_categories.filter(hit("url") | hit("disease_category") | hit("disease") | hit("pharma_firm"))
    hosts = web_events.filter(hit("host")).groupBy("host").agg(F.count_distinct("session_id").alias("sessions"))
    domains = unknown_traffic.filter(hit("domain")).groupBy("domain").agg(F.sum("sessions").alias("sessions"))
    return (
        listed.select(F.lit("taxonomy").alias("source"), "url_category_id", F.col("url").alias("site"), none.alias("sessions"))
        .unionByName(hosts.select(F.lit("page_views").alias("source"), none.alias("url_category_id"),
                                  F.col("host").alias("site"), "sessions"))
        .unionByName(domains.select(F.lit("anonymous").alias("source"), none.alias("url_category_id"),
                                    F.col("domain").alias("site"), "sessions"))
    )
