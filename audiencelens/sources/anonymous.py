"""Anonymous traffic: daily session counts per domain, keyed by site root."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.functions.urls import clean_url, site_root, trim_whitespace

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _parsed_date() -> F.Column:
    text = trim_whitespace(F.col("date"))
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def _keyed(unknown_traffic: DataFrame) -> DataFrame:
    clean = clean_url("domain")
    return unknown_traffic.filter(F.col("domain").isNotNull()).withColumn(
        "stripped_url", F.when(clean.isNotNull(), site_root(clean))
    )


def anonymous_daily(unknown_traffic: DataFrame) -> DataFrame:
    """Anonymous sessions per (root, day).

    Dates are parsed once as ``YYYY-MM-DD``; rows whose date does not parse
    are left out (see :func:`anonymous_quarantine`). Domains sharing a root
    pool together, whatever their case; every ``unqualified`` value counts.
    """
    return (
        _keyed(unknown_traffic)
        .withColumn("dt", _parsed_date())
        .filter(F.col("dt").isNotNull() & F.col("stripped_url").isNotNull())
        .groupBy("stripped_url", "dt")
        .agg(F.sum("sessions").alias("unk_sessions"))
    )


def anonymous_quarantine(unknown_traffic: DataFrame) -> DataFrame:
    """Anonymous rows left out of the daily table, with the reason."""
    reason = (
        F.when(F.col("domain").isNull(), F.lit("null_domain"))
        .when(_parsed_date().isNull(), F.lit("unparseable_date"))
        .when(clean_url("domain").isNull(), F.lit("empty_domain"))
    )
    return (
        unknown_traffic.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*unknown_traffic.columns, "reason")
    )


def anonymous_totals(unknown_traffic: DataFrame, url_categories: DataFrame) -> DataFrame:
    """All-time anonymous sessions, unique URLs and page views per taxonomy
    row, by the row's root; every date counts, parseable or not."""
    per_root = (
        _keyed(unknown_traffic)
        .filter(F.col("stripped_url").isNotNull())
        .groupBy("stripped_url")
        .agg(
            F.sum("sessions").alias("unk_sessions"),
            F.sum("unique_urls").alias("unk_unique_urls"),
            F.sum("pageviews").alias("unk_pageviews"),
        )
    )
    tax = url_categories.select(
        "url_category_id",
        "url",
        "site_category",
        F.when(clean_url("url").isNotNull(), site_root(clean_url("url"))).alias("stripped_url"),
    )
    return tax.join(per_root, on="stripped_url", how="left").select(
        "url_category_id", "url", "site_category", "stripped_url",
        "unk_sessions", "unk_unique_urls", "unk_pageviews",
    )
