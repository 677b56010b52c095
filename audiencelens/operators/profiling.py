"""Profiling of tables and products: shares, completeness, frequencies,
rankings, histograms and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiencelens.runtime import dense_ordinal, rank_within


def specialty_share(visitors: DataFrame) -> DataFrame:
    """Visitors with an NPI per specialty, and each specialty's share."""
    rows = visitors.filter(F.col("npi_number").isNotNull() & F.col("primary_specialty").isNotNull())
    per = rows.groupBy("primary_specialty").agg(F.count(F.lit(1)).alias("npis"))
    total = per.select(F.sum("npis")).scalar()
    return per.select("primary_specialty", "npis", (F.col("npis") / total).alias("share"))


COMPLETENESS_COLUMNS = (
    "identity_type",
    "npi_number",
    "primary_specialty",
    "primary_specialty_group",
    "birth_year",
    "grad_year",
    "gender",
    "suspected_bot",
)


def column_completeness(visitors: DataFrame, columns: Sequence[str] = COMPLETENESS_COLUMNS) -> DataFrame:
    """Per designation (null its own group): share of non-null values per column."""
    return visitors.groupBy("professional_designation").agg(
        F.count(F.lit(1)).alias("visitors"),
        *[(F.count(c) / F.count(F.lit(1))).alias(c) for c in columns],
    )


def value_counts(df: DataFrame, column: str, group: str | None = None, k: int | None = None,
                 condition: Column | None = None) -> DataFrame:
    """Most frequent non-null values of ``column``, optionally per ``group``.

    Rank 1 is the most frequent value of its group, ties by value; only ranks
    up to ``k`` are kept. Ranking sorts the distinct values once across the
    cluster, so a group with very many values never lands on one task.
    """
    rows = df if condition is None else df.filter(condition)
    grp = F.col(group).cast("string") if group else F.lit(None).cast("string")
    counts = (
        rows.filter(F.col(column).isNotNull())
        .groupBy(grp.alias("grp"), F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    ranked = rank_within(counts, ["grp"], [F.desc("n_rows"), F.asc("value")])
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked.select("grp", "value", "n_rows", F.col("rank").cast("int").alias("rank"))


def activity_rate(activity: DataFrame, visitors: DataFrame, dimension: str = "designation") -> DataFrame:
    """Active visitors, all visitors and their ratio per designation, or per
    graduation year after 1950."""
    rows = activity.select("dg_id", "has_event").join(
        visitors.select("dg_id", "professional_designation", "grad_year"), on="dg_id", how="inner"
    )
    if dimension == "designation":
        value = F.col("professional_designation")
    elif dimension == "grad_year":
        rows = rows.filter(F.col("grad_year") > 1950)
        value = F.col("grad_year").cast("string")
    else:
        raise ValueError("dimension must be 'designation' or 'grad_year'")
    return rows.groupBy(value.alias("value")).agg(
        F.sum("has_event").cast("long").alias("active"), F.count(F.lit(1)).alias("visitors")
    ).select(
        F.lit(dimension).alias("dimension"), "value", "active", "visitors",
        (F.col("active") / F.col("visitors")).alias("rate"),
    )


def volume_ranking(clean_events: DataFrame) -> DataFrame:
    """Multi-view sessions by size, and visitors banded by distinct sessions,
    each ranked by size (ties by item)."""
    sessions = (
        clean_events.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit("session").alias("level"), F.col("session_id").alias("item"), "n",
                F.lit(None).cast("string").alias("band"))
    )
    visitors = (
        clean_events.filter(F.col("dg_id").isNotNull())
        .groupBy("dg_id")
        .agg(F.count_distinct("session_id").alias("n"))
        .select(
            F.lit("visitor").alias("level"),
            F.col("dg_id").alias("item"),
            "n",
            F.when(F.col("n") <= 20, F.lit("<=20"))
            .when(F.col("n") <= 200, F.lit("21-200"))
            .otherwise(F.lit(">200"))
            .alias("band"),
        )
    )
    both = sessions.unionByName(visitors)
    return rank_within(both, ["level"], [F.desc("n"), F.asc("item")]).select(
        "level", "item", "n", "band", "rank"
    )


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram between the column's minimum and maximum; the
    last bin includes the maximum, and empty bins appear with 0."""
    x = F.col(column).cast("double")
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    lo = vals.select(F.min("x")).scalar()
    hi = vals.select(F.max("x")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - lo) / width), F.lit(bins - 1))
    ).cast("int")
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n_rows"))
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, on="bin", how="left")
        .select(
            "bin",
            (lo + F.col("bin") * width).alias("lower"),
            (lo + (F.col("bin") + 1) * width).alias("upper"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        )
    )


def _moments(vals: DataFrame) -> DataFrame:
    return vals.agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min_value"),
        F.max("x").alias("max_value"),
    )


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum.

    Quartiles interpolate linearly between order statistics at position
    ``q * (n - 1)``. The order statistics come from one distributed sort of
    the values; only the six rows around the quartile positions are kept,
    so no task ever holds the whole column.
    """
    vals = df.select(F.col(column).cast("double").alias("x")).filter(F.col("x").isNotNull())
    ranked = dense_ordinal(vals, [F.col("x")], "_pos")
    n = ranked.select(F.count(F.lit(1))).scalar()
    picks = []
    for q in (0.25, 0.5, 0.75):
        pos = F.lit(q) * (n - 1)
        picks.append((q, F.floor(pos), F.ceil(pos), pos))
    wanted = None
    for _, lo_pos, hi_pos, _ in picks:
        cond = (F.col("_pos") == lo_pos) | (F.col("_pos") == hi_pos)
        wanted = cond if wanted is None else wanted | cond
    near = ranked.filter(wanted)
    quart = {}
    for q, lo_pos, hi_pos, pos in picks:
        lo_v = F.max(F.when(F.col("_pos") == lo_pos, F.col("x")))
        hi_v = F.max(F.when(F.col("_pos") == hi_pos, F.col("x")))
        quart[q] = near.select(lo_v + (hi_v - lo_v) * (pos - lo_pos)).scalar()
    return _moments(ranked).select(
        "n", "mean", "std", "min_value",
        quart[0.25].alias("p25"), quart[0.5].alias("p50"), quart[0.75].alias("p75"),
        "max_value",
    )


def approx_describe_column(df: DataFrame, column: str, accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_column`, with quartiles from mergeable quantile
    sketches (rank error about 1/accuracy) instead of a sort."""
    vals = df.select(F.col(column).cast("double").alias("x")).filter(F.col("x").isNotNull())
    q = F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy)
    stats = vals.agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min_value"),
        F.max("x").alias("max_value"),
        q.alias("_q"),
    )
    return stats.select(
        "n", "mean", "std", "min_value",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max_value",
    )


def date_range(clean_events: DataFrame, days_in: int = 90) -> DataFrame:
    """First and last date of the events, and the date ``days_in`` days in."""
    d = F.to_date("timestamp")
    return clean_events.agg(F.min(d).alias("first_dt"), F.max(d).alias("last_dt")).withColumn(
        "dt_90", F.date_add("first_dt", days_in)
    )


def lookup_rows(tagged: DataFrame, dg_id: str) -> DataFrame:
    """One visitor's categorized page views in time order."""
    return (
        tagged.filter(F.col("dg_id") == dg_id)
        .select("event_id", "dg_id", "session_id", "timestamp", "url", "site_category", "use_case")
        .orderBy(F.asc_nulls_last("timestamp"), F.asc_nulls_last("event_id"))
    )


def lookup_text(df: DataFrame, column: str, text: str, exact: bool = True) -> DataFrame:
    """Rows whose raw ``column`` equals (or contains) ``text``, case-sensitive."""
    cond = F.col(column) == text if exact else F.col(column).contains(text)
    return df.filter(cond)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column of a table: rows, values, the most frequent text (ties to
    the smallest) and the smallest, mean and largest number."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    numbers = [f.name for f in df.schema if isinstance(f.dataType, T.NumericType)]

    def part(column: str, stat) -> Column:
        return (stat(column) if column in numbers else F.lit(None)).cast("double")

    stats = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.struct(F.lit(c).alias("column_name"), F.count(c).alias("n_values"), part(c, F.min).alias("min_value"),
                 part(c, F.avg).alias("mean_value"), part(c, F.max).alias("max_value")).alias(f"_{i}")
        for i, c in enumerate(df.columns)
    ])
    columns = stats.select(F.col("_rows").alias("n_rows"), F.explode(F.array(*stats.columns[1:])).alias("_c"))
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts
    ])).alias("_v")) if texts else df.sparkSession.createDataFrame([], "_v struct<column_name string, value string>")
    counted = values.filter(F.col("_v.value").isNotNull()).groupBy("_v.column_name", "_v.value").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = counted.groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("n"), "value")).alias("_t"))
    return columns.select("n_rows", "_c.*").join(top, on="column_name", how="left").select(
        "column_name", "n_rows", "n_values", F.col("_t.value").alias("top_value"), (-F.col("_t.n")).alias("top_rows"),
        "min_value", "mean_value", "max_value",
    )


def arrivals(df: DataFrame) -> DataFrame:
    """One row per column of a table: rows, values, distinct values and, for text,
    the characters of all values together."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    names = F.array(*[F.lit(c) for c in df.columns])
    values = df.select(F.explode(F.arrays_zip(
        names.alias("column_name"), F.array(*[F.col(c).cast("string") for c in df.columns]).alias("value")
    )).alias("_v"))
    counted = values.groupBy("_v.column_name", "_v.value").agg(F.count(F.lit(1)).alias("_n"))
    found = F.when(F.col("value").isNotNull(), F.col("_n"))
    per = counted.groupBy("column_name").agg(
        F.sum("_n").alias("n_rows"), F.sum(found).alias("n_values"), F.count("value").alias("n_distinct"),
        F.sum(found * F.length("value")).alias("_length"),
    )
    # A table without rows still lists its columns.
    zero = F.lit(0).cast("long")
    listed = df.sparkSession.createDataFrame([(c, c in texts) for c in df.columns], "column_name string, is_text boolean")
    return listed.join(per, on="column_name", how="left").select(
        "column_name", *[F.coalesce(c, zero).alias(c) for c in ("n_rows", "n_values", "n_distinct")],
        F.when(F.col("is_text"), F.coalesce("_length", zero)).alias("text_length"),
    )
