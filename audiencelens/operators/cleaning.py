"""Event and visitor cleaning: repeats, bots and default-cohort exclusion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audiencelens.functions.urls import clean_url
from audiencelens.runtime import ID_BROADCAST_ROWS, fits_broadcast, materialized, one_of_each


def bot_ids(visitors: DataFrame) -> DataFrame:
    """``dg_id`` of visitors flagged exactly ``Y`` as suspected bots.

    Read straight from the table, not deduplicated: only then can Spark split a
    busy visitor's views when the list is too long to broadcast.
    """
    return visitors.filter((F.col("suspected_bot") == "Y") & F.col("dg_id").isNotNull()).select("dg_id")


def drop_bot_views(web_events: DataFrame, visitors: DataFrame,
                   max_rows: int = ID_BROADCAST_ROWS) -> DataFrame:
    """Page views without those of bots, repeated deliveries kept.

    Products that count distinct things or pick a first row by event id give
    the same result on repeated exact copies, so they read this table and
    skip the dedupe shuffle; only products that count rows need
    :func:`drop_bot_events`. Events of visitors missing from ``visitors`` stay.
    """
    bots = bot_ids(visitors)
    if fits_broadcast(bots, max_rows):
        return web_events.join(F.broadcast(bots), on="dg_id", how="left_anti").select(web_events.columns)
    # Views without a visitor get a key each, else one task would take them all.
    key = F.coalesce(F.col("dg_id"), F.concat(F.lit("no visitor "), F.col("event_id").cast("string")))
    return (
        web_events.withColumn("_key", key)
        .join(bots.select(F.col("dg_id").alias("_key")), on="_key", how="left_anti")
        .select(web_events.columns)
    )


def drop_bot_events(web_events: DataFrame, visitors: DataFrame) -> DataFrame:
    """Clean events: one row per ``event_id``, without the views of bots.

    Repeated deliveries of a view are exact copies, so keeping any one of them
    is exact. Copies are combined map-side, so even a view delivered a huge
    number of times reaches the shuffle as one row per task.
    """
    return drop_bot_views(one_of_each(web_events, "event_id"), visitors)


def flag_excluded_visitors(visitors: DataFrame) -> DataFrame:
    """Add ``exclude``: 1 for suspected bots and for every row whose NPI is
    held by two or more visitor rows (bot rows count); nothing is removed."""
    shared = (
        visitors.filter(F.col("npi_number").isNotNull())
        .groupBy("npi_number")
        .agg(F.count(F.lit(1)).alias("_holders"))
        .filter(F.col("_holders") >= 2)
        .select("npi_number", F.lit(1).alias("_shared"))
    )
    flagged = visitors.join(shared, on="npi_number", how="left")
    exclude = F.when(
        (F.col("suspected_bot") == "Y") | F.col("_shared").isNotNull(), 1
    ).otherwise(0)
    return flagged.select(*visitors.columns, exclude.cast("int").alias("exclude"))


def event_validation_report(
    web_events: DataFrame, visitors: DataFrame, devices: DataFrame
) -> DataFrame:
    """Count the data problems of raw page views, one row per check.

    Every raw row counts, repeats included. The views are counted per visitor
    and device first, and only those counts meet the visitors and devices.
    """
    pairs = web_events.groupBy("dg_id", "machine_fingerprint").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("session_id").isNull()).alias("null_session_id"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        F.count_if(F.col("url").isNull()).alias("null_url"),
        F.count_if(F.col("url").isNotNull() & clean_url("url").isNull()).alias("empty_url"),
    )
    v = visitors.select("dg_id", F.lit(1).alias("_listed"), (F.col("suspected_bot") == "Y").alias("_bot"))
    d = devices.select("machine_fingerprint", F.lit(1).alias("_device")).distinct()
    joined = pairs.join(v, on="dg_id", how="left").join(d, on="machine_fingerprint", how="left")

    def views(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")))

    no_visitor, no_device = F.col("dg_id").isNull(), F.col("machine_fingerprint").isNull()
    counts = joined.agg(
        views(no_visitor).alias("null_dg_id"),
        views(~no_visitor & F.col("_listed").isNull()).alias("unlisted_dg_id"),
        views(no_device).alias("null_fingerprint"),
        views(~no_device & F.col("_device").isNull()).alias("unknown_fingerprint"),
        views(F.col("_bot")).alias("bot_rows"),
        *[F.sum(c).alias(c) for c in ("null_session_id", "null_timestamp", "null_url", "empty_url")],
    )
    return _as_checks(counts).unionByName(_as_checks(delivery_counts(web_events)))


def _as_checks(counts: DataFrame) -> DataFrame:
    """One row per column of a one-row table of counts."""
    zero = F.lit(0).cast("long")
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c), zero).alias("n_rows")) for c in counts.columns
    ])).alias("_c")).select("_c.*")


def delivery_counts(web_events: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """One row: ``repeated_event_id``, the rows beyond the first of each event id,
    and ``late``, those with a timestamp earlier than the largest one of any row
    with a smaller event id.

    Event ids are cut into fixed blocks. A window gives the running maximum
    within a block, a small table of blocks that of all earlier ones, so no
    task sees more than a block of ids. Rows of one event id are exact copies.
    """
    ids = materialized(web_events.groupBy(F.floor(F.col("event_id") / F.lit(block_size)).alias("_block"), "event_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("timestamp").alias("_ts")
    ))
    blocks = ids.groupBy("_block").agg(F.max("_ts").alias("_max"), F.sum(F.col("_n") - 1).alias("_repeats"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_block").orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("_block", F.max("_max").over(earlier).alias("_earlier"))
    late = (
        ids.withColumn("_running", F.max("_ts").over(within))
        .join(before, on="_block", how="left")
        .agg(F.sum(F.when(F.col("_ts") < F.greatest("_running", "_earlier"), F.col("_n"))).alias("late"))
    )
    return blocks.agg(F.sum("_repeats").alias("repeated_event_id")).crossJoin(late)
