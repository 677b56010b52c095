"""Visitor records that may be one person or share a computer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.functions.urls import trim_whitespace
from audiencelens.runtime import materialized


def visitor_hubs(visitors: DataFrame, clean_events: DataFrame) -> DataFrame:
    """What links visitors: one row per dg_id and hub, a hub being a practitioner number
    or a device that at least two listed visitors have. Blank devices link nobody."""
    listed = visitors.select("dg_id")
    devices = (
        clean_events.filter(trim_whitespace("machine_fingerprint") != "")
        .select("dg_id", F.concat(F.lit("device "), "machine_fingerprint").alias("hub")).distinct()
        .join(listed, on="dg_id", how="inner")
    )
    numbers = visitors.filter(F.col("npi_number").isNotNull()).select("dg_id", F.concat(F.lit("npi "), "npi_number").alias("hub"))
    every = materialized(devices.unionByName(numbers))
    shared = every.groupBy("hub").agg(F.min("dg_id").alias("_a"), F.max("dg_id").alias("_b")).filter("_a <> _b").select("hub")
    return every.join(shared, on="hub", how="inner").select("dg_id", "hub")


def groups_of(hubs: DataFrame) -> DataFrame:
    """The group of each visitor, named for its smallest dg_id: dg_id, group_id.

    In each step a visitor takes the smallest name known at its hubs, and then the name
    that this one has taken, so long chains need few steps. A hub is one row of sums, so
    one that many visitors have does not burden a task.
    """
    hubs = materialized(hubs)
    names = materialized(hubs.select("dg_id", F.col("dg_id").alias("group_id")).distinct())
    while True:
        at_hubs = hubs.join(names, on="dg_id", how="inner").groupBy("hub").agg(F.min("group_id").alias("near"))
        near = hubs.join(at_hubs, on="hub", how="inner").groupBy("dg_id").agg(F.min("near").alias("near"))
        taken = names.select(F.col("dg_id").alias("near"), F.col("group_id").alias("far"))
        step = materialized(
            names.join(near, on="dg_id", how="inner").join(taken, on="near", how="left")
            .select("dg_id", F.least("near", "far").alias("group_id"), (F.least("near", "far") < F.col("group_id")).alias("moved"))
        )
        names = step.select("dg_id", "group_id")
        if step.filter("moved").isEmpty():
            return names


def linked_visitors(visitors: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Visitors connected by common devices or practitioner numbers, directly or through
    others: dg_id, group_id, group_size and group_npis, the distinct numbers in the group.
    Visitors linked to nobody have no row."""
    groups = groups_of(visitor_hubs(visitors, clean_events)).join(visitors.select("dg_id", "npi_number"), on="dg_id", how="inner")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"), F.count_distinct("npi_number").alias("group_npis"))
    return groups.join(sizes, on="group_id", how="inner").select("dg_id", "group_id", "group_size", "group_npis")
