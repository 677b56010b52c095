"""Removing practitioners from the stored tables at their request."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.runtime import bounded_broadcast, materialized
from audiencelens.sources.store import VersionedTable

# In this order a run that was stopped can be repeated: what is to go from a table
# follows from those after it, which still hold it then.
TABLES = ("devices", "web_events", "target_npis", "visitors")


def store_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> None:
    """Store the tables that are not yet below ``root``."""
    for name, df in tables.items():
        table = VersionedTable(spark, f"{root}/{name}")
        if table.latest() is None:
            table.commit(df)


def _lone_devices(web_events: DataFrame, gone: DataFrame) -> DataFrame:
    """Devices whose page views all belong to the visitors who go."""
    marked = web_events.select("dg_id", "machine_fingerprint").join(
        bounded_broadcast(gone.withColumn("_gone", F.lit(1))), on="dg_id", how="left"
    )
    own = marked.filter(F.col("machine_fingerprint").isNotNull()).groupBy("machine_fingerprint")
    return own.agg(F.min(F.coalesce("_gone", F.lit(0))).alias("_gone")).filter("_gone = 1").select("machine_fingerprint")


def erase_visitors(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Remove practitioners from the tables stored below ``root``.

    ``requests`` has npi_number. All visitors with such a number go, with their page views
    (bots' included), their entries on every target list, and the devices that nobody
    else's page views come from. Returns one row per table: table_name, rows_before,
    rows_removed, rows_left. Numbers that match no visitor are written to a folder of this
    run below ``unmatched``.
    """
    tables = {name: VersionedTable(spark, f"{root}/{name}") for name in TABLES}
    npis = materialized(requests.filter(F.col("npi_number").isNotNull()).select("npi_number").distinct())
    visitors = tables["visitors"].read()
    gone = materialized(
        visitors.join(bounded_broadcast(npis), on="npi_number", how="left_semi").filter(F.col("dg_id").isNotNull()).select("dg_id").distinct()
    )
    npis.join(visitors, on="npi_number", how="left_anti").write.parquet(f"{root}/unmatched/run-{uuid.uuid4().hex[:12]}")
    keys = {
        "devices": materialized(_lone_devices(tables["web_events"].read(), gone)),
        "web_events": gone, "target_npis": npis, "visitors": npis,
    }
    report = []
    for name, table in tables.items():
        before, removed = table.remove(keys[name])
        report.append((name, before, removed, before - removed))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_removed long, rows_left long")
