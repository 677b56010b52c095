"""Jobs that maintain stored tables: ingest, upserts, taxonomy replacement
and the streaming rollups.

Library functions take the storage folder as an argument. The runnable jobs
at the bottom take (spark, tables folder), use the folder's raw files as the
extracts to load or the stream to read, and store their tables in a fresh
run folder below the session's storage root.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.operators.categorize import categorize_events
from audiencelens.operators.cleaning import bot_ids, drop_bot_views
from audiencelens.operators.profiling import arrivals
from audiencelens.runtime import new_run_folder
from audiencelens.schemas import TABLES
from audiencelens.sources import erasure
from audiencelens.sources.ingest import (
    EventStore,
    ingest_events,
    numbered_from_zero,
    read_csv_extract,
    typed_rows,
    upsert_visitors,
)
from audiencelens.sources.store import VersionedTable
from audiencelens.sources.tables import Tables
from audiencelens.sources.taxonomy import taxonomy_refresh as refresh_taxonomy
from audiencelens.streaming import rollups


def table_fingerprint(df: DataFrame) -> str:
    """Order-independent content hash of a table (row count and hash sum).

    The hash passes over nulls, so each column's null flag goes with it; else a
    value moved to an empty column beside it would go unseen.
    """
    h = F.xxhash64(*[x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("s")).first()
    return f"{row.n}:{row.s}"


def upsert_categorized_events(spark: SparkSession, root: str, extracts: Sequence[str],
                              visitors: DataFrame, url_categories: DataFrame) -> DataFrame:
    """Keep the stored categorized clean events current.

    New extracts are loaded into the raw event store (new event ids only), and
    only their events are categorized and added. When the taxonomy or the
    suspected bots have changed, all stored events are categorized anew. Each
    run commits one snapshot atomically, so a restart resumes from the last
    committed one and yields the table of a fresh full run.
    """
    root = root.rstrip("/")
    store = EventStore(spark, f"{root}/raw")
    store.ingest(extracts)
    loaded = store.loaded()
    table = VersionedTable(spark, f"{root}/categorized")
    meta = table.metadata()
    rules = {"taxonomy": table_fingerprint(url_categories), "bots": table_fingerprint(bot_ids(visitors))}
    same = rules.items() <= meta.items()
    fresh = [x for x in loaded if x not in meta["extracts"]] if same else loaded
    if fresh or not same:
        clean = drop_bot_views(store.read(fresh), visitors)
        table.commit(categorize_events(clean, url_categories), rules | {"extracts": loaded}, add=same)
    return table.read()


def replace_taxonomy(spark: SparkSession, root: str, revision: DataFrame,
                     url_categories: DataFrame) -> DataFrame:
    """Store the refreshed taxonomy as the current version of the taxonomy
    table; the previous taxonomy stays readable as the version before."""
    table = VersionedTable(spark, f"{root.rstrip('/')}/taxonomy")
    if table.latest() is None:
        table.commit(url_categories, {"source": "previous taxonomy"})
    table.commit(refresh_taxonomy(revision, url_categories), {"source": "revision"})
    return table.read()


# Tables that raw CSV extracts are loaded into: the column that an unnamed row
# index stands for, and the one that is numbered from 0 when it is missing.
RAW_TABLES = {
    "visitors": ("visitor_id", None),
    "web_events": ("event_id", "event_id"),
    "devices": (None, None),
    "url_categories": (None, "url_category_id"),
    "unknown_traffic": (None, None),
}


def load_raw_extracts(spark: SparkSession, root: str, extracts: Mapping[str, str]) -> DataFrame:
    """Load raw CSV extracts into stored tables, and report what arrived.

    ``extracts`` gives the path for each table's name. Every row is stored once with
    its declared types, or goes to quarantine with the reason. Returns one row
    per column of each table; see :func:`profiling.arrivals`.
    """
    reports = []
    for name, path in extracts.items():
        index, numbered = RAW_TABLES[name]
        text = read_csv_extract(spark, path, TABLES[name], index or "_row_index", {"suspected_bot": "N"})
        rows = typed_rows(numbered_from_zero(text, numbered) if numbered else text, TABLES[name])
        rows.filter("_reason is null").drop("_reason").write.parquet(f"{root}/{name}")
        rows.filter("_reason is not null").select("_reason", *[f"_raw.{c}" for c in text.columns]).write.parquet(
            f"{root}/quarantine/{name}"
        )
        stored = spark.read.schema(TABLES[name]).parquet(f"{root}/{name}")
        reports.append(arrivals(stored).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


# Runnable jobs -------------------------------------------------------------

def _events_file(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/web_events.parquet"


def event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the folder's page-view extract into a stored events table."""
    return ingest_events(spark, new_run_folder(spark, "event_ingest"), [_events_file(tables_dir)])


def visitor_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the folder's visitor extract into a stored visitors table."""
    path = f"{tables_dir.rstrip('/')}/visitors.parquet"
    return upsert_visitors(spark, new_run_folder(spark, "visitor_upsert"), [path])


def visitor_erasure(spark: SparkSession, tables_dir: str, list_name: str = "oncology_targets") -> DataFrame:
    """Store the folder's tables, and remove the practitioners of a target list from them."""
    t, root = Tables(spark, tables_dir), new_run_folder(spark, "visitor_erasure")
    erasure.store_tables(spark, root, {name: getattr(t, name) for name in erasure.TABLES})
    return erasure.erase_visitors(spark, root, t.target_npis.filter(F.col("list_name") == list_name))


def categorized_events_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the stored categorized clean events from the folder's extract."""
    t = Tables(spark, tables_dir)
    return upsert_categorized_events(
        spark, new_run_folder(spark, "categorized_events"), [_events_file(tables_dir)],
        t.visitors, t.url_categories,
    )


def taxonomy_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the taxonomy with the folder's revision, keeping the old one."""
    t = Tables(spark, tables_dir)
    return replace_taxonomy(spark, new_run_folder(spark, "taxonomy"), t.taxonomy_revision,
                            t.url_categories)


def stream_categorize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorize the page-view stream into an appended table."""
    t = Tables(spark, tables_dir)
    return rollups.stream_categorize_events(
        spark, _events_file(tables_dir), t.visitors, t.url_categories,
        new_run_folder(spark, "stream_categorize_events"),
    )


def stream_session_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain one row per session from the page-view stream."""
    t = Tables(spark, tables_dir)
    return rollups.stream_session_rollup(
        spark, _events_file(tables_dir), t.visitors, new_run_folder(spark, "stream_session_rollup")
    )


def stream_firm_sessions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain daily sessions per pharma firm from the page-view stream."""
    t = Tables(spark, tables_dir)
    return rollups.stream_firm_sessions_daily(
        spark, _events_file(tables_dir), t.visitors, t.url_categories,
        new_run_folder(spark, "stream_firm_sessions_daily"),
    )


def stream_pharma_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain identified and authenticated sessions per pharma site and day."""
    t = Tables(spark, tables_dir)
    return rollups.stream_pharma_daily_activity(
        spark, _events_file(tables_dir), t.visitors, t.url_categories,
        new_run_folder(spark, "stream_pharma_daily_activity"),
    )

