"""Readers for the input tables, always with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from audiencelens import schemas
from audiencelens.runtime import one_of_each
from audiencelens.sources.ingest import EventStore
from audiencelens.sources.store import path_exists


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet`` with its declared
    schema. A file that lacks a declared column raises ValueError."""
    schema, path = schemas.TABLES[name], f"{tables_dir.rstrip('/')}/{name}.parquet"
    missing = set(schema.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy access to the input tables of one folder.

    Each attribute is a DataFrame over one Parquet file; nothing is read until
    an action runs, and Catalyst prunes columns and pushes filters into the
    scans.

    Page views may also lie there as the table that the event ingest keeps, in a folder
    named ``web_events``. Those have been stored once each.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def event_store(self) -> EventStore | None:
        """The stored page views, if the folder has them."""
        path = f"{self.tables_dir.rstrip('/')}/web_events"
        return EventStore(self.spark, path) if path_exists(self.spark, f"{path}/_loaded") else None

    @property
    def web_events(self) -> DataFrame:
        return self._read("web_events") if self.event_store is None else self.event_store.read()

    def one_of_each(self, views: DataFrame) -> DataFrame:
        """The page views without repeated deliveries. Stored ones have none, so they
        are not shuffled for that."""
        return one_of_each(views, "event_id") if self.event_store is None else views

    @property
    def visitors(self) -> DataFrame:
        return self._read("visitors")

    @property
    def devices(self) -> DataFrame:
        return self._read("devices")

    @property
    def url_categories(self) -> DataFrame:
        return self._read("url_categories")

    @property
    def taxonomy_revision(self) -> DataFrame:
        """A revision as received: its columns go by position, not by name."""
        return self.spark.read.parquet(f"{self.tables_dir.rstrip('/')}/taxonomy_revision.parquet")

    @property
    def unknown_traffic(self) -> DataFrame:
        return self._read("unknown_traffic")

    @property
    def specialty_universe(self) -> DataFrame:
        return self._read("specialty_universe")

    @property
    def target_npis(self) -> DataFrame:
        return self._read("target_npis")


def load_csv_tables(spark: SparkSession, visitors_path: str, events_paths, devices_path: str,
                    taxonomy_path: str) -> dict[str, DataFrame]:
    """Load raw CSV extracts into the four typed input tables.

    Headers are trimmed; an unnamed first column (a written row index) names
    the visitor ids; events without ids are numbered in file order, after the
    largest id received;
    a missing ``suspected_bot`` column means ``N``; taxonomy rows, whose
    disease fields may hold quoted newlines, are numbered in file order.
    Several event extracts are appended, repeats kept (cleaning removes
    them); rows with an unparseable timestamp are left out (the event ingest
    job quarantines them with the reason).
    """
    from pyspark.sql import functions as F

    from audiencelens.runtime import dense_ordinal, file_place
    from audiencelens.sources.ingest import _read_visitor_extract, _typed_events, read_csv_extract

    paths = [events_paths] if isinstance(events_paths, str) else list(events_paths)
    text = None
    for i, p in enumerate(paths):
        part = read_csv_extract(spark, p, schemas.WEB_EVENTS, "_row_index").select(
            "*", F.lit(i).alias("_extract"), file_place().alias("_file_order")
        )
        text = part if text is None else text.unionByName(part)
    unnumbered = F.col("event_id").isNull()
    largest, missing = text.agg(F.max(F.col("event_id").try_cast("long")), F.count_if(unnumbered)).first()
    if missing:
        first = 0 if largest is None else largest + 1
        text = dense_ordinal(text, [~unnumbered, F.col("_extract"), F.col("_file_order")], "_ordinal").withColumn(
            "event_id", F.coalesce("event_id", (F.col("_ordinal") + first).cast("string"))
        )
    events = _typed_events(text.drop("_extract", "_file_order", "_ordinal")).filter(
        F.col("_reason").isNull()
    ).select(*schemas.EVENT_COLUMNS)
    visitors = _read_visitor_extract(spark, visitors_path).drop("_unread")
    devices = read_csv_extract(spark, devices_path, schemas.DEVICES, "_row_index")
    tax_text = read_csv_extract(spark, taxonomy_path, schemas.URL_CATEGORIES, "_row_index")
    numbered = dense_ordinal(
        tax_text.withColumn("_file_order", file_place()), [F.col("_file_order")], "_ordinal"
    )
    taxonomy = numbered.select(
        *[
            F.coalesce(F.col("url_category_id").try_cast("long"), F.col("_ordinal")).alias(c)
            if c == "url_category_id" else F.col(c)
            for c in schemas.TAXONOMY_COLUMNS
        ]
    )
    return {"visitors": visitors, "web_events": events, "devices": devices, "url_categories": taxonomy}
