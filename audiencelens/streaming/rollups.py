"""Structured Streaming jobs over the page-view stream.

Page views arrive as Parquet files in any order and any batch split. Each job
keeps its per-key state in Spark's state store and its results in a stored
table, both below one checkpoint folder, so stopping and restarting resumes
from the saved progress without losing or repeating events:

* categorized events append to a file sink, which commits each micro-batch
  exactly once; a stateful dedupe on ``event_id`` drops repeats;
* session, firm and site rollups keep the first row per key (by event id) as
  streaming aggregates in update mode, so late events, even days late, still
  change the result; no watermark drops them. Each micro-batch appends its
  changed keys to a log, committed once per batch id; the stored result is
  each key's latest value, and the small count tables are aggregated from it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens import schemas
from audiencelens.operators.categorize import categorize_events
from audiencelens.operators.cleaning import bot_ids
from audiencelens.operators.sessions import first_row_order
from audiencelens.runtime import bounded_broadcast
from audiencelens.sources.store import _fs, list_names, path_exists, read_text, write_text

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_event_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream page views from a folder of Parquet files, or from one file."""
    fs, p = _fs(spark, path)
    reader = spark.readStream.schema(schemas.WEB_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", str(p.getName())).parquet(str(p.getParent()))
    return reader.parquet(path)


def clean_stream(events: DataFrame, visitors: DataFrame) -> DataFrame:
    """Drop views of suspected bots from a page-view stream (a static anti join)."""
    return events.join(bounded_broadcast(bot_ids(visitors)), on="dg_id", how="left_anti").select(
        *schemas.EVENT_COLUMNS
    )


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_categorize_events(spark: SparkSession, events_path: str, visitors: DataFrame,
                             url_categories: DataFrame, root: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Categorize the page-view stream into an appended table; return it."""
    use_rocksdb_state(spark)
    events = read_event_stream(spark, events_path, files_per_batch)
    unique = events.dropDuplicates(["event_id"])
    categorized = categorize_events(clean_stream(unique, visitors), url_categories)
    out = f"{root}/categorized_events"
    _run(categorized.writeStream.format("parquet").option("path", out).outputMode("append"),
         f"{root}/_checkpoint")
    return spark.read.parquet(out)


class _KeyedRollup:
    """foreachBatch sink keeping the latest value of each key.

    A micro-batch appends only its changed keys, so its cost follows the
    batch, not the table. Each batch id commits once through a marker naming
    the folder it wrote; a replayed batch is skipped, and an attempt stopped
    before its marker is never read. Every ``compact_every`` batches the
    latest values are written as a new base snapshot, so readers take the
    newest base plus the batches after it and aggregate each key's value
    from its latest batch (combined map-side).
    """

    def __init__(self, spark, root, keys, counts_fn, compact_every: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.counts_fn = counts_fn
        self.compact_every = compact_every

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_batches/{batch_id:012d}"

    def _committed(self, folder: str) -> dict[int, str]:
        names = [n for n in list_names(self.spark, f"{self.root}/{folder}") if not n.startswith(".")]
        return {int(n): read_text(self.spark, f"{self.root}/{folder}/{n}").strip() for n in names}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if path_exists(self.spark, self._marker(batch_id)):
            return
        path = f"{self.root}/log/batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.parquet(path)
        write_text(self.spark, self._marker(batch_id), path)
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self._compact(batch_id)

    def _compact(self, batch_id: int) -> None:
        base = f"{self.root}/base/upto-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        self.latest().withColumn("_batch", F.lit(batch_id).cast("long")).write.parquet(base)
        write_text(self.spark, f"{self.root}/_bases/{batch_id:012d}", base)

    def latest(self) -> DataFrame | None:
        batches = self._committed("_batches")
        if not batches:
            return None
        bases = self._committed("_bases")
        upto = max(bases) if bases else -1
        paths = ([bases[upto]] if bases else []) + [p for b, p in sorted(batches.items()) if b > upto]
        log = self.spark.read.parquet(*paths)
        values = [c for c in log.columns if c not in self.keys and c != "_batch"]
        return (
            log.groupBy(*self.keys)
            .agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
            .select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
        )

    def result(self, empty_schema: str) -> DataFrame:
        table = self.latest()
        if table is None:
            return self.spark.createDataFrame([], empty_schema)
        return self.counts_fn(table)


def stream_session_rollup(spark: SparkSession, events_path: str, visitors: DataFrame, root: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """One row per session from the page-view stream: owner, first and last
    time, page count and distinct pages. Repeated views count once.

    State is kept per session and page, so a session of very many pages is many
    small rows, not one that grows."""
    use_rocksdb_state(spark)
    events = clean_stream(read_event_stream(spark, events_path, files_per_batch), visitors)
    pages = (
        events.filter(F.col("session_id").isNotNull())
        .dropDuplicates(["event_id"])
        .groupBy("session_id", "url")
        .agg(
            F.min_by("dg_id", "event_id").alias("dg_id"),
            F.min("event_id").alias("first_event_id"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.count(F.lit(1)).alias("page_views"),
        )
    )

    def per_session(table: DataFrame) -> DataFrame:
        return table.groupBy("session_id").agg(
            F.min_by("dg_id", "first_event_id").alias("dg_id"),
            F.min("first_event_id").alias("first_event_id"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("page_views").alias("page_views"),
            F.count("url").alias("distinct_urls"),
        )

    sink = _KeyedRollup(spark, root, ["session_id", "url"], per_session)
    _run(pages.writeStream.outputMode("update").foreachBatch(sink), f"{root}/_checkpoint")
    return sink.result("session_id string, dg_id string, first_event_id bigint, first_ts timestamp_ntz, "
                       "last_ts timestamp_ntz, page_views bigint, distinct_urls bigint")


def stream_firm_sessions_daily(spark: SparkSession, events_path: str, visitors: DataFrame,
                               url_categories: DataFrame, root: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Daily sessions per pharma firm, each session credited to the firm and
    date of its first firm-labeled row by event id, from the stream."""
    use_rocksdb_state(spark)
    events = clean_stream(read_event_stream(spark, events_path, files_per_batch), visitors)
    cat = categorize_events(events, url_categories)
    credits = (
        cat.filter(F.col("pharma_firm").isNotNull() & F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min_by(F.struct("pharma_firm", "timestamp"), first_row_order()).alias("_f"))
        .select("session_id", F.col("_f.pharma_firm").alias("pharma_firm"),
                F.to_date("_f.timestamp").alias("dt"))
    )

    def counts(table: DataFrame) -> DataFrame:
        return table.filter(F.col("dt").isNotNull()).groupBy("pharma_firm", "dt").agg(
            F.count(F.lit(1)).alias("sessions")
        )

    sink = _KeyedRollup(spark, root, ["session_id"], counts)
    _run(credits.writeStream.outputMode("update").foreachBatch(sink), f"{root}/_checkpoint")
    return sink.result("pharma_firm string, dt date, sessions bigint")


def stream_pharma_daily_activity(spark: SparkSession, events_path: str, visitors: DataFrame,
                                 url_categories: DataFrame, root: str,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Identified and authenticated sessions per pharma taxonomy row and day,
    from the stream; each (visitor, session, site) counts once, on the date of
    its first row by event id."""
    use_rocksdb_state(spark)
    events = clean_stream(read_event_stream(spark, events_path, files_per_batch), visitors)
    cat = categorize_events(events, url_categories)
    firsts = (
        cat.filter((F.col("site_category") == "Pharma") & F.col("timestamp").isNotNull()
                   & F.col("dg_id").isNotNull())
        .groupBy("dg_id", "session_id", "category_url")
        .agg(F.min_by(F.to_date("timestamp"), F.col("event_id")).alias("dt"))
    )
    ident = visitors.select("dg_id", (F.col("identity_type") == "AUT").alias("_aut"))
    tax = url_categories.select("url_category_id", F.col("url").alias("category_url"))

    def counts(table: DataFrame) -> DataFrame:
        per_site = table.join(ident, on="dg_id", how="inner").groupBy("category_url", "dt").agg(
            F.count_if(F.col("_aut")).alias("authorized_visits"),
            F.count(F.lit(1)).alias("identified_visits"),
        )
        return per_site.join(bounded_broadcast(tax), on="category_url", how="inner").select(
            "url_category_id", "dt", "authorized_visits", "identified_visits"
        )

    # The key (dg_id, session_id, category_url) may hold a null session id,
    # which a plain join would not match; the merge keys on a null-safe hash.
    keyed = firsts.withColumn(
        "_key", F.sha2(F.to_json(F.struct("dg_id", "session_id", "category_url")), 256)
    )
    sink = _KeyedRollup(spark, root, ["_key"], counts)
    _run(keyed.writeStream.outputMode("update").foreachBatch(sink), f"{root}/_checkpoint")
    return sink.result("url_category_id bigint, dt date, authorized_visits bigint, "
                       "identified_visits bigint")
