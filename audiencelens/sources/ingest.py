"""Loading raw extracts into stored tables, safe to rerun or resume.

Each extract is identified by a hash of its path. Loaded extracts are recorded
in commit markers, so rerunning a job skips what is already stored and a job
stopped half-way redoes only the extract it had not committed.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiencelens import schemas
from audiencelens.runtime import dense_ordinal, file_place, one_of_each
from audiencelens.sources.csv_records import read_csv_text
from audiencelens.sources.store import VersionedTable, list_names, read_text, write_text


TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def extract_id(path: str) -> str:
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType,
                     index_column: str, defaults: dict | None = None) -> DataFrame:
    """Read a CSV extract with a header into the declared schema, as text.

    Header names are trimmed; an unnamed first column (a written row index)
    becomes ``index_column``; columns missing from the file get the given
    default (or null). Values stay text so the caller decides what fails to
    parse.
    """
    raw = read_csv_text(spark, path)
    trimmed = [name.strip() for name in raw.columns]
    renamed = []
    for i, clean in enumerate(trimmed):
        if i == 0 and (clean == "" or clean.startswith("Unnamed") or clean.startswith("_c0")):
            # A written row index stands in for the id only when no header
            # names the id column itself.
            clean = index_column if index_column not in trimmed[1:] else "_row_index"
        renamed.append(clean)
    raw = raw.toDF(*renamed)
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in raw.columns:
            cols.append(F.col(field.name).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast("string").alias(field.name))
    return raw.select(*cols)


def numbered_from_zero(text: DataFrame, column: str) -> DataFrame:
    """Number the rows in file order where the extract lacks the column."""
    if text.filter(F.col(column).isNotNull()).limit(1).count():
        return text
    placed = text.withColumn("_place", file_place())
    return dense_ordinal(placed, [F.col("_place")], "_ordinal").withColumn(
        column, F.col("_ordinal").cast("string")
    ).select(text.columns)


def _whole_number(text: Column) -> Column:
    """Columns of whole numbers with gaps are often written as 1960.0."""
    return F.regexp_replace(F.trim(text), r"\.0+$", "")


def typed_rows(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns in their declared types, empty text as null. ``_reason`` names
    the first column whose value doesn't fit, else null; ``_raw`` has the row as received."""
    typed, misfits = [], []
    for f in schema.fields:
        raw = F.nullif(F.col(f.name), F.lit(""))
        if isinstance(f.dataType, T.StringType):
            typed.append(raw.alias(f.name))
            continue
        if isinstance(f.dataType, T.TimestampNTZType):
            value = F.when(raw.rlike(TIMESTAMP_TEXT), raw.try_cast(f.dataType))
        else:
            value = _whole_number(raw).try_cast(f.dataType)
        typed.append(value.alias(f.name))
        misfits.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"unparseable_{f.name}")))
    reason = F.coalesce(*misfits) if misfits else F.lit(None).cast("string")
    return text.select(*typed, reason.alias("_reason"), F.struct(*text.columns).alias("_raw"))


def _typed_events(text: DataFrame) -> DataFrame:
    """Cast text columns of an event extract; record why a row fails."""
    ts_text = F.col("timestamp")
    # Cast without a time zone, so no session zone moves or drops a time.
    ts = F.when(ts_text.rlike(TIMESTAMP_TEXT), ts_text.try_cast("timestamp_ntz"))
    eid = _whole_number(F.col("event_id")).try_cast("long")
    reason = F.when(eid.isNull(), F.lit("null_event_id")).when(
        ts_text.isNotNull() & ts.isNull(), F.lit("unparseable_timestamp")
    )
    return text.select(
        eid.alias("event_id"),
        "dg_id",
        "session_id",
        ts.alias("timestamp"),
        "url",
        "host",
        "fragment",
        "machine_fingerprint",
        reason.alias("_reason"),
        *[F.col(c).alias(f"_raw_{c}") for c in ("event_id", "timestamp")],
    )


def _read_event_extract(spark: SparkSession, path: str) -> tuple[DataFrame, bool]:
    """The rows of an extract, and whether they lack ids. Then they are numbered
    from 0 in file order."""
    if path.endswith(".csv") or path.endswith(".csv.gz"):
        # A written row index isn't an event id: it starts anew in each extract.
        text = read_csv_extract(spark, path, schemas.WEB_EVENTS, "_row_index")
        bare = text.filter(F.col("event_id").isNotNull()).isEmpty()
        return _typed_events(numbered_from_zero(text, "event_id") if bare else text), bare
    typed = spark.read.schema(schemas.WEB_EVENTS).parquet(path)
    return typed.select(
        "*",
        F.when(F.col("event_id").isNull(), F.lit("null_event_id")).alias("_reason"),
        F.col("event_id").cast("string").alias("_raw_event_id"),
        F.col("timestamp").cast("string").alias("_raw_timestamp"),
    ), False


@dataclass
class LoadedExtract:
    """What the commit marker of a loaded extract says.

    ``ids`` are the smallest and largest event id of its stored rows, or None. ``given``
    lists ranges of ids that were assigned here, not received. ``moved`` maps the first
    id of such a range to the range that stands for ids received in it since.
    """

    path: str
    data: str
    quarantine: str
    ids: list[int] | None
    given: list[list[int]]
    moved: dict[int, int]

    @classmethod
    def parse(cls, text: str) -> LoadedExtract:
        known = json.loads(text)
        return cls(**known | {"moved": {int(k): v for k, v in known["moved"].items()}})


class EventStore:
    """The stored events table: one row per event id, stored per extract and,
    within it, per date of the view.

    Extracts without event ids are numbered after the largest id known. A later extract
    may bring ids of its own from the same range. Those are other page views, so each is
    moved to a free range, always to the same place: a repeated delivery of it is still
    known as one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, xid: str) -> str:
        return f"{self.root}/_loaded/{xid}"

    def _extract(self, xid: str) -> LoadedExtract:
        return LoadedExtract.parse(read_text(self.spark, self._marker(xid)))

    def loaded(self) -> list[str]:
        return [n for n in list_names(self.spark, f"{self.root}/_loaded") if not n.startswith(".")]

    def read(self, extract_ids: Sequence[str] | None = None, first_date: str | None = None,
             last_date: str | None = None) -> DataFrame:
        """The stored events (of the given extracts), in one scan. With a first
        or last date, only the folders of those dates are read."""
        ids = self.loaded() if extract_ids is None else extract_ids
        return self._read([self._extract(x).data for x in ids], first_date, last_date)

    def _read(self, paths: list[str], first_date: str | None = None, last_date: str | None = None) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schemas.WEB_EVENTS)
        dated = T.StructType(list(schemas.WEB_EVENTS.fields) + [T.StructField("dt", T.DateType())])
        out = self.spark.read.schema(dated).option("basePath", f"{self.root}/data").parquet(*paths)
        if first_date is not None:
            out = out.filter(F.col("dt") >= F.lit(first_date).cast("date"))
        if last_date is not None:
            out = out.filter(F.col("dt") <= F.lit(last_date).cast("date"))
        return out.select(*schemas.EVENT_COLUMNS)

    def quarantine(self) -> DataFrame | None:
        """Rows that the loaded extracts had but the table doesn't take."""
        paths = [self._extract(x).quarantine for x in self.loaded()]
        return self.spark.read.parquet(*paths) if paths else None

    def _with_own_ids(self, rows: DataFrame, bare: bool, known: list[LoadedExtract]) -> tuple[DataFrame, list[list[int]], dict[int, int]]:
        """Give the rows ids that mean them alone. Also returns the ranges that were
        given and moved for that."""
        eid = F.col("event_id")
        free = 1 + max([k.ids[1] for k in known if k.ids] + [r[1] for k in known for r in k.given], default=-1)
        if bare:
            count = rows.count()
            return rows.withColumn("event_id", eid + free), [[free, free + count - 1]] if count else [], {}
        taken = {first: last for k in known for first, last in k.given}
        if not taken:
            return rows, [], {}
        moved = {first: to for k in known for first, to in k.moved.items()}
        largest, *hits = rows.agg(F.max(eid), *[F.count_if(eid.between(*r)) for r in taken.items()]).first()
        place, given, new = eid, [], {}
        free = max(free, 1 + (largest or 0))
        for (first, last), hit in zip(taken.items(), hits):
            if hit and first not in moved:
                new[first] = free
                given.append([free, free + last - first])
                free += last - first + 1
            if hit:
                place = F.when(eid.between(first, last), eid - first + (moved | new)[first]).otherwise(place)
        return rows.withColumn("event_id", place), given, new

    def ingest(self, extracts: Sequence[str]) -> list[str]:
        """Load each extract not yet loaded; return the ids loaded now."""
        done = {xid: self._extract(xid) for xid in self.loaded()}
        new = []
        for path in extracts:
            xid = extract_id(path)
            if xid in done:
                continue
            rows, bare = _read_event_extract(self.spark, path)
            bad = rows.filter(F.col("_reason").isNotNull()).select(
                F.col("_raw_event_id").alias("event_id"),
                "dg_id", "session_id",
                F.col("_raw_timestamp").alias("timestamp"),
                "url", "host", "fragment", "machine_fingerprint",
                F.col("_reason").alias("reason"),
            )
            good = rows.filter(F.col("_reason").isNull()).select(*schemas.EVENT_COLUMNS)
            good, given, moved = self._with_own_ids(good, bare, list(done.values()))
            fresh = one_of_each(good, "event_id")
            if done and not bare:
                # Only extracts that share a range of ids with this one can hold its events.
                low, high = good.agg(F.min("event_id"), F.max("event_id")).first()
                near = [k.data for k in done.values() if k.ids and low is not None and k.ids[0] <= high and low <= k.ids[1]]
                if near:
                    stored = self._read(near).filter(F.col("event_id").between(low, high)).select("event_id")
                    fresh = fresh.join(stored, on="event_id", how="left_anti")
            # Each attempt writes folders of its own; only the one named by
            # the marker is ever read, so a stopped attempt leaves no trace.
            attempt = uuid.uuid4().hex[:12]
            data = f"{self.root}/data/extract={xid}/attempt={attempt}"
            # Stored by date, so jobs reading a date range prune the rest.
            # Rebalanced first, so a date is a few large files, not one per task.
            dated = fresh.withColumn("dt", F.to_date("timestamp")).hint("rebalance", "dt")
            dated.write.partitionBy("dt").parquet(data)
            refused = f"{self.root}/quarantine/extract={xid}-{attempt}"
            bad.write.parquet(refused)
            low, high = self._read([data]).agg(F.min("event_id"), F.max("event_id")).first()
            done[xid] = LoadedExtract(path, data, refused, None if low is None else [low, high], given, moved)
            write_text(self.spark, self._marker(xid), json.dumps(asdict(done[xid])))
            new.append(xid)
        return new


def ingest_events(spark: SparkSession, store_root: str, extracts: Sequence[str]) -> DataFrame:
    """Load event extracts into the stored events table and return it."""
    store = EventStore(spark, store_root)
    store.ingest(extracts)
    return store.read()


def _read_visitor_extract(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv") or path.endswith(".csv.gz"):
        text = read_csv_extract(spark, path, schemas.VISITORS, "visitor_id", {"suspected_bot": "N"})
        typed, unread = [], []
        for f in schemas.VISITORS.fields:
            raw = F.col(f.name)
            if f.dataType != T.StringType():
                raw = _whole_number(raw)
            value = raw.try_cast(f.dataType)
            typed.append(value.alias(f.name))
            unread.append(F.when(F.col(f.name).isNotNull() & (raw != "") & value.isNull(),
                                 F.concat(F.lit(f"unparseable_{f.name}: "), F.col(f.name))))
        return text.select(*typed, F.coalesce(*unread).alias("_unread"))
    df = spark.read.parquet(path)
    cols = []
    for f in schemas.VISITORS.fields:
        match = [c for c in df.columns if c.strip() == f.name]
        if match:
            cols.append(F.col(f"`{match[0]}`").cast(f.dataType).alias(f.name))
        elif f.name == "suspected_bot":
            cols.append(F.lit("N").alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols, F.lit(None).cast("string").alias("_unread"))


def upsert_visitors(spark: SparkSession, store_root: str, extracts: Sequence[str]) -> DataFrame:
    """Merge visitor extracts, in delivery order, into the stored visitors.

    For a key in several extracts the whole row of the latest one wins; keys
    absent from a later extract stay. Rows without a key, whose key is listed
    twice within one extract, or with a number that can't be read, go to
    quarantine. Each snapshot records
    the extracts it absorbed, so a rerun applies nothing twice.
    """
    table = VersionedTable(spark, f"{store_root.rstrip('/')}/visitors")
    applied = list(table.metadata().get("extracts", []))
    for path in extracts:
        xid = extract_id(path)
        if xid in applied:
            continue
        rows = _read_visitor_extract(spark, path)
        counts = rows.filter(F.col("dg_id").isNotNull()).groupBy("dg_id").agg(
            F.count(F.lit(1)).alias("_n")
        )
        marked = rows.join(counts, on="dg_id", how="left")
        reason = F.when(F.col("dg_id").isNull(), F.lit("null_dg_id")).when(
            F.col("_n") > 1, F.lit("repeated_dg_id")
        ).otherwise(F.col("_unread"))
        marked = marked.withColumn("reason", reason)
        good = marked.filter(F.col("reason").isNull()).select(*schemas.VISITOR_COLUMNS)
        bad = marked.filter(F.col("reason").isNotNull()).select(*schemas.VISITOR_COLUMNS, "reason")
        current = table.read()
        merged = good if current is None else current.join(
            good.select("dg_id"), on="dg_id", how="left_anti"
        ).select(*schemas.VISITOR_COLUMNS).unionByName(good)
        bad.write.parquet(
            f"{store_root.rstrip('/')}/quarantine/extract={xid}-{uuid.uuid4().hex[:12]}"
        )
        applied.append(xid)
        table.commit(merged, {"extracts": applied})
    out = table.read()
    return out if out is not None else spark.createDataFrame([], schemas.VISITORS)
