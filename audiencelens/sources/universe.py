"""The practitioner universe report: population counts per practitioner type
and specialty group, as received in a spreadsheet-style CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.operators.reach import specialty_universe_load
from audiencelens.runtime import file_place, materialized
from audiencelens.schemas import SPECIALTY_UNIVERSE
from audiencelens.sources.ingest import typed_rows

# What the report's headings, lower-cased and with spaces as underscores, stand for.
HEADINGS = {
    "practitioner_type": "practitioner_type",
    "type": "primary_specialty_group",
    "specialty_group": "primary_specialty_group",
    "total_tagged_individuals": "tagged_individuals",
    "tagged_individuals": "tagged_individuals",
    "total_universe": "total_universe",
}


def _report_text(spark: SparkSession, path: str, skip_rows: int, header_line: bool) -> DataFrame:
    raw = spark.read.options(header=header_line, multiLine=True, escape='"', enforceSchema=False).csv(path)
    raw = materialized(raw.toDF(*[f"c{k}" for k in range(len(raw.columns))]).withColumn("_place", file_place()))
    top = raw.orderBy("_place").limit(skip_rows).collect()
    names = [str(x or "").strip().lower().replace(" ", "_") for x in top[0][:-1]] if top else []
    columns = {HEADINGS[n]: f"c{k}" for k, n in enumerate(names) if n in HEADINGS}
    missing = set(SPECIALTY_UNIVERSE.names) - set(columns)
    if missing:
        raise ValueError(f"{path} lacks headings for {', '.join(sorted(missing))}")
    last = top[-1]._place
    body = raw.filter(F.col("_place") > F.struct(F.lit(last.file).alias("file"), F.lit(last.block).alias("block"), F.lit(last.row).alias("row")))
    return body.select(*[F.col(columns[n]).alias(n) for n in SPECIALTY_UNIVERSE.names])


def read_universe_report(spark: SparkSession, path: str, skip_rows: int = 2, header_line: bool = False) -> DataFrame:
    """The report's rows with their declared types. Counts that are no whole number are null.

    The first row holds the headings, which decide what a column is, and the first
    ``skip_rows`` rows are no data. With ``header_line``, the file has a line of its own
    before them, which means nothing.
    """
    return typed_rows(_report_text(spark, path, skip_rows, header_line), SPECIALTY_UNIVERSE).drop("_reason", "_raw")


def load_universe_report(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Store the population per practitioner type and specialty group, as ``universe``
    below ``root``, and return it.

    The report is as for :func:`read_universe_report`, with a header line. Rows with a
    count that is no whole number go to ``quarantine`` with the reason.
    """
    rows = typed_rows(_report_text(spark, path, 2, True), SPECIALTY_UNIVERSE)
    rows.filter("_reason is not null").select("_reason", "_raw.*").write.parquet(f"{root}/quarantine")
    universe = specialty_universe_load(rows.filter("_reason is null").drop("_reason", "_raw"))
    universe.write.parquet(f"{root}/universe")
    return spark.read.schema(universe.schema).parquet(f"{root}/universe")
