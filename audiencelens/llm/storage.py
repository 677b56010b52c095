"""Where corpus jobs keep what they write: the session's shared folder."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from audiencelens.runtime import new_run_folder


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new shared folder and read it back, so
    later steps neither recompute it nor depend on the executors that made it."""
    path = new_run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mounted_folder(spark: SparkSession, job: str) -> str:
    """A new shared folder as a plain path, for files that are memory-mapped.

    Raises ValueError when the shared folder isn't a mounted file system.
    """
    path = new_run_folder(spark, job)
    parts = urlsplit(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped files need a mounted shared folder, not {path}")
    return unquote(parts.path)
