"""Stored tables with atomic commits on any Hadoop-compatible file system.

A stored table is a folder of Parquet snapshots ``v=<n>``, each of which may keep
the files of the one before and add to them. A snapshot becomes
visible only when its commit marker ``_commits/<n>`` has been written, so a
job stopped half-way leaves the previous snapshot current, and a rerun
rewrites the uncommitted snapshot from scratch. Each marker carries a small
JSON document, used to record which extracts a snapshot has absorbed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.runtime import bounded_broadcast


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that does not exist yet.

    The text goes to a hidden sibling first and is renamed into place, so a
    reader sees either no file or the whole file.
    """
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise RuntimeError(f"could not commit {path}: it exists already")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


class VersionedTable:
    """A stored table whose snapshots are committed atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def versions(self) -> list[int]:
        names = list_names(self.spark, f"{self.root}/_commits")
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json") and n[:8].isdigit())

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def metadata(self, version: int | None = None) -> dict:
        version = self.latest() if version is None else version
        if version is None:
            return {}
        return json.loads(read_text(self.spark, self._commit_path(version)))

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(*self.metadata(version)["_paths"])

    def commit(self, df: DataFrame, metadata: dict | None = None, add: bool = False) -> int:
        """Write ``df`` as the next snapshot and make it current. With ``add``, its
        rows come beside those of the snapshot before, which isn't written again."""
        latest = self.latest()
        version = 0 if latest is None else latest + 1
        # Every attempt writes a folder of its own; an attempt stopped before
        # its marker is never read, and nothing is overwritten or removed.
        earlier = self.metadata(latest)["_paths"] if add and latest is not None else []
        return self._commit(version, df, earlier, metadata or {})

    def _commit(self, version: int, df: DataFrame, kept: list[str], metadata: dict) -> int:
        path = f"{self.root}/v={version:08d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        doc = metadata | {"_paths": [*kept, path]}
        write_text(self.spark, self._commit_path(version), json.dumps(doc))
        return version

    def remove(self, keys: DataFrame) -> tuple[int, int]:
        """Remove the rows that agree with a row of ``keys`` in all its columns, and
        return how many rows there were and how many went. Null agrees with nothing.

        Only files that hold such rows are written anew. Earlier snapshots keep them
        until their files are deleted.
        """
        rows, latest = self.read(), self.latest()
        keys = bounded_broadcast(keys.distinct())
        hits = (
            rows.select(*keys.columns, F.input_file_name().alias("_file"))
            .join(keys, on=keys.columns, how="left_semi")
            .groupBy("_file").agg(F.count(F.lit(1)).alias("n")).collect()
        )
        before = rows.count()
        if hits:
            # Spark gives each file a name of its own.
            names = {r["_file"].rsplit("/", 1)[-1] for r in hits}
            files = rows.inputFiles()
            touched = [f for f in files if f.rsplit("/", 1)[-1] in names]
            rest = self.spark.read.schema(rows.schema).parquet(*touched).join(keys, on=keys.columns, how="left_anti")
            self._commit(latest + 1, rest.select(rows.columns), [f for f in files if f not in set(touched)], self.metadata(latest))
        return before, sum(r.n for r in hits)
