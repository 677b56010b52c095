"""Session-level helpers shared by all jobs: storage location and join sizing."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be shipped to every task.
# Beyond it the join falls back to a shuffle (salted where keys can be hot).
DEFAULT_BROADCAST_ROWS = 200_000
# The same for a list of ids alone, which takes about 70 bytes a row.
ID_BROADCAST_ROWS = 2_000_000
MAX_REMEMBERED_FILES = 100


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, stream state and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir``. A local session without one
    gets a folder below the SQL warehouse; on a cluster that could be a disk of
    one machine, so there ValueError is raised.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc = spark.sparkContext._jsc
        current = jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_audiencelens"
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the storage root for one run of a job."""
    return f"{storage_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


_SIZE_CHECKS: dict = {}


def _input_signature(df: DataFrame):
    """Plan hash plus path, length and modification time of every input
    file; None when the plan reads no files or too many to ask for each (then
    nothing is remembered)."""
    files = df.inputFiles()
    if not files or len(files) > MAX_REMEMBERED_FILES:
        return None
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stats = []
    for f in sorted(files):
        p = jvm.org.apache.hadoop.fs.Path(f)
        st = p.getFileSystem(conf).getFileStatus(p)
        stats.append((f, int(st.getLen()), int(st.getModificationTime())))
    return df.semanticHash(), tuple(stats)


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even when
    the answer is no. The answer is remembered for the same plan over the
    same unchanged input files.
    """
    sig = _input_signature(df)
    key = None if sig is None else (sig, max_rows)
    if key is not None and key in _SIZE_CHECKS:
        return _SIZE_CHECKS[key]
    ok = df.limit(max_rows + 1).count() <= max_rows
    if key is not None:
        _SIZE_CHECKS[key] = ok
    return ok


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the row count is proven small."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def materialized(df: DataFrame) -> DataFrame:
    """An intermediate read by several branches of one job, computed once and
    checkpointed (reliably, in the storage root)."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def one_of_each(df: DataFrame, key: str, max_rows: int = ID_BROADCAST_ROWS) -> DataFrame:
    """One row per value of ``key``, for tables whose rows with equal keys are copies.

    Only the keys are shuffled to find those that repeat. Usually few do, so just
    their rows are dealt out and merged, and all others stay where they are. With
    more than ``max_rows`` repeated keys, all rows are dealt out.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    repeated = materialized(counts.filter(F.col("_n") > 1).select(key, F.lit(True).alias("_repeated")))
    n = repeated.count()
    if n == 0:
        return df
    if n > max_rows:
        return df.dropDuplicates([key])
    marked = df.join(F.broadcast(repeated), on=key, how="left")
    again = F.col("_repeated").isNotNull() | F.col(key).isNull()
    once, several = marked.filter(~again).select(df.columns), marked.filter(again).select(df.columns)
    return once.unionByName(several.dropDuplicates([key]))


def file_place() -> Column:
    """What orders rows as they lie in the files that a table is read from: by file
    name, then by place within the file.

    Spark reads large files first, so the order in which rows arrive isn't that of
    their files. Rows that come from no file are in order of arrival.
    """
    return F.struct(
        F.input_file_name().alias("file"), F.input_file_block_start().alias("block"), F.monotonically_increasing_id().alias("row")
    )


def dense_ordinal(df: DataFrame, order_cols: list, name: str) -> DataFrame:
    """Number rows 0, 1, 2, ... in the order of ``order_cols``.

    The sorted rows are checkpointed once, so their partition layout is
    fixed; each row's number is its partition's offset (a running count over
    one row per partition) plus its position inside the partition. A unique
    tiebreaker ends the sort key, so a value shared by a large share of the
    rows is still split across range partitions; no single task ever holds
    more than one sorted partition.
    """
    from pyspark.sql.window import Window

    storage_root(df.sparkSession)
    tiebreak = F.monotonically_increasing_id().alias("_tie")
    marked = (
        df.select("*", tiebreak)
        .orderBy(*order_cols, F.col("_tie"))
        .drop("_tie")
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    marked = marked.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = marked.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        marked.withColumn("_p", part)
        .join(F.broadcast(offsets), on="_p", how="inner")
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_p"), 33)).cast("long"))
        .drop("_p", "_off", "_mid")
    )


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list, name: str = "rank") -> DataFrame:
    """Rank rows 1, 2, 3, ... within each group by ``order_cols``.

    Uses one distributed sort of the whole table (see :func:`dense_ordinal`)
    and subtracts each group's first ordinal, so a group with a huge number of
    rows is still spread over many sorted partitions instead of one window
    task. ``order_cols`` must make the order total.
    """
    numbered = dense_ordinal(df, [*[F.col(c) for c in group_cols], *order_cols], "_ord")
    if group_cols:
        firsts = numbered.groupBy(*[F.col(c).alias(f"_g_{c}") for c in group_cols]).agg(
            F.min("_ord").alias("_first")
        )
        cond = None
        for c in group_cols:
            eq = numbered[c].eqNullSafe(firsts[f"_g_{c}"])
            cond = eq if cond is None else cond & eq
        numbered = numbered.join(firsts, on=cond, how="inner").drop(
            *[f"_g_{c}" for c in group_cols]
        )
    else:
        numbered = numbered.withColumn("_first", F.lit(0).cast("long"))
    return numbered.withColumn(name, F.col("_ord") - F.col("_first") + 1).drop("_ord", "_first")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null; the result keeps the left
    side's key columns."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = None
    for k in keys:
        eq = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = eq if cond is None else cond & eq
    out = left.join(renamed, on=cond, how=how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])
