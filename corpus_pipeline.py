"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, documents, tables folder). Its result is written
as Parquet and read again as the documents of the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.llm.decontamination import benchmark_overlaps
from audiencelens.llm.packing import pack_documents
from audiencelens.llm.personal_data import without_personal_data
from audiencelens.llm.quality import fit_quality, quality_score
from audiencelens.llm.similar import similar_groups
from audiencelens.llm.storage import written
from audiencelens.runtime import dense_ordinal


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely of poor quality than not. Null texts count as
    empty, and empty ones are judged like any others."""
    trees = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), trees) >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by similar texts, keep one row: that with the smallest id.

    Rows that share an id, or have none, are documents of their own; those without
    one come last. Null and empty texts are like no other, so all of them stay.
    """
    row = "_row" + "_" * max(map(len, docs.columns))  # a name that no column has
    total, known = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    rows = docs.withColumn(row, F.col("doc_id"))
    if total != known:
        rows = written(dense_ordinal(docs, [F.col("doc_id").asc_nulls_last(), F.col("text")], row), "corpus_pipeline")
    groups = similar_groups(rows.select(F.col(row).alias("doc_id"), "text"), size=5, percent=80)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(row))
    return rows.join(others, row, "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark. Null and empty texts stay."""
    found = benchmark_overlaps(F.col("text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(F.size(found) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; null texts stay null. The number of characters
    is brought up to date if there is a column for it."""
    masked = docs.withColumn("text", without_personal_data(F.col("text")))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into token sequences. A null or empty text is its end mark alone."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("similar documents", keep_one_of_each),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
