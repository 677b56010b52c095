"""The corpus jobs over a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.llm import (
    decontamination,
    language_model,
    licenses,
    neighbors,
    packing,
    personal_data,
    quality,
    ranked_search,
    repeats,
    similar,
    token_files,
    toxicity,
    vector_codes,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as binary token files, and list the documents in them."""
    path = token_files.write_token_files(table(spark, folder, "documents"))
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has personal data, and of which kinds."""
    spans = F.col("found")
    of = lambda *kinds: F.filter(spans, lambda s: s.kind.isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    base = of(*personal_data.BASE_KINDS)
    return (
        table(spark, folder, "documents")
        .select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
        .select("doc_id", *counts, F.sha2(personal_data.listed(base), 256).alias("base_sha256"),
                personal_data.listed(spans).alias("spans"))
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors to every hundredth embedding."""
    vectors = table(spark, folder, "embeddings")
    return neighbors.nearest_neighbors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names or quotes, and where."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality, learning from two thirds of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    trees = quality.fit_quality(docs, labels.where(_remainder(3) != 1))
    scored = docs.select("doc_id", (_remainder(3) == 1).alias("held_out"), quality.quality_score(F.col("text"), trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents repeat, and where."""
    docs, benchmark = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    found = decontamination.benchmark_overlaps(F.col("text"), benchmark)
    return docs.select("doc_id", F.inline(found))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85% of their four-word shingles."""
    return similar.similar_groups(table(spark, folder, "documents"), size=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 100 bytes or more that occur earlier in the corpus."""
    return repeats.remove_repeats(table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a language model of four fifths of them."""
    docs = table(spark, folder, "documents")
    scored = language_model.score_texts(docs, docs.where(_remainder(5) != 1))
    return scored.select("doc_id", (_remainder(5) == 1).alias("held_out"), *scored.columns[1:])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, learning from four fifths of the labels, and
    list their offending sentences."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_remainder(5) != 0))
    found = docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
    score = F.col("found.score")
    return found.select("doc_id", "held_out", score, (score >= 0.5).cast("int").alias("predicted"), "found.sentences")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents whose terms best match each benchmark item."""
    return ranked_search.ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings as codes of four bytes, and what that costs in accuracy."""
    return vector_codes.compress_vectors(table(spark, folder, "embeddings"))
