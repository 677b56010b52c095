"""License notices in documents, by diagonal voting.

Every run of three words in a document is joined to the places where a notice has
it. The difference of the two places is a diagonal: an unbroken copy of the notice
puts all its runs on one diagonal, and a copy with words put in or left out on a few
neighbouring ones. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3
NEAR = 2
LEAST_SHARE = 0.7
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Short phrases that name a license, to be found word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Notices that may be reworded a little. Each has 4 to 60 words.
NOTICES = {
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "gnu lesser general public license as published by the free software foundation": "lgpl",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
}


def license_words(text: Column) -> Column:
    """A text's words: runs of ASCII letters and digits and of other characters
    beyond ASCII, with case lowered."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _grams(words: Column) -> Column:
    """All runs of three words, with the place of each."""
    count = F.greatest(F.size(words) - (GRAM - 1), F.lit(0))
    runs = [F.slice(words, k + 1, count).alias(f"w{k}") for k in range(GRAM)]
    return F.arrays_zip(*runs)


def _templates(spark: SparkSession) -> DataFrame:
    """One row per run of three words in a phrase or notice."""
    rows = [(k, text, label, exact) for k, (text, label, exact) in enumerate(
        [(t, v, True) for t, v in PHRASES.items()] + [(t, v, False) for t, v in NOTICES.items()]
    )]
    texts = spark.createDataFrame(rows, "template int, text string, label string, exact boolean")
    return texts.withColumn("words", F.split("text", " ")).select(
        "template", "label", "exact", (F.size("words") - (GRAM - 1)).alias("runs"),
        F.posexplode(_grams(F.col("words"))).alias("place", "run"),
    ).select(
        "template", "label", "exact", "runs", "place", F.xxhash64("run.w0", "run.w1", "run.w2").alias("hash")
    )


def license_places(docs: DataFrame) -> DataFrame:
    """Where documents have license phrases and notices: doc_id, label, exact,
    first_word (from 0), and share, the part of the notice's runs found there.

    A null or empty text has none. Rows that share a doc_id count as one document
    each of whose places is found once; rows without doc_id are left out.
    """
    runs = docs.where("doc_id is not null").select(
        "doc_id", F.posexplode(_grams(license_words(F.col("text")))).alias("at", "run")
    )
    hits = runs.select("doc_id", "at", F.xxhash64("run.w0", "run.w1", "run.w2").alias("hash")).join(
        F.broadcast(_templates(docs.sparkSession)), "hash"
    )
    votes = hits.groupBy("doc_id", "template", "label", "exact", "runs", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("found")
    )
    # A phrase stands only where one diagonal has all its runs; for a notice,
    # neighbouring diagonals count together.
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > NEAR, F.lit(True))
    spans = (
        votes.withColumn("span", F.sum(apart.cast("int")).over(along))
        .groupBy("doc_id", "template", "label", "exact", "runs", "span")
        .agg(F.min("diagonal").alias("first_word"), F.bit_or("found").alias("found"))
        .withColumn("share", F.bit_count("found") / F.col("runs"))
    )
    enough = F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("share") >= LEAST_SHARE)
    return spans.where(enough).select("doc_id", "label", "exact", "first_word", "share")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """For each document: doc_id, n_words, n_base (places of license phrases),
    first_word and last_word (the first and last of these places, else null),
    base_labels and labels (of phrases, and of phrases and notices; sorted and
    joined by commas), and score (the largest part of a notice found, 0 if none).

    See :func:`license_places` for odd rows; those without doc_id have no places.
    """
    joined = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    base = F.when(F.col("exact"), F.col("first_word"))
    found = license_places(docs).groupBy("doc_id").agg(
        F.count(base).alias("n_base"),
        F.min(base).cast("long").alias("first_word"),
        F.max(base).cast("long").alias("last_word"),
        joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"),
        F.max("share").alias("score"),
    )
    counted = docs.select("doc_id", F.size(license_words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
