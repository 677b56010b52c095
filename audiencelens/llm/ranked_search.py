"""Ranked search: the documents whose terms best match each query text.

A document is a vector of term impacts and a query one of term weights; the score is
their product, in integers. Each task orders its document vectors by length and cuts
them into buckets. A query skips a bucket if even its longest vector, pointing the
query's way, would stay below the query's threshold (Cauchy-Schwarz). Within a bucket,
the coordinates of the query's heaviest terms are multiplied out and the rest is bounded
by its length; only vectors that may still reach the threshold are scored.

The threshold is the score of the last of the best documents found so far, so nothing
that belongs to the result is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencelens.llm.storage import written
from audiencelens.llm.terms import LETTERS_AND_DIGITS, terms
from audiencelens.llm.words import slices

BLOCK_TERMS = 200_000  # terms of the queries that are searched at a time
RUN_ENTRIES = 1_000_000  # entries of the vectors that a task orders at a time
BUCKET = 2_048
FOCUS = 0.5  # share of a query's length that its heaviest terms leave to the bound
NO_ID = np.iinfo(np.int64).max  # stands for a null document id, which comes last


def _lowered(column: str):
    return F.translate(F.col(column).cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of each query: item_id, term. Equal rows are one query."""
    found = F.array_distinct(F.split(_lowered("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    return queries.select("item_id", F.explode(found).alias("term")).where("term <> ''").distinct()


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array) -> Iterator[pa.RecordBatch]:
    """Per document: its number of terms, and how often it has those of the vocabulary."""
    for batch in batches:
        for part in slices(batch, "text"):
            found = terms(part["text"], LETTERS_AND_DIGITS)
            size = np.diff(found.first)
            place = found.places(vocabulary)
            owner = np.repeat(np.arange(len(size)), size)[place >= 0]
            pairs, count = np.unique(owner * max(len(vocabulary), 1) + place[place >= 0], return_counts=True)
            owner, place = np.divmod(pairs, max(len(vocabulary), 1))
            ends = pa.array(np.searchsorted(owner, np.arange(len(size) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (place, count)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(size), *lists], names=["doc_id", "n", "term", "tf"])


@dataclass
class Vectors:
    """Impact vectors of documents: the entries of vector ``k`` are those from
    ``first[k]`` to ``first[k + 1]``."""

    doc_id: np.ndarray
    first: np.ndarray
    term: np.ndarray
    impact: np.ndarray

    def ordered(self) -> tuple[Vectors, np.ndarray]:
        """The vectors by falling length, and those lengths."""
        sizes = np.diff(self.first)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        length = np.sqrt(np.bincount(owner, self.impact.astype(np.float64) ** 2, len(sizes)))
        order = np.argsort(-length, kind="stable")
        first = np.concatenate([[0], np.cumsum(sizes[order])])
        entries = np.repeat(self.first[order] - first[:-1], sizes[order]) + np.arange(first[-1])
        return Vectors(self.doc_id[order], first, self.term[entries], self.impact[entries]), length[order]


@dataclass
class Query:
    """Terms and weights of a query, heaviest first, and its best documents so far."""

    term: np.ndarray
    weight: np.ndarray
    best: int
    score: np.ndarray
    doc_id: np.ndarray

    def __post_init__(self):
        rest = np.sqrt(np.append(np.cumsum(self.weight[::-1].astype(np.float64) ** 2)[::-1], 0))
        self.length = rest[0]
        self.focus = int(np.argmax(rest <= FOCUS * self.length))
        self.rest = rest[self.focus]

    @property
    def threshold(self) -> int:
        """The least score that may still belong to the result."""
        return int(self.score[-1]) if len(self.score) == self.best else 1

    def add(self, score: np.ndarray, doc_id: np.ndarray) -> None:
        score, doc_id = np.concatenate([self.score, score]), np.concatenate([self.doc_id, doc_id])
        order = np.lexsort((doc_id, -score))[: self.best]
        self.score, self.doc_id = score[order], doc_id[order]


def search(vectors: Vectors, queries: list[Query], terms_known: int) -> None:
    """Add the vectors that belong to each query's best ones."""
    vectors, length = vectors.ordered()
    weight = np.zeros(terms_known, np.int64)
    for low in range(0, len(length), BUCKET):
        high = min(low + BUCKET, len(length))
        first = vectors.first[low : high + 1] - vectors.first[low]
        entries = slice(vectors.first[low], vectors.first[high])
        term, impact, own = vectors.term[entries], vectors.impact[entries], length[low:high]
        row = np.repeat(np.arange(high - low), np.diff(first))
        by_term = np.argsort(term, kind="stable")
        sorted_terms, sorted_rows, sorted_impacts = term[by_term], row[by_term], impact[by_term].astype(np.float64)
        for query in queries:
            least = query.threshold * (1 - 1e-9)  # bounds are rounded
            if query.length * own[0] < least:
                continue
            heavy = query.term[: query.focus]
            begin, end = np.searchsorted(sorted_terms, heavy), np.searchsorted(sorted_terms, heavy, side="right")
            at = np.concatenate([np.arange(a, b) for a, b in zip(begin, end)] or [np.zeros(0, np.int64)]).astype(np.int64)
            parts, rows = sorted_impacts[at], sorted_rows[at]
            product = np.bincount(rows, parts * np.repeat(query.weight[: query.focus], end - begin), high - low)
            left = np.sqrt(np.maximum(own**2 * (1 + 1e-9) - np.bincount(rows, parts**2, high - low), 0))
            chosen = np.flatnonzero(product + query.rest * left >= least)
            if not len(chosen):
                continue
            weight[query.term] = query.weight
            counts = first[chosen + 1] - first[chosen]
            starts = np.cumsum(counts) - counts
            every = np.repeat(first[chosen] - starts, counts) + np.arange(counts.sum())
            score = np.add.reduceat(weight[term[every]] * impact[every], starts)
            weight[query.term] = 0
            hits = score >= query.threshold
            query.add(score[hits], vectors.doc_id[low:high][chosen[hits]])


def _impact_vectors(batch: pa.RecordBatch, total: int, documents: int) -> Vectors:
    """Vectors of the documents that have terms of the vocabulary."""
    n = batch["n"].to_numpy().astype(np.int64)
    first = batch["term"].offsets.to_numpy().astype(np.int64)
    term, tf = batch["term"].flatten().to_numpy(), batch["tf"].flatten().to_numpy().astype(np.int64)
    middle = 100 - 50 + (50 * n * documents) // max(total, 1)
    impact = (1_000_000_000 * tf) // (1000 * tf + 20 * np.repeat(middle, np.diff(first)))
    some = np.diff(first) > 0
    return Vectors(batch["doc_id"].fill_null(NO_ID).to_numpy()[some], np.append((first - first[0])[:-1][some], len(term)), term, impact)


def _joined(parts: list[Vectors]) -> Vectors:
    sizes = np.concatenate([np.diff(p.first) for p in parts])
    return Vectors(
        np.concatenate([p.doc_id for p in parts]), np.concatenate([[0], np.cumsum(sizes)]),
        np.concatenate([p.term for p in parts]), np.concatenate([p.impact for p in parts]),
    )


def _searched(batches, items: list[tuple[np.ndarray, np.ndarray]], best: int, terms_known: int, total: int, documents: int):
    none = np.zeros(0, np.int64)
    queries = [Query(term, weight, best, none, none) for term, weight in items]
    waiting: list[Vectors] = []
    for batch in batches:
        if batch.num_rows:
            waiting.append(_impact_vectors(batch, total, documents))
        if sum(len(v.term) for v in waiting) >= RUN_ENTRIES:
            search(_joined(waiting), queries, terms_known)
            waiting = []
    if waiting:
        search(_joined(waiting), queries, terms_known)
    for k, query in enumerate(queries):
        doc_id = pa.array(query.doc_id, mask=query.doc_id == NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(doc_id), k)), doc_id, pa.array(query.score)], names=["query", "doc_id", "score"])


def _search_block(docs: DataFrame, wanted: DataFrame, best: int) -> DataFrame:
    """Search all documents for the queries whose terms are ``wanted``."""
    spark = docs.sparkSession
    rows = wanted.groupBy("item_id").agg(F.sort_array(F.collect_list("term")).alias("terms")).toArrow().combine_chunks()
    lists = rows["terms"].combine_chunks()
    spelled = lists.flatten().cast(pa.large_binary())
    vocabulary = spelled.unique()
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = written(source.mapInArrow(lambda b: _counted(b, vocabulary), "doc_id long, n long, term array<int>, tf array<int>"), "ranked_search")

    documents, total = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, held in counts.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        holding[term] = held
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)

    places = pa.compute.index_in(spelled, vocabulary).to_numpy().astype(np.int64)
    ends = lists.offsets.to_numpy()
    items = []
    for a, b in zip(ends[:-1], ends[1:]):
        own = places[a:b]
        own = own[np.argsort(-weight[own], kind="stable")]
        items.append((own, weight[own]))
    known = len(vocabulary)
    found = counts.select("doc_id", "n", "term", "tf").mapInArrow(
        lambda b: _searched(b, items, best, known, total, documents), "query long, doc_id long, score long"
    )
    names = spark.createDataFrame(pa.table({"query": pa.array(range(len(items)), pa.int64()), "item_id": rows["item_id"]}))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, queries: DataFrame, best: int = 50) -> DataFrame:
    """The ``best`` documents for each query, by falling score: item_id, rank (from 1),
    doc_id, score. Equal scores are ranked by doc_id.

    ``docs`` has doc_id and text, ``queries`` item_id and text. Terms are runs of ASCII
    letters, digits and other characters beyond ASCII. Rare terms weigh more, and a term
    counts for more in short documents. Only scores above 0 are returned.

    Null and empty texts have no terms. A repeated document row is ranked once per row;
    documents without an id come last among equal scores. Query rows that share an
    item_id are one query of all their terms, those without one likewise.

    The queries are searched in blocks of about ``BLOCK_TERMS`` terms, each against all
    documents, so what a task holds of them is bounded.
    """
    wanted = written(query_terms(queries), "ranked_search")
    blocks = -(-wanted.count() // BLOCK_TERMS)
    parts = [_search_block(docs, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k), best) for k in range(blocks)]
    if not parts:
        schema = wanted.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
        return schema.limit(0)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
