"""Compress vectors to a few bytes: each part is replaced by its nearest codebook entry.

Codebooks are learnt by k-means in integers, so results do not depend on how rows are
dealt to tasks. Most parts keep their entry from round to round, and bounds show that
without comparing them with the whole codebook. For each part the distance to its
second nearest entry is kept, with the round in which it was measured. As all codebooks
since then are kept too, it is known how far each entry has really moved from where it
was, which is less than the sum of its moves. A part is compared with all entries only
if another one may have come as near as its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.llm.storage import written
from audiencelens.runtime import bounded_broadcast, join_null_safe

SCALE = 1_024
LARGEST = 1 << 27  # squared distances of parts of up to 128 components still fit 64 bits
EXACT = 1 << 22  # components for which sums of products are exact in doubles
ROWS = 4_096


def _whole_vectors(embeddings: DataFrame) -> DataFrame:
    """The vectors without null or non-finite components, as integers."""
    given = F.col("embedding").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    bounded = lambda x: F.greatest(F.least(F.floor(F.greatest(F.least(x * SCALE, F.lit(2.0**40)), F.lit(-(2.0**40)))), F.lit(LARGEST)), F.lit(-LARGEST))
    vector = F.transform(given, lambda x: bounded(x).cast("int"))
    return embeddings.where((F.size(given) > 0) & ~F.exists(given, bad)).select(F.col("vec_id").cast("long"), "label", vector.alias("vector"))


def _squares(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each entry, exactly."""
    if max(np.abs(rows).max(initial=0), np.abs(entries).max(initial=0)) < EXACT:
        rows, entries = rows.astype(np.float64), entries.astype(np.float64)
        out = (rows**2).sum(axis=1)[:, None] + (entries**2).sum(axis=1) - 2 * (rows @ entries.T)
        return out.astype(np.int64)
    return np.stack([((rows - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def _moves(history: list[np.ndarray]) -> np.ndarray:
    """For each earlier round and each entry: how far any other entry now is from
    where it was in that round."""
    out = np.zeros((len(history), len(history[-1])))
    for since, entries in enumerate(history):
        moved = np.sqrt(((history[-1] - entries).astype(np.float64) ** 2).sum(axis=1))
        most = int(moved.argmax())
        out[since] = moved[most]
        out[since, most] = np.delete(moved, most).max(initial=0)
    return out


def assign(part: np.ndarray, history: list[np.ndarray], code: np.ndarray, second: np.ndarray, measured: np.ndarray) -> np.ndarray:
    """Find the nearest entry of the last codebook to each row, ties to the lower index.

    ``code``, ``second`` and ``measured`` are what the last round left: each row's entry,
    its distance to the second nearest and the round of that distance (-1: none). They
    are brought up to date. Returns the squared distances.
    """
    entries = history[-1]
    square = ((part - entries[code]) ** 2).sum(axis=1)
    nearest_other = second - _moves(history)[measured, code]
    open_rows = np.flatnonzero((measured < 0) | (np.sqrt(square) * (1 + 1e-9) + 1e-6 >= nearest_other))
    squares = _squares(part[open_rows], entries)
    every = np.arange(len(open_rows))
    code[open_rows] = best = squares.argmin(axis=1)
    square[open_rows] = squares[every, best]
    squares[every, best] = np.iinfo(np.int64).max
    second[open_rows] = np.sqrt(squares.min(axis=1).astype(np.float64)) if len(entries) > 1 else np.inf
    measured[open_rows] = len(history) - 1
    return square


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(values).ravel(), kind))


def _table(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


STATE = "vec_id long, label {label}, vector array<int>, code array<int>, second array<double>, measured array<int>, error long"


def _assigned(batches: Iterator[pa.RecordBatch], books: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Bring the codes of all vectors up to date with the last codebooks."""
    parts = len(books)
    for whole in batches:
        for batch in (whole.slice(k, ROWS) for k in range(0, whole.num_rows, ROWS)):
            n = batch.num_rows
            vector = _table(batch["vector"], n).astype(np.int64)
            if "code" in batch.schema.names:
                code, second, measured = (_table(batch[c], n).copy() for c in ("code", "second", "measured"))
            else:
                code, second, measured = np.zeros((n, parts), np.int32), np.zeros((n, parts)), np.full((n, parts), -1, np.int32)
            error = np.zeros(n, np.int64)
            for k, part in enumerate(np.split(vector, parts, axis=1)):
                error += assign(part, books[k], code[:, k], second[:, k], measured[:, k])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["vector"], _lists(code, pa.int32()), _lists(second, pa.float64()),
                 _lists(measured, pa.int32()), pa.array(error)],
                names=["vec_id", "label", "vector", "code", "second", "measured", "error"],
            )


def _part_sums(batches: Iterator[pa.RecordBatch], parts: int, size: int) -> Iterator[pa.RecordBatch]:
    """Sum and number of the parts that share a codebook entry, per task."""
    sums = counts = None
    for batch in batches:
        if not batch.num_rows:
            continue
        vector = _table(batch["vector"], batch.num_rows).astype(np.int64)
        place = _table(batch["code"], batch.num_rows).astype(np.int64) + np.arange(parts) * size
        if sums is None:
            sums, counts = np.zeros((parts * size, vector.shape[1] // parts), np.int64), np.zeros(parts * size, np.int64)
        np.add.at(sums, place.ravel(), vector.reshape(-1, sums.shape[1]))
        counts += np.bincount(place.ravel(), minlength=parts * size)
    if sums is not None:
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), _lists(sums[used], pa.int64())], names=["place", "n", "sums"])


def _moved(books: list[list[np.ndarray]], state: DataFrame, size: int) -> None:
    """Add the next round's codebooks: the means of the parts that share an entry."""
    parts, width = len(books), books[0][0].shape[1]
    sums = state.select("vector", "code").mapInArrow(lambda b: _part_sums(b, parts, size), "place long, n long, sums array<long>")
    total = sums.groupBy("place").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width)])
    for book in books:
        book.append(book[-1].copy())
    for row in total.collect():
        part, entry = divmod(row.place, size)
        books[part][-1][entry] = [s // row.n for s in row[2:]]


def compress_vectors(embeddings: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4) -> DataFrame:
    """Compress vectors by one codebook of ``size`` entries for each of ``parts`` parts.

    ``embeddings`` has vec_id, embedding and label. Returns one row per vector: vec_id,
    code (two hex digits per part), error (its squared distance to what the code stands
    for, in 1024ths of a unit), label_error (the sum of errors over its label; null is
    a label too) and codebooks_sha256, which names the codebooks.

    Codebooks start from the vectors with the smallest vec_id and are moved ``rounds``
    times; with fewer vectors than entries, they have one entry per vector. Vectors that
    are null or empty, or hold null or non-finite components, have no row. All others
    must be of one length, a multiple of ``parts``, else ValueError is raised. Repeated
    rows are vectors of their own, and those without vec_id start no codebook before
    others. Components beyond 131,072 count as that.
    """
    if not 1 <= size <= 256:
        raise ValueError("a code has two hex digits, so a codebook has 1 to 256 entries")
    vectors = written(_whole_vectors(embeddings), "vector_codes")
    shortest, longest = vectors.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != longest or (shortest or 0) % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}, not {shortest} to {longest}")
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(size).collect()
    start = np.array([row.vector for row in first], np.int64).reshape(len(first), shortest or parts)
    books = [[np.ascontiguousarray(part)] for part in np.split(start, parts, axis=1)]
    schema = STATE.format(label=vectors.schema["label"].dataType.simpleString())
    state = vectors
    for _ in range(rounds if first else 0):
        state = written(state.mapInArrow(lambda b: _assigned(b, books), schema), "vector_codes")
        _moved(books, state, size)
    state = written(state.mapInArrow(lambda b: _assigned(b, books), schema).drop("vector", "second", "measured"), "vector_codes")

    name = hashlib.sha256(",".join(str(x) for book in books for x in book[-1].ravel()).encode()).hexdigest()
    by_label = bounded_broadcast(state.groupBy("label").agg(F.sum("error").alias("label_error")))
    code = F.lower(F.concat_ws("", F.transform("code", _two_digits)))
    joined = join_null_safe(state.withColumn("code", code), by_label, ["label"])
    return joined.select("vec_id", "code", "error", "label_error", F.lit(name).alias("codebooks_sha256"))


def _two_digits(number: Column) -> Column:
    return F.lpad(F.hex(number), 2, "0")
