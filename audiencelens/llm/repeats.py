"""Removing long byte strings that occur earlier in a corpus.

Every string of 100 bytes belongs to an anchor: the place in it where the hash of 32
bytes is smallest. Equal strings have equal anchors, so strings need comparing only
within buckets of anchors. Where two anchors have the same surroundings, all their
strings are equal. The others lie at the edges of copied passages; their strings go
into an index of suffix arrays that doubles in levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.llm.storage import written
from audiencelens.llm.words import mixed, power_tables, slices, text_bytes

LENGTH = 100
GRAM = 32
BUCKET_BYTES = 1 << 20
SUFFIX_BATCH = 1 << 16
HELD_ANCHORS = 1 << 18  # anchors that a task compares before it deals them

_ANCHOR = np.dtype([("gram", "<u8"), ("context", "<u8"), ("doc", "<i8"), ("at", "<i4"), ("windows", "<i2")])
_SPAN = np.dtype([("doc", "<i8"), ("first", "<i4"), ("last", "<i4")])
_SPANS = "doc_id long, first int, last int"
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def _running(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any stretch follows."""
    up, down = power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    return sums, down


def _window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    sums, down = _running(data)
    return mixed((sums[size:] - sums[:-size]) * down[: len(data) - size + 1])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of all strings in these texts, and the text of each. ``at`` is
    where its first string starts in the text, ``windows`` how many it has."""
    if len(data) < LENGTH:
        return np.zeros(0, _ANCHOR), np.zeros(0, np.int64)
    sums, down = _running(data)
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
    below = np.uint64((1 << len(data).bit_length()) - 1)
    low = grams & ~below | np.arange(len(grams), dtype=np.uint64)
    reach, span = LENGTH - GRAM + 1, 1
    while span < reach:
        step = min(span, reach - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    inside = np.zeros(len(data) + 1, np.int32)
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside)[: len(low)])
    place = (low[starts] & below).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)])) if len(starts) else np.zeros(0, int)
    first, place = starts[new], place[new]
    count = np.diff(np.append(new, len(starts)))
    text = np.searchsorted(offsets, first, side="right") - 1
    out = np.zeros(len(first), _ANCHOR)
    out["gram"], out["at"], out["windows"] = grams[place], first - offsets[text], count
    around = mixed((sums[first + count + LENGTH - 1] - sums[first]) * down[first])
    out["context"] = mixed(around + (place - first).astype(np.uint64) * np.uint64(256) + count.astype(np.uint64))
    return out, text


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it; the first one does."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def _ranked(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors in order, whether each is the first with its surroundings, and whether
    an earlier one has them."""
    found = found[np.lexsort((found["at"], found["doc"], found["context"], found["gram"]))]
    new = _changes(found["gram"], found["context"])
    head = found[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return found, new, (head["doc"] != found["doc"]) | (head["at"] != found["at"])


def _joined_spans(found: np.ndarray) -> np.ndarray:
    """The bytes of these anchors' strings; spans of a text that meet become one."""
    found = found[np.lexsort((found["at"], found["doc"]))]
    last = found["at"] + found["windows"] + np.int32(LENGTH - 1)
    new = np.ones(len(found), bool)
    new[1:] = (found["doc"][1:] != found["doc"][:-1]) | (found["at"][1:] > last[:-1])
    at = np.flatnonzero(new)
    out = np.zeros(len(at), _SPAN)
    out["doc"], out["first"] = found["doc"][at], found["at"][at]
    out["last"] = np.maximum.reduceat(last, at) if len(at) else 0
    return out


def _by_bucket(rows: np.ndarray, keys: np.ndarray, buckets: int, copied: bool) -> pa.RecordBatch:
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    rows, bucket = rows[order], bucket[order]
    cuts = np.append(np.flatnonzero(_changes(bucket)), len(rows))
    parts = [rows[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[cuts[:-1]]), pa.array(np.full(len(parts), copied)), pa.array(parts, pa.binary())],
        names=["bucket", "copied", "rows"],
    )


def _dealt(batches: Iterator[pa.RecordBatch], buckets: int):
    """Anchors by bucket. Of those with the same surroundings, a task passes on the
    first; the others are copies already, and their spans go to any bucket."""
    held, size = [], 0

    def shown():
        found, new, copied = _ranked(np.concatenate(held))
        yield _by_bucket(found[new], found["gram"][new], buckets, False)
        spans = _joined_spans(found[copied])
        yield _by_bucket(spans, mixed(spans["doc"].view(np.uint64) + mixed(spans["first"].astype(np.uint64))), buckets, True)

    for batch in batches:
        for part in slices(batch, "text"):
            found, text = anchors(*text_bytes(part["text"]))
            found["doc"] = part["doc_id"].to_numpy()[text]
            held.append(found)
            size += len(found)
            if size >= HELD_ANCHORS:
                yield from shown()
                held, size = [], 0
    if held:
        yield from shown()


def _compared(table: pa.Table) -> pa.Table:
    """Spans of anchors whose surroundings occur earlier, and those anchors that
    share their 32 bytes with other surroundings (``edge``)."""
    read = lambda kind, copied: np.frombuffer(b"".join(r.as_py() for r, c in zip(table["rows"], table["copied"]) if c.as_py() == copied), kind)
    spans = read(_SPAN, True)
    found, new, copied = _ranked(read(_ANCHOR, False))
    group = np.cumsum(_changes(found["gram"])) - 1
    edge = new & (np.bincount(group, new)[group] > 1)
    keep = copied | edge
    found, edge = found[keep], edge[keep]
    last = found["at"] + found["windows"] + np.int32(LENGTH - 1)
    return pa.table({
        "bucket": np.full(len(found) + len(spans), table["bucket"][0].as_py()), "doc_id": np.concatenate([found["doc"], spans["doc"]]),
        "first": np.concatenate([found["at"], spans["first"]]), "last": np.concatenate([last, spans["last"]]),
        "edge": np.concatenate([edge, np.zeros(len(spans), bool)]),
    })


class SuffixLevels:
    """Strings seen so far: sorted arrays, each at least twice the next one's size."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Whether each string of a new batch occurs before it, in the batch or in
        a level; then the batch joins the levels."""
        order = np.argsort(suffixes, kind="stable")
        ranked = suffixes[order]
        seen = np.concatenate([[False], ranked[1:] == ranked[:-1]])
        for level in self.levels:
            at = np.searchsorted(level, ranked)
            seen |= level[np.minimum(at, len(level) - 1)] == ranked
        self.levels.append(ranked[~seen])
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            self.levels.append(np.sort(np.concatenate([self.levels.pop(), self.levels.pop()])))
        self.levels = [level for level in self.levels if len(level)]
        out = np.empty(len(suffixes), bool)
        out[order] = seen
        return out


def _edges(table: pa.Table) -> pa.Table:
    """Spans at the edges of copied passages that occur earlier."""
    table = table.group_by(["doc_id", "first", "around"]).aggregate([])  # rows may be repeated
    table = table.sort_by([("doc_id", "ascending"), ("first", "ascending")])
    data, offsets = text_bytes(table["around"].combine_chunks())
    doc, first = table["doc_id"].to_numpy(), table["first"].to_numpy().astype(np.int64)
    levels, out = SuffixLevels(), []
    hashes = _window_hashes(data, LENGTH)
    counts = np.diff(offsets) - LENGTH + 1
    total = np.concatenate([[0], np.cumsum(counts)])
    at = 0
    while at < len(counts):
        stop = max(at + 1, int(np.searchsorted(total, total[at] + SUFFIX_BATCH, side="right")) - 1)
        row = np.repeat(np.arange(at, stop), counts[at:stop])
        inner = np.arange(total[at], total[stop]) - total[row]
        seen = levels.add(hashes[offsets[row] + inner])
        row, start = row[seen], (first[row] + inner)[seen]
        new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)])) if len(row) else np.zeros(0, int)
        size = np.diff(np.append(new, len(row)))
        out.append(pa.table({"doc_id": doc[row[new]], "first": start[new].astype(np.int32),
                             "last": (start[new] + size + LENGTH - 1).astype(np.int32)}))
        at = stop
    return pa.concat_tables(out)


def _without(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_bytes(part["text"])
            spans, kept = [], []
            for k, found in enumerate(part["spans"]):
                own, joined = data[offsets[k] : offsets[k + 1]], []
                for a, b in sorted((s["first"], s["last"]) for s in found.as_py() or ()):
                    if joined and a <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], b)
                    else:
                        joined.append([a, b])
                keep = np.ones(len(own), bool)
                for a, b in joined:
                    keep[a:b] = False
                spans.append([{"first": a, "last": b} for a, b in joined])
                kept.append(own[keep].tobytes())
            kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(offsets)), pa.array(spans, kind), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove all bytes covered by a string of 100 bytes that also starts earlier:
    in a document of smaller doc_id, or further ahead in the same one.

    Returns one row per document: doc_id, n_bytes, spans (the runs removed, as first
    and last byte, the last one exclusive) and kept (the other bytes; a run may end
    within a character). Null and shorter texts stay whole, as do rows without
    doc_id, which aren't compared. A repeated row isn't a copy of itself.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = texts.where("doc_id is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    dealt = known.mapInArrow(lambda b: _dealt(b, buckets), "bucket long, copied boolean, rows binary")
    found = written(dealt.groupBy("bucket").applyInArrow(_compared, f"bucket long, {_SPANS}, edge boolean"), "repeats")

    around = F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("last") - F.col("first"))
    edges = found.where("edge").join(known, "doc_id").select("bucket", "doc_id", "first", around.alias("around"))
    spans = found.where("not edge").select("doc_id", "first", "last").unionByName(edges.groupBy("bucket").applyInArrow(_edges, _SPANS))
    by_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return texts.join(by_doc, "doc_id", "left").mapInArrow(
        _without, "doc_id long, n_bytes long, spans array<struct<first long, last long>>, kept binary"
    )
