"""Packing documents into token sequences of a fixed length.

Each task packs its own documents online, in bounded space: a fixed number of open
windows, each document's rest placed where it fits best. When it fits nowhere, the
fullest window is topped up with its beginning and leaves. What stays open at the
end of the tasks is merged, so almost no padding remains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencelens.llm.storage import written
from audiencelens.llm.tokens import encoder, tokenizer_path
from audiencelens.llm.words import slices

LENGTH = 2048
OPEN_WINDOWS = 32
MERGED_TASKS = 64

_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean"
_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())]
)


class Packer:
    """Places pieces of documents into windows; ``rows`` holds what is placed
    for good."""

    def __init__(self, length: int, open_windows: int, first_sequence: int):
        self.length, self.most = length, open_windows
        self.next = first_sequence
        self.windows: list[list] = []  # pieces, with their joint length in ``fill``
        self.fill = np.zeros(0, np.int64)
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple], still_open: bool = False) -> None:
        at = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.next, at, still_open))
            at += len(ids)
        self.next += 1

    def add(self, doc_id, ids: np.ndarray) -> None:
        """Pack one document: whole windows at once, then its rest."""
        total, whole = len(ids), len(ids) - len(ids) % self.length
        for start in range(0, whole, self.length):
            self._close([(doc_id, start, ids[start : start + self.length], total)])
        if whole < total:
            self._place((doc_id, whole, ids[whole:], total))

    def _place(self, piece: tuple) -> None:
        size = len(piece[2])
        fits = self.fill + size <= self.length
        if fits.any():
            best = int(np.argmax(np.where(fits, self.fill, -1)))
        elif len(self.windows) < self.most:
            self.windows.append([])
            self.fill = np.append(self.fill, 0)
            best = len(self.windows) - 1
        else:
            doc_id, start, ids, total = piece
            best = int(np.argmax(self.fill))
            gap = self.length - int(self.fill[best])
            self._close([*self.windows[best], (doc_id, start, ids[:gap], total)])
            self.windows[best], self.fill[best] = [], 0
            piece, size = (doc_id, start + gap, ids[gap:], total), size - gap
        self.windows[best].append(piece)
        self.fill[best] += size
        if self.fill[best] == self.length:
            self._close(self.windows[best])
            self.windows[best], self.fill[best] = [], 0

    def finish(self) -> None:
        """Merge the open windows, the fullest first; one stays open at most."""
        left = [self.windows[k] for k in np.argsort(-self.fill, kind="stable")]
        self.windows, self.fill, self.most = [[]], np.zeros(1, np.int64), 1
        for piece in (p for pieces in left for p in pieces):
            self._place(piece)
        if self.windows[0]:
            self._close(self.windows[0], still_open=True)


def _packed(batches: Iterator[pa.RecordBatch], path: str, length: int, open_windows: int, end_id: int):
    from pyspark import TaskContext

    packer = Packer(length, open_windows, TaskContext.get().partitionId() << 33)

    def rows() -> pa.RecordBatch:
        columns = zip(*packer.rows) if packer.rows else [[]] * len(_ARROW)
        out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)
        packer.rows = []
        return out

    for batch in batches:
        for part in slices(batch, "text"):
            ids, first = encoder(path).encode(part["text"], end_id)
            for doc_id, a, b in zip(part["doc_id"].to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                packer.add(doc_id, ids[a:b])
            yield rows()
    packer.finish()
    yield rows()


def _merged(rest: DataFrame, length: int) -> DataFrame:
    """Join the windows left open by the tasks end to end, within groups of
    tasks, and cut them anew at each full length."""
    group = F.floor(F.shiftright("sequence_id", 33) / MERGED_TASKS)
    before = Window.partitionBy("_group").orderBy("sequence_id", "offset").rowsBetween(Window.unboundedPreceding, -1)
    at, piece = F.col("_at"), F.col("_piece")
    cut = F.least(F.col("length"), length - at % length)
    return (
        rest.withColumn("_group", group)
        .withColumn("_first", F.min("sequence_id").over(Window.partitionBy("_group")))
        .withColumn("_at", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .withColumn(
            "_piece",
            F.explode(F.filter(F.array(F.struct(F.lit(0).cast("long").alias("a"), cut.alias("b")),
                                       F.struct(cut.alias("a"), F.col("length").alias("b"))), lambda p: p.a < p.b)),
        )
        .select(
            "doc_id",
            (F.col("start") + piece.a).alias("start"),
            (piece.b - piece.a).alias("length"),
            F.substring("ids", (4 * piece.a + 1).cast("int"), (4 * (piece.b - piece.a)).cast("int")).alias("ids"),
            "doc_tokens",
            # A task's numbers for its own sequences stay far below this.
            (F.col("_first") + (1 << 32) + F.floor((at + piece.a) / length)).alias("sequence_id"),
            ((at + piece.a) % length).alias("offset"),
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = LENGTH,
    open_windows: int = OPEN_WINDOWS,
    end_id: int = 1,
) -> DataFrame:
    """Pack the token ids of all documents into sequences of ``length`` ids.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, and
    offset within the sequence. A sequence shorter than ``length`` is to be padded;
    there is one at most for every 64 tasks.

    Each document ends with ``end_id``, so a null or empty text is that id alone.
    Repeated rows and rows without doc_id are packed like any others. An empty
    table gives no rows. Columns other than doc_id and text aren't read.
    """
    path = tokenizer_path(tokenizer)
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _packed(batches, path, length, open_windows, end_id), _SCHEMA
    )
    pieces = written(pieces, "packing")
    return pieces.where("not open").drop("open").unionByName(_merged(pieces.where("open").drop("open"), length))
