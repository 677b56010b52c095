"""Corpora as flat binary files of token ids, to be memory-mapped.

A shard has three files: ``.ids`` with the ids of its documents one after another,
``.ends`` with the 64-bit position at which each document ends, and ``.docs`` with
the 64-bit document ids. All are little-endian; ids take 16 bits where the
vocabulary allows it, else 32. A Parquet manifest lists the shards in order, with
the number of ids before each of them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencelens.llm.storage import mounted_folder
from audiencelens.llm.tokens import encoder, tokenizer_path
from audiencelens.llm.words import slices

NO_DOC_ID = np.iinfo(np.int64).min
_MANIFEST = "shard string, part long, documents long, tokens long, id_bytes int"
_BATCH_TOKENS = 4 << 20


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, path: str, end_id: int):
    """Write the task's documents; a repeated attempt writes files of its own,
    and the manifest names those of the attempt that counted."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    stem = f"shard-{part:06d}-{uuid.uuid4().hex[:12]}"
    kind = np.dtype("<u2" if encoder(path).vocab_size <= 1 << 16 else "<u4")
    documents = tokens = 0
    os.makedirs(folder, exist_ok=True)
    with (
        open(f"{folder}/{stem}.ids", "wb") as ids_file,
        open(f"{folder}/{stem}.ends", "wb") as ends_file,
        open(f"{folder}/{stem}.docs", "wb") as docs_file,
    ):
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, first = encoder(path).encode(rows["text"], end_id)
                ids_file.write(ids.astype(kind).tobytes())
                ends_file.write((first[1:] + tokens).astype("<u8").tobytes())
                docs_file.write(rows["doc_id"].fill_null(NO_DOC_ID).to_numpy().astype("<i8").tobytes())
                documents, tokens = documents + rows.num_rows, tokens + len(ids)
    yield pa.RecordBatch.from_pydict(
        {"shard": [stem], "part": [part], "documents": [documents], "tokens": [tokens],
         "id_bytes": pa.array([kind.itemsize], pa.int32())}
    )


def write_token_files(
    docs: DataFrame, folder: str | None = None, tokenizer: str | None = None, end_id: int = 1
) -> str:
    """Write the token ids of all documents, in ascending order of doc_id, and
    return the folder.

    ``folder`` must be a new one that all executors have mounted; by default it is
    made below the session's shared folder. Each document ends with ``end_id``, so
    a null or empty text is that id alone. Rows without doc_id come first, and
    repeated doc_ids are ordered by text. An empty table gives an empty manifest or
    shards without documents. Columns other than doc_id and text aren't read.
    """
    folder = folder or mounted_folder(docs.sparkSession, "token_files")
    path = tokenizer_path(tokenizer)
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards = ordered.mapInArrow(lambda batches: _write_shard(batches, folder, path, end_id), _MANIFEST)
    shards.write.parquet(f"file://{folder}/manifest")
    return folder


def _read_shards(batches: Iterator[pa.RecordBatch], folder: str):
    for batch in batches:
        for row in batch.to_pylist():
            if not row["documents"]:
                continue
            stem = f"{folder}/{row['shard']}"
            ids = np.memmap(f"{stem}.ids", f"<u{row['id_bytes']}", "r")
            ends = np.memmap(f"{stem}.ends", "<u8", "r").astype(np.int64)
            doc_ids = np.memmap(f"{stem}.docs", "<i8", "r")
            starts = np.concatenate([[0], ends[:-1]])
            at = 0
            while at < len(ends):
                stop = max(at + 1, int(np.searchsorted(ends, starts[at] + _BATCH_TOKENS, side="right")))
                own = ids[starts[at] : ends[stop - 1]].astype("<u4")
                cuts = np.concatenate([starts[at:stop], ends[stop - 1 : stop]]) - starts[at]
                found = np.asarray(doc_ids[at:stop])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found, mask=found == NO_DOC_ID),
                        pa.array(starts[at:stop] + row["base"]),
                        pa.array(np.diff(cuts)),
                        pa.LargeBinaryArray.from_buffers(
                            pa.large_binary(), len(found), [None, pa.py_buffer(4 * cuts), pa.py_buffer(own)]
                        ).cast(pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )
                at = stop


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in a folder of token files: doc_id, start (ids of all
    documents before it), n_tokens, and ids (little-endian unsigned 32-bit)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.schema(_MANIFEST).parquet(f"file://{folder}/manifest")
    based = manifest.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    # The manifest is tiny, so only a stated number keeps its shards in tasks of their own.
    shards = based.repartition(max(1, manifest.count()))
    return shards.mapInArrow(
        lambda batches: _read_shards(batches, folder), "doc_id long, start long, n_tokens long, ids binary"
    )
