"""CSV files whose quoted fields may hold line breaks, read by many tasks.

Spark cuts a CSV file into pieces only if each line is a record. With line breaks
in fields allowed, one task reads the whole file, which takes long for a large one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files up to this size are left to one task each.
LARGE_FILE_BYTES = 128 * 2**20

COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"

# A field has quotes around it, with those inside doubled, or it starts without one.
# What follows a closing quote still belongs to the field.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+|)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_is_record = re.compile(_RECORD).fullmatch


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """The columns of CSV files with a header, as text. Quoted fields may hold line breaks.

    A large file is dealt to many tasks, unless it is compressed.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    whole = reader.option("multiLine", True).csv(path)
    files = spark.read.format("binaryFile").load(path).filter(F.col("length") > LARGE_FILE_BYTES)
    if files.filter(~F.col("path").rlike(COMPRESSED)).select("path").isEmpty():
        return whole
    line = F.col("value")
    # Spark's reader by lines takes a carriage return for a line break, and drops blank lines.
    other = ~line.rlike(f"^{_RECORD}$") | line.contains("\r") | line.rlike(r"^[\x00-\x20]+$")
    if spark.read.text(path, lineSep="\n").filter(other).isEmpty():
        return spark.read.option("header", True).option("escape", '"').csv(path)
    records = _records(spark, path)
    return whole if records is None else spark.read.schema(whole.schema).option("escape", '"').csv(records)


def _inside_after(line: str, inside: bool) -> bool:
    """Whether a quoted field goes on after the line, by whether one did before it."""
    return not _is_record('"\n' + line if inside else line)


def _survey(lines: Iterator[tuple[int, str]]) -> Iterator[tuple[str | None, bool, bool]]:
    """The first line, if the piece begins a file, and whether a quoted field goes on
    after the piece: if none did before it, and if one did."""
    first, outside, inside = None, False, True
    for offset, line in lines:
        if offset == 0:
            first = line
        after = _inside_after(line, outside)
        inside = after if inside == outside else _inside_after(line, inside)
        outside = after
    yield first, outside, inside


def _rest(lines: Iterator[tuple[int, str]]) -> Iterator[tuple[list[str], bool]]:
    """The lines that end the record begun before the piece, and whether it ends here."""
    rest = []
    for _, line in lines:
        rest.append(line)
        if not _inside_after(line, True):
            yield rest, True
            return
    yield rest, False


def _records(spark: SparkSession, path: str) -> RDD[str] | None:
    """The records of the files without their headers, in file order. None if a file
    has carriage returns alone as line ends.

    Whether a line break lies in a quoted field depends on all quotes before it. So each
    piece is surveyed for both cases first. A record belongs to the piece that it begins in.
    """
    pieces = spark.sparkContext.newAPIHadoopRDD(
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text",
        conf={"mapreduce.input.fileinputformat.inputdir": re.sub(r"([\\,])", r"\\\1", path), "textinputformat.record.delimiter": "\n"},
    )
    begins, inside, returns = [], False, False
    for first, *after in pieces.mapPartitions(_survey).collect():
        if first is not None:
            if "\r" in first[:-1]:
                return None
            inside, returns = False, first.endswith("\r")
        begins.append((inside, returns))
        inside = after[inside]
    cut = [i for i, (inside, _) in enumerate(begins) if inside]
    rests = dict(zip(cut, spark.sparkContext.runJob(pieces, _rest, cut))) if cut else {}
    tails = {}
    for i in reversed(cut):
        lines, ended = rests[i]
        tails[i - 1] = lines if ended else lines + tails.get(i, [])

    def records(piece: int, lines: Iterator[tuple[int, str]]) -> Iterator[str]:
        inside, returns = begins[piece]
        skip, header, record = inside, False, []
        for offset, line in lines:
            if offset == 0:
                skip = header = True
            record.append(line)
            inside = _inside_after(line, inside)
            if not inside:
                if not skip:
                    yield "\n".join(record)
                # Blank lines may come before the header.
                skip = header = header and line in ("", "\r")
                record = []
        if record and not skip:
            yield "\n".join(record + tails.get(piece, []))

    def text(piece: int, lines: Iterator[tuple[int, str]]) -> Iterator[str]:
        for record in records(piece, lines):
            if begins[piece][1]:
                # As in small files: where lines end in both characters, fields get the second.
                record = record.removesuffix("\r").replace("\r\n", "\n")
            if record:
                # Spark drops records of white space alone, unless in quotes.
                yield record if record.strip() else f'"{record}"'

    return pieces.mapPartitionsWithIndex(text)
