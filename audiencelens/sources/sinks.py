"""CSV extracts for dashboards, written with a header and read back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options that make a CSV extract round-trip: nulls and empty text stay
# apart, timestamps keep microseconds, embedded newlines stay quoted, and
# leading or trailing spaces of text are kept (the writer drops them by default).
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "quoteAll": "false",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _csv_safe(schema: T.StructType) -> bool:
    return all(not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) for f in schema.fields)


def write_extract(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as CSV files with a header under ``path``. Extracts with a row
    for each page view or session are large, and shrink to a fraction with ``gzip``."""
    if not _csv_safe(df.schema):
        raise ValueError("CSV extracts hold flat columns only")
    df.write.options(**CSV_OPTIONS).csv(path, compression=compression)


# Placeholder the reader gives a quoted empty field, so that empty text and
# null (an unquoted empty field) stay apart; it is mapped back to "".
_EMPTY_TEXT = "\u0001"


def read_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV extract written by :func:`write_extract` with its schema."""
    from pyspark.sql import functions as F

    raw = spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_TEXT).schema(schema).csv(path)
    cols = [
        F.when(F.col(f.name) == _EMPTY_TEXT, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)


def export_extract(df: DataFrame, path: str, compression: str = "none") -> DataFrame:
    """Write the extract and return it as read back from the written files,
    so the rows a caller sees are exactly the rows delivered."""
    write_extract(df, path, compression)
    return read_extract(df.sparkSession, path, df.schema)
