"""CSV extracts round-trip exactly."""

import datetime as dt
import gzip

from audiencelens.sources.sinks import export_extract


def test_csv_round_trip(spark, tmp_path):
    rows = [
        (None, 1, None, None),
        ("", 2, dt.datetime(2017, 1, 1, 1, 2, 3, 456789), 0.1 + 0.2),
        (" padded ", None, None, 1e-17),
        ('q"uote, comma\nand newline', 4, None, None),
        ("\\", 5, None, -0.0),
    ]
    df = spark.createDataFrame(rows, "s string, n bigint, t timestamp_ntz, x double")
    out = export_extract(df, str(tmp_path / "extract"))
    assert out.schema == df.schema or [f.dataType for f in out.schema] == [f.dataType for f in df.schema]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_compressed_csv_has_the_same_rows_and_header(spark, tmp_path):
    df = spark.range(2000).selectExpr("id", "concat('a page, ', id % 7, '\n') AS s").coalesce(1)
    out = export_extract(df, str(tmp_path / "small"), "gzip")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, df.collect()))
    (part,) = (tmp_path / "small").glob("*.csv.gz")
    text = gzip.decompress(part.read_bytes())
    assert text.startswith(b"id,s\n") and part.stat().st_size < len(text) / 3
