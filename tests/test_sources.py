"""Loading raw CSV extracts (all files here are made up for the test)."""

import pytest
from pyspark.sql import functions as F

from audiencelens.operators.reach import specialty_universe_load
from audiencelens.sources import csv_records
from audiencelens.runtime import file_place
from audiencelens.sources.tables import load_csv_tables, read_table
from audiencelens.sources.universe import read_universe_report


def test_load_csv_tables(spark, tmp_path):
    (tmp_path / "visitors.csv").write_text(
        ",dg_id , identity_type,professional_designation,npi_number,primary_specialty,"
        "primary_specialty_group,birth_year,grad_year,gender\n"
        "0,a,AUT,Physician,100,Neurology (N),Medical Specialty,1960,1987,F\n"
        "1,b,DET,NP,,,,,,M\n")
    (tmp_path / "events.csv").write_text(
        " dg_id,session_id,timestamp,url,host,fragment,machine_fingerprint \n"
        "a,s1,2017-03-01 10:00:00,www.x.com,www.x.com,,fp1\n"
        "b,s2,2017-03-02 11:00:00,www.y.com/hcp,www.y.com,top,fp2\n")
    (tmp_path / "devices.csv").write_text("machine_fingerprint,platform,mobile\nfp1,iOS,Y\n")
    (tmp_path / "tax.csv").write_text(
        "dt_first_view,url,site_category,site_sub_category,disease_category,disease,sub_disease,pharma_firm\n"
        '2017-02-01,www.x.com,Pharma,Branded HCP,"Oncology,\nhiv/aids",cancer,,Firm\n'
        "2017-02-02,www.y.com,Publisher,,,,,\n")
    (tmp_path / "events2.csv").write_text(
        "dg_id,session_id,timestamp,url,host,fragment,machine_fingerprint\n"
        "a,s3,2017-04-01 09:00:00,www.x.com,www.x.com,,fp1\n")
    t = load_csv_tables(spark, str(tmp_path / "visitors.csv"),
                        [str(tmp_path / "events.csv"), str(tmp_path / "events2.csv")],
                        str(tmp_path / "devices.csv"), str(tmp_path / "tax.csv"))
    v = {r.dg_id: r for r in t["visitors"].collect()}
    assert v["a"].visitor_id == 0 and v["a"].npi_number == 100 and v["a"].suspected_bot == "N"
    assert v["b"].npi_number is None
    ev = sorted((r.event_id, r.dg_id) for r in t["web_events"].collect())
    assert ev == [(0, "a"), (1, "b"), (2, "a")]
    (tmp_path / "events3.csv").write_text(
        "event_id,dg_id,session_id,timestamp,url,host,fragment,machine_fingerprint\n"
        "7,c,s4,2017-04-02 09:00:00,www.x.com,www.x.com,,fp1\n")
    mixed = load_csv_tables(spark, str(tmp_path / "visitors.csv"),
                            [str(tmp_path / "events3.csv"), str(tmp_path / "events.csv")],
                            str(tmp_path / "devices.csv"), str(tmp_path / "tax.csv"))["web_events"]
    assert sorted((r.event_id, r.dg_id) for r in mixed.collect()) == [(7, "c"), (8, "a"), (9, "b")]
    tax = sorted((r.url_category_id, r.url, r.disease_category) for r in t["url_categories"].collect())
    assert tax == [(0, "www.x.com", "Oncology,\nhiv/aids"), (1, "www.y.com", None)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("breaks", [True, False])
def test_large_csv_files_are_read_by_many_tasks(spark, tmp_path, monkeypatch, end, breaks):
    # Made-up fields, some with quotes that open or close nothing.
    values = ["1", "", '5" pipe', '"a ""b"""', '""', '" x, y "', "é", '"x"y"', ' "z']
    if breaks:
        values += [f'"two{end}lines"', '"\n\n"', f'"{end}"",""{end}"', '"' + "long\n" * 40 + '"', '"a\rb"', f'"{end}"" "']
    for k in range(2):
        rows = [f"{i},{values[i * (k + 3) % len(values)]},{values[i * 7 % len(values)]}" for i in range(200)]
        rows += ["", "  ", "last,1"] if breaks else ["", "last,1"]
        (tmp_path / f"part-{k}.csv").write_text(end.join(["id, a ,b", *rows]), newline="")

    def read():
        df = csv_records.read_csv_text(spark, str(tmp_path))
        placed = df.withColumn("_place", file_place()).orderBy("_place").drop("_place")
        return df.columns, list(map(tuple, placed.collect())), df.rdd.getNumPartitions()

    columns, rows, _ = read()
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    monkeypatch.setattr(csv_records, "LARGE_FILE_BYTES", 100)
    piece = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    settings.set("mapreduce.input.fileinputformat.split.maxsize", "400")
    try:
        got = read()
    finally:
        settings.unset("mapreduce.input.fileinputformat.split.maxsize")
        spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    assert got[:2] == (columns, rows) and len(rows) == (404 if breaks else 402)
    assert got[2] > 4


def test_universe_report(spark, tmp_path):
    (tmp_path / "u.csv").write_text(
        "Practitioner Type,Specialty Group,Tagged Individuals,Total Universe\n"
        "(notes row),,,\n"
        "Physician,Oncology,10,100\n"
        "Physician,Oncology,5,20\n"
        "NP,Primary Care,1,\n"
        ",,,\n")
    rows = read_universe_report(spark, str(tmp_path / "u.csv"), skip_rows=2)
    got = {(r.practitioner_type, r.primary_specialty_group): (r.tagged_individuals, r.total_universe)
           for r in specialty_universe_load(rows).collect()}
    assert got == {("Physician", "Oncology"): (15, 120), ("NP", "Primary Care"): (1, None)}
    assert rows.filter(F.col("practitioner_type") == "Practitioner Type").count() == 0


def test_missing_column_raises(spark, tmp_path):
    spark.range(1).selectExpr("id AS event_id").write.parquet(str(tmp_path / "web_events.parquet"))
    with pytest.raises(ValueError, match="lacks the columns"):
        read_table(spark, str(tmp_path), "web_events")
