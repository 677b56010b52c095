import pytest
from pyspark.sql import functions as F

from audiencelens.functions.labels import title_case
from audiencelens.functions.urls import clean_url, first_segment, site_root

URL_CASES = [
    ("HTTPS://WWW.Brand.com/", "brand.com", "brand"),
    ("http://brand.com/dosing?x=1", "brand.com/dosing?x=1", "brand"),
    ("www.brand.com/hcp/safety", "brand.com/hcp/safety", "brand/hcp"),
    ("hcp.brand.com", "hcp.brand.com", "hcp/hcp"),
    ("www.brandhcp.com", "brandhcp.com", "brandhcp"),
    ("hcp.yervoy.com", "hcp.yervoy.com", "yervoy/hcp"),
    ("www.cabometyx.com/hcp", "cabometyx.com/hcp", "cabometyx/hcp"),
    ("m.brand.com", "m.brand.com", "m"),
    ("brand.com//", "brand.com/", "brand"),
    ("awww.brand.com", "abrand.com", "abrand"),
    ("brand/hcp", "brand/hcp", "brand/hcp/hcp"),
    ("www.brand.com/\t ", "brand.com/", "brand"),
    ("　www.Brand.com ", "brand.com", "brand"),
    ("https://www.été.com/ünï", "été.com/ünï", "été"),
    ("", None, None),
    ("http://", None, None),
    ("   ", None, None),
    (None, None, None),
]


def test_url_keys(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in URL_CASES], "url string")
    got = df.select(
        "url",
        clean_url("url").alias("c"),
    ).withColumn("r", F.when(F.col("c").isNotNull(), site_root("c")))
    rows = {r.url: (r.c, r.r) for r in got.collect()}
    for url, clean, root in URL_CASES:
        assert rows[url] == (clean, root), url


@pytest.mark.parametrize(
    "url,seg",
    [("multi.com/a/y", "a"), ("multi.com", None), ("multi.org/b", "b"), ("multi.com/b?x=1", "b?x=1")],
)
def test_first_segment(spark, url, seg):
    got = spark.createDataFrame([(url,)], "u string").select(first_segment("u").alias("s")).first()
    assert got.s == seg


def test_title_case(spark):
    cases = [("hiv/aids", "Hiv/Aids"), ("crohn's disease", "Crohn'S Disease"), ("ONCOLOGY", "Oncology"),
             ("type 2 diabetes", "Type 2 Diabetes"), ("", "")]
    df = spark.createDataFrame(cases, "s string, want string")
    for r in df.select(title_case("s").alias("got"), "want").collect():
        assert r.got == r.want
