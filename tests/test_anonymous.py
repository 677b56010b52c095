"""Anonymous traffic: date parsing, quarantine and pooling by root (rows are
made up for the test)."""

import datetime as dt

from audiencelens import schemas
from audiencelens.sources.anonymous import anonymous_daily, anonymous_quarantine


def test_dates_quarantine_and_pooling(spark):
    rows = [
        ("2017-02-01", "www.Drug.com", "Y", 3, 1, 4),
        (" 2017-02-01 ", "hcp.drug.com", "N", 2, 1, 2),
        ("2017-02-01", "drug.com", "N", None, 1, 1),
        ("02/03/2017", "www.drug.com", "Y", 5, 1, 5),
        ("2017-13-01", "www.drug.com", "Y", 7, 1, 7),
        ("", "www.drug.com", "Y", 1, 1, 1),
        ("2017-02-02", None, "Y", 9, 1, 9),
        ("2017-02-02", "www.other.org/", "Y", 4, 1, 4),
    ]
    df = spark.createDataFrame(rows, schemas.UNKNOWN_TRAFFIC)
    daily = {(r.stripped_url, r.dt): r.unk_sessions for r in anonymous_daily(df).collect()}
    assert daily == {
        ("drug", dt.date(2017, 2, 1)): 3,
        ("hcp/hcp", dt.date(2017, 2, 1)): 2,
        ("other", dt.date(2017, 2, 2)): 4,
    }
    reasons = sorted((r.date, r.reason) for r in anonymous_quarantine(df).collect())
    assert reasons == [
        ("", "unparseable_date"),
        ("02/03/2017", "unparseable_date"),
        ("2017-02-02", "null_domain"),
        ("2017-13-01", "unparseable_date"),
    ]
