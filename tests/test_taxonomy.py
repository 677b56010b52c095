"""The taxonomy refresh against a brute-force pandas computation over the
same files, whose row order pyarrow preserves."""

import os

import pyarrow.parquet as pq
import pytest

from audiencelens.plans.stored import taxonomy_refresh


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_taxonomy_refresh_matches_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rev = pq.read_table(f"{path}/taxonomy_revision.parquet").to_pandas()
    old = pq.read_table(f"{path}/url_categories.parquet").to_pandas()
    rev = rev.iloc[:, :7]
    rev.columns = ["dt_first_view", "url", "site_category", "site_sub_category",
                   "disease_category", "disease", "sub_disease"]
    rev = rev[rev.url.notna()].reset_index(drop=True)
    rev["_order"] = range(len(rev))
    firms = old[old.url.notna()][["url", "pharma_firm", "url_category_id"]].rename(
        columns={"url_category_id": "_old"})
    want = rev.merge(firms, on="url", how="left").sort_values(["_order", "_old"], na_position="first")
    want = want.reset_index(drop=True)
    want["url_category_id"] = range(len(want))
    cols = ["url_category_id", "dt_first_view", "url", "site_category", "site_sub_category",
            "disease_category", "disease", "sub_disease", "pharma_firm"]
    got = taxonomy_refresh(spark, path).toPandas().sort_values("url_category_id").reset_index(drop=True)
    assert list(got.columns) == cols
    want = want[cols].astype(object).where(want[cols].notna(), None)
    got = got[cols].astype(object).where(got[cols].notna(), None)
    assert len(got) == len(want)
    assert got.values.tolist() == want.values.tolist()
