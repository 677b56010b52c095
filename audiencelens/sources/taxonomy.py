"""Site taxonomy: disease bridges and replacement by a new revision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens import schemas
from audiencelens.functions.labels import title_case
from audiencelens.functions.urls import trim_whitespace
from audiencelens.runtime import dense_ordinal, file_place

BRIDGE_KINDS = ("disease_category", "disease")


def explode_diseases(url_categories: DataFrame) -> DataFrame:
    """One row per (taxonomy row, kind, label) of the comma-separated disease
    columns: newlines deleted, pieces lower-cased, trimmed and title-cased,
    empty pieces dropped. A label repeated within a row repeats."""
    parts = []
    for kind in BRIDGE_KINDS:
        text = F.replace(F.col(kind), F.lit("\n"), F.lit(""))
        pieces = F.transform(F.split(text, ","), lambda p: trim_whitespace(F.lower(p)))
        parts.append(
            url_categories.filter(F.col(kind).isNotNull()).select(
                "url_category_id", F.lit(kind).alias("kind"), F.explode(pieces).alias("_p")
            )
        )
    rows = parts[0].unionByName(parts[1]).filter(F.col("_p") != "")
    return rows.select("url_category_id", "kind", title_case("_p").alias("label"))


def taxonomy_refresh(revision: DataFrame, url_categories: DataFrame) -> DataFrame:
    """The new taxonomy from a revision file.

    Columns are taken by position (the trailing comments column is dropped); a
    revision of fewer than seven columns raises ValueError. In it,
    rows without a site are dropped, and each site's firm is carried over
    from old rows with exactly the same url (k old rows give k new rows).
    Rows are numbered from 0 in revision order, repeats kept in sequence.
    """
    names = ["dt_first_view", "url", "site_category", "site_sub_category",
             "disease_category", "disease", "sub_disease"]
    if len(revision.columns) < len(names):
        raise ValueError(f"a taxonomy revision has 7 columns or more, not {len(revision.columns)}")
    renamed = revision.select(
        *[F.col(f"`{c}`").cast("string").alias(n) for c, n in zip(revision.columns[:7], names)],
        file_place().alias("_rev_order"),
    ).filter(F.col("url").isNotNull())
    firms = url_categories.select(
        F.col("url").alias("_old_url"), "pharma_firm", F.col("url_category_id").alias("_old_id")
    ).filter(F.col("_old_url").isNotNull())
    joined = renamed.join(firms, renamed["url"] == firms["_old_url"], how="left")
    numbered = dense_ordinal(joined, [F.col("_rev_order"), F.col("_old_id")], "url_category_id")
    return numbered.select(*schemas.TAXONOMY_COLUMNS)
