"""Declared schemas of the input tables.

Every job reads its inputs with these schemas instead of inferring them, so a
stray file with a different layout fails loudly and CSV extracts load with the
same types as Parquet ones.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEB_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("dg_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("url", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("fragment", T.StringType()),
        T.StructField("machine_fingerprint", T.StringType()),
    ]
)

VISITORS = T.StructType(
    [
        T.StructField("visitor_id", T.LongType()),
        T.StructField("dg_id", T.StringType()),
        T.StructField("identity_type", T.StringType()),
        T.StructField("professional_designation", T.StringType()),
        T.StructField("npi_number", T.LongType()),
        T.StructField("primary_specialty", T.StringType()),
        T.StructField("primary_specialty_group", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("grad_year", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("suspected_bot", T.StringType()),
    ]
)

DEVICES = T.StructType(
    [
        T.StructField("machine_fingerprint", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("mobile", T.StringType()),
    ]
)

URL_CATEGORIES = T.StructType(
    [
        T.StructField("url_category_id", T.LongType()),
        T.StructField("dt_first_view", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("site_category", T.StringType()),
        T.StructField("site_sub_category", T.StringType()),
        T.StructField("disease_category", T.StringType()),
        T.StructField("disease", T.StringType()),
        T.StructField("sub_disease", T.StringType()),
        T.StructField("pharma_firm", T.StringType()),
    ]
)

# A newly received taxonomy file; its columns are renamed by position on load.
TAXONOMY_REVISION = T.StructType(
    [
        T.StructField("first_viewed", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("disease_category", T.StringType()),
        T.StructField("disease", T.StringType()),
        T.StructField("sub_disease", T.StringType()),
        T.StructField("comments", T.StringType()),
    ]
)

UNKNOWN_TRAFFIC = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("unqualified", T.StringType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("unique_urls", T.LongType()),
        T.StructField("pageviews", T.LongType()),
    ]
)

SPECIALTY_UNIVERSE = T.StructType(
    [
        T.StructField("practitioner_type", T.StringType()),
        T.StructField("primary_specialty_group", T.StringType()),
        T.StructField("tagged_individuals", T.LongType()),
        T.StructField("total_universe", T.LongType()),
    ]
)

TARGET_NPIS = T.StructType(
    [
        T.StructField("npi_number", T.LongType()),
        T.StructField("list_name", T.StringType()),
    ]
)

TABLES = {
    "web_events": WEB_EVENTS,
    "visitors": VISITORS,
    "devices": DEVICES,
    "url_categories": URL_CATEGORIES,
    "taxonomy_revision": TAXONOMY_REVISION,
    "unknown_traffic": UNKNOWN_TRAFFIC,
    "specialty_universe": SPECIALTY_UNIVERSE,
    "target_npis": TARGET_NPIS,
}

EVENT_COLUMNS = [f.name for f in WEB_EVENTS.fields]
VISITOR_COLUMNS = [f.name for f in VISITORS.fields]
TAXONOMY_COLUMNS = [f.name for f in URL_CATEGORIES.fields]
