"""Per-visitor use-case mix, behavioral personas and their derived views."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audiencelens.functions import labels as L

SQRT3_HALF = math.sqrt(3.0) / 2.0


def use_case_mix(sessions: DataFrame, keys: Sequence[str] = ("dg_id",)) -> DataFrame:
    """Per visitor: sessions by use case and the three shares of their sum.

    Visitors with no pharma, publication or social session have no row. The
    counts are partial aggregates, so a visitor holding a large share of all
    sessions is combined map-side before the shuffle on ``dg_id``.
    """
    uc = F.col("use_case")
    counts = sessions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if(uc == L.USE_PHARMA).alias("pharma"),
        F.count_if(uc == L.USE_PUBLICATIONS).alias("publications"),
        F.count_if(uc == L.USE_SOCIAL).alias("social"),
    )
    total = F.col("pharma") + F.col("publications") + F.col("social")
    return (
        counts.withColumn("total_3d", total)
        .filter(F.col("total_3d") > 0)
        .select(
            *keys,
            "total_sessions",
            "pharma",
            "publications",
            "social",
            "total_3d",
            (F.col("pharma") / F.col("total_3d")).alias("pharma_pct"),
            (F.col("publications") / F.col("total_3d")).alias("pubs_pct"),
            (F.col("social") / F.col("total_3d")).alias("social_pct"),
        )
    )


def assign_personas(mix: DataFrame, visitors: DataFrame) -> DataFrame:
    """Ternary coordinates and persona of each visitor of a use-case mix."""
    spec = visitors.select("dg_id", "primary_specialty")
    return mix.join(spec, on="dg_id", how="left").select(
        "dg_id",
        "primary_specialty",
        "total_sessions",
        "pharma",
        "publications",
        "social",
        "total_3d",
        "pharma_pct",
        "pubs_pct",
        "social_pct",
        L.persona(F.col("pharma"), F.col("publications"), F.col("social")).alias("persona"),
        (F.col("pubs_pct") + F.col("social_pct") / 2).alias("ternary_x"),
        (F.col("social_pct") * F.lit(SQRT3_HALF)).alias("ternary_y"),
    )


def persona_labels(mix: DataFrame) -> DataFrame:
    """The keys of a use-case mix with the persona of each."""
    keys = mix.columns[: mix.columns.index("total_sessions")]
    return mix.select(*keys, L.persona(F.col("pharma"), F.col("publications"), F.col("social")).alias("persona"))


def persona_bounds(personas: DataFrame) -> DataFrame:
    """Smallest share of each kind among the visitors of each persona."""
    return personas.groupBy("persona").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.min("pharma_pct").alias("min_pharma_pct"),
        F.min("pubs_pct").alias("min_pubs_pct"),
        F.min("social_pct").alias("min_social_pct"),
    )


def rotate_mix(mix: DataFrame) -> DataFrame:
    """Rotate the three shares onto a plane for drawing the persona triangle."""
    theta = math.atan(math.sqrt(2.0))
    h = math.sqrt(2.0) / 2.0
    a, b, c = F.col("pharma_pct"), F.col("pubs_pct"), F.col("social_pct")
    return mix.select(
        "dg_id",
        (-h * (a - b)).alias("pharma_pct_rot"),
        (-h * math.cos(theta) * (a + b) + c * math.sin(theta) + 0.408248).alias("pubs_pct_rot"),
        (h * math.sin(theta) * (a + b) + c * math.cos(theta) - 0.57735).alias("social_pct_rot"),
    )


def mix_by_specialty_group(mix: DataFrame, visitors: DataFrame,
                           mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Attach a coarse clinical group to each visitor's shares; visitors with
    an unmapped or null specialty drop out. The mapping is a small table
    built from a literal dictionary, so broadcasting it is bounded."""
    mapping = dict(mapping or L.specialty_groups_default())
    spark = mix.sparkSession
    groups = spark.createDataFrame(
        sorted(mapping.items()), "primary_specialty string, clinical_group string"
    )
    spec = visitors.select("dg_id", "primary_specialty")
    return (
        mix.join(spec, on="dg_id", how="inner")
        .join(F.broadcast(groups), on="primary_specialty", how="inner")
        .select("dg_id", "primary_specialty", "clinical_group", "pharma_pct", "pubs_pct", "social_pct")
    )


def engagement_segments(sessions: DataFrame, heavy_min: int = 5, light_max: int = 3) -> DataFrame:
    """Per visitor: breadth (distinct use cases) and depth (session volume)."""
    per = sessions.groupBy("dg_id").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_distinct("use_case").alias("number_use_cases"),
        F.min("use_case").alias("_any_use_case"),
    )
    return per.select(
        "dg_id",
        "total_sessions",
        "number_use_cases",
        (F.col("number_use_cases") > 1).cast("int").alias("multi_use"),
        F.when(F.col("number_use_cases") == 1, F.col("_any_use_case")).alias("sole_use_case"),
        (F.col("total_sessions") >= heavy_min).cast("int").alias("heavy"),
        (F.col("total_sessions") <= light_max).cast("int").alias("light"),
    )


def segment_shares(segments: DataFrame) -> DataFrame:
    """Share of visitors in each segment: the mean of each flag."""
    return segments.agg(
        F.count(F.lit(1)).alias("visitors"),
        F.avg("multi_use").alias("multi_use_share"),
        F.avg(1 - F.col("multi_use")).alias("single_use_share"),
        F.avg("heavy").alias("heavy_share"),
        F.avg("light").alias("light_share"),
    )


# Columns that count a visitor's sessions of each branded use case.
BRANDED_COUNTS = {
    "branded_pharma": "Branded Pharma",
    "unbranded_pharma": "Unbranded Pharma",
    "publication_research": "Publication Research",
    "education_tools": "Education/Tools",
    "professional_social": "Professional/Social Media",
    "other": "Other",
}


def branded_segments(sessions: DataFrame, heavy_min: int = 5, light_max: int = 3) -> DataFrame:
    """Per visitor: sessions by branded use case, how many of these they use, and their
    volume.

    A session's use case is that of its first row. Pharma sites that are neither branded
    nor unbranded have none, so their sessions count in the total only.
    """
    use = L.use_case_branded("site_category", "site_sub_category")
    per = sessions.select("dg_id", use.alias("_use")).groupBy("dg_id").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        *[F.count_if(F.col("_use") == label).alias(name) for name, label in BRANDED_COUNTS.items()],
    )
    number = sum((F.col(c) > 0).cast("int") for c in BRANDED_COUNTS)
    sole = F.coalesce(*[F.when(F.col(c) > 0, F.lit(label)) for c, label in BRANDED_COUNTS.items()])
    return per.select(
        "dg_id", "total_sessions", *BRANDED_COUNTS,
        number.alias("number_use_cases"),
        F.when(number == 1, sole).alias("sole_use_case"),
        (F.col("total_sessions") >= heavy_min).cast("int").alias("heavy"),
        (F.col("total_sessions") <= light_max).cast("int").alias("light"),
    )


def persona_shifts(sessions: DataFrame, quarters: Sequence[str]) -> DataFrame:
    """How many visitors go from one persona to another between neighbouring quarters.

    A persona follows from the visitor's sessions in that quarter; without any that say
    something it is ``none``. Visitors with none in both quarters are left out.
    """
    labels = persona_labels(use_case_mix(sessions.filter(F.col("quarter").isNotNull()), ("dg_id", "quarter")))
    wide = labels.groupBy("dg_id").agg(
        *[F.coalesce(F.max(F.when(F.col("quarter") == q, F.col("persona"))), F.lit("none")).alias(q) for q in quarters]
    )
    steps = F.explode(F.array(*[
        F.struct(F.lit(a).alias("from_quarter"), F.col(a).alias("from_persona"), F.col(b).alias("to_persona"))
        for a, b in zip(quarters[:-1], quarters[1:])
    ]))
    moves = (
        wide.select(steps.alias("_s")).select("_s.*")
        .filter((F.col("from_persona") != "none") | (F.col("to_persona") != "none"))
        .groupBy("from_quarter", "from_persona", "to_persona").agg(F.count(F.lit(1)).alias("visitors"))
    )
    # One row per pair of personas and quarter.
    whole = F.sum("visitors").over(Window.partitionBy("from_quarter", "from_persona"))
    return moves.withColumn("share", F.col("visitors") / whole)
