"""Label rules as native Column expressions: use cases, calendar, frequency
bands, personas and title-cased disease labels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from audiencelens.functions.urls import trim_whitespace

# Site categories behind each use case of the three-way scheme.
PUBLICATION_CATEGORIES = ("Publisher", "Reference Tool", "Medical Education", "Multi-Channel Marketing")
PHARMA_CATEGORIES = ("Pharma", "Med Device")
SOCIAL_CATEGORIES = ("Professional Social", "Medical Association", "Recruiter")

# Three-way use-case labels.
USE_PHARMA = "pharma_device"
USE_PUBLICATIONS = "publications_ed_tools"
USE_SOCIAL = "professional_social_media"
USE_OTHER = "other"
USE_CASES = (USE_OTHER, USE_PHARMA, USE_SOCIAL, USE_PUBLICATIONS)

# Custom quarters: q1 before the first cut date, q2 before the second, else q3.
QUARTER_CUTS: tuple[tuple[str, dt.date], ...] = (
    ("q1", dt.date(2017, 5, 1)),
    ("q2", dt.date(2017, 8, 1)),
)
LAST_QUARTER = "q3"

# Visit-frequency bands.
BAND_LOW = "Less than 1 visit a month"
BAND_MID = "1-10 times per month"
BAND_HIGH = "More than 10x per month"

# Personas.
BUTTERFLY = "butterfly"
UNICORN = "unicorn"
BOOKWORM = "bookworm"
CAT = "cat?"
PERSONAS = (UNICORN, BOOKWORM, BUTTERFLY, CAT)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def use_case(site_category: Column | str) -> Column:
    """Three-way use case of a site category."""
    c = _col(site_category)
    return (
        F.when(c.isin(*PUBLICATION_CATEGORIES), F.lit(USE_PUBLICATIONS))
        .when(c.isin(*PHARMA_CATEGORIES), F.lit(USE_PHARMA))
        .when(c.isin(*SOCIAL_CATEGORIES), F.lit(USE_SOCIAL))
        .otherwise(F.lit(USE_OTHER))
    )


def use_case_four(site_category: Column | str) -> Column:
    """Four-way use case, which splits publishers from education tools."""
    c = _col(site_category)
    return (
        F.when(c == "Publisher", F.lit("publication_research"))
        .when(c.isin(*PUBLICATION_CATEGORIES[1:]), F.lit("education_tools"))
        .when(c.isin(*PHARMA_CATEGORIES), F.lit("pharma"))
        .when(c.isin(*SOCIAL_CATEGORIES), F.lit("social_professional"))
        .otherwise(F.lit("other"))
    )


def use_case_branded(site_category: Column | str, site_sub_category: Column | str) -> Column:
    """Use case that splits pharma sites into branded and unbranded."""
    c = _col(site_category)
    sub = trim_whitespace(site_sub_category)
    pharma = F.when(sub.isin("Branded HCP", "Branded Consumer"), F.lit("Branded Pharma")).when(
        sub.isin("Unbranded HCP", "Unbranded Consumer"), F.lit("Unbranded Pharma")
    )
    return (
        F.when(c == "Publisher", F.lit("Publication Research"))
        .when(c.isin(*PUBLICATION_CATEGORIES[1:]), F.lit("Education/Tools"))
        .when(c.isin(*SOCIAL_CATEGORIES), F.lit("Professional/Social Media"))
        .when(c.isin(*PHARMA_CATEGORIES), pharma)
        .otherwise(F.lit("Other"))
    )


def quarter(date_or_ts: Column | str, cuts: Sequence[tuple[str, dt.date]] = QUARTER_CUTS,
            last: str = LAST_QUARTER) -> Column:
    """Custom quarter label of a date or timestamp; null stays null."""
    d = F.to_date(_col(date_or_ts))
    expr = None
    for label, cut in cuts:
        cond = d < F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(d.isNotNull(), F.lit(last))


def quarter_labels(cuts: Sequence[tuple[str, dt.date]] = QUARTER_CUTS,
                   last: str = LAST_QUARTER) -> list[str]:
    return [label for label, _ in cuts] + [last]


def frequency_band_scaled(days30: Column, span: Column) -> Column:
    """Band of ``days30 / span`` visits a month, compared in integers."""
    return (
        F.when(days30 < span, F.lit(BAND_LOW))
        .when(days30 <= span * 10, F.lit(BAND_MID))
        .when(days30.isNotNull() & span.isNotNull(), F.lit(BAND_HIGH))
    )


def frequency_band_count(n: Column) -> Column:
    """Band of a plain count of visits in a month."""
    return (
        F.when(n < 1, F.lit(BAND_LOW))
        .when(n <= 10, F.lit(BAND_MID))
        .when(n.isNotNull(), F.lit(BAND_HIGH))
    )


def persona(pharma: Column, publications: Column, social: Column) -> Column:
    """Persona from session counts; ties are decided exactly in integers.

    First match wins: social above half is a butterfly, pharma at least half
    a unicorn, publications at least half a bookworm, anything else a cat.
    """
    total = pharma + publications + social
    return (
        F.when(social * 2 > total, F.lit(BUTTERFLY))
        .when(pharma * 2 >= total, F.lit(UNICORN))
        .when(publications * 2 >= total, F.lit(BOOKWORM))
        .otherwise(F.lit(CAT))
    )


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the
    rest; any non-letter starts a new run (``hiv/aids`` gives ``Hiv/Aids``,
    ``crohn's disease`` gives ``Crohn'S Disease``)."""
    s = F.lower(_col(c))
    pieces = F.regexp_extract_all(s, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(
        F.transform(
            pieces,
            lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)),
        ),
        "",
    )


def specialty_groups_default() -> Mapping[str, str]:
    """Default mapping of primary specialty to a coarse clinical group."""
    pcp = [
        "Internal Medicine (IM)",
        "Family Medicine (FM)",
        "Family Medicine",
        "Pediatrics (PD)",
        "Obstetrics & Gynecology (OBG)",
        "Emergency Medicine (EM)",
        "General Practice (GP)",
    ]
    oncology = ["Hematology/Oncology (HO)", "Medical Oncology (ON)"]
    specialist = [
        "Psychiatry (P)",
        "Cardiovascular Disease (CD)",
        "Dermatology (D)",
        "Endocrinology, Diabetes, Metabolism (END)",
        "Neurology (N)",
        "Anesthesiology (AN)",
        "General Surgery (GS)",
    ]
    mapping = {s: "pcp" for s in pcp}
    mapping.update({s: "oncology" for s in oncology})
    mapping.update({s: "specialist" for s in specialist})
    return mapping
