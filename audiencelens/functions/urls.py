"""URL keys used to match page views to the site taxonomy.

All functions return native Column expressions, so keying runs inside
whole-stage code generation on the executors and never in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brands whose professional section is keyed by the brand, whatever the host.
HCP_BRANDS: tuple[str, ...] = ("yervoy", "cabometyx")

# Characters treated as whitespace when trimming keys: ASCII whitespace, the
# separators 0x1c-0x1f, and the Unicode space characters.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# `hcp` as a whole run of letters: bounded by non-letters or the string ends.
_HCP_PATTERN = r"(^|[^a-z])hcp([^a-z]|$)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace, Unicode spaces included."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_url(c: Column | str) -> Column:
    """Clean URL key: lower-cased, schemes and ``www.`` deleted, one trailing
    slash dropped, whitespace trimmed. Empty or null input gives null.

    One linear chain of string functions, so each step runs once per row.
    """
    s = F.lower(_col(c))
    for prefix in ("http://", "https://", "www."):
        s = F.replace(s, F.lit(prefix), F.lit(""))
    s = F.regexp_replace(s, r"/\z", "")
    return F.nullif(trim_whitespace(s), F.lit(""))


def site_root(clean: Column | str, brands: Sequence[str] = HCP_BRANDS) -> Column:
    """Short site key from a clean URL.

    The text before the first dot; for URLs that name a professional (``hcp``)
    section, that text plus ``/hcp``, or ``<brand>/hcp`` for the listed brands.
    """
    s = _col(clean)
    before_dot = F.substring_index(s, ".", 1)
    hcp_root = F.concat(before_dot, F.lit("/hcp"))
    for brand in reversed(list(brands)):
        hcp_root = F.when(s.contains(brand), F.lit(f"{brand}/hcp")).otherwise(hcp_root)
    # A plain substring test first, so the regex runs only on URLs with "hcp".
    root = F.when(s.contains("hcp") & s.rlike(_HCP_PATTERN), hcp_root).otherwise(before_dot)
    return trim_whitespace(root)


def first_segment(clean: Column | str) -> Column:
    """Text between the first and second ``/`` of a clean URL; null without ``/``."""
    s = _col(clean)
    return F.when(
        s.contains("/"), F.substring_index(F.substring_index(s, "/", 2), "/", -1)
    )


def with_url_keys(df, url_col: str = "url", brands: Sequence[str] = HCP_BRANDS):
    """Add ``clean_url`` and ``stripped_url`` derived from ``url_col``."""
    return df.withColumn("clean_url", clean_url(url_col)).withColumn(
        "stripped_url", site_root("clean_url", brands)
    )
