"""Normalization of free-text radio labels to network technologies."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, getbit, lit, upper, when

LTE = "LTE"
FIVE_G = "5G"
OTHER = "OTHER"
BROADBAND = (LTE, FIVE_G)
TECHNOLOGIES = ("2G", "3G", FIVE_G, LTE, OTHER)

# Known label variants for each generation, matched against the uppercased label.
_5G_PATTERN = r"(?<![A-Z])NR(?![A-Z])|^5G\z|5G_NR|NR5G|NSA5G"
_3G_LABELS = ("UMTS", "WCDMA", "HSPA", "HSPA+", "3G")
_2G_LABELS = ("GSM", "EDGE", "2G")

# Loose matching rules in priority order: the first substring that matches determines the technology.
_LOOSE_SUBSTRINGS = {"5G": FIVE_G, "LTE": LTE, "UMTS": "3G", "GSM": "2G"}


def technology(radio: Column | str = "radio") -> Column:
    """Normalize a label to 5G, LTE, 3G, 2G or OTHER, preferring the newest match. Case-insensitive; does not trim."""
    label = upper(radio)
    # Cheap pre-check that skips the regex for most rows.
    may_be_5g = label.contains("NR") | label.contains(FIVE_G)
    return (
        when(may_be_5g & label.rlike(_5G_PATTERN), FIVE_G)
        .when(label.contains(LTE), LTE)
        .when(label.isin(*_3G_LABELS), "3G")
        .when(label.isin(*_2G_LABELS), "2G")
        .otherwise(OTHER)
    )


def technology_bitmask(column: str = "radio_norm") -> Column:
    """Aggregate function: encode a group's distinct technologies as a bitmask. Much cheaper than ``collect_set``."""
    when_clauses = " ".join(
        f"WHEN '{tech}' THEN {1 << index}" for index, tech in enumerate(TECHNOLOGIES)
    )
    return expr(f"bit_or(CASE {column} {when_clauses} END)")


def decode_technology_bitmask(bitmask: Column) -> Column:
    """Decode a :func:`technology_bitmask` value into an array of technologies, sorted by code point."""
    return F.filter(
        lit(list(TECHNOLOGIES)), lambda _, index: getbit(bitmask, index) == 1
    )


def technology_by_substring(radio: Column | str = "radio") -> Column:
    """Classify a label by substring only. This matches ``5G-SA`` and ``GSM-R`` but misses ``NR`` and ``HSPA``."""
    label = upper(radio)
    matches = [
        when(label.contains(substring), tech)
        for substring, tech in _LOOSE_SUBSTRINGS.items()
    ]
    return coalesce(*matches, lit(OTHER))
