"""Map styles for the three tile layers."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size


class LayerStyle(NamedTuple):
    """A tile layer's tower count property, technology and color scale."""

    count_property: str
    technology: str | None
    breaks: tuple[int, ...]
    colors: tuple[str, ...]


# Class breaks for the tower count, and the six colors from the lowest class to the highest.
LAYER_STYLES = {
    "all": LayerStyle(
        "towers_all",
        None,
        (5, 10, 20, 30, 40),
        ("#9ecae1", "#6baed6", "#4292c6", "#2171b5", "#08519c", "#08306b"),
    ),
    "lte": LayerStyle(
        "towers_lte",
        "LTE",
        (2, 6, 12, 18, 25),
        ("#a1d99b", "#74c476", "#41ab5d", "#238b45", "#006d2c", "#00441b"),
    ),
    "5g": LayerStyle(
        "towers_5g",
        "5G",
        (2, 6, 12, 18, 25),
        ("#bcbddc", "#9e9ac8", "#807dba", "#6a51a3", "#54278f", "#3f007d"),
    ),
}


def classify_by_breaks(value: Column, breaks: tuple[int, ...]) -> Column:
    """Return the 1-based class index: one plus the number of breaks strictly below the value. Null maps to class 1."""
    return size(F.filter(lit(list(breaks)), lambda threshold: value > threshold)) + 1
