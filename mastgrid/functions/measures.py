"""Speed thresholds and aggregate expressions shared across analyses."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

SLOW_THRESHOLD_KBPS = 25_000
FAST_THRESHOLD_KBPS = 100_000


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all of the columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def is_slow(kbps: str = "avg_d_kbps") -> Column:
    """Check whether a download speed is below the broadband threshold. Returns null for a null speed."""
    return col(kbps) < SLOW_THRESHOLD_KBPS


def speed_band(kbps: str = "avg_d_kbps") -> Column:
    """Bucket a speed into ``unknown``, ``slow``, ``medium`` or ``fast``."""
    return (
        when(isnull(kbps), "unknown")
        .when(is_slow(kbps), "slow")
        .when(col(kbps) < FAST_THRESHOLD_KBPS, "medium")
        .otherwise("fast")
    )


def positive_or_null(column: str) -> Column:
    """Return the value if it is positive, otherwise null."""
    return expr(f"CASE WHEN {column} > 0 THEN {column} END")


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: Column | str, weight: Column) -> Column:
    """Aggregate function: return the weighted mean of rows with a non-null value and weight, or null if none exist."""
    return try_divide(*_weighted_sums(value, weight))


def mean_weighted_by_tests(value: Column | str) -> Column:
    """Aggregate function: return the mean of a tile metric, weighted by each tile's test count."""
    return weighted_mean(value, positive_or_null("tests"))


def weighted_mean_partials(
    name: str, value: Column | str, weight: Column | None = None
) -> list[Column]:
    """Return partial aggregates ``<name>_sum`` and ``<name>_weight``. Unlike the mean, they are additive over groups."""
    weighted_sum, total_weight = _weighted_sums(
        value, lit(1) if weight is None else weight
    )
    return [weighted_sum.alias(f"{name}_sum"), total_weight.alias(f"{name}_weight")]


def mean_of_parts(name: str) -> Column:
    """Aggregate function: merge the output of :func:`weighted_mean_partials` into the final mean."""
    return expr(f"sum({name}_sum) / sum({name}_weight) AS {name}")


def _weighted_sums(value: Column | str, weight: Column) -> tuple[Column, Column]:
    value = col(value) if isinstance(value, str) else value
    return F.sum(value.cast("double") * weight), F.sum(when(isnotnull(value), weight))
