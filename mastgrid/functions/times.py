"""Arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, make_dt_interval

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def from_unix_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return expr(_EPOCH) + make_dt_interval(secs=seconds)


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"CAST(to_date({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from ``start`` to the later timestamp ``end``."""
    return (col(end) - col(start)).cast("bigint")


def hours_interval(num_hours: Column | int) -> Column:
    """Return an interval of the given number of whole hours."""
    return make_dt_interval(hours=lit(num_hours))
