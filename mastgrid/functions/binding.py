"""Helpers that stop Spark from evaluating an expensive expression more than once per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_pushdown_barrier(value: Column | str) -> Column:
    """Wrap a value in a generator to block predicate pushdown. Use in ``select`` or ``withColumn``.

    Spark inlines a column's full expression into every filter on it, but cannot do so through a generator.
    """
    return explode(array(value))
