"""Repartitioning and join helpers for handling data skew."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from mastgrid.scratch import materialize_with_metrics

# Keys with more than _HEAVY_ROWS rows are salted into buckets, sized so that _PARTS_PER_PARTITION of them fill one
# shuffle partition.
_HEAVY_ROWS = 20_000
_PARTS_PER_PARTITION = 16

# Any key outside the top _MAX_SALTED_KEYS has under 0.5% of the rows, and is left to Spark's skew handling.
_MAX_SALTED_KEYS = 200
_TRACKED_KEYS = 3_000

# This many narrow rows produce a hash table of about 50 MB.
BROADCAST_ROWS = 1_000_000


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would leave most of them idle. Use before expensive per-row work.

    This helps with small or unsplittable files. A scan with enough splits is returned unchanged.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan if 2 * scan.rdd.getNumPartitions() > cores else scan.repartition(cores)


def repartition_fixed(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition rows that are far more expensive to process than their size suggests.

    The partition count is fixed, because Spark would otherwise coalesce the partitions based on their size.
    """
    return rows.repartition(_get_shuffle_partitions(rows), *keys)


def repartition_fixed_by_range(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Like :func:`repartition_fixed`, but by equal-sized ranges: nearby rows stay together and dense ranges are split."""
    return rows.repartitionByRange(_get_shuffle_partitions(rows), *order)


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Count a materialized table of a few fixed-width columns, and add a broadcast hint if it is within ``max_rows``.

    This avoids shuffling the wide side of the join. Above the limit, a regular join gives the same result.
    """
    return broadcast(rows) if rows.count() <= max_rows else rows


def sketch_hot_keys(keys: Sequence[str]) -> Column:
    """Aggregate to the total row count and the hashes and counts of the most frequent keys, using a fixed-size sketch."""
    top_k_sql = f"approx_top_k(xxhash64({', '.join(keys)}), {_MAX_SALTED_KEYS}, {_TRACKED_KEYS})"
    return expr(f"named_struct('rows', count(*), 'frequent', {top_k_sql})")


def is_hot_key(keys: Sequence[str], sketch: Row) -> Column:
    """Return whether a row's key is too frequent for one task, according to :func:`sketch_hot_keys`. Never null."""
    return xxhash64(*keys).isin(
        [key_hash for key_hash, count in sketch.frequent if count > _HEAVY_ROWS]
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    sketch: Row,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join that salts the hot keys of ``rows``, as reported by :func:`sketch_hot_keys`.

    Rows are salted by input position, so duplicate rows are also spread across tasks. They must be read directly
    from files or a checkpoint, so that each row keeps its position when a task is retried.
    """
    total_buckets = _PARTS_PER_PARTITION * _get_shuffle_partitions(rows)
    salt_counts = {
        key_hash: math.ceil(total_buckets * count / sketch.rows)
        for key_hash, count in sketch.frequent
        if count > _HEAVY_ROWS
    }
    if not salt_counts:
        return rows.join(lookup, list(keys), how)
    map_entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
    )
    salt_count = coalesce(
        try_element_at(expr(f"map({map_entries})"), xxhash64(*keys)), lit(1)
    )
    salted_rows = rows.withColumn(
        "_salt", pmod(monotonically_increasing_id(), salt_count)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a :func:`salted_join` on materialized rows, detecting hot keys with a scan of the key columns."""
    return salted_join(
        rows, lookup, keys, rows.agg(sketch_hot_keys(keys)).first()[0], how
    )


def join_group_summary(
    rows: DataFrame,
    keys: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    how: str = "inner",
) -> DataFrame:
    """Join the rows to a per-key summary derived from them, such as each group's total.

    The rows are materialized once. Hot keys are salted, because Spark cannot split a skewed join whose
    other side was just grouped by the same keys.
    """
    materialized, sketch = materialize_with_metrics(rows, sketch_hot_keys(keys))
    return salted_join(materialized, summarize(materialized), keys, sketch, how)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-group aggregates, like a window over the non-null keys, without putting a whole group in one task."""
    return join_group_summary(rows, keys, lambda df: df.groupBy(*keys).agg(*aggregates))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
