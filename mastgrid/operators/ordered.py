"""Operations on ordered groups that stay parallel when the keys are skewed.

A window partitioned by country or cell puts all of a key's rows in one task. These operators either reduce before
the shuffle or split each group into slices and carry one summary row from each slice to the next.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    isnotnull,
    last,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from mastgrid.scratch import materialize


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, with nulls sorting lowest.

    ``aggregates`` are computed over all rows of the key and appended as extra columns.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_winner"), *aggregates
    )
    original_cols = [
        name if name in keys else f"_winner.{name}" for name in rows.columns
    ]
    return latest.select(*original_cols, *latest.columns[len(keys) + 1 :])


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based row number in ``place``.

    For ``n`` below 1,000, Spark applies the limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(col("place") <= n)


def value_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    slice_width: float,
    weight: str | None = None,
) -> DataFrame:
    """Compute exact ranks of the distinct values within each key. Keys and values must not be null.

    ``ties`` counts the rows with the value, ``below`` the rows with a lower value and ``group_size`` all rows
    of the key. Each window partition holds only a key's distinct values within a range of ``slice_width``.
    If ``weight`` is set, each row's count is weighted by that column.
    """
    value_counts = rows.groupBy(*keys, value).agg(
        (F.sum(weight) if weight else count("*")).alias("ties")
    )
    value_counts = materialize(
        value_counts.withColumn("_slice", floor(col(value) / slice_width))
    )
    key_window = Window.partitionBy(*keys)
    slice_counts = value_counts.groupBy(*keys, "_slice").agg(
        F.sum("ties").alias("_rows")
    )
    offsets = slice_counts.select(
        *keys,
        "_slice",
        (F.sum("_rows").over(key_window.orderBy("_slice")) - col("_rows")).alias(
            "_offset"
        ),
        F.sum("_rows").over(key_window).alias("group_size"),
    )
    running_count = F.sum("ties").over(
        Window.partitionBy(*keys, "_slice").orderBy(value)
    )
    ranked = value_counts.withColumn("_through", running_count).join(
        offsets, [*keys, "_slice"]
    )
    return ranked.select(
        *keys, value, "ties", expr("_offset + _through - ties AS below"), "group_size"
    )


def median_from_ranks(value: str, upper: bool = False) -> Column:
    """Aggregate :func:`value_ranks` output to a key's median: the lower or ``upper`` middle value for even counts."""
    rows_below_middle = "group_size DIV 2" if upper else "(group_size - 1) DIV 2"
    return expr(f"max({value}) FILTER (WHERE below <= {rows_below_middle})")


def with_adjacent_value(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
    later: bool = False,
) -> DataFrame:
    """Add the previous non-null ``value`` within the same key, or the next one if ``later`` is set.

    Keys must not be null, and ``order_by`` must be unique within a key. The table is range-partitioned into slices of
    similar size, which splits a hot key where its rows are dense, and each slice's last value is carried forward.
    """
    direction, first_agg, last_agg = (
        (desc, F.max, F.min) if later else (asc, F.min, F.max)
    )

    def previous_non_null(column: str, window: WindowSpec) -> Column:
        return last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    partitioned = rows.repartitionByRange(*map(direction, [*keys, *order_by]))
    sliced = materialize(
        partitioned.withColumn("_slice", spark_partition_id())
    ).withColumn("_value", value)

    # Two boundary rows per shuffle partition: its first key, and its last non-null value with that value's key.
    key = struct(*keys).alias("key")
    non_null_entry = when(isnotnull("_value"), struct(key, *order_by, "_value"))
    first_entry = struct(first_agg(key).alias("key"), lit(None).alias("_value"))
    last_entry = last_agg(non_null_entry).dropFields(*order_by)
    boundaries = (
        sliced.groupBy("_slice")
        .agg(array(first_entry, last_entry).alias("ends"))
        .select("_slice", posexplode("ends"))
    )
    carried_value = previous_non_null(
        "col._value", Window.partitionBy("col.key").orderBy("_slice", "pos")
    )
    carry_ins = (
        boundaries.withColumn("_handed_on", carried_value)
        .where("pos = 0")
        .select("_slice", "col.key.*", "_handed_on")
    )

    in_slice_value = previous_non_null(
        "_value", Window.partitionBy("_slice", *keys).orderBy(*map(direction, order_by))
    )
    joined = sliced.withColumn("_in_slice", in_slice_value).join(
        broadcast(carry_ins), ["_slice", *keys], "left"
    )
    return joined.select(*rows.columns, coalesce("_in_slice", "_handed_on").alias(name))


def split_into_batches(
    rows: DataFrame, sort_key: Column, max_batches: int
) -> list[DataFrame]:
    """Split the rows into at most ``max_batches`` batches of similar size by ascending, non-null ``sort_key``."""
    if max_batches < 2:
        return [rows]
    quantiles = [i / max_batches for i in range(1, max_batches)]
    cut_points = sorted(
        set(rows.agg(percentile_approx(sort_key, quantiles, 100)).first()[0] or [])
    )
    data_type = rows.select(sort_key).schema[0].dataType
    bounds = [lit(str(cut_point)).cast(data_type) for cut_point in cut_points]
    lower_filters = [lit(True), *(sort_key > bound for bound in bounds)]
    upper_filters = [*(sort_key <= bound for bound in bounds), lit(True)]
    return [
        rows.where(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]
