"""Quarterly speed trends.

The history is first deduplicated by an aggregation that resolves corrections. This leaves one row per quadkey
and quarter, so window partitions stay small regardless of the number of corrections.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    first,
    isnotnull,
    ln,
    row_number,
    trunc,
)

from mastgrid.functions.measures import (
    is_slow,
    mean_weighted_by_tests,
    positive_or_null,
)
from mastgrid.functions.radio import FIVE_G, technology
from mastgrid.functions.webmap import lat_lon_to_tile, quadkey
from mastgrid.operators.feeds import standing_rows
from mastgrid.sources.tables import read_table, read_tables
from mastgrid.sources.tower_lines import clean_dump_lines

_MONTH_INDEX_EXPR = "(year(quarter_start) * 12 + month(quarter_start))"
_MAX_DAYS_IN_MONTH = 31


def lag_by_months(
    months: int, value: str = "avg_d_kbps", partition_col: str = "quadkey"
) -> Column:
    """Return ``value`` from exactly ``months`` months earlier, or null if that row is missing.

    Assumes one row per ``partition_col`` and quarter.
    """
    day_index = expr(f"{_MONTH_INDEX_EXPR} * {_MAX_DAYS_IN_MONTH} + day(quarter_start)")
    offset = -months * _MAX_DAYS_IN_MONTH
    return first(value).over(
        Window.partitionBy(partition_col)
        .orderBy(day_index)
        .rangeBetween(offset, offset)
    )


def compute_tile_speed_trends(history: DataFrame) -> DataFrame:
    """Return download speed per quadkey and quarter, with quarter-over-quarter and year-over-year changes."""
    lagged_history = standing_rows(history, "avg_d_kbps").withColumns(
        {"quarter_ago": lag_by_months(3), "year_ago": lag_by_months(12)}
    )
    quarter_change = col("avg_d_kbps") - col("quarter_ago")
    return lagged_history.select(
        "quadkey",
        "quarter_start",
        "avg_d_kbps",
        quarter_change.alias("quarter_change_kbps"),
        (col("avg_d_kbps") - col("year_ago")).alias("year_change_kbps"),
        (quarter_change / positive_or_null("quarter_ago")).alias(
            "quarter_change_ratio"
        ),
    )


def compute_country_speed_trends(history: DataFrame) -> DataFrame:
    """Aggregate speeds by country and quarter.

    Growth is the geometric mean of the speed ratios of tiles measured in both this and the previous quarter.
    """
    latest_history = standing_rows(
        history, "avg_d_kbps", "avg_u_kbps", "tests", "iso_country"
    )
    log_growth = ln(positive_or_null("avg_d_kbps") / positive_or_null("quarter_ago"))
    return (
        latest_history.withColumn("quarter_ago", lag_by_months(3))
        .where(isnotnull("iso_country"))
        .groupBy("iso_country", "quarter_start")
        .agg(
            count("*").alias("tiles"),
            mean_weighted_by_tests("avg_d_kbps").alias("download_kbps"),
            mean_weighted_by_tests("avg_u_kbps").alias("upload_kbps"),
            count(log_growth).alias("matched_tiles"),
            exp(avg(log_growth)).alias("growth_factor"),
        )
    )


def find_slow_streaks(history: DataFrame, min_quarters: int = 3) -> DataFrame:
    """Find streaks of at least ``min_quarters`` consecutive slow quarters per quadkey (gaps and islands)."""
    slow_quarters = standing_rows(history, "avg_d_kbps").where(is_slow())
    # Dates can only belong to the same streak if they are a multiple of three months apart.
    cycle_key = expr(f"struct(pmod({_MONTH_INDEX_EXPR}, 3), day(quarter_start))")
    row_num = row_number().over(
        Window.partitionBy("quadkey").orderBy("cycle", "quarter_start")
    )
    streaks = (
        slow_quarters.withColumn("cycle", cycle_key)
        .withColumn("spell", expr(_MONTH_INDEX_EXPR) - 3 * row_num)
        .groupBy("quadkey", "cycle", "spell")
        .agg(
            F.min("quarter_start").alias("first_quarter"),
            F.max("quarter_start").alias("last_quarter"),
            count("*").cast("int").alias("quarters"),
            avg("avg_d_kbps").alias("mean_kbps"),
        )
    )
    return streaks.where(col("quarters") >= min_quarters).drop("cycle", "spell")


def compare_around_5g_launch(dump_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each quadkey's mean speed before and after the quarter in which its first 5G cell was created."""
    launches = (
        clean_dump_lines(dump_lines)
        .where(technology() == FIVE_G)
        .withColumns(lat_lon_to_tile())
        .groupBy(quadkey().alias("quadkey"))
        .agg(trunc(F.min("created_at").cast("date"), "quarter").alias("launch_quarter"))
    )
    speed_before = expr("IF(quarter_start < launch_quarter, avg_d_kbps, NULL)")
    speed_after = expr("IF(quarter_start > launch_quarter, avg_d_kbps, NULL)")
    return (
        standing_rows(history, "avg_d_kbps")
        .join(launches, "quadkey")
        .groupBy("quadkey", "launch_quarter")
        .agg(
            count(speed_before).cast("int").alias("quarters_before"),
            count(speed_after).cast("int").alias("quarters_after"),
            avg(speed_before).alias("kbps_before"),
            avg(speed_after).alias("kbps_after"),
        )
        .where("quarters_before > 0 AND quarters_after > 0")
    )


def tile_speed_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarter-over-quarter and year-over-year download speed changes per tile."""
    return compute_tile_speed_trends(read_table(spark, data_dir, "speed_history"))


def country_speed_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly speeds per country, with like-for-like growth that excludes newly measured tiles."""
    return compute_country_speed_trends(read_table(spark, data_dir, "speed_history"))


def persistent_slow_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tiles that were slow for three or more consecutive quarters."""
    return find_slow_streaks(read_table(spark, data_dir, "speed_history"))


def speed_change_after_5g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tile's download speed before and after its 5G launch."""
    return compare_around_5g_launch(
        *read_tables(spark, data_dir, "tower_dump", "speed_history")
    )
