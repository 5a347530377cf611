"""Point-in-time cell history, built from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when

from mastgrid.functions.measures import all_not_null
from mastgrid.functions.radio import technology
from mastgrid.functions.sphere import has_valid_coordinates, haversine_meters
from mastgrid.operators.feeds import (
    CELL_STATE_COLUMNS,
    FEED_ORDER_COLUMNS,
    is_upsert,
    valid_updates,
)
from mastgrid.operators.ordered import with_adjacent_value
from mastgrid.schemas import CELL_COLS, POSITION_COLS
from mastgrid.scratch import materialize
from mastgrid.sources.tables import read_table, read_tables
from mastgrid.sources.warehouse import Warehouse


def build_cell_versions(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per cell version, from ``valid_from`` to ``valid_to`` (null if current).

    An upsert identical to the previous one does not create a version, and a delete only closes the current one.
    """
    state = struct("op", *CELL_STATE_COLUMNS)
    lagged_df = with_adjacent_value(
        valid_updates(feed).distinct(), CELL_COLS, FEED_ORDER_COLUMNS, state, "previous"
    )
    changes_df = materialize(
        lagged_df.where(~state.eqNullSafe(col("previous"))).drop("previous")
    )
    versions_df = with_adjacent_value(
        changes_df,
        CELL_COLS,
        FEED_ORDER_COLUMNS,
        col("observed_at"),
        "valid_to",
        later=True,
    )
    return versions_df.where(is_upsert()).select(
        "update_id",
        *CELL_COLS,
        *CELL_STATE_COLUMNS,
        col("observed_at").alias("valid_from"),
        "valid_to"
    )


def with_serving_cell(tests: DataFrame, feed: DataFrame) -> DataFrame:
    """As-of join each distinct speed test to its cell's latest update at or before the test time.

    ``cell_state`` is ``active``, ``deleted`` or ``unknown``; technology and distance are null unless it is active.
    """
    distinct_tests = tests.selectExpr(
        *CELL_COLS, "tested_at AS at", "test_id", *POSITION_COLS, "d_kbps"
    ).distinct()
    updates_df = valid_updates(feed).selectExpr(
        *CELL_COLS,
        "observed_at AS at",
        "update_id",
        "struct(update_id, op, radio, lat, lon) AS update"
    )
    events_df = distinct_tests.where(all_not_null(CELL_COLS)).unionByName(
        updates_df.distinct(), allowMissingColumns=True
    )
    # On timestamp ties, updates sort before tests because their test_id is null.
    order_cols = ["at", "test_id", "update_id"]
    matched_df = with_adjacent_value(
        events_df, CELL_COLS, order_cols, col("update"), "serving"
    ).where(isnotnull("test_id"))
    all_tests_df = matched_df.unionByName(
        distinct_tests.where(~all_not_null(CELL_COLS)), allowMissingColumns=True
    )

    is_active = col("serving.op") == "upsert"
    has_distance = (
        is_active
        & has_valid_coordinates()
        & has_valid_coordinates("serving.lat", "serving.lon")
    )
    return all_tests_df.select(
        "test_id",
        "serving.update_id",
        when(is_active, "active")
        .when(isnotnull("serving"), "deleted")
        .otherwise("unknown")
        .alias("cell_state"),
        when(is_active, technology("serving.radio")).alias("technology"),
        when(
            has_distance, haversine_meters("lat", "lon", "serving.lat", "serving.lon")
        ).alias("meters"),
        "d_kbps",
    )


def tower_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every cell's version history to the warehouse to support point-in-time maps."""
    versions_df = build_cell_versions(read_table(spark, data_dir, "tower_feed"))
    return Warehouse.at(spark, output_dir).replace("towers.versions", versions_df)


def tests_with_serving_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each speed test with its serving cell's technology and distance as of the test time."""
    return with_serving_cell(*read_tables(spark, data_dir, "speed_tests", "tower_feed"))
