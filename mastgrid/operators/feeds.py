"""Validation and deduplication rules for the tower change feed and the quarterly speed releases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from mastgrid.functions.measures import all_not_null
from mastgrid.functions.sphere import has_valid_coordinates
from mastgrid.operators.ordered import get_latest_records
from mastgrid.schemas import CELL_COLS

FEED_ORDER_COLUMNS = ["observed_at", "update_id"]
CELL_STATE_COLUMNS = ["radio", "lat", "lon", "range_m"]

# Schema of a valid update.
UPDATES_SCHEMA = (
    "mcc int, mnc int, lac int, cellid bigint, observed_at timestamp_ntz, update_id bigint, op string, "
    "radio string, lat double, lon double, range_m int"
)


def is_valid_update() -> Column:
    """Check whether a feed row has a complete cell key and is an upsert or a delete."""
    return all_not_null([*CELL_COLS, "op"]) & col("op").isin("upsert", "delete")


def is_upsert() -> Column:
    """Check whether a feed row is an upsert, which carries the cell's new state."""
    return col("op") == "upsert"


def has_valid_location() -> Column:
    """Check whether a feed row is an upsert with valid coordinates."""
    return is_upsert() & has_valid_coordinates()


def valid_updates(feed: DataFrame) -> DataFrame:
    """Return the valid feed rows. Duplicate deliveries are not removed."""
    return feed.where(is_valid_update()).select(
        *CELL_COLS, *FEED_ORDER_COLUMNS, "op", *CELL_STATE_COLUMNS
    )


def rejected_updates(feed: DataFrame) -> DataFrame:
    """Return the invalid feed rows, each with a rejection ``reason``."""
    reason = when(all_not_null(CELL_COLS), "unknown op").otherwise("no cell")
    return feed.where(~is_valid_update()).withColumn("reason", reason)


def last_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each cell in feed order.

    Deletes are kept as tombstones so that a late-arriving upsert cannot restore a deleted cell.
    """
    return get_latest_records(updates, CELL_COLS, FEED_ORDER_COLUMNS)


def standing_rows(history: DataFrame, *measures: str) -> DataFrame:
    """Return the latest release for each quadkey and quarter, reflecting all corrections.

    Pass the required ``measures`` to prune the other columns from the scan and the shuffle.
    """
    key_cols = ["quadkey", "quarter_start"]
    order_cols = ["released_at", "row_id"]
    projected = (
        history.select(*key_cols, *order_cols, *measures) if measures else history
    )
    return get_latest_records(
        projected.where(isnotnull("quadkey")), key_cols, order_cols
    )
