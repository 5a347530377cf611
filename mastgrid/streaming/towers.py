"""Streaming jobs over the tower change feed.

State lives in the stored table itself with last-write-wins semantics, so late and duplicate records
need neither a watermark nor a set of previously seen IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from mastgrid.functions.radio import technology
from mastgrid.functions.sphere import haversine_meters
from mastgrid.jobs.sync import TowerSync
from mastgrid.jobs.tile_counts import TileCounts
from mastgrid.operators.feeds import (
    FEED_ORDER_COLUMNS,
    is_upsert,
    has_valid_location,
    valid_updates,
)
from mastgrid.operators.ordered import get_latest_records, with_adjacent_value
from mastgrid.schemas import CELL_COLS, POSITION_COLS
from mastgrid.sources.versioned import VersionedTable
from mastgrid.streaming.runner import StreamJob, foreach_batch_with_cleanup


class TowerState(StreamJob):
    """Maintain a table of the latest update for each cell. Invalid updates are quarantined."""

    def __init__(self, feed: DataFrame, folder: str):
        super().__init__(feed.sparkSession, folder)
        self._feed = feed
        self.sync = TowerSync(self.spark, folder)

    def writer(self) -> DataStreamWriter:
        return foreach_batch_with_cleanup(
            self._feed, lambda batch_df, _: self.sync.apply(batch_df)
        )

    def result(self) -> DataFrame:
        cells_df = self.sync.cells.read().withColumn("technology", technology())
        state_cols = (
            when(is_upsert(), col(name)).alias(name)
            for name in ("radio", "technology", *POSITION_COLS, "range_m")
        )
        return cells_df.select(
            *CELL_COLS,
            "update_id",
            "observed_at",
            (~is_upsert()).alias("deleted"),
            *state_cols,
        )


class LiveTileCounts(StreamJob):
    """Maintain total, LTE and 5G active cell counts per tile as cells are inserted, moved, updated and deleted."""

    def __init__(self, feed: DataFrame, tiles: DataFrame, folder: str):
        super().__init__(feed.sparkSession, folder)
        self._feed = feed
        self._stored = TileCounts(folder, tiles)

    def writer(self) -> DataStreamWriter:
        return foreach_batch_with_cleanup(
            self._feed, lambda batch_df, _: self._stored.apply(batch_df)
        )

    def result(self) -> DataFrame:
        nonzero_counts_df = self._stored.counts.read().where("towers_all > 0")
        return nonzero_counts_df.toDF("tile_id", "cells_all", "cells_lte", "cells_5g")


class TowerMoves(StreamJob):
    """Detect upserts whose location is more than ``threshold_meters`` from the cell's previous valid location.

    Each position is stored with a reference to its predecessor and the distance from it. A late record can
    only give a position a more recent predecessor, so the stored row with the latest predecessor is the
    correct one. This is how late data adds or retracts a move.
    """

    _STEPS = (
        "mcc int, mnc int, lac int, cellid bigint, observed_at timestamp_ntz, update_id bigint, lat double, "
        "lon double, previous_at timestamp_ntz, previous_update_id bigint, meters double"
    )

    def __init__(self, feed: DataFrame, folder: str, threshold_meters: float = 1_000):
        super().__init__(feed.sparkSession, folder)
        self._feed = feed
        self._meters = threshold_meters
        self.steps = VersionedTable(
            self.spark,
            f"{folder}/steps",
            self._STEPS,
            lambda steps_df: get_latest_records(
                steps_df,
                [*CELL_COLS, "update_id"],
                ["previous_at", "previous_update_id"],
            ),
            cluster_by=CELL_COLS,
        )

    def writer(self) -> DataStreamWriter:
        positions_df = (
            valid_updates(self._feed)
            .where(has_valid_location())
            .select(*CELL_COLS, *FEED_ORDER_COLUMNS, *POSITION_COLS)
        )
        return foreach_batch_with_cleanup(positions_df, self._add_positions)

    def result(self) -> DataFrame:
        moves_df = self.steps.read().where(col("meters") > self._meters)
        return moves_df.select(
            "update_id", "previous_update_id", *CELL_COLS, "observed_at", "meters"
        )

    def _add_positions(self, batch_df: DataFrame, _: int) -> None:
        existing_df = self.steps.read_matching(batch_df).select(*batch_df.columns)
        history_df = (
            existing_df.withColumn("is_new", lit(False))
            .union(batch_df.withColumn("is_new", lit(True)))
            .groupBy(*batch_df.columns)
            .agg(bool_and("is_new").alias("is_new"))
        )
        with_previous_df = with_adjacent_value(
            history_df,
            CELL_COLS,
            FEED_ORDER_COLUMNS,
            struct(*FEED_ORDER_COLUMNS, *POSITION_COLS, "is_new"),
            "previous",
        )
        changed_df = with_previous_df.where("is_new OR previous.is_new").select(
            *batch_df.columns,
            col("previous.observed_at").alias("previous_at"),
            col("previous.update_id").alias("previous_update_id"),
            haversine_meters("previous.lat", "previous.lon", "lat", "lon").alias(
                "meters"
            ),
        )
        self.steps.merge(changed_df)
