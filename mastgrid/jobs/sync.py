"""Sync stored tables with sources whose changes and corrections may arrive late or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, when

from mastgrid.functions.measures import all_not_null
from mastgrid.operators.feeds import (
    CELL_STATE_COLUMNS,
    FEED_ORDER_COLUMNS,
    UPDATES_SCHEMA,
    is_upsert,
    rejected_updates,
    standing_rows,
    valid_updates,
)
from mastgrid.operators.ordered import split_into_batches, get_latest_records
from mastgrid.schemas import (
    CELL_COLS,
    SPEED_HISTORY_SCHEMA,
    TOWER_FEED_SCHEMA,
    TOWERS_SCHEMA,
)
from mastgrid.scratch import new_scratch_path
from mastgrid.session import run_concurrently
from mastgrid.sources.tables import read_table, read_tables
from mastgrid.sources.versioned import VersionedTable


class TowerSync:
    """A table with one row per cell, initialized from a tower snapshot and updated from the change feed.

    A deleted cell leaves a tombstone, hidden from :meth:`current`, so that an older upsert cannot restore it.
    The result is therefore the same regardless of how the feed is batched, ordered or replayed.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self.cells = VersionedTable(
            spark,
            f"{base_dir}/cells",
            f"{UPDATES_SCHEMA}, listed boolean",
            _get_latest_state,
        )
        self.unnamed_towers = VersionedTable(
            spark, f"{base_dir}/towers_without_cell", TOWERS_SCHEMA
        )
        self.rejected_updates = VersionedTable(
            spark,
            f"{base_dir}/rejected_updates",
            f"{TOWER_FEED_SCHEMA}, reason string",
            _drop_duplicate_rows,
        )

    def start_from(self, towers: DataFrame) -> None:
        """Load each cell's most-sampled row, which any update overrides. Quarantine rows with an incomplete key."""
        keyed_df = towers.where(all_not_null(CELL_COLS)).select(
            *CELL_COLS, "samples", *CELL_STATE_COLUMNS
        )
        snapshot_df = get_latest_records(
            keyed_df, CELL_COLS, ["samples", "lat", "lon", "range_m", "radio"]
        ).selectExpr(
            *CELL_COLS,
            "CAST(NULL AS TIMESTAMP_NTZ) AS observed_at",
            "bigint(NULL) AS update_id",
            "'upsert' AS op",
            *CELL_STATE_COLUMNS,
            "true AS listed",
        )
        null_key_df = towers.where(~all_not_null(CELL_COLS))
        run_concurrently(
            self._spark,
            [
                lambda: self.unnamed_towers.replace(null_key_df),
                lambda: self.cells.replace(snapshot_df),
            ],
        )

    def apply(self, feed: DataFrame) -> None:
        """Merge a batch of the change feed and quarantine invalid updates."""
        updates_df = valid_updates(feed).withColumn("listed", lit(False))
        rejected_df = rejected_updates(feed)
        run_concurrently(
            self._spark,
            [
                lambda: self.rejected_updates.merge(rejected_df),
                lambda: self.cells.merge(updates_df),
            ],
        )

    def current(self) -> DataFrame:
        """Return the active cells, each with its ``origin``: ``kept``, ``updated`` or ``inserted``."""
        origin = (
            when(isnull("update_id"), "kept")
            .when(col("listed"), "updated")
            .otherwise("inserted")
        )
        active_df = self.cells.read().where(is_upsert())
        return active_df.select(
            *CELL_COLS,
            *CELL_STATE_COLUMNS,
            origin.alias("origin"),
            col("update_id").alias("last_update_id"),
        )


class SpeedHistory:
    """A table with the latest release for each quadkey and quarter, partitioned by quarter."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self.releases = VersionedTable(
            spark,
            f"{base_dir}/releases",
            SPEED_HISTORY_SCHEMA,
            standing_rows,
            "quarter_start",
        )
        self.quarantine = VersionedTable(
            spark,
            f"{base_dir}/without_quadkey",
            SPEED_HISTORY_SCHEMA,
            _drop_duplicate_rows,
        )

    def load(self, rows: DataFrame) -> None:
        """Upsert releases and corrections. Partitions for quarters absent from ``rows`` are not rewritten."""
        keyed_df = rows.where(isnotnull("quadkey"))
        null_key_df = rows.where(isnull("quadkey"))
        run_concurrently(
            self._spark,
            [
                lambda: self.quarantine.merge(null_key_df),
                lambda: self.releases.merge(keyed_df),
            ],
        )


def tower_sync_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Merge a dataset's change feed into its towers, batched by arrival time, and return the active cells."""
    towers, feed = read_tables(spark, data_dir, "towers", "tower_feed")
    sync = TowerSync(
        spark, f"{output_dir or new_scratch_path(spark, 'sync')}/towers/synced"
    )
    if sync.cells.version == 0:
        sync.start_from(towers)
    for batch in split_into_batches(feed, col("received_at"), num_batches):
        sync.apply(batch)
    return sync.current()


def quarterly_release_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Load a dataset's releases in delivery order and return the history table."""
    history = SpeedHistory(
        spark, f"{output_dir or new_scratch_path(spark, 'sync')}/tiles/history"
    )
    for batch in split_into_batches(
        read_table(spark, data_dir, "speed_history"), col("row_id"), num_batches
    ):
        history.load(batch)
    return history.releases.read().select(
        "quadkey",
        "quarter_start",
        "row_id",
        "released_at",
        "avg_d_kbps",
        "avg_u_kbps",
        "tests",
        "iso_country",
    )


def _get_latest_state(rows: DataFrame) -> DataFrame:
    latest_df = get_latest_records(
        rows, CELL_COLS, FEED_ORDER_COLUMNS, bool_or("listed").alias("ever_listed")
    )
    return latest_df.drop("listed").withColumnRenamed("ever_listed", "listed")


def _drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    return rows.distinct()
