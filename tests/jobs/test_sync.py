from datetime import date

import pytest
from pyspark.sql.functions import col

from mastgrid.jobs.sync import SpeedHistory, TowerSync
from mastgrid.jobs.sync_sql import TOWER_SYNC_MERGE
from mastgrid.jobs.tile_counts import TileCounts
from mastgrid.jobs.tile_counts_sql import TILE_COUNTS_REFRESH
from mastgrid.operators.ordered import split_into_batches
from mastgrid.plans.connectivity_sql import TOWERS_PER_TILE
from mastgrid.sources.tables import read_table, read_tables
from mastgrid.sources.versioned import VersionedTable
from mastgrid.sql_terms import HAS_CELL_KEY, LATEST_HISTORY_CTE, VALID_UPDATES_CTE
from tests.support import assert_matches_sql


def test_tower_sync_handles_out_of_order_and_replayed_batches(
    spark, awkward_data, tmp_path
):
    towers_df, feed_df = read_tables(spark, awkward_data, "towers", "tower_feed")
    oldest, middle, newest = split_into_batches(feed_df, col("observed_at"), 3)
    sync = TowerSync(spark, str(tmp_path))
    sync.start_from(towers_df)
    for batch in (newest, oldest, middle, oldest):
        sync.apply(batch)
    assert_matches_sql(sync.current(), awkward_data, TOWER_SYNC_MERGE)
    assert_matches_sql(
        sync.unnamed_towers.read(),
        awkward_data,
        f"SELECT * FROM towers WHERE NOT ({HAS_CELL_KEY})",
    )
    rejected_sql = f"WITH {VALID_UPDATES_CTE} SELECT * FROM tower_feed EXCEPT SELECT * FROM valid_updates"
    assert_matches_sql(
        sync.rejected_updates.read().drop("reason"), awkward_data, rejected_sql
    )


def test_history_load_rewrites_only_affected_partitions_and_keeps_latest_release(
    spark, awkward_data, tmp_path
):
    source_df = read_table(spark, awkward_data, "speed_history")
    history = SpeedHistory(spark, str(tmp_path))
    for batch in reversed(split_into_batches(source_df, col("released_at"), 4)):
        history.load(batch)
    files_before = set(history.releases.read().inputFiles())
    history.load(source_df.where(col("quarter_start") == date(2023, 1, 1)))
    assert {
        path.split("/")[-2]
        for path in files_before ^ set(history.releases.read().inputFiles())
    } == {"quarter_start=2023-01-01"}
    assert_matches_sql(
        history.releases.read(),
        awkward_data,
        f"WITH {LATEST_HISTORY_CTE} SELECT * FROM standing",
    )
    assert_matches_sql(
        history.quarantine.read(),
        awkward_data,
        "SELECT * FROM speed_history WHERE quadkey IS NULL",
    )


def test_incremental_counts_match_full_rebuild_after_failure_and_replay(
    spark, awkward_data, tmp_path, monkeypatch
):
    tiles_df, towers_df, feed_df = read_tables(
        spark, awkward_data, "speed_tiles", "towers", "tower_feed"
    )
    earlier_batch, later_batch = split_into_batches(feed_df, col("observed_at"), 2)
    tile_counts = TileCounts(str(tmp_path), tiles_df, towers_df)
    tile_counts.build()
    original_merge = VersionedTable.merge

    def fail_between_commits(table, *args, **kwargs):
        if table is tile_counts.cells:
            raise InterruptedError
        original_merge(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "merge", fail_between_commits)
        tile_counts.apply(earlier_batch)
    tile_counts.apply(later_batch)
    tile_counts.apply(earlier_batch)
    assert (
        tile_counts.apply(feed_df).where("towers_all != 0 OR towers_lte != 0").isEmpty()
    )
    rebuild_sql = f"""SELECT tile_id, coalesce(towers_after, towers_all) AS towers_all
                  FROM ({TOWERS_PER_TILE}) LEFT JOIN ({TILE_COUNTS_REFRESH}) USING (tile_id)"""
    assert_matches_sql(
        tile_counts.counts.read().select("tile_id", "towers_all"),
        awkward_data,
        rebuild_sql,
    )
