"""Every stream against its plain SQL, with rows in random order, a replayed batch and restarts."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from mastgrid.scratch import get_checkpoint_dir
from mastgrid.sources import files
from mastgrid.sources.tables import read_table
from mastgrid.sql_terms import DISTINCT_TESTS_CTE, has_valid_position
from mastgrid.streaming import speeds, speeds_sql, towers, towers_sql
from mastgrid.streaming.runner import read_file_stream
from tests.support import make_arrow_table, assert_matches_sql

STREAMING_TABLES = ("tower_feed", "speed_tests")
NUM_BATCHES = 3

STREAMS = {
    towers.TowerState: (["tower_feed"], towers_sql.TOWER_STATE),
    towers.LiveTileCounts: (["tower_feed", "speed_tiles"], towers_sql.LIVE_TILE_COUNTS),
    towers.TowerMoves: (["tower_feed"], towers_sql.TOWER_MOVES),
    speeds.DailySpeedTiles: (["speed_tests"], speeds_sql.DAILY_SPEED_TILES),
    speeds.HourlyDistrictSpeeds: (
        ["speed_tests", "districts"],
        speeds_sql.HOURLY_DISTRICT_SPEEDS,
    ),
    speeds.NetworkSlumps: (["speed_tests"], speeds_sql.NETWORK_SLUMPS),
    speeds.ChangedCellTests: (
        ["tower_feed", "speed_tests"],
        speeds_sql.CHANGED_CELL_TESTS,
    ),
}


def write_input_batch(data_dir, folder, part):
    for name in STREAMING_TABLES:
        rows = pq.read_table(f"{data_dir}/{name}.parquet")
        pq.write_table(rows[part::NUM_BATCHES], folder / name / f"{part}.parquet")


def create_job(spark, job_class, data_dir, folder):
    def read(name):
        (folder / name).mkdir(exist_ok=True)
        return read_file_stream(spark, f"{folder}/{name}", name, files_per_batch=1)

    streams = {name: read(name) for name in STREAMING_TABLES}
    inputs = (
        streams[name] if name in streams else read_table(spark, data_dir, name)
        for name in STREAMS[job_class][0]
    )
    return job_class(*inputs, f"{folder}/job")


@pytest.mark.parametrize("job_class", STREAMS, ids=lambda job_class: job_class.__name__)
def test_nothing_is_lost_or_counted_twice(spark, awkward_data, tmp_path, job_class):
    def restarted():
        return create_job(spark, job_class, awkward_data, tmp_path)

    assert restarted().catch_up().collect() == []
    write_input_batch(awkward_data, tmp_path, 0)
    write_input_batch(awkward_data, tmp_path, 1)
    restarted().catch_up()
    # Without this record, the job looks as if it had died after writing the second batch's output.
    for record in ("1", ".1.crc"):
        (tmp_path / "job/checkpoint/commits" / record).unlink()
    write_input_batch(awkward_data, tmp_path, 2)
    job = restarted()
    scratch = files.list_names(spark, get_checkpoint_dir(spark))
    result = job.catch_up()
    assert files.list_names(spark, get_checkpoint_dir(spark)) == scratch
    assert not result.isEmpty()
    assert_matches_sql(result, awkward_data, STREAMS[job_class][1])


def test_tests_without_a_position_are_set_aside_once(spark, small_data, tmp_path):
    job = create_job(spark, speeds.DailySpeedTiles, small_data, tmp_path)
    for part in range(NUM_BATCHES):
        write_input_batch(small_data, tmp_path, part)
    assert_matches_sql(job.catch_up(), small_data, speeds_sql.DAILY_SPEED_TILES)
    sql = f"WITH {DISTINCT_TESTS_CTE} SELECT * FROM distinct_tests WHERE NOT {has_valid_position()}"
    assert_matches_sql(job.quarantine.read(), small_data, sql)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_a_batch_rewrites_only_the_alerts_of_the_days_around_it(
    spark, awkward_data, tmp_path
):
    job = create_job(spark, speeds.NetworkSlumps, awkward_data, tmp_path)

    def slump_at_midnight(day):
        moments = [
            (datetime(2024, 4, day - 1, 23), 900),
            (datetime(2024, 4, day), 100),
        ] * 3
        rows = (
            {"test_id": 10 * day + n, "tested_at": t, "d_kbps": kbps}
            for n, (t, kbps) in enumerate(moments)
        )
        tests = make_arrow_table(
            "speed_tests", ({**row, "mcc": 1, "mnc": 1} for row in rows)
        )
        pq.write_table(tests, tmp_path / "speed_tests" / f"{day}.parquet")
        return job.catch_up()

    early = set(slump_at_midnight(2).inputFiles())
    both = slump_at_midnight(12)
    assert early and early < set(both.inputFiles())
    assert sorted(row.period_start.day for row in both.collect()) == [2, 12]
