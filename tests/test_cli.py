import json
import shutil

import pytest

from mastgrid.cli import main
from mastgrid.jobs.harvest_sql import AREA_HARVEST
from mastgrid.plans.trends_sql import COUNTRY_SPEED_TRENDS
from mastgrid.schemas import DUMP_HEADER
from tests.jobs.inputs import write_gzip_dump, towers_csv
from tests.support import assert_matches_sql, fetch_sql_rows, list_visible_files


@pytest.fixture
def run(spark, small_data, tmp_path, capsys):
    def run_command(command):
        main([arg.format(data=small_data, out=tmp_path) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_lists_shows_and_saves_reports(spark, run, small_data, tmp_path):
    assert "country_speed_trends" in run("reports")
    assert "growth_factor" in run("report country_speed_trends {data}")
    run("report country_speed_trends {data} {out}")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/reports/country_speed_trends"),
        small_data,
        COUNTRY_SPEED_TRENDS,
    )
    with pytest.raises(SystemExit, match="no report"):
        run("report nonsense {data}")


def test_connectivity_pipeline_writes_valid_layers(run, small_data, tmp_path):
    towers_csv(small_data, tmp_path / "towers.csv")
    run("import-tiles {data}/speed_tiles.parquet --warehouse {out}/tables")
    common_args = "--towers-csv {out}/towers.csv --warehouse {out}/tables --layers {out}/layers --region -60 13 -59 14"
    run(f"connectivity {common_args} --layer-names a b c")
    run(f"connectivity-raw-labels {common_args} --analysis-namespace raw")
    layer_files = list_visible_files(tmp_path / "layers")
    assert len({path.parent for path in layer_files}) == 5
    assert run("check-layers {out}/layers --rows 100").count("true") == len(layer_files)


def test_exports_and_publishes_custom_region(run, small_data, tmp_path):
    tiles_path = "{data}/speed_tiles.parquet"
    region_arg = "--region -61 12 -59.55 14"
    run(
        f"export-region {tiles_path} {{out}}/west --warehouse {{out}}/tables --single-files {region_arg}"
    )
    run(
        f"publish-maps {{out}}/maps --tiles-parquet {tiles_path} --towers-parquet {{data}}/towers.parquet {region_arg}"
    )
    exported, published = (
        json.loads((tmp_path / name).read_text())
        for name in ("west.geojson", "maps/1/speed_tiles.geojson")
    )
    assert 0 < len(exported["features"]) == len(published["features"])


def test_load_extract_and_export_commands_write_output(run, small_data, tmp_path):
    towers_csv(small_data, tmp_path / "towers.csv")
    write_gzip_dump(small_data, tmp_path / "dump.csv.gz", [DUMP_HEADER])
    run("load-towers {out}/towers.csv --warehouse {out}/done")
    run("ingest-dump {out}/dump.csv.gz --warehouse {out}/done")
    run("extract-tiles {data}/speed_tiles.parquet {out}/done/tiles")
    run("extract-towers {out}/dump.csv.gz {out}/done/extract")
    run("export-points {out}/done/towers/listings {out}/done/points --technology LTE")
    assert len(list((tmp_path / "done").rglob("_SUCCESS"))) == 6


def test_harvest_replays_call_log(run, small_data, tmp_path):
    input_args = (
        "--areas {data}/harvest_areas.parquet --call-log {data}/area_responses.parquet"
    )
    run(f"harvest {{out}}/csv --warehouse {{out}} {input_args}")
    csv_lines = [
        line
        for file in (tmp_path / "csv").glob("*.csv")
        for line in file.read_text().splitlines()[1:]
    ]
    assert sorted(csv_lines) == sorted(
        row[-1] for row in fetch_sql_rows(small_data, AREA_HARVEST)
    )


def test_stream_processes_backlog_and_requires_input_paths(run, small_data, tmp_path):
    (tmp_path / "feed").mkdir()
    shutil.copyfile(f"{small_data}/tower_feed.parquet", tmp_path / "feed/all.parquet")
    assert "deleted" in run("stream tower-state {out}/state --feed {out}/feed")
    with pytest.raises(SystemExit, match="speed_tiles"):
        run("stream tile-counts {out}/counts --feed {out}/feed")
