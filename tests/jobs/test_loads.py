import csv

import pytest
from pyspark.errors import AnalysisException

from mastgrid.jobs.extracts import extract_towers
from mastgrid.jobs.extracts_sql import COUNTRY_TOWER_EXTRACT
from mastgrid.jobs.loads import (
    DUMP_TABLE,
    TILES_TABLE,
    TOWERS_TABLE,
    TileImportResult,
    import_tiles,
    ingest_dump,
    load_towers,
    tile_import_once,
)
from mastgrid.jobs.loads_sql import (
    IMPORTED_TILE_BOUNDS,
    TOWER_CSV_LOAD,
    TOWER_DUMP_INGEST,
)
from mastgrid.schemas import DUMP_HEADER, TOWER_COLUMN_TYPES
from mastgrid.sources import files
from mastgrid.sources.csv_files import CsvLayout
from tests.jobs.inputs import write_gzip_dump, read_rows, towers_csv
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    box,
    fetch_sql_rows,
    table,
    wkt,
)


def test_tower_load_maps_columns_by_position_and_is_idempotent(
    warehouse, data, tmp_path
):
    source_path = towers_csv(data, tmp_path / "towers.csv")
    assert (
        load_towers(warehouse, source_path)
        == load_towers(warehouse, source_path)
        == len(read_rows(data, "towers"))
    )
    stored_df = warehouse.read(TOWERS_TABLE).selectExpr(
        *TOWER_COLUMN_TYPES, "geom.x AS geom_x", "geom.y AS geom_y", "geom.srid"
    )
    assert_matches_sql(stored_df, data, TOWER_CSV_LOAD)


# These lines are intentionally malformed.
@pytest.mark.parametrize("line", ["1,2" + "," * 15 + "x", "1,2,3", "1,2" + "," * 16])
def test_load_fails_on_malformed_line(warehouse, tmp_path, line):
    (tmp_path / "towers.csv").write_text(f"header\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        load_towers(warehouse, f"{tmp_path}/towers.csv")
    assert not warehouse.exists(TOWERS_TABLE)


def test_load_fails_on_missing_file(warehouse, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_towers(warehouse, f"{tmp_path}/absent.csv")


def test_load_supports_headerless_csv_with_multiline_field(warehouse, tmp_path):
    (tmp_path / "towers.csv").write_text('1,2,,,,,,,,,"two\nlines",,,,,,\n')
    load_towers(
        warehouse,
        f"{tmp_path}/towers.csv",
        layout=CsvLayout(header=False, multiline=True),
    )
    assert warehouse.read(TOWERS_TABLE).first().radio == "two\nlines"


def test_imported_tiles_have_bounds_and_stable_ids(spark, data, tmp_path):
    imported_df = tile_import_once(spark, data, str(tmp_path))
    assert_matches_sql(imported_df.drop("import_id"), data, IMPORTED_TILE_BOUNDS)
    rows = imported_df.collect()
    assert len({row.import_id for row in rows} - {None}) == len(rows)
    assert_same_rows(tile_import_once(spark, data, str(tmp_path)), rows)


def test_import_returns_status_and_generates_missing_tile_ids(
    spark, warehouse, tmp_path
):
    source_path = f"{tmp_path}/tiles"
    assert import_tiles(warehouse, source_path) is TileImportResult.FILE_MISSING
    table(spark, "speed_tiles", [{"tile": wkt(box(0, 0, 1, 1))}] * 2).drop(
        "tile_id"
    ).coalesce(1).write.parquet(source_path)
    assert [import_tiles(warehouse, source_path) for _ in range(2)] == [
        TileImportResult.IMPORTED,
        TileImportResult.TABLE_EXISTS,
    ]
    assert_same_rows(warehouse.read(TILES_TABLE).select("tile_id"), [(1,), (2,)])


def test_import_fails_on_malformed_polygon(spark, warehouse, tmp_path):
    # The WKT is intentionally truncated.
    table(
        spark, "speed_tiles", [{"tile_id": 1, "tile": "POLYGON((0 0, 1"}]
    ).write.parquet(f"{tmp_path}/tiles")
    with pytest.raises(Exception, match="Malformed polygon"):
        import_tiles(warehouse, f"{tmp_path}/tiles")
    assert not warehouse.exists(TILES_TABLE)


def test_every_dump_line_is_ingested_or_quarantined(spark, warehouse, data, tmp_path):
    cells_df, quarantine_df = ingest_dump(
        warehouse, write_gzip_dump(data, tmp_path / "dump.csv.gz")
    )
    assert_matches_sql(cells_df, data, TOWER_DUMP_INGEST)
    quarantined_count = quarantine_df.where("reason IS NOT NULL").count()
    assert sum(row.listings for row in cells_df.collect()) + quarantined_count == len(
        read_rows(data, "tower_dump")
    )
    assert "mcc=342" in files.list_names(spark, warehouse.path(DUMP_TABLE))


def test_country_extract_preserves_header_and_raw_values(spark, data, tmp_path):
    source_path = write_gzip_dump(data, tmp_path / "dump.csv.gz", [DUMP_HEADER])
    extract_towers(spark, source_path, f"{tmp_path}/extract", mcc=542)
    expected = fetch_sql_rows(data, COUNTRY_TOWER_EXTRACT)
    assert_same_rows(
        extract_towers(spark, source_path, f"{tmp_path}/extract"), expected
    )
    [output_file] = (tmp_path / "extract").glob("part-*.csv")
    header, *rows = csv.reader(output_file.read_text().splitlines())
    assert header == DUMP_HEADER.split(",")
    assert sorted(rows) == sorted([field or "" for field in row] for row in expected)
