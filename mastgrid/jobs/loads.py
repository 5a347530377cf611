"""Load source files into warehouse tables."""

import logging
from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, size, when

from mastgrid.functions.binding import with_pushdown_barrier
from mastgrid.functions.geometry import BOUNDS, polygon_from_rings, build_rings
from mastgrid.functions.radio import technology
from mastgrid.functions.wkb import POINT_CODE, POLYGON_CODE, rings_from_wkb, wkb_type
from mastgrid.operators.ordered import get_latest_records
from mastgrid.operators.skew import repartition_small_scan
from mastgrid.operators.tiles import ZONE, with_polygon_geometry, with_zone
from mastgrid.operators.towers import ensure_geometry, normalize_radio
from mastgrid.schemas import CELL_COLS, POSITION_COLS
from mastgrid.scratch import materialize, write_and_count
from mastgrid.session import run_concurrently
from mastgrid.sources import files
from mastgrid.sources.csv_files import CsvLayout, read_towers_csv
from mastgrid.sources.tables import read_tiles_parquet, table_path
from mastgrid.sources.tower_lines import parse_dump_lines, read_lines
from mastgrid.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TOWERS_TABLE = "towers.listings"
TILES_TABLE = "tiles.worldwide"
DUMP_TABLE = "towers.bulk_cells"


class TileImportResult(Enum):
    """The outcome of a speed tile import."""

    IMPORTED = "imported"
    FILE_MISSING = "skipped, because the file is missing"
    TABLE_EXISTS = "skipped, because the table exists"


class DumpIngestResult(NamedTuple):
    """The deduplicated cells and quarantined lines from the bulk dump."""

    cells: DataFrame
    quarantine: DataFrame


def load_towers(
    warehouse: Warehouse,
    csv_path: str,
    table: str = TOWERS_TABLE,
    layout: CsvLayout = CsvLayout(),
) -> int:
    """Overwrite a table with the typed tower CSV, adding ``geom`` and ``radio_norm``; return the row count.

    A missing file or an invalid value fails the load and leaves the table unchanged.
    """
    towers = normalize_radio(
        ensure_geometry(read_towers_csv(warehouse.spark, csv_path, layout))
    )
    count = write_and_count(towers, lambda df: warehouse.replace(table, df))
    log.info("Loaded %d towers into %s", count, table)
    return count


def import_tiles(
    warehouse: Warehouse, parquet_path: str | None, table: str = TILES_TABLE
) -> TileImportResult:
    """Import a speed tile release unless the file is missing or the table already exists.

    All source columns are preserved. Each row gets a polygon ``geom`` and a stable ``import_id``, which is also
    its ``tile_id`` if the file has none. A malformed polygon fails the import without creating the table.
    """
    if parquet_path is None or not files.exists(warehouse.spark, parquet_path):
        outcome = TileImportResult.FILE_MISSING
    elif warehouse.exists(table):
        outcome = TileImportResult.TABLE_EXISTS
    else:
        tiles = read_tiles_parquet(warehouse.spark, parquet_path)
        write_tiles(warehouse, with_polygon_geometry(tiles, strict=True), table)
        outcome = TileImportResult.IMPORTED
    log.info("Speed tiles from %s into %s: %s", parquet_path, table, outcome.value)
    return outcome


def write_tiles(warehouse: Warehouse, tiles: DataFrame, table: str) -> DataFrame:
    """Overwrite a table with ``tiles``, partitioned by zone. The input must have a polygon ``geom`` column."""
    return warehouse.replace(table, with_zone(tiles), partition_by=[ZONE])


def import_wkb_table(
    warehouse: Warehouse, parquet_path: str, table: str, default_type: int = POINT_CODE
) -> DataFrame:
    """Overwrite a table with a Parquet export, decoding its binary ``wkb_geometry`` column into ``geom``.

    Geometries must be all points or all polygons; a mix fails the import, and ``default_type`` applies if neither occurs.
    All rows and other columns are preserved. Undecodable values get a null ``geom``, and their count is logged.
    """
    source_df = repartition_small_scan(warehouse.spark.read.parquet(parquet_path))
    wkb_df = source_df.withColumnRenamed("wkb_geometry", "geom").withColumn(
        "geom", col("geom").cast("binary")
    )
    type_counts = (
        count_if(wkb_type("geom") == code) for code in (POINT_CODE, POLYGON_CODE)
    )
    geom_count, point_count, polygon_count = wkb_df.agg(
        F.count("geom"), *type_counts
    ).first()
    if point_count and polygon_count:
        raise ValueError(f"{parquet_path} holds both points and polygons")

    observation = Observation()
    readable_metric = F.count("geom").alias("readable")
    if polygon_count or not point_count and default_type == POLYGON_CODE:
        rings_df = wkb_df.withColumn(
            "geom", with_pushdown_barrier(rings_from_wkb("geom"))
        )
        polygons_df = rings_df.withColumn(
            "geom", with_pushdown_barrier(polygon_from_rings("geom"))
        )
        result_df = write_tiles(
            warehouse, polygons_df.observe(observation, readable_metric), table
        )
    else:
        result_df = warehouse.replace(
            table, ensure_geometry(wkb_df).observe(observation, readable_metric)
        )
    # Spark may drop the observation from a plan that has no rows.
    unreadable_count = geom_count - observation.get["readable"] if geom_count else 0
    log.info(
        "Imported %s; %d of its %d geometries are unreadable",
        table,
        unreadable_count,
        geom_count,
    )
    return result_df


def ingest_dump(
    warehouse: Warehouse, path: str, table: str = DUMP_TABLE
) -> DumpIngestResult:
    """Overwrite a table with the bulk dump, deduplicated to one row per cell and partitioned by ``mcc``.

    Each cell keeps its most recently updated line, with ties broken by the greatest ``csv_line``. Invalid lines
    are written to ``<table>_quarantine`` with a reason.
    """
    # Gzip is not splittable and is read by one task, so repartition before parsing and materialize to parse only once.
    lines = materialize(
        parse_dump_lines(repartition_small_scan(read_lines(warehouse.spark, path)))
    )
    valid_df = lines.where(isnull("fault")).drop("fault")
    cells = get_latest_records(
        valid_df, CELL_COLS, ["updated_at", "csv_line"], F.count("*").alias("listings")
    ).select(
        *CELL_COLS,
        *POSITION_COLS,
        "radio",
        technology().alias("technology"),
        "range_m",
        "samples",
        "created_at",
        "updated_at",
        "listings",
    )
    rejected_df = lines.where(isnotnull("fault")).selectExpr(
        "csv_line", "fault AS reason"
    )
    writers = (
        lambda: warehouse.replace(table, cells, partition_by=["mcc"]),
        lambda: warehouse.replace(f"{table}_quarantine", rejected_df),
    )
    return DumpIngestResult(*run_concurrently(warehouse.spark, writers))


def tile_import_once(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a dataset's tiles, verify that a second import is a no-op, and return their IDs and bounds."""
    warehouse = Warehouse.at(spark, output_dir)
    source_path = table_path(data_dir, "speed_tiles")
    import_tiles(warehouse, source_path)
    if import_tiles(warehouse, source_path) is not TileImportResult.TABLE_EXISTS:
        raise FileNotFoundError(f"No speed tiles were imported from {source_path}")
    bound_cols = (f"geom.{bound}" for bound in BOUNDS)
    ring_count = when(isnotnull("geom"), size(build_rings("geom"))).alias("rings")
    return warehouse.read(TILES_TABLE).select(
        "tile_id",
        "import_id",
        "quadkey",
        "avg_d_kbps",
        "avg_u_kbps",
        ring_count,
        *bound_cols,
    )
