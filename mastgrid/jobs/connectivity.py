"""The main ETL job: build analysis tables and map layers from towers and speed tiles.

There are three variants: regional from the tower CSV, regional from any CSV with raw radio labels, and
worldwide with checkpointing. Each computes all counts and distances once, and every table and layer is a
projection of that result.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from mastgrid.functions.geometry import WKT_PREFIX
from mastgrid.functions.radio import BROADBAND, FIVE_G, LTE
from mastgrid.jobs.exports import REGION_TABLE
from mastgrid.jobs.loads import (
    TILES_TABLE,
    TOWERS_TABLE,
    TileImportResult,
    import_tiles,
    load_towers,
    write_tiles,
)
from mastgrid.jobs.progress import RunCheckpoint
from mastgrid.operators.skew import repartition_small_scan
from mastgrid.operators.tiles import NO_ZONE, ZONE, filter_bbox, with_polygon_geometry
from mastgrid.plans.connectivity import (
    ALL,
    SPEEDS,
    centroids,
    count_column,
    distance_column,
    layer_columns,
    has_speed_overflow,
    tile_connectivity,
    tile_extent,
)
from mastgrid.regions import DEFAULT_REGION, BBox
from mastgrid.scratch import materialize, materialize_with_metrics
from mastgrid.session import run_concurrently
from mastgrid.sources import files
from mastgrid.sources.csv_files import CsvLayout, read_points_csv
from mastgrid.sources.geojson import read_layer, write_layer, write_layer_file
from mastgrid.sources.tables import read_tiles_parquet, table_path
from mastgrid.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Names:
    """Names of the job's output tables, analysis namespace and layers.

    Each layer is written to a directory of that name. With ``single_files`` it is also written to ``<name>.geojson``.
    """

    towers: str = TOWERS_TABLE
    tiles: str = TILES_TABLE
    region_tiles: str = REGION_TABLE
    analysis: str = "analysis"
    layers: Mapping[str, str] = field(
        default_factory=lambda: {
            ALL: "towers_per_tile",
            LTE: "towers_per_tile_lte",
            FIVE_G: "towers_per_tile_5g",
        }
    )
    single_files: bool = False


def run_region(
    warehouse: Warehouse,
    towers_csv: str,
    tiles_parquet: str | None,
    layers_dir: str,
    region: BBox = DEFAULT_REGION,
    names: Names = Names(),
    layout: CsvLayout = CsvLayout(),
) -> int | None:
    """Load the towers, import the tiles if they are missing, and rebuild eight tables and three layers.

    Returns the number of tiles in the region, or ``None`` if there is no tile table and only the towers
    were loaded.
    """
    load_tasks = (
        lambda: load_towers(warehouse, towers_csv, names.towers, layout),
        lambda: import_tiles(warehouse, tiles_parquet, names.tiles),
    )
    _, import_result = run_concurrently(warehouse.spark, load_tasks)
    if not warehouse.exists(names.tiles):
        log.warning("There is no table %s, so the analysis is skipped", names.tiles)
        return None
    tiles = warehouse.read(names.tiles)
    if import_result is not TileImportResult.IMPORTED:
        tiles = _backfill_geometry(warehouse, tiles, names)
    return _analyse_region(
        warehouse,
        warehouse.read(names.towers),
        tiles,
        layers_dir,
        region,
        names,
        raw=False,
    )


def run_region_raw_labels(
    warehouse: Warehouse,
    towers_csv: str,
    tiles: DataFrame,
    layers_dir: str,
    region: BBox = DEFAULT_REGION,
    names: Names = Names(),
    layout: CsvLayout = CsvLayout(),
) -> int:
    """Load any CSV with ``radio`` and a geometry or ``lon``, ``lat``, and rebuild five tables and two named layers.

    Only the exact label ``LTE`` counts as LTE, and 5G is not analysed. Returns the number of tiles.
    """
    towers = read_points_csv(warehouse.spark, towers_csv, layout)
    load_tasks = (
        lambda: warehouse.replace(names.towers, towers),
        lambda: _backfill_geometry(warehouse, tiles, names),
    )
    towers, tiles = run_concurrently(warehouse.spark, load_tasks)
    points = towers.selectExpr(
        "geom.y AS lat", "geom.x AS lon", "string(radio) AS radio"
    )
    return _analyse_region(
        warehouse, points, tiles, layers_dir, region, names, raw=True
    )


def run_worldwide(
    warehouse: Warehouse,
    towers_parquet: str,
    tiles_parquet: str,
    layers_dir: str,
    names: Names = Names(),
) -> int:
    """Rebuild the eight tables and three layers for all tiles; return the number of tiles without a geometry.

    An interrupted run resumes from its checkpoint: completed outputs are kept and the rest are rewritten.
    """
    spark = warehouse.spark
    fingerprints = [
        files.get_path_fingerprint(spark, path)
        for path in (towers_parquet, tiles_parquet)
    ]
    checkpoint = RunCheckpoint(
        spark,
        f"{warehouse.root}/{names.analysis}/_runs",
        repr([fingerprints, layers_dir, names]),
    )
    towers = spark.read.parquet(towers_parquet)
    tiles = read_tiles_parquet(spark, tiles_parquet)

    metrics_table = f"{names.analysis}.tile_connectivity"
    polygons = with_polygon_geometry(tiles)
    checkpoint.step(
        metrics_table,
        lambda: warehouse.replace(
            metrics_table,
            _compute_tile_metrics(polygons, towers, BROADBAND, "radio_norm"),
        ),
    )
    metrics_df = warehouse.read(metrics_table)
    writers = _build_output_writers(
        warehouse, metrics_df, layers_dir, names, BROADBAND, named_layers=False
    )
    run_concurrently(
        spark,
        [partial(checkpoint.step, name, write) for name, write in writers.items()],
    )
    checkpoint.finish()

    count, (input_count, overflow_count) = (
        metrics_df.count(),
        tiles.agg(F.count("*"), count_if(has_speed_overflow())).first(),
    )
    _log_summary(count, overflow_count, layers_dir)
    log.info("%d more tiles have no shape", input_count - count)
    return input_count - count


def build_analysis_tables(
    metrics_df: DataFrame, labels: Sequence[str]
) -> dict[str, DataFrame]:
    """Build the analysis tables, keyed by name: counts, centroids, and per-label counts, distances and summaries."""
    tables = {
        "towers_per_tile": metrics_df.select(*layer_columns(ALL)),
        "tile_centroids": centroids(metrics_df),
    }
    for label in labels:
        name = label.lower()
        distance_col = distance_column(label)
        summary = metrics_df.select(*layer_columns(label))
        tables[f"towers_per_tile_{name}"] = summary.drop(distance_col)
        tables[f"nearest_{name}_distance"] = summary.select(
            "tile_id", distance_col
        ).dropna()
        tables[f"tile_{name}_summary"] = summary
    return tables


def read_layers(
    spark: SparkSession,
    layers_dir: str,
    labels: Sequence[str] = BROADBAND,
    names: Names = Names(),
) -> DataFrame:
    """Read the exported layers back as one row per tile, for validation before publishing."""

    def read_label_layer(label: str) -> DataFrame:
        extra_fields = (
            [f"{name} decimal(12,2)" for name in SPEEDS]
            if label == ALL
            else [f"{distance_column(label)} double"]
        )
        properties_schema = ", ".join(
            ["tile_id bigint", f"{count_column(label)} bigint", *extra_fields]
        )
        return read_layer(
            spark, f"{layers_dir}/{names.layers[label]}", properties_schema
        )

    return _join_tables([read_label_layer(label) for label in (ALL, *labels)]).select(
        "tile_id", *_metric_columns(labels)
    )


def connectivity_etl_worldwide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the worldwide job on a dataset and return one row per tile from its output tables."""
    warehouse = Warehouse.at(spark, output_dir)
    input_paths = table_path(data_dir, "towers"), table_path(data_dir, "speed_tiles")
    run_worldwide(warehouse, *input_paths, f"{warehouse.root}/layers")
    tables = (
        "tile_centroids",
        "towers_per_tile",
        "tile_lte_summary",
        "tile_5g_summary",
    )
    return _join_tables(
        [warehouse.read(f"{Names.analysis}.{name}") for name in tables]
    ).selectExpr(
        "tile_id",
        "geom.x AS centroid_lon",
        "geom.y AS centroid_lat",
        *_metric_columns(BROADBAND),
    )


def _backfill_geometry(
    warehouse: Warehouse, tiles: DataFrame, names: Names
) -> DataFrame:
    """Return the tiles with missing polygons backfilled. Any backfill writes to a copy, leaving the source intact."""
    if "geom" in tiles.columns:
        candidates = (
            tiles.where(col(ZONE) == NO_ZONE) if ZONE in tiles.columns else tiles
        )
        if candidates.where(
            f"geom IS NULL AND startswith(tile, '{WKT_PREFIX}')"
        ).isEmpty():
            return tiles
    return write_tiles(
        warehouse,
        with_polygon_geometry(repartition_small_scan(tiles), strict=True),
        f"{names.tiles}_geometry",
    )


def _analyse_region(
    warehouse: Warehouse,
    towers: DataFrame,
    tiles: DataFrame,
    layers_dir: str,
    region: BBox,
    names: Names,
    raw: bool,
) -> int:
    labels, column = ([LTE], "radio") if raw else (BROADBAND, "radio_norm")
    agg_exprs = F.count("*"), count_if(has_speed_overflow()), *tile_extent()
    region_tiles, count, overflow_count, *extent = materialize_with_metrics(
        filter_bbox(tiles, region).drop(ZONE), *agg_exprs
    )
    tasks = (
        lambda: warehouse.replace(names.region_tiles, region_tiles.hint("rebalance")),
        lambda: materialize(
            _compute_tile_metrics(region_tiles, towers, labels, column, BBox(*extent))
        ),
    )
    _, metrics_df = run_concurrently(warehouse.spark, tasks)
    writers = _build_output_writers(
        warehouse, metrics_df, layers_dir, names, labels, named_layers=raw
    )
    run_concurrently(warehouse.spark, list(writers.values()))
    _log_summary(count, overflow_count, layers_dir)
    return count


def _compute_tile_metrics(
    tiles: DataFrame,
    towers: DataFrame,
    labels: Sequence[str],
    column: str,
    extent: BBox | None = None,
) -> DataFrame:
    metrics_df = tile_connectivity(
        tiles, towers, counts=labels, distances=labels, column=column, extent=extent
    )
    return metrics_df.select("geom", "tile_id", *_metric_columns(labels))


def _log_summary(count: int, overflow_count: int, layers_dir: str) -> None:
    log.info("Analysed %d tiles; the layers are in %s", count, layers_dir)
    if overflow_count:
        log.warning(
            "Tiles with a speed too large to store, which shows as null: %d",
            overflow_count,
        )


def _build_output_writers(
    warehouse: Warehouse,
    metrics_df: DataFrame,
    layers_dir: str,
    names: Names,
    labels: Sequence[str],
    named_layers: bool,
) -> dict[str, Callable[[], object]]:
    """Return a writer for each table and layer, keyed by name. The writers are independent of each other."""
    writers = {}
    for label in (ALL, *labels):
        layer = metrics_df.select("geom", *layer_columns(label))
        path = f"{layers_dir}/{names.layers[label]}"
        layer_name = names.layers[label] if named_layers else None
        writers[f"layer.{label}"] = partial(write_layer, layer, path, layer_name)
        if names.single_files:
            writers[f"file.{label}"] = partial(
                write_layer_file, layer, f"{path}.geojson", layer_name
            )
    for name, df in build_analysis_tables(metrics_df, labels).items():
        writers[f"{names.analysis}.{name}"] = partial(
            warehouse.replace, f"{names.analysis}.{name}", df
        )
    return writers


def _metric_columns(labels: Sequence[str]) -> list[str]:
    return [*map(count_column, (ALL, *labels)), *SPEEDS, *map(distance_column, labels)]


def _join_tables(tables: Sequence[DataFrame]) -> DataFrame:
    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right.drop(*set(left.columns) - {"tile_id"}), "tile_id")

    return reduce(join, tables)
