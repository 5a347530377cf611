"""Mobile connectivity analytics on Apache Spark: cell towers, speed tiles and map layers."""

import argparse
import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from mastgrid.functions.radio import TECHNOLOGIES
from mastgrid.functions.styles import LAYER_STYLES
from mastgrid.jobs import connectivity, exports, extracts, harvest, loads, region_maps
from mastgrid.plans import layers
from mastgrid.regions import DEFAULT_COUNTRY, DEFAULT_REGION, BBox
from mastgrid.reports import discover_reports
from mastgrid.session import get_session
from mastgrid.sources import files
from mastgrid.sources.csv_files import CsvLayout
from mastgrid.sources.geojson import read_layer_files
from mastgrid.sources.tables import read_table, read_tiles_parquet, create_local_df
from mastgrid.sources.tower_service import LiveService, ReplayService
from mastgrid.sources.warehouse import Warehouse
from mastgrid.streaming import speeds, towers
from mastgrid.streaming.runner import read_file_stream

API_KEY_ENV_VAR = "TOWER_SERVICE_KEY"

# Each streaming job and the tables that it takes, in order. The feed and the tests come as streams.
_STREAMS = {
    "tower-state": (towers.TowerState, ["tower_feed"]),
    "tile-counts": (towers.LiveTileCounts, ["tower_feed", "speed_tiles"]),
    "tower-moves": (towers.TowerMoves, ["tower_feed"]),
    "speed-tiles": (speeds.DailySpeedTiles, ["speed_tests"]),
    "district-speeds": (speeds.HourlyDistrictSpeeds, ["speed_tests", "districts"]),
    "network-slumps": (speeds.NetworkSlumps, ["speed_tests"]),
    "changed-cell-tests": (speeds.ChangedCellTests, ["tower_feed", "speed_tests"]),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("mastgrid").setLevel(logging.INFO)
    if options.command == "reports":
        for name, report in discover_reports().items():
            print(f"{name:30} {inspect.getdoc(report).splitlines()[0]}")
    else:
        options.run(SparkSession.getActiveSession() or get_session(), options)


def _connectivity(spark: SparkSession, options: Namespace) -> None:
    """From a tower CSV and a speed release to eight analysis tables and three map layers for one region."""
    warehouse = Warehouse(spark, options.warehouse)
    connectivity.run_region(
        warehouse,
        options.towers_csv,
        options.tiles_parquet,
        *_get_region_settings(options),
    )


def _connectivity_raw_labels(spark: SparkSession, options: Namespace) -> None:
    """The regional job for any tower CSV with a header, with LTE taken from the raw label."""
    warehouse = Warehouse(spark, options.warehouse)
    read = warehouse.read if warehouse.exists(options.tiles_table) else spark.table
    tiles = read(options.tiles_table)
    connectivity.run_region_raw_labels(
        warehouse, options.towers_csv, tiles, *_get_region_settings(options)
    )


def _connectivity_worldwide(spark: SparkSession, options: Namespace) -> None:
    """The main job for all tiles on Earth. After a stop, run it again to go on."""
    inputs = options.towers_parquet, options.tiles_parquet
    connectivity.run_worldwide(
        Warehouse(spark, options.warehouse),
        *inputs,
        options.layers,
        _get_output_names(options),
    )


def _load_towers(spark: SparkSession, options: Namespace) -> None:
    """Load the tower CSV into a typed table."""
    loads.load_towers(
        Warehouse(spark, options.warehouse),
        options.input,
        options.table,
        _get_csv_layout(options),
    )


def _import_tiles(spark: SparkSession, options: Namespace) -> None:
    """Import a speed release from Parquet, unless its table exists."""
    loads.import_tiles(
        Warehouse(spark, options.warehouse), options.input, options.table
    )


def _import_wkb(spark: SparkSession, options: Namespace) -> None:
    """Import a Parquet table of towers or tiles whose geometry is binary WKB."""
    loads.import_wkb_table(
        Warehouse(spark, options.warehouse), options.input, options.table
    )


def _ingest_dump(spark: SparkSession, options: Namespace) -> None:
    """Turn the worldwide bulk CSV into a table with one row per cell."""
    loads.ingest_dump(Warehouse(spark, options.warehouse), options.input, options.table)


def _extract_tiles(spark: SparkSession, options: Namespace) -> None:
    """Save one country's rows of a speed release as Parquet."""
    country = DEFAULT_COUNTRY._replace(
        name=options.country[0], iso_code=options.country[1]
    )
    extracts.extract_tiles(
        spark,
        options.input,
        options.output or f"speed_tiles_{country.iso_code}.parquet",
        country,
    )


def _extract_towers(spark: SparkSession, options: Namespace) -> None:
    """Save one country's lines of the worldwide bulk CSV."""
    extracts.extract_towers(
        spark, options.input, options.output or f"towers_{options.mcc}.csv", options.mcc
    )


def _export_region(spark: SparkSession, options: Namespace) -> None:
    """Keep the tiles of a speed release that touch a region as a table, and export them as a GeoJSON layer."""
    files.validate_no_path_overlap(spark, options.input, options.output)
    tiles = read_tiles_parquet(spark, options.input)
    warehouse = Warehouse(spark, options.warehouse)
    region = BBox(*options.region)
    exports.export_region(
        tiles,
        warehouse,
        options.output,
        region,
        options.table,
        single_file=options.single_files,
    )


def _export_points(spark: SparkSession, options: Namespace) -> None:
    """Export the towers of a Parquet table as a GeoJSON point layer."""
    files.validate_no_path_overlap(spark, options.input, options.output)
    exports.export_tower_points(
        spark.read.parquet(options.input), options.output, options.technology
    )


def _publish_maps(spark: SparkSession, options: Namespace) -> None:
    """Publish the static map layers of some regions, each as one file, with an index."""
    tiles = read_tiles_parquet(spark, options.tiles_parquet)
    masts = spark.read.parquet(options.towers_parquet)
    for path in (options.tiles_parquet, options.towers_parquet):
        files.validate_no_path_overlap(spark, path, options.output)
    region_maps.publish_region_maps(
        _build_areas_df(spark, options), tiles, masts, options.output, options.layers
    )


def _check_layers(spark: SparkSession, options: Namespace) -> None:
    """Check a folder of GeoJSON files and show their first features."""
    found = read_layer_files(spark, options.input, options.layer)
    layers.validate_layer_files(found).orderBy("readable", "file_id").show(
        options.rows, truncate=False
    )
    layers.preview_features(found).orderBy("file_id", "feature_no").show(
        options.rows, truncate=False
    )


def _harvest(spark: SparkSession, options: Namespace) -> None:
    """Fetch all towers of some areas from the tower service. After a stop, run it again to go on."""
    areas = _build_areas_df(spark, options)
    if options.url:
        service = LiveService(
            options.url,
            os.environ.get(API_KEY_ENV_VAR, ""),
            options.call_log,
            options.connections,
        )
    else:
        service = ReplayService(spark.read.parquet(options.call_log))
    harvest.harvest_areas(
        areas,
        service,
        Warehouse(spark, options.warehouse),
        options.output,
        options.radio,
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a live table from the Parquet files that arrive in a folder."""
    job_class, tables = _STREAMS[options.name]
    arriving = {"tower_feed": options.feed, "speed_tests": options.tests}

    def read(table: str) -> DataFrame:
        folder = arriving.get(table, options.data)
        if folder is None:
            raise SystemExit(f"The stream {options.name} needs a folder for {table}")
        if table in arriving:
            return read_file_stream(spark, folder, table, options.files_per_batch)
        return read_table(spark, folder, table)

    job = job_class(*map(read, tables), options.output)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up().show(options.rows)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a report on a data set, and save its rows or show the first of them."""
    report = discover_reports().get(options.name)
    if report is None:
        raise SystemExit(
            f"There is no report {options.name}; the command 'reports' lists them"
        )
    rows = report(
        spark,
        options.data,
        **_filter_supported_kwargs(report, output_dir=options.output),
    )
    if options.output:
        files.replace(rows, f"{options.output}/reports/{options.name}")
    else:
        rows.show(options.rows)


def _build_areas_df(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.areas:
        return spark.read.parquet(options.areas)
    schema = "area_id bigint, lon_min double, lat_min double, lon_max double, lat_max double, radio string"
    return create_local_df(spark, [(1, *options.region, None)], schema)


def _filter_supported_kwargs(
    function: Callable, **arguments: object
) -> dict[str, object]:
    return {
        name: value
        for name, value in arguments.items()
        if name in inspect.signature(function).parameters
    }


def _get_output_names(options: Namespace) -> connectivity.Names:
    layer_names = dict(zip(connectivity.Names().layers, options.layer_names))
    tables = (
        options.towers_table,
        options.tiles_table,
        options.region_table,
        options.analysis_namespace,
    )
    return connectivity.Names(*tables, layer_names, options.single_files)


def _get_csv_layout(options: Namespace) -> CsvLayout:
    return CsvLayout(
        header=not getattr(options, "no_header", False), multiline=options.multiline
    )


def _get_region_settings(options: Namespace) -> tuple:
    return (
        options.layers,
        BBox(*options.region),
        _get_output_names(options),
        _get_csv_layout(options),
    )


def _build_option_parser(*flags: str, **settings: object) -> ArgumentParser:
    option = ArgumentParser(add_help=False)
    option.add_argument(*flags, **settings)
    return option


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("mastgrid", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], *options: ArgumentParser
    ) -> None:
        commands.add_parser(
            run.__name__.strip("_").replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            parents=options,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        ).set_defaults(run=run)

    def table(flag: str, default: str) -> ArgumentParser:
        return _build_option_parser(flag, default=default, help="namespace.table")

    names = connectivity.Names()
    source = _build_option_parser("input", help="file or folder to read")
    output = _build_option_parser("output", help="folder to write")
    optional_output = _build_option_parser("output", nargs="?", help="folder to write")
    warehouse = _build_option_parser(
        "--warehouse", required=True, help="folder of the tables"
    )
    towers_csv = _build_option_parser("--towers-csv", required=True)
    multiline = _build_option_parser(
        "--multiline",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )
    no_header = _build_option_parser(
        "--no-header", action="store_true", help="the CSV has no header"
    )
    rows = _build_option_parser("--rows", type=int, default=20, help="rows to show")
    sides = ("WEST", "SOUTH", "EAST", "NORTH")
    region = _build_option_parser(
        "--region",
        type=float,
        nargs=4,
        default=DEFAULT_REGION,
        metavar=sides,
        help="degrees",
    )
    areas = _build_option_parser(
        "--areas", help="Parquet table of areas, in place of --region"
    )
    parquet_inputs = _build_option_parser(
        "--towers-parquet", required=True
    ), _build_option_parser("--tiles-parquet", required=True)
    single_files = _build_option_parser(
        "--single-files",
        action="store_true",
        help="also write each layer as <name>.geojson",
    )
    outputs = (
        warehouse,
        _build_option_parser(
            "--layers", required=True, help="folder of the GeoJSON layers"
        ),
        table("--towers-table", names.towers),
        table("--tiles-table", names.tiles),
        table("--region-table", names.region_tiles),
        _build_option_parser(
            "--analysis-namespace",
            default=names.analysis,
            help="namespace of the analysis tables",
        ),
        _build_option_parser(
            "--layer-names",
            nargs=3,
            default=list(names.layers.values()),
            help="for all towers, LTE and 5G",
        ),
        single_files,
    )

    command(
        _connectivity,
        towers_csv,
        _build_option_parser("--tiles-parquet"),
        region,
        multiline,
        no_header,
        *outputs,
    )
    command(_connectivity_raw_labels, towers_csv, region, multiline, *outputs)
    command(_connectivity_worldwide, *parquet_inputs, *outputs)
    command(
        _load_towers,
        source,
        warehouse,
        table("--table", loads.TOWERS_TABLE),
        multiline,
        no_header,
    )
    command(_import_tiles, source, warehouse, table("--table", loads.TILES_TABLE))
    command(
        _import_wkb,
        source,
        _build_option_parser("table", help="namespace.table"),
        warehouse,
    )
    command(_ingest_dump, source, warehouse, table("--table", loads.DUMP_TABLE))
    country = _build_option_parser(
        "--country", nargs=2, default=DEFAULT_COUNTRY[:2], metavar=("NAME", "ISO_CODE")
    )
    command(_extract_tiles, source, optional_output, country)
    command(
        _extract_towers,
        source,
        optional_output,
        _build_option_parser("--mcc", type=int, default=DEFAULT_COUNTRY.mcc),
    )
    command(
        _export_region,
        source,
        output,
        warehouse,
        region,
        table("--table", exports.REGION_TABLE),
        single_files,
    )
    command(
        _export_points,
        source,
        output,
        _build_option_parser("--technology", choices=TECHNOLOGIES),
    )
    map_layers = _build_option_parser(
        "--layers", nargs="+", choices=region_maps.LAYERS, default=region_maps.LAYERS
    )
    command(_publish_maps, output, *parquet_inputs, areas, region, map_layers)
    command(
        _check_layers,
        source,
        _build_option_parser(
            "--layer", choices=[*LAYER_STYLES, "points"], default="all"
        ),
        rows,
    )
    command(
        _harvest,
        output,
        warehouse,
        _build_option_parser(
            "--call-log",
            required=True,
            help="Parquet log of the calls; without --url it is only replayed",
        ),
        _build_option_parser(
            "--url",
            help=f"base address of the live service; its key is read from ${API_KEY_ENV_VAR}",
        ),
        areas,
        region,
        _build_option_parser("--radio", help="the one raw label to ask for"),
        _build_option_parser(
            "--connections", type=int, default=4, help="tasks that call the service"
        ),
    )
    command(
        _stream,
        _build_option_parser("name", choices=_STREAMS),
        output,
        _build_option_parser("--feed", help="folder in which tower changes arrive"),
        _build_option_parser("--tests", help="folder in which speed tests arrive"),
        _build_option_parser("--data", help="data set with the tiles or districts"),
        _build_option_parser(
            "--every",
            help="keep running with this interval, such as '1 minute'; otherwise catch up and stop",
        ),
        _build_option_parser("--files-per-batch", type=int, default=1_000),
        rows,
    )
    command(
        _report,
        _build_option_parser("name"),
        _build_option_parser("data", help="folder of the data set"),
        optional_output,
        rows,
    )
    commands.add_parser("reports", help="List the reports.")
    return parser
