"""Data quality checks for the tower and tile tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    expr,
    isnull,
    monotonically_increasing_id,
    when,
)

from mastgrid.functions.geometry import WKT_PREFIX, intersects_box
from mastgrid.functions.measures import all_not_null, total
from mastgrid.functions.radio import OTHER, technology_by_substring, technology
from mastgrid.functions.sphere import has_valid_coordinates, haversine_meters
from mastgrid.operators.nearest import with_nearest_distance
from mastgrid.operators.ordered import median_from_ranks, value_ranks
from mastgrid.operators.proximity import with_site_coordinates
from mastgrid.operators.skew import (
    sketch_hot_keys,
    salted_join,
    skew_join,
    join_group_summary,
)
from mastgrid.operators.tiles import with_polygon_geometry
from mastgrid.operators.towers import normalize_radio
from mastgrid.plans.networks import with_carrier_name
from mastgrid.regions import DEFAULT_COUNTRY, DEFAULT_REGION, BBox, Country
from mastgrid.schemas import CELL_COLS, NETWORK_COLS, POSITION_COLS
from mastgrid.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from mastgrid.sources.geojson import parse_collections
from mastgrid.sources.tables import read_table, read_tables
from mastgrid.sources.tower_lines import clean_dump_lines
from mastgrid.sources.warehouse import Warehouse

_LOCATION_AREA_KEYS = ["mcc", "mnc", "lac"]

# Cells with at most this many positions in either source have their positions compared pairwise.
_SMALL_POSITION_COUNT = 16


def audit_towers(towers: DataFrame, carriers: DataFrame) -> DataFrame:
    """Count the records failing each quality check and the redundant exact duplicates, per country code."""
    failure_conditions = {
        "no_position": ~all_not_null(POSITION_COLS),
        "bad_position": all_not_null(POSITION_COLS) & ~has_valid_coordinates(),
        "at_zero": expr("lat = 0 AND lon = 0"),
        "no_cell": ~all_not_null(CELL_COLS),
        "unknown_radio": technology() == OTHER,
        "unlisted_network": all_not_null(NETWORK_COLS) & isnull("carrier_name"),
    }
    row_count = col("count")
    return (
        with_carrier_name(towers.groupBy(*towers.columns).count(), carriers)
        .groupBy("mcc")
        .agg(
            F.sum(row_count).alias("towers"),
            *(
                total(when(condition, row_count)).alias(name)
                for name, condition in failure_conditions.items()
            ),
            F.sum(row_count - 1).alias("surplus_copies"),
        )
    )


def audit_tile_geometry(tiles: DataFrame) -> DataFrame:
    """Count tiles and tests per country and WKT parse status. Only ``rectangle`` and ``other_polygon`` are valid."""
    status = (
        when(isnull("tile") | (col("tile") == ""), "missing")
        .when(~col("tile").startswith(WKT_PREFIX), "wrong_prefix")
        .when(isnull("geom"), "malformed")
        .when(col("geom.is_rectangle"), "rectangle")
        .otherwise("other_polygon")
    )
    return (
        with_polygon_geometry(tiles)
        .groupBy("iso_country", status.alias("status"))
        .agg(
            count("*").alias("tiles"),
            total("tests").alias("tests"),
            F.min("tile_id").alias("first_tile_id"),
        )
    )


def count_rows_by_stage(
    towers: DataFrame,
    tiles: DataFrame,
    layer_files: DataFrame,
    country: Country = DEFAULT_COUNTRY,
    region: BBox = DEFAULT_REGION,
) -> DataFrame:
    """Return the ``row_count`` after each load and filter ``stage``, scanning each table once."""
    tower_counts = towers.agg(
        count("*").alias("towers"),
        count_if(has_valid_coordinates()).alias("towers_located"),
        count_if(col("mcc") == country.mcc).alias("towers_in_country"),
    )
    tile_counts = with_polygon_geometry(tiles).agg(
        count("*").alias("tiles"),
        count_if(col("iso_country") == country.iso_code).alias("tiles_in_country"),
        count("geom").alias("tiles_shaped"),
        count_if(intersects_box("geom", region)).alias("tiles_in_region"),
    )
    layer_counts = parse_collections(layer_files).agg(
        total(array_size("features")).alias("layer_features")
    )
    stage_counts = (tower_counts, tile_counts, layer_counts)
    return reduce(
        DataFrame.union,
        (df.unpivot([], df.columns, "stage", "row_count") for df in stage_counts),
    )


def find_misplaced_towers(
    towers: DataFrame, threshold_meters: float = 50_000, min_positions: int = 5
) -> DataFrame:
    """Return positions more than ``threshold_meters`` from the median position of their location area."""
    valid_towers = towers.where(
        all_not_null(_LOCATION_AREA_KEYS) & has_valid_coordinates()
    )
    positions = valid_towers.groupBy(*_LOCATION_AREA_KEYS, *POSITION_COLS).agg(
        count("*").alias("towers")
    )

    def compute_median_centres(area_positions: DataFrame) -> DataFrame:
        coordinates = area_positions.unpivot(
            _LOCATION_AREA_KEYS, POSITION_COLS, "axis", "degrees"
        )
        ranks = value_ranks(
            coordinates, [*_LOCATION_AREA_KEYS, "axis"], "degrees", slice_width=0.01
        )
        medians = (
            median_from_ranks(f"IF(axis = '{axis}', degrees, NULL)").alias(
                f"centre_{axis}"
            )
            for axis in POSITION_COLS
        )
        return (
            ranks.where(col("group_size") >= min_positions)
            .groupBy(*_LOCATION_AREA_KEYS)
            .agg(*medians)
        )

    distance = haversine_meters("lat", "lon", "centre_lat", "centre_lon")
    return (
        join_group_summary(positions, _LOCATION_AREA_KEYS, compute_median_centres)
        .where(distance > threshold_meters)
        .select(
            *_LOCATION_AREA_KEYS,
            *POSITION_COLS,
            "centre_lat",
            "centre_lon",
            distance.alias("meters"),
            "towers",
        )
    )


def reconcile_tower_sources(
    towers: DataFrame, dump_lines: DataFrame, tolerance_meters: float = 100
) -> DataFrame:
    """Report whether each cell is in the tower table, the bulk dump or both, and whether its positions match."""
    table_positions = towers.where(
        all_not_null(CELL_COLS) & has_valid_coordinates()
    ).selectExpr(*CELL_COLS, *POSITION_COLS, "true AS in_table")
    dump_positions = clean_dump_lines(dump_lines).selectExpr(
        *CELL_COLS, *POSITION_COLS, "false AS in_table"
    )
    positions = materialize(
        table_positions.union(dump_positions)
        .groupBy(*CELL_COLS, *POSITION_COLS)
        .agg(
            count_if("in_table").alias("table_rows"),
            count_if(~col("in_table")).alias("dump_lines"),
        )
    )
    cells = materialize(
        positions.groupBy(*CELL_COLS).agg(
            F.sum("table_rows").alias("table_rows"),
            F.sum("dump_lines").alias("dump_lines"),
            expr("bool_or(table_rows > 0 AND dump_lines > 0) AS coincide"),
            expr(
                "least(count_if(table_rows > 0), count_if(dump_lines > 0)) AS fewer_positions"
            ),
            expr(
                "count_if(table_rows > 0) <= count_if(dump_lines > 0) AS fewer_in_table"
            ),
        )
    )
    min_distances = _min_source_distances(
        positions, cells.where("fewer_positions > 0 AND NOT coincide")
    )
    status = (
        when(col("dump_lines") == 0, "only_table")
        .when(col("table_rows") == 0, "only_dump")
        .when(col("meters") > tolerance_meters, "moved")
        .otherwise("same")
    )
    return cells.join(min_distances, CELL_COLS, "left").select(
        *CELL_COLS,
        status.alias("status"),
        "table_rows",
        "dump_lines",
        expr("IF(coincide, 0D, meters) AS meters"),
    )


def compare_radio_rules(towers: DataFrame) -> DataFrame:
    """Return each raw radio label's record count and its technology under the default and substring rules."""
    label_counts = towers.groupBy("radio").agg(count("*").alias("towers"))
    return label_counts.withColumns(
        {"technology": technology(), "technology_loose": technology_by_substring()}
    )


def tower_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in the tower table by country."""
    return audit_towers(*read_tables(spark, data_dir, "towers", "carriers"))


def tile_geometry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many tiles and tests are excluded from the analyses by missing or invalid geometry."""
    return audit_tile_geometry(read_table(spark, data_dir, "speed_tiles"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts after each load and filter stage, for validating a run."""
    return count_rows_by_stage(
        *read_tables(spark, data_dir, "towers", "speed_tiles", "layer_files")
    )


def misplaced_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find towers far from the rest of their location area, such as those with swapped or zero coordinates."""
    return find_misplaced_towers(read_table(spark, data_dir, "towers"))


def tower_source_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the tower table with the bulk dump."""
    return reconcile_tower_sources(
        *read_tables(spark, data_dir, "towers", "tower_dump")
    )


def radio_normalization(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loose: bool = False,
) -> DataFrame:
    """Write the towers with normalized radio labels and return a comparison of the two normalization rules."""
    normalized = normalize_radio(read_table(spark, data_dir, "towers"), loose)
    return compare_radio_rules(
        Warehouse.at(spark, output_dir).replace("towers.normalized", normalized)
    )


def _min_source_distances(positions: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the minimum distance in ``meters`` between table and dump positions for each of the given cells."""
    small_cells = cells.where(col("fewer_positions") <= _SMALL_POSITION_COUNT).select(
        *CELL_COLS, "fewer_in_table"
    )
    tagged_positions = skew_join(positions, small_cells, CELL_COLS).selectExpr(
        *CELL_COLS, *POSITION_COLS, "(table_rows > 0) = fewer_in_table AS is_fewer"
    )
    tagged_positions, hot_keys = materialize_with_metrics(
        tagged_positions, sketch_hot_keys(CELL_COLS)
    )
    # For each cell, salt the source with more positions and replicate the smaller side across the salts.
    pairs = salted_join(
        tagged_positions.where("NOT is_fewer"),
        with_site_coordinates(tagged_positions.where("is_fewer").drop("is_fewer")),
        CELL_COLS,
        hot_keys,
    )
    distances = pairs.select(
        *CELL_COLS,
        haversine_meters("lat", "lon", "site_lat", "site_lon").alias("meters"),
    )

    # Cells with many positions in both sources would produce too many pairs, so use a nearest-neighbour search.
    large_cells = cells.where(col("fewer_positions") > _SMALL_POSITION_COUNT)
    indexed_cells, large_cell_count = materialize_with_count(
        large_cells.select(*CELL_COLS, monotonically_increasing_id().alias("cell_no"))
    )
    if large_cell_count:
        large_cell_positions = materialize(
            skew_join(positions, indexed_cells, CELL_COLS)
        )
        nearest_distances = with_nearest_distance(
            large_cell_positions.where("table_rows > 0"),
            large_cell_positions.where("dump_lines > 0"),
            "meters",
            group="cell_no",
        )
        distances = distances.union(nearest_distances.select(*CELL_COLS, "meters"))
    return distances.groupBy(*CELL_COLS).agg(F.min("meters").alias("meters"))
