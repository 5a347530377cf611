"""Validate GeoJSON layers and derive their map display data.

Input rows have ``file_id``, ``layer`` and ``body`` columns, as stored in a dataset or as read from a
directory by :func:`mastgrid.sources.geojson.read_layer_files`. Malformed files never raise an error.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    is_variant_null,
    isnotnull,
    lit,
    nullif,
    trim,
    when,
)

from mastgrid.functions.json_values import (
    get_display_text,
    json_to_double,
    json_to_long,
    get_json_field,
)
from mastgrid.functions.styles import LAYER_STYLES, LayerStyle, classify_by_breaks
from mastgrid.functions.text import parse_double
from mastgrid.sources.geojson import layer_features, parse_collections
from mastgrid.sources.tables import read_table

_MISSING_VALUE_LABEL = "\N{EM DASH}"


def validate_layer_files(layer_files: DataFrame) -> DataFrame:
    """Report whether each file is ``readable`` and, if so, its feature counts in total and by geometry type."""

    def count_geometries(predicate: Callable[[Column], Column]) -> Column:
        return array_size(F.filter("features.geometry", predicate)).cast("bigint")

    return parse_collections(layer_files).select(
        "file_id",
        "layer",
        isnotnull("features").alias("readable"),
        array_size("features").cast("bigint").alias("features"),
        count_geometries(
            lambda geometry: geometry.isNull() | is_variant_null(geometry)
        ).alias("null_geometry"),
        count_geometries(
            lambda geometry: get_json_field(geometry, "type", "string") == "Point"
        ).alias("points"),
        count_geometries(
            lambda geometry: get_json_field(geometry, "type", "string") == "Polygon"
        ).alias("polygons"),
    )


def preview_features(layer_files: DataFrame, limit: int = 3) -> DataFrame:
    """Return the first ``limit`` features of each tile layer file. Values that are not JSON numbers become null."""
    speed_properties = ("avg_download_kbps", "avg_upload_kbps")
    return (
        _extract_tile_features(layer_files)
        .where(col("feature_no") <= limit)
        .select(
            "file_id",
            "feature_no",
            _tower_count().alias("towers"),
            *(
                json_to_double(get_json_field("properties", name)).alias(name)
                for name in speed_properties
            ),
        )
    )


def classify_features(layer_files: DataFrame) -> DataFrame:
    """Assign each tile feature a colour class and colour by tower count. A missing count defaults to 0."""
    features = _extract_tile_features(layer_files).withColumn(
        "towers", coalesce(_tower_count(), lit(0))
    )
    classified = features.withColumn(
        "color_class",
        _layer_style_value(
            lambda style: classify_by_breaks(col("towers"), style.breaks)
        ),
    )
    color = element_at(
        _layer_style_value(lambda style: lit(list(style.colors))), col("color_class")
    )
    return classified.select(
        "file_id", "feature_no", "towers", "color_class", color.alias("color")
    )


def label_features(layer_files: DataFrame) -> DataFrame:
    """Build the popup label for each tile feature, with one line per property."""
    return _extract_tile_features(layer_files).select(
        "file_id", "feature_no", _layer_style_value(_popup_label).alias("label")
    )


def extract_heatmap_points(
    layer_files: DataFrame, weight_by: str | None = "samples"
) -> DataFrame:
    """Extract ``lat``, ``lon`` and ``weight`` from each Point feature.

    The weight is the ``weight_by`` property if that parses as a non-zero number, and 1 otherwise.
    """
    weight = lit(1.0)
    if weight_by is not None:
        parsed_weight = parse_double(
            trim(get_json_field("properties", weight_by, "string"))
        )
        weight = coalesce(nullif(parsed_weight, lit(0.0)), weight)
    points = layer_features(layer_files).where(
        get_json_field("geometry", "type", "string") == "Point"
    )
    return points.select(
        "file_id",
        "feature_no",
        json_to_double(get_json_field("geometry", "coordinates[1]")).alias("lat"),
        json_to_double(get_json_field("geometry", "coordinates[0]")).alias("lon"),
        weight.alias("weight"),
    ).dropna(subset=["lat", "lon"])


def layer_qa_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each layer file is readable, along with its feature and null geometry counts."""
    return validate_layer_files(read_table(spark, data_dir, "layer_files"))


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three features of each tile layer file."""
    return preview_features(read_table(spark, data_dir, "layer_files"))


def layer_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tile's choropleth colour, based on its tower count."""
    return classify_features(read_table(spark, data_dir, "layer_files"))


def layer_popup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map popup label for each tile."""
    return label_features(read_table(spark, data_dir, "layer_files"))


def layer_heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted points for the heatmap."""
    return extract_heatmap_points(read_table(spark, data_dir, "layer_files"))


def _extract_tile_features(layer_files: DataFrame) -> DataFrame:
    return layer_features(layer_files.where(col("layer").isin(*LAYER_STYLES)))


def _layer_style_value(value: Callable[[LayerStyle], Column]) -> Column:
    return coalesce(
        *(
            when(col("layer") == name, value(style))
            for name, style in LAYER_STYLES.items()
        )
    )


def _tower_count() -> Column:
    return json_to_long(
        _layer_style_value(
            lambda style: get_json_field("properties", style.count_property)
        )
    )


def _popup_label(style: LayerStyle) -> Column:
    # One (caption, property name, default text) tuple per popup line.
    fields = [
        ("Tile", "tile_id", _MISSING_VALUE_LABEL),
        (
            f"{style.technology} Towers" if style.technology else "Towers",
            style.count_property,
            "0",
        ),
        ("Down (kbps)", "avg_download_kbps", _MISSING_VALUE_LABEL),
        ("Up (kbps)", "avg_upload_kbps", _MISSING_VALUE_LABEL),
    ]
    if style.technology:
        fields.append(
            (
                f"Nearest {style.technology} (m)",
                f"meters_to_nearest_{style.technology.lower()}",
                _MISSING_VALUE_LABEL,
            )
        )
    lines = (
        concat(
            lit(f"{caption}: "),
            coalesce(get_display_text("properties", name), lit(default)),
        )
        for caption, name, default in fields
    )
    return concat_ws("\n", *lines)
