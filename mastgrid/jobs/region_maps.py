"""Publish static maps for many regions in one job, writing each layer to a single file with a fixed name."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from mastgrid.functions.geometry import rectangle
from mastgrid.functions.json_values import json_to_double, json_to_long
from mastgrid.functions.radio import BROADBAND, FIVE_G, LTE
from mastgrid.functions.sphere import has_valid_coordinates
from mastgrid.operators.containment import join_points_in_shapes, join_shapes_to_boxes
from mastgrid.operators.skew import repartition_fixed, sketch_hot_keys, is_hot_key
from mastgrid.operators.tiles import shaped
from mastgrid.operators.towers import with_point_geometry
from mastgrid.plans.connectivity import (
    ALL,
    count_column,
    distance_column,
    layer_columns,
    tile_connectivity,
)
from mastgrid.schemas import POSITION_COLS
from mastgrid.scratch import materialize_with_metrics, new_scratch_path
from mastgrid.sources import files
from mastgrid.sources.geojson import (
    CLOSING,
    build_collection_header,
    feature_of,
    parse_collections,
    read_file_splits,
    with_geometry_json,
)
from mastgrid.sources.tables import read_tables

POINTS, SPEEDS = "towers_points", "speed_tiles"
COUNT_LAYERS = {
    "towers_per_tile": ALL,
    "towers_per_tile_lte": LTE,
    "towers_per_tile_5g": FIVE_G,
}
LAYERS = (POINTS, SPEEDS, *COUNT_LAYERS)


def publish_region_maps(
    areas: DataFrame,
    tiles: DataFrame,
    towers: DataFrame,
    output_dir: str,
    layers: Sequence[str] = LAYERS,
) -> DataFrame:
    """Overwrite ``output_dir`` with one subdirectory of layers per area and an ``index.json`` listing all files.

    Areas whose minimum bounds are not below their maximums are skipped. Counts and distances include towers outside
    the region. Every file is read back before publishing, and the old maps are replaced only if all files are readable
    and all features have a geometry. Returns one row per file, with statistics computed from the read-back.
    """
    if not layers or set(layers) - set(LAYERS):
        raise ValueError(f"The layers must be some of {', '.join(LAYERS)}")
    spark, layers = areas.sparkSession, [layer for layer in LAYERS if layer in layers]
    bounds = (
        f"double({bound})" for bound in ("lon_min", "lat_min", "lon_max", "lat_max")
    )
    valid_areas = areas.where("lon_min < lon_max AND lat_min < lat_max")
    regions = valid_areas.select("area_id", rectangle(*bounds).alias("geom"))
    expected_files = _with_output_path(
        regions.select("area_id").distinct().withColumn("layer", explode(lit(layers)))
    )

    with files.replacing(spark, output_dir, always_draft=True) as staging_dir:
        _write_files(_build_features(regions, tiles, towers, layers), staging_dir)
        invalid_metric = count_if(expr("NOT coalesce(sound, false)"))
        report, num_invalid = materialize_with_metrics(
            expected_files.join(
                _validate_written_files(expected_files, staging_dir), "path", "left"
            ),
            invalid_metric,
        )
        if num_invalid:
            raise ValueError(
                f"{num_invalid} files in {staging_dir} are unreadable or have a feature without geometry"
            )
        entries = report.select(
            to_json(struct("area_id", "layer", "path", "features")).alias("value")
        )
        files.write_single_file(
            entries.repartition(1).mapInArrow(_to_json_array, "value string"),
            f"{staging_dir}/index.json",
        )
        files.write_text(spark, f"{staging_dir}/_SUCCESS", "")
    location = concat(lit(f"{files.qualify_path(spark, output_dir)}/"), "path").alias(
        "location"
    )
    return report.select(
        "area_id", "layer", "features", "towers", "mean_meters", "mean_kbps", location
    )


def region_map_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the five map layers for each area in a dataset and return per-file statistics."""
    tables = read_tables(spark, data_dir, "harvest_areas", "speed_tiles", "towers")
    return publish_region_maps(
        *tables, f"{output_dir or new_scratch_path(spark, 'export')}/maps"
    )


def _with_output_path(rows: DataFrame) -> DataFrame:
    subdir = when(col("layer").isin(*COUNT_LAYERS), "/data/").otherwise("/")
    return rows.withColumn(
        "path", concat(col("area_id").cast("string"), subdir, "layer", lit(".geojson"))
    )


def _build_features(
    regions: DataFrame, tiles: DataFrame, towers: DataFrame, layers: Sequence[str]
) -> DataFrame:
    """Return the output ``path`` and serialized ``feature`` of every feature, partitioned by path.

    Each tile is shuffled once, by region, and then serialized for every layer. Large regions are serialized
    before the shuffle instead, so that the task writing each of their files only has to sort and stream it.
    """
    # Add a placeholder row per region so that empty layers still produce a file.
    placeholders = regions.select("area_id", lit(True).alias("blank"))
    feature_dfs = []
    if POINTS in layers:
        points = join_points_in_shapes(
            regions,
            towers.where(has_valid_coordinates()).select(*POSITION_COLS, "radio"),
        )
        rows = with_point_geometry(points).unionByName(
            placeholders, allowMissingColumns=True
        )
        feature_dfs.append(
            repartition_fixed(_serialize_features(rows, [POINTS]), "path")
        )
    if tile_layers := [layer for layer in layers if layer != POINTS]:
        shapes, in_large_region = _build_region_tiles(
            regions, tiles, towers, tile_layers
        )
        outlines = shapes.withColumn(
            "geom", col("geom").dropFields("area", "centroid_x", "centroid_y")
        )
        rows = outlines.unionByName(placeholders, allowMissingColumns=True)
        feature_dfs.append(
            _serialize_features(
                with_geometry_json(
                    repartition_fixed(rows.where(~in_large_region), "area_id")
                ),
                tile_layers,
            )
        )
        feature_dfs.append(
            repartition_fixed(
                _serialize_features(
                    with_geometry_json(rows.where(in_large_region)), tile_layers
                ),
                "path",
            )
        )
    return reduce(DataFrame.union, feature_dfs)


def _build_region_tiles(
    regions: DataFrame, tiles: DataFrame, towers: DataFrame, layers: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return each region's tiles with their layer properties, and a predicate matching large (hot key) regions."""
    shapes = join_shapes_to_boxes(
        shaped(tiles).select("tile_id", "geom", "avg_d_kbps", "avg_u_kbps"), regions
    )
    hot_key_metric = sketch_hot_keys(["area_id"])
    if labels := [label for layer, label in COUNT_LAYERS.items() if layer in layers]:
        technologies = [label for label in labels if label != ALL]
        # tile_connectivity materializes its input eagerly, so region sizes are observed in the same pass.
        observation = Observation()
        observed = shapes.observe(observation, hot_key_metric.alias("largest"))
        shapes = tile_connectivity(
            observed, towers, technologies, technologies, keep=["area_id"]
        )
        hot_keys = observation.get["largest"]
    else:
        shapes, hot_keys = materialize_with_metrics(shapes, hot_key_metric)
    return shapes, is_hot_key(["area_id"], hot_keys)


def _serialize_features(rows: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Return the output ``path`` and GeoJSON ``feature`` per row and layer. The feature is null for ``blank`` rows."""
    properties = {POINTS: ["radio"], SPEEDS: ["tile_id", "avg_d_kbps", "avg_u_kbps"]}
    properties |= {layer: layer_columns(label) for layer, label in COUNT_LAYERS.items()}
    feature_cols = (
        when(
            isnull("blank"), feature_of(rows.select("geom", *properties[layer]))
        ).alias(f"_{layer}")
        for layer in layers
    )
    stack_args = ", ".join(f"'{layer}', _{layer}" for layer in layers)
    wide_df = rows.select("area_id", *feature_cols)
    long_df = wide_df.selectExpr(
        "area_id", f"stack({len(layers)}, {stack_args}) AS (layer, feature)"
    )
    return _with_output_path(long_df).select("path", col("feature").cast("binary"))


def _write_files(features: DataFrame, output_dir: str) -> None:
    """Stream features to one file per path. Task retries are idempotent: they write the same bytes to the same paths."""
    uri = files.to_pyarrow_uri(features.sparkSession, output_dir)
    header = build_collection_header().encode()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for path, chunks in groupby(
            _iter_chunks_by_path(batches), lambda chunk: chunk[0]
        ):
            fs.create_dir(f"{root}/{path.rpartition('/')[0]}")
            with fs.open_output_stream(f"{root}/{path}") as file:
                file.write(header)
                for i, text in enumerate(text for _, text in chunks if text):
                    file.write((b",\n" if i else b"\n") + text)
                file.write(f"\n{CLOSING}\n".encode())
        return iter(())

    sorted_df = features.sortWithinPartitions("path", "feature")
    sorted_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def _iter_chunks_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        non_null_counts = pc.cumulative_sum(
            batch["feature"].is_valid().cast(pa.int32())
        )
        offsets = pa.concat_arrays(
            [
                pa.array([0], pa.int32()),
                non_null_counts.take(pc.subtract(runs.run_ends, 1)),
            ]
        )
        chunks = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["feature"].drop_null()), b",\n"
        )
        yield from zip(runs.values.to_pylist(), chunks.to_pylist())


def _validate_written_files(expected_files: DataFrame, output_dir: str) -> DataFrame:
    """Read the files back and return, per ``path``, a validity flag (``sound``) and feature statistics."""
    count_cols = [*map(count_column, COUNT_LAYERS.values())]
    distance_cols = [*map(distance_column, BROADBAND)]
    speed_cols = ["avg_d_kbps", "avg_download_kbps"]
    properties_schema = ", ".join(
        f"{name}: variant" for name in (*count_cols, *distance_cols, *speed_cols)
    )
    feature_schema = (
        f"geometry: struct<type: string>, properties: struct<{properties_schema}>"
    )
    collections = parse_collections(
        read_file_splits(expected_files, output_dir), feature_schema
    )
    features = collections.select(
        "path",
        isnotnull("features").alias("readable"),
        explode_outer("features").alias("f"),
    )

    def coalesce_properties(names: Sequence[str]) -> Column:
        return coalesce(*(f"f.properties.{name}" for name in names))

    is_empty_or_has_geometry = isnull("f") | isnotnull("f.geometry.type")
    return features.groupBy("path").agg(
        bool_and(col("readable") & is_empty_or_has_geometry).alias("sound"),
        count("f").alias("features"),
        F.sum(json_to_long(coalesce_properties(count_cols))).alias("towers"),
        avg(json_to_double(coalesce_properties(distance_cols))).alias("mean_meters"),
        avg(json_to_double(coalesce_properties(speed_cols))).alias("mean_kbps"),
    )


def _to_json_array(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"value": ["["]})
    for i, batch in enumerate(batches):
        yield pa.record_batch(
            {"value": [("," if i else "") + "\n,".join(batch["value"].to_pylist())]}
        )
    yield pa.record_batch({"value": ["]"]})
