"""Readers and writers for GeoJSON layers.

A layer is written as a directory of files. Each file is a complete FeatureCollection with one feature per
line, so no task holds a collection in memory and a layer of any size can be read back in parallel.
The files keep Spark's part-file names, and an index lists them for viewers that cannot list a directory.
"""

import json
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    isnotnull,
    lag,
    lead,
    lit,
    ltrim,
    octet_length,
    posexplode,
    regexp_replace,
    struct,
    to_json,
    when,
)

from mastgrid.functions.binding import with_pushdown_barrier, let
from mastgrid.functions.geometry import build_rings
from mastgrid.functions.json_values import allow_duplicate_json_keys
from mastgrid.operators.skew import repartition_fixed
from mastgrid.scratch import write_and_count
from mastgrid.sources import files
from mastgrid.sources.tables import create_local_df

POINT = "array<double>"
POLYGON = "array<array<array<double>>>"

COORDINATE_DECIMALS = 9

# About 8 MB of polygons, which a browser loads comfortably.
FEATURES_PER_FILE = 25_000

# JSON Lines index with the name and size in bytes of each file in the layer.
INDEX_FILE = "_index.jsonl"

# GeoJSON crs member for WGS 84 longitude/latitude.
_CRS = {"type": "name", "properties": {"name": "urn:ogc:def:crs:OGC:1.3:CRS84"}}
_KEEP_NULLS = {"ignoreNullFields": "false"}
_FEATURE_START = '{"type":"Feature",'
CLOSING = "]}"

# Files are read in splits of about this size, aligned to the delimiter between consecutive feature lines.
PIECE_BYTES = 1 << 20
_SEAM = b"},\n{"


def to_geojson_geometry(layer: DataFrame) -> Column:
    """Convert ``geom`` to a GeoJSON geometry struct, unless it already is one. Non-finite points become null."""

    def position_sql(x: str, y: str) -> str:
        return f"array({_round_degrees_sql(x)}, {_round_degrees_sql(y)})"

    geom_fields = layer.schema["geom"].dataType.names
    if "coordinates" in geom_fields:
        return col("geom")
    if "rings" in geom_fields:
        geometry_type = "Polygon"
        has_geometry = isnotnull("geom")
        coordinates = build_rings("geom", position_sql)
    else:
        geometry_type = "Point"
        has_geometry = expr("greatest(abs(geom.x), abs(geom.y)) < double('Infinity')")
        coordinates = expr(position_sql("geom.x", "geom.y"))
    return when(
        has_geometry,
        struct(lit(geometry_type).alias("type"), coordinates.alias("coordinates")),
    )


def with_geometry_json(layer: DataFrame) -> DataFrame:
    """Replace ``geom`` with its GeoJSON string, so it is serialized only once when a row yields several features."""
    return layer.withColumn(
        "geom", with_pushdown_barrier(to_json(to_geojson_geometry(layer), _KEEP_NULLS))
    )


def feature_of(layer: DataFrame) -> Column:
    """Serialize each row as a GeoJSON Feature. Every column except ``geom`` becomes a property, even if null."""
    properties = struct(*(f"`{name}`" for name in layer.columns if name != "geom"))
    if dict(layer.dtypes)["geom"] == "string":
        prefix = (
            lit(f'{_FEATURE_START}"geometry":'),
            coalesce("geom", lit("null")),
            lit(',"properties":'),
        )
        return concat(*prefix, to_json(properties, _KEEP_NULLS), lit("}"))
    feature = struct(
        lit("Feature").alias("type"),
        to_geojson_geometry(layer).alias("geometry"),
        properties.alias("properties"),
    )
    return to_json(feature, _KEEP_NULLS)


def build_collection_header(name: str | None = None) -> str:
    """Return FeatureCollection JSON up to the first feature, with ``name`` and ``crs`` members if a name is given."""
    members = {
        "type": "FeatureCollection",
        **({"name": name, "crs": _CRS} if name else {}),
        "features": [],
    }
    return json.dumps(members, separators=(",", ":")).removesuffix(CLOSING)


def write_layer(layer: DataFrame, folder: str, name: str | None = None) -> int:
    """Overwrite a directory with the layer's files and their index, and return the feature count.

    No shuffle is needed: each partition is written as files of up to :data:`FEATURES_PER_FILE` features.
    """
    spark = layer.sparkSession
    header = build_collection_header(name)
    with files.replacing(spark, folder) as staging_dir:

        def write_features(features: DataFrame) -> None:
            lines_df = _wrap_in_collections(features, header, FEATURES_PER_FILE)
            files.save(
                lines_df, staging_dir, "text", maxRecordsPerFile=FEATURES_PER_FILE + 2
            )

        feature_count = write_and_count(
            layer.select(feature_of(layer).alias("value")), write_features
        )
        if feature_count == 0:
            # With zero partitions no task emits a collection and Spark leaves one empty file, so make it valid GeoJSON.
            files.write_text(
                spark,
                f"{staging_dir}/{files.list_names(spark, staging_dir)[0]}",
                header + CLOSING,
            )
        index_entry = struct(
            col("_metadata.file_name").alias("file"), col("length").alias("bytes")
        )
        files.write_single_file(
            spark.read.format("binaryFile")
            .load(staging_dir)
            .select(to_json(index_entry)),
            f"{staging_dir}/{INDEX_FILE}",
        )
    return feature_count


def write_layer_file(layer: DataFrame, path: str, name: str | None = None) -> None:
    """Overwrite one file with the whole layer. Streams through a single task, so it suits regional, not global, data."""
    features = layer.select(feature_of(layer).alias("value")).repartition(1)
    files.write_single_file(
        _wrap_in_collections(features, build_collection_header(name), sys.maxsize), path
    )


def write_sharded_layer(
    layer: DataFrame, folder: str, shard_by: Sequence[str], order_by: str
) -> None:
    """Overwrite a directory with exactly one collection per ``shard_by`` value, each in its own partition directory.

    ``order_by`` must be unique within a shard. Features are serialized before the shuffle, so the task for a
    large shard only has to sort them on disk and stream them to the file.
    """
    features = layer.select(
        *shard_by, order_by, feature_of(layer.drop(*shard_by)).alias("feature")
    )
    shard_window = Window.partitionBy(*shard_by).orderBy(order_by)
    prefix = when(
        lag(order_by).over(shard_window).isNull(), build_collection_header() + "\n"
    ).otherwise(",")
    suffix = when(lead(order_by).over(shard_window).isNull(), "\n" + CLOSING).otherwise(
        ""
    )
    lines_df = repartition_fixed(features, *shard_by).select(
        *shard_by, order_by, concat(prefix, "feature", suffix).alias("value")
    )
    sorted_df = lines_df.sortWithinPartitions(*shard_by, order_by).drop(order_by)
    files.replace(
        sorted_df, folder, "text", partitionBy=list(shard_by), maxRecordsPerFile=0
    )


def read_layer(
    spark: SparkSession,
    folder: str,
    properties: str,
    coordinates: str | None = None,
    shard_by: Sequence[str] = (),
) -> DataFrame:
    """Read a layer written by this module, with one column per field of the ``properties`` schema.

    Passing ``coordinates`` (:data:`POINT` or :data:`POLYGON`) adds ``geometry_type`` and ``coordinates``
    columns. ``location`` is the feature's source file, and ``shard_by`` names any integer partition columns.
    """
    lines_df = spark.read.text(folder)
    schema = f"properties struct<{properties}>"
    columns = [col("feature.properties.*")]
    if coordinates:
        schema += f", geometry struct<type: string, coordinates: {coordinates}>"
        columns += [
            col("feature.geometry.type").alias("geometry_type"),
            col("feature.geometry.coordinates"),
        ]
    feature_json = ltrim("value", lit(","))
    features = lines_df.where(feature_json.startswith(_FEATURE_START)).select(
        "*",
        col("_metadata.file_path").alias("location"),
        with_pushdown_barrier(
            from_json(feature_json, schema, {"mode": "FAILFAST"})
        ).alias("feature"),
    )
    # An empty layer has no partition directories, so Spark cannot discover the shard columns.
    shard_cols = (
        name if name in lines_df.columns else lit(None).cast("int").alias(name)
        for name in shard_by
    )
    return features.select(*columns, "location", *shard_cols)


def read_layer_files(spark: SparkSession, folder: str, layer: str) -> DataFrame:
    """Recursively read arbitrary GeoJSON files as rows of ``file_id`` (the path), ``layer`` and ``body``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    contents_df = files_df.select(
        col("_metadata.file_path").alias("file_id"), col("content").cast("string")
    )
    # Spark's scan skips empty files, so add them back for validation to report.
    uris_df = create_local_df(
        spark, [(path,) for path in files_df.inputFiles()], "uri string"
    )
    paths_df = uris_df.select(
        regexp_replace("uri", r"^(\w+):///", "$1:/").alias("file_id")
    )
    empty_files_df = paths_df.join(
        contents_df.select("file_id"), "file_id", "left_anti"
    ).withColumn("content", lit(""))
    return contents_df.union(empty_files_df).select(
        "file_id", lit(layer).alias("layer"), col("content").alias("body")
    )


def read_file_splits(paths_df: DataFrame, folder: str) -> DataFrame:
    """Read the file at each ``path`` under ``folder`` as rows of ``path`` and ``body``, for :func:`parse_collections`.

    Tasks open the files directly, so the directory is never listed. A large file whose feature lines end with a
    comma is split into several collections, and is valid if all of them are. Missing files produce no rows.
    """
    uri = files.to_pyarrow_uri(paths_df.sparkSession, folder)
    split_bytes = PIECE_BYTES

    @arrow_udf("bigint")
    def get_file_sizes(paths: pa.Array) -> pa.Array:
        fs, root = FileSystem.from_uri(uri)
        file_infos = fs.get_file_info([f"{root}/{path}" for path in paths.to_pylist()])
        return pa.array([info.size for info in file_infos], pa.int64())

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            paths, bodies, buffered_bytes = [], [], 0
            for row_number, split in enumerate(batch.to_pylist(), 1):
                with fs.open_input_file(f"{root}/{split['path']}") as file:
                    bodies.append(_read_split(file, split["start"], split_bytes))
                paths.append(split["path"])
                buffered_bytes += len(bodies[-1])
                if buffered_bytes >= split_bytes or row_number == len(batch):
                    yield pa.record_batch({"path": paths, "body": bodies})
                    paths, bodies, buffered_bytes = [], [], 0

    sizes_df = paths_df.select(
        "path", with_pushdown_barrier(get_file_sizes("path")).alias("bytes")
    ).where(isnotnull("bytes"))
    offsets_df = sizes_df.selectExpr(
        "path",
        f"explode(sequence(0L, greatest(bytes - 1, 0L), {split_bytes}L)) AS start",
    )
    splits_df = repartition_fixed(offsets_df, "path", "start").mapInArrow(
        read_splits, "path string, body binary"
    )
    return splits_df.withColumn("body", col("body").cast("string"))


def parse_collections(
    layer_files: DataFrame, feature_schema: str | None = None
) -> DataFrame:
    """Parse ``body`` into ``features``, an array of ``struct<geometry, properties>`` with both fields as variants.

    The result is null unless the body is a single valid JSON FeatureCollection whose ``features`` is a list of objects.
    A null or missing list is treated as empty, and the last value of a duplicate key is used. Each feature is parsed
    into its own variant, so the variant size limit does not cap the file size. With ``feature_schema``, the whole
    body is still validated, but only the listed feature members are extracted, and they must match that schema.
    """
    allow_duplicate_json_keys(layer_files.sparkSession)
    result_type = (
        f"array<struct<{feature_schema or 'geometry: variant, properties: variant'}>>"
    )
    passthrough_cols = [name for name in layer_files.columns if name != "body"]

    # The parser ignores trailing content, so append a sentinel that is only reached if the body is one complete value.
    wrapped_body = expr(
        """concat('{"values":[', body, ',{"end_of_body":"', octet_length(body), '"}]}')"""
    )
    feature_type = f"struct<{feature_schema}>" if feature_schema else "variant"
    schema = f"values array<struct<type: string, features: array<{feature_type}>, end_of_body: string>>, fault string"
    strict_options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "fault",
    }
    is_collection = """
        parsed.fault IS NULL AND size(parsed.values) = 2 AND get(parsed.values, 0).type = 'FeatureCollection'
        AND get(parsed.values, 1).end_of_body = string(bytes)"""
    features_sql = (
        f"try_cast(coalesce(get(parsed.values, 0).features, array()) AS {result_type})"
    )
    valid_features_sql = let(
        "listed",
        features_sql,
        "IF(forall(listed, feature -> feature IS NOT NULL), listed, NULL)",
    )
    parsed_df = layer_files.select(
        *passthrough_cols,
        octet_length("body").alias("bytes"),
        with_pushdown_barrier(from_json(wrapped_body, schema, strict_options)).alias(
            "parsed"
        ),
    )
    return parsed_df.select(
        *passthrough_cols,
        with_pushdown_barrier(
            expr(f"IF({is_collection}, {valid_features_sql}, NULL)")
        ).alias("features"),
    )


def layer_features(layer_files: DataFrame) -> DataFrame:
    """Explode the parseable files into one row per feature: 1-based ``feature_no``, ``geometry`` and ``properties``."""
    collections_df = parse_collections(layer_files)
    passthrough_cols = collections_df.columns[:-1]
    exploded_df = collections_df.select(*passthrough_cols, posexplode("features"))
    return exploded_df.select(
        *passthrough_cols, (col("pos") + 1).alias("feature_no"), "col.*"
    )


def _read_split(file: pa.NativeFile, start: int, length: int) -> bytes:
    """Read from the first feature delimiter in a byte range to the first one after it, wrapped as a collection.

    The first split keeps the file's own header, and the last split keeps its footer.
    """
    header = build_collection_header().encode()
    footer = CLOSING.encode()
    file.seek(start)
    buffer = file.read(min(length + len(_SEAM) - 1, file.size() - start))
    if start and _SEAM not in buffer:
        return header + footer
    while (end := buffer.find(_SEAM, length)) < 0 and (
        chunk := file.read(max(len(buffer) - length, 1 << 10))
    ):
        buffer += chunk
    begin = buffer.index(_SEAM) + len(_SEAM) - 1 if start else 0
    return (header if start else b"") + (
        buffer[begin:] if end < 0 else buffer[begin : end + 1] + footer
    )


def _round_degrees_sql(degrees: str) -> str:
    """Build SQL that rounds half away from zero. Much faster than ``round``, which converts through strings."""
    scale = f"1e{COORDINATE_DECIMALS}"
    scaled_int = f"bigint({degrees} * {scale} + signum({degrees}) / 2)"
    return f"IF(abs({degrees}) < 1e6, {scaled_int} / {scale}, {degrees})"


def _wrap_in_collections(
    features: DataFrame, header: str, max_features: int
) -> DataFrame:
    """Wrap each partition's features in FeatureCollections, returning one row per output line."""

    def wrap_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in _iter_collection_lines(
            header, (batch["value"] for batch in batches), max_features
        ):
            yield pa.record_batch({"value": lines.cast(pa.string())})

    return features.mapInArrow(wrap_partition, "value string")


def _iter_collection_lines(
    header: str, batches: Iterator[pa.Array], max_features: int
) -> Iterator[pa.Array]:
    """Yield the lines of collections of ``max_features`` (fewer in the last), each with a header and a footer line."""
    yield pa.array([header])
    num_written = 0
    for features in batches:
        while len(features):
            if num_written == max_features:
                yield pa.array([CLOSING, header])
                num_written = 0
            chunk = features[: max_features - num_written if num_written else 1]
            yield pc.utf8_replace_slice(chunk, 0, 0, "," if num_written else "")
            features = features[len(chunk) :]
            num_written = num_written + len(chunk)
    yield pa.array([CLOSING])
