"""A sink for binary vector tiles (version 2 of the open MVT format) in a ``zoom/x/y.pbf`` directory layout.

Spark computes each feature's geometry commands and typed properties as columns. The tasks then encode them as
protobuf one Arrow batch at a time, and write one file per map tile.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from mastgrid.functions.binding import let
from mastgrid.functions.tile_units import EXTENT
from mastgrid.sources import files

INDEX_SCHEMA = (
    "zoom int, x int, y int, layers array<string>, features bigint, bytes bigint"
)

_TILE_COLS = ["zoom", "x", "y"]

# MVT protobuf field numbers, geometry types and commands. A command stores its repeat count above the low three bits.
_TILE_LAYER_FIELD = 3
_LAYER_NAME = 1
_LAYER_FEATURE = 2
_LAYER_KEY = 3
_LAYER_VALUE = 4
_LAYER_EXTENT = 5
_LAYER_VERSION = 15
_FEATURE_TAGS = 2
_FEATURE_TYPE = 3
_FEATURE_GEOMETRY = 4
_VALUE_STRING, _VALUE_SIGNED = 1, 6
_POINT, _POLYGON = 1, 3
_MOVE_TO = 1 | 1 << 3
_LINE_TO = 2
_CLOSE_PATH = 7 | 1 << 3


def encode_point(x: str, y: str) -> Column:
    """Encode a point in tile units as MVT geometry commands."""
    return expr(f"array({_MOVE_TO}L, {_zigzag_encode(x)}, {_zigzag_encode(y)})")


def encode_rectangle(left: str, top: str, width: str, height: str) -> Column:
    """Encode a rectangle in tile units as MVT geometry commands."""
    start = ", ".join(map(_zigzag_encode, (left, top)))
    sides = ", ".join(
        map(_zigzag_encode, (width, "0", "0", height, f"-({width})", "0"))
    )
    return expr(
        f"array({_MOVE_TO}L, {start}, {_LINE_TO | 3 << 3}L, {sides}, {_CLOSE_PATH}L)"
    )


def encode_polygon(rings: str) -> Column:
    """Encode open rings of integer ``x``, ``y`` tile units as MVT geometry commands. Vertices are delta-encoded."""
    cursor = f"""CASE WHEN i > 0 THEN ring[i - 1] WHEN ring_no > 0 THEN element_at({rings}[ring_no - 1], -1)
                   ELSE named_struct('x', 0L, 'y', 0L) END"""
    delta = f"{_zigzag_encode('p.x - pen.x')}, {_zigzag_encode('p.y - pen.y')}"
    vertex = let(
        "pen",
        cursor,
        f"IF(i = 0, array({_MOVE_TO}L, {delta}, {_LINE_TO} + 8L * (size(ring) - 1)), array({delta}))",
    )
    ring = f"array_append(flatten(transform(ring, (p, i) -> {vertex})), {_CLOSE_PATH}L)"
    return expr(f"flatten(transform({rings}, (ring, ring_no) -> {ring}))")


def to_tile_features(
    df: DataFrame, layer: str, commands: Column, properties: Sequence[str]
) -> DataFrame:
    """Convert map tile rows to the features that :func:`write_tiles` expects. Properties must be strings or integers."""
    dtypes = dict(df.dtypes)
    structs = (
        (
            f"struct('{name}' AS key, bigint(NULL) AS number, {name} AS text)"
            if dtypes[name] == "string"
            else f"struct('{name}' AS key, {_zigzag_encode(name)} AS number, string(NULL) AS text)"
        )
        for name in properties
    )
    non_null = expr(
        f"filter(array({', '.join(structs)}), p -> p.number IS NOT NULL OR p.text IS NOT NULL)"
    )
    return df.select(
        *_TILE_COLS,
        lit(layer).alias("layer"),
        commands.alias("commands"),
        non_null.alias("properties"),
    )


def write_tiles(features: DataFrame, output_dir: str) -> DataFrame:
    """Write one file per map tile to a new directory, then save and return the tile index.

    The tasks write the files directly. Retries are idempotent: they write the same bytes to the same paths.
    """
    spark = features.sparkSession
    uri = files.to_pyarrow_uri(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in _rebatch_by_tile(batches):
            index, payloads = _encode_tiles(batch)
            for tile, payload in zip(index.select(_TILE_COLS).to_pylist(), payloads):
                tile_dir = f"{root}/{tile['zoom']}/{tile['x']}"
                fs.create_dir(tile_dir)
                with fs.open_output_stream(f"{tile_dir}/{tile['y']}.pbf") as file:
                    file.write(payload.as_buffer())
            yield index

    sorted_df = features.repartition(*_TILE_COLS).sortWithinPartitions(
        *features.columns
    )
    sorted_df.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        f"{output_dir}/index"
    )
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{output_dir}/index")


def _zigzag_encode(number: str) -> str:
    return f"(shiftleft(bigint({number}), 1) ^ shiftright(bigint({number}), 63))"


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted features into batches that end on map tile boundaries."""
    pending = []
    for batch in batches:
        if last_tile_start := _get_run_offsets(batch, _TILE_COLS)[-2]:
            yield pa.concat_batches([*pending, batch.slice(0, last_tile_start)])
            pending = []
        pending.append(batch.slice(last_tile_start))
    if pending:
        yield pa.concat_batches(pending)


def _encode_tiles(features: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.Array]:
    """Return the index rows and the encoded bytes of the map tiles in a batch."""
    tile_offsets = _get_run_offsets(features, _TILE_COLS)
    layer_offsets = _get_run_offsets(features, [*_TILE_COLS, "layer"])
    layer_names = features["layer"].take(layer_offsets[:-1])
    tile_layer_offsets = np.searchsorted(layer_offsets, tile_offsets)

    keys, numbers, strings = features["properties"].flatten().flatten()
    property_offsets = _get_list_offsets(features["properties"])
    values = pc.coalesce(
        _block(_VALUE_STRING, strings),
        _encode_varint_field(_VALUE_SIGNED, numbers.fill_null(0).to_numpy()),
    )
    key_indices, key_tables = _dictionary_encode(
        keys, property_offsets[layer_offsets], _LAYER_KEY
    )
    value_indices, value_tables = _dictionary_encode(
        values, property_offsets[layer_offsets], _LAYER_VALUE
    )

    command_offsets = _get_list_offsets(features["commands"])
    encoded_features = _concat_elementwise(
        _block(
            _FEATURE_TAGS,
            _concat_by_offsets(
                _concat_elementwise(key_indices, value_indices), property_offsets
            ),
        ),
        _encode_varint_field(
            _FEATURE_TYPE, np.where(np.diff(command_offsets) == 3, _POINT, _POLYGON)
        ),
        _block(
            _FEATURE_GEOMETRY,
            _concat_by_offsets(
                _encode_varints(features["commands"].flatten().to_numpy()),
                command_offsets,
            ),
        ),
    )
    encoded_layers = _concat_elementwise(
        _encode_varint_field(_LAYER_VERSION, [2])[0],
        _block(_LAYER_NAME, layer_names),
        _concat_by_offsets(_block(_LAYER_FEATURE, encoded_features), layer_offsets),
        key_tables,
        value_tables,
        _encode_varint_field(_LAYER_EXTENT, [EXTENT])[0],
    )
    payloads = _concat_by_offsets(
        _block(_TILE_LAYER_FIELD, encoded_layers), tile_layer_offsets
    )
    metadata = (
        _to_list_array(layer_names, tile_layer_offsets),
        pa.array(np.diff(tile_offsets)),
        pc.binary_length(payloads).cast(pa.int64()),
    )
    index_columns = [*features.select(_TILE_COLS).take(tile_offsets[:-1]), *metadata]
    return (
        pa.record_batch(index_columns, [*_TILE_COLS, "layers", "features", "bytes"]),
        payloads,
    )


def _dictionary_encode(
    items: pa.Array, layer_offsets: np.ndarray, field: int
) -> tuple[pa.Array, pa.Array]:
    """Dictionary-encode items per layer. Return each item's varint index and each layer's encoded dictionary."""
    layer_ids = np.repeat(np.arange(len(layer_offsets) - 1), np.diff(layer_offsets))
    encoded = items.dictionary_encode()
    _, first_indices, inverse = np.unique(
        layer_ids << 32 | encoded.indices.to_numpy(),
        return_index=True,
        return_inverse=True,
    )
    sorted_indices = np.sort(first_indices)
    table_offsets = np.searchsorted(sorted_indices, layer_offsets)
    codes = (
        np.searchsorted(sorted_indices, first_indices)[inverse]
        - table_offsets[layer_ids]
    )
    return _encode_varints(codes), _concat_by_offsets(
        _block(field, items.take(sorted_indices)), table_offsets
    )


def _get_run_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of rows with equal keys, followed by the batch length."""
    key_changed = np.logical_or.reduce(
        [np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys]
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def _get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lists.offsets.to_numpy() - lists.offsets[0].as_py()


def _to_list_array(items: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def _concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(_to_list_array(parts, offsets), b"")


def _concat_elementwise(*parts: pa.Array | pa.Scalar | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _encode_varint_field(field: int, values: Sequence[int]) -> pa.Array:
    return _concat_elementwise(bytes([field << 3]), _encode_varints(values))


def _block(field: int, payloads: pa.Array) -> pa.Array:
    lengths = pc.binary_length(payloads).fill_null(0).to_numpy()
    return _concat_elementwise(
        bytes([field << 3 | 2]), _encode_varints(lengths), payloads.cast(pa.binary())
    )


def _encode_varints(values: Sequence[int]) -> pa.Array:
    """Encode each value as a protobuf varint: 7-bit groups, least significant first, with a continuation bit."""
    values = np.asarray(values).astype(np.uint64)
    shifted = values[:, None] >> np.arange(
        0, int(values.max(initial=1)).bit_length(), 7, dtype=np.uint64
    )
    mask = shifted > 0
    mask[:, 0] = True
    groups = shifted.astype(np.uint8) & 0x7F | (shifted > 0x7F).astype(np.uint8) << 7
    offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(values),
        [None, pa.py_buffer(offsets), pa.py_buffer(groups[mask])],
    )
