"""Decode 2D points and polygons from well-known binary (WKB) or extended WKB with an SRID (EWKB).

The functions take a binary column and decode it in vectorized batches. Byte order and WKB variant are detected per
value. Invalid or unsupported values decode to null, as do values that declare a coordinate system other than WGS 84,
because reprojection is not supported.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from mastgrid.functions.geometry import RINGS, WGS84

# WKB geometry type codes, and the EWKB flag indicating that an SRID is present.
POINT_CODE, POLYGON_CODE = 1, 3
SRID_FLAG = 0x20000000

# Sizes in bytes of a 32-bit integer and of a coordinate pair (two doubles).
_INT, _PAIR = 4, 16

_MIN_RING_VERTICES = 4


def wkb_type(wkb: str) -> Column:
    """Extract the geometry type code from the first five bytes of a WKB value."""
    reversed_bytes = ", ".join(
        f"substr({wkb}, {pos}, 1)" for pos in range(1 + _INT, 1, -1)
    )
    type_bytes = f"IF(substr({wkb}, 1, 1) = X'01', concat({reversed_bytes}), substr({wkb}, 2, {_INT}))"
    return expr(f"try_cast(conv(hex({type_bytes}), 16, 10) AS BIGINT) & ~{SRID_FLAG}")


def wkb_from_hex(hex_col: str) -> Column:
    """Decode hex-encoded WKB, the text format that databases export; return null for invalid hex."""
    return expr(
        rf"IF({hex_col} RLIKE r'^\p{{XDigit}}++\z' AND length({hex_col}) % 2 = 0, unhex({hex_col}), NULL)"
    )


def point_from_wkb(wkb: Column | str) -> Column:
    """Decode a WKB point into an ``x``, ``y``, ``srid`` struct."""

    @arrow_udf("struct<x: double, y: double, srid: int>")
    def decode_points(values: pa.Array) -> pa.Array:
        batch = _WkbBatch(values)
        rows, pos = batch.bodies(POINT_CODE)
        is_valid = pos + _PAIR == batch.ends[rows]
        rows, pos = rows[is_valid], pos[is_valid]
        fields = [*batch.pairs(rows, pos), np.full(len(rows), WGS84, np.int32)]
        return batch.placed(
            rows, pa.StructArray.from_arrays(fields, ["x", "y", "srid"])
        )

    return decode_points(wkb)


def rings_from_wkb(wkb: Column | str) -> Column:
    """Decode the rings of a WKB polygon; return null if any ring has fewer than four vertices."""

    @arrow_udf(RINGS)
    def decode_rings(values: pa.Array) -> pa.Array:
        batch = _WkbBatch(values)
        ring_rows, starts, sizes = batch.rings()
        rows, ring_counts = np.unique(ring_rows, return_counts=True)
        pos = (starts - _PAIR * _sizes_to_offsets(sizes)[:-1]).repeat(
            sizes
        ) + _PAIR * np.arange(sizes.sum())
        vertices = pa.StructArray.from_arrays(
            batch.pairs(ring_rows.repeat(sizes), pos), ["x", "y"]
        )
        rings = pa.ListArray.from_arrays(_sizes_to_offsets(sizes), vertices)
        return batch.placed(
            rows, pa.ListArray.from_arrays(_sizes_to_offsets(ring_counts), rings)
        )

    return decode_rings(wkb)


class _WkbBatch:
    """WKB values in one contiguous buffer. ``rows`` are value indices and ``pos`` their byte offsets in the buffer."""

    def __init__(self, values: pa.Array):
        values = values.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        self.starts, self.ends = bounds[:-1], bounds[1:]
        # Pad the buffer so that a header can be read safely before it is bounds-checked.
        self._bytes = np.concatenate(
            [np.frombuffer(data or b"", np.uint8), np.zeros(_PAIR, np.uint8)]
        )
        self._order = self._bytes[self.starts]

    def bodies(self, type_code: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows with a valid header of the given geometry type, and the byte offset of each body."""
        rows = np.flatnonzero(self._order <= 1)
        pos = self.starts[rows] + 1
        geom_type = self._integers(rows, pos)
        srid = self._integers(rows, pos + _INT)
        is_ewkb = (geom_type == type_code | SRID_FLAG) & ((srid == 0) | (srid == WGS84))
        pos += _INT + _INT * is_ewkb
        is_valid = ((geom_type == type_code) | is_ewkb) & (pos < self.ends[rows])
        return rows[is_valid], pos[is_valid]

    def rings(self) -> np.ndarray:
        """Return the row index, first vertex offset and vertex count of every ring of the well-formed polygons."""
        rows, pos = self.bodies(POLYGON_CODE)
        remaining = self._integers(rows, pos)
        pos = pos + _INT
        is_valid = np.zeros(len(self.ends), bool)
        ring_chunks = [np.empty((3, 0), np.int64)]
        while len(rows):
            sizes = self._integers(rows, pos)
            ring_chunks.append(np.array([rows, pos + _INT, sizes]))
            remaining = remaining - 1
            pos = pos + _INT + _PAIR * sizes
            is_valid[rows] = (
                (sizes >= _MIN_RING_VERTICES)
                & (remaining == 0)
                & (pos == self.ends[rows])
            )
            has_next = (
                (sizes >= _MIN_RING_VERTICES)
                & (remaining > 0)
                & (pos < self.ends[rows])
            )
            rows = rows[has_next]
            remaining = remaining[has_next]
            pos = pos[has_next]
        rings = np.concatenate(ring_chunks, axis=1)
        rings = rings[:, is_valid[rings[0]]]
        return rings[:, np.argsort(rings[0], kind="stable")]

    def pairs(self, rows: np.ndarray, pos: np.ndarray) -> list[np.ndarray]:
        """Read the x and y coordinates at each byte offset."""
        return [
            self._words(rows, pos + offset, "<u8").view("<f8")
            for offset in (0, _PAIR // 2)
        ]

    def placed(self, rows: np.ndarray, results: pa.Array) -> pa.Array:
        """Scatter ``results`` to the given rows of a batch-length array, with nulls in all other rows."""
        index = np.full(len(self.ends), -1)
        index[rows] = np.arange(len(rows))
        return results.take(pa.array(index, mask=index < 0))

    def _integers(self, rows: np.ndarray, pos: np.ndarray) -> np.ndarray:
        return self._words(rows, pos, "<u4").astype(np.int64)

    def _words(self, rows: np.ndarray, pos: np.ndarray, dtype: str) -> np.ndarray:
        num_positions = len(self._bytes) - np.dtype(dtype).itemsize + 1
        words = np.ndarray(num_positions, dtype, self._bytes, strides=1)[pos]
        return np.where(self._order[rows] == 1, words, words.byteswap())


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], sizes.cumsum()])
