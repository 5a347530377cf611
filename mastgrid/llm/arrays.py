"""NumPy and Arrow helpers for the work inside a task.

Rows of uneven length are kept as one flat array beside ``offsets``: row ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Work arrays take some tens of bytes for each byte of text, so batches are handled in slices of this size.
SLICE_BYTES = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets of rows with these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of rows with these sizes, its row and its place in that row."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return rows, np.arange(len(rows)) - sizes_to_offsets(sizes)[rows]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before it in any of the columns."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row; zero for an empty one."""
    filled = np.diff(offsets) > 0
    sums = np.zeros((len(filled), *values.shape[1:]), values.dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit integers. The shifts and factors are those of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and their offsets. Null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow column of the rows."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """An Arrow column with one list for each row of the matrix."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The matrix of a non-empty column of equally long lists."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_rows: int = 4096,
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """All rows, in batches of at most ``max_rows`` whose column holds ``max_bytes`` plus at most one value."""
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(),
            max_bytes // max_rows,
        )
        starts = np.flatnonzero(
            run_start_mask(sizes_to_offsets(sizes)[:-1] // max_bytes)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def text_udf(
    compute: Callable[..., pa.Array], returns: str, max_rows: int = 4096
) -> Callable[..., Column]:
    """A column function that hands a text column, and any columns after it, to ``compute`` slice by slice."""

    def by_slice(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), [str(number) for number in range(len(columns))]
        )
        return pa.concat_arrays(
            [compute(*part.columns) for part in slice_batches([batch], "0", max_rows)]
        )

    # Catalyst would otherwise repeat the call in every filter and projection that uses its result.
    return arrow_udf(by_slice, returns).asNondeterministic()


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """An Arrow column of structs with these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
