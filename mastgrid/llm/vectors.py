"""Shared helpers for embedding operators: vector validation, exact cosine similarity and bounded tiled joins."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from mastgrid.llm.arrays import list_array_to_matrix
from mastgrid.llm.documents import bounded_sample
from mastgrid.operators.skew import repartition_fixed

# Maximum number of cells in an index, which keeps its metadata and cell counts small enough to broadcast.
MAX_CELLS = 4096

_ROWS_PER_SLICE = 1024


def deduplicate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one row per non-null ``vec_id`` with its ``embedding``, or null if it has no valid vector.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component. If an id has several
    valid vectors, the one that sorts first is kept.
    """
    is_valid = expr(
        "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"
    )
    return (
        embeddings.where("vec_id IS NOT NULL")
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(when(is_valid, col("embedding"))).alias("embedding"))
    )


def split_by_dimension(vectors: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Yield the materialized vectors of each dimension and their count. Cosine is undefined across dimensions."""
    dimension_col = array_size("embedding")
    for dimension, count in sorted(
        vectors.where(dimension_col > 0).groupBy(dimension_col).count().collect()
    ):
        yield vectors.where(dimension_col == dimension), count


def sample_unit_vectors(vectors: DataFrame, count: int, max_rows: int) -> np.ndarray:
    """Sample at most ``max_rows`` of the ``count`` vectors, normalised to unit length and sorted by id."""
    sample = bounded_sample(vectors, count, max_rows, ["vec_id"], "vec_id", "embedding")
    return to_unit_vectors(sample.toArrow().sort_by("vec_id")["embedding"])


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices small enough to compare against every cell of an index."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield batch.slice(start, _ROWS_PER_SLICE)


def to_scaled_vectors(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as doubles, and their norms. Each is scaled by a power of two so squaring cannot overflow."""
    vectors = list_array_to_matrix(column).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Normalise vectors to unit length, where cosine similarity ``c`` gives a squared distance of ``2 - 2c``."""
    vectors, norms = to_scaled_vectors(column)
    return vectors / norms[:, None]


def meet_in_tiles(
    residents: DataFrame,
    visitors: DataFrame,
    block_rows: tuple[int, int],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare(residents, visitors)`` to the rows that share an index ``cell``.

    Each side of a cell is hash-partitioned by ``vec_id`` into blocks of about ``block_rows`` rows, and each pair of
    blocks forms its own group. Every pair of ``residents`` and ``visitors`` rows in a cell is therefore compared
    exactly once, regardless of cell skew.
    """
    counts_by_side = [
        df.groupBy("cell").agg(ceil(F.count("*") / rows_per_block).alias(count_col))
        for df, rows_per_block, count_col in zip(
            (residents, visitors), block_rows, ("resident_blocks", "visitor_blocks")
        )
    ]
    block_counts = broadcast(counts_by_side[0].join(counts_by_side[1], "cell"))
    tile_keys = ["cell", "resident_block", "visitor_block"]

    def explode_block_ids(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        bucketed = df.join(block_counts, "cell").withColumn(
            f"{side}_block", pmod(xxhash64("vec_id"), f"{side}_blocks")
        )
        replicated = bucketed.withColumn(
            f"{other_side}_block", explode_block_ids(f"{other_side}_blocks")
        )
        # toDF assigns new attribute ids, avoiding ambiguous columns when both sides come from the same table.
        return repartition_fixed(replicated.toDF(*replicated.columns), *tile_keys)

    return (
        partition_by_tile(residents, "resident", "visitor")
        .groupBy(*tile_keys)
        .cogroup(partition_by_tile(visitors, "visitor", "resident").groupBy(*tile_keys))
        .applyInArrow(compare, schema)
    )
