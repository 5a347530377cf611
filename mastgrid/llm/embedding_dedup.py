"""Near-duplicate detection for embeddings using an inverted file index with product quantisation (IVF-PQ).

Exact duplicates are collapsed first. Each distinct vector is stored in the inverted list of its nearest centroid as
the PQ codes of its residual, and probes its nearest lists. Candidates are selected by table look-up distances, with
the search radius widened by each vector's quantisation error so that quantisation causes no false negatives. They
are then verified by exact cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit

from mastgrid.llm.arrays import matrix_to_list_array, list_array_to_matrix
from mastgrid.llm.links import (
    LINK_SUMMARY_SCHEMA,
    summarize_links,
    with_connected_components,
)
from mastgrid.llm.product_quantiser import ProductQuantiser
from mastgrid.llm.vectors import (
    MAX_CELLS,
    split_by_dimension,
    to_scaled_vectors,
    meet_in_tiles,
    deduplicate_embeddings,
    slice_batches,
    sample_unit_vectors,
    to_unit_vectors,
)
from mastgrid.operators.skew import skew_join
from mastgrid.scratch import Materializer, stored, workspace
from mastgrid.sources.tables import create_local_df

_QUERIES_PER_SCAN = 128

# Maximum number of vectors held out from training to calibrate the probe count.
_CALIBRATION_ROWS = 4096

# Tolerance for rounding error in single-precision distances.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and probing the inverted lists."""

    recall: float = (
        0.99  # Target recall for pairs exactly at the threshold. More similar pairs have higher recall.
    )
    sample_rows: int = (
        32_768  # Maximum training sample size for centroids and codebooks. All vectors are indexed.
    )
    list_rows: int = (
        512  # Mean inverted list length, until the number of lists reaches MAX_CELLS.
    )
    block_rows: int = (
        1024  # Approximate maximum number of vectors on each side of a block pair.
    )
    seed: int = 0


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Group near-duplicate vectors and return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    Two vectors are linked if the search finds the pair and their double-precision cosine similarity is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and ``kept`` marks that vector.
    Vectors that are null or zero, or contain a null or non-finite value, have no links, and only vectors of the same
    dimension are compared. Duplicate ids yield one row, rows with a null id are dropped, and columns other than
    ``vec_id`` and ``embedding`` are ignored.
    """
    spark = embeddings.sparkSession
    with workspace(spark) as materialize:
        deduplicated = materialize(deduplicate_embeddings(embeddings))
        distinct_vectors = materialize(
            deduplicated.where("embedding IS NOT NULL")
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        )
        summary_dfs = [
            _compute_link_summaries(vectors, count, threshold, settings, materialize)
            for vectors, count in split_by_dimension(distinct_vectors)
        ]
        summaries = materialize(
            reduce(
                DataFrame.union,
                summary_dfs,
                create_local_df(spark, [], LINK_SUMMARY_SCHEMA),
            )
        )
        groups = with_connected_components(
            distinct_vectors.withColumnRenamed("vec_id", "node"), summaries
        )
        component_id = coalesce("component", "vec_id")
        return stored(
            skew_join(deduplicated, groups, ["embedding"], "left").select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == col("vec_id")).alias("kept"),
            )
        )


def _fit_index(
    vectors: DataFrame, count: int, threshold: float, settings: IndexSettings
) -> tuple[ProductQuantiser, int]:
    """Fit the quantiser and return it with a probe count calibrated on held-out vectors.

    Training vectors pull their centroids towards themselves, so they need far fewer probes than unseen vectors.
    If too few vectors remain beyond the training sample, a fifth is held out. If none can be, every list is probed.
    """
    rng = np.random.default_rng(settings.seed)
    sample = rng.permutation(
        sample_unit_vectors(vectors, count, settings.sample_rows + _CALIBRATION_ROWS)
    )
    n_holdout = min(
        max(len(sample) - settings.sample_rows, len(sample) // 5), _CALIBRATION_ROWS
    )
    holdout, train = np.split(sample, [n_holdout])
    quantiser = ProductQuantiser.fit(
        train, min(math.ceil(count / settings.list_rows), MAX_CELLS), rng
    )
    if not n_holdout:
        return quantiser, len(quantiser.centroids)
    return quantiser, quantiser.sufficient_probes(
        holdout, threshold, settings.recall, rng
    )


def _compute_link_summaries(
    vectors: DataFrame,
    count: int,
    threshold: float,
    settings: IndexSettings,
    materialize: Materializer,
) -> DataFrame:
    quantiser, n_probes = _fit_index(vectors, count, threshold, settings)

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            unit_vectors = to_unit_vectors(batch["embedding"]).astype(np.float32)
            list_ids = quantiser.nearest_lists(unit_vectors, n_probes).astype(np.int16)
            codes, error = quantiser.encode(unit_vectors, list_ids[:, 0])
            index_columns = [
                matrix_to_list_array(list_ids),
                matrix_to_list_array(codes.view(np.int8)),
                pa.array(error),
            ]
            yield pa.record_batch(
                [*batch, *index_columns],
                [*batch.column_names, "lists", "codes", "error"],
            )

    indexed = materialize(
        vectors.mapInArrow(
            quantise,
            f"{vectors.schema.toDDL()}, lists array<short>, codes array<byte>, error float",
        )
    )
    return meet_in_tiles(
        indexed.withColumn("cell", col("lists")[0]),
        indexed.drop("codes", "error").withColumn("cell", explode("lists")),
        (settings.block_rows, settings.block_rows),
        lambda index_block, query_block: _scan_block_pair(
            index_block, query_block, quantiser, threshold
        ),
        LINK_SUMMARY_SCHEMA,
    )


def _scan_block_pair(
    index_block: pa.Table,
    query_block: pa.Table,
    quantiser: ProductQuantiser,
    threshold: float,
) -> pa.Table:
    """Summarise the links between a block of one inverted list and a block of the queries that probe it."""
    cell = index_block["cell"][0].as_py()
    codes = list_array_to_matrix(index_block["codes"]).view(np.uint8)
    sq_radius = (
        math.sqrt(2 - 2 * threshold) + index_block["error"].to_numpy()[:, None]
    ) ** 2 + _ROUNDING_TOLERANCE
    vectors, norms = to_scaled_vectors(index_block["embedding"])
    queries, query_norms = to_scaled_vectors(query_block["embedding"])
    ids = index_block["vec_id"].to_numpy()
    query_ids = query_block["vec_id"].to_numpy()
    query_cells = list_array_to_matrix(query_block["lists"])[:, 0]
    is_probed = np.zeros((len(ids), len(quantiser.centroids)), bool)
    np.put_along_axis(
        is_probed, list_array_to_matrix(index_block["lists"]), True, axis=1
    )

    links = []
    for chunk in np.array_split(
        np.arange(len(query_ids)), math.ceil(len(query_ids) / _QUERIES_PER_SCAN)
    ):
        in_radius = (
            quantiser.asymmetric_distances(
                codes, cell, queries[chunk] / query_norms[chunk, None]
            )
            <= sq_radius
        )
        rows = np.flatnonzero(in_radius.any(axis=1))
        has_candidate = in_radius.any(axis=0)
        columns = chunk[has_candidate]
        cosines = (
            vectors[rows]
            @ queries[columns].T
            / np.outer(norms[rows], query_norms[columns])
        )
        # If two vectors probe each other's lists, count the pair only once, when the smaller id is the query.
        is_canonical = (query_ids[columns] < ids[rows, None]) | ~is_probed[
            np.ix_(rows, query_cells[columns])
        ]
        row, column = np.nonzero(
            in_radius[rows][:, has_candidate] & is_canonical & (cosines >= threshold)
        )
        links.append((rows[row], len(ids) + columns[column]))
    copies = np.concatenate(
        [index_block["copies"].to_numpy(), query_block["copies"].to_numpy()]
    )
    return summarize_links(
        np.concatenate([ids, query_ids]), copies, *np.concatenate(links, axis=1)
    )
