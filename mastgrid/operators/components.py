"""Connected components of a graph with integer node IDs, such as a graph of adjacent grid cells.

Each pass finds the local components within every partition of edges, leaving only cross-partition edges
for the next pass. With spatially ordered node IDs these are the few edges along partition boundaries,
so the number of passes is independent of path length. With arbitrary IDs only the lowest node of each
local component is carried forward, and the number of passes grows logarithmically with path length.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from mastgrid.scratch import materialize, materialize_with_count

LINKS_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edges ``a``, ``b`` (bigints) with its ``component``, the lowest connected node ID."""
    edges, num_edges = materialize_with_count(
        edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    )
    num_partitions = max(math.ceil(num_edges / edges_per_task), 1)
    partitioned = (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    local_roots = materialize(
        partitioned.mapInArrow(_find_local_components, "node bigint, root bigint")
    )
    if num_partitions == 1:
        return local_roots.withColumnRenamed("root", "component")

    # A node that appears in several partitions connects the local roots it was assigned.
    min_roots = local_roots.groupBy("node").agg(F.min("root").alias("lowest"))
    root_edges = (
        local_roots.join(min_roots, "node")
        .where("root != lowest")
        .selectExpr("root AS a", "lowest AS b")
        .distinct()
    )
    merged = connected_components(root_edges, edges_per_task).withColumnRenamed(
        "node", "lowest"
    )
    return min_roots.join(merged, "lowest", "left").select(
        "node", coalesce("component", "lowest").alias("component")
    )


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest connected node for each of ``0..num_nodes - 1``, given in-memory edges ``a[i]``, ``b[i]``."""
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return root


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.array([batch["a"], batch["b"]]) for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = find_component_roots(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
