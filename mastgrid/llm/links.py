"""Compute connected components from verified links without materialising a row per link.

Each task aggregates its links into one row per linked node, holding the number of rows it is linked to and the
smallest node in its local component. A dense component therefore needs only as many rows as it has members.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from mastgrid.operators.components import connected_components, find_component_roots

LINK_SUMMARY_SCHEMA = "node long, root long, links long"


def summarize_links(
    nodes: np.ndarray, copies: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.Table:
    """Summarise the links between ``nodes[src]`` and ``nodes[dst]``, where each node represents ``copies`` rows."""
    ids, inverse = np.unique(nodes, return_inverse=True)
    link_counts = np.bincount(inverse[src], copies[dst], len(ids)) + np.bincount(
        inverse[dst], copies[src], len(ids)
    )
    roots = ids[find_component_roots(len(ids), inverse[src], inverse[dst])]
    return pa.table(
        {"node": ids, "root": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def with_connected_components(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``component`` and ``n_links`` to rows of ``node`` and ``copies``, using materialised link summaries.

    Copies of a node count as linked to each other. Every link between nodes must appear in exactly one summary.
    """
    link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        summaries.where("node != root").selectExpr("node AS a", "root AS b")
    )
    return (
        nodes.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .drop("links")
    )
