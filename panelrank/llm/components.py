"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from panelrank.llm.execution import (
    Batches,
    materialize_lookup,
    map_batches,
    materialize,
    materialize_with_count,
)
from panelrank.session import get_max_task_rows

EDGE_SCHEMA = "node long, root long"


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest node in its component.

    ``input_edges`` has the same two columns and is treated as undirected. Each iteration uses only min aggregations and
    joins, so node degree is not limited. Once the edge count is small enough, a single task finishes the computation.
    """
    oriented = input_edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges, edge_count = materialize_with_count(
        oriented.filter("node != root").distinct()
    )
    while edge_count > get_max_task_rows(input_edges.sparkSession):
        if _is_star_forest(edges):
            return edges
        edges, edge_count = materialize_with_count(
            _small_star(materialize(_large_star(edges)))
        )
    return materialize_lookup(
        map_batches(edges.coalesce(1), _resolve_partition_components, EDGE_SCHEMA)
    )


def local_connected_components(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Compute ``connected_components`` for an in-memory edge list."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots, (src, dst) = np.arange(len(nodes)), node_indices.reshape(2, -1)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    is_non_root = nodes[roots] != nodes
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots][is_non_root]})


def _resolve_partition_components(batches: Batches) -> Batches:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        yield from local_connected_components(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        ).to_batches()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize_lookup(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        edges.join(min_neighbours, "root", "left")
        .select("node", coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), "node")
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return degrees.filter("side = 0 AND edges > 1").isEmpty()
