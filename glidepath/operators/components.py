"""Connected components of a graph with integer node IDs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.operators.workers import register_pickle_by_value
from glidepath.storage.scratch import checkpoint, materialise

register_pickle_by_value(__name__)

EDGE_SCHEMA = "source bigint, target bigint"


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Convert a (2, n) edge array to one edge from each non-root node to its root, the component's smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [np.stack([batch["source"], batch["target"]]) for batch in batches]:
        yield pa.record_batch(
            list(to_star_edges(np.hstack(edges))), ["source", "target"]
        )


def with_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` column containing the smallest node ID in each row's connected component.

    Each iteration contracts the edges of every partition into stars, then repoints each star to its root's
    parent (pointer jumping). Path lengths shrink by at least half per iteration. Edges are partitioned by
    their leaf node, so the root of a very large component does not cause partition skew.
    """
    min_target = F.min("target")
    has_multiple_parents = (min_target < F.max("target")).alias("_has_several")
    edges = edges.select("source", "target").mapInArrow(_contract_edges, EDGE_SCHEMA)
    while True:
        star_edges = checkpoint(
            edges.repartition("source").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        # Materialise first: AQE can split a skewed join key only if neither side is an aggregate in the same stage.
        parents = materialise(
            star_edges.groupBy(F.col("source").alias("_node")).agg(
                min_target.alias("component"), has_multiple_parents
            )
        )
        joined_edges = star_edges.join(
            parents, F.col("target") == F.col("_node"), "left"
        )
        non_root_targets = joined_edges.where("_node IS NOT NULL").select("_node")
        if non_root_targets.union(
            parents.where("_has_several").select("_node")
        ).isEmpty():
            break
        edges = joined_edges.select(
            "source", F.coalesce("component", "target").alias("target")
        )

    labelled = nodes.join(parents, F.col(node_col) == F.col("_node"), "left")
    return labelled.select(
        *nodes.columns, F.coalesce("component", node_col).alias("component")
    )
