"""Connected components of a graph too large for one machine."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from dockpulse.session import pickle_module_by_value
from dockpulse.sources.scratch import materialize

CHUNK_EDGES = 1_000_000

pickle_module_by_value(__name__)


def with_component(
    nodes_df: DataFrame, edges_df: DataFrame, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Add ``component`` to each row: the smallest ``node`` id in its connected component.

    ``edges_df`` holds node ids ``source`` and ``target``. Each task computes local components
    over bounded chunks of its edges. Local components that share a node form a much smaller
    graph, which is solved recursively. Edges are range-partitioned, so if adjacent nodes have
    similar ids, even a very long path takes only a few passes. No component has to fit in one task.
    """
    labelled_df = nodes_df.join(
        _compute_components(edges_df, chunk_edges), "node", "left"
    )
    return labelled_df.withColumn("component", coalesce("component", "node"))


def find_connected_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes in ``edges`` and the smallest node id in each one's component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (root[endpoints[:, 0]] != root[endpoints[:, 1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=1), root[endpoints].min(axis=1))
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]


def _compute_components(edges_df: DataFrame, chunk_edges: int) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge, ignoring self-loops."""
    edge_cols = ["source", "target"]
    non_loop_edges_df = materialize(
        edges_df.select(*edge_cols).filter("source != target")
    )
    partitioned_df = non_loop_edges_df.repartitionByRange(
        *edge_cols
    ).sortWithinPartitions(*edge_cols)
    local_components_df = partitioned_df.mapInArrow(
        partial(_find_local_components, chunk_edges=chunk_edges),
        "node bigint, piece bigint",
    )
    # Regardless of its degree, a node belongs to at most one local component per chunk.
    min_component = F.min("piece").over(Window.partitionBy("node"))
    memberships_df = materialize(
        local_components_df.withColumn("component", min_component)
    )
    labels_df = (
        memberships_df.filter("piece = component")
        .select("node", "component")
        .distinct()
    )

    overlaps_df = memberships_df.filter("piece != component")
    if overlaps_df.isEmpty():
        return labels_df
    component_edges_df = (
        overlaps_df.select("component", "piece").toDF(*edge_cols).distinct()
    )
    merged_df = with_component(
        labels_df.toDF("member", "node"), component_edges_df, chunk_edges
    )
    return merged_df.select(col("member").alias("node"), "component")


def _find_local_components(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer = np.empty((0, 2), dtype=np.int64)
    for batch in batches:
        buffer = np.concatenate([buffer, np.column_stack(batch.columns)])
        while len(buffer) >= chunk_edges:
            yield pa.record_batch(
                list(find_connected_components(buffer[:chunk_edges])),
                names=["node", "piece"],
            )
            buffer = buffer[chunk_edges:]
    yield pa.record_batch(
        list(find_connected_components(buffer)), names=["node", "piece"]
    )
