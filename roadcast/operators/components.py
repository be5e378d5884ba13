"""Connected components of a graph of any size and diameter."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from roadcast.functions.sql import aggregate
from roadcast.workspace import materialize, get_parallelism

MAX_EDGES_PER_TASK = 2_000_000
MIN_EDGES_PER_TASK = 100_000

# `is_home` is true in partitions that hold the node's outgoing edges, and false in those where it
# appears only as a neighbour.
_LOCAL_COMPONENTS_SCHEMA = "node {0}, piece {0}, is_home BOOLEAN"


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in the `(src, dst)` edges to a `component`, labelled by one of its members.

    Nodes must be non-null strings or integers.

    Edges are evenly range-partitioned, so high-degree nodes are spread across tasks. Each task
    finds its local components, and nodes shared between tasks link these into a contracted graph,
    which is solved recursively. Each local component is labelled by its member with the lowest
    hash, reseeded at every level. This removes a constant fraction of the nodes in expectation, so
    the number of levels is logarithmic even for a long path. If IDs are ordered along the roads,
    two levels are usually enough.
    """
    return _compute_components(
        materialize(edges.selectExpr("src", "dst")), max_edges_per_task, level=0
    )


def _compute_components(
    edges: DataFrame, max_edges_per_task: int, level: int
) -> DataFrame:
    n_edges = edges.count()
    parallelism = min(
        get_parallelism(edges.sparkSession), n_edges // MIN_EDGES_PER_TASK
    )
    n_tasks = max(1, parallelism, math.ceil(n_edges / max_edges_per_task))
    label_partition = partial(_label_local_components, level=level)
    schema = _LOCAL_COMPONENTS_SCHEMA.format(
        edges.schema["src"].dataType.simpleString()
    )
    if n_tasks == 1:
        local_components = edges.coalesce(1).mapInArrow(label_partition, schema)
        return local_components.selectExpr("node", "piece AS component")

    local_components = (
        edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        .repartitionByRange(n_tasks, "src", "dst")
        .mapInArrow(label_partition, schema)
    )
    nodes = materialize(
        aggregate(
            local_components,
            ["node"],
            "min(piece) FILTER (WHERE is_home) AS piece",
            "collect_set(piece) AS seen_in",
        )
    )
    contracted_edges = (
        nodes.selectExpr("piece", "explode(array_remove(seen_in, piece)) AS other")
        .selectExpr("least(piece, other) AS src", "greatest(piece, other) AS dst")
        .distinct()
    )
    merged = _compute_components(
        materialize(contracted_edges), max_edges_per_task, level + 1
    )
    return nodes.join(
        merged.withColumnRenamed("node", "piece"), "piece", "left"
    ).selectExpr("node", "coalesce(component, piece) AS component")


def _label_local_components(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    """Label each node in one partition's edges with its local connected component."""
    edges = list(batches)
    if not edges:
        return
    endpoints = pa.concat_arrays(
        [batch[column] for column in ("src", "dst") for batch in edges]
    )
    encoded = endpoints.dictionary_encode()
    node_ids = np.asarray(encoded.dictionary)
    hash_order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(node_ids, categorize=False) + level)
    )
    nodes = encoded.dictionary.take(hash_order)
    src, dst = np.split(np.argsort(hash_order)[encoded.indices.to_numpy()], 2)
    is_home = np.bincount(src, minlength=len(nodes)) > 0
    labels = nodes.take(_find_component_roots(src, dst, len(nodes)))
    yield pa.RecordBatch.from_pydict(
        {"node": nodes, "piece": labels, "is_home": is_home}
    )


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's component, using hooking and pointer jumping."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    return root
