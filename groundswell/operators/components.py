"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import itertools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from groundswell.sources.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of Arrow batches of edges that a task holds in memory at once.
BATCHES_PER_CHUNK = 200

# Smaller partitions are coalesced, since contraction is more effective with more edges per task.
MIN_EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected ``left``-``right`` edges with its ``component``.

    Each iteration assigns random priorities, maps every node to the lowest-priority node that any task
    found it connected to, and relabels the edges. This removes a constant fraction of the nodes on
    average, regardless of graph shape, and far more when related edges share a partition. No task
    needs all the edges of a node or component.
    """
    edges = _normalize_edges(edges)
    labels = None
    for seed in itertools.count():
        if not (n_edges := edges.count()):
            break
        targets = _choose_contraction_targets(
            edges.coalesce(math.ceil(n_edges / MIN_EDGES_PER_TASK)), seed
        )
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "left", targets), "right", targets)
        )
        if labels is None:
            labels = targets.withColumnRenamed("target", "component")
        else:
            labels = materialize(_relabel_nodes(labels, "component", targets))
    return (
        edges.toDF("node", "component")
        if labels is None
        else labels.select("node", "component")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return materialize(
        edges.filter(col("left") != col("right")).select(*endpoints).distinct()
    )


def _choose_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    priorities = {
        f"{endpoint}_priority": xxhash64(endpoint, lit(seed))
        for endpoint in ("left", "right")
    }
    candidates = edges.withColumns(priorities).mapInArrow(
        _propose_targets, "node BIGINT, target BIGINT, priority BIGINT"
    )
    return materialize(
        candidates.groupBy("node").agg(min_by("target", "priority").alias("target"))
    )


def _relabel_nodes(df: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    joined = df.join(targets.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("target", column)).drop("target")


def _propose_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-priority node connected to it within each chunk of edges."""
    while chunk := list(itertools.islice(batches, BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["left"], edges["right"]])
        priorities = np.concatenate([edges["left_priority"], edges["right_priority"]])
        nodes, first_indices, inverse_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )

        order = np.argsort(priorities[first_indices])
        target_indices = order[
            find_component_roots(
                len(nodes), *np.split(np.argsort(order)[inverse_indices], 2)
            )
        ]
        columns = [
            nodes[order],
            nodes[target_indices],
            priorities[first_indices[target_indices]],
        ]
        yield pa.record_batch(columns, names=["node", "target", "priority"])


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component, for nodes 0 to ``size - 1``."""
    root = np.arange(size)
    while (root[left] != root[right]).any():
        endpoint_roots = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, endpoint_roots[1], endpoint_roots[0])
        while (root[root] != root).any():
            root = root[root]
    return root
