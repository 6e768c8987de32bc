"""Connected components, computed with joins for an edge table and with NumPy for the edges within one task."""

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyfit.llm.scratch import ScratchDirectory

_EDGES_PER_TASK = 250_000


def label_components(links: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return ``(node, label)`` for every non-isolated node in ``links``, an edge list with two bigint columns.

    The label is one of the component's nodes. Each round merges the nodes that have the same minimum neighbour
    under a new pseudo-random ordering (randomised contraction, Bögeholz, Brand and Todor 2020). The graph never
    grows, and on average loses at least a quarter of its nodes per round, regardless of topology. The partition
    count shrinks with it.
    """
    edges = scratch.store(_distinct_edges(links))
    rounds = []
    while n_tasks := math.ceil(edges.count() / _EDGES_PER_TASK):
        edges = edges.coalesce(n_tasks)
        labels = scratch.store(
            _min_hash_neighbours(edges, seed=len(rounds)).coalesce(n_tasks)
        ).coalesce(n_tasks)
        rounds.append(labels)
        labelled = edges.join(labels.toDF("low", "low_label"), "low").join(
            labels.toDF("high", "high_label"), "high"
        )
        edges = scratch.store(
            _distinct_edges(labelled.select("low_label", "high_label")).coalesce(
                n_tasks
            )
        )
    if not rounds:
        return edges.toDF("node", "label")
    return scratch.store(
        reduce(lambda acc, round_labels: relabel(round_labels, acc), reversed(rounds))
    )


def relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Map each ``label`` in ``df`` through the node-to-label table ``labels``. Unmatched labels are unchanged."""
    joined = df.join(
        labels.select(col("node").alias("label"), col("label").alias("merged")),
        "label",
        "left",
    )
    return joined.withColumn("label", coalesce("merged", "label")).select(*df.columns)


def with_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the component ``label`` of each ``node``. Isolated nodes are labelled with their own id."""
    return relabel(nodes.withColumn("label", col("node")), labels)


def component_minimum(
    nodes: DataFrame, labels: DataFrame, column: str, scratch: ScratchDirectory
) -> DataFrame:
    """Return ``(node, minimum)`` for each node in ``labels``: the minimum of ``nodes[column]`` in its component."""
    minima = scratch.store(
        nodes.join(labels, "node").groupBy("label").agg(F.min(column).alias("minimum"))
    )
    return labels.join(minima, "label").select("node", "minimum")


def _distinct_edges(links: DataFrame) -> DataFrame:
    edges = links.select(
        least(*links.columns).alias("low"), greatest(*links.columns).alias("high")
    )
    return edges.filter(col("low") != col("high")).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    low_has_min_hash = xxhash64(lit(seed), "low") < xxhash64(lit(seed), "high")
    min_endpoint = when(low_has_min_hash, col("low")).otherwise(col("high"))
    endpoints = edges.select(
        explode(array("low", "high")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(
        min_by("first", xxhash64(lit(seed), "first")).alias("label")
    )


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map nodes 0 to ``n_nodes - 1`` to the smallest node in their component, given edges ``(left[i], right[i])``.

    Emitting ``(node, root)`` instead of the edges preserves the components with only one row per node.
    """
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots
