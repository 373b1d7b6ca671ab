"""Connected components of a graph with 64-bit node ids, computed by iterative contraction.

Edges are split into partitions of bounded size, and each task runs union-find on its own partition.
Every node is then merged into the lowest-ranked root that any task found for it. Ranks are pseudo-random
and change on each iteration, so every iteration shrinks the graph by at least a constant fraction.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.arrays import mix64
from matchframe.llm.frames import stored
from matchframe.operators.skew import in_lanes, salted_join

LINKS_PER_TASK = 500_000


def union_find(size: int, edge_batches: Iterable[Iterable[np.ndarray]]) -> np.ndarray:
    """Return the smallest node index in the component of each of ``size`` nodes, given (left, right) edge batches."""
    roots = np.arange(size)
    for left, right in edge_batches:
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``.

    Nodes with no ``neighbour`` other than themselves are omitted.
    """
    mappings = []
    while num_edges := (edges := stored(edges.filter("node <> neighbour"))).count():
        partitioned = edges.repartition(math.ceil(num_edges / LINKS_PER_TASK))
        stars = partitioned.mapInArrow(
            partial(_contract_to_stars, len(mappings)), "node long, root long, lot long"
        )
        mappings.append(
            stored(
                stars.groupBy("node").agg(F.min_by("root", "lot").alias("component"))
            )
        )
        for _ in range(2):
            relabelled = salted_join(edges, mappings[-1], ["node"], "neighbour")
            edges = relabelled.selectExpr("neighbour AS node", "component AS neighbour")
        edges = edges.distinct()

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        salted_mapping, salted_labels = in_lanes(
            mapping, labels.toDF("component", "final"), ["component"], "node"
        )
        joined = salted_mapping.join(salted_labels, ["component", "lane"], "left")
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _contract_to_stars(
    step: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    hashes = mix64(endpoints.view(np.uint64) + np.uint64(step)).view(np.int64)
    ranks, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints.ravel()[first_indices]
    roots = union_find(len(ranks), [inverse.reshape(endpoints.shape)])
    yield pa.record_batch([nodes, nodes[roots], ranks[roots]], ["node", "root", "lot"])
