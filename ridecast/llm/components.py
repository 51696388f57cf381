"""Distributed connected components using star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.batches import Batches, map_partitions, numbers
from ridecast.llm.scratch import ScratchDir

_EDGES_PER_CONTRACTION = 1 << 20


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return nodes, nodes[parent]


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return ``node, root`` rows mapping each node to the smallest node in its component. Roots have no row.

    ``edges`` has two bigint columns. Two steps alternate until only stars remain (based on Kiveris et al., "Connected
    Components in MapReduce and Beyond"): each task contracts its local edges, then each edge is redirected to its
    root's root. Edges are partitioned by their larger endpoint to avoid skew from high-degree star centres.
    """
    edges = edges.toDF("node", "root")
    while True:
        stars = scratch.store(
            map_partitions(edges, _contract_edges, "node bigint, root bigint")
        )
        with_self_loops = stars.unionByName(
            stars.select(F.col("root").alias("node"), "root")
        )
        root_bounds = scratch.store(
            with_self_loops.groupBy("node").agg(
                F.min("root").alias("lowest"), F.max("root").alias("highest")
            )
        )
        unconverged = root_bounds.where("lowest < highest").select(
            F.col("node").alias("root"), "lowest"
        )
        if unconverged.isEmpty():
            return root_bounds.where("lowest < node").select(
                "node", F.col("lowest").alias("root")
            )
        redirected = stars.join(unconverged, "root", "left").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        edges = redirected.repartition("node").sortWithinPartitions("node")


def add_min_component_label(
    nodes: DataFrame, components: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Add a ``smallest`` column to ``nodes`` (``node, label, ...``) with the minimum label in each node's component."""
    with_roots = scratch.store(
        nodes.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    min_labels = scratch.store(
        with_roots.groupBy("root").agg(F.min("label").alias("smallest"))
    )
    return with_roots.join(min_labels.hint("merge"), "root").drop("root")


def _contract_edges(batches: Batches) -> Iterator[list]:
    for left, right in _buffer_edges(batches):
        nodes, roots = find_local_roots(left, right)
        yield [nodes[nodes != roots], roots[nodes != roots]]


def _buffer_edges(batches: Batches) -> Iterator[np.ndarray]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([numbers(batch["node"]), numbers(batch["root"])]))
        num_edges += batch.num_rows
        if num_edges >= _EDGES_PER_CONTRACTION:
            yield np.hstack(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield np.hstack(buffer)
