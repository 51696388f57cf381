"""Group near-duplicate embeddings by cosine similarity using an inverted multi-index.

Identical vectors are deduplicated first. Each distinct vector is indexed in its nearest cell and probes enough nearby
cells to reach the target recall, where it is compared exactly with the indexed vectors. Each tile emits a link count
and one spanning edge per vector instead of every matching pair, which keeps the shuffle small for large clusters.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.batches import (
    Batches,
    list_column,
    map_partitions,
    numbers,
    slice_batches,
)
from ridecast.llm.components import (
    connected_components,
    find_local_roots,
    add_min_component_label,
)
from ridecast.llm.multi_index import (
    MultiIndex,
    generate_borderline_pairs,
    find_linked_pairs,
)
from ridecast.llm.rows import pack_row, unpack_row
from ridecast.llm.scratch import ScratchDir
from ridecast.llm.tiles import compare_in_tiles
from ridecast.llm.vectors import (
    bounded_sample,
    to_matrix,
    l2_normalize,
    filter_valid_vectors,
)

_CALIBRATION_PAIRS = 4096
_SAMPLE_ROWS_PER_CENTROID = 8
_VALUES_PER_BATCH = 1 << 16

logger = logging.getLogger(__name__)


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    target_recall: float = 0.995,
    cell_rows: int = 128,
    sample_rows: int = 32_768,
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to every row of ``embeddings`` (``vec_id, embedding, ...``).

    Candidate pairs are linked if their double-precision cosine similarity is at least ``min_cosine``.
    ``target_recall`` applies to pairs right at that threshold; more similar pairs have higher recall. Codebooks are
    trained on at most ``sample_rows`` vectors and target ``cell_rows`` vectors per cell. ``component_id`` is the
    smallest ID in the row's connected component, and ``kept`` is true if it equals the row's own ID. A
    ``target_recall`` of 1 runs an exhaustive search in a single cell.

    Rows rejected by :func:`~ridecast.llm.vectors.filter_valid_vectors` have no links and are kept. Duplicate rows are
    linked like any identical vectors, and a shared ID alone does not create a link. Output columns overwrite existing
    columns of the same name. Empty input returns no rows.
    """
    if not 0 < min_cosine <= 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "the cosine and the target recall must be above 0 and at most 1"
        )
    with ScratchDir(embeddings.sparkSession) as scratch:
        by_embedding = filter_valid_vectors(embeddings)[0].groupBy("embedding")
        distinct = by_embedding.agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
        )
        nodes = scratch.store(
            distinct.withColumn("node", F.monotonically_increasing_id())
        )
        edges = nodes.select(
            "node", F.col("node").alias("root"), (F.col("copies") - 1).alias("links")
        )
        if num_nodes := nodes.count():
            sample = l2_normalize(
                to_matrix(
                    bounded_sample(nodes, num_nodes, sample_rows, seed)["embedding"]
                )
            )
            codebook_size = min(
                math.sqrt(num_nodes / cell_rows),
                len(sample) / _SAMPLE_ROWS_PER_CENTROID,
            )
            index = MultiIndex(
                sample, 1 if target_recall == 1 else math.ceil(codebook_size)
            )
            num_probes = _calibrate_probes(
                index, sample, min_cosine, target_recall, seed
            )
            assigned = scratch.store(_place(nodes.drop("vec_id"), index, num_probes))
            edges = edges.unionByName(
                scratch.store(_link_similar_vectors(assigned, min_cosine, tile_rows))
            )

        components = connected_components(
            edges.where("node != root").select("node", "root"), scratch
        )
        link_counts = nodes.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node"
        )
        labels = add_min_component_label(
            link_counts.select("node", "links", F.col("vec_id").alias("label")),
            components,
            scratch,
        )
        groups = scratch.export(
            nodes.join(labels, "node").select("embedding", "links", "smallest")
        )

    keyed = pack_row(
        embeddings, embedding=F.when(F.col("vec_id").isNotNull(), F.col("embedding"))
    )
    component_id = F.coalesce("smallest", "row.vec_id")
    return unpack_row(
        keyed.join(groups.hint("merge"), "embedding", "left"),
        n_links=F.nvl("links", F.lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("row.vec_id")),
    )


def _calibrate_probes(
    index: MultiIndex, sample: np.ndarray, min_cosine: float, recall: float, seed: int
) -> int:
    """Return the number of probes needed to reach ``recall`` on both borderline pairs and the sample's true matches."""
    borderline_pairs = generate_borderline_pairs(
        sample, min_cosine, _CALIBRATION_PAIRS, seed
    )
    linked_pairs = find_linked_pairs(sample, min_cosine, _CALIBRATION_PAIRS)
    num_probes = max(
        index.visits_needed(*borderline_pairs, recall),
        index.visits_needed(*linked_pairs, recall),
    )
    logger.info("each vector visits %d of %d cells", num_probes, index.size**2)
    return num_probes


def _place(nodes: DataFrame, index: MultiIndex, num_probes: int) -> DataFrame:
    """Add a ``cells`` column listing the cells each vector probes. The vector is indexed in the first one."""

    def assign_cells(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "embedding", _VALUES_PER_BATCH):
            cells = index.nearest_cells(
                l2_normalize(to_matrix(batch["embedding"])), num_probes
            )
            yield [
                *batch.columns,
                list_column(cells.ravel(), np.arange(len(cells) + 1) * num_probes),
            ]

    return map_partitions(
        nodes, assign_cells, f"{nodes.schema.toDDL()}, cells array<int>"
    )


def _link_similar_vectors(
    assigned: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Return one row per tile and linked vector: ``node``, its local ``root`` and its number of linked rows."""

    def compare_tile(indexed: pa.Table, queries: pa.Table) -> list:
        indexed_nodes = numbers(indexed["node"])
        query_nodes = numbers(queries["node"])
        is_similar = (
            l2_normalize(to_matrix(indexed["embedding"]))
            @ l2_normalize(to_matrix(queries["embedding"])).T
            >= min_cosine
        )
        indexed_pos, query_pos = np.nonzero(
            is_similar & (indexed_nodes[:, None] != query_nodes)
        )

        # If two vectors probe each other's cell, count the pair only in the cell of the smaller node.
        probe_keys = to_matrix(indexed["cells"]).astype(np.int64) + (
            np.arange(len(indexed_nodes))[:, None] << 32
        )
        is_mutual = np.isin(
            (indexed_pos << 32) + numbers(queries["home"])[query_pos], probe_keys
        )
        should_count = ~is_mutual | (
            indexed_nodes[indexed_pos] < query_nodes[query_pos]
        )
        indexed_pos = indexed_pos[should_count]
        query_pos = query_pos[should_count]

        nodes, roots = find_local_roots(
            indexed_nodes[indexed_pos], query_nodes[query_pos]
        )
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(
            link_counts,
            np.searchsorted(nodes, indexed_nodes[indexed_pos]),
            numbers(queries["copies"])[query_pos],
        )
        np.add.at(
            link_counts,
            np.searchsorted(nodes, query_nodes[query_pos]),
            numbers(indexed["copies"])[indexed_pos],
        )
        return [nodes, roots, link_counts]

    nearest_cell = F.col("cells")[0]
    indexed_df = assigned.withColumn("cell", nearest_cell)
    query_df = (
        assigned.withColumn("home", nearest_cell)
        .withColumn("cell", F.explode("cells"))
        .drop("cells")
    )
    return compare_in_tiles(
        indexed_df,
        query_df,
        "node",
        compare_tile,
        "node bigint, root bigint, links bigint",
        tile_rows,
    )
