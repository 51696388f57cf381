"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

The trees are fitted on a bounded sample, and every vector is then assigned to one leaf per tree. A query traverses all
trees with a single priority queue and is routed to the highest-priority leaves, where its candidates are scored
exactly. The number of leaves to probe is calibrated against brute-force results for a sample of the queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.batches import (
    Batches,
    list_column,
    list_values,
    map_partitions,
    numbers,
    lengths_to_offsets,
    owners,
    run_starts,
    run_bounds,
    slice_batches,
)
from ridecast.llm.projection_forest import ProjectionForest
from ridecast.llm.scratch import ScratchDir
from ridecast.llm.tiles import compare_in_tiles
from ridecast.llm.vectors import bounded_sample, to_matrix, filter_valid_vectors
from ridecast.session import ensure_parallelism
from ridecast.sources.tables import create_local_dataframe

NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

_SHORTLIST_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"
_SAMPLE_ROWS_PER_LEAF = 4
_VALUES_PER_BATCH = 1 << 18

logger = logging.getLogger(__name__)


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.96,
    num_trees: int = 8,
    sample_rows: int = 32_768,
    calibration_queries: int = 256,
    tile_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``NEIGHBOUR_SCHEMA``; both inputs have ``vec_id, embedding``.

    Scores are double-precision inner products, ties go to the smaller id, and rows with the query's own id are
    excluded. The trees are fitted on at most ``sample_rows`` vectors, and the leaf budget is tuned on up to
    ``calibration_queries`` queries. A ``target_recall`` of 1 gives exact results: the forest is then a single leaf,
    which is compared in tiles.

    Rows rejected by :func:`~ridecast.llm.vectors.filter_valid_vectors` are skipped, and the rest are deduplicated. An
    id with several vectors gets its highest score. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "k must be at least 1, and the target recall above 0 and at most 1"
        )
    spark = embeddings.sparkSession
    with ScratchDir(spark) as scratch:
        valid_vectors, dimension = filter_valid_vectors(embeddings)
        vectors = scratch.store(valid_vectors.distinct())
        valid_queries = scratch.store(
            filter_valid_vectors(queries, dimension)[0].distinct()
        )
        norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        vector_count, radius = vectors.agg(F.count("*"), F.max(norm)).first()
        if not vector_count or not (query_count := valid_queries.count()):
            return create_local_dataframe(spark, [], NEIGHBOUR_SCHEMA)

        sample = to_matrix(
            bounded_sample(vectors, vector_count, sample_rows, seed)["embedding"]
        )
        # About sqrt(vector_count) leaves balances the cost of tree traversal against the cost of scanning a leaf.
        depth = int(
            math.log2(
                max(
                    min(math.sqrt(vector_count), len(sample) / _SAMPLE_ROWS_PER_LEAF), 1
                )
            )
        )
        shape = (1, 0) if target_recall == 1 else (num_trees, depth)
        forest = spark.sparkContext.broadcast(
            ProjectionForest(sample, radius, *shape, seed)
        )
        indexed = scratch.store(_assign_leaves(vectors, forest))
        query_sample = bounded_sample(
            valid_queries, query_count, calibration_queries, seed
        )
        budget = _calibrate_leaf_budget(
            indexed, query_sample, forest.value, k, target_recall
        )
        routed = scratch.store(
            _route_queries(ensure_parallelism(valid_queries), forest, budget, k)
        )

        def explode_leaves(df: DataFrame) -> DataFrame:
            return df.select("vec_id", "embedding", F.explode("leaves").alias("cell"))

        def rerank(tile_candidates: pa.Table, tile_queries: pa.Table) -> list:
            return _shortlist_candidates(tile_queries, tile_candidates, k)

        shortlists = compare_in_tiles(
            explode_leaves(indexed),
            explode_leaves(routed),
            "vec_id",
            rerank,
            _SHORTLIST_SCHEMA,
            tile_rows,
        )
        return scratch.export(_merge_shortlists(shortlists, k))


def _schema_with_leaves(vectors: DataFrame) -> str:
    return f"{vectors.schema.toDDL()}, leaves array<int>"


def _assign_leaves(vectors: DataFrame, forest: Broadcast) -> DataFrame:
    def assign(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "embedding", _VALUES_PER_BATCH):
            leaves = forest.value.leaves_of(to_matrix(batch["embedding"]))
            yield [
                *batch.columns,
                list_column(
                    leaves.ravel(), np.arange(len(leaves) + 1) * leaves.shape[1]
                ),
            ]

    return map_partitions(vectors, assign, _schema_with_leaves(vectors))


def _route_queries(
    queries: DataFrame, forest: Broadcast, budget: int, k: int
) -> DataFrame:
    def route(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "embedding", _VALUES_PER_BATCH // 16):
            yield [
                *batch.columns,
                [
                    forest.value.probe(query, budget, k + 1)
                    for query in to_matrix(batch["embedding"])
                ],
            ]

    return map_partitions(queries, route, _schema_with_leaves(queries))


def _calibrate_leaf_budget(
    indexed: DataFrame,
    query_sample: pa.Table,
    forest: ProjectionForest,
    k: int,
    target_recall: float,
) -> int:
    """Return the minimum number of leaves to probe per query to reach ``target_recall`` on the sampled queries."""

    def scan(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "embedding", _VALUES_PER_BATCH):
            yield _shortlist_candidates(query_sample, batch, k)

    exact = _merge_shortlists(
        map_partitions(indexed.drop("leaves"), scan, _SHORTLIST_SCHEMA), k
    )
    # Safe to collect: there are at most k rows per sampled query.
    neighbour_leaves = (
        indexed.join(F.broadcast(exact), "vec_id")
        .groupBy("query_id", "rank")
        .agg(F.min("leaves").alias("leaves"))
    )
    ground_truth = neighbour_leaves.toArrow().sort_by("query_id")
    if not len(ground_truth):
        return 1
    queries = dict(
        zip(query_sample["vec_id"].to_pylist(), to_matrix(query_sample["embedding"]))
    )
    ids = numbers(ground_truth["query_id"])
    leaves = to_matrix(ground_truth["leaves"])
    probe_counts = np.hstack(
        [
            forest.probes_needed(queries[ids[start]], leaves[start:stop])
            for start, stop in run_bounds(ids)
        ]
    )
    budget = max(
        int(np.quantile(probe_counts, target_recall, method="higher")), forest.trees
    )
    logger.info(
        "%d leaves per query give the trial queries a recall of %.3f",
        budget,
        np.mean(probe_counts <= budget),
    )
    return budget


def _shortlist_candidates(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> list:
    """Return the top ``k`` candidates for each query, as columns of ``_SHORTLIST_SCHEMA``."""
    query_ids = numbers(queries["vec_id"])
    query_vectors = to_matrix(queries["embedding"])
    ids, vectors = _drop_excess_duplicates(
        numbers(candidates["vec_id"]), to_matrix(candidates["embedding"]), k + 1
    )
    approx_scores = query_vectors @ vectors.T
    is_eligible = query_ids[:, None] != ids
    approx_scores[~is_eligible] = -np.inf

    # Rounding in a matrix product varies by position, so it is only used as a prefilter, with a tolerance for that
    # error. Final scores are computed pair by pair so that identical vectors tie in any batch or tile.
    kth = max(len(np.unique(ids)) - k, 0)
    tolerance = (
        4
        * np.finfo(float).eps
        * query_vectors.shape[1]
        * np.abs(query_vectors).sum(axis=1)
        * np.abs(vectors).max()
    )
    min_scores = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, candidate_idx = np.nonzero(
        is_eligible & (approx_scores >= min_scores[:, None])
    )
    scores = np.empty(len(query_idx))
    for start in range(
        0, len(query_idx), step := max(_VALUES_PER_BATCH // query_vectors.shape[1], 1)
    ):
        pairs = slice(start, start + step)
        scores[pairs] = (
            query_vectors[query_idx[pairs]] * vectors[candidate_idx[pairs]]
        ).sum(axis=1)

    matches = query_idx, ids[candidate_idx], scores
    query_idx, ids, scores = (
        _top_k_per_query(*matches, k)
        if len(query_idx) > k * len(query_vectors)
        else matches
    )
    offsets = lengths_to_offsets(np.bincount(query_idx, minlength=len(query_vectors)))
    return [query_ids, list_column(ids, offsets), list_column(scores, offsets)]


def _drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``max_copies`` smallest ids per distinct vector, since only those can be among the nearest."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_ids))
    keep_idx = order[_positions_in_group(group_ids[order]) < max_copies]
    return ids[keep_idx], vectors[keep_idx]


def _positions_in_group(groups: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its run of equal values."""
    positions = np.arange(len(groups))
    return positions - np.maximum.accumulate(positions * run_starts(groups))


def _top_k_per_query(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top ``k`` distinct ids for each query, sorted by query and rank."""
    order = np.lexsort((-scores, ids, queries))
    order = order[run_starts(queries[order]) | run_starts(ids[order])]
    order = order[np.lexsort((-scores[order], queries[order]))]
    order = order[_positions_in_group(queries[order]) < k]
    return queries[order], ids[order], scores[order]


def _merge_shortlists(shortlists: DataFrame, k: int) -> DataFrame:
    """Merge and rank each query's candidates, keeping only the running top ``k`` between batches."""

    def merge(batches: Batches) -> Iterator[list]:
        pending = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for batch in slice_batches(batches, "scores", _VALUES_PER_BATCH):
            (ids, offsets), query_ids = list_values(batch["vec_ids"]), numbers(
                batch["query_id"]
            )
            incoming = (
                query_ids[owners(offsets)],
                numbers(ids),
                numbers(batch["scores"].flatten()),
            )
            top_k = _top_k_per_query(*map(np.concatenate, zip(pending, incoming)), k)
            is_last_query = top_k[0] == query_ids[-1]
            pending = [column[is_last_query] for column in top_k]
            yield _add_ranks(*(column[~is_last_query] for column in top_k))
        yield _add_ranks(*pending)

    return map_partitions(
        shortlists.repartition("query_id").sortWithinPartitions("query_id"),
        merge,
        NEIGHBOUR_SCHEMA,
    )


def _add_ranks(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> list:
    return [queries, _positions_in_group(queries) + 1, ids, scores]
