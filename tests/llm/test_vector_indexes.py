"""Test nearest-neighbour search and near-duplicate embedding grouping against brute force."""

import numpy as np
import pytest

from ridecast.llm.embedding_dedup import group_similar_embeddings
from ridecast.llm.multi_index import MultiIndex, generate_borderline_pairs
from ridecast.llm.neighbours import nearest_neighbours
from ridecast.llm.projection_forest import ProjectionForest
from ridecast.llm.vectors import l2_normalize
from tests.llm import brute_force
from tests.llm.corpora import (
    EMBEDDING_SCHEMA,
    assert_other_columns_preserved,
    collect_by_id,
    table,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("-inf"), 1.0],
    [1.0, 2.0, 3.0],
]


def generate_clustered_vectors(n_rows, dimension, n_clusters, noise):
    """Generate vectors of varying norm around random centres, rounded to single precision."""
    rng = np.random.default_rng(0)
    centres = l2_normalize(rng.standard_normal((n_clusters, dimension)))[
        rng.integers(n_clusters, size=n_rows)
    ]
    vectors = (
        centres + noise * rng.standard_normal((n_rows, dimension))
    ) * rng.uniform(0.5, 2, (n_rows, 1))
    return vectors.astype(np.float32).astype(np.float64)


@pytest.mark.parametrize(
    ("clusters", "noise", "copies"), [(3000, 1.0, 0), (30, 0.1, 1000)]
)
def test_neighbours_have_exact_scores_and_high_recall(spark, clusters, noise, copies):
    vectors = generate_clustered_vectors(3000, 24, clusters, noise)
    vectors[5 : 5 + copies] = vectors[5]
    embeddings = table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    queries = embeddings.where("vec_id % 10 = 0")
    neighbours = nearest_neighbours(
        embeddings, queries, sample_rows=1000, calibration_queries=64, tile_rows=100
    ).toPandas()

    assert sorted(set(neighbours.query_id)) == list(range(0, 3000, 10))
    hits = 0
    for query_id, rows in neighbours.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert rows["rank"].tolist() == list(range(1, 21))
        assert rows.score.tolist() == scores[rows.vec_id].tolist()
        assert rows.vec_id.tolist() == sorted(
            set(rows.vec_id), key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        hits += np.isin(rows.vec_id, np.argsort(-scores, kind="stable")[:20]).sum()
    assert hits / len(neighbours) >= 0.9


def test_forest_traversal_visits_each_leaf_once_starting_with_query_leaves():
    vectors = l2_normalize(generate_clustered_vectors(2000, 16, 20, 0.05))
    forest = ProjectionForest(vectors, radius=1.0, trees=4, depth=5, seed=0)
    visited_leaves = list(forest.walk(vectors[7]))
    assert sorted(visited_leaves) == list(range(4 * 32))
    assert visited_leaves[:4] == forest.leaves_of(vectors)[7].tolist()
    assert np.bincount(forest.leaves_of(vectors).ravel()).max() <= 64


def test_neighbours_handle_duplicates_null_ids_and_invalid_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (1, [2.0, 5.0]),
        (3, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings = table(
        spark,
        [*rows, *((20 * n, vector) for n, vector in enumerate(INVALID_VECTORS, 1))],
        EMBEDDING_SCHEMA,
    )
    neighbours = nearest_neighbours(
        embeddings, embeddings.where("vec_id % 20 = 0")
    ).collect()
    assert sorted(map(tuple, neighbours)) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_handles_empty_and_single_row_tables(spark, rows):
    embeddings = table(spark, rows, EMBEDDING_SCHEMA)
    assert nearest_neighbours(embeddings, embeddings).collect() == []
    groups = (
        group_similar_embeddings(embeddings)
        .select("n_links", "component_id", "kept")
        .collect()
    )
    assert list(map(tuple, groups)) == [(0, 0, True)] * len(rows)


def test_cells_are_probed_in_order_of_distance():
    vectors = l2_normalize(generate_clustered_vectors(500, 9, 500, 1.0))
    index = MultiIndex(vectors, 6)
    left_codebook, right_codebook = index._codebooks
    centroids = np.array(
        [
            np.concatenate([left, right])
            for left in left_codebook
            for right in right_codebook
        ]
    )
    cells_by_distance = np.argsort(
        ((vectors[:, None] - centroids) ** 2).sum(axis=2), axis=1
    )
    for n_probes in (1, 4, 36):
        assert np.array_equal(
            index.nearest_cells(vectors, n_probes), cells_by_distance[:, :n_probes]
        )


def test_target_recall_requires_probing_few_cells():
    vectors = l2_normalize(generate_clustered_vectors(8000, 32, 8000, 1.0))
    index = MultiIndex(vectors, 24)
    pairs = generate_borderline_pairs(vectors, 0.95, 2000, seed=0)
    assert (
        index.visits_needed(*pairs, 0.9)
        < index.visits_needed(*pairs, 0.995)
        < 0.05 * 24**2
    )


def test_grouping_has_no_false_positives_and_high_recall(spark):
    vectors = np.vstack(
        [
            generate_clustered_vectors(1400, 16, 300, 0.055),
            generate_clustered_vectors(600, 16, 1, 0.02),
        ]
    )
    vectors[100:300] = vectors[0]
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    expected_components = np.array(
        brute_force.label_connected_components(
            range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
        )
    )

    embeddings = table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    result = collect_by_id(
        group_similar_embeddings(
            embeddings, cell_rows=16, sample_rows=800, tile_rows=100
        ),
        "vec_id",
    )
    degrees, actual_components = (
        np.array([result[n][name] for n in range(len(vectors))])
        for name in ("n_links", "component_id")
    )
    assert (degrees <= adjacency.sum(axis=1)).all()
    assert np.mean(degrees == adjacency.sum(axis=1)) >= 0.98
    assert np.array_equal(expected_components[actual_components], expected_components)
    assert np.mean(actual_components == expected_components) >= 0.99
    assert all(
        row["kept"] == (row["component_id"] == vec_id) for vec_id, row in result.items()
    )
    assert_other_columns_preserved(result.values(), replaced=("kept",))


def test_grouping_handles_duplicates_null_ids_and_invalid_vectors(spark):
    rows = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (4, [1.0, 0.3]),
        (3, [1.0, 0.65]),
        (9, [0.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    invalid_rows = list(enumerate(INVALID_VECTORS * 2, 10))
    result = group_similar_embeddings(
        table(spark, rows + invalid_rows, EMBEDDING_SCHEMA)
    ).collect()
    assert len(result) == len(rows + invalid_rows)
    expected = {5: (2, 3, False), 4: (3, 3, False), 3: (1, 3, True)}
    for row in result:
        assert (row.n_links, row.component_id, row.kept) == expected.get(
            row.vec_id, (0, row.vec_id, True)
        )


def test_target_recall_of_one_is_exact_on_unclustered_vectors(spark):
    vectors = (
        np.random.default_rng(0).normal(size=(900, 6)).astype(np.float32).astype(float)
    )
    embeddings = table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    dot_products = vectors @ vectors.T
    neighbours = nearest_neighbours(
        embeddings,
        embeddings,
        k=5,
        target_recall=1,
        calibration_queries=1,
        tile_rows=400,
    )
    expected = np.argsort(np.where(np.eye(900), np.inf, -dot_products), axis=1)[:, :5]
    assert [
        row.vec_id for row in neighbours.orderBy("query_id", "rank").collect()
    ] == expected.ravel().tolist()

    groups = collect_by_id(
        group_similar_embeddings(
            embeddings, target_recall=1, cell_rows=4, tile_rows=400
        ),
        "vec_id",
    )
    cosines = dot_products / np.sqrt(
        np.outer(dot_products.diagonal(), dot_products.diagonal())
    )
    assert [groups[n]["n_links"] for n in range(900)] == list(
        (cosines >= 0.95).sum(axis=1) - 1
    )
