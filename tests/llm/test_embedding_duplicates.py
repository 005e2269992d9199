"""Test that cover tree traversal finds the same pairs as a brute-force cosine similarity matrix."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from studypulse.llm.cover_tree import (
    CoverTree,
    arrange,
    cosine_to_distance,
    normalise_vectors,
)
from studypulse.llm.definitions import EMBEDDING_CLUSTERS_SQL
from studypulse.llm.embedding_duplicates import cluster_embeddings, embedding_near_dedup
from studypulse.operators.bounded import create_local_df
from tests.compare import assert_same_rows
from tests.llm.samples import run_sql, reference_component_ids


def make_clustered_vectors(dimensions: int, n_unclustered: int) -> np.ndarray:
    """Generate random vectors, exact duplicates and tight to near-threshold clusters, then vary their magnitudes."""
    rng = np.random.default_rng(dimensions)
    centres = normalise_vectors(rng.normal(size=(4, dimensions)))
    clusters = [
        centre + rng.normal(size=(size, dimensions)) * spread / dimensions**0.5
        for centre, size, spread in zip(
            centres, (130, 90, 70, 40), (0, 0.05, 0.2, 0.25), strict=True
        )
    ]
    vectors = rng.permutation(
        np.concatenate([rng.normal(size=(n_unclustered, dimensions)), *clusters])
    )
    return vectors * rng.uniform(0.1, 10, (len(vectors), 1))


def cosine_adjacency_matrix(vectors: np.ndarray, threshold: float = 0.95) -> np.ndarray:
    return normalise_vectors(vectors) @ normalise_vectors(vectors).T >= threshold


def embeddings(spark, rows):
    return create_local_df(
        spark, list(rows), "vec_id long, embedding array<double>"
    ).repartition(3)


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(2, 0.999), (3, 0.95), (8, 0.3), (64, 0.95)]
)
def test_traversal_yields_each_similar_pair_once(dimensions, threshold):
    vectors = make_clustered_vectors(dimensions, 1200)
    order, depths = arrange(vectors, threshold)
    tree = CoverTree(vectors[order], depths, threshold)
    pair_counts = np.zeros((len(vectors), len(vectors)), int)
    runs = np.concatenate(list(map(np.column_stack, tree.linked_runs(tree))))
    for start, end, other_start, other_end in runs:
        pair_counts[start:end, other_start:other_end] += 1
    assert (pair_counts == cosine_adjacency_matrix(vectors[order], threshold)).all()
    assert len(runs) < pair_counts.sum()


def test_centres_satisfy_covering_and_separation_invariants():
    vectors = make_clustered_vectors(3, 500)
    order, depths = arrange(vectors, 0.95)
    for depth in range(1, 6):
        points = normalise_vectors(vectors[order])
        radius = cosine_to_distance(0.95) * 4 / 2**depth
        distances = cosine_to_distance(points @ points[depths <= depth].T)
        assert distances.min(axis=1).max() <= radius
    top_centres = points[depths <= 1]
    assert (
        cosine_to_distance(top_centres @ top_centres.T) + np.eye(len(top_centres))
    ).min() > 2 * cosine_to_distance(0.95) - 1e-5


@pytest.mark.parametrize(
    ("dimensions", "leaf_rows"), [(4, 60), (64, 100), (16, 10_000)]
)
def test_clusters_match_brute_force(spark, dimensions, leaf_rows):
    vectors = make_clustered_vectors(dimensions, 150)
    adjacency = cosine_adjacency_matrix(vectors)
    expected = [
        {
            "vec_id": id_,
            "n_links": int(adjacency[id_].sum()) - 1,
            "component_id": component_id,
            "kept": id_ == component_id,
        }
        for id_, component_id in reference_component_ids(
            range(len(vectors)), np.argwhere(adjacency).tolist()
        ).items()
    ]
    assert_same_rows(
        cluster_embeddings(
            embeddings(spark, enumerate(vectors.tolist())), leaf_rows=leaf_rows
        ),
        expected,
    )


def test_handles_edge_case_vectors_and_threshold_boundary(spark):
    axis = [1.0, 0, 0, 0, 0]
    at_threshold = [19.0, 5, 3, 2, 1]
    below_threshold = [19.0, -5, -3, -2, -1.00001]
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [0.0] * 5,
        [1, None, 0, 0, 0],
        [np.nan, 0, 0, 0, 0],
        [np.inf, 0, 0, 0, 0],
    ]
    rows = [
        *enumerate(
            [
                axis,
                at_threshold,
                below_threshold,
                [1e300, 0],
                [1e-300, 0],
                *invalid_vectors,
            ]
        ),
        (1, at_threshold),
        (None, axis),
    ]
    actual = cluster_embeddings(
        embeddings(spark, rows).selectExpr("*", "1 AS vector", "2 AS node")
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (2, *range(5, 12), None)]
    paired = [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (1, 1, 0, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert Counter(map(tuple, actual.collect())) == Counter(singletons + paired)


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        embedding_near_dedup(spark, sample_dir),
        run_sql(sample_dir, EMBEDDING_CLUSTERS_SQL),
    )


def test_empty_input(spark):
    assert cluster_embeddings(embeddings(spark, [])).collect() == []
