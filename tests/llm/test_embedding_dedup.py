import math

import numpy as np
import pytest

from tests.llm.corpus import min_reachable_ids
from tests.support import data_dir, collect_tuples
from viewlake.llm import queries
from viewlake.llm.embedding_dedup import find_near_duplicate_vectors
from viewlake.llm.lattice import (
    E8_ROOTS,
    LatticeHasher,
    cells_collide,
    nearest_e8_point,
)
from viewlake.sources.literals import create_local_dataframe

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Randomly rotate each unit vector so its cosine similarity to the original is ``cosine``."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_near_duplicates(vectors: np.ndarray) -> list[tuple]:
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    min_ids = min_reachable_ids(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (i, adjacency[i].sum(), min_ids[i], min_ids[i] == i)
        for i in range(len(vectors))
    ]


def run_embedding_dedup(spark, vectors: np.ndarray, **options) -> list[tuple]:
    embeddings_df = create_local_dataframe(
        spark, list(enumerate(vectors.tolist())), SCHEMA
    )
    return collect_tuples(find_near_duplicate_vectors(embeddings_df, **options))


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8_point(points)
    assert len(np.unique(E8_ROOTS, axis=0)) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    assert ((points - nearest) @ E8_ROOTS.T <= 1).all()


@pytest.mark.parametrize(
    "table_size, threshold",
    [(100, 0.95), (10**5, 0.95), (10**9, 0.95), (10**4, 0.7), (9, 0.9999)],
)
def test_recall_at_threshold_holds_across_table_sizes(table_size, threshold):
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.standard_normal((400, 64)))
    hasher = LatticeHasher.sized_for(table_size, threshold, recall=0.995)
    collisions = cells_collide(
        hasher.cells(vectors), hasher.cells(rotate_to_cosine(vectors, threshold, rng))
    )
    assert collisions.any(axis=1).mean() >= 0.98


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.standard_normal((1000, 64)))
    above = rotate_to_cosine(base[:500], 0.950001, rng)
    below = rotate_to_cosine(base[500:], 0.949999, rng)
    vectors = np.vstack([base, above, below])
    actual, expected = (
        np.array(rows)[:, 1]
        for rows in (
            run_embedding_dedup(spark, vectors),
            brute_force_near_duplicates(vectors),
        )
    )
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum() > 0


@pytest.mark.parametrize("sizes", [{}, {"crowded_above": 3, "block_load": 40}])
def test_clusters_chains_and_exact_duplicates_match_brute_force(spark, sizes):
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.standard_normal((200, 32)))
    clusters = [
        rotate_to_cosine(np.tile(base[centroid_idx], (count, 1)), cosine, rng)
        for centroid_idx, count, cosine in [
            (0, 300, 0.998),
            (0, 40, 0.96),
            (1, 120, 0.975),
            (2, 90, 1),
        ]
    ]
    chain = [base[3:4]]
    for _ in range(30):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    vectors = rng.permutation(
        np.vstack([base, *clusters, *chain, clusters[2][:9], 7 * base[:9]])
    )
    assert run_embedding_dedup(
        spark, vectors, recall=1 - 1e-7, **sizes
    ) == brute_force_near_duplicates(vectors)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    same_direction = [[1.0, 2.0], [1e300, 2e300], [1e-300, 2e-300]]
    rows = [
        *enumerate([*invalid_vectors, *same_direction, [1.0, 2.0, 0.0]]),
        (None, [1.0, 2.0]),
    ]
    rows += 2 * [(11, [-1.0, -2.0])]
    embeddings_df = create_local_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS kept", "3 AS vector"
    )
    assert collect_tuples(find_near_duplicate_vectors(embeddings_df)) == [
        *((i, 0, i, True) for i in range(7)),
        *((i, 2, 7, i == 7) for i in (7, 8, 9)),
        (10, 0, 10, True),
        *(2 * [(11, 1, 11, True)]),
        (None, 0, None, True),
    ]
    assert collect_tuples(find_near_duplicate_vectors(embeddings_df.limit(0))) == []


def test_job_matches_brute_force(spark):
    embedding_rows = collect_tuples(
        queries.read_table(spark, data_dir("sf0.001"), "embeddings")
    )
    expected = brute_force_near_duplicates(np.array([row[1] for row in embedding_rows]))
    assert (
        collect_tuples(queries.embedding_duplicates(spark, data_dir("sf0.001")))
        == expected
    )
