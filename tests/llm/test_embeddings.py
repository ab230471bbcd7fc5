"""Tests comparing nearest-neighbour search and embedding deduplication with brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import linking, neighbours
from riskloom.llm.lattice import LatticeHash, e8_roots, cluster_embeddings, nearest_e8
from riskloom.llm.neighbours import OneBitIndex
from tests.llm import brute_force
from tests.llm.samples import embeddings
from tests.support import collect_sorted

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def test_search_has_high_recall_and_exact_distances(spark):
    rng = np.random.default_rng(0)
    centroids = 3 + rng.standard_normal((10, 48))[rng.integers(10, size=3000)]
    matrix = (
        centroids + rng.standard_normal((3000, 48)) * rng.uniform(0.2, 2, (3000, 1))
    ).astype(np.float32)
    embeddings_df = embeddings(
        spark, ((vec_id, vector, 0) for vec_id, vector in enumerate(matrix))
    )
    result_pdf = (
        OneBitIndex.build(embeddings_df)
        .search(embeddings_df.where(F.col("vec_id") % 50 == 0), block_components=1500)
        .toPandas()
    )

    hits = 0
    for query_id, rows in result_pdf.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(matrix.astype(float) - matrix[query_id], axis=1)
        assert (
            rows["rank"].tolist() == list(range(1, 11))
            and rows.score.is_monotonic_increasing
        )
        np.testing.assert_allclose(rows.score, distances[rows.vec_id], rtol=1e-12)
        hits += len(set(rows.vec_id) & set(np.argsort(distances)[1:11]))
    assert hits >= 0.99 * 600


def test_error_bounds_prune_most_candidates_before_reranking(monkeypatch):
    matrix = np.random.default_rng(1).standard_normal((4000, 256))
    ids = np.arange(4000)
    quantizer = neighbours._Quantizer(np.zeros(256), seed=1)
    reranked = []
    search = neighbours._TopKSearch(ids[:20], matrix[:20], quantizer, 10)
    original_rerank = search._rerank
    monkeypatch.setattr(
        search,
        "_rerank",
        lambda queries, *args: (
            reranked.extend(queries),
            original_rerank(queries, *args),
        ),
    )
    packed_codes, radii, alignments = quantizer.encode(matrix)
    search.visit(
        ids,
        matrix,
        radii,
        *quantizer.estimators(packed_codes, alignments, confidence=1.9)
    )
    assert len(reranked) < 0.15 * 20 * 4000


def test_search_handles_small_index_with_ties_and_invalid_vectors(spark):
    valid_vectors = [
        (0, [1, 0]),
        (5, [1, 0]),
        (3, [1, 0]),
        (3, [1, 0]),
        (4, [4, 4]),
        (None, [1, 0]),
        (6, [1, 0, 0]),
    ]
    embeddings_df = embeddings(
        spark,
        (
            (vec_id, vector, None)
            for vec_id, vector in [
                *valid_vectors,
                *enumerate(INVALID_EMBEDDINGS, start=10),
            ]
        ),
    )
    result_df = OneBitIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id = 0 or vec_id >= 6")
    )
    assert collect_sorted(result_df) == [(0, 1, 3, 0.0), (0, 2, 5, 0.0), (0, 3, 4, 5.0)]


def test_top_k_breaks_ties_by_id(spark):
    embeddings_df = embeddings(
        spark, ((vec_id, [0.3, -2, 7], 0) for vec_id in range(200))
    )
    result_df = OneBitIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id = 2"), k=3
    )
    assert collect_sorted(result_df) == [(2, 1, 0, 0.0), (2, 2, 1, 0.0), (2, 3, 3, 0.0)]


def test_nearest_e8_returns_closest_lattice_point():
    points = np.random.default_rng(2).uniform(-5, 5, (2000, 8))
    decoded, roots = nearest_e8(points), e8_roots()
    assert (
        len(np.unique(roots, axis=0)) == 240
        and (np.square(roots).sum(axis=1) == 2).all()
    )
    assert (decoded.sum(axis=1) % 2 == 0).all() and (
        decoded % 1 == decoded[:, :1] % 1
    ).all()
    assert ((points - decoded) @ roots.T <= 1).all()


def test_lattice_hash_collides_at_threshold_and_separates_unrelated_vectors():
    base, noise = l2_normalize(np.random.default_rng(3).standard_normal((2, 5000, 64)))
    orthogonal = l2_normalize(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    keys = [
        LatticeHash().cell_keys(matrix)
        for matrix in (base, 0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal)
    ]
    assert np.mean([bool(set(a) & set(b)) for a, b in zip(*keys)]) >= 0.999
    assert keys[0].size - len(np.unique(keys[0])) < 50


def test_components_and_degrees_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "_ITEMS_PER_BLOCK", 16)
    rng = np.random.default_rng(4)
    centroids = l2_normalize(rng.standard_normal((60, 32)))[
        np.append(np.zeros(120, int), rng.integers(60, size=240))
    ]
    directions = centroids + rng.uniform(0, 0.04, (360, 1)) * rng.standard_normal(
        (360, 32)
    )
    matrix = (directions * rng.uniform(0.1, 9, (360, 1))).astype(np.float32)
    matrix[300:330], labels = matrix[0], rng.integers(2, size=360).tolist()
    similarities = (
        l2_normalize(matrix.astype(float)) @ l2_normalize(matrix.astype(float)).T
    )
    expected = brute_force.groups(
        range(360), lambda a, b: labels[a] == labels[b] and similarities[a, b] >= 0.98
    )

    result_df = cluster_embeddings(embeddings(spark, zip(range(360), matrix, labels)))
    assert collect_sorted(result_df) == [
        (vec_id, degree, root, vec_id == root)
        for vec_id, (root, degree) in expected.items()
    ]


def test_invalid_vectors_and_null_labels_form_singleton_clusters(spark):
    singletons = [
        *((vector, 0) for vector in INVALID_EMBEDDINGS * 2),
        ([1, 2], None),
        ([1, 2], None),
        ([1, 2, 0], 0),
        ([1, 2], 1),
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(singletons)] + [
        (50, [1, 2], 0),
        (51, [2, 4], 0),
        (None, [1, 2], 0),
    ] * 2
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(singletons))] + [
        (50, 1, 50, True),
        (51, 1, 50, False),
    ]
    assert collect_sorted(cluster_embeddings(embeddings(spark, rows))) == expected


@pytest.mark.parametrize(
    "operator", [cluster_embeddings, lambda df: OneBitIndex.build(df).search(df)]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(embeddings(spark, [])).count() == 0
