"""Tests comparing the Jaccard similarity join with brute-force results."""

import random
from fractions import Fraction

import pytest

from riskloom.llm import linking
from riskloom.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, apply_random_edits, words
from tests.support import collect_sorted


def make_near_duplicates(rng):
    """Generate edited copies of 1- to 400-word texts, a chain of cumulative edits, and texts with a common prefix."""
    texts = []
    for length in (1, 2, 3, 5, 6, 8, 11, 14, 20, 27, 40, 60, 95, 140, 400):
        original = " ".join(words(rng, length))
        texts += [original, original.upper()]
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 1 + length // 25))
            for _ in range(9)
        ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 4))
    prefix = words(rng, 60)
    return texts + [
        " ".join(prefix + words(rng, rng.randint(1, 40))) for _ in range(50)
    ]


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.3")])
def test_components_and_degrees_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(linking, "_ITEMS_PER_BLOCK", 8)
    rng = random.Random(width)
    texts = make_near_duplicates(rng) + EDGE_CASE_TEXTS * 2
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    shingles = {
        doc_id: brute_force.shingles(text, width) for doc_id, text in texts.items()
    }

    def is_similar(a, b):
        return bool(shingles[a]) and len(shingles[a] & shingles[b]) >= Fraction(
            threshold
        ) * len(shingles[a] | shingles[b])

    expected = [
        (doc_id, len(shingles[doc_id]), *root_and_degree)
        for doc_id, root_and_degree in brute_force.groups(texts, is_similar).items()
    ]
    assert (
        collect_sorted(
            cluster_by_jaccard(documents(spark, texts), width, float(threshold))
        )
        == expected
    )


def test_large_cluster_core_skips_tiling(spark, monkeypatch):
    def spy_tile_sides(*args):
        captured_dfs.append(original_tile_sides(*args))
        return captured_dfs[-1]

    rng = random.Random(0)
    captured_dfs = []
    original_tile_sides = linking._tile_sides
    monkeypatch.setattr(linking, "_ITEMS_PER_BLOCK", 8)
    monkeypatch.setattr(linking, "_tile_sides", spy_tile_sides)
    original = " ".join(words(rng, 300))
    docs_df = documents(
        spark, enumerate(apply_random_edits(rng, original, 2) for _ in range(200))
    )
    assert {
        row.component_id
        for row in cluster_by_jaccard(docs_df, count_links=False).collect()
    } == {0}
    assert captured_dfs[0].count() == 0


def test_similarity_threshold_is_inclusive(spark):
    texts = {1: "a b c d e f g h i j", 2: "a b c d e f g h i", 3: "a b c d e f g h x"}
    assert collect_sorted(cluster_by_jaccard(documents(spark, texts), 1, 0.9)) == [
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (3, 9, 3, 0),
    ]


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    docs_df = documents(
        spark,
        [
            (3, "same"),
            (2, "Same"),
            (2, "Same"),
            (None, "no id"),
            (4, "a"),
            (4, "b"),
            (5, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == [
        (2, "Same"),
        (4, "b"),
        (5, None),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, {})).count() == 0


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_jaccard(documents(spark, {}), threshold=0)
