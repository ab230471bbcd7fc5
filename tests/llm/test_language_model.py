"""Tests comparing the Katz backoff model with a reference implementation."""

import random
from dataclasses import replace

import numpy as np
import pytest

from riskloom.llm.exchange import to_records
from riskloom.llm.language_model import KatzModel
from riskloom.llm.ngrams import (
    END,
    SharedModelState,
    LookupTable,
    good_turing_ratios,
    hash_suffixes,
)
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_prose
from tests.support import collect_sorted


def assert_scores(model, docs_df, texts, reference_scorer, **options):
    actual = {row[0]: row[1:] for row in model.score(docs_df, **options).collect()}
    assert actual == {
        doc_id: pytest.approx(reference_scorer(text), rel=1e-9)
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_recursive_reference(spark, order):
    rng = random.Random(order)
    texts = [
        *(random_prose(rng, 3) for _ in range(90)),
        *["Over and OVER and over " * 30] * 12,
        *EDGE_CASE_TEXTS,
        "new and over",
    ]
    texts = dict(enumerate(texts, start=-5))
    train_texts = {doc_id: text for doc_id, text in texts.items() if doc_id % 4}
    model = KatzModel.fit(documents(spark, train_texts), order)
    assert model.train_tokens == sum(
        len(brute_force.tokenize(text)) + 1 for text in train_texts.values()
    )
    assert len(model.common.grams.records[0]) >= order
    reference_scorer = brute_force.build_katz_scorer(train_texts.values(), order)
    assert_scores(model, documents(spark, texts), texts, reference_scorer, passes=order)


def test_reloaded_model_matches_reference_with_multi_hop_exchange(spark, tmp_path):
    texts = dict(enumerate(random_prose(random.Random(seed), 2) for seed in range(60)))
    KatzModel.fit(documents(spark, texts)).save(str(tmp_path / "model"))
    loaded_model = KatzModel.load(spark, str(tmp_path / "model"))
    multi_hop_model = replace(
        loaded_model, exchange=replace(loaded_model.exchange, fan_out=3)
    )
    edge_case_ids_df = documents(
        spark, [*texts.items(), (None, "no id"), (0, texts[0]), (1, "")]
    )
    assert_scores(
        multi_hop_model,
        edge_case_ids_df,
        texts,
        brute_force.build_katz_scorer(texts.values(), 2),
        passes=1,
    )


def test_empty_tables(spark):
    model = KatzModel.fit(documents(spark, {}))
    assert collect_sorted(
        model.score(documents(spark, {1: "all unknown"}), passes=1)
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert (
        model.train_tokens == model.score(documents(spark, {}), passes=1).count() == 0
    )


def test_total_discount_equals_singleton_count():
    count_of_counts = [2_018_046, 449_721, 188_933, 105_668, 68_379, 48_190]
    ratios = good_turing_ratios(count_of_counts)
    total_discount = sum(
        freq * count * (1 - ratios[freq])
        for freq, count in enumerate(count_of_counts, 1)
    )
    assert total_discount == pytest.approx(count_of_counts[0])
    assert (np.diff(ratios[1:]) > 0).all() and ratios[-1] == 1


@pytest.mark.parametrize(
    "spectrum",
    [[0] * 6, [5, 0, 0, 0, 0, 0], [1, 50, 2, 9, 0, 7], [900, 200, 90, 80, 3, 1]],
)
def test_discount_ratios_are_valid_for_irregular_counts(spectrum):
    ratios = good_turing_ratios(spectrum)
    assert ((ratios > 0) & (ratios <= 1)).all() and ratios[1] < 1


@pytest.mark.parametrize(
    "follower_counts", [[1, 2, 9, 0, 0], [7, 8, 0, 0, 0], [1, 1, 1, 3, 0]]
)
def test_conditional_probabilities_sum_to_one(follower_counts):
    # Four in-vocabulary words followed by the unknown token.
    unigrams = np.array([9, 20, 11, 4, 0])
    bigrams = np.array(follower_counts)
    state = SharedModelState()
    keys = hash_suffixes(np.full((1, 5), END, np.uint64))
    contexts, lower_order_mass = [], 0.0
    for order, counts in enumerate((unigrams, bigrams), start=1):
        state = state.with_order(
            np.empty((order + 1, 0), np.uint64), [900, 200, 90, 50, 30, 20]
        )
        count_of_counts = np.bincount(counts, minlength=6)[1:6, None]
        denominator, backoff = state.weights(
            counts.sum(keepdims=True), count_of_counts, lower_order_mass
        )
        contexts.append(to_records(keys[order - 1][:1], denominator, backoff))
        lower_order_mass = (
            state.discounted(order, counts)[bigrams > 0].sum() / denominator
        )
    matched_orders = np.sign(unigrams) + np.sign(bigrams)
    log_probs = state.log_probabilities(
        LookupTable(*contexts),
        keys,
        matched_orders,
        np.where(bigrams, bigrams, unigrams),
    )
    assert (10**log_probs).sum() == pytest.approx(1, abs=1e-14) and np.isfinite(
        log_probs
    ).all()
