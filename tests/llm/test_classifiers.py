"""Tests for the numerical correctness and held-out accuracy of the toxicity and quality classifiers.

All toxic and low-quality texts are synthetic.
"""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from riskloom.llm.learning import SampleLimits, sample_labelled_texts
from riskloom.llm.quality import (
    QualityModel,
    chain_marginals,
    fit_quality,
    score_quality,
)
from riskloom.llm.recurrent import ForwardPass, init_weights
from riskloom.llm.toxicity import (
    STRIDE,
    WINDOW,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from riskloom.runtime import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    insert_insults,
    random_prose,
    words,
)


def random_low_quality_text(rng, lines):
    templates = ("{0} |", "{0}###", "{0} {0} {0} {0}")
    return "\n".join(
        " ".join(map(rng.choice(templates).format, words(rng, 25)))
        for _ in range(lines)
    )


def make_labeled_examples(count, seed):
    """Yield synthetic (doc_id, text, quality, toxic) rows."""
    rng = random.Random(seed)
    for doc_id in range(count):
        is_high_quality = rng.random() < 0.8
        is_toxic = rng.random() < 0.2
        text = (random_prose if is_high_quality else random_low_quality_text)(
            rng, rng.randint(1, 6)
        )
        yield doc_id, insert_insults(rng, text) if is_toxic else text, int(
            is_high_quality
        ), int(is_toxic)


def tables(spark, rows):
    labels_df = create_local_df(
        spark,
        [(doc_id, *labels) for doc_id, _, *labels in rows],
        "doc_id long, quality int, toxic int",
    )
    return documents(spark, [row[:2] for row in rows]), labels_df


@pytest.fixture(scope="module")
def training(spark):
    rows = list(make_labeled_examples(300, seed=0))
    edge_case_rows = [
        (400 + i, text, i % 2, 0) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return tables(
        spark,
        [
            *rows,
            *edge_case_rows,
            rows[0],
            (None, "no id", 1, 1),
            (500, "no label", None, None),
            (501, " ", 0, 1),
        ],
    )


@pytest.fixture(scope="module")
def toxicity(training):
    return fit_toxicity(*training)


@pytest.fixture(scope="module")
def quality(training):
    return fit_quality(*training)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = ForwardPass(weights, inputs, mask).gradients(
        logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(ForwardPass(weights, inputs, mask).logits @ logit_grads)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_chain_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([4, 0, 1, 6])
    emissions = rng.normal(0, 2, 11)
    transitions = rng.normal(size=(2, 2))
    expected_marginals = []
    expected_transition_counts = np.zeros((2, 2))
    for scores in np.split(emissions, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(scores))))
        path_weights = np.exp(
            [
                path @ scores + sum(transitions[step] for step in pairwise(path))
                for path in paths
            ]
        )
        expected_marginals += list(path_weights @ paths / path_weights.sum())
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            for step in pairwise(path):
                expected_transition_counts[step] += probability
    marginals, transition_counts = chain_marginals(emissions, transitions, lengths)
    np.testing.assert_allclose(marginals, expected_marginals)
    np.testing.assert_allclose(transition_counts, expected_transition_counts)


def test_classifiers_are_accurate_on_unseen_texts(spark, toxicity, quality):
    rows = list(make_labeled_examples(300, seed=1))
    docs_df, _ = tables(spark, rows)
    for scored_df, threshold, label_index in (
        (score_quality(docs_df, quality), 0.7, 2),
        (score_toxicity(docs_df, toxicity), 0.5, 3),
    ):
        assert (
            np.mean(
                [
                    (row.score >= threshold) == rows[row.doc_id][label_index]
                    for row in scored_df.collect()
                ]
            )
            >= 0.97
        )


def test_detects_insults_at_any_position(toxicity):
    clean_words = words(random.Random(2), WINDOW + 2 * STRIDE + 5)
    long_text = random_prose(random.Random(3), 3000)
    texts = [
        " ".join([*clean_words[:i], "Idiot, moron!", *clean_words[i:]])
        for i in range(len(clean_words) + 1)
    ]
    *toxic_scores, clean_score = toxicity.scores_of(
        [text.encode() for text in (*texts, long_text + " pathetic scum", long_text)]
    )
    assert min(toxic_scores) >= 0.5 > clean_score


def test_quality_score_is_length_weighted_fraction_of_good_lines(quality):
    good_text = random_prose(random.Random(4), 600)
    bad_text = random_low_quality_text(random.Random(5), 200)
    (score,) = quality.scores_of([f"{good_text}\n\n{bad_text}".encode()])
    assert score == pytest.approx(len(good_text) / len(good_text + bad_text), abs=0.05)


def test_scoring_preserves_edge_case_rows(spark, toxicity, quality):
    docs_df = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "a")])
    for score_fn, model in ((score_toxicity, toxicity), (score_quality, quality)):
        scored_rows = score_fn(docs_df, model).collect()
        assert len(scored_rows) == len(EDGE_CASE_TEXTS) + 2 and all(
            0 <= row.score <= 1 and row.id == "other" for row in scored_rows
        )
        assert (
            {row.score for row in scored_rows if not (row.text or "").strip()}
            == {0}
            == set(model.scores_of([b"", b" "]))
        )
        assert score_fn(documents(spark, {}), model).collect() == []
    assert drop_toxic(docs_df, toxicity).schema == docs_df.schema


def test_empty_training_set_gives_zero_toxicity_and_neutral_quality(spark):
    empty_tables = tables(spark, [])
    assert fit_toxicity(*empty_tables).scores_of([b"idiot"]) == [0] and fit_quality(
        *empty_tables
    ).scores_of([b"a"]) == [0.5]


def test_very_long_examples_do_not_stall_training():
    clean_text = random_prose(random.Random(6), 20_000).encode()
    labels = np.array([0, 1])
    assert (
        0
        <= ToxicityModel.from_examples(
            [clean_text, clean_text + b" idiot"], labels, steps=20
        ).scores_of([b"idiot"])
        <= 1
    )
    assert (
        QualityModel.from_examples([b"#|#\n" * 50_000, clean_text], labels).scores_of(
            [clean_text[:999]]
        )
        > 0.7
    )


def test_sampling_respects_limits_without_truncating_texts(training):
    docs_df, labels_df = training
    texts, _ = sample_labelled_texts(
        docs_df,
        labels_df,
        "toxic",
        SampleLimits(documents=40, text_bytes=9000),
        "doc_id",
        "text",
    )
    assert 5 < len(texts) <= 40 and 8000 < sum(map(len, texts)) <= 9000
    assert {text.decode() for text in texts} <= {row.text for row in docs_df.collect()}
    assert (
        texts
        == sample_labelled_texts(
            docs_df.repartition(7),
            labels_df,
            "toxic",
            SampleLimits(40, 9000),
            "doc_id",
            "text",
        )[0]
    )
