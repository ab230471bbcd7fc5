"""Tests that model scores and evaluation metrics match reference calculations."""

import math

import numpy as np
import pytest

from riskloom.config import LABEL
from riskloom.errors import MissingColumnsError
from riskloom.models.model import BOOSTING, FOREST
from riskloom.operators.approximate import bounded_roc_auc
from riskloom.operators.metrics import confusion_metrics, evaluate, metrics_by_threshold
from riskloom.operators.scoring import (
    compare_decisions,
    score_with_models,
    with_decision,
    with_probability,
)
from riskloom.queries import evaluation
from riskloom.runtime import create_local_df
from riskloom.sources.schemas import APPLICANTS
from tests import brute_force
from tests.builders import (
    VALID_PAYLOAD,
    make_amount_model,
    random_applicants,
    random_tree_model,
    table,
)
from tests.support import collect_by_key, data_dir, collect_sorted

_RANDOM = np.random.default_rng(0)
LABELS = (_RANDOM.random(3000) < 0.2).astype(int)
_SIGNAL = _RANDOM.normal(LABELS, 1.0)
SCORES = {
    "spread": 1 / (1 + np.exp(-_SIGNAL)),
    "crowded": 0.04 + _SIGNAL * 1e-13,
    "near zero": np.exp(_SIGNAL * 20 - 300),
    "heavy ties": np.clip(_SIGNAL.round(), 0, 2) / 2,
    "all equal": np.full(len(LABELS), 0.5),
}


def scored(spark, rows):
    return create_local_df(
        spark, rows, f"model string, {LABEL} int, probability double"
    )


@pytest.fixture
def score_shapes(spark):
    rows = [
        (name, *pair)
        for name, scores in SCORES.items()
        for pair in zip(LABELS.tolist(), scores.tolist())
    ]
    return scored(spark, [*rows, ("one class", 1, 0.3)])


def test_scores_match_reference_for_each_model_family(spark):
    applicants = random_applicants(300)
    models = {
        3: make_amount_model(),
        5: random_tree_model(FOREST),
        9: random_tree_model(BOOSTING, depth=9),
    }
    scores_df = score_with_models(
        table(spark, applicants, APPLICANTS), models, keep=["applicant_id"]
    )
    expected = [
        brute_force.probability(model, brute_force.impute_inputs(model, applicants))
        for model in models.values()
    ]
    np.testing.assert_allclose(
        [row[2] for row in collect_sorted(scores_df)],
        np.concatenate(expected),
        rtol=1e-12,
    )


@pytest.mark.parametrize(
    ("p", "decision"), [(0.5, (0.5, 1, "High Risk")), (0.49996, (0.5, 0, "Low Risk"))]
)
def test_decision_uses_unrounded_probability(spark, p, decision):
    decisions_df = with_decision(
        table(spark, [VALID_PAYLOAD], APPLICANTS),
        make_amount_model(intercept=math.log(p / (1 - p))),
    )
    assert (
        decisions_df.select("risk_probability", LABEL, "risk_band").first() == decision
    )


def test_extreme_inputs_give_probabilities_of_zero_and_one(spark):
    applicants_df = table(
        spark,
        [VALID_PAYLOAD | {"amount": -1e12}, VALID_PAYLOAD | {"amount": 1e12}],
        APPLICANTS,
    )
    assert collect_sorted(
        with_probability(applicants_df, make_amount_model()).select("probability")
    ) == [(0.0,), (1.0,)]


def test_scoring_raises_on_missing_input_column(spark):
    with pytest.raises(MissingColumnsError, match="txn_value"):
        with_probability(
            table(spark, [VALID_PAYLOAD], APPLICANTS).drop("txn_value"),
            make_amount_model(),
        )


def test_compare_decisions_handles_empty_input_or_no_other_models(spark):
    empty_df = table(spark, [], APPLICANTS)
    assert collect_sorted(
        compare_decisions(empty_df, make_amount_model(), {7: make_amount_model()})
    ) == [(7, 0, 0, 0, 0, None, None)]
    assert (
        compare_decisions(
            table(spark, [VALID_PAYLOAD], APPLICANTS), make_amount_model(), {}
        ).count()
        == 0
    )


def test_exact_auc_matches_pairwise_reference(score_shapes, as_if_large):
    auc_by_model = dict(
        evaluate(score_shapes, ["model"]).select("model", "roc_auc").collect()
    )
    expected = {
        name: pytest.approx(brute_force.roc_auc(LABELS, scores), abs=1e-12)
        for name, scores in SCORES.items()
    }
    assert auc_by_model == expected | {"one class": None}


def test_auc_bounds_contain_exact_auc(score_shapes):
    bounds = collect_by_key(
        bounded_roc_auc(score_shapes, "model", [*SCORES, "one class", "no rows"]),
        "model",
    )
    for name, scores in SCORES.items():
        row = bounds[name]
        assert (
            row.auc_lower - 1e-12
            <= brute_force.roc_auc(LABELS, scores)
            <= row.auc_upper + 1e-12
        )
        assert (
            row.auc_lower <= row.auc_estimate <= row.auc_upper <= row.auc_lower + 0.004
        )
    assert bounds["one class"][1:] == (1, 0, None, None, None)
    assert bounds["no rows"][1:] == (0, 0, None, None, None)


def test_auc_bounds_hold_for_every_saved_model(spark):
    exact = collect_by_key(evaluation.roc_auc(spark, data_dir("sf0.01")), "model_id")
    bounds = collect_by_key(
        evaluation.approx_roc_auc(spark, data_dir("sf0.01")), "model_id"
    )
    for model_id, row in exact.items():
        assert bounds[model_id][:3] == row[:3]
        assert (
            bounds[model_id].auc_lower - 1e-12
            <= row.roc_auc
            <= bounds[model_id].auc_upper + 1e-12
        )


def test_confusion_metrics_use_strict_threshold_and_return_zero_on_zero_division(spark):
    scores_df = scored(spark, [("m", 1, 0.5), ("m", 0, 0.5), ("m", 0, 0.1)])
    assert confusion_metrics(scores_df).first() == (0, 0, 1, 2, 2 / 3, 0.0, 0.0, 0.0)


def test_threshold_curve_is_exact_at_percent_boundaries(spark):
    scores = [
        score
        for percent in range(1, 101)
        for score in (percent / 100, math.nextafter(percent / 100, 0))
    ]
    curve = collect_by_key(
        metrics_by_threshold(scored(spark, [("m", 1, score) for score in scores])),
        "threshold_percent",
    )
    assert {percent: row.tp for percent, row in curve.items()} == {
        percent: sum(p >= percent / 100 for p in scores) for percent in range(101)
    }
    assert [percent for percent, row in curve.items() if row.is_best_f1] == [0]
