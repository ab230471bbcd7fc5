"""Tests for feature contributions and their summaries, checked against brute-force Shapley values."""

from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pytest

from riskloom.config import MODEL_INPUTS
from riskloom.errors import ConsistencyError
from riskloom.models.model import BOOSTING, FOREST
from riskloom.operators import explain
from riskloom.queries import explanations
from riskloom.sources.model_store import load_latest_model, load_registry_models
from riskloom.sources.schemas import APPLICANTS
from riskloom.sources.tables import read_table
from tests.brute_force import (
    impute_inputs,
    conditional_output,
    probability,
    shapley_values,
)
from tests.builders import (
    make_amount_model,
    random_applicants,
    random_tree_model,
    table,
)
from tests.support import collect_by_key, data_dir, collect_sorted

MODELS = {
    "logistic": make_amount_model(intercept=0.3),
    "forest": random_tree_model(FOREST, depth=8, trees=3),
    "boosting": random_tree_model(BOOSTING, depth=3),
}
APPLICANT_ROWS = random_applicants(400)


@pytest.fixture
def forms(spark):
    return table(spark, APPLICANT_ROWS, APPLICANTS)


def assert_contributions(actual, model, rows):
    """Check ``actual``, a list of (id, base value, *contributions, output) in ``rows`` order, against brute force."""
    x = impute_inputs(model, rows)
    expected = [
        conditional_output(model, x, []),
        shapley_values(model, x),
        conditional_output(model, x, range(7)),
    ]
    np.testing.assert_allclose(
        np.array(actual)[:, 1:], np.column_stack(expected), atol=1e-11
    )


def assert_summary(summary_df, model, rows):
    x = impute_inputs(model, rows)
    shap_values = shapley_values(model, x)
    actual = collect_by_key(summary_df, "feature")
    importance_order = list(
        np.argsort(-np.abs(shap_values).mean(axis=0).round(9), kind="stable")
    )
    for feature_index, name in enumerate(MODEL_INPUTS):
        shap = shap_values[:, feature_index]
        correlation = (
            np.corrcoef(x[:, feature_index], shap)[0, 1]
            if np.ptp(shap) > 1e-12
            else None
        )
        quantiles = np.quantile(shap, [0, 0.25, 0.5, 0.75, 1])
        expected = (
            importance_order.index(feature_index) + 1,
            np.abs(shap).mean(),
            shap.mean(),
            *quantiles,
            correlation,
        )
        assert actual[name][1:] == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("partitions", [1, 40])
@pytest.mark.parametrize("name", MODELS)
def test_contributions_are_exact_in_large_and_small_batches(forms, name, partitions):
    actual = collect_sorted(
        explain.with_contributions(
            forms.repartition(partitions), MODELS[name], ["applicant_id"]
        )
    )
    assert_contributions(actual, MODELS[name], APPLICANT_ROWS)
    assert all(row[-2] == 0 for row in actual)


@pytest.mark.parametrize("name", MODELS)
def test_waterfall_accumulates_from_base_value_to_output(forms, name):
    model = MODELS[name]
    x = impute_inputs(model, APPLICANT_ROWS)
    shap_values = shapley_values(model, x)
    base_values = conditional_output(model, x, [])
    scores = probability(model, x)
    feature_order = np.argsort(-np.abs(shap_values).round(9), axis=1, kind="stable")
    steps = explain.build_waterfall(forms, model, ["applicant_id"]).collect()
    assert len(steps) == shap_values.size
    for step in steps:
        row = step.applicant_id
        feature_indices = feature_order[step.applicant_id, : step.step_no]
        assert (step.feature, step.input_value) == (
            MODEL_INPUTS[feature_indices[-1]],
            x[row, feature_indices[-1]],
        )
        running_total = base_values[row] + shap_values[row, feature_indices].sum()
        assert step[4:8] == pytest.approx(
            (
                shap_values[row, feature_indices[-1]],
                base_values[row],
                running_total,
                scores[row],
            )
        )
        assert step.risk_band == ("High Risk" if scores[row] >= 0.5 else "Low Risk")


@pytest.mark.parametrize("name", MODELS)
def test_cell_level_summary_matches_row_level_summary(forms, name):
    assert_summary(
        explain.summarize_contributions(forms, MODELS[name]),
        MODELS[name],
        APPLICANT_ROWS,
    )


def test_summary_raises_when_additivity_check_fails(forms):
    nodes = MODELS["boosting"].nodes
    # Deliberately corrupt the model by setting the cover of each root node to 0.
    covers = pc.if_else(pc.equal(nodes["node_no"], 0), 0.0, nodes["cover"])
    corrupt_model = replace(
        MODELS["boosting"],
        nodes=nodes.set_column(nodes.column_names.index("cover"), "cover", covers),
    )
    with pytest.raises(ConsistencyError), np.errstate(all="ignore"):
        explain.summarize_contributions(forms, corrupt_model)


def test_direction_is_flagged_only_if_it_contradicts_expectation(forms):
    summary_df = explain.summarize_contributions(forms, make_amount_model())
    flagged = collect_by_key(explain.flag_directions(summary_df), "feature")
    assert flagged["amount"][3:] == ("lowers", "raises", True)
    assert flagged["txn_value"][3:] == ("lowers", None, False)
    assert flagged["transaction_day"][3:] == (None, None, False)
    assert (
        explain.flag_directions(summary_df, {"amount": "raises"})
        .filter("is_concerning")
        .count()
        == 0
    )


def test_mean_contributions_for_multiple_models_in_one_scan(forms):
    models = dict(enumerate(MODELS.values()))
    actual = {
        (row.model_id, row.feature): row[2:]
        for row in explain.mean_contributions(forms, models).collect()
    }
    for model_id, model in models.items():
        means = shapley_values(model, impute_inputs(model, APPLICANT_ROWS)).mean(axis=0)
        for rank, feature_index in enumerate(
            np.argsort(-np.abs(means).round(9), kind="stable"), start=1
        ):
            assert actual[model_id, MODEL_INPUTS[feature_index]] == (
                pytest.approx(means[feature_index], abs=1e-12),
                rank,
            )


@pytest.mark.parametrize("name", ["logistic", "forest"])
def test_importance_estimate_meets_tolerance_when_initial_sample_is_too_small(
    spark, monkeypatch, name
):
    monkeypatch.setattr(explain, "_FIRST_SAMPLE", 50)
    rows = random_applicants(5000)
    model = MODELS[name]
    exact = np.abs(shapley_values(model, impute_inputs(model, rows))).mean(axis=0)
    estimates_df = explain.estimate_importance(
        table(spark, rows, APPLICANTS), model, tolerance=0.1
    )
    actual = collect_by_key(estimates_df, "feature")
    assert [actual[name].importance_estimate for name in MODEL_INPUTS] == pytest.approx(
        exact, abs=0.1 * exact.max()
    )
    assert actual["transaction_year"][1:] == (5000, 0.0, 7)


def test_saved_tree_models_produce_exact_contributions(spark):
    folder = data_dir("sf0.001")
    models = load_registry_models(read_table(spark, folder, "model_registry"))
    applicants = (
        read_table(spark, folder, "applicants")
        .orderBy("applicant_id")
        .toArrow()
        .to_pylist()
    )
    forest = max(
        (model for model in models.values() if model.family == FOREST),
        key=lambda model: model.version,
    )
    assert_contributions(
        collect_sorted(explanations.shap_forest(spark, folder)), forest, applicants
    )
    boosting_rows = collect_sorted(explanations.shap_boosting(spark, folder))
    for model_id in (
        model_id for model_id, model in models.items() if model.family == BOOSTING
    ):
        assert_contributions(
            [row[1:] for row in boosting_rows if row[0] == model_id],
            models[model_id],
            applicants,
        )


def test_model_review_summarizes_latest_model_on_training_rows(spark):
    folder = data_dir("sf0.001")
    model = load_latest_model(read_table(spark, folder, "model_registry"))
    training_df = read_table(spark, folder, "training_rows")
    assert_summary(
        explanations.model_review_job(spark, folder),
        model,
        training_df.toArrow().to_pylist(),
    )
