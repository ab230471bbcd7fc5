"""Schema and sanity checks for queries with no SQL equivalent."""

import pytest

from riskloom.config import LABEL, MODEL_INPUTS
from riskloom.models import search
from riskloom.queries import explanations, labels, training
from tests.support import data_dir

WATERFALL_SCHEMA = (
    "feature string, step_no int, input_value double, contribution double, base_value double, running_output double, "
    "probability double, risk_band string"
)
CASES = {
    training.logistic_regression: (
        "term string, fill_value double, center double, spread double, coef double",
        lambda pdf: pdf.term.tolist() == [*MODEL_INPUTS, "intercept"],
    ),
    training.logistic_search: (
        "c double, fold int, train_rows bigint, test_rows bigint, roc_auc double, mean_roc_auc double, is_best boolean",
        lambda pdf: len(pdf) == 12 and pdf.is_best.sum() == 3,
    ),
    training.random_search: (
        "search_rank int, trees int, learning_rate double, max_depth int, auc_fold_0 double, auc_fold_1 double, "
        "auc_fold_2 double, mean_auc double, row_count bigint",
        lambda pdf: pdf.sort_values("search_rank").mean_auc.is_monotonic_decreasing,
    ),
    training.train_and_explain: (
        f"family string, row_id bigint, customer_id string, is_high_risk int, {WATERFALL_SCHEMA}",
        lambda pdf: set(pdf.groupby("row_id").size()) == {14},
    ),
    training.outcome_training_job: (
        "family string, row_id bigint, customer_id string, fraud_result int, side string, probability double, "
        "test_roc_auc double",
        lambda pdf: set(pdf.groupby("row_id").size()) == {3}
        and pdf.probability.between(0, 1).all(),
    ),
    explanations.shap_direction: (
        "model_id bigint, feature string, mean_shap double, direction_rank int",
        lambda pdf: set(pdf.groupby("model_id").direction_rank.sum()) == {28},
    ),
    explanations.applicant_explanation_job: (
        f"applicant_id bigint, {WATERFALL_SCHEMA}",
        lambda pdf: set(pdf.groupby("applicant_id").step_no.sum()) == {28},
    ),
    explanations.concerning_directions: (
        "feature string, importance_rank int, value_correlation double, expected_direction string, "
        "observed_direction string, is_concerning boolean",
        lambda pdf: set(pdf.feature) == set(MODEL_INPUTS),
    ),
    explanations.approx_shap_importance: (
        "feature string, row_count bigint, importance_estimate double, importance_rank int",
        lambda pdf: pdf.sort_values(
            "importance_rank"
        ).importance_estimate.is_monotonic_decreasing,
    ),
    labels.approx_risk_labels: (
        "customer_id string, recency bigint, frequency bigint, monetary double, risk_score double, threshold double, "
        "is_high_risk int",
        lambda pdf: 0.22 < pdf[LABEL].mean() < 0.28,
    ),
}


@pytest.mark.parametrize("query", CASES)
def test_query_returns_expected_schema_and_plausible_rows(spark, query):
    expected_schema, is_plausible = CASES[query]
    result = query(spark, data_dir("sf0.01"))
    assert ", ".join(map(" ".join, result.dtypes)) == expected_schema
    assert is_plausible(result.toPandas())
