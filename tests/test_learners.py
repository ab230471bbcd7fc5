"""Tests for model convergence, holdout performance, and agreement between search results and independent fits."""

import numpy as np
import pandas as pd
import pytest
from riskloom.config import LABEL, MODEL_INPUTS
from riskloom.errors import InsufficientDataError
from riskloom.models.model import BOOSTING, FOREST, LOGISTIC
from riskloom.models.search import PARAM_GRIDS, sample_hyperparameters, search
from riskloom.operators.splits import stratified_folds
from riskloom.sources.schemas import TRAINING_ROWS
from tests.brute_force import impute_inputs, fit_logistic_newton, probability, roc_auc
from tests.builders import table, training_rows

ROWS = [row for row in training_rows(2000) if row[LABEL] is not None]
HOLDOUT_ROWS = [row for row in training_rows(1000, seed=1) if row[LABEL] is not None]


@pytest.fixture(scope="module")
def rows(spark):
    return table(spark, training_rows(2000), TRAINING_ROWS).coalesce(2)


def standardize_features(
    train_pdf: pd.DataFrame, input_pdf: pd.DataFrame, feature_cols
) -> np.ndarray:
    train_features = train_pdf[list(feature_cols)].astype(float)
    imputed_train = train_features.fillna(train_features.median())
    imputed_input = (
        input_pdf[list(feature_cols)].astype(float).fillna(train_features.median())
    )
    return (
        (imputed_input - imputed_train.mean()) / imputed_train.std(ddof=0).replace(0, 1)
    ).to_numpy()


def scores(model, records):
    return probability(model, impute_inputs(model, records))


def assert_detects_high_risk_rows(model):
    labels = np.array([row[LABEL] for row in HOLDOUT_ROWS])
    probabilities = scores(model, HOLDOUT_ROWS)
    assert roc_auc(labels, probabilities) > 0.78
    assert (probabilities[labels == 1] > 0.5).mean() > 0.6


def test_hyperparameter_samples_are_unique_reproducible_and_exhaustive_for_small_grids():
    for family in (FOREST, BOOSTING):
        samples = sample_hyperparameters(PARAM_GRIDS[family])
        assert len({tuple(params.items()) for params in samples}) == 5
        assert (
            samples
            == sample_hyperparameters(PARAM_GRIDS[family])
            != sample_hyperparameters(PARAM_GRIDS[family], seed=1)
        )
    assert sample_hyperparameters(PARAM_GRIDS[LOGISTIC]) == [
        {"c": c} for c in (0.01, 0.1, 1, 10)
    ]


def test_search_evaluates_each_candidate_on_held_out_folds(rows):
    folds_df = stratified_folds(rows)
    result = search(folds_df, {LOGISTIC: {"c": (0.0001, 1.0)}})[LOGISTIC]
    folds_pdf = folds_df.toPandas()
    for candidate in result.candidates:
        for fold, auc in enumerate(candidate.fold_aucs):
            train = folds_pdf[folds_pdf.fold != fold]
            test = folds_pdf[folds_pdf.fold == fold]
            train_x = standardize_features(train, train, MODEL_INPUTS)
            test_x = standardize_features(train, test, MODEL_INPUTS)
            _, coefs = fit_logistic_newton(
                train_x, train[LABEL].to_numpy(), **candidate.settings
            )
            assert auc == pytest.approx(roc_auc(test[LABEL], test_x @ coefs), abs=5e-4)
    assert result.best.mean_auc == max(
        candidate.mean_auc for candidate in result.candidates
    )
    assert result.fold_sizes == folds_pdf.groupby("fold").size().tolist()
    assert result.model.inputs[0].fill_value == pytest.approx(folds_pdf.amount.median())


def test_search_raises_when_fold_is_missing_a_class(rows):
    with pytest.raises(InsufficientDataError, match="both classes"):
        search(
            rows.selectExpr("*", f"if({LABEL} = 1, 0, abs(hash(row_id)) % 3) AS fold")
        )
