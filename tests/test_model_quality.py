"""Tests that the standard models meet performance thresholds on held-out customers."""

import pytest

from riskloom.config import LABEL
from riskloom.models.model import LOGISTIC
from riskloom.plans.experiments import holdout_scores
from riskloom.queries import training
from riskloom.sources.tables import read_table
from tests.brute_force import roc_auc
from tests.support import collect_by_key, data_dir


@pytest.fixture(scope="module")
def logistic_area(spark):
    scores = holdout_scores(
        read_table(spark, data_dir("sf0.01"), "training_rows"), LOGISTIC
    )
    holdout = scores.where("side = 'test'").toPandas()
    return roc_auc(holdout[LABEL], holdout.probability)


@pytest.mark.parametrize(
    "query",
    [training.random_forest, training.gradient_boosting, training.categorical_logistic],
)
def test_complex_models_are_competitive_with_logistic_baseline(
    spark, logistic_area, query
):
    scores = query(spark, data_dir("sf0.01")).toPandas()
    holdout = scores[scores.side == "test"]
    assert scores.probability.between(0, 1).all()
    assert roc_auc(holdout[LABEL], holdout.probability) >= logistic_area - 0.03
    assert (holdout.probability[holdout[LABEL] == 1] > 0.5).mean() >= 0.4


def test_leaky_features_inflate_roc_auc(spark):
    metrics = collect_by_key(
        training.leakage_comparison(spark, data_dir("sf0.01")), "feature_set"
    )
    assert 0.65 <= metrics["safe"].roc_auc < metrics["leaky"].roc_auc
    assert metrics["leaky"].roc_auc >= 0.85
