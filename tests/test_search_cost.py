"""Tests that hyperparameter search fits the expected trees with a Spark job count independent of ensemble size."""

import numpy as np
import pytest

from riskloom.config import LABEL
from riskloom.models.model import BOOSTING
from riskloom.models.search import search
from riskloom.operators.splits import stratified_folds
from riskloom.sources.schemas import TRAINING_ROWS
from tests.brute_force import impute_inputs, probability
from tests.builders import table, training_rows

ROWS = [row for row in training_rows(1500) if row[LABEL] is not None]
LONG_BOOSTING_GRID = {
    BOOSTING: {"trees": (100,), "learning_rate": (0.05,), "max_depth": (3,)}
}
# LONG_BOOSTING_GRID trains 1,200 tree levels across three folds and the refit.
MAX_SPARK_JOBS = 400


@pytest.fixture(scope="module")
def rows(spark):
    return table(spark, ROWS, TRAINING_ROWS).coalesce(2)


@pytest.fixture
def jobs_so_far(spark):
    def get_latest_job_id():
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup())

    spark.range(1).collect()
    baseline_job_id = get_latest_job_id()
    return lambda: get_latest_job_id() - baseline_job_id


def scores(model, records):
    return probability(model, impute_inputs(model, records))


def test_boosting_search_does_not_launch_a_job_per_tree_level(rows, jobs_so_far):
    result = search(stratified_folds(rows), LONG_BOOSTING_GRID)[BOOSTING]
    assert 0 < jobs_so_far() < MAX_SPARK_JOBS
    assert len(result.model.trees.roots) == 100 and result.best.mean_auc > 0.75
