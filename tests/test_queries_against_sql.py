"""Tests that each query with a reference SQL statement matches DuckDB's result for that statement."""

import importlib
import pkgutil
import re

import pytest

import riskloom.queries
from riskloom.queries import (
    evaluation,
    features,
    labels,
    profiling,
    scoring,
    splits,
    tracking,
)
from riskloom.sources import model_store
from tests.support import assert_matches_sql, data_dir, get_query_plan

MODULES = [
    importlib.import_module(f"riskloom.queries.{module_info.name}")
    for module_info in pkgutil.iter_modules(riskloom.queries.__path__)
]
STATEMENTS = {
    getattr(module, name.removesuffix("_SQL").lower()): statement
    for module in MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}
SIZE_DEPENDENT = [
    features.point_in_time_aggregates,
    labels.label_job,
    labels.high_risk_transactions,
    labels.monthly_label_backfill,
    profiling.percentile_rank,
    splits.stratified_folds,
    evaluation.segment_metrics,
    tracking.champion_registration,
]


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, query):
    input_dir = data_dir("sf0.001")
    result = query(spark, input_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result)
    )
    assert_matches_sql(result, STATEMENTS[query], input_dir)


@pytest.mark.parametrize("query", SIZE_DEPENDENT)
def test_query_matches_reference_sql_on_large_data_paths(spark, as_if_large, query):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(query(spark, input_dir), STATEMENTS[query], input_dir)


@pytest.mark.parametrize(
    "query", [evaluation.classification_metrics, scoring.version_comparison]
)
def test_query_matches_reference_sql_with_batched_models(spark, monkeypatch, query):
    monkeypatch.setattr(model_store, "MODELS_PER_GROUP", 3)
    assert_matches_sql(
        query(spark, data_dir("sf0.001")), STATEMENTS[query], data_dir("sf0.001")
    )
