"""Tests for the physical plan properties that queries need to scale."""

import re
from unittest import mock

import pytest

from riskloom.operators import approximate, explain
from riskloom.operators.explain import build_waterfall
from riskloom.operators.ordering import PercentileRanking
from riskloom.operators.scoring import with_decision
from riskloom.queries import evaluation, explanations, features, profiling, splits
from riskloom.sources.model_store import load_latest_model
from riskloom.sources.tables import read_table
from tests.builders import make_amount_model
from tests.support import data_dir, get_query_plan


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_customer_aggregates_prune_columns_and_partially_aggregate_before_one_shuffle(
    spark, folder
):
    plan = get_query_plan(features.customer_aggregates(spark, folder))
    assert "ReadSchema: struct<customer_id:string,amount:double>" in plan
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert "partial_sum" in plan and count_shuffles(plan) == 1


def test_customer_aggregates_are_broadcast_only_when_small(spark, folder, request):
    assert (
        count_shuffles(get_query_plan(features.attach_aggregates(spark, folder))) == 0
    )
    request.getfixturevalue("as_if_large")
    plan = get_query_plan(features.attach_aggregates(spark, folder))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(customer_id#\d+, _salt", plan))
        == count_shuffles(plan)
        == 2
    )


def test_ranking_shuffles_once_and_skips_shuffle_for_low_cardinality(spark, folder):
    plan = get_query_plan(profiling.percentile_rank(spark, folder))
    assert count_shuffles(plan) == 1 and "SinglePartition" not in plan
    pricing_ranking = PercentileRanking(
        read_table(spark, folder, "raw_transactions"), ["pricing_strategy"]
    )
    assert count_shuffles(get_query_plan(pricing_ranking.rows)) == 0


@pytest.mark.parametrize(
    "query", [splits.stratified_split, splits.stratified_folds, splits.balanced_weights]
)
def test_splits_folds_and_weights_are_assigned_without_shuffle(spark, folder, query):
    assert count_shuffles(get_query_plan(query(spark, folder))) == 0


def test_trees_are_evaluated_once_without_shuffle(spark, folder):
    model = load_latest_model(read_table(spark, folder, "model_registry"))
    applicants_df = read_table(spark, folder, "applicants")
    for result in (
        with_decision(applicants_df, model).filter("is_high_risk = 1"),
        build_waterfall(applicants_df, model, ["applicant_id"]),
    ):
        plan = get_query_plan(result)
        assert plan.count("ArrowEvalPython") == 1 and count_shuffles(plan) == 0


def shuffles_only_partial_aggregates(plan: str) -> bool:
    lines = plan.splitlines()
    last_exchange_index = max(
        index for index, line in enumerate(lines) if re.search(r"\bExchange ", line)
    )
    return "partial_" in lines[last_exchange_index + 1]


def test_mean_contributions_shuffle_only_partial_aggregates(spark, folder):
    plan = get_query_plan(explanations.shap_direction(spark, folder))
    assert shuffles_only_partial_aggregates(plan) and re.search(
        r"keys=\[place#\d+\], functions=\[partial_avg", plan
    )


def test_logistic_summary_aggregates_value_counts_per_feature(spark, folder):
    with mock.patch.object(
        explain, "materialize", wraps=explain.materialize
    ) as materialize_spy:
        explain.summarize_contributions(
            read_table(spark, folder, "applicants"), make_amount_model()
        )
    (materialized_df,) = materialize_spy.call_args.args
    assert len(materialized_df.columns) == 4 and shuffles_only_partial_aggregates(
        get_query_plan(materialized_df)
    )


def test_auc_bounds_use_cached_scores(spark, folder):
    def auc_bounds_with_cache_check(scores, *args):
        assert scores.is_cached
        return original_auc_bounds(scores, *args)

    original_auc_bounds = approximate._area_bounds
    with mock.patch.object(approximate, "_area_bounds", auc_bounds_with_cache_check):
        assert evaluation.approx_roc_auc(spark, folder).count() == 7


def test_estimate_importance_processes_only_sampled_rows(spark, folder):
    training_df = read_table(spark, data_dir("sf0.1"), "training_rows")
    with_inputs = mock.Mock(side_effect=lambda sample: sample)
    model = load_latest_model(read_table(spark, folder, "model_registry"))
    explain.estimate_importance(training_df, model, with_inputs=with_inputs)
    samples = [call.args[0] for call in with_inputs.call_args_list]
    assert sum(
        sample.count() for sample in samples
    ) < training_df.count() / 2 and not count_shuffles(get_query_plan(samples[-1]))
