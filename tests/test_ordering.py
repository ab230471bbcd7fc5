"""Tests that ranks, quantiles, running totals and joins match naive implementations, including on large-data paths."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.operators.joins import join_lookup
from riskloom.operators.ordering import ROWS, PercentileRanking, ValueOrder
from riskloom.runtime import create_local_df
from tests.builders import NAN
from tests.support import collect_sorted

_RANDOM = np.random.default_rng(0)
VALUE_DISTRIBUTIONS = {
    "wide": _RANDOM.standard_cauchy(600) * 1e3,
    "narrow": 0.5 + _RANDOM.random(600) * 1e-12,
    "one hot value": np.where(
        _RANDOM.random(600) < 0.4, 1000.0, 999.5 + _RANDOM.random(600)
    ),
    "around zero": _RANDOM.choice([-1e-300, -0.0, 0.0, 5e-324, 1e-9], 600),
}


def make_values_df(spark, values):
    return create_local_df(spark, enumerate(values), "id bigint, x double")


def test_ties_get_average_rank_and_missing_values_get_null(spark):
    ranking = PercentileRanking(
        make_values_df(spark, [10.0, 20.0, 20.0, 30.0, None, NAN]), ["x"]
    )
    ranks = collect_sorted(
        ranking.rows.select("id", ranking.rank("x"), ranking.rank("x", ascending=False))
    )
    assert [row[1:] for row in ranks] == [
        (0.25, 1),
        (0.625, 0.625),
        (0.625, 0.625),
        (1, 0.25),
        *[(None, None)] * 2,
    ]


@pytest.mark.parametrize("shape", VALUE_DISTRIBUTIONS)
def test_distributed_ranks_and_quantiles_match_pandas_and_numpy(
    spark, as_if_large, shape
):
    values = VALUE_DISTRIBUTIONS[shape]
    probabilities = [0, 0.1, 0.25, 0.5, 0.75, 1]
    df = make_values_df(spark, values.tolist())
    ranking = PercentileRanking(df, ["x"])
    ranks = [
        rank for _, rank in collect_sorted(ranking.rows.select("id", ranking.rank("x")))
    ]
    assert ranks == pd.Series(values).rank(pct=True).tolist()
    quantiles = ValueOrder(df, "x").quantiles(probabilities)[()]
    assert list(map(float, quantiles)) == pytest.approx(
        np.quantile(values, probabilities), rel=1e-14, abs=1e-320
    )


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(1, 5)),
        min_size=1,
        max_size=40,
    )
)
def test_values_at_treats_weights_as_repeated_rows(spark, as_if_large, rows):
    repeated_values = sorted(value for value, weight in rows for _ in range(weight))
    order = ValueOrder(
        create_local_df(spark, rows, "x bigint, weight bigint"), "x", weights=["weight"]
    )
    assert order.values_at({(): range(len(repeated_values))}, "weight") == {
        (): dict(enumerate(repeated_values))
    }


def test_running_totals_include_ties_and_bound_bucket_sort_size(spark, as_if_large):
    rows = [(i % 2, 2**60 + (0 if i % 3 == 0 else i // 4), i) for i in range(400)]
    df = create_local_df(spark, rows, "part int, x bigint, weight bigint")
    order = ValueOrder(df, "x", ["part"], ["weight"])
    expected = [
        (part, x, sum(w for p, y, w in rows if p == part and y <= x))
        for part, x, _ in rows
    ]
    assert collect_sorted(order.with_running_totals(df)) == sorted(expected)
    assert all(
        bucket.tied or bucket.sums[ROWS] <= 20
        for buckets in order.slices.values()
        for bucket in buckets
    )


def test_all_null_column_has_no_quantiles(spark):
    assert ValueOrder(make_values_df(spark, [None]), "x").quantiles([0.5]) == {}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (one third identical hot-key rows, one third null keys) and its lookup table."""
    remainder = F.col("id") % 3
    skewed_df = spark.range(0, 2400, numPartitions=24).select(
        F.when(remainder == 0, "hot")
        .when(remainder == 1, F.concat(F.lit("k"), F.col("id") % 200))
        .alias("key")
    )
    lookup_df = skewed_df.groupBy("key").agg(
        F.count("*").alias("row_count"), F.upper("key").alias("value")
    )
    return skewed_df, lookup_df.where(~F.col("key").eqNullSafe("k7"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(skewed, as_if_large, how):
    skewed_df, lookup_df = skewed
    assert collect_sorted(
        join_lookup(skewed_df, lookup_df, "key", how)
    ) == collect_sorted(skewed_df.join(lookup_df.drop("row_count"), "key", how))


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    skewed, as_if_large
):
    joined_df = join_lookup(*skewed, "key").select(
        "key", F.spark_partition_id().alias("task")
    )
    partition_counts = dict(
        joined_df.groupBy("key").agg(F.count_distinct("task")).collect()
    )
    assert min(partition_counts["hot"], partition_counts[None]) > 4
    assert partition_counts["k1"] == 1
