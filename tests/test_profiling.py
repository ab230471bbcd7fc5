"""Tests for column profiling edge cases and the error bounds of approximate profiles."""

from collections import Counter

import numpy as np
import pytest

from riskloom.operators.approximate import approx_percentiles, approx_text_summary
from riskloom.operators.profiling import (
    Distributions,
    correlations,
    first_rows,
    overview,
    text_summary,
)
from riskloom.runtime import create_local_df
from riskloom.sources.tables import read_table
from tests.builders import NAN
from tests.support import collect_by_key, data_dir, collect_sorted

NUMERIC_COLUMNS = ["steps", "constant", "single", "blank"]


@pytest.fixture(scope="module")
def awkward(spark):
    columns = (
        [1.0, 2.0, 3.0, 4.0, NAN],
        [0.1] * 5,
        [7, *[None] * 4],
        [None] * 5,
        ["b", "", "b", "", None],
        [None] * 5,
    )
    schema = "steps double, constant double, single int, blank double, word string, nothing string"
    return create_local_df(spark, zip(*columns), schema)


def make_distributions(spark, values):
    return Distributions(
        create_local_df(spark, enumerate(values), "id int, x double"), ["x"]
    )


def test_overview_counts_nan_but_not_empty_string_as_missing(awkward):
    actual = collect_by_key(overview(awkward), "column_name")
    assert actual["steps"] == ("steps", 1, "double", 5, 6, 1, 20.0)
    assert actual["word"].missing_count == 1
    assert overview(awkward.limit(0)).first()[3:] == (0, 6, 0, None)


def test_first_rows_sorts_missing_values_first(awkward):
    assert collect_sorted(
        first_rows(awkward, "constant", 2).select("row_no", "steps")
    ) == [(1, None), (2, 1.0)]


def test_summary_handles_constant_single_value_and_all_null_columns(awkward):
    assert collect_sorted(Distributions(awkward).summary()) == [
        ("blank", 0, *[None] * 7),
        ("constant", 5, 0.1, 0.0, *[0.1] * 5),
        ("single", 1, 7.0, None, *[7.0] * 5),
        ("steps", 4, 2.5, pytest.approx(1.290994), 1.0, 1.75, 2.5, 3.25, 4.0),
    ]


@pytest.mark.parametrize("summarize", [text_summary, approx_text_summary])
def test_text_summary_counts_empty_strings_and_handles_all_null_columns(
    awkward, summarize
):
    actual = collect_sorted(summarize(awkward.where("steps <> 1")))
    assert actual == [("nothing", 0, 0, None, None), ("word", 3, 2, "", 2)]


def test_constant_columns_have_one_bin_and_no_density_or_correlation(awkward):
    distributions = Distributions(awkward)
    assert collect_sorted(distributions.histogram(["single", "blank"])) == [
        ("single", 0, 1, 6.5, 7.5, 1)
    ]
    assert collect_sorted(
        distributions.density(NUMERIC_COLUMNS).groupBy("column_name").count()
    ) == [("steps", 200)]
    assert collect_sorted(distributions.box_plot(["blank"])) == [
        ("blank", 0, *[None] * 5, 0, 0)
    ]
    non_null_correlations = correlations(awkward, NUMERIC_COLUMNS).where(
        "correlation IS NOT NULL"
    )
    assert collect_sorted(non_null_correlations) == [("steps", "steps", 4, 1.0)]


def test_histogram_bins_are_left_inclusive_and_empty_bins_are_kept(spark):
    bins = make_distributions(spark, [0.1, 0.3, 0.7, 1.1]).histogram(["x"], bins=10)
    assert [
        count for _, count in collect_sorted(bins.select("bin_no", "value_count"))
    ] == [1, 0, 1, 0, 0, 0, 1, 0, 0, 1]


def test_density_includes_grid_points_beyond_kernel_cutoff(spark):
    values = np.array([*np.random.default_rng(0).random(3000).round(2), 1e6])
    curve = (
        make_distributions(spark, values.tolist())
        .density(["x"])
        .orderBy("point_no")
        .collect()
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    distances = (
        np.linspace(values.min(), values.max(), 200)[:, None] - values
    ) / bandwidth
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(
        [row.density for row in curve],
        np.where(expected < 1e-300, 0, expected),
        rtol=1e-8,
    )
    assert curve[100].density == 0


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    distribution = make_distributions(
        spark, [-0.21, -0.2, 0.1, 0.2, 0.2, 0.2, 0.3, 0.6, 0.61]
    )
    assert collect_sorted(distribution.box_plot(["x"])) == [
        ("x", 9, 0.1, 0.2, 0.3, -0.2, 0.6, 1, 1)
    ]
    assert collect_sorted(distribution.outliers(["x"], ["id"])) == [
        ("x", 0, -0.21, "low", -0.2),
        ("x", 8, 0.61, "high", 0.6),
    ]


def test_approx_percentiles_are_within_rank_error(spark, awkward):
    transactions = read_table(spark, data_dir("sf0.01"), "raw_transactions")
    transactions_pdf = transactions.toArrow().to_pandas()
    estimates = approx_percentiles(transactions.repartition(50)).collect()
    assert len(estimates) == 15
    for name, percent, count, estimate in estimates:
        values = transactions_pdf[name].dropna()
        assert count == len(values)
        assert (
            (values < estimate).mean() - 0.001
            <= percent / 100
            <= (values <= estimate).mean() + 0.001
        )
    assert collect_sorted(approx_percentiles(awkward.select("blank"), [50])) == [
        ("blank", 50, 0, None)
    ]


def test_approx_text_summary_is_within_error_bounds(spark):
    transactions = read_table(spark, data_dir("sf0.1"), "raw_transactions")
    arrow_table = transactions.toArrow()
    for name, count, distinct_count, top_value, top_count in approx_text_summary(
        transactions
    ).collect():
        counts = Counter(arrow_table[name].drop_null().to_pylist())
        assert count == counts.total()
        assert distinct_count == pytest.approx(len(counts), rel=0.03)
        assert max(counts.values()) - counts[top_value] <= count / 1000
        assert (
            top_count is None
            if top_value is None
            else abs(top_count - counts[top_value]) <= count / 1000
        )
