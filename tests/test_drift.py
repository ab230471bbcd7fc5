"""Tests for the population stability index (PSI): bin assignment and the size of Spark's generated code."""

import math
import re

import pytest

from riskloom.operators.drift import PSI_ALERT_THRESHOLD, BINS, compute_psi
from riskloom.runtime import create_local_df
from tests.builders import NAN
from tests.support import collect_sorted

SCHEMA = "period int, x double"
BASELINE = [None, -3.0, 0.0, 0.0, 1.0, 2.0, 2.0, 2.0, 5.0, 7.5]
PERIODS = {
    None: [None, NAN],
    1: [
        None,
        NAN,
        -math.inf,
        -0.0,
        0.0,
        2.0,
        2.0,
        math.nextafter(2.0, 3.0),
        5.0,
        9.0,
        math.inf,
    ],
    2: BASELINE * 2,
}


def is_missing(value):
    return value is None or math.isnan(value)


def shares(values, cuts):
    bins = [
        BINS if is_missing(value) else sum(cut < value for cut in cuts)
        for value in values
    ]
    return [
        max(bins.count(bin_index) / len(bins), 0.0001) for bin_index in range(BINS + 1)
    ]


@pytest.mark.parametrize(
    "cuts", [[], [0.0, 2.0, 2.0, 2.0, 5.0], [5.0, -0.0, 2.0], list(range(-1, 8))]
)
def test_bin_index_is_number_of_cut_points_strictly_below_value(spark, cuts):
    baseline_df = create_local_df(spark, [(0, value) for value in BASELINE], SCHEMA)
    current_df = create_local_df(
        spark,
        [(period, value) for period, values in PERIODS.items() for value in values],
        SCHEMA,
    )
    expected = []
    for period, values in PERIODS.items():
        psi = sum(
            (a - b) * math.log(a / b)
            for a, b in zip(shares(values, cuts), shares(BASELINE, cuts))
        )
        missing_count = sum(map(is_missing, values))
        expected.append(
            (
                period,
                "x",
                len(values),
                missing_count,
                pytest.approx(psi),
                psi >= PSI_ALERT_THRESHOLD,
            )
        )
    assert (
        collect_sorted(compute_psi(baseline_df, current_df, {"x": cuts}, "period"))
        == expected
    )


def test_empty_baseline_returns_null_psi_and_empty_current_data_returns_no_rows(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    nonempty_df = create_local_df(spark, [(1, 1.0), (1, None)], SCHEMA)
    assert collect_sorted(compute_psi(empty_df, nonempty_df, {"x": []}, "period")) == [
        (1, "x", 2, 1, None, None)
    ]
    assert (
        collect_sorted(compute_psi(nonempty_df, empty_df, {"x": [1.0]}, "period")) == []
    )


@pytest.mark.parametrize("features", [6, 24])
def test_binning_codegen_stays_within_jit_method_size_limit(
    spark, configure, capsys, features
):
    configure("spark.sql.adaptive.enabled", False)
    cuts = {f"x{i}": [float(cut) for cut in range(1, BINS)] for i in range(features)}
    df = create_local_df(
        spark,
        [(1,) * (features + 1)],
        ", ".join(f"{name} int" for name in ["period", *cuts]),
    )
    compute_psi(df, df, cuts, "period").explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # HotSpot does not JIT-compile methods larger than 8,000 bytes.
    assert max(map(int, method_sizes)) <= 8000
