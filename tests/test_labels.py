"""Tests for customer features and rank-based risk labels."""

from datetime import date, datetime

import pytest

from riskloom.config import (
    AMOUNT_STATISTICS,
    CALENDAR,
    LABEL,
    MODEL_INPUTS,
    RFM,
    FeatureList,
    TransactionColumns,
)
from riskloom.errors import MissingColumnsError
from riskloom.operators.approximate import add_approx_rank_labels
from riskloom.operators.columns import drop_columns
from riskloom.operators.customers import rfm_at
from riskloom.operators.features import (
    build_customer_features,
    labeled_transactions,
    build_training_matrix,
    with_amount_statistics,
    with_calendar,
    with_history_statistics,
)
from riskloom.operators.history import MonthlyActivity, label_transitions
from riskloom.operators.labels import label_customers, rank_labels
from riskloom.runtime import create_local_df, materialize
from tests.builders import NAN, make_payment, table
from tests.support import collect_by_key, collect_sorted

CUSTOM_COLUMNS = TransactionColumns(
    customer="Client", transaction="Receipt", time="PaidAt", amount="Paid"
)


@pytest.fixture
def three_payments(spark):
    rows = [
        ("a", "r1", 100, "2023-01-01 10:00:00"),
        ("a", "r2", 200, "2023-02-15 14:30:00"),
        ("b", "r3", 150, "2023-03-10 08:00:00"),
    ]
    return create_local_df(
        spark, rows, "Client string, Receipt string, Paid bigint, PaidAt string"
    )


def test_features_support_custom_column_names(three_payments):
    features_df = with_calendar(
        with_amount_statistics(three_payments, CUSTOM_COLUMNS), "PaidAt"
    )
    actual = collect_by_key(
        features_df.select("Receipt", *AMOUNT_STATISTICS, *CALENDAR), "Receipt"
    )
    assert actual["r1"][1:] == (300, 150, 2, pytest.approx(70.710678), 10, 1, 1, 2023)
    assert actual["r3"][1:] == (150, 150, 1, 0, 8, 10, 3, 2023)


def test_recency_counts_24_hour_periods_not_calendar_days(three_payments):
    labels = label_customers(three_payments, CUSTOM_COLUMNS).select(
        "Client", *RFM, "risk_score", "threshold", LABEL
    )
    threshold = pytest.approx(0.791667)
    assert collect_sorted(labels) == [
        ("a", 23, 2, 300, 2 / 3, threshold, 0),
        ("b", 1, 1, 150, 5 / 6, threshold, 1),
    ]


def test_rfm_at_counts_non_null_amounts_and_includes_rows_after_snapshot(spark):
    rows = [
        (1, date(2026, 1, 1), 100),
        (1, date(2026, 1, 15), 200),
        (2, date(2026, 2, 3), None),
    ]
    rows += [(3, None, 5), (None, None, None)]
    orders = create_local_df(spark, rows, "buyer bigint, day date, price bigint")
    rfm = rfm_at(orders, "buyer", "day", "price", datetime(2026, 2, 1))
    assert collect_sorted(rfm) == [(1, 17, 2, 300), (2, -2, 0, 0), (3, None, 1, 5)]


def test_monetary_rank_ties_for_totals_equal_to_the_cent(spark):
    rows = [make_payment("a", 0.1, "2026-01-01"), make_payment("a", 0.2, "2026-01-01")]
    rows += [make_payment("b", 0.3, "2026-01-01"), make_payment("b", NAN, "2026-01-01")]
    assert (
        collect_sorted(
            label_customers(table(spark, rows)).select("monetary_rank", LABEL)
        )
        == [(0.75, 1)] * 2
    )


def test_null_customer_rows_advance_snapshot_and_undated_customers_are_not_high_risk(
    spark,
):
    rows = [
        make_payment("a", 1.0, "2026-01-01"),
        make_payment(None, 1.0, "2026-01-11"),
        make_payment("undated", -5.0, "soon"),
    ]
    labeled_df = labeled_transactions(table(spark, rows)).select(
        "customer_id", "transaction_count", LABEL
    )
    assert collect_sorted(labeled_df) == [
        (None, None, None),
        ("a", 1, 1),
        ("undated", 1, 0),
    ]
    customers = collect_by_key(label_customers(table(spark, rows)), "customer_id")
    assert (customers["a"].recency, customers["undated"].risk_score) == (11, None)


def test_labels_with_no_valid_timestamps(spark):
    labels = label_customers(table(spark, [make_payment("a", 1.0, None)]))
    assert collect_sorted(
        labels.select("recency", "frequency_rank", "threshold", LABEL)
    ) == [(None, 1.0, None, 0)]


def test_approx_labels_are_within_error_bound(spark):
    rfm = materialize(
        spark.range(20_000).selectExpr(
            "id",
            "if(id % 97 = 0, null, floor(pow(rand(1), 3) * 180) + 1) AS recency",
            "floor(1 / (rand(2) + 0.001)) AS frequency",
            "if(id % 3 = 0, 1000d, round(randn(3) * 500, 2)) AS monetary",
        )
    )
    exact = collect_by_key(rank_labels(rfm), "id")
    estimated = collect_by_key(add_approx_rank_labels(rfm), "id")
    for key, row in estimated.items():
        assert row.risk_score == pytest.approx(exact[key].risk_score, abs=0.002)
        assert row[LABEL] == (
            row.risk_score is not None and row.risk_score >= row.threshold
        )
    assert estimated[1].threshold == pytest.approx(exact[1].threshold, abs=0.002)


def test_customer_features_match_configured_feature_list(spark):
    rows = [
        make_payment("a", 2.0, "2026-01-01", channel_id=channel)
        for channel in ("web", "app", None, None, None)
    ]
    transactions = table(spark, [*rows, make_payment("b", None, "2026-01-01")])
    features = build_customer_features(
        transactions, FeatureList(("avg_transaction_amount",), ("channel_id",))
    )
    assert collect_sorted(features) == [("a", 2.0, "app", 0), ("b", None, None, 1)]
    for unknown_features in (
        FeatureList(("shoe_size",), ()),
        FeatureList((), ("shoe_size",)),
    ):
        with pytest.raises(MissingColumnsError, match="shoe_size"):
            build_customer_features(transactions, unknown_features)


def test_training_matrix_excludes_leaky_features_and_unlabeled_rows(spark, caplog):
    labeled_df = labeled_transactions(
        table(
            spark, [make_payment("a", NAN, "2026-01-02"), make_payment(None, 1.0, None)]
        )
    )
    with caplog.at_level("INFO", "riskloom"):
        matrix = build_training_matrix(labeled_df)
    assert matrix.columns == [*MODEL_INPUTS, LABEL]
    assert collect_sorted(matrix) == [(None, None, None, 0, 2, 1, 2026, 1)]
    assert "dropped 1 of 2 rows" in caplog.text


def test_drop_columns_is_case_sensitive_and_ignores_missing_columns(three_payments):
    assert drop_columns(three_payments, ["Receipt", "paid", "absent"]).columns == [
        "Client",
        "Paid",
        "PaidAt",
    ]


def test_history_statistics_include_tied_timestamps_for_hot_key(spark, as_if_large):
    rows = [
        make_payment("hot", 2.0, f"2026-01-01 00:00:{second:02}")
        for second in range(60)
    ]
    rows += [make_payment("hot", 1.0, "2026-01-02")] * 60 + [
        make_payment("hot", 9.0, "never")
    ]
    rows += [
        make_payment("quiet", None, "2026-01-01"),
        make_payment("quiet", 9.0, "never"),
        make_payment(None, 1.0, "2026-01-01"),
    ]
    history = with_history_statistics(table(spark, rows))
    expected = [("hot", count, 2.0 * count) for count in range(1, 61)]
    expected += [("hot", 120, 180.0)] * 60 + [("quiet", 0, 0.0)]
    assert (
        collect_sorted(
            history.select(
                "customer_id", "transaction_count", "total_transaction_amount"
            )
        )
        == expected
    )


def test_monthly_labels_skip_empty_months_and_keep_inactive_customers(spark):
    rows = [
        make_payment("a", 5.0, "2026-02-01T01:00:00+03:00"),
        make_payment("b", 9.0, "2026-03-10"),
        make_payment("a", 70.0, None),
    ]
    activity = MonthlyActivity(table(spark, rows))
    january, march = activity.months
    assert (january, march) == (date(2026, 1, 1), date(2026, 3, 1))
    history = activity.labels()
    assert collect_sorted(history.drop("risk_score")) == [
        (january, "a", 1, 1, 5.0, 1),
        (march, "a", 38, 1, 5.0, 1),
        (march, "b", 1, 1, 9.0, 0),
    ]
    expected_transitions = [
        (january, "new", 1, 1, 1.0),
        (march, "high", 1, 1, 1.0),
        (march, "new", 0, 1, 1.0),
    ]
    assert collect_sorted(label_transitions(history)) == expected_transitions
    with pytest.raises(ValueError, match="2026-02-01"):
        activity.labels([date(2026, 2, 1)])
