"""Tests that splits and folds have exact sizes, group rows by customer and are independent of partitioning."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.config import LABEL
from riskloom.errors import InsufficientDataError
from riskloom.operators import splits
from riskloom.queries.features import customer_feature_table
from riskloom.queries.splits import customer_feature_split
from riskloom.runtime import create_local_df
from riskloom.sources.schemas import TRAINING_ROWS
from tests.brute_force import roc_auc
from tests.builders import table, training_rows
from tests.support import data_dir, collect_sorted

ROWS = training_rows(1500)
VALID_ROWS = [
    row for row in ROWS if row["customer_id"] is not None and row[LABEL] is not None
]
CLASS_SIZES = Counter({row["customer_id"]: row[LABEL] for row in VALID_ROWS}.values())


@pytest.fixture
def rows(spark):
    return table(spark, ROWS, TRAINING_ROWS).select("row_id", "customer_id", LABEL)


def make_labeled_df(spark, *entries):
    rows = [(row_id, *entry) for row_id, entry in enumerate(entries)]
    return create_local_df(
        spark, rows, f"row_id bigint, customer_id string, {LABEL} int"
    )


@settings(database=None)
@given(st.lists(st.integers(2, 10**12), min_size=1, max_size=4))
def test_allocated_counts_sum_to_total_and_are_proportional_within_one(sizes):
    class_sizes = dict(enumerate(sizes))
    total = sum(sizes)
    test_counts = splits.allocate_test_counts(class_sizes, 0.2)
    test_size = -(-total // 5)
    assert sum(test_counts.values()) == test_size
    assert all(
        abs(test_counts[label] * total - test_size * size) < total
        for label, size in class_sizes.items()
    )
    fold_counts = splits.allocate_fold_counts(class_sizes, 3)
    assert [sum(counts) for counts in fold_counts.values()] == sizes
    assert all(
        max(counts) - min(counts) <= 1
        for counts in [
            *fold_counts.values(),
            list(map(sum, zip(*fold_counts.values()))),
        ]
    )


def test_remainder_tie_goes_to_lower_label():
    assert splits.allocate_test_counts({1: 2, 0: 2}, 0.2) == {0: 1, 1: 0}


def test_stratified_split_rejects_single_member_class(spark):
    with pytest.raises(InsufficientDataError, match="single member"):
        splits.stratified_split(make_labeled_df(spark, ("a", 0), ("b", 0), ("c", 1)))


def test_stratified_split_is_exact_random_and_reproducible(rows, as_if_large):
    split_df = splits.stratified_split(rows)
    split_rows = split_df.collect()
    class_sizes = Counter(row[LABEL] for row in ROWS if row[LABEL] is not None)
    assert len(split_rows) == class_sizes.total()
    assert Counter(
        row[LABEL] for row in split_rows if row.side == "test"
    ) == splits.allocate_test_counts(class_sizes, 0.2)
    assert roc_auc(
        (row.side == "test" for row in split_rows), (row.row_id for row in split_rows)
    ) == pytest.approx(0.5, abs=0.06)
    assert collect_sorted(
        splits.stratified_split(rows.repartition(5))
    ) == collect_sorted(split_df)
    assert collect_sorted(splits.stratified_split(rows, seed=7)) != collect_sorted(
        split_df
    )


def test_customer_feature_split_preserves_all_customers(spark):
    input_dir = data_dir("sf0.001")
    split_df = customer_feature_split(spark, input_dir)
    assert collect_sorted(split_df.drop("side")) == collect_sorted(
        customer_feature_table(spark, input_dir)
    )
    split_rows = split_df.collect()
    expected_counts = splits.allocate_test_counts(
        Counter(row[LABEL] for row in split_rows), 0.2
    )
    assert (
        Counter(row[LABEL] for row in split_rows if row.side == "test")
        == expected_counts
    )


def test_customer_split_assigns_each_customer_to_one_split(rows):
    split_rows = splits.split_by_customer(rows, test_share=0.3).collect()
    customers = {(row.customer_id, row[LABEL], row.side) for row in split_rows}
    assert (len(split_rows), len(customers)) == (len(VALID_ROWS), CLASS_SIZES.total())
    test_counts = Counter(label for _, label, side in customers if side == "test")
    assert test_counts == splits.allocate_test_counts(CLASS_SIZES, 0.3)
    assert test_counts.total() == math.ceil(0.3 * len(customers))


def test_customer_folds_are_balanced_overall_and_per_class(rows, as_if_large):
    folds_df = splits.fold_by_customer(rows)
    customers = {(row.customer_id, row[LABEL], row.fold) for row in folds_df.collect()}
    assert len(customers) == CLASS_SIZES.total()
    for labels in ({0}, {1}, {0, 1}):
        fold_sizes = Counter(fold for _, label, fold in customers if label in labels)
        assert (
            set(fold_sizes) == {0, 1, 2}
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
    assert collect_sorted(
        splits.fold_by_customer(rows.repartition(5))
    ) == collect_sorted(folds_df)


def test_unshuffled_fold_allocation_starts_with_first_row_label(spark):
    folds_df = splits.stratified_folds(
        make_labeled_df(spark, *[(None, label) for label in (1, 0, 0, None, 0, 0)])
    )
    assert collect_sorted(folds_df.select("row_id", "fold")) == [
        (0, 0),
        (1, 0),
        (2, 1),
        (4, 1),
        (5, 2),
    ]


def test_customer_class_is_first_non_null_label(spark):
    classes_df = splits.customer_classes(
        make_labeled_df(
            spark, ("a", None), ("a", 0), ("a", 1), ("a", 1), ("b", None), (None, 1)
        )
    )
    assert collect_sorted(classes_df) == [("a", 0, 4, 3, 2), ("b", None, 1, 0, 0)]


def test_class_balance_matches_split_rows(rows):
    balance = {
        (row.side, row[LABEL]): row
        for row in splits.class_balance(splits.split_customers(rows)).collect()
    }
    split_rows = splits.split_by_customer(rows).collect()
    counts = Counter(
        (side, row[LABEL]) for row in split_rows for side in (row.side, "all")
    )
    assert {key: row.row_count for key, row in balance.items()} == counts
    assert {
        label: balance["all", label].customer_count for label in (0, 1)
    } == CLASS_SIZES
    assert balance["all", 1].row_share == counts["all", 1] / len(VALID_ROWS)


def test_class_balance_includes_class_missing_from_split(spark):
    balance_df = splits.class_balance(
        splits.split_customers(
            make_labeled_df(spark, ("a", 0), ("b", 0), ("c", 1), ("d", 1))
        )
    )
    assert collect_sorted(balance_df.filter("side = 'test'")) == [
        ("test", 0, 1, 1, 1.0, False),
        ("test", 1, 0, 0, 0.0, False),
    ]


def test_sample_weights_balance_observed_classes(spark):
    def compute_weights(*labels):
        weighted_df = splits.with_balanced_weights(
            make_labeled_df(spark, *[(None, label) for label in labels])
        )
        return [
            weight
            for _, weight in collect_sorted(
                weighted_df.select("row_id", "sample_weight")
            )
        ]

    assert compute_weights(0, 0, 0, 1, None) == [2 / 3, 2 / 3, 2 / 3, 2]
    assert compute_weights(1, 1) == [1, 1]
