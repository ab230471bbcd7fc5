"""Train/test splits, cross-validation folds and class weights.

``randomSplit`` and ``sampleBy`` give approximate sizes that depend on the partitioning. Here the rows of each
class are ordered by a seeded hash of their key, and only the values at the split boundaries are looked up. Sizes are
exact, results are deterministic for a given seed, and assigning a row is a comparison that needs no shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import (
    FOLDS,
    LABEL,
    SEED,
    STANDARD_NAMES,
    TEST_SHARE,
    LabeledColumns,
)
from riskloom.errors import InsufficientDataError
from riskloom.operators.columns import pad_groups, require_columns
from riskloom.operators.features import filter_labeled
from riskloom.operators.joins import ROW_COUNT, join_lookup
from riskloom.operators.ordering import ValueOrder, to_fraction
from riskloom.runtime import materialize

ROW_ID = STANDARD_NAMES.row_id
SIDE, TRAIN, TEST = "side", "train", "test"
FOLD = "fold"


def allocate_test_counts(
    sizes: Mapping[int, int], test_share: float, allow_lonely: bool = False
) -> dict[int, int]:
    """Allocate ``ceil(test_share * n)`` test rows across classes by largest remainder. Ties go to the lower label."""
    if not 0 < test_share < 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    if not allow_lonely and (
        singleton_classes := sorted(label for label, size in sizes.items() if size == 1)
    ):
        raise InsufficientDataError(
            f"classes {singleton_classes} have a single member, which cannot be on both sides"
        )
    total = sum(sizes.values())
    test_size = math.ceil(to_fraction(test_share) * total)
    test_counts = {label: test_size * size // total for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(test_size * sizes[label] % total), label)
    )
    for label in labels_by_remainder[: test_size - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def allocate_fold_counts(
    sizes: Mapping[int, int], num_folds: int
) -> dict[int, list[int]]:
    """Return row counts per class and fold from a single round-robin pass over the classes in the given order."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")
    fold_counts, offset = {}, 0
    for label, size in sizes.items():
        fold_counts[label] = [
            len(range((fold - offset) % num_folds, size, num_folds))
            for fold in range(num_folds)
        ]
        offset += size
    return fold_counts


class _ClassOrdering:
    """Orders the rows within each class by ``place``, a numeric sort key that must be unique per row."""

    def __init__(self, df: DataFrame, place: Column, label: str):
        self._place, self._label = place, F.col(label)
        self._order = ValueOrder(
            df.select(self._label.alias(LABEL), place.alias("_place")),
            "_place",
            [LABEL],
        )
        totals = self._order.totals()
        value_ranges = self._order.extremes()
        self.sizes = {
            group[0]: totals[group] for group in sorted(totals, key=value_ranges.get)
        }

    def part(self, split_sizes: Mapping[int, Sequence[int]]) -> Column:
        """Return each row's split index, dividing each ordered class into consecutive ranges of the given sizes."""
        boundary_ranks = {
            (label,): [rank for rank in accumulate(sizes) if rank < self.sizes[label]]
            for label, sizes in split_sizes.items()
        }
        boundary_values = self._order.values_at(boundary_ranks)
        boundary_indicators = [
            (
                (self._label == group[0])
                & (self._place >= boundary_values[group][rank])
            ).cast("int")
            for group, ranks in boundary_ranks.items()
            for rank in ranks
        ]
        return sum(boundary_indicators, F.lit(0))


def _seeded_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key))


def stratified_split(
    df: DataFrame,
    key: str = ROW_ID,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    label: str = LABEL,
    allow_lonely: bool = False,
) -> DataFrame:
    """Randomly assign labeled rows a train/test ``side``, stratified by class with exact sizes. Keys must be unique.

    A singleton class raises an error unless ``allow_lonely`` is set, in which case it appears in only one split.
    """
    labeled_df = filter_labeled(require_columns(df, [key]), label)
    ordering = _ClassOrdering(labeled_df, _seeded_hash(key, seed), label)
    test_counts = {
        value: [count]
        for value, count in allocate_test_counts(
            ordering.sizes, test_share, allow_lonely
        ).items()
    }
    return labeled_df.withColumn(
        SIDE, F.when(ordering.part(test_counts) == 0, TEST).otherwise(TRAIN)
    )


def stratified_folds(
    df: DataFrame,
    key: str = ROW_ID,
    num_folds: int = FOLDS,
    seed: int | None = None,
    label: str = LABEL,
) -> DataFrame:
    """Assign each labeled row a ``fold``. Fold sizes differ by at most one, overall and within each class.

    With a seed, rows are assigned at random. Without one, they are assigned in order of their numeric key.
    """
    labeled_df = filter_labeled(require_columns(df, [key]), label)
    ordering = _ClassOrdering(
        labeled_df, F.col(key) if seed is None else _seeded_hash(key, seed), label
    )
    return labeled_df.withColumn(
        FOLD, ordering.part(allocate_fold_counts(ordering.sizes, num_folds))
    )


def customer_classes(
    df: DataFrame, names: LabeledColumns = STANDARD_NAMES
) -> DataFrame:
    """Return each customer's first non-null label, ``row_count``, ``labeled_count`` and ``high_risk_count``.

    Without a row ID column the row order is undefined, so the customer's maximum label is used instead.
    """
    require_columns(df, [names.customer, names.label])
    label = F.col(names.label)
    first_label = F.min_by(label, F.when(label.isNotNull(), F.col(names.row_id)))
    customer_rows_df = df.filter(F.col(names.customer).isNotNull())
    return customer_rows_df.groupBy(names.customer).agg(
        (first_label if names.row_id in df.columns else F.max(label)).alias(
            names.label
        ),
        F.count("*").alias(ROW_COUNT),
        F.count(label).alias("labeled_count"),
        F.count_if(label == 1).alias("high_risk_count"),
    )


def split_customers(
    df: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    names: LabeledColumns = STANDARD_NAMES,
    allow_lonely: bool = False,
) -> DataFrame:
    """Aggregate labeled rows with ``customer_classes`` and assign each customer a train/test ``side``."""
    customers_df = materialize(customer_classes(filter_labeled(df, names.label), names))
    return stratified_split(
        customers_df, names.customer, test_share, seed, names.label, allow_lonely
    )


def assign_customer_folds(
    df: DataFrame,
    num_folds: int = FOLDS,
    seed: int = SEED,
    names: LabeledColumns = STANDARD_NAMES,
) -> DataFrame:
    """Aggregate labeled rows with ``customer_classes`` and assign each customer a ``fold``."""
    customers_df = materialize(customer_classes(filter_labeled(df, names.label), names))
    return stratified_folds(customers_df, names.customer, num_folds, seed, names.label)


def join_customer_assignments(
    df: DataFrame,
    customers_df: DataFrame,
    *assignment_cols: str,
    names: LabeledColumns = STANDARD_NAMES,
) -> DataFrame:
    """Inner-join labeled rows to their customer's split or fold assignment."""
    assignments_df = customers_df.select(names.customer, ROW_COUNT, *assignment_cols)
    return join_lookup(
        filter_labeled(df, names.label), assignments_df, names.customer, "inner"
    )


def split_by_customer(
    df: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    names: LabeledColumns = STANDARD_NAMES,
) -> DataFrame:
    """Assign a ``side`` to labeled rows with a non-null customer, so that no customer is in both train and test."""
    return join_customer_assignments(
        df, split_customers(df, test_share, seed, names), SIDE, names=names
    )


def fold_by_customer(
    df: DataFrame,
    num_folds: int = FOLDS,
    seed: int = SEED,
    names: LabeledColumns = STANDARD_NAMES,
) -> DataFrame:
    """Assign a ``fold`` to labeled rows with a non-null customer, so that no customer spans multiple folds."""
    return join_customer_assignments(
        df, assign_customer_folds(df, num_folds, seed, names), FOLD, names=names
    )


def filter_by_side(df: DataFrame, side: str) -> DataFrame:
    return df.filter(F.col(SIDE) == side)


def class_balance(customers_df: DataFrame) -> DataFrame:
    """Count customers and rows per label in ``split_customers`` output for train, test and ``all``; always six rows."""
    high_risk_count = F.coalesce(F.sum("high_risk_count"), F.lit(0))
    split_counts_df = (
        pad_groups(customers_df, SIDE, [TRAIN, TEST])
        .withColumn(SIDE, F.explode(F.array(SIDE, F.lit("all"))))
        .groupBy(SIDE)
        .agg(
            F.array(F.count_if(F.col(LABEL) == 0), F.count_if(F.col(LABEL) == 1)).alias(
                "customers"
            ),
            F.array(
                F.coalesce(F.sum("labeled_count"), F.lit(0)) - high_risk_count,
                high_risk_count,
            ).alias("rows"),
        )
    )
    row_counts = F.col("rows")
    return split_counts_df.select(
        "*", F.posexplode("customers").alias(LABEL, "customer_count")
    ).select(
        SIDE,
        LABEL,
        "customer_count",
        F.get(row_counts, LABEL).alias("row_count"),
        F.try_divide(F.get(row_counts, LABEL), row_counts[0] + row_counts[1]).alias(
            "row_share"
        ),
        (F.array_min(row_counts) > 0).alias("has_both_classes"),
    )


def class_sizes(df: DataFrame) -> dict[int, int]:
    return dict(filter_labeled(df).groupBy(LABEL).count().collect())


def class_weights(sizes: Mapping[int, int]) -> dict[int, float]:
    """Return balanced class weights: every class has the same total weight, and row weights sum to the row count."""
    return {
        label: sum(sizes.values()) / (len(sizes) * size)
        for label, size in sizes.items()
    }


def balanced_weight(sizes: Mapping[int, int]) -> Column:
    """Return each row's sample weight according to ``class_weights``."""
    weight_cases = [
        F.when(F.col(LABEL) == label, weight)
        for label, weight in class_weights(sizes).items()
    ]
    return F.coalesce(*weight_cases, F.lit(None).cast("double"))


def with_balanced_weights(
    df: DataFrame, output_col: str = "sample_weight"
) -> DataFrame:
    return filter_labeled(df).withColumn(output_col, balanced_weight(class_sizes(df)))
