"""Tests for the high-risk label breakdown by segment: edge-case results and shuffle behavior."""

import re

import pytest

from riskloom.config import CUSTOMER, LABEL
from riskloom.operators.joins import SALT, copartition_by_key
from riskloom.operators.labels import label_breakdown
from riskloom.queries.labels import RISK_BY_SEGMENT_SQL, risk_by_segment
from riskloom.runtime import ROWS_PER_TASK_KEY, create_local_df
from tests.builders import NAN, make_payment, random_payments, table, write_parquet
from tests.support import assert_matches_sql, get_query_plan, collect_sorted

CUSTOMER_SCHEMA = f"{CUSTOMER} string, row_count bigint, {LABEL} int"
# Synthetic data: missing values, duplicates, near-identical strings, and two high-volume customers, one of them high risk.
EDGE_CASE_PAYMENTS = [
    *(
        row | {"channel_id": ["app", "App", "", None][i % 4]}
        for i, row in enumerate(random_payments(12))
    ),
    *[
        make_payment(
            "",
            -0.01,
            "2024-01-01",
            transaction_id=None,
            channel_id="app",
            provider_id="app",
        )
    ]
    * 15,
    make_payment(None, 7.0, None, channel_id="only without a customer"),
    make_payment("no categories", 3.0, "2025-01-01"),
    make_payment("no amounts", NAN, "2024-06-01", product_category="loan"),
    make_payment("no amounts", None, "2024-06-01", product_category="loan"),
]


def shuffle_keys(df) -> list[list[str]]:
    exchange_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_query_plan(df)
    )
    return [
        re.findall(r"(\w+)#\d+", keys)
        for keys in exchange_keys
        if keys.startswith(CUSTOMER)
    ]


@pytest.fixture
def folder(tmp_path):
    """Write the same payments to three Parquet files and return the data directory."""
    for part in range(3):
        write_parquet(
            tmp_path / "raw_transactions.parquet" / f"{part}.parquet",
            EDGE_CASE_PAYMENTS,
        )
    return str(tmp_path)


@pytest.mark.parametrize("rows_per_task", [1, 20, 100_000])
def test_customer_is_counted_once_regardless_of_partitioning(
    spark, folder, as_if_large, configure, rows_per_task
):
    configure(ROWS_PER_TASK_KEY, rows_per_task)
    assert_matches_sql(risk_by_segment(spark, folder), RISK_BY_SEGMENT_SQL, folder)


def test_transactions_are_shuffled_once_before_unpivot(spark, folder, as_if_large):
    breakdown_df = risk_by_segment(spark, folder)
    assert shuffle_keys(breakdown_df) == [[CUSTOMER, SALT]] * 2
    assert "start_time" not in get_query_plan(breakdown_df)


def test_hot_key_is_salted_even_within_single_input_partition(spark, tmp_path):
    payments = [
        make_payment("hot" if i % 3 == 0 else f"c{i}", float(i), None)
        for i in range(900)
    ]
    payments_df = spark.read.parquet(write_parquet(tmp_path / "raw.parquet", payments))
    counts_df = payments_df.groupBy(CUSTOMER).count().toDF(CUSTOMER, "row_count")
    salted_df, _ = copartition_by_key(payments_df, counts_df, CUSTOMER, ["amount"])
    sizes = [size for *_, size in salted_df.groupBy(CUSTOMER, SALT).count().collect()]
    assert sum(sizes) == 900 and max(sizes) < 100


def test_long_histories_are_preaggregated_before_shuffle(spark, tmp_path, as_if_large):
    payments_df = spark.read.parquet(
        write_parquet(
            tmp_path / "raw.parquet",
            [make_payment("a", 1.0, None, channel_id="x")] * 500,
        )
    )
    breakdown_df = label_breakdown(
        payments_df, create_local_df(spark, [("a", 500, 1)], CUSTOMER_SCHEMA)
    )
    assert "REPARTITION" not in get_query_plan(breakdown_df)
    assert collect_sorted(breakdown_df) == [
        ("channel_id", "x", 500, 500, 1, 1, 1.0, 500.0)
    ]


def test_long_histories_in_per_customer_files_are_preaggregated(
    spark, tmp_path, as_if_large
):
    customer_ids = [f"c{i}" for i in range(8)]
    for customer_id in customer_ids:
        write_parquet(
            tmp_path / f"{customer_id}.parquet",
            [make_payment(customer_id, 1.0, None, channel_id="x")] * 100,
        )
    labels_df = create_local_df(
        spark, [(customer_id, 100, 0) for customer_id in customer_ids], CUSTOMER_SCHEMA
    )
    assert "REPARTITION" not in get_query_plan(
        label_breakdown(spark.read.parquet(str(tmp_path)), labels_df)
    )


@pytest.mark.parametrize(
    ("customers", "join"), [(20, "ShuffledHashJoin"), (21, "SortMergeJoin")]
)
def test_doubles_partitions_and_uses_hash_join_only_for_small_label_tables(
    spark, as_if_large, configure, customers, join
):
    configure("spark.sql.shuffle.partitions", 2)
    configure(ROWS_PER_TASK_KEY, 5)
    customer_ids = [f"c{i}" for i in range(customers)]
    payments_df = table(
        spark,
        [
            make_payment(customer_id, 1.0, None, channel_id="x")
            for customer_id in customer_ids
        ],
    )
    plan = get_query_plan(
        label_breakdown(
            payments_df,
            create_local_df(
                spark,
                [(customer_id, 1, 0) for customer_id in customer_ids],
                CUSTOMER_SCHEMA,
            ),
        )
    )
    assert ", 4), REPARTITION" in plan and join in plan


@pytest.mark.parametrize("absent", [[], ["row_count"]])
def test_handles_null_duplicate_and_missing_labels(spark, as_if_large, absent):
    payments_df = table(
        spark,
        [
            make_payment(customer_id, 1.5, None, channel_id="x")
            for customer_id in ("a", "a", "b", "c", "unlisted", None)
        ],
    )
    labels_df = create_local_df(
        spark,
        [("a", 2, 1), ("b", 1, 0), ("b", 1, 0), ("c", 1, None), (None, 1, 1)],
        CUSTOMER_SCHEMA,
    )
    assert collect_sorted(label_breakdown(payments_df, labels_df.drop(*absent))) == [
        ("channel_id", "x", 5, 2, 4, 1, 1 / 3, 3.0)
    ]


@pytest.mark.parametrize(
    "payments", [[], [make_payment(None, 1.0, "2025-01-01", channel_id="x")]]
)
def test_breakdown_is_empty_without_customers(spark, tmp_path, payments):
    write_parquet(tmp_path / "raw_transactions.parquet", payments)
    assert collect_sorted(risk_by_segment(spark, str(tmp_path))) == []
