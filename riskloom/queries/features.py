"""Feature engineering queries for transactions and customers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import AMOUNT_STATISTICS, CALENDAR, CUSTOMER, MODEL_INPUTS, RFM
from riskloom.operators.customers import (
    activity_totals,
    summarize_amounts,
    current_rfm,
    rfm_at,
)
from riskloom.operators.features import (
    build_customer_features,
    labeled_transactions,
    build_training_matrix,
    with_amount_statistics,
    with_calendar,
    with_history_statistics,
)
from riskloom.plans.preparation import (
    LABEL_SOURCE_COLUMNS,
    build_features,
    read_processed,
)
from riskloom.queries.sql_parts import (
    CALENDAR_FIELDS,
    LABELED_CTES,
    PROCESSED_CTES,
    amount_statistics,
    format_each,
    present,
    risk_labels,
    timed,
)
from riskloom.runtime import materialize, new_shared_path
from riskloom.sources.tables import read_table, table_path

ORDERS_SNAPSHOT = datetime(2001, 1, 1)


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed table as CSV, then read it back and return it."""
    processed_path = new_shared_path(spark, "processed")
    build_features(spark, table_path(data_dir, "raw_transactions"), processed_path)
    return read_processed(spark, processed_path)


FEATURE_JOB_SQL = f"WITH {timed()}, {PROCESSED_CTES} SELECT * FROM processed"


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour, day, month and year of every transaction in the customer's local time."""
    return with_calendar(read_table(spark, data_dir, "raw_transactions")).select(
        "transaction_id", *CALENDAR
    )


TEMPORAL_FEATURES_SQL = (
    f"WITH {timed()} SELECT transaction_id, {CALENDAR_FIELDS} FROM timed"
)


def attach_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every transaction with its customer's amount statistics."""
    transactions = with_amount_statistics(
        read_table(spark, data_dir, "raw_transactions")
    )
    return transactions.select("transaction_id", CUSTOMER, *AMOUNT_STATISTICS)


ATTACH_AGGREGATES_SQL = f"""
WITH {timed()}, {PROCESSED_CTES}
SELECT transaction_id, customer_id, amounts.* EXCLUDE (customer_id) FROM timed LEFT JOIN amounts USING (customer_id)
"""


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean, count and standard deviation of each customer's amounts."""
    return summarize_amounts(read_table(spark, data_dir, "raw_transactions")).select(
        CUSTOMER, *AMOUNT_STATISTICS
    )


CUSTOMER_AGGREGATES_SQL = f"WITH {timed()}, {PROCESSED_CTES} SELECT * FROM amounts"


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value as of one day after the latest transaction."""
    totals = materialize(
        activity_totals(read_table(spark, data_dir, "raw_transactions"))
    )
    return current_rfm(totals).select(CUSTOMER, "snapshot_at", "last_at", *RFM)


CUSTOMER_RFM_SQL = f"""
WITH {timed()}, {risk_labels()}
SELECT customer_id, snapshot_at, last_at, recency, frequency, monetary FROM risk_labels
"""


def rfm_at_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM values for the customers in the ``orders`` table as of 2001-01-01."""
    rfm = rfm_at(
        read_table(spark, data_dir, "orders"),
        "o_custkey",
        "o_orderdate",
        "o_totalprice",
        ORDERS_SNAPSHOT,
    )
    return rfm.withColumnRenamed("o_custkey", CUSTOMER)


RFM_AT_SNAPSHOT_SQL = f"""
SELECT o_custkey AS customer_id,
    floor((epoch_us(TIMESTAMP '{ORDERS_SNAPSHOT}') - epoch_us(max(o_orderdate))) / 86400e6)::BIGINT AS recency,
    count({present("o_totalprice")}) AS frequency, coalesce(sum({present("o_totalprice")}), 0) AS monetary
FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
"""


def customer_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard customer feature table, including the risk label."""
    return build_customer_features(read_table(spark, data_dir, "raw_transactions"))


_MODE_JOIN_SQL = """
LEFT JOIN (
    SELECT customer_id, {0} FROM timed WHERE {0} IS NOT NULL GROUP BY customer_id, {0}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, {0}) = 1) USING (customer_id)"""

CUSTOMER_FEATURE_TABLE_SQL = f"""
WITH {timed()}, {risk_labels()}
SELECT customer_id, recency, frequency, monetary, monetary / nullif(amount_count, 0) AS avg_transaction_amount,
    product_category, channel_id, is_high_risk
FROM risk_labels {format_each(_MODE_JOIN_SQL, ["product_category", "channel_id"], "")}
"""


def leakage_safe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix from labeled transactions, excluding columns that would leak the label."""
    return build_training_matrix(
        labeled_transactions(read_table(spark, data_dir, "raw_transactions"))
    )


LEAKAGE_SAFE_FEATURES_SQL = f"""
WITH {timed()}, {LABELED_CTES}
SELECT {format_each("{0}::DOUBLE AS {0}", MODEL_INPUTS)}, is_high_risk FROM labeled WHERE is_high_risk IS NOT NULL
"""


def point_in_time_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its customer's amount statistics as of the transaction time."""
    transactions = read_table(spark, data_dir, "raw_transactions").select(
        *LABEL_SOURCE_COLUMNS
    )
    return with_history_statistics(transactions).select(
        "transaction_id", CUSTOMER, "started_at", *AMOUNT_STATISTICS
    )


POINT_IN_TIME_AGGREGATES_SQL = f"""
WITH {timed()}
SELECT transaction_id, customer_id, utc_time AS started_at, {amount_statistics("OVER history")}
FROM timed WHERE customer_id IS NOT NULL AND utc_time IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY utc_time)
"""
