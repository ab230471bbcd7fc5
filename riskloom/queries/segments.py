"""K-means customer segmentation and cluster-based risk labels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import CUSTOMER, RFM, TransactionColumns
from riskloom.operators.clustering import (
    Z_SCORES,
    segment_customers,
    segment_profiles,
    with_z_scores,
)
from riskloom.plans.datasets import DatasetConfig, build_customer_dataset
from riskloom.plans.labeling import (
    compare_label_methods,
    compute_snapshot_rfm,
    label_by_cluster,
)
from riskloom.queries.features import ORDERS_SNAPSHOT
from riskloom.queries.sql_parts import format_each, timed
from riskloom.sources.tables import read_table, table_path

SNAPSHOT = datetime(2026, 3, 1)
BUYER_DATASET = DatasetConfig(
    snapshot=ORDERS_SNAPSHOT,
    source=TransactionColumns(
        customer="o_custkey", time="o_orderdate", amount="o_totalprice"
    ),
    key="buyer_id",
    rfm=("idle_days", "order_count", "spend"),
    label="low_spender",
)


def _load_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_snapshot_rfm(
        read_table(spark, data_dir, "raw_transactions"), SNAPSHOT
    )


def rfm_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary z-scores, the features used for clustering."""
    return with_z_scores(_load_rfm(spark, data_dir)).select(CUSTOMER, *Z_SCORES)


_Z_SCORE_TEMPLATE = "if(min({0}) OVER () < max({0}) OVER (), ({0} - avg({0}) OVER ()) / stddev_samp({0}) OVER (), 0) AS {0}_z"

RFM_ZSCORE_SQL = f"""
WITH {timed()},
rfm AS (
    SELECT customer_id, floor((epoch_us(TIMESTAMP '{SNAPSHOT}') - epoch_us(max(utc_time))) / 86400e6) AS recency,
        count(amount) AS frequency, coalesce(sum(exact_amount), 0)::DOUBLE AS monetary
    FROM timed WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(utc_time) > 0)
SELECT customer_id, {format_each(_Z_SCORE_TEMPLATE, RFM)} FROM rfm
"""


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of three segments and compute the distance to that segment's centroid."""
    return segment_customers(_load_rfm(spark, data_dir)).select(
        CUSTOMER, *Z_SCORES, "segment", "distance"
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the segments for k = 2 to 6 to help choose the number of clusters."""
    return segment_profiles(_load_rfm(spark, data_dir))


def cluster_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM values and a label marking membership in the lowest-spending cluster."""
    return label_by_cluster(
        spark, table_path(data_dir, "raw_transactions"), snapshot=SNAPSHOT
    )


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between rank-based and cluster-based labels, and profile the customers whose labels differ."""
    return compare_label_methods(
        read_table(spark, data_dir, "raw_transactions"), SNAPSHOT
    )


def configured_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment, label and split the buyers in the ``orders`` table, using the column names in ``BUYER_DATASET``."""
    return build_customer_dataset(read_table(spark, data_dir, "orders"), BUYER_DATASET)
