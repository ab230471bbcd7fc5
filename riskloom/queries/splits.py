"""Train/test splits, cross-validation folds and class weights for the training rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import CUSTOMER, LABEL
from riskloom.operators import splits
from riskloom.operators.features import build_customer_features
from riskloom.operators.splits import ROW_ID
from riskloom.queries.sql_parts import LABELED_ROWS
from riskloom.runtime import materialize
from riskloom.sources.tables import read_table


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_rows").select(ROW_ID, CUSTOMER, LABEL)


def customer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first non-null label and flag customers with conflicting labels."""
    has_conflict = F.col("high_risk_count").between(1, F.col("labeled_count") - 1)
    customers = splits.customer_classes(_labels(spark, data_dir))
    return customers.withColumn("has_conflict", has_conflict).drop("high_risk_count")


CUSTOMER_LABELS_SQL = """
SELECT customer_id, first(is_high_risk ORDER BY row_id) FILTER (is_high_risk IS NOT NULL) AS is_high_risk,
    count(*) AS row_count, count(is_high_risk) AS labeled_count, count(DISTINCT is_high_risk) = 2 AS has_conflict
FROM training_rows WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split labeled rows into exactly sized 80/20 train and test sets, stratified by label."""
    return splits.stratified_split(_labels(spark, data_dir).drop(CUSTOMER))


def customer_feature_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the customer-level feature table 80/20 into train and test sets, stratified by risk label."""
    customers = materialize(
        build_customer_features(read_table(spark, data_dir, "raw_transactions"))
    )
    return splits.stratified_split(customers, CUSTOMER)


def customer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labeled rows into train and test sets grouped by customer, holding out 20% of customers."""
    return splits.split_by_customer(_labels(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and rows per label in the train and test sets of the customer split."""
    return splits.class_balance(splits.split_customers(_labels(spark, data_dir)))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labeled rows to three stratified folds without randomizing their order."""
    return splits.stratified_folds(_labels(spark, data_dir).drop(CUSTOMER))


STRATIFIED_FOLDS_SQL = f"""
WITH lined_up AS (
    SELECT row_id, is_high_risk, min(row_id) OVER (PARTITION BY is_high_risk) AS label_order,
        row_number() OVER (PARTITION BY is_high_risk ORDER BY row_id) AS place
    FROM {LABELED_ROWS}),
dealt AS (SELECT is_high_risk, (row_number() OVER (ORDER BY label_order) - 1) % 3 AS fold FROM lined_up),
places AS (SELECT *, row_number() OVER (PARTITION BY is_high_risk ORDER BY fold) AS place FROM dealt)
SELECT row_id, is_high_risk, fold::INT AS fold FROM lined_up JOIN places USING (is_high_risk, place)
"""


def customer_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labeled rows to cross-validation folds grouped by customer."""
    return splits.fold_by_customer(_labels(spark, data_dir))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sample weights to labeled rows so that both classes have the same total weight."""
    return splits.with_balanced_weights(_labels(spark, data_dir).drop(CUSTOMER))


BALANCED_WEIGHTS_SQL = f"""
SELECT row_id, is_high_risk,
    count(*) OVER () / count(DISTINCT is_high_risk) OVER () / count(*) OVER (PARTITION BY is_high_risk) AS sample_weight
FROM {LABELED_ROWS}
"""
