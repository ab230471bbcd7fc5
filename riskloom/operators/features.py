"""Transaction-level and customer-level feature engineering."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import (
    AMOUNT_STATISTICS,
    CUSTOMER,
    LABEL,
    STANDARD_COLUMNS,
    STANDARD_FEATURES,
    FeatureList,
    TransactionColumns,
)
from riskloom.functions.money import MOMENTS, amount_moments, amount_statistics
from riskloom.functions.numbers import number
from riskloom.functions.times import (
    calendar_fields,
    epoch_micros,
    as_utc_timestamp,
    as_local_timestamp,
)
from riskloom.operators.columns import (
    drop_columns,
    nan_as_null,
    numeric_columns,
    require_columns,
)
from riskloom.operators.customers import (
    summarize_amounts,
    customer_totals,
    most_frequent_categories,
)
from riskloom.operators.joins import ROW_COUNT, join_lookup
from riskloom.operators.labels import label_totals
from riskloom.operators.ordering import ValueOrder
from riskloom.runtime import (
    group_row_limit,
    create_lookup_df,
    materialize,
    materialize_columnar,
)

log = logging.getLogger(__name__)

# Raw columns that are not used downstream.
UNUSED_COLUMNS = (
    "transaction_id",
    "batch_id",
    "account_id",
    "subscription_id",
    "currency_code",
    "country_code",
    "product_id",
    "start_time",
    "ingested_at",
)

# Columns that must not be used as model inputs. The label is derived from frequency and monetary value, so the
# customer's amount statistics would cause target leakage.
NON_FEATURE_COLUMNS = ("row_id", CUSTOMER, LABEL, "fraud_result", *AMOUNT_STATISTICS)


def with_calendar(
    transactions: DataFrame, time: str = STANDARD_COLUMNS.time
) -> DataFrame:
    """Add the hour, day, month and year in the customer's local time; all null if the timestamp cannot be parsed."""
    require_columns(transactions, [time])
    timestamped = transactions.withColumn(
        "_clock", as_local_timestamp(transactions.schema[time])
    )
    return timestamped.withColumns(calendar_fields(F.col("_clock"))).drop("_clock")


def with_amount_statistics(
    transactions: DataFrame, columns: TransactionColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Add the customer's amount statistics to every transaction; all null if the customer ID is null."""
    customers = materialize(summarize_amounts(transactions, columns))
    return join_lookup(
        transactions.drop(*AMOUNT_STATISTICS), customers, columns.customer
    )


def labeled_transactions(
    transactions: DataFrame, columns: TransactionColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Build the processed, labeled transaction table using one aggregation by customer and one join."""
    customers = label_totals(
        customer_totals(transactions, columns), columns.customer
    ).withColumns(amount_statistics())
    per_customer = customers.select(
        columns.customer, ROW_COUNT, *AMOUNT_STATISTICS, LABEL
    )
    enriched = with_calendar(
        join_lookup(nan_as_null(transactions), per_customer, columns.customer),
        columns.time,
    )
    return enriched.select(
        *drop_columns(enriched, [*UNUSED_COLUMNS, LABEL]).columns, LABEL
    )


def with_history_statistics(
    transactions: DataFrame, columns: TransactionColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Add ``started_at`` and the customer's cumulative amount statistics up to and including that timestamp.

    Rows without a customer ID or a valid timestamp are dropped. Each regular customer is processed in one window
    partition. To handle skew, the few hot keys are detected first and their rows are split into time ranges.
    """
    key = columns.customer
    keyed = transactions.filter(F.col(key).isNotNull())
    hot_keys = _find_hot_keys(keyed, key)
    has_timestamp = F.col("started_at").isNotNull()

    def with_started_at(df: DataFrame) -> DataFrame:
        return df.withColumn("started_at", as_utc_timestamp(df.schema[columns.time]))

    # Rows with null timestamps add nothing to the sums. Drop them last, as filtering the scan would parse times twice.
    moments = amount_moments(F.when(has_timestamp, F.col(columns.amount)))
    window = Window.partitionBy(key).orderBy("started_at")
    regular_rows = with_started_at(
        keyed if hot_keys is None else keyed.join(hot_keys, key, "left_anti")
    )
    running_totals = regular_rows.withColumns(
        {name: F.sum(moment).over(window) for name, moment in moments.items()}
    )
    if hot_keys is not None:
        hot_rows = materialize_columnar(
            with_started_at(keyed.join(hot_keys, key, "left_semi"))
        )
        hot_moments = hot_rows.filter(has_timestamp).withColumns(
            {"_micros": epoch_micros(F.col("started_at")), **moments}
        )
        hot_totals = ValueOrder(
            hot_moments, "_micros", [key], MOMENTS
        ).with_running_totals(hot_moments)
        running_totals = running_totals.unionByName(hot_totals.drop("_micros"))
    result = running_totals.filter(has_timestamp).withColumns(amount_statistics())
    return result.select(*transactions.columns, "started_at", *AMOUNT_STATISTICS)


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return a broadcastable table of keys too large for one task, or None. ``group_row_limit`` bounds their number."""
    limit = group_row_limit(df.sparkSession, total := df.count())
    hot_keys = df.groupBy(key).count().filter(F.col("count") > limit).select(key)
    collected_keys = hot_keys.collect() if total > limit else []
    return (
        create_lookup_df(df.sparkSession, collected_keys, hot_keys.schema)
        if collected_keys
        else None
    )


def build_customer_features(
    transactions: DataFrame,
    features: FeatureList = STANDARD_FEATURES,
    columns: TransactionColumns = STANDARD_COLUMNS,
) -> DataFrame:
    """Return one row per customer with its ID, the configured numeric and categorical features, and its label.

    Numeric features may be RFM values, ranks, amount statistics or ``avg_transaction_amount``. Each categorical
    feature is the customer's most frequent value of a transaction column.
    """
    require_columns(transactions, features.categorical, "the transaction table")
    customers = label_totals(
        customer_totals(transactions, columns), columns.customer
    ).withColumns(amount_statistics())
    customers = customers.withColumn(
        "avg_transaction_amount", F.col("average_transaction_amount")
    )
    if features.categorical:
        category_modes = most_frequent_categories(
            transactions, features.categorical, columns.customer
        )
        customers = customers.join(category_modes, columns.customer, "left")
    return select_features(customers, features, keep=[columns.customer])


def select_features(
    df: DataFrame, features: FeatureList = STANDARD_FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, numeric features, categorical features and label, in that order."""
    names = [*keep, *features.numeric, *features.categorical, LABEL]
    return require_columns(df, names, "the feature table").select(*names)


def filter_labeled(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    return require_columns(df, [label_col]).filter(F.col(label_col).isNotNull())


def drop_unlabeled(df: DataFrame) -> DataFrame:
    """Drop unlabeled rows and log how many were removed."""
    total_count, labeled_count = (
        require_columns(df, [LABEL]).agg(F.count("*"), F.count(LABEL)).first()
    )
    log.info(
        "dropped %d of %d rows as unlabeled", total_count - labeled_count, total_count
    )
    return filter_labeled(df)


def get_safe_input_columns(
    df: DataFrame, excluded: Iterable[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """Return the numeric columns allowed as model inputs, in schema order. Excluded columns need not exist."""
    excluded_names = set(excluded)
    return [name for name in numeric_columns(df) if name not in excluded_names]


def build_training_matrix(
    df: DataFrame, excluded: Iterable[str] = NON_FEATURE_COLUMNS
) -> DataFrame:
    """Return the allowed inputs and label of each labeled row. Inputs are cast to double and not imputed."""
    input_cols = get_safe_input_columns(df, [LABEL, *excluded])
    return drop_unlabeled(df).select(
        *(number(name).alias(name) for name in input_cols), LABEL
    )
