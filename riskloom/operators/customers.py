"""Per-customer aggregates, and the recency, frequency and monetary (RFM) values derived from them.

Every aggregate is a count, sum or maximum. Spark partially aggregates these before the shuffle, so hot customer keys
cause no skew, and aggregates from separate loads can be merged incrementally.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import CUSTOMER, STANDARD_COLUMNS, TransactionColumns
from riskloom.functions.money import (
    MOMENTS,
    amount_moments,
    amount_statistics,
    exact_sum,
    from_cents,
)
from riskloom.functions.numbers import number
from riskloom.functions.times import (
    add_one_day,
    elapsed_days,
    as_utc_timestamp,
    timestamp_literal,
)
from riskloom.operators.columns import most_frequent, require_columns, value_counts
from riskloom.operators.joins import ROW_COUNT


def _amount_aggregates(amount_column: str) -> list[Column]:
    moments = [
        F.sum(moment).alias(name)
        for name, moment in amount_moments(amount_column).items()
    ]
    return [F.count("*").alias(ROW_COUNT), *moments]


def summarize_amounts(
    transactions_df: DataFrame, columns: TransactionColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Compute each customer's ``row_count`` and the sum, mean, count and sample standard deviation of amounts."""
    require_columns(transactions_df, [columns.customer, columns.amount])
    valid_df = transactions_df.filter(F.col(columns.customer).isNotNull())
    totals_df = valid_df.groupBy(columns.customer).agg(
        *_amount_aggregates(columns.amount)
    )
    return totals_df.withColumns(amount_statistics()).drop(*MOMENTS)


def customer_totals(
    transactions_df: DataFrame,
    columns: TransactionColumns = STANDARD_COLUMNS,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate ``row_count``, amount moments, ``frequency`` (non-null ids), ``last_at`` and ``extra`` per customer.

    Transactions with a null customer are kept as their own group, because their timestamps affect the snapshot time.
    """
    require_columns(
        transactions_df,
        [columns.customer, columns.transaction, columns.time, columns.amount],
    )
    timestamped_df = transactions_df.withColumn(
        "_instant", as_utc_timestamp(transactions_df.schema[columns.time])
    )
    return timestamped_df.groupBy(columns.customer, *by).agg(
        *_amount_aggregates(columns.amount),
        F.count(columns.transaction).alias("frequency"),
        F.max("_instant").alias("last_at"),
        *extra,
    )


def activity_totals(
    transactions_df: DataFrame,
    columns: TransactionColumns = STANDARD_COLUMNS,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return ``customer_totals`` without the sum of squares, which is only needed for the standard deviation."""
    return customer_totals(transactions_df, columns, by, extra).drop("cents_squared")


def merge_totals(
    earlier: DataFrame, later: DataFrame, customer: str = CUSTOMER
) -> DataFrame:
    """Merge the totals of two loads. The result is the same as aggregating their combined transactions."""
    agg_exprs = [
        (F.max(name) if name == "last_at" else F.sum(name)).cast(data_type).alias(name)
        for name, data_type in earlier.dtypes
        if name != customer
    ]
    return earlier.unionByName(later).groupBy(customer).agg(*agg_exprs)


def with_rfm(
    totals_df: DataFrame, snapshot: Column, customer: str = CUSTOMER
) -> DataFrame:
    """Add ``snapshot_at``, ``recency`` and ``monetary`` to the totals, dropping rows with a null customer."""
    return totals_df.filter(F.col(customer).isNotNull()).withColumns(
        {
            "snapshot_at": snapshot,
            "recency": elapsed_days(F.col("last_at"), snapshot),
            "monetary": from_cents(F.col("cents")),
        }
    )


def current_rfm(totals_df: DataFrame, customer: str = CUSTOMER) -> DataFrame:
    """Compute RFM as of one day after the latest transaction. ``totals_df`` is read twice, so materialize it first."""
    snapshot = totals_df.agg(add_one_day(F.max("last_at")).cast("string")).first()[0]
    return with_rfm(totals_df, timestamp_literal(snapshot), customer)


def rfm_at(
    df: DataFrame,
    customer: str,
    time_column: str,
    amount_column: str,
    snapshot: datetime,
    whole_cents: bool = False,
) -> DataFrame:
    """Compute RFM as of ``snapshot``. Frequency counts non-missing amounts, and later rows make recency negative.

    Set ``whole_cents`` to sum amounts exactly when they have at most two decimal places.
    """
    require_columns(df, [customer, time_column, amount_column])
    monetary = (
        exact_sum(amount_column)
        if whole_cents
        else F.coalesce(F.sum(number(amount_column)), F.lit(0.0))
    )
    timestamped_df = df.filter(F.col(customer).isNotNull()).withColumn(
        "_instant", as_utc_timestamp(df.schema[time_column])
    )
    return timestamped_df.groupBy(customer).agg(
        elapsed_days(F.max("_instant"), timestamp_literal(snapshot)).alias("recency"),
        F.count(number(amount_column)).alias("frequency"),
        monetary.alias("monetary"),
    )


def most_frequent_categories(
    transactions_df: DataFrame, columns: Sequence[str], customer: str = CUSTOMER
) -> DataFrame:
    """Return each customer's most frequent non-null value per column, breaking ties by smallest value."""
    valid_df = transactions_df.filter(F.col(customer).isNotNull())
    return (
        value_counts(valid_df, columns, by=[customer])
        .groupBy(customer)
        .agg(*map(most_frequent, columns))
    )
