"""Proxy risk labels: with no data on defaults, the least engaged quartile of customers is labeled high risk.

A customer's risk score is the mean of three percentile ranks, each of which rises as engagement falls: more time since
the last transaction, lower frequency and lower monetary value.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import (
    CATEGORIES,
    CUSTOMER,
    LABEL,
    LABEL_QUANTILE,
    RFM,
    STANDARD_COLUMNS,
    TransactionColumns,
)
from riskloom.functions.money import from_cents, to_cents
from riskloom.operators.columns import unpivot_categorical
from riskloom.operators.customers import activity_totals, current_rfm
from riskloom.operators.joins import (
    ROW_COUNT,
    SALT,
    SALTS,
    join_lookup,
    copartition_by_key,
)
from riskloom.operators.ordering import PercentileRanking, ValueOrder
from riskloom.runtime import create_local_df, create_lookup_df, materialize

# Whether risk increases with each RFM metric.
RISK_INCREASES_WITH = {"recency": True, "frequency": False, "monetary": False}


def rank_labels(
    rfm: DataFrame, by: Sequence[str] = (), quantile: float = LABEL_QUANTILE
) -> DataFrame:
    """Add the three ranks, ``risk_score``, its ``threshold`` and the label to a materialized RFM table.

    Customers are ranked within each ``by`` group. A score at or above the group's ``quantile`` is high risk. Scores
    are compared as exact fractions so that rounding errors never break ties. A customer with a missing RFM value has
    a null score and is not high risk.
    """
    ranking = PercentileRanking(rfm, RFM, by)
    ranks = [
        ranking.rank(name, ascending).alias(f"{name}_rank")
        for name, ascending in RISK_INCREASES_WITH.items()
    ]
    numerator, denominator = _exact_score(ranking)
    score = numerator.cast("double") / denominator.cast("double")
    score_cols = [score.alias("risk_score"), numerator.alias("_score")]
    scored = materialize(ranking.rows.select(*rfm.columns, *ranks, *score_cols))

    cutoffs = []
    for group, (bracket,) in (
        ValueOrder(scored, "_score", by).brackets([quantile]).items()
    ):
        scale = 2 * len(RFM) * math.prod(ranking.counts[(*group, name)] for name in RFM)
        cutoffs.append((*group, float(bracket.interpolated / scale), bracket.above))
    label = F.when(F.col("_score") >= F.col("_cutoff"), 1).otherwise(0)
    return (
        _with_cutoffs(scored, by, cutoffs)
        .withColumn(LABEL, label)
        .drop("_score", "_cutoff")
    )


def _exact_score(ranking: PercentileRanking) -> tuple[Column, Column]:
    """Return the mean rank as an integer numerator and a denominator shared by all customers in a group."""
    counts = {name: ranking.count(name).cast("decimal(12,0)") for name in RFM}
    terms = [
        (2 * ranking.position(name, ascending)).cast("bigint").cast("decimal(13,0)")
        * math.prod(count for other, count in counts.items() if other != name)
        for name, ascending in RISK_INCREASES_WITH.items()
    ]
    return sum(terms).cast("decimal(38,0)"), 2 * len(RFM) * math.prod(counts.values())


def _with_cutoffs(
    scored: DataFrame, by: Sequence[str], cutoffs: list[tuple]
) -> DataFrame:
    if not by:
        threshold, cutoff = cutoffs[0] if cutoffs else (None, None)
        return scored.withColumns(
            {"threshold": F.lit(threshold).cast("double"), "_cutoff": F.lit(cutoff)}
        )
    schema = scored.select(
        *by, F.col("risk_score").alias("threshold"), F.col("_score").alias("_cutoff")
    ).schema
    return scored.join(
        create_lookup_df(scored.sparkSession, cutoffs, schema), list(by), "left"
    )


def label_totals(
    totals: DataFrame, customer_col: str = CUSTOMER, quantile: float = LABEL_QUANTILE
) -> DataFrame:
    """Return one row per customer with its totals, RFM values, ranks, score and label."""
    return rank_labels(
        current_rfm(materialize(totals), customer_col), quantile=quantile
    )


def label_customers(
    transactions: DataFrame,
    columns: TransactionColumns = STANDARD_COLUMNS,
    quantile: float = LABEL_QUANTILE,
) -> DataFrame:
    """Label every customer from one scan of the transactions."""
    return label_totals(
        activity_totals(transactions, columns), columns.customer, quantile
    )


def with_labels(
    df: DataFrame, customers: DataFrame, customer_col: str = CUSTOMER
) -> DataFrame:
    """Join each customer's label to its rows, replacing any existing label. Rows without a customer get null."""
    return join_lookup(
        df.drop(LABEL), customers.select(customer_col, ROW_COUNT, LABEL), customer_col
    )


def high_risk_rows(
    df: DataFrame, customers: DataFrame, customer_col: str = CUSTOMER
) -> DataFrame:
    """Return all rows that belong to high-risk customers."""
    return join_lookup(
        df,
        customers.filter(F.col(LABEL) == 1).select(customer_col, ROW_COUNT),
        customer_col,
        "left_semi",
    )


def label_breakdown(
    transactions: DataFrame,
    customers: DataFrame,
    category_cols: Sequence[str] = CATEGORIES,
    columns: TransactionColumns = STANDARD_COLUMNS,
) -> DataFrame:
    """Return total and high-risk row and distinct customer counts, and the high-risk amount, per category value.

    Transactions are partitioned by customer before unpivoting, so each is shuffled once rather than once per column.
    They are then aggregated to one row per customer and category, so a row count gives the distinct customer count.
    """
    key = columns.customer
    segment_cols = ["column_name", "category"]
    with_cents = transactions.filter(F.col(key).isNotNull()).withColumn(
        "_cents", to_cents(columns.amount)
    )
    salted_df, salted_lookup = copartition_by_key(
        with_cents, customers, key, [*category_cols, "_cents"]
    )
    unpivoted = unpivot_categorical(
        salted_df, category_cols, keep=[key, SALT, "_cents"], partitioned=True
    )
    usage = unpivoted.groupBy(key, SALT, *segment_cols).agg(
        F.count("*").alias("_rows"), F.sum("_cents").alias("_cents")
    )

    # A hot key has one row per salt, so subtotal it separately to count the customer only once.
    label = F.col(LABEL)
    is_high_risk = F.col(LABEL) == 1
    is_hot = F.col(SALTS) > 1
    subtotals = (
        usage.join(salted_lookup.select(key, SALT, SALTS, LABEL), [key, SALT])
        .groupBy(
            *segment_cols,
            LABEL,
            SALTS,
            F.when(is_hot, F.col(key)).alias("_hot_customer"),
        )
        .agg(
            F.sum("_rows").alias("_rows"),
            F.when(is_hot, 1).otherwise(F.count("*")).alias("_customers"),
            F.sum(F.when(is_high_risk, F.col("_cents"))).alias("_high_cents"),
        )
    )
    customer_count = F.col("_customers")
    return subtotals.groupBy(*segment_cols).agg(
        F.sum("_rows").alias("row_count"),
        F.sum(F.col("_rows") * label).alias("high_risk_rows"),
        F.sum(customer_count).alias("customer_count"),
        F.sum(F.when(is_high_risk, customer_count).otherwise(0)).alias(
            "high_risk_customers"
        ),
        (
            F.sum(customer_count * label)
            / F.sum(F.when(label.isNotNull(), customer_count))
        ).alias("high_risk_share"),
        from_cents(F.sum("_high_cents")).alias("high_risk_amount"),
    )


def compare_labels(customers: DataFrame, label_a: str, label_b: str) -> DataFrame:
    """Return the customer count and mean RFM values for all four combinations of two binary labels, even if empty."""
    pairs = create_local_df(
        customers.sparkSession,
        [(0, 0), (0, 1), (1, 0), (1, 1)],
        f"{label_a} int, {label_b} int",
    )
    members = customers.select(label_a, label_b, *RFM, F.lit(1).alias("_member"))
    profiles = (
        members.unionByName(pairs, allowMissingColumns=True)
        .groupBy(label_a, label_b)
        .agg(
            F.count("_member").alias("customer_count"),
            *(F.avg(name).alias(f"mean_{name}") for name in RFM),
        )
    )
    total = F.expr(f"sum(customer_count) OVER (PARTITION BY {label_a})").alias(
        f"{label_a}_total"
    )
    return profiles.select(label_a, label_b, total, *profiles.columns[2:])
