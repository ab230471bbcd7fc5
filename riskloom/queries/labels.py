"""Customer risk labels based on percentile ranks: current labels, monthly backfills and incremental refreshes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import CUSTOMER, LABEL, RFM
from riskloom.functions.times import month_start
from riskloom.operators.approximate import add_approx_rank_labels
from riskloom.operators.columns import nan_as_null
from riskloom.operators.customers import activity_totals, current_rfm
from riskloom.operators.history import MonthlyActivity, label_transitions
from riskloom.operators.labels import high_risk_rows, label_breakdown, label_customers
from riskloom.plans.labeling import (
    IncrementalLabelStore,
    backfill_labels,
    read_label_history,
)
from riskloom.plans.preparation import add_labels, build_features, read_processed
from riskloom.queries.sql_parts import (
    LABELED_CTES,
    unpivot_categories,
    risk_labels,
    timed,
)
from riskloom.runtime import materialize, new_shared_path
from riskloom.sources.tables import read_table, table_path

FIRST_INCREMENT = date(2026, 2, 1)


def rfm_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's risk label with the underlying RFM ranks, risk score and threshold."""
    customers = label_customers(read_table(spark, data_dir, "raw_transactions"))
    return customers.select(
        CUSTOMER,
        *RFM,
        *(f"{name}_rank" for name in RFM),
        "risk_score",
        "threshold",
        LABEL,
    )


RFM_RISK_LABELS_SQL = f"""
WITH {timed()}, {risk_labels()}
SELECT customer_id, recency, frequency, monetary, recency_rank, frequency_rank, monetary_rank, risk_score, threshold,
    is_high_risk
FROM risk_labels
"""


def approx_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label customers using approximate ranks, for datasets too large to rank exactly on every run."""
    totals = materialize(
        activity_totals(read_table(spark, data_dir, "raw_transactions"))
    )
    return add_approx_rank_labels(current_rfm(totals).select(CUSTOMER, *RFM))


def label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed table, merge the labels into it in place, and read back the result."""
    raw_path = table_path(data_dir, "raw_transactions")
    processed_path = new_shared_path(spark, "processed")
    build_features(spark, raw_path, processed_path)
    add_labels(spark, raw_path, processed_path)
    return read_processed(spark, processed_path)


LABEL_JOB_SQL = f"WITH {timed()}, {LABELED_CTES} SELECT * FROM labeled"


def high_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions of high-risk customers."""
    transactions = read_table(spark, data_dir, "raw_transactions")
    return high_risk_rows(nan_as_null(transactions), label_customers(transactions))


HIGH_RISK_TRANSACTIONS_SQL = f"""
WITH {timed()}, {risk_labels()}
SELECT * EXCLUDE (exact_amount, wall_time, utc_time) FROM timed
WHERE customer_id IN (SELECT customer_id FROM risk_labels WHERE is_high_risk = 1)
"""


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate high-risk customers, rows and amounts by product category, channel, provider and pricing strategy."""
    transactions = read_table(spark, data_dir, "raw_transactions")
    return label_breakdown(transactions, label_customers(transactions))


RISK_BY_SEGMENT_SQL = f"""
WITH {timed()}, {risk_labels()}, {unpivot_categories("timed JOIN risk_labels USING (customer_id)")}
SELECT column_name, category, count(*) AS row_count, sum(is_high_risk)::BIGINT AS high_risk_rows,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT customer_id) FILTER (is_high_risk = 1) AS high_risk_customers,
    high_risk_customers / customer_count AS high_risk_share,
    coalesce(sum(exact_amount) FILTER (is_high_risk = 1), 0)::DOUBLE AS high_risk_amount
FROM cells GROUP BY column_name, category
"""


def monthly_label_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill customer labels as of each month end and return the stored history."""
    history_path = new_shared_path(spark, "label-history")
    backfill_labels(spark, table_path(data_dir, "raw_transactions"), history_path)
    return read_label_history(spark, history_path)


_MONTHLY_LABELS_CTE = f"""{timed()},
months AS (SELECT DISTINCT date_trunc('month', utc_time)::DATE AS month_start FROM timed),
{risk_labels("history", "timed JOIN months ON utc_time < month_start + INTERVAL 1 MONTH", "month_start")}"""

MONTHLY_LABEL_BACKFILL_SQL = f"""
WITH {_MONTHLY_LABELS_CTE}
SELECT period AS month_start, customer_id, recency, frequency, monetary, risk_score, is_high_risk FROM history
"""


def label_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month customer transitions between risk labels."""
    return label_transitions(
        MonthlyActivity(read_table(spark, data_dir, "raw_transactions")).labels()
    )


LABEL_MIGRATION_SQL = f"""
WITH {_MONTHLY_LABELS_CTE},
moves AS (
    SELECT period AS month_start, is_high_risk AS to_label,
        CASE lag(is_high_risk) OVER (PARTITION BY customer_id ORDER BY period)
            WHEN 1 THEN 'high' WHEN 0 THEN 'low' ELSE 'new' END AS from_state
    FROM history)
SELECT month_start, from_state, to_label, count(*) AS customer_count,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start, from_state) AS transition_share
FROM moves GROUP BY month_start, from_state, to_label
"""


def incremental_label_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows ingested before ``FIRST_INCREMENT``, apply the rest in monthly batches, and report label changes."""
    transactions = read_table(spark, data_dir, "raw_transactions")
    ingested_at = F.col("ingested_at")
    store = IncrementalLabelStore(spark, new_shared_path(spark, "label-book"))
    batch_ids = ["first"]
    store.apply(batch_ids[0], transactions.filter(ingested_at < F.lit(FIRST_INCREMENT)))

    new_rows = transactions.filter(ingested_at >= F.lit(FIRST_INCREMENT))
    for month in sorted(
        new_rows.agg(F.collect_set(month_start(ingested_at))).first()[0]
    ):
        batch_ids.append(month.isoformat())
        store.apply(
            batch_ids[-1],
            new_rows.filter(
                (ingested_at >= F.lit(month))
                & (ingested_at < F.add_months(F.lit(month), 1))
            ),
        )
    return store.changes(batch_ids[0], batch_ids[-1])


INCREMENTAL_LABEL_REFRESH_SQL = f"""
WITH {timed()}, {risk_labels()}, {risk_labels("first_load", f"timed WHERE ingested_at < DATE '{FIRST_INCREMENT}'")}
SELECT customer_id, recency, frequency, monetary, risk_score, old_label, is_high_risk,
    CASE WHEN old_label IS NULL THEN 'new' WHEN old_label < is_high_risk THEN 'raised'
        WHEN old_label > is_high_risk THEN 'cleared' ELSE 'same' END AS label_change
FROM risk_labels LEFT JOIN (SELECT customer_id, is_high_risk AS old_label FROM first_load) USING (customer_id)
"""
