"""Queries that score applicants and customers with saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import CUSTOMER, LABEL
from riskloom.operators.customers import activity_totals
from riskloom.operators.features import with_calendar
from riskloom.operators.labels import label_totals
from riskloom.operators.scoring import (
    MODEL_ID,
    PROBABILITY,
    compare_decisions,
    is_flagged,
    with_probability,
)
from riskloom.plans.serving import MONITORED_INPUTS, monitor_drift, score_applicants
from riskloom.queries.sql_parts import (
    CALENDAR_FIELDS,
    LABELED_ROWS,
    SERVED_MODEL,
    present,
    risk_labels,
    scored,
    timed,
    union_each,
)
from riskloom.runtime import new_shared_path
from riskloom.sources.model_store import (
    load_latest_entry,
    load_latest_model,
    map_model_batches,
)
from riskloom.sources.tables import read_table, table_path


def batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the served model's probability, decision and risk band for each applicant."""
    registry_path = table_path(data_dir, "model_registry")
    applicants_path = table_path(data_dir, "applicants")
    return score_applicants(
        spark, registry_path, applicants_path, new_shared_path(spark, "scores")
    )


BATCH_SCORING_JOB_SQL = f"""
WITH {scored("applicants")}
SELECT applicant_id, model_version, round(p, 4) AS risk_probability, (p >= 0.5)::INT AS is_high_risk,
    if(p >= 0.5, 'High Risk', 'Low Risk') AS risk_band
FROM scored
"""


def version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served model's applicant decisions and scores with those of every other registered model."""
    registry = read_table(spark, data_dir, "model_registry")
    applicants = read_table(spark, data_dir, "applicants")
    served_id, served_model = load_latest_entry(registry)
    other_models = registry.filter(F.col(MODEL_ID) != served_id)
    return map_model_batches(
        other_models, lambda models: compare_decisions(applicants, served_model, models)
    )


VERSION_COMPARISON_SQL = f"""
WITH {scored("applicants", "(SELECT * FROM model_registry)")},
served AS (SELECT applicant_id, model_id AS served_id, p AS q FROM scored SEMI JOIN {SERVED_MODEL} USING (model_id))
SELECT model_id,
    count(*) FILTER (q >= 0.5 AND p >= 0.5) AS both_high, count(*) FILTER (q < 0.5 AND p < 0.5) AS both_low,
    count(*) FILTER (q >= 0.5 AND p < 0.5) AS only_served_high,
    count(*) FILTER (q < 0.5 AND p >= 0.5) AS only_other_high,
    avg(abs(q - p)) AS mean_abs_change, max(abs(q - p)) AS max_abs_change
FROM scored JOIN served USING (applicant_id) WHERE model_id <> served_id GROUP BY model_id
"""


def customer_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all transactions with the served model and aggregate per customer, including the proxy label.

    Scores and label totals are aggregated together, so the transactions are scanned once and never joined.
    """
    model = load_latest_model(read_table(spark, data_dir, "model_registry"))
    transactions = with_probability(
        with_calendar(read_table(spark, data_dir, "raw_transactions")), model
    )
    score_aggs = {
        "flagged_rows": F.count_if(is_flagged(F.col(PROBABILITY))),
        "mean_probability": F.avg(PROBABILITY),
        "max_probability": F.max(PROBABILITY),
    }
    totals = activity_totals(
        transactions, extra=[expr.alias(name) for name, expr in score_aggs.items()]
    )
    return label_totals(totals).select(
        CUSTOMER, "row_count", *score_aggs, F.col(LABEL).alias("proxy_label")
    )


CUSTOMER_RISK_SCORES_SQL = f"""
WITH {timed()}, {risk_labels()}, {scored(f"(SELECT *, {CALENDAR_FIELDS} FROM timed)")}
SELECT customer_id, count(*) AS row_count, count(*) FILTER (p >= 0.5) AS flagged_rows, avg(p) AS mean_probability,
    max(p) AS max_probability, max(is_high_risk) AS proxy_label
FROM scored JOIN risk_labels USING (customer_id) GROUP BY customer_id
"""


def drift_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return feature and score drift (PSI) against the training set for each ingestion month."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("model_registry", "training_rows", "raw_transactions")
    )
    return monitor_drift(spark, *input_paths, new_shared_path(spark, "drift"))


_BASELINE_AND_CURRENT_SQL = f"""(
    SELECT date_trunc('month', ingested_at)::DATE AS month_start, *, {CALENDAR_FIELDS} FROM timed
    UNION ALL BY NAME {LABELED_ROWS})"""
_FEATURE_UNPIVOT_SQL = f"SELECT month_start, '{{0}}' AS feature, {present('{0}')} AS x FROM (SELECT *, p AS score FROM scored)"

DRIFT_MONITORING_JOB_SQL = f"""
WITH {timed()}, {scored(_BASELINE_AND_CURRENT_SQL)},
cells AS ({union_each(_FEATURE_UNPIVOT_SQL, [*MONITORED_INPUTS, "score"])}),
ordered AS (SELECT feature, list(x ORDER BY x) AS xs FROM cells WHERE month_start IS NULL AND x IS NOT NULL GROUP BY 1),
cuts AS (
    SELECT feature, list(if(feature = 'score', k / 10, xs[(k * len(xs) + 9) // 10])) AS edges
    FROM ordered, range(1, 10) AS steps(k) GROUP BY feature),
counts AS (
    SELECT month_start, feature, if(x IS NULL, 10, coalesce(len(list_filter(edges, lambda e: e < x)), 0)) AS bin,
        count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY month_start, feature) AS share
    FROM cells LEFT JOIN cuts USING (feature) GROUP BY 1, 2, 3),
shares AS (
    SELECT month_start, feature, bin, n, greatest(share, 0.0001) AS a, greatest(expected, 0.0001) AS b, expected
    FROM (SELECT DISTINCT month_start, feature FROM counts WHERE month_start IS NOT NULL)
    CROSS JOIN range(11) AS bins(bin)
    LEFT JOIN counts USING (month_start, feature, bin)
    LEFT JOIN (SELECT feature, bin, share AS expected FROM counts WHERE month_start IS NULL) USING (feature, bin))
SELECT month_start, feature, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (bin = 10), 0)::BIGINT AS missing_count,
    if(count(expected) > 0, sum((a - b) * ln(a / b)), NULL) AS psi, psi >= 0.25 AS is_drifted
FROM shares GROUP BY month_start, feature
"""
