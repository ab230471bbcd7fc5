"""Queries that evaluate saved models on labeled data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import AMOUNT_STATISTICS, LABEL, MODEL_INPUTS
from riskloom.models.model import RiskModel
from riskloom.operators.approximate import bounded_roc_auc
from riskloom.operators.columns import pad_groups
from riskloom.operators.features import filter_labeled, labeled_transactions
from riskloom.operators.metrics import (
    CONFUSION,
    RATES,
    confusion_metrics,
    evaluate,
    metrics_by_category,
    metrics_by_threshold,
    single_column_separation,
)
from riskloom.operators.scoring import (
    MODEL_ID,
    score_with_models,
    with_model_details,
    with_probability,
)
from riskloom.queries.sql_parts import (
    LABELED_CTES,
    LABELED_ROWS,
    areas,
    unpivot_categories,
    scored,
    timed,
    union_each,
)
from riskloom.sources.model_store import load_latest_model, map_model_batches
from riskloom.sources.tables import read_table

Models = dict[int, RiskModel]

_ALL_MODEL_SCORES_CTE = scored(LABELED_ROWS, "(SELECT * FROM model_registry)")
_CONFUSION_SQL = """
    count(*) FILTER ({0} AND is_high_risk = 1) AS tp, count(*) FILTER ({0} AND is_high_risk = 0) AS fp,
    count(*) FILTER (NOT {0} AND is_high_risk = 1) AS fn, count(*) FILTER (NOT {0} AND is_high_risk = 0) AS tn"""
_PRECISION_AND_RECALL_SQL = (
    "tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall"
)
_F1_SQL = "2 * tp / greatest(2 * tp + fp + fn, 1) AS f1"


def _evaluate_all_models(
    spark: SparkSession,
    data_dir: str,
    metrics_fn: Callable[[DataFrame, Models], DataFrame],
) -> DataFrame:
    """Score the labeled rows with each batch of saved models and apply ``metrics_fn`` to the scores."""
    labeled = filter_labeled(read_table(spark, data_dir, "training_rows"))
    registry = read_table(spark, data_dir, "model_registry")
    return map_model_batches(
        registry,
        lambda models: metrics_fn(
            score_with_models(labeled, models, keep=[LABEL]), models
        ),
    )


def _score_with_served_model(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_latest_model(read_table(spark, data_dir, "model_registry"))
    return with_probability(
        filter_labeled(read_table(spark, data_dir, "training_rows")), model
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 for every saved model."""

    def compute_metrics(scores: DataFrame, models: Models) -> DataFrame:
        return with_model_details(
            confusion_metrics(pad_groups(scores, MODEL_ID, models), [MODEL_ID]), models
        )

    return _evaluate_all_models(spark, data_dir, compute_metrics).select(
        MODEL_ID, "model_name", "model_version", *CONFUSION, *RATES
    )


CLASSIFICATION_METRICS_SQL = f"""
WITH {_ALL_MODEL_SCORES_CTE}
SELECT model_id, model_name, model_version, {_CONFUSION_SQL.format("p > 0.5")},
    (tp + tn) / count(*) AS accuracy, {_PRECISION_AND_RECALL_SQL}, {_F1_SQL}
FROM scored GROUP BY model_id, model_name, model_version
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of every saved model."""

    def compute_metrics(scores: DataFrame, models: Models) -> DataFrame:
        return evaluate(pad_groups(scores, MODEL_ID, models), [MODEL_ID])

    return _evaluate_all_models(spark, data_dir, compute_metrics).select(
        MODEL_ID, "positives", "negatives", "roc_auc"
    )


ROC_AUC_SQL = (
    f"WITH {_ALL_MODEL_SCORES_CTE}, {areas('scored', 'model_id')} SELECT * FROM areas"
)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute guaranteed bounds on every saved model's ROC AUC using only counts."""
    return _evaluate_all_models(
        spark,
        data_dir,
        lambda scores, models: bounded_roc_auc(scores, MODEL_ID, list(models)),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's classification metrics at each decision threshold, in 1% steps."""
    return metrics_by_threshold(_score_with_served_model(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH {scored(LABELED_ROWS)},
curve AS (
    SELECT step::INT AS threshold_percent, {_CONFUSION_SQL.format("p >= step / 100")},
        {_PRECISION_AND_RECALL_SQL}, fp / greatest(fp + tn, 1) AS false_positive_rate, {_F1_SQL}
    FROM scored, range(101) AS steps(step) GROUP BY step)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold_percent) = 1 AS is_best_f1 FROM curve
"""


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the served model for each product category, channel, provider and pricing strategy."""
    return metrics_by_category(_score_with_served_model(spark, data_dir))


SEGMENT_METRICS_SQL = f"""
WITH {scored(LABELED_ROWS)}, {unpivot_categories("scored")}, {areas("cells", "column_name, category")},
counts AS (SELECT column_name, category, count(*) AS row_count, {_CONFUSION_SQL.format("p > 0.5")} FROM cells GROUP BY 1, 2)
SELECT column_name, category, row_count, positives, {_PRECISION_AND_RECALL_SQL}, roc_auc
FROM counts JOIN areas USING (column_name, category)
"""


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for target leakage by computing the univariate ROC AUC of each numeric column in the labeled table."""
    return single_column_separation(
        labeled_transactions(read_table(spark, data_dir, "raw_transactions"))
    )


_AUDITED_COLUMNS = [*MODEL_INPUTS, "fraud_result", *AMOUNT_STATISTICS]
_AUDIT_UNPIVOT_SQL = """
SELECT '{0}' AS feature, round({0}::DOUBLE, 6) AS x, is_high_risk FROM labeled
WHERE {0} IS NOT NULL AND is_high_risk IS NOT NULL"""

LEAKAGE_AUDIT_SQL = f"""
WITH {timed()}, {LABELED_CTES},
cells AS ({union_each(_AUDIT_UNPIVOT_SQL, _AUDITED_COLUMNS)}),
{areas("cells", "feature", "x")}
SELECT feature, feature IN {MODEL_INPUTS} AS is_model_input, coalesce(positives + negatives, 0) AS row_count, roc_auc,
    greatest(roc_auc, 1 - roc_auc) AS separation
FROM (SELECT unnest({_AUDITED_COLUMNS}) AS feature) LEFT JOIN areas USING (feature)
"""
