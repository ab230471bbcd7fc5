"""Binary classification metrics. Label 1 is the positive class, and rows are unweighted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import CATEGORIES, DECISION_THRESHOLD, LABEL
from riskloom.functions.numbers import safe_divide
from riskloom.operators.columns import (
    pad_groups,
    numeric_columns,
    unpivot_categorical,
    unpivot_numeric,
)
from riskloom.operators.features import filter_labeled, get_safe_input_columns
from riskloom.operators.ordering import with_row_number
from riskloom.operators.scoring import PROBABILITY

CONFUSION = ("tp", "fp", "fn", "tn")
RATES = ("accuracy", "precision_score", "recall", "f1")


def _rates() -> dict[str, Column]:
    tp, fp, fn, tn = map(F.col, CONFUSION)
    return {
        "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
        "precision_score": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def _class_counts(label: str = LABEL) -> list[Column]:
    return [
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    ]


def _confusion_counts(
    predicted: Column, positives: Column, negatives: Column
) -> dict[str, Column]:
    """Assign positive and negative row counts to confusion matrix cells based on the prediction."""
    cells = [
        (predicted, positives),
        (predicted, negatives),
        (~predicted, positives),
        (~predicted, negatives),
    ]
    return {
        name: F.when(condition, count).otherwise(0)
        for name, (condition, count) in zip(CONFUSION, cells)
    }


def _sums(columns: dict[str, Column]) -> list[Column]:
    return [F.sum(column).alias(name) for name, column in columns.items()]


def confusion_metrics(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
    label: str = LABEL,
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per group, predicting 1 if score > threshold."""
    confusion_exprs = _confusion_counts(
        F.col(PROBABILITY) > threshold, F.col(label), 1 - F.col(label)
    )
    return scored_df.groupBy(*by).agg(*_sums(confusion_exprs)).withColumns(_rates())


def evaluate(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score: str = PROBABILITY,
    threshold: float = DECISION_THRESHOLD,
    label: str = LABEL,
) -> DataFrame:
    """Compute ``confusion_metrics`` plus ``positives``, ``negatives`` and the exact ``roc_auc``.

    AUC is the fraction of positive-negative pairs in which the positive scores higher (concordant pairs), with ties
    counting as half. It is null if either class is absent. Pairs are never materialized: rows are aggregated by
    score, which removes skew from ties, and then range-partitioned. Concordant pairs are counted within each
    partition and then across partitions, so the final step handles at most one row per group and partition.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    score_counts_df = scored_df.groupBy(*by, score).agg(*_class_counts(label))
    partitioned_df = score_counts_df.repartitionByRange(*by, score).withColumns(
        {
            "_range": F.spark_partition_id(),
            "_wins": positives / 2 * negatives,
            **_confusion_counts(F.col(score) > threshold, positives, negatives),
        }
    )
    merged_df = _merge_score_blocks(
        _merge_score_blocks(partitioned_df, [*by, "_range"], score), by, "_range"
    )
    auc = F.try_divide("_wins", positives.cast("double") * negatives)
    return merged_df.withColumns({**_rates(), "roc_auc": auc}).drop("_wins")


def _merge_score_blocks(
    blocks_df: DataFrame, by: Sequence[str], order_by: str
) -> DataFrame:
    """Merge disjoint score blocks, counting each positive as concordant with every negative in a lower block."""
    lower_negatives = F.sum("negatives").over(
        Window.partitionBy(*by).orderBy(order_by)
    ) - F.col("negatives")
    counts_df = blocks_df.withColumn(
        "_wins", F.col("_wins") + F.col("positives").cast("double") * lower_negatives
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("positives", "negatives", "_wins", *CONFUSION)
    ]
    return counts_df.groupBy(*by).agg(*totals)


def metrics_by_category(
    scored_df: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute precision, recall and ROC AUC per category value to identify underperforming segments."""
    group_cols = ["column_name", "category"]
    metrics_df = evaluate(
        unpivot_categorical(scored_df, categories, keep=[LABEL, PROBABILITY]),
        group_cols,
    )
    row_count = (F.col("positives") + F.col("negatives")).alias("row_count")
    return metrics_df.select(
        *group_cols, row_count, "positives", "precision_score", "recall", "roc_auc"
    )


def metrics_by_threshold(scored_df: DataFrame) -> DataFrame:
    """Compute confusion counts and rates at each whole-percent threshold (inclusive), and flag the best F1.

    Rows are first bucketed by the highest threshold they meet, which reduces the input to at most 101 rows.
    """
    probability = F.col(PROBABILITY)
    threshold_col = "threshold_percent"
    rounded_pct = F.rint(probability * 100).cast("int")
    bucketed_df = scored_df.select(
        LABEL,
        (rounded_pct - (probability < rounded_pct / 100).cast("int")).alias("_reached"),
    )
    counts_df = (
        pad_groups(bucketed_df, "_reached", [0])
        .groupBy("_reached")
        .agg(*_class_counts())
    )

    confusion_exprs = _confusion_counts(
        F.col("_reached") >= F.col(threshold_col),
        F.col("positives"),
        F.col("negatives"),
    )
    curve_df = (
        counts_df.coalesce(1)
        .withColumn(threshold_col, F.explode(F.sequence(F.lit(0), F.lit(100))))
        .groupBy(threshold_col)
        .agg(*_sums(confusion_exprs))
        .withColumns(
            {
                **_rates(),
                "false_positive_rate": safe_divide(
                    F.col("fp"), F.col("fp") + F.col("tn")
                ),
            }
        )
        .select(
            threshold_col,
            *CONFUSION,
            "precision_score",
            "recall",
            "false_positive_rate",
            "f1"
        )
    )
    ranked_df = with_row_number(
        curve_df, "_place", [-F.col("f1"), F.col(threshold_col)]
    )
    return ranked_df.select(
        *curve_df.columns, (F.col("_place") == 1).alias("is_best_f1")
    )


def single_column_separation(df: DataFrame, decimals: int = 6) -> DataFrame:
    """Compute univariate ROC AUC per numeric column. A separation of 0.5 means no signal; 1 indicates label leakage."""
    columns = [name for name in numeric_columns(df) if name != LABEL]
    unpivoted_df = unpivot_numeric(filter_labeled(df), columns, keep=[LABEL])
    quantized_value = F.rint(F.col("value") * 10**decimals)
    quantized_df = unpivoted_df.select(
        F.col("column_name").alias("feature"), LABEL, quantized_value.alias("value")
    )
    auc = F.col("roc_auc")
    return evaluate(
        pad_groups(quantized_df, "feature", columns), ["feature"], "value"
    ).select(
        "feature",
        F.col("feature").isin(get_safe_input_columns(df)).alias("is_model_input"),
        (F.col("positives") + F.col("negatives")).alias("row_count"),
        auc,
        F.greatest(auc, 1 - auc).alias("separation"),
    )
