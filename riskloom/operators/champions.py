"""Select the champion run of each training session, and convert run records to log entries and model versions."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import number
from riskloom.functions.times import epoch_micros
from riskloom.operators.ordering import ValueOrder
from riskloom.runtime import materialize

METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")


def select_session_champions(runs_df: DataFrame) -> DataFrame:
    """Select each session's run with the highest test ROC AUC, breaking ties by earliest start, then lowest run id.

    A run with an F1 of 0 detects no high-risk rows and is ineligible regardless of its AUC. Sessions with no eligible
    run are retained with null champion columns.
    """
    is_eligible = (number("test_f1") > 0) & (number("test_roc_auc") > 0)
    sort_key = F.struct(
        -F.col("test_roc_auc"),
        "started_at",
        "run_id",
        "family",
        "test_roc_auc",
        "test_f1",
    )
    sessions_df = runs_df.groupBy("session_id").agg(
        F.count("*").alias("run_count"),
        F.count_if(is_eligible).alias("eligible_count"),
        F.min(F.when(is_eligible, sort_key)).alias("best"),
    )
    champion_columns = (
        f"best.{name}"
        for name in ("run_id", "family", "test_roc_auc", "test_f1", "started_at")
    )
    return sessions_df.select(
        "session_id", "run_count", "eligible_count", *champion_columns
    )


def with_next_versions(champions_df: DataFrame, latest_version: int) -> DataFrame:
    """Assign sequential ``model_version`` values from ``latest_version + 1``, ordered by start time, then run id."""
    sort_key = epoch_micros(F.col("started_at")).cast("decimal(18,0)") * F.lit(
        Decimal(2**64)
    ) + F.col("run_id")
    keyed_df = materialize(champions_df.withColumn("_turn", sort_key))
    ranked_df = ValueOrder(keyed_df, "_turn").with_mean_position(
        keyed_df, "_position", "_queued"
    )
    return ranked_df.select(
        (F.col("_position") + latest_version).cast("int").alias("model_version"),
        *champions_df.columns,
    )


def unpivot_params_and_metrics(runs_df: DataFrame) -> DataFrame:
    """Unpivot each run to one row per parameter and non-missing metric. Duplicate parameters keep their last value."""

    def build_entry(kind: str, name: Column, text: Column, value: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            name.alias("entry"),
            text.cast("string").alias("text_value"),
            value.cast("double").alias("number_value"),
        )

    reversed_params = F.reverse(
        F.filter(F.coalesce("params", F.array()), lambda x: x["param"].isNotNull())
    )
    params = F.col("params")
    deduped_params = F.filter(
        params, lambda x, i: F.array_position(params["param"], x["param"]) == i + 1
    )
    param_entries = F.transform(
        deduped_params,
        lambda x: build_entry("param", x["param"], x["setting"], F.lit(None)),
    )
    metrics = F.array(
        *(
            build_entry("metric", F.lit(name), F.lit(None), number(f"test_{name}"))
            for name in METRICS
        )
    )
    entries = F.concat(
        param_entries, F.filter(metrics, lambda x: x["number_value"].isNotNull())
    )
    return (
        runs_df.withColumn("params", reversed_params)
        .select("run_id", "experiment", "family", F.inline(entries))
        .select(
            "run_id",
            "kind",
            "entry",
            "experiment",
            "family",
            "text_value",
            "number_value",
        )
    )
