"""Batch jobs for the served model: scoring, explanations, model review and drift monitoring.

``models`` is a model folder or a registry table. Each job loads the latest version once and overwrites its output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import LABEL, MONEY, SERVED_MODEL
from riskloom.functions.times import month_start
from riskloom.operators.drift import (
    PSI_ALERT_THRESHOLD,
    BINS,
    compute_decile_edges,
    compute_psi,
)
from riskloom.operators.explain import summarize_contributions, build_waterfall
from riskloom.operators.features import filter_labeled, with_calendar
from riskloom.operators.scoring import with_decision, with_probabilities
from riskloom.operators.validation import FORM_CHOICES, broken_rules
from riskloom.plans.preparation import read_transactions
from riskloom.runtime import spread
from riskloom.sources.files import require_no_path_overlap
from riskloom.sources.model_store import load_served_model
from riskloom.sources.schemas import APPLICANTS, TRAINING_TABLE
from riskloom.sources.tables import read_input, replace_table

APPLICANT = "applicant_id"
# Month and year change over time by definition, so they are excluded from drift monitoring.
MONITORED_INPUTS = (*MONEY, "pricing_strategy", "transaction_hour", "transaction_day")


def score_applicants(
    spark: SparkSession,
    models: str,
    input_path: str,
    output_path: str,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Write and return every applicant's probability, decision and risk band."""
    require_no_path_overlap(spark, output_path, input_path, models)
    model = load_served_model(spark, models, model_name)
    applicants = read_input(
        spark, input_path, APPLICANTS, [APPLICANT, *model.features], from_partner=True
    )
    scores = with_decision(applicants, model).select(
        APPLICANT, "model_version", "risk_probability", LABEL, "risk_band"
    )
    return replace_table(scores, output_path)


def explain_applicants(
    spark: SparkSession,
    models: str,
    input_path: str,
    output: str,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Write a SHAP waterfall for every valid application form to ``<output>/explanations`` and return the table.

    Forms with out-of-range values are written to ``<output>/quarantine`` with the validation rules they fail.
    """
    require_no_path_overlap(spark, output, input_path, models)
    model = load_served_model(spark, models, model_name)
    forms = read_input(
        spark,
        input_path,
        APPLICANTS,
        [APPLICANT, *model.features, *FORM_CHOICES],
        from_partner=True,
    )
    validated = forms.withColumn("broken_rules", broken_rules())
    is_valid = F.size("broken_rules") == 0
    replace_table(validated.filter(~is_valid), f"{output}/quarantine")
    return replace_table(
        build_waterfall(spread(validated.filter(is_valid)), model, [APPLICANT]),
        f"{output}/explanations",
    )


def summarize_model(
    spark: SparkSession,
    models: str,
    input_path: str,
    output_path: str,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Write and return each feature's SHAP importance and effect direction over the input table."""
    require_no_path_overlap(spark, output_path, input_path, models)
    model = load_served_model(spark, models, model_name)
    df = read_input(
        spark, input_path, TRAINING_TABLE, model.features, from_partner=True
    )
    return replace_table(summarize_contributions(df, model), output_path)


def monitor_drift(
    spark: SparkSession,
    models: str,
    data_path: str,
    raw_path: str,
    output_path: str,
    alert_level: float = PSI_ALERT_THRESHOLD,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Write and return feature and score drift (PSI) for each ingestion month, relative to the training data."""
    require_no_path_overlap(spark, output_path, data_path, raw_path, models)
    model = load_served_model(spark, models, model_name)
    required_columns = [LABEL, *MONITORED_INPUTS, *model.features]
    train_df = filter_labeled(
        read_input(
            spark, data_path, TRAINING_TABLE, required_columns, from_partner=True
        )
    )
    ingested_df = with_calendar(
        read_transactions(spark, raw_path, ["ingested_at", "start_time"])
    )
    ingested_df = ingested_df.withColumn(
        "month_start", month_start(F.col("ingested_at"))
    )

    bin_edges = {
        **compute_decile_edges(train_df, MONITORED_INPUTS),
        "score": [step / BINS for step in range(1, BINS)],
    }
    baseline, current = (
        with_probabilities(df, {"score": model}) for df in (train_df, ingested_df)
    )
    return replace_table(
        compute_psi(baseline, current, bin_edges, "month_start", alert_level),
        output_path,
    )
