"""Queries that explain saved models' predictions with SHAP values."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import MODEL_INPUTS, SERVED_MODEL
from riskloom.models.model import BOOSTING, FOREST, LOGISTIC, RiskModel
from riskloom.operators.explain import (
    OUTPUT,
    summarize_contributions,
    estimate_importance,
    flag_directions,
    mean_contributions,
    with_contributions,
)
from riskloom.operators.features import with_calendar
from riskloom.operators.scoring import MODEL_ID
from riskloom.plans.serving import APPLICANT, explain_applicants, summarize_model
from riskloom.queries.sql_parts import format_each, present
from riskloom.runtime import create_local_df, new_shared_path, spread
from riskloom.sources.model_store import load_latest_model, map_model_batches
from riskloom.sources.schemas import BIGINT, DOUBLE, build_schema
from riskloom.sources.tables import read_table, table_path

_CONTRIBUTIONS_SCHEMA = build_schema(
    build_schema(model_id=BIGINT, applicant_id=BIGINT),
    **dict.fromkeys(
        ["base_value", *(f"shap_{name}" for name in MODEL_INPUTS), OUTPUT], DOUBLE
    ),
)


def _read_models_by_family(
    spark: SparkSession, data_dir: str, family: str
) -> DataFrame:
    return read_table(spark, data_dir, "model_registry").filter(
        F.col("family") == family
    )


def _applicant_contributions(registry: DataFrame, data_dir: str) -> DataFrame:
    """Compute every applicant's SHAP values for each model in ``registry``. An empty registry yields no rows."""
    spark = registry.sparkSession
    applicants = read_table(spark, data_dir, "applicants")

    def explain_batch(models: dict[int, RiskModel]) -> DataFrame:
        shap_dfs = []
        for model_id, model in models.items():
            df = (applicants if model.is_linear else spread(applicants)).withColumn(
                MODEL_ID, F.lit(model_id)
            )
            shap_dfs.append(with_contributions(df, model, [MODEL_ID, APPLICANT]))
        return reduce(
            DataFrame.unionByName,
            shap_dfs,
            create_local_df(spark, [], _CONTRIBUTIONS_SCHEMA),
        )

    return map_model_batches(registry, explain_batch)


def _explain_with_latest_champion(
    spark: SparkSession, data_dir: str, family: str
) -> DataFrame:
    champions = _read_models_by_family(spark, data_dir, family).filter(
        F.col("model_name") == SERVED_MODEL
    )
    return _applicant_contributions(
        champions.orderBy(F.desc("model_version")).limit(1), data_dir
    ).drop(MODEL_ID)


def shap_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each applicant's log-odds from the latest logistic champion into a base value and SHAP values."""
    return _explain_with_latest_champion(spark, data_dir, LOGISTIC)


_LINEAR_TERMS_SQL = ", ".join(
    f"f[{index}].coef * (coalesce({present(name)}, f[{index}].fill_value) - f[{index}].center) / f[{index}].spread"
    f" AS shap_{name}"
    for index, name in enumerate(MODEL_INPUTS, start=1)
)

SHAP_LINEAR_SQL = f"""
SELECT applicant_id, intercept AS base_value, {_LINEAR_TERMS_SQL},
    intercept + {format_each("shap_{0}", MODEL_INPUTS, " + ")} AS model_output
FROM applicants, (
    SELECT intercept, features AS f FROM model_registry WHERE model_name = 'champion' AND family = 'logistic'
    ORDER BY model_version DESC LIMIT 1)
"""


def shap_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each applicant's probability from the latest forest champion into a base value and SHAP values."""
    return _explain_with_latest_champion(spark, data_dir, FOREST)


def shap_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each applicant's log-odds from every saved boosting model into a base value and SHAP values."""
    return _applicant_contributions(
        _read_models_by_family(spark, data_dir, BOOSTING), data_dir
    )


def shap_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean signed SHAP value for every saved model, to help spot counterintuitive effects."""
    registry = read_table(spark, data_dir, "model_registry")
    applicants = read_table(spark, data_dir, "applicants")
    return map_model_batches(
        registry, lambda models: mean_contributions(applicants, models)
    )


def applicant_explanation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a SHAP waterfall for every valid application form."""
    registry_path = table_path(data_dir, "model_registry")
    input_path = table_path(data_dir, "applicants")
    return explain_applicants(
        spark, registry_path, input_path, new_shared_path(spark, "explanations")
    )


def model_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each feature's importance and effect direction for the served model on the training data."""
    registry_path = table_path(data_dir, "model_registry")
    input_path = table_path(data_dir, "training_rows")
    return summarize_model(
        spark, registry_path, input_path, new_shared_path(spark, "model-summary")
    )


def concerning_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the served model's features that contradict business expectations, such as larger amounts raising risk."""
    model = load_latest_model(read_table(spark, data_dir, "model_registry"))
    return flag_directions(
        summarize_contributions(read_table(spark, data_dir, "training_rows"), model)
    )


def approx_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the served model's feature importances over all transactions, to within 3% of the largest importance."""
    model = load_latest_model(read_table(spark, data_dir, "model_registry"))
    return estimate_importance(
        read_table(spark, data_dir, "raw_transactions"),
        model,
        with_inputs=with_calendar,
    )
