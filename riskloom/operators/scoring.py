"""Model scoring for batch and streaming DataFrames. Scoring is a row-wise transformation and never shuffles."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DECISION_THRESHOLD, LABEL
from riskloom.functions.numbers import number, sigmoid
from riskloom.models.model import FOREST, ModelInput, RiskModel
from riskloom.operators.columns import pad_groups, require_columns
from riskloom.runtime import create_lookup_df, require_broadcastable

PROBABILITY = "probability"
MODEL_ID = "model_id"

# Risk band labels shown to loan officers.
HIGH_RISK, LOW_RISK = "High Risk", "Low Risk"


def filled(model_input: ModelInput) -> Column:
    """Cast a model input to double, imputing null and NaN with its fill value."""
    return F.coalesce(number(model_input.feature), F.lit(float(model_input.fill_value)))


def linear_terms(model: RiskModel) -> list[Column]:
    """Return each input's contribution to a logistic model's log-odds."""
    return [
        term.coef * (filled(term) - term.center) / term.spread for term in model.inputs
    ]


def apply_batch_udf(
    model: RiskModel, batch_fn: Callable[..., pa.Array], result_type: str
) -> Column:
    """Apply a tree ensemble method to the model's feature columns as an Arrow UDF.

    The UDF is marked nondeterministic only to stop the optimizer from duplicating it in filters that use its result.
    """

    def evaluate_trees(*inputs: pa.Array) -> pa.Array:
        return batch_fn(*inputs)

    require_broadcastable(
        SparkSession.active(), model.nodes.nbytes, f"the {model.family} model"
    )
    tree_udf = F.arrow_udf(evaluate_trees, result_type).asNondeterministic()
    return tree_udf(*map(number, model.features))


def model_output(model: RiskModel) -> Column:
    """Return the raw model output. Project it into its own column before filtering or aggregating on it."""
    terms = (
        linear_terms(model)
        if model.is_linear
        else [apply_batch_udf(model, model.trees.predict, "double")]
    )
    return sum(terms, F.lit(float(model.offset)))


def to_probability(model: RiskModel, raw_output: Column) -> Column:
    return raw_output if model.family == FOREST else sigmoid(raw_output)


def is_flagged(probability: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Apply the serving decision rule: a probability at or above the threshold is high risk."""
    return probability >= threshold


def risk_band(probability: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    return F.when(is_flagged(probability, threshold), HIGH_RISK).otherwise(LOW_RISK)


def with_probabilities(df: DataFrame, models: Mapping[str, RiskModel]) -> DataFrame:
    """Add an unrounded high-risk probability column for each model, named after its key in ``models``."""
    for model in models.values():
        require_columns(df, model.features, "the table to score")
    return df.withColumns(
        {
            name: to_probability(model, model_output(model))
            for name, model in models.items()
        }
    )


def with_probability(df: DataFrame, model: RiskModel) -> DataFrame:
    return with_probabilities(df, {PROBABILITY: model})


def with_decision(
    df: DataFrame, model: RiskModel, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``model_version``, ``risk_probability`` rounded to four decimals, the predicted label and ``risk_band``.

    The decision uses the unrounded ``probability``, so 0.49996 is reported as 0.5 and is still low risk.
    """
    probability = F.col(PROBABILITY)
    return with_probability(df, model).withColumns(
        {
            "model_version": F.lit(model.version).cast("int"),
            "risk_probability": F.rint(probability * 10_000) / 10_000,
            LABEL: is_flagged(probability, threshold).cast("int"),
            "risk_band": risk_band(probability, threshold),
        }
    )


def score_with_models(
    df: DataFrame, models: Mapping[int, RiskModel], keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``model_id``, the ``keep`` columns and ``probability`` for each model and input row, in a single scan."""
    models_by_column = {
        f"_model_{index}": model for index, model in enumerate(models.values())
    }
    scores = F.posexplode(F.array(*models_by_column).cast("array<double>")).alias(
        "_place", PROBABILITY
    )
    model_id = F.get(F.lit(list(models)).cast("array<bigint>"), "_place").alias(
        MODEL_ID
    )
    return (
        with_probabilities(df, models_by_column)
        .select(*keep, scores)
        .select(model_id, *keep, PROBABILITY)
    )


def with_model_details(df: DataFrame, models: Mapping[int, RiskModel]) -> DataFrame:
    """Add ``model_name``, ``model_version`` and ``family`` by joining on ``model_id``."""
    metadata_rows = [
        (model_id, model.name, model.version, model.family)
        for model_id, model in models.items()
    ]
    schema = f"{MODEL_ID} bigint, model_name string, model_version int, family string"
    return df.join(create_lookup_df(df.sparkSession, metadata_rows, schema), MODEL_ID)


def compare_decisions(
    df: DataFrame, served_model: RiskModel, other_models: Mapping[int, RiskModel]
) -> DataFrame:
    """Compare each model with the served model, returning decision agreement counts and probability differences."""
    scored_df = score_with_models(
        with_probabilities(df, {"_served": served_model}),
        other_models,
        keep=["_served"],
    )
    per_model = pad_groups(scored_df, MODEL_ID, other_models).groupBy(MODEL_ID)
    served_high = is_flagged(F.col("_served"))
    other_high = is_flagged(F.col(PROBABILITY))
    abs_diff = F.abs(F.col("_served") - F.col(PROBABILITY))
    return per_model.agg(
        F.count_if(served_high & other_high).alias("both_high"),
        F.count_if(~served_high & ~other_high).alias("both_low"),
        F.count_if(served_high & ~other_high).alias("only_served_high"),
        F.count_if(~served_high & other_high).alias("only_other_high"),
        F.avg(abs_diff).alias("mean_abs_change"),
        F.max(abs_diff).alias("max_abs_change"),
    )
