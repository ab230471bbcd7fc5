"""One-off model experiments on a customer-level train/test split. None of them registers a champion model."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import (
    AMOUNT_STATISTICS,
    CATEGORIES,
    CUSTOMER,
    LABEL,
    MODEL_INPUTS,
    LabeledColumns,
)
from riskloom.models.learners import (
    STANDARD_SETTINGS,
    Settings,
    TrainingSet,
    fit_model,
    fit_with_categories,
)
from riskloom.models.model import BOOSTING, FOREST, RiskModel
from riskloom.operators.columns import require_columns
from riskloom.operators.explain import build_waterfall
from riskloom.operators.joins import ROW_COUNT
from riskloom.operators.metrics import evaluate
from riskloom.operators.scoring import (
    MODEL_ID,
    PROBABILITY,
    score_with_models,
    with_probability,
)
from riskloom.operators.splits import (
    ROW_ID,
    SIDE,
    TEST,
    TRAIN,
    join_customer_assignments,
    filter_by_side,
    split_by_customer,
    split_customers,
)
from riskloom.plans.training import report_class_balance, get_run_log
from riskloom.runtime import (
    run_concurrently,
    create_local_df,
    create_lookup_df,
    materialize_columnar,
    spread,
)
from riskloom.sources.model_store import ModelStore
from riskloom.sources.tracking import build_run_records

ROW_KEYS = (ROW_ID, CUSTOMER, LABEL)

_COMPARISON_SCHEMA = (
    "feature_set string, feature_count int, customer_count bigint, row_count bigint, "
    "test_customers bigint, test_rows bigint, roc_auc double"
)


def _materialize_split(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    return materialize_columnar(
        split_by_customer(df.select(*dict.fromkeys([*ROW_KEYS, *inputs])))
    )


def holdout_scores(
    df: DataFrame, family: str, settings: Settings | None = None
) -> DataFrame:
    """Fit one model on the training customers and return ``side`` and ``probability`` for both train and test rows."""
    split_df = _materialize_split(df, MODEL_INPUTS)
    model = fit_model(TrainingSet(filter_by_side(split_df, TRAIN)), family, settings)
    return with_probability(split_df, model).select(*ROW_KEYS, SIDE, PROBABILITY)


def holdout_scores_with_categories(df: DataFrame) -> DataFrame:
    """Score rows like ``holdout_scores``, using a logistic model that also includes the categorical features."""
    split_df = _materialize_split(df, [*MODEL_INPUTS, *CATEGORIES])
    return (
        fit_with_categories(filter_by_side(split_df, TRAIN))
        .transform(split_df)
        .select(*ROW_KEYS, SIDE, PROBABILITY)
    )


def holdout_explanations(
    df: DataFrame,
    model_folder: str,
    families: Mapping[str, Settings | None] | None = None,
) -> DataFrame:
    """Fit and save each family (forest and boosting by default), then explain every test row with reloaded models."""
    spark, families = df.sparkSession, families or {FOREST: None, BOOSTING: None}
    split_df = _materialize_split(df, MODEL_INPUTS)
    store = ModelStore(spark, model_folder)
    train_set = TrainingSet(filter_by_side(split_df, TRAIN))

    def fit_and_reload(family: str) -> RiskModel:
        return store.load(
            family,
            store.register(
                fit_model(train_set, family, families[family]), family, uuid.uuid4().hex
            ),
        )

    test_df = spread(filter_by_side(split_df, TEST))
    explanation_dfs = [
        build_waterfall(test_df, model, ROW_KEYS).select(
            F.lit(model.family).alias("family"), "*"
        )
        for model in run_concurrently(spark, fit_and_reload, families)
    ]
    return reduce(DataFrame.unionByName, explanation_dfs)


def train_on_outcome(
    df: DataFrame,
    names: LabeledColumns,
    experiment: str,
    model_folder: str,
    inputs: Sequence[str] = MODEL_INPUTS,
    families: Mapping[str, Settings] = STANDARD_SETTINGS,
) -> DataFrame:
    """Fit, log and save each model family on an observed outcome, such as a fraud flag, instead of the proxy label.

    Only rows with a customer and an outcome of 0 or 1 are used. A customer with any positive outcome is stratified as
    positive. Returns each row once per family, with its ``side``, ``probability`` and the family's ``test_roc_auc``.
    """
    spark = df.sparkSession
    session_id = uuid.uuid4().hex
    started_at = datetime.now(UTC)
    key_cols = names.row_id, names.customer, names.label
    valid_df = require_columns(df, [*key_cols, *inputs]).filter(
        F.col(names.label).isin(0, 1)
    )
    labeled_df = (
        valid_df.select(*key_cols, *inputs)
        .toDF(*ROW_KEYS, *inputs)
        .withColumn(LABEL, F.col(LABEL).cast("int"))
    )
    customers_df = split_customers(labeled_df.drop(ROW_ID), allow_lonely=True)
    report_class_balance(customers_df, TRAIN)
    split_df = materialize_columnar(
        join_customer_assignments(labeled_df, customers_df, SIDE)
    )

    train_set = TrainingSet(filter_by_side(split_df, TRAIN), inputs)
    models = run_concurrently(
        spark, lambda family: fit_model(train_set, family, families[family]), families
    )
    scored_df = materialize_columnar(
        score_with_models(split_df, dict(enumerate(models)), keep=[*ROW_KEYS, SIDE])
    )
    metrics = sorted(
        evaluate(filter_by_side(scored_df, TEST), [MODEL_ID]).collect(),
        key=lambda row: row[MODEL_ID],
    )

    run_params = {
        family: {"label": names.label, **settings}
        for family, settings in families.items()
    }
    get_run_log(spark, model_folder).append(
        build_run_records(
            spark, experiment, session_id, started_at, run_params, metrics
        )
    )
    for model in models:
        ModelStore(spark, model_folder).register(
            model, f"{experiment}-{model.family}", session_id
        )

    auc_rows = [
        (row[MODEL_ID], family, row["roc_auc"])
        for family, row in zip(families, metrics)
    ]
    auc_df = create_lookup_df(
        spark, auc_rows, f"{MODEL_ID} bigint, family string, test_roc_auc double"
    )
    output_keys = (
        F.col(internal_name).alias(source_name)
        for internal_name, source_name in zip(ROW_KEYS, key_cols)
    )
    return scored_df.join(auc_df, MODEL_ID).select(
        "family", *output_keys, SIDE, PROBABILITY, "test_roc_auc"
    )


def measure_leakage(
    labeled_df: DataFrame, settings: Settings | None = None
) -> DataFrame:
    """Compare test ROC AUC of boosted trees without (``safe``) and with (``leaky``) the customer amount statistics."""
    spark = labeled_df.sparkSession
    feature_sets = {"safe": MODEL_INPUTS, "leaky": (*MODEL_INPUTS, *AMOUNT_STATISTICS)}
    features_df = labeled_df.select(CUSTOMER, LABEL, *feature_sets["leaky"])
    customers_df = split_customers(features_df)
    split_df = materialize_columnar(
        join_customer_assignments(features_df, customers_df, SIDE).drop(CUSTOMER)
    )

    def fit(inputs: Sequence[str]) -> RiskModel:
        return fit_model(
            TrainingSet(filter_by_side(split_df, TRAIN), inputs), BOOSTING, settings
        )

    models = dict(enumerate(run_concurrently(spark, fit, feature_sets.values())))
    metrics_df = evaluate(
        score_with_models(filter_by_side(split_df, TEST), models, keep=[LABEL]),
        [MODEL_ID],
    )
    auc_by_model = dict(metrics_df.select(MODEL_ID, "roc_auc").collect())

    is_test = F.col(SIDE) == TEST
    counts = customers_df.agg(
        F.count("*"),
        F.sum(ROW_COUNT),
        F.count_if(is_test),
        F.sum(F.when(is_test, F.col(ROW_COUNT))),
    ).first()
    results = [
        (name, len(inputs), *counts, auc_by_model[model_id])
        for model_id, (name, inputs) in enumerate(feature_sets.items())
    ]
    return create_local_df(spark, results, _COMPARISON_SCHEMA)
