"""Jobs that train and register a champion model from a labeled table or raw transactions."""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import (
    CUSTOMER,
    FOLDS,
    LABEL,
    MODEL_INPUTS,
    MONEY,
    SEED,
    SERVED_MODEL,
    TEST_SHARE,
)
from riskloom.errors import ConsistencyError, InsufficientDataError
from riskloom.models.learners import STANDARD_LIMITS, TreeLimits
from riskloom.models.model import RiskModel
from riskloom.models.search import NUM_CANDIDATES, PARAM_GRIDS, ParamGrid, search
from riskloom.operators.champions import select_session_champions
from riskloom.operators.columns import require_columns
from riskloom.operators.features import (
    filter_labeled,
    labeled_transactions,
    get_safe_input_columns,
)
from riskloom.operators.metrics import CONFUSION, RATES, evaluate
from riskloom.operators.scoring import (
    MODEL_ID,
    PROBABILITY,
    score_with_models,
    with_probabilities,
    with_probability,
)
from riskloom.operators.splits import (
    FOLD,
    ROW_ID,
    SIDE,
    TEST,
    TRAIN,
    join_customer_assignments,
    class_balance,
    filter_by_side,
    split_by_customer,
    split_customers,
    stratified_folds,
    stratified_split,
)
from riskloom.plans.preparation import (
    FEATURE_SOURCE_COLUMNS,
    read_processed,
    read_transactions,
)
from riskloom.plans.stages import StageRunner
from riskloom.runtime import create_local_df, materialize, materialize_columnar
from riskloom.sources.files import HadoopPath, require_no_path_overlap
from riskloom.sources.model_store import ModelStore
from riskloom.sources.schemas import BIGINT, INT, TEXT, TRAINING_TABLE, build_schema
from riskloom.sources.tables import read_input, read_partner_csv, write_csv
from riskloom.sources.tracking import RunLog, build_run_records

log = logging.getLogger(__name__)

EXPERIMENT = "credit_risk"

_SUMMARY_SCHEMA = (
    "family string, params string, train_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, "
    "precision_score double, recall double, f1 double, roc_auc double, is_champion boolean"
)


@dataclass(frozen=True)
class TrainingOptions:
    """Training and hyperparameter search options. Ties between model families go to the earlier one in ``grids``."""

    grids: Mapping[str, ParamGrid] = field(default_factory=lambda: PARAM_GRIDS)
    inputs: Sequence[str] = MODEL_INPUTS
    draws: int = NUM_CANDIDATES
    folds: int = FOLDS
    test_share: float = TEST_SHARE
    seed: int = SEED
    model_name: str = SERVED_MODEL
    limits: TreeLimits = STANDARD_LIMITS


DEFAULT_OPTIONS = TrainingOptions()


def get_run_log(spark: SparkSession, model_folder: str) -> RunLog:
    return RunLog(spark, f"{model_folder}/runs")


def train_champion(
    spark: SparkSession,
    data_path: str,
    experiment: str,
    model_folder: str,
    options: TrainingOptions = DEFAULT_OPTIONS,
    session: str | None = None,
    from_partner: bool = True,
) -> DataFrame:
    """Tune each model family on the training customers, evaluate it on the held-out customers, and register the best.

    Returns one row per family with its best hyperparameters and test metrics. The champion is selected on these same
    test metrics, so its own are slightly optimistic. Rerunning a named ``session`` does not duplicate run records or
    model versions.

    CSV input may have headers such as ``CustomerId``, null tokens such as ``NA`` and labels such as ``1.0``. Set
    ``from_partner=False`` for CSV written by this library if a null token could be a real customer id.
    """
    df = read_input(
        spark,
        data_path,
        TRAINING_TABLE,
        [CUSTOMER, LABEL, *options.inputs],
        from_partner,
    )
    return _run_model_selection(
        df, experiment, model_folder, options, session or uuid.uuid4().hex
    )


def train_from_csv(
    spark: SparkSession,
    csv_path: str,
    experiment: str,
    model_folder: str,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Train like ``train_champion`` on CSV with an unknown schema, and return the scored records.

    Every all-numeric column is used as a feature, unless it is an identifier or would leak the label. Each record with
    a customer and a label gets its split (``side``) and a ``probability`` from the champion as reloaded from storage.
    """
    base_schema = build_schema(**{ROW_ID: BIGINT, CUSTOMER: TEXT, LABEL: INT})
    records = read_partner_csv(spark, csv_path, base_schema, TRAINING_TABLE.names)
    df = materialize_columnar(require_columns(records, [CUSTOMER, LABEL], csv_path))
    session = uuid.uuid4().hex
    options = replace(options, inputs=get_safe_input_columns(df))
    _run_model_selection(df, experiment, model_folder, options, session)

    champion = _load_session_champion(
        ModelStore(spark, model_folder), options.model_name, session
    )
    scored = _with_champion_scores(
        split_by_customer(df, options.test_share, options.seed), champion
    )
    output_columns = [
        name for name in (ROW_ID, CUSTOMER, *MONEY, LABEL) if name in df.columns
    ]
    typed_columns = (
        F.col(name).try_cast(TRAINING_TABLE[name].dataType) for name in output_columns
    )
    return scored.select(
        *typed_columns,
        F.lit(len(options.inputs)).alias("input_count"),
        SIDE,
        "family",
        PROBABILITY,
    )


def _load_session_champion(
    store: ModelStore, name: str, session: str
) -> RiskModel | None:
    version = store.version_from(name, session)
    return None if version is None else store.load(name, version)


def _with_champion_scores(rows: DataFrame, champion: RiskModel | None) -> DataFrame:
    """Add ``family`` and ``probability``, both null if there is no champion."""
    scored = (
        with_probability(rows, champion)
        if champion
        else rows.withColumn(PROBABILITY, F.lit(None).cast("double"))
    )
    return scored.withColumn(
        "family", F.lit(champion and champion.family).cast("string")
    )


def _run_model_selection(
    df: DataFrame,
    experiment: str,
    model_folder: str,
    options: TrainingOptions,
    session: str,
) -> DataFrame:
    spark = df.sparkSession
    started_at = datetime.now(UTC)
    keep_columns = {ROW_ID, CUSTOMER, LABEL, *options.inputs}
    labeled = materialize_columnar(
        filter_labeled(
            df.select(*(name for name in df.columns if name in keep_columns))
        )
    )

    customers = split_customers(labeled, options.test_share, options.seed)
    report_class_balance(customers, TEST)
    fold_assignments = stratified_folds(
        filter_by_side(customers, TRAIN), CUSTOMER, options.folds, options.seed
    )
    train_df = join_customer_assignments(labeled, fold_assignments, FOLD)
    search_args = (
        options.grids,
        options.inputs,
        options.folds,
        options.draws,
        options.seed,
        options.limits,
    )
    search_results = list(search(train_df, *search_args).values())

    test_df = materialize_columnar(
        join_customer_assignments(labeled, filter_by_side(customers, TEST)).select(
            *options.inputs, LABEL
        )
    )
    scored = score_with_models(
        test_df,
        dict(enumerate(result.model for result in search_results)),
        keep=[LABEL],
    )
    metrics = sorted(
        evaluate(scored, [MODEL_ID]).collect(), key=lambda row: row[MODEL_ID]
    )

    best_params = {
        result.model.family: result.best.settings for result in search_results
    }
    runs = build_run_records(
        spark, experiment, session, started_at, best_params, metrics
    )
    get_run_log(spark, model_folder).append(runs)
    store = ModelStore(spark, model_folder)
    models = {result.model.family: result.model for result in search_results}
    for family, model in models.items():
        store.register(model, f"{experiment}-{family}", session)
    if champion_family := select_session_champions(runs).first()["family"]:
        _register_champion(
            store, models[champion_family], options.model_name, session, test_df
        )
    else:
        log.warning(
            "no family has a positive F1 and ROC AUC, so no champion was registered"
        )

    summary = [
        (result.model.family, json.dumps(result.best.settings), sum(result.fold_sizes))
        + tuple(model_metrics[name] for name in (*CONFUSION, *RATES, "roc_auc"))
        + (result.model.family == champion_family,)
        for result, model_metrics in zip(search_results, metrics)
    ]
    return create_local_df(spark, summary, _SUMMARY_SCHEMA)


def report_class_balance(customers: DataFrame, split_to_check: str) -> None:
    """Log the class balance of each split from ``split_customers``, and raise if ``split_to_check`` lacks a class."""
    balance = class_balance(customers).collect()
    for row in balance:
        log.info(
            "%s, label %d: %d customers, %d rows",
            row[SIDE],
            row[LABEL],
            row.customer_count,
            row.row_count,
        )
    if not all(row.has_both_classes for row in balance if row[SIDE] == split_to_check):
        raise InsufficientDataError(f"the {split_to_check} side lacks a class")


def _register_champion(
    store: ModelStore, model: RiskModel, name: str, session: str, test_df: DataFrame
) -> None:
    """Register the champion once per session, and verify that the reloaded and fitted models score identically."""
    if (version := store.version_from(name, session)) is not None:
        log.info("this session already registered version %d of %r", version, name)
        return
    version = store.register(model, name, session)
    scored = with_probabilities(
        test_df, {"_fitted": model, "_reloaded": store.load(name, version)}
    )
    if mismatch_count := scored.filter(F.col("_fitted") != F.col("_reloaded")).count():
        raise ConsistencyError(
            f"once reloaded, version {version} of {name!r} scores {mismatch_count} rows differently"
        )
    log.info("registered the %s model as version %d of %r", model.family, version, name)


def label_train_and_score(
    spark: SparkSession,
    raw_path: str,
    output: str,
    experiment: str,
    model_folder: str,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Label raw transactions, train and register a champion, and return its mean probability for every customer.

    The labeled table and the scores are written to ``labeled`` and ``scores`` under ``output``. A rerun with the same
    output path resumes after the last completed stage. Without a champion, family and probability are null.
    """
    require_no_path_overlap(spark, output, raw_path)
    runner = StageRunner(spark, output)
    session = HadoopPath(spark, output).path
    labeled_path = f"{output}/labeled"
    scores_path = f"{output}/scores"

    def label() -> None:
        write_csv(
            labeled_transactions(
                read_transactions(spark, raw_path, FEATURE_SOURCE_COLUMNS)
            ),
            labeled_path,
        )

    def train() -> None:
        train_champion(
            spark,
            labeled_path,
            experiment,
            model_folder,
            options,
            session,
            from_partner=False,
        )

    def score() -> None:
        champion = _load_session_champion(
            ModelStore(spark, model_folder), options.model_name, session
        )
        _score_customers(
            read_processed(spark, labeled_path), champion, options
        ).write.parquet(scores_path, "overwrite")

    runner.run("labeled", label)
    runner.run("champion", train)
    runner.run("scores", score)
    return spark.read.parquet(scores_path)


def _score_customers(
    labeled: DataFrame, champion: RiskModel | None, options: TrainingOptions
) -> DataFrame:
    """Return each customer's mean probability and train/test assignment.

    The split depends only on the customers, their labels and the seed, so recomputing it gives the same assignments.
    """
    scored = _with_champion_scores(filter_labeled(labeled), champion)
    customers = scored.groupBy(CUSTOMER, "family").agg(
        F.max(LABEL).alias(LABEL),
        F.count("*").alias("row_count"),
        F.avg(PROBABILITY).alias("mean_probability"),
    )
    split_df = stratified_split(
        materialize(customers), CUSTOMER, options.test_share, options.seed
    )
    return split_df.select(
        CUSTOMER, LABEL, "row_count", SIDE, "family", "mean_probability"
    )
