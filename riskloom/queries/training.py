"""Model training, hyperparameter tuning and comparison queries."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import MODEL_INPUTS, LabeledColumns
from riskloom.models.learners import TrainingSet, fit_model
from riskloom.models.model import BOOSTING, FOREST, LOGISTIC
from riskloom.models.search import PARAM_GRIDS, SearchResult, search
from riskloom.operators.features import labeled_transactions
from riskloom.operators.splits import fold_by_customer, stratified_folds
from riskloom.plans.experiments import (
    holdout_explanations,
    holdout_scores,
    holdout_scores_with_categories,
    measure_leakage,
    train_on_outcome,
)
from riskloom.plans.training import EXPERIMENT, label_train_and_score, train_champion
from riskloom.runtime import create_local_df, new_shared_path
from riskloom.sources.model_store import ModelStore
from riskloom.sources.tables import read_table, table_path


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression on all labeled rows and return each term's fitted parameters."""
    model = fit_model(
        TrainingSet(read_table(spark, data_dir, "training_rows"), trees=None), LOGISTIC
    )
    terms = dict.fromkeys(MODEL_INPUTS, (None, None, None, None))
    terms |= {
        term.feature: (term.fill_value, term.center, term.spread, term.coef)
        for term in model.inputs
    }
    terms["intercept"] = (None, None, None, model.intercept)
    schema = "term string, fill_value double, center double, spread double, coef double"
    return create_local_df(
        spark, [(name, *values) for name, values in terms.items()], schema
    )


def _search_and_save(folds_df: DataFrame, family: str) -> SearchResult:
    spark = folds_df.sparkSession
    result = search(folds_df, {family: PARAM_GRIDS[family]})[family]
    ModelStore(spark, new_shared_path(spark, "models")).register(
        result.model, family, EXPERIMENT
    )
    return result


def logistic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression's validation ROC AUC for each regularization value and fold."""
    result = _search_and_save(
        stratified_folds(read_table(spark, data_dir, "training_rows")), LOGISTIC
    )
    total_rows = sum(result.fold_sizes)
    rows = [
        (
            candidate.settings["c"],
            fold,
            total_rows - size,
            size,
            auc,
            candidate.mean_auc,
            candidate is result.best,
        )
        for candidate in result.candidates
        for fold, (size, auc) in enumerate(zip(result.fold_sizes, candidate.fold_aucs))
    ]
    size_fields = "train_rows bigint, test_rows bigint"
    schema = f"c double, fold int, {size_fields}, roc_auc double, mean_roc_auc double, is_best boolean"
    return create_local_df(spark, rows, schema)


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank five random gradient boosting hyperparameter sets by ROC AUC, using folds grouped by customer."""
    result = _search_and_save(
        fold_by_customer(read_table(spark, data_dir, "training_rows")), BOOSTING
    )
    rows = [
        (rank, *map(candidate.settings.get, ("trees", "learning_rate", "max_depth")))
        + (*candidate.fold_aucs, candidate.mean_auc, sum(result.fold_sizes))
        for rank, candidate in enumerate(result.candidates, start=1)
    ]
    param_fields = "trees int, learning_rate double, max_depth int"
    auc_fields = (
        "auc_fold_0 double, auc_fold_1 double, auc_fold_2 double, mean_auc double"
    )
    return create_local_df(
        spark, rows, f"search_rank int, {param_fields}, {auc_fields}, row_count bigint"
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training customers and score all labeled rows."""
    return holdout_scores(read_table(spark, data_dir, "training_rows"), FOREST)


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training customers and score all labeled rows."""
    return holdout_scores(read_table(spark, data_dir, "training_rows"), BOOSTING)


def categorical_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model on the training customers' numeric and categorical features and score all labeled rows."""
    return holdout_scores_with_categories(read_table(spark, data_dir, "training_rows"))


def leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much target leakage from the customer amount statistics would inflate model metrics."""
    return measure_leakage(
        labeled_transactions(read_table(spark, data_dir, "raw_transactions"))
    )


def train_and_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature contribution waterfall per holdout row, using saved and reloaded forest and boosting models."""
    return holdout_explanations(
        read_table(spark, data_dir, "training_rows"), new_shared_path(spark, "models")
    )


def outcome_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, log and save the three model families on the fraud label, and return each model's probability per row."""
    training_df = read_table(spark, data_dir, "training_rows")
    columns = LabeledColumns(label="fraud_result")
    return train_on_outcome(
        training_df, columns, "fraud", new_shared_path(spark, "models")
    )


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the three model families, log their runs, register the champion, and return their test metrics."""
    return train_champion(
        spark,
        table_path(data_dir, "training_rows"),
        EXPERIMENT,
        new_shared_path(spark, "models"),
    )


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label raw transactions, train and register a champion, and return its score for every customer."""
    output_dir = new_shared_path(spark, "run")
    model_dir = new_shared_path(spark, "models")
    return label_train_and_score(
        spark,
        table_path(data_dir, "raw_transactions"),
        output_dir,
        EXPERIMENT,
        model_dir,
    )
