"""Experiment tracking queries: run logging, champion selection, model versioning and persistence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import SERVED_MODEL
from riskloom.operators.champions import METRICS, select_session_champions
from riskloom.operators.scoring import (
    PROBABILITY,
    score_with_models,
    with_model_details,
)
from riskloom.queries.sql_parts import present, scored, union_each
from riskloom.runtime import new_shared_path
from riskloom.sources.model_store import ModelStore, iter_model_batches
from riskloom.sources.tables import read_table
from riskloom.sources.tracking import RunLog, ModelVersionLog


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the parameters and metrics of every training run, then read back and return the log."""
    log = RunLog(spark, new_shared_path(spark, "runs"))
    log.append(read_table(spark, data_dir, "training_runs"))
    return log.read()


_METRIC_ENTRY_TEMPLATE = """
SELECT run_id, 'metric', '{0}', experiment, family, NULL, test_{0} FROM training_runs WHERE NOT isnan(test_{0})"""

RUN_LOG_SQL = f"""
SELECT run_id, 'param' AS kind, one.param AS entry, experiment, family, one.setting AS text_value,
    NULL::DOUBLE AS number_value
FROM (SELECT *, unnest(params) AS one, generate_subscripts(params, 1) AS place FROM training_runs)
WHERE one.param IS NOT NULL QUALIFY place = max(place) OVER (PARTITION BY run_id, one.param)
UNION ALL {union_each(_METRIC_ENTRY_TEMPLATE, METRICS)}
"""


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best eligible run of each training session."""
    return select_session_champions(read_table(spark, data_dir, "training_runs")).drop(
        "started_at"
    )


_CHAMPION_CTES = f"""
runs AS (SELECT *, {present("test_f1")} > 0 AND {present("test_roc_auc")} > 0 AS eligible FROM training_runs),
champions AS (
    SELECT * FROM runs WHERE eligible
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY test_roc_auc DESC, started_at, run_id) = 1)"""

SELECT_CHAMPION_SQL = f"""
WITH {_CHAMPION_CTES},
sessions AS (
    SELECT session_id, count(*) AS run_count, count(*) FILTER (eligible) AS eligible_count FROM runs GROUP BY 1)
SELECT sessions.*, run_id, family, test_roc_auc, test_f1 FROM sessions LEFT JOIN champions USING (session_id)
"""


def champion_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each session's champion as the next version of the served model and return all versions."""
    served_df = read_table(spark, data_dir, "model_registry").filter(
        F.col("model_name") == SERVED_MODEL
    )
    version_log = ModelVersionLog(spark, new_shared_path(spark, "versions"))
    version_log.adopt(served_df.select("model_version", "family"))
    version_log.register_champions(read_table(spark, data_dir, "training_runs"))
    return version_log.read()


CHAMPION_REGISTRATION_SQL = f"""
WITH {_CHAMPION_CTES},
earlier AS (SELECT model_version, family FROM model_registry WHERE model_name = 'champion'),
versions AS (
    SELECT *, NULL::BIGINT AS session_id, NULL::BIGINT AS run_id FROM earlier
    UNION ALL
    SELECT (SELECT coalesce(max(model_version), 0) FROM earlier) + row_number() OVER (ORDER BY started_at, run_id)::INT,
        family, session_id, run_id
    FROM champions)
SELECT *, model_version = max(model_version) OVER () AS is_latest FROM versions
"""


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the registry's models to a model store, reload the latest version of each, and score the applicants."""
    store = ModelStore(spark, new_shared_path(spark, "models"))
    for batch in iter_model_batches(read_table(spark, data_dir, "model_registry")):
        for model in batch.values():
            store.save(model)
    latest_models = dict(enumerate(map(store.load, store.names())))
    scores_df = score_with_models(
        read_table(spark, data_dir, "applicants"), latest_models, keep=["applicant_id"]
    )
    enriched_df = with_model_details(scores_df, latest_models)
    return enriched_df.select(
        "model_name", "applicant_id", "model_version", "family", PROBABILITY
    )


_LATEST_MODELS = "(SELECT * FROM model_registry QUALIFY model_version = max(model_version) OVER (PARTITION BY model_name))"

MODEL_SAVE_LOAD_SQL = f"""
WITH {scored("applicants", _LATEST_MODELS)}
SELECT model_name, applicant_id, model_version, family, p AS probability FROM scored
"""
