"""Experiment tracking: persistent logs of training runs and champion model versions."""

import hashlib
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.champions import (
    unpivot_params_and_metrics,
    select_session_champions,
    with_next_versions,
)
from riskloom.operators.metrics import RATES
from riskloom.runtime import create_local_df
from riskloom.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    TEXT,
    TRAINING_RUNS,
    build_schema,
)
from riskloom.sources.stored import WriteAheadLog
from riskloom.sources.tables import read_if_present

RUN_ENTRIES = build_schema(
    run_id=BIGINT,
    kind=TEXT,
    entry=TEXT,
    experiment=TEXT,
    family=TEXT,
    text_value=TEXT,
    number_value=DOUBLE,
)
VERSIONS = build_schema(
    model_version=INT, family=TEXT, session_id=BIGINT, run_id=BIGINT
)


def build_run_records(
    spark: SparkSession,
    experiment: str,
    session_name: str,
    started_at: datetime,
    params_by_family: Mapping[str, Mapping],
    metrics: Sequence[Row],
) -> DataFrame:
    """Build one run record per model family. IDs derive from a hash of the session name and ascend in family order."""
    session_id = int.from_bytes(hashlib.sha256(session_name.encode()).digest()[:7])
    records = []
    started_at = started_at.astimezone(UTC).replace(tzinfo=None)
    for offset, ((family, run_params), run_metrics) in enumerate(
        zip(params_by_family.items(), metrics, strict=True)
    ):
        params = [
            {"param": name, "setting": None if value is None else str(value)}
            for name, value in run_params.items()
        ]
        scores = (run_metrics[name] for name in (*RATES, "roc_auc"))
        records.append(
            (
                session_id + offset,
                session_id,
                experiment,
                family,
                started_at,
                params,
                *scores,
            )
        )
    return create_local_df(spark, records, TRAINING_RUNS)


def _folder_name(experiment: Column) -> Column:
    """Build a readable, filesystem-safe partition value. A hash suffix distinguishes names that differ only by case."""
    slug = F.regexp_replace(F.left(experiment, F.lit(40)), "[^A-Za-z0-9]", "_")
    return F.concat_ws("-", slug, F.hex(F.xxhash64(experiment)))


class RunLog:
    """An append-only Parquet log of training run parameters and metrics, partitioned by experiment."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def append(self, runs_df: DataFrame) -> None:
        """Append only entries that are not yet logged, so retrying an interrupted append is idempotent."""
        entries_df = unpivot_params_and_metrics(runs_df).withColumn(
            "folder", _folder_name(F.col("experiment"))
        )
        # Parquet min/max statistics let the scan skip files outside this run ID range.
        min_run_id, max_run_id = runs_df.agg(F.min("run_id"), F.max("run_id")).first()
        existing_df = self._stored().filter(
            F.col("run_id").between(min_run_id, max_run_id)
        )
        new_entries_df = entries_df.join(
            existing_df, ["run_id", "kind", "entry"], "left_anti"
        )
        new_entries_df.hint("rebalance", "folder").write.parquet(
            self._path, "append", "folder"
        )

    def read(self, experiment: str | None = None) -> DataFrame:
        """Read all entries, or only those of ``experiment`` using partition pruning."""
        entries_df = self._stored()
        if experiment is not None:
            partition_filter = F.col("folder") == _folder_name(F.lit(experiment))
            entries_df = entries_df.filter(
                partition_filter & (F.col("experiment") == experiment)
            )
        return entries_df.drop("folder")

    def _stored(self) -> DataFrame:
        return read_if_present(
            self._spark, self._path, build_schema(RUN_ENTRIES, folder=TEXT)
        )


class ModelVersionLog:
    """The version history of the served model, with the session and run that produced each version."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._journal = WriteAheadLog(spark, path, self._append_missing)

    def adopt(self, legacy_df: DataFrame) -> None:
        """Backfill versions that predate this log from ``model_version`` and ``family`` columns."""
        null_id = F.lit(None).cast("bigint")
        self._append_missing(
            legacy_df.withColumns({"session_id": null_id, "run_id": null_id}).select(
                *VERSIONS.names
            )
        )

    def register_champions(self, runs_df: DataFrame) -> None:
        """Assign the next version numbers to the champions of unregistered sessions, ordered by start time.

        Numbers are recorded in the write-ahead log before any is published, so a crash cannot leave them out of order.
        """
        self._journal.recover()
        existing_df = self._stored()
        latest_version = existing_df.agg(F.max("model_version")).first()[0] or 0
        champions_df = select_session_champions(runs_df).filter(
            F.col("run_id").isNotNull()
        )
        unregistered_df = champions_df.join(existing_df, "session_id", "left_anti")
        self._journal.commit(
            with_next_versions(unregistered_df, latest_version).select(*VERSIONS.names)
        )

    def read(self) -> DataFrame:
        """Read all versions, flagging the highest with ``is_latest``."""
        latest_version = self._stored().agg(F.max("model_version")).scalar()
        return self._stored().withColumn(
            "is_latest", F.col("model_version") == latest_version
        )

    def _stored(self) -> DataFrame:
        return read_if_present(self._spark, self._path, VERSIONS)

    def _append_missing(self, versions_df: DataFrame) -> None:
        versions_df.join(self._stored(), "model_version", "left_anti").write.parquet(
            self._path, "append"
        )
