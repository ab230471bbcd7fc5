"""Jobs that build the labeled training table from raw transactions or delivered CSV files."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.config import CUSTOMER, LABEL
from riskloom.operators.columns import drop_columns, nan_as_null, require_columns
from riskloom.operators.features import (
    UNUSED_COLUMNS,
    with_amount_statistics,
    with_calendar,
)
from riskloom.operators.labels import label_customers, with_labels
from riskloom.plans.stages import StageRunner
from riskloom.sources.deliveries import LoadedLines
from riskloom.sources.files import require_no_path_overlap
from riskloom.sources.schemas import LABELED, PROCESSED, RAW_TRANSACTIONS
from riskloom.sources.stored import SnapshotTable
from riskloom.sources.tables import read_csv, read_input, write_csv

log = logging.getLogger(__name__)

FEATURE_SOURCE_COLUMNS = [
    *(name for name in RAW_TRANSACTIONS.names if name in PROCESSED.names),
    "start_time",
]
LABEL_SOURCE_COLUMNS = (CUSTOMER, "transaction_id", "start_time", "amount")


@dataclass(frozen=True)
class FeatureReport:
    rows: int
    unreadable_times: int


@dataclass(frozen=True)
class LabelReport:
    high_risk_customers: int
    customers: int


def read_transactions(
    spark: SparkSession, path: str, required: Iterable[str] = LABEL_SOURCE_COLUMNS
) -> DataFrame:
    """Read raw transactions from Parquet or from a partner's CSV export."""
    return read_input(spark, path, RAW_TRANSACTIONS, required, from_partner=True)


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read the processed table, including the label column if present."""
    return read_csv(spark, path, LABELED)


def build_features(
    spark: SparkSession, raw_path: str, processed_path: str
) -> FeatureReport:
    """Write the processed table: every transaction with its customer's amount statistics and its calendar fields."""
    require_no_path_overlap(spark, processed_path, raw_path)
    transactions = read_transactions(spark, raw_path, FEATURE_SOURCE_COLUMNS)
    SnapshotTable(spark, processed_path).recover()
    return _write_features(transactions, processed_path)


def _write_features(transactions: DataFrame, processed_path: str) -> FeatureReport:
    features = with_calendar(with_amount_statistics(nan_as_null(transactions)))
    observation = Observation()
    unparsed_count = F.count("start_time") - F.count("transaction_hour")
    observed = features.observe(
        observation,
        F.count("*").alias("rows"),
        unparsed_count.alias("unreadable_times"),
    )
    write_csv(drop_columns(observed, UNUSED_COLUMNS), processed_path)
    report = FeatureReport(**observation.get)
    log.info(
        "wrote %d rows to %s; %d have an unreadable time",
        report.rows,
        processed_path,
        report.unreadable_times,
    )
    return report


def add_labels(spark: SparkSession, raw_path: str, processed_path: str) -> LabelReport:
    """Merge customer risk labels into the stored processed table, replacing any existing labels."""
    require_no_path_overlap(spark, processed_path, raw_path)
    table = SnapshotTable(spark, processed_path)
    table.recover()
    labeled, report = _build_labeled_table(
        read_transactions(spark, raw_path), processed_path
    )
    table.replace(lambda staging_path: write_csv(labeled, staging_path))
    return report


def _build_labeled_table(
    transactions: DataFrame, processed_path: str
) -> tuple[DataFrame, LabelReport]:
    processed = require_columns(
        read_processed(transactions.sparkSession, processed_path),
        [CUSTOMER],
        processed_path,
    )
    customers = label_customers(transactions)
    report = LabelReport(
        *customers.agg(F.count_if(F.col(LABEL) == 1), F.count("*")).first()
    )
    log.info(
        "%d of %d customers are high risk", report.high_risk_customers, report.customers
    )
    return with_labels(processed, customers), report


def prepare_deliveries(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Ingest CSV files from the landing folder, write the processed and labeled tables, and return the labeled table.

    Writes to ``lines`` (records and quarantine), ``processed`` and ``labeled`` under ``output``. A rerun with the same
    output path resumes after the last completed stage, so each new set of deliveries needs its own output path.
    """
    require_no_path_overlap(spark, output, landing)
    lines = LoadedLines(spark, f"{output}/lines")
    runner = StageRunner(spark, output)
    processed_path = f"{output}/processed"
    labeled_path = f"{output}/labeled"

    def ingest() -> None:
        log.info("loaded lines by status: %s", lines.load(landing))

    runner.run("lines", ingest)
    transactions = lines.records().drop("file_name")
    runner.run("processed", lambda: _write_features(transactions, processed_path))
    runner.run(
        "labeled",
        lambda: write_csv(
            _build_labeled_table(transactions, processed_path)[0], labeled_path
        ),
    )
    return read_processed(spark, labeled_path)
