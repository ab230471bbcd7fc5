"""Command-line interface: ``python -m riskloom <job> ...``."""

import argparse
import functools
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.config import (
    CLUSTERS,
    CUSTOMER,
    MODEL_INPUTS,
    SEED,
    SERVED_MODEL,
    TEST_SHARE,
    LabeledColumns,
)
from riskloom.models.learners import STANDARD_LIMITS, TreeLimits
from riskloom.models.model import FAMILIES
from riskloom.models.search import NUM_CANDIDATES, PARAM_GRIDS
from riskloom.operators.drift import PSI_ALERT_THRESHOLD
from riskloom.plans import (
    datasets,
    experiments,
    labeling,
    preparation,
    profiling,
    serving,
    training,
)
from riskloom.session import build_session
from riskloom.sources.files import HadoopPath, require_no_path_overlap
from riskloom.sources.schemas import RAW_TRANSACTIONS, TRAINING_TABLE
from riskloom.sources.tables import read_input, replace_table
from riskloom.streaming import requests, transactions
from riskloom.streaming.arrivals import FileStreamSource


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


# Argument definitions for all jobs. Names match the job functions' parameters.
_ARGUMENTS = {
    "raw_path": {"help": "raw transactions, as Parquet or CSV"},
    "processed_path": {"help": "the processed table, a folder of CSV files"},
    "data_path": {"help": "the labeled table, as Parquet or CSV"},
    "input_path": {"help": "the rows to score, as Parquet or CSV"},
    "landing": {"help": "the folder in which files are delivered"},
    "models": {"help": "a model folder, or a registry table"},
    "model_folder": {"help": "the folder of saved models and of the run log"},
    "history_path": {"help": "the table of month-end labels"},
    "book_folder": {"help": "the folder of stored customer totals and labels"},
    "report_folder": {"help": "the folder for the report's sections"},
    "output_path": {"help": "the table to write"},
    "output": {"help": "the folder for the job's tables"},
    "csv_path": {"help": "labeled CSV with a header, from any tool"},
    "config_path": {"help": "a JSON file with the fields of DatasetConfig"},
    "label": {"help": "the column with the observed outcome, 0 or 1"},
    "load": {"help": "a name for these transactions, under which they count only once"},
    "--experiment": {
        "default": training.EXPERIMENT,
        "help": "the name under which runs are logged",
    },
    "--model-name": {"default": SERVED_MODEL, "help": "the name of the served model"},
    "--families": {
        "nargs": "+",
        "choices": FAMILIES,
        "default": FAMILIES,
        "help": "the model families that compete",
    },
    "--draws": {
        "type": int,
        "default": NUM_CANDIDATES,
        "help": "how many settings to try per family",
    },
    "--test-share": {
        "type": float,
        "default": TEST_SHARE,
        "help": "the share of customers to hold out",
    },
    "--seed": {"type": int, "default": SEED, "help": "the seed of all random choices"},
    "--clusters": {"type": int, "default": CLUSTERS, "help": "the number of clusters"},
    "--snapshot": {
        "type": datetime.fromisoformat,
        "help": "the time from which recency is counted, if not now",
    },
    "--months": {
        "nargs": "+",
        "type": _parse_month,
        "metavar": "YYYY-MM",
        "help": "months to redo, if not the missing ones",
    },
    "--bins": {
        "type": int,
        "default": STANDARD_LIMITS.bins,
        "help": "how many thresholds a tree may try per input",
    },
    "--max-rows": {
        "type": int,
        "default": STANDARD_LIMITS.max_rows,
        "help": "the most rows to grow trees on; 0: all",
    },
    "--customer": {"default": CUSTOMER, "help": "the column that names the customer"},
    "--inputs": {
        "nargs": "+",
        "default": MODEL_INPUTS,
        "help": "the columns that the models see",
    },
    "--alert-level": {
        "type": float,
        "default": PSI_ALERT_THRESHOLD,
        "help": "the stability index that counts as drift",
    },
    "--interval": {
        "help": "keep running, and look for files this often, such as '1 minute'"
    },
    "--bytes-per-batch": {
        "type": int,
        "help": "divide a backlog into batches of about this size",
    },
}
_TRAINING_FLAGS = (
    "--experiment",
    "--model-name",
    "--families",
    "--draws",
    "--test-share",
    "--seed",
    "--bins",
    "--max-rows",
)
_OUTCOME_FLAGS = ("--experiment", "--customer", "--inputs")
_STREAMING_FLAGS = ("--interval", "--bytes-per-batch")


def _cluster(spark: SparkSession, raw_path: str, output_path: str, **options) -> None:
    """Write each customer's RFM values and whether they belong to the lowest-spending cluster."""
    require_no_path_overlap(spark, output_path, raw_path)
    replace_table(labeling.label_by_cluster(spark, raw_path, **options), output_path)


def _refresh_labels(
    spark: SparkSession, raw_path: str, book_folder: str, load: str
) -> None:
    """Add new transactions to the stored customer totals and relabel all customers."""
    labeling.IncrementalLabelStore(spark, book_folder).apply(
        load, preparation.read_transactions(spark, raw_path)
    )


def _build_dataset(
    spark: SparkSession, raw_path: str, config_path: str, output_path: str
) -> None:
    """Build a labeled and split customer dataset from any purchases table, using a config file."""
    require_no_path_overlap(spark, output_path, raw_path, config_path)
    config = datasets.DatasetConfig.from_json(
        HadoopPath(spark, config_path).read_text()
    )
    purchases = read_input(spark, raw_path, RAW_TRANSACTIONS, [], from_partner=True)
    replace_table(datasets.build_customer_dataset(purchases, config), output_path)


def _build_training_options(
    families: Sequence[str], bins: int, max_rows: int, **options
) -> training.TrainingOptions:
    grids = {family: PARAM_GRIDS[family] for family in families}
    return training.TrainingOptions(
        grids=grids, limits=TreeLimits(bins, max_rows or None), **options
    )


def _train(
    spark: SparkSession, data_path: str, model_folder: str, experiment: str, **options
) -> None:
    """Tune the model families on a labeled table, log their runs and register the champion."""
    training.train_champion(
        spark, data_path, experiment, model_folder, _build_training_options(**options)
    ).show(truncate=False)


def _train_csv(
    spark: SparkSession,
    csv_path: str,
    model_folder: str,
    output_path: str,
    experiment: str,
    **options,
) -> None:
    """Train and register a champion on all numeric columns of a CSV file, and write its records' scores."""
    require_no_path_overlap(spark, output_path, csv_path, model_folder)
    replace_table(
        training.train_from_csv(
            spark,
            csv_path,
            experiment,
            model_folder,
            _build_training_options(**options),
        ),
        output_path,
    )


def _train_outcome(
    spark: SparkSession,
    data_path: str,
    label: str,
    customer: str,
    output_path: str,
    model_folder: str,
    **options,
) -> None:
    """Fit, log and save the model families on an observed outcome, and write every row's scores."""
    require_no_path_overlap(spark, output_path, data_path, model_folder)
    df = read_input(spark, data_path, TRAINING_TABLE, [], from_partner=True)
    columns = LabeledColumns(customer, label)
    replace_table(
        experiments.train_on_outcome(df, columns, model_folder=model_folder, **options),
        output_path,
    )


def _run_all(
    spark: SparkSession,
    raw_path: str,
    output: str,
    model_folder: str,
    experiment: str,
    **options,
) -> None:
    """Label raw transactions, train and register a champion, and score every customer."""
    training.label_train_and_score(
        spark,
        raw_path,
        output,
        experiment,
        model_folder,
        _build_training_options(**options),
    )


def _make_streaming_job(
    start_query: Callable[..., StreamingQuery],
) -> Callable[..., None]:
    @functools.wraps(start_query)
    def run_stream(
        spark: SparkSession,
        landing: str,
        interval: str | None,
        bytes_per_batch: int | None,
        **options,
    ) -> None:
        start_query(
            spark, FileStreamSource(landing, interval, bytes_per_batch), **options
        ).awaitTermination()

    return run_stream


_JOBS = {
    "profile": (profiling.profile_transactions, "raw_path", "report_folder"),
    "features": (preparation.build_features, "raw_path", "processed_path"),
    "labels": (preparation.add_labels, "raw_path", "processed_path"),
    "prepare": (preparation.prepare_deliveries, "landing", "output"),
    "cluster": (
        _cluster,
        "raw_path",
        "output_path",
        "--clusters",
        "--seed",
        "--snapshot",
    ),
    "dataset": (_build_dataset, "raw_path", "config_path", "output_path"),
    "backfill": (labeling.backfill_labels, "raw_path", "history_path", "--months"),
    "refresh": (_refresh_labels, "raw_path", "book_folder", "load"),
    "train": (_train, "data_path", "model_folder", *_TRAINING_FLAGS),
    "train-csv": (
        _train_csv,
        "csv_path",
        "model_folder",
        "output_path",
        *_TRAINING_FLAGS,
    ),
    "train-outcome": (
        _train_outcome,
        "data_path",
        "label",
        "model_folder",
        "output_path",
        *_OUTCOME_FLAGS,
    ),
    "run-all": (_run_all, "raw_path", "output", "model_folder", *_TRAINING_FLAGS),
    "score": (
        serving.score_applicants,
        "models",
        "input_path",
        "output_path",
        "--model-name",
    ),
    "explain": (
        serving.explain_applicants,
        "models",
        "input_path",
        "output",
        "--model-name",
    ),
    "summarize": (
        serving.summarize_model,
        "models",
        "input_path",
        "output_path",
        "--model-name",
    ),
    "drift": (
        serving.monitor_drift,
        "models",
        "data_path",
        "raw_path",
        "output_path",
        "--alert-level",
        "--model-name",
    ),
    "stream-deliveries": (
        _make_streaming_job(transactions.start_loading),
        "landing",
        "output",
        *_STREAMING_FLAGS,
    ),
    "stream-customers": (
        _make_streaming_job(transactions.start_customer_aggregation),
        "landing",
        "output",
        *_STREAMING_FLAGS,
    ),
    "stream-alerts": (
        _make_streaming_job(transactions.start_alerting),
        "models",
        "landing",
        "output",
        "--model-name",
        *_STREAMING_FLAGS,
    ),
    "stream-responses": (
        _make_streaming_job(requests.start_scoring),
        "models",
        "landing",
        "output",
        "--model-name",
        *_STREAMING_FLAGS,
    ),
    "stream-traffic": (
        _make_streaming_job(requests.start_monitoring),
        "models",
        "landing",
        "output",
        "--model-name",
        *_STREAMING_FLAGS,
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-risk jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, *arg_names) in _JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    job = args.pop("job")
    job(SparkSession.getActiveSession() or build_session(), **args)
