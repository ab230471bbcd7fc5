"""Alternative labeling jobs: cluster-based labels, monthly backfills and incremental updates."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from riskloom.config import CLUSTERS, CUSTOMER, LABEL, RFM, SEED
from riskloom.functions.times import elapsed_days, timestamp_literal
from riskloom.operators.clustering import cluster_labels
from riskloom.operators.customers import (
    activity_totals,
    current_rfm,
    merge_totals,
    rfm_at,
)
from riskloom.operators.history import MONTH, MonthlyActivity
from riskloom.operators.labels import compare_labels, label_customers, rank_labels
from riskloom.plans.preparation import read_transactions
from riskloom.runtime import materialize
from riskloom.sources.files import HadoopPath, require_no_path_overlap
from riskloom.sources.schemas import BIGINT, DOUBLE, INT, TEXT, TIME, build_schema
from riskloom.sources.stored import KeyedTable
from riskloom.sources.tables import read_if_present

log = logging.getLogger(__name__)

LABELS_SCHEMA = build_schema(
    customer_id=TEXT,
    recency=BIGINT,
    frequency=BIGINT,
    monetary=DOUBLE,
    risk_score=DOUBLE,
    is_high_risk=INT,
)
LABEL_HISTORY_SCHEMA = build_schema(build_schema(month_start=DateType()), LABELS_SCHEMA)
TOTALS_SCHEMA = build_schema(
    customer_id=TEXT, frequency=BIGINT, cents=DecimalType(38, 0), last_at=TIME
)

_COMPLETE = "_COMPLETE"


def compute_snapshot_rfm(transactions: DataFrame, snapshot: datetime) -> DataFrame:
    """Materialize RFM values as of a snapshot. Drop customers with no parseable timestamp and log their count."""
    rfm = materialize(
        rfm_at(
            transactions, CUSTOMER, "start_time", "amount", snapshot, whole_cents=True
        )
    )
    log.info(
        "left out %d customers without a readable time",
        rfm.filter(F.col("recency").isNull()).count(),
    )
    return rfm.filter(F.col("recency").isNotNull())


def label_by_cluster(
    spark: SparkSession,
    raw_path: str,
    clusters: int = CLUSTERS,
    seed: int = SEED,
    snapshot: datetime | None = None,
) -> DataFrame:
    """Return each customer's RFM values as of ``snapshot`` (default: now), flagging the lowest-spending cluster."""
    transactions = read_transactions(
        spark, raw_path, [CUSTOMER, "start_time", "amount"]
    )
    return cluster_labels(
        compute_snapshot_rfm(transactions, snapshot or datetime.now(UTC)),
        clusters,
        seed,
    )


def compare_label_methods(transactions: DataFrame, snapshot: datetime) -> DataFrame:
    """Count customers by rank label and cluster label, with the means of the RFM values used for ranking.

    Both methods start from the same totals, but clustering uses its own snapshot and counts non-null amounts rather
    than transaction ids.
    """
    ranked = label_customers(transactions).filter(F.col("last_at").isNotNull())
    cluster_input = ranked.select(
        F.struct(F.col(LABEL).alias("rank_label"), *RFM).alias("ranked"),
        elapsed_days(F.col("last_at"), timestamp_literal(snapshot)).alias("recency"),
        F.col("amount_count").alias("frequency"),
        "monetary",
    )
    label_pairs = cluster_labels(cluster_input, output="cluster_label").select(
        "ranked.*", "cluster_label"
    )
    return compare_labels(label_pairs, "rank_label", "cluster_label")


def backfill_labels(
    spark: SparkSession,
    raw_path: str,
    history_path: str,
    months: Sequence[date] | None = None,
) -> list[date]:
    """Write month-end labels partitioned by month, and return the months written.

    If ``months`` is given, only those partitions are overwritten. Otherwise, every month without a completion marker
    is written, so rerunning resumes an interrupted backfill.
    """
    require_no_path_overlap(spark, history_path, raw_path)
    activity = MonthlyActivity(read_transactions(spark, raw_path))

    def get_marker_path(month: date) -> HadoopPath:
        return HadoopPath(
            spark, f"{history_path}/{MONTH}={month.isoformat()}/{_COMPLETE}"
        )

    pending = (
        [month for month in activity.months if not get_marker_path(month).exists()]
        if months is None
        else list(months)
    )
    if pending:
        labels = activity.labels(pending).hint("rebalance", MONTH)
        labels.write.option("partitionOverwriteMode", "dynamic").parquet(
            history_path, "overwrite", MONTH
        )
    for month in pending:
        get_marker_path(month).touch()
    return pending


def read_label_history(spark: SparkSession, history_path: str) -> DataFrame:
    return read_if_present(spark, history_path, LABEL_HISTORY_SCHEMA)


class IncrementalLabelStore:
    """Maintains customer totals incrementally and stores a label snapshot after each load.

    Each label depends on all other customers, so every load relabels all customers, using only the stored totals.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = HadoopPath(spark, folder)
        self._totals = KeyedTable(spark, f"{folder}/totals", TOTALS_SCHEMA, CUSTOMER)

    def apply(self, load_id: str, transactions: DataFrame) -> None:
        """Upsert a load of transactions into the totals and write the resulting labels. Idempotent per ``load_id``."""
        self._totals.upsert(activity_totals(transactions), load_id, merge_totals)
        target = self._labels_of(load_id)
        if not (target / _COMPLETE).exists():
            labels = rank_labels(current_rfm(materialize(self._totals.read())))
            labels.select(*LABELS_SCHEMA.names).write.parquet(target.path, "overwrite")
            (target / _COMPLETE).touch()

    def labels(self, load_id: str) -> DataFrame:
        """Return every customer's RFM values, score and label after the given load."""
        return self._spark.read.schema(LABELS_SCHEMA).parquet(
            self._labels_of(load_id).path
        )

    def changes(self, old_load_id: str, new_load_id: str) -> DataFrame:
        """Return the newer load's labels with ``old_label`` and ``label_change`` (new, raised, cleared or same)."""
        old_labels = self.labels(old_load_id).select(
            CUSTOMER, F.col(LABEL).alias("old_label")
        )
        old, new = F.col("old_label"), F.col(LABEL)
        change = (
            F.when(old.isNull(), "new")
            .when(old < new, "raised")
            .when(old > new, "cleared")
            .otherwise("same")
        )
        joined = self.labels(new_load_id).join(old_labels, CUSTOMER, "left")
        return joined.select(
            CUSTOMER, *RFM, "risk_score", old, new, change.alias("label_change")
        )

    def _labels_of(self, load_id: str) -> HadoopPath:
        return self._folder / "labels" / f"after-{quote(load_id, safe='')}"
