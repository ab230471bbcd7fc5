"""Config-driven pipeline that builds a labeled customer dataset with a train/test split from any purchase table."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import (
    CLUSTERS,
    CUSTOMER,
    LABEL,
    RFM,
    SEED,
    STANDARD_COLUMNS,
    TEST_SHARE,
    TransactionColumns,
)
from riskloom.operators.clustering import segment_customers
from riskloom.operators.columns import require_columns
from riskloom.operators.customers import rfm_at
from riskloom.operators.splits import SIDE, stratified_split
from riskloom.runtime import materialize


@dataclass(frozen=True)
class DatasetConfig:
    """Configuration for the ``source`` columns, output column names, clustering and train/test split."""

    snapshot: datetime
    source: TransactionColumns = STANDARD_COLUMNS
    key: str = CUSTOMER
    rfm: tuple[str, str, str] = RFM
    label: str = LABEL
    clusters: int = CLUSTERS
    test_share: float = TEST_SHARE
    seed: int = SEED

    @classmethod
    def from_json(cls, text: str) -> DatasetConfig:
        """Parse a config from a JSON object. Only ``snapshot``, an ISO 8601 timestamp, is required."""
        fields = json.loads(text)
        snapshot = datetime.fromisoformat(fields.pop("snapshot"))
        source = TransactionColumns(**fields.pop("source", {}))
        return cls(snapshot, source, rfm=tuple(fields.pop("rfm", RFM)), **fields)


def build_customer_dataset(purchases_df: DataFrame, config: DatasetConfig) -> DataFrame:
    """Return RFM values, ``segment``, label and ``side`` for each customer with a valid timestamp and finite spend.

    The label is 1 for segment 0, the lowest-spending cluster. The configured column names do not affect any values.
    """
    source_cols = [config.source.customer, config.source.time, config.source.amount]
    source_df = require_columns(purchases_df, source_cols, "the purchase table").select(
        *source_cols
    )
    rfm_df = rfm_at(
        source_df.toDF("customer", "time", "amount"),
        "customer",
        "time",
        "amount",
        config.snapshot,
    )
    valid_df = materialize(
        rfm_df.filter(F.col("recency").isNotNull() & (F.abs("monetary") < float("inf")))
    )

    segmented_df = segment_customers(valid_df, config.clusters, config.seed).select(
        "customer", *RFM, "segment"
    )
    labeled_df = materialize(
        segmented_df.withColumn(LABEL, (F.col("segment") == 0).cast("int"))
    )
    split_df = stratified_split(labeled_df, "customer", config.test_share, config.seed)
    return split_df.toDF(config.key, *config.rfm, "segment", config.label, SIDE)
