"""Streaming jobs that score and monitor JSON requests.

Duplicate requests can arrive arbitrarily late, so there is no watermark and every request ID is retained in state. Run
these streams with the RocksDB state store, as configured by ``build_session``.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.config import LABEL, SERVED_MODEL
from riskloom.functions.times import hour_start
from riskloom.models.model import RiskModel
from riskloom.operators.scoring import PROBABILITY, with_decision
from riskloom.operators.validation import with_request_fields
from riskloom.sources.model_store import load_served_model
from riskloom.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    SCORE_REQUESTS,
    TEXT,
    TIME,
    build_schema,
)
from riskloom.sources.stored import KeyedTable
from riskloom.sources.tables import read_if_present
from riskloom.streaming.arrivals import FileStreamSource

SCORED, REJECTED = "scored", "rejected"

RESPONSES = build_schema(
    request_id=BIGINT,
    received_at=TIME,
    status=TEXT,
    risk_probability=DOUBLE,
    is_high_risk=INT,
)
HOURLY_TRAFFIC = build_schema(
    hour_start=TIME,
    request_count=BIGINT,
    rejected_count=BIGINT,
    high_risk_count=BIGINT,
    mean_probability=DOUBLE,
)
_STORED_RESPONSES = build_schema(RESPONSES, payload=TEXT, errors=TEXT)


def _deduplicate_within_batches(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id`` within each Arrow batch.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a retry storm would overload one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch["request_id"]), batch["request_id"])
            )

    return requests_df.mapInArrow(deduplicate, requests_df.schema)


def score_requests(requests_df: DataFrame, model: RiskModel) -> DataFrame:
    """Return one response per request ID: a score if all model inputs are valid, otherwise the payload and errors."""
    validated_df = with_request_fields(
        _deduplicate_within_batches(requests_df), model.features, as_doubles=True
    )
    is_valid = F.col("is_valid")
    responses_df = with_decision(validated_df, model).select(
        "request_id",
        "received_at",
        F.when(is_valid, SCORED).otherwise(REJECTED).alias("status"),
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in (PROBABILITY, "risk_probability", LABEL)
        ),
        F.when(~is_valid, F.col("payload")).alias("payload"),
        "errors",
    )
    return responses_df.dropDuplicates(["request_id"])


def start_scoring(
    spark: SparkSession,
    arrivals: FileStreamSource,
    models: str,
    output: str,
    model_name: str = SERVED_MODEL,
) -> StreamingQuery:
    """Append responses to ``<output>/responses``. The ``status=rejected`` partition also serves as the quarantine."""
    model = load_served_model(spark, models, model_name)
    responses_df = score_requests(arrivals.parquet(spark, SCORE_REQUESTS), model).drop(
        PROBABILITY
    )
    writer = (
        responses_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", f"{output}/responses")
    )
    return arrivals.start(writer, output)


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    return read_if_present(spark, f"{output}/responses", RESPONSES)


def read_rejected_requests(spark: SparkSession, output: str) -> DataFrame:
    responses_df = read_if_present(spark, f"{output}/responses", _STORED_RESPONSES)
    return responses_df.filter(F.col("status") == REJECTED).select(
        "request_id", "received_at", "payload", "errors"
    )


def _hourly_traffic_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/hours", HOURLY_TRAFFIC, "hour_start")


def start_monitoring(
    spark: SparkSession,
    arrivals: FileStreamSource,
    models: str,
    output: str,
    model_name: str = SERVED_MODEL,
) -> StreamingQuery:
    """Upsert hourly request, rejection and high-risk counts and the mean probability into ``<output>/hours``."""
    model = load_served_model(spark, models, model_name)
    responses_df = score_requests(arrivals.parquet(spark, SCORE_REQUESTS), model)
    hourly_df = responses_df.groupBy(
        hour_start(F.col("received_at")).alias("hour_start")
    ).agg(
        F.count("*").alias("request_count"),
        F.count_if(F.col("status") == REJECTED).alias("rejected_count"),
        F.count_if(F.col(LABEL) == 1).alias("high_risk_count"),
        F.avg(PROBABILITY).alias("mean_probability"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _hourly_traffic_table(batch_df.sparkSession, output).upsert(batch_df)

    return arrivals.start(
        hourly_df.writeStream.outputMode("update").foreachBatch(upsert_batch), output
    )


def read_hourly_traffic(spark: SparkSession, output: str) -> DataFrame:
    return _hourly_traffic_table(spark, output).read()
