"""Streaming jobs for transactions: CSV ingestion, customer aggregation and high-risk alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.config import CUSTOMER, LABEL, SERVED_MODEL
from riskloom.functions.money import amount_statistics
from riskloom.operators.customers import customer_totals
from riskloom.operators.features import with_calendar
from riskloom.operators.scoring import with_decision
from riskloom.sources.deliveries import LoadedLines, require_no_hidden_data, scan_text
from riskloom.sources.model_store import load_served_model
from riskloom.sources.schemas import (
    BIGINT,
    CUSTOMER_AMOUNTS,
    DOUBLE,
    INT,
    RAW_TRANSACTIONS,
    TEXT,
    TIME,
    build_schema,
)
from riskloom.sources.stored import KeyedTable
from riskloom.sources.tables import read_if_present
from riskloom.streaming.arrivals import FileStreamSource

CUSTOMERS = build_schema(
    build_schema(customer_id=TEXT), CUSTOMER_AMOUNTS, frequency=BIGINT, last_at=TIME
)
ALERTS = build_schema(
    transaction_id=TEXT,
    customer_id=TEXT,
    ingested_at=TIME,
    model_version=INT,
    risk_probability=DOUBLE,
)


def start_loading(
    spark: SparkSession, arrivals: FileStreamSource, output: str
) -> StreamingQuery:
    """Ingest CSV files into ``<output>/lines``. Each micro-batch has its own partition, overwritten on replay."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        require_no_hidden_data(batch_df.sparkSession, arrivals.folder)
        LoadedLines(
            batch_df.sparkSession, f"{output}/lines/batch={batch_id}"
        ).store_text(batch_df, arrivals.folder)

    require_no_hidden_data(spark, arrivals.folder)
    return arrivals.start(
        scan_text(arrivals.reader(spark), arrivals.folder).writeStream.foreachBatch(
            write_batch
        ),
        output,
    )


def read_loaded_lines(spark: SparkSession, output: str) -> LoadedLines:
    """Return the records, quarantined lines and load receipts written by ``start_loading``."""
    return LoadedLines(spark, f"{output}/lines")


def _customers(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/customers", CUSTOMERS, CUSTOMER)


def start_customer_aggregation(
    spark: SparkSession, arrivals: FileStreamSource, output: str
) -> StreamingQuery:
    """Upsert each customer's amount statistics, frequency and latest activity into ``<output>/customers``.

    Running totals are held in streaming state, which Spark rolls back when it replays a micro-batch. A replay therefore
    produces the same aggregates, making the upsert idempotent.
    """
    transactions_df = arrivals.parquet(spark, RAW_TRANSACTIONS).filter(
        F.col(CUSTOMER).isNotNull()
    )
    totals_df = (
        customer_totals(transactions_df)
        .withColumns(amount_statistics())
        .select(*CUSTOMERS.names)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _customers(batch_df.sparkSession, output).upsert(batch_df)

    return arrivals.start(
        totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch), output
    )


def read_customers(spark: SparkSession, output: str) -> DataFrame:
    return _customers(spark, output).read()


def start_alerting(
    spark: SparkSession,
    arrivals: FileStreamSource,
    models: str,
    output: str,
    model_name: str = SERVED_MODEL,
) -> StreamingQuery:
    """Score every transaction and append the high-risk ones to ``<output>/alerts``. Stateless and shuffle-free."""
    model = load_served_model(spark, models, model_name)
    scored_df = with_decision(
        with_calendar(arrivals.parquet(spark, RAW_TRANSACTIONS)), model
    )
    alerts_df = scored_df.filter(F.col(LABEL) == 1).select(*ALERTS.names)
    return arrivals.start(
        alerts_df.writeStream.format("parquet").option("path", f"{output}/alerts"),
        output,
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    return read_if_present(spark, f"{output}/alerts", ALERTS)
