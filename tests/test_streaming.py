"""Tests that streaming results match batch results despite late data, duplicates, restarts and replayed batches."""

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.errors import ModelNotFoundError
from riskloom.functions.money import amount_statistics
from riskloom.operators.customers import customer_totals
from riskloom.sources.deliveries import LoadedLines
from riskloom.sources.model_store import ModelStore
from riskloom.sources.schemas import SCORE_REQUESTS
from riskloom.sources.stored import KeyedTable
from riskloom.streaming import requests, transactions
from riskloom.streaming.arrivals import FileStreamSource
from tests.builders import (
    HIGH_PRECISION_LITERALS,
    HEADER,
    make_amount_model,
    make_csv_line,
    payload_with_year,
    make_payment,
    random_payments,
    make_request,
    table,
    write_parquet,
)
from tests.support import collect_sorted, fail_once

# EARLY falls in the daylight saving time gap of the session time zone.
EARLY = datetime(2026, 3, 8, 2, 59, 59)
LATE = datetime(2026, 4, 1, 3)
FIRST_REQUESTS = [
    make_request(1, EARLY),
    make_request(1, EARLY),
    make_request(2, LATE, transaction_day=1.5),
]
LATER_REQUESTS = [make_request(1, EARLY), make_request(3, EARLY, amount=-1e9)]


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def arrivals(landing):
    return FileStreamSource(str(landing))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def models(spark, tmp_path):
    ModelStore(spark, str(tmp_path / "models")).save(make_amount_model(version=3))
    return str(tmp_path / "models")


def delete_checkpoint_commit(tmp_path, batch_id):
    """Delete a batch's commit files to simulate a crash between the write and the checkpoint commit."""
    for file_name in (f"{batch_id}", f".{batch_id}.crc"):
        (tmp_path / "output" / "checkpoint" / "commits" / file_name).unlink()


def test_each_request_gets_exactly_one_response(
    spark, landing, arrivals, models, output, tmp_path
):
    write_parquet(landing / "1.parquet", FIRST_REQUESTS, SCORE_REQUESTS)
    requests.start_scoring(spark, arrivals, models, output).awaitTermination()
    delete_checkpoint_commit(tmp_path, 0)
    write_parquet(landing / "2.parquet", LATER_REQUESTS, SCORE_REQUESTS)
    requests.start_scoring(spark, arrivals, models, output).awaitTermination()

    expected_responses = [
        (1, EARLY, "scored", 0.5, 1),
        (2, LATE, "rejected", None, None),
        (3, EARLY, "scored", 0.0, 0),
    ]
    assert collect_sorted(requests.read_responses(spark, output)) == expected_responses
    expected_rejection = (
        2,
        LATE,
        FIRST_REQUESTS[2]["payload"],
        "transaction_day:not_whole",
    )
    assert collect_sorted(requests.read_rejected_requests(spark, output)) == [
        expected_rejection
    ]


def test_scoring_requires_exact_integers_in_integer_fields(
    spark, landing, arrivals, models, output
):
    cases = [
        (quote + literal + quote, is_integral)
        for literal, (_, is_integral) in HIGH_PRECISION_LITERALS.items()
        for quote in ("", '"')
    ]
    rows = [
        make_request(index, EARLY) | {"payload": payload_with_year(token)}
        for index, (token, _) in enumerate(cases)
    ]
    write_parquet(landing / "1.parquet", rows, SCORE_REQUESTS)
    requests.start_scoring(spark, arrivals, models, output).awaitTermination()
    statuses = [
        status
        for _, _, status, *_ in collect_sorted(requests.read_responses(spark, output))
    ]
    assert statuses == [
        "scored" if is_integral else "rejected" for _, is_integral in cases
    ]


def test_late_requests_update_hourly_aggregates(
    spark, landing, arrivals, models, output
):
    write_parquet(landing / "1.parquet", FIRST_REQUESTS, SCORE_REQUESTS)
    requests.start_monitoring(spark, arrivals, models, output).awaitTermination()
    write_parquet(landing / "2.parquet", LATER_REQUESTS, SCORE_REQUESTS)
    with fail_once(KeyedTable, "upsert", "after"), pytest.raises(
        StreamingQueryException
    ):
        requests.start_monitoring(spark, arrivals, models, output).awaitTermination()
    requests.start_monitoring(spark, arrivals, models, output).awaitTermination()
    expected_traffic = [(datetime(2026, 3, 8, 2), 2, 0, 1, 0.25), (LATE, 1, 1, 0, None)]
    assert (
        collect_sorted(requests.read_hourly_traffic(spark, output)) == expected_traffic
    )


@pytest.mark.parametrize(
    "start",
    [requests.start_scoring, requests.start_monitoring, transactions.start_alerting],
)
def test_scoring_streams_fail_to_start_without_model(
    spark, arrivals, output, tmp_path, start
):
    with pytest.raises(ModelNotFoundError):
        start(spark, arrivals, str(tmp_path / "no-models"), output)


def test_alerting_is_idempotent_on_batch_replay_but_keeps_duplicate_rows(
    spark, landing, arrivals, models, output, tmp_path
):
    write_parquet(
        landing / "1.parquet",
        [make_payment("a", 1000.0, "never"), make_payment("b", 999.99, "2026-01-01")],
    )
    transactions.start_alerting(spark, arrivals, models, output).awaitTermination()
    delete_checkpoint_commit(tmp_path, 0)
    write_parquet(
        landing / "2.parquet",
        [make_payment("a", 1000.0, "never"), make_payment(None, 1e6, None)],
    )
    transactions.start_alerting(spark, arrivals, models, output).awaitTermination()
    alerts_df = transactions.read_alerts(spark, output).select(
        "customer_id", "model_version", "risk_probability"
    )
    assert collect_sorted(alerts_df) == [(None, 3, 1.0), ("a", 3, 0.5), ("a", 3, 0.5)]


def test_streaming_customer_totals_match_batch(spark, landing, output):
    payments = random_payments(15)
    per_file_source = FileStreamSource(str(landing), bytes_per_batch=1)
    for part in range(3):
        write_parquet(landing / f"{part}.parquet", payments[part::3])
    with fail_once(KeyedTable, "_commit", "after"), pytest.raises(
        StreamingQueryException
    ):
        transactions.start_customer_aggregation(
            spark, per_file_source, output
        ).awaitTermination()
    resumed_query = transactions.start_customer_aggregation(
        spark, per_file_source, output
    )
    resumed_query.awaitTermination()

    assert resumed_query.lastProgress["batchId"] == 2
    batch_df = customer_totals(
        table(spark, payments).dropna(subset="customer_id")
    ).withColumns(amount_statistics())
    assert collect_sorted(transactions.read_customers(spark, output)) == collect_sorted(
        batch_df.select(*transactions.CUSTOMERS.names)
    )


def test_each_file_is_ingested_exactly_once(spark, landing, arrivals, output):
    (landing / "a.csv").write_text(
        "\n".join(
            [HEADER, make_csv_line(), make_csv_line(), make_csv_line(start_time="soon")]
        )
    )
    (landing / "empty.csv").write_text(HEADER)
    with fail_once(LoadedLines, "store_text", "after"), pytest.raises(
        StreamingQueryException
    ):
        transactions.start_loading(spark, arrivals, output).awaitTermination()
    (landing / "b.csv").write_text("\n".join([HEADER, '"cut off']))
    transactions.start_loading(spark, arrivals, output).awaitTermination()
    (landing / "years-late.csv").write_text(
        "\n".join([HEADER, make_csv_line(amount="ten")])
    )
    os.utime(landing / "years-late.csv", (1e9, 1e9))
    transactions.start_loading(spark, arrivals, output).awaitTermination()

    line_store = transactions.read_loaded_lines(spark, output)
    assert collect_sorted(line_store.receipts()) == [
        ("a.csv", 2, 0, 0, 1, 21.0),
        ("b.csv", 0, 1, 0, 0, 0.0),
        ("years-late.csv", 0, 0, 1, 0, 0.0),
    ]
    assert (
        collect_sorted(line_store.records().select("file_name", "amount"))
        == [("a.csv", 10.5)] * 2
    )
    expected_rejections = [
        ("a.csv", 4, "bad_time"),
        ("b.csv", 2, "bad_shape"),
        ("years-late.csv", 2, "bad_number"),
    ]
    assert (
        collect_sorted(line_store.quarantine().drop("line_text")) == expected_rejections
    )
