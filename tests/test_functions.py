"""Tests for column expressions. Inputs are synthetic, and some are deliberately malformed."""

import statistics
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from riskloom.functions import csv_fields, json_fields, numbers, times
from riskloom.operators.customers import summarize_amounts
from riskloom.runtime import create_local_df
from tests.builders import NAN, make_payment, table
from tests.support import collect_by_key


def assert_maps(spark, function, cases: dict, input_type: str = "string"):
    input_df = create_local_df(
        spark, [(value,) for value in cases], f"value {input_type}"
    )
    assert dict(input_df.select("value", function(F.col("value"))).collect()) == cases


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "1": 1.0,
        " -2.50 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "007": 7.0,
        "1e-400": 0.0,
    }
    invalid = [
        "",
        " ",
        ".",
        "1e",
        "1e400",
        "1,250.00",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "١٢",
        "1\n",
        "\t1",
        "- 1",
        None,
    ]
    assert_maps(spark, numbers.parse_number, valid | dict.fromkeys(invalid))


def test_parse_integral_accepts_only_exact_int64_values(spark):
    valid = {
        "2.0": 2,
        " -7 ": -7,
        "1e3": 1000,
        "1500e-2": 15,
        "-0.0": 0,
        "0e999999999": 0,
        "2." + "0" * 60: 2,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.0": -(2**63),
    }
    invalid = [
        "1.5",
        "1e-400",
        "2." + "0" * 30 + "1",
        "0." + "9" * 19,
        "9223372036854775808",
        "9.3e18",
        "1e19",
        "x",
        None,
    ]
    assert_maps(
        spark,
        lambda text: numbers.parse_integral(text, numbers.parse_number(text)),
        valid | dict.fromkeys(invalid),
    )


def test_local_timestamp_ignores_offset_and_utc_timestamp_applies_it(spark):
    text = "2018-11-15T02:18:49+03:00"
    assert_maps(
        spark, times.parse_local_timestamp, {text: datetime(2018, 11, 15, 2, 18, 49)}
    )
    utc_cases = {
        text: datetime(2018, 11, 14, 23, 18, 49),
        "2026-01-05": datetime(2026, 1, 5),
        "2024-02-29 23:59:59.000001Z": datetime(2024, 2, 29, 23, 59, 59, 1),
        "2026-01-05T00:00:00.5-00:30": datetime(2026, 1, 5, 0, 30, 0, 500_000),
        "2026-01-05T00:00:00+18:00": datetime(2026, 1, 4, 6),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
    }
    assert_maps(spark, times.parse_utc_timestamp, utc_cases)


def test_unparseable_timestamps_return_null(spark):
    dates = [
        "2025-02-29",
        "2026-13-01",
        "0000-01-01",
        "2026-1-5",
        " 2026-01-05",
        "2026-01-05\n",
        "2026-01-05Z",
        "",
    ]
    time_suffixes = [
        "t10:00:00",
        "T24:00:00",
        "T23:59:60",
        "T10:00",
        "T10:00:00.1234567",
        "T10:00:00+18:01",
        "T10:00:00z",
    ]
    assert_maps(
        spark,
        times.parse_utc_timestamp,
        dict.fromkeys(
            [*dates, *(f"2026-01-05{suffix}" for suffix in time_suffixes), None]
        ),
    )


def test_elapsed_days_round_down_across_dst_transition(spark):
    end = datetime(2026, 3, 9, 2, 30)
    hours_to_days = {26: 1, -26: -2, 24: 1, -24: -1, 0: 0, 23.999: 0, -0.000001: -1}
    cases = {
        end - timedelta(hours=hours): days for hours, days in hours_to_days.items()
    }
    assert_maps(
        spark,
        lambda start: times.elapsed_days(start, times.timestamp_literal(end)),
        cases,
        "timestamp_ntz",
    )


def test_truncation_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    assert_maps(
        spark,
        times.hour_start,
        {dst_gap_time: datetime(2026, 3, 8, 2)},
        "timestamp_ntz",
    )
    assert_maps(
        spark,
        times.month_start,
        {datetime(2026, 3, 1): date(2026, 3, 1)},
        "timestamp_ntz",
    )
    assert_maps(
        spark,
        times.epoch_micros,
        {datetime(1969, 12, 31, 23, 59, 59, 999_999): -1},
        "timestamp_ntz",
    )


def test_tz_aware_timestamps_are_converted_to_utc(spark):
    timestamp = datetime(2026, 7, 1, 3, tzinfo=timezone(timedelta(hours=3)))
    df = spark.range(1).select(F.lit(timestamp).alias("time"))
    actual = df.select(
        times.as_utc_timestamp(df.schema["time"]), times.timestamp_literal(timestamp)
    ).first()
    assert set(actual) == {timestamp.astimezone(UTC).replace(tzinfo=None)}


def test_split_line_parses_csv_strictly(spark):
    cases = {
        "a,,c": ["a", "", "c"],
        " a ,b\\,": [" a ", "b\\", ""],
        '"a,b","say ""hi""",': ["a,b", 'say "hi"', ""],
        '32" screen, "x",""': ['32" screen', ' "x"', ""],
        '"' + '""x' * 20_000 + '"': ['"x' * 20_000],
        "a,b,c,d": None,
        '"a",b,c,': None,
        '"open,b': None,
        '"a" ,b': None,
        '"a"",b': None,
    }
    assert_maps(spark, lambda line: csv_fields.split_line(line, 3), cases)


def test_payload_must_be_single_valid_json_object(spark):
    valid = {
        '{"a": 1}': "1",
        ' \n{"a": "x"} ': "x",
        '{"a": 1, "a": 2}': "2",
        '{"\\u0061": 3}': "3",
        '{"A": 1}': "-",
    }
    invalid = [
        "",
        "null",
        "1",
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": 1',
        None,
    ]
    trailing = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '{"a": 1},{"end": "0"}]',
    ]

    def get_field_or_dash(payload):
        entries = json_fields.parse_object(payload)
        return F.when(
            entries.isNotNull(),
            F.coalesce(json_fields.get_field_text(entries, "a"), F.lit("-")),
        )

    assert_maps(spark, get_field_or_dash, valid | dict.fromkeys(invalid + trailing))


def test_amount_statistics_are_exact(spark):
    amounts = {
        "tenths": [0.1, 0.2],
        "equal": [0.07] * 7,
        "huge": [999_999_999_999.97, 999_999_999_999.98, 999_999_999_999.99],
        "signed": [-10.01, 3.33, -7.0, NAN, None],
        "none": [None, NAN],
    }
    rows = [
        make_payment(customer, amount, None)
        for customer, values in amounts.items()
        for amount in values
    ]
    stats = collect_by_key(
        summarize_amounts(
            table(spark, [*rows, make_payment(None, 1.0, None)]).repartition(5)
        ),
        "customer_id",
    )
    assert set(stats) == set(amounts)
    assert stats["tenths"].total_transaction_amount == 0.3
    assert stats["equal"].std_transaction_amount == 0
    assert stats["huge"].std_transaction_amount == pytest.approx(0.01, rel=1e-12)
    assert stats["signed"].std_transaction_amount == pytest.approx(
        statistics.stdev([-10.01, 3.33, -7.0]), rel=1e-12
    )
    assert stats["none"][2:] == (0.0, None, 0, 0.0)
