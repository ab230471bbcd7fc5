"""Tests for validating CSV lines, requests and forms. All inputs are synthetic, and most are deliberately invalid."""

import json

import pytest

from riskloom.config import MODEL_INPUTS
from riskloom.operators.ingest import infer_file_types, parse_lines
from riskloom.operators.validation import find_form_errors, with_request_fields
from riskloom.runtime import create_local_df
from riskloom.sources.schemas import APPLICANTS, DELIVERED_TRANSACTIONS
from tests.builders import (
    HIGH_PRECISION_LITERALS,
    VALID_PAYLOAD,
    HEADER,
    NAN,
    make_csv_line,
    payload_with_year,
    table,
)
from tests.support import collect_by_key, collect_sorted


def make_lines_df(spark, **files):
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate([HEADER, *lines], 1)
    ]
    return create_local_df(
        spark, rows, "file_name string, line_no int, line_text string"
    )


def test_parse_lines_assigns_first_matching_status(spark):
    expected_statuses = {
        make_csv_line(): "accepted",
        make_csv_line(
            amount='"NA"', start_time="None", pricing_strategy="2.0"
        ): "accepted",
        " ": "accepted",
        make_csv_line(amount="x") + ",": "bad_shape",
        make_csv_line(channel_id='"web'): "bad_shape",
        make_csv_line(amount='"1,250.00"', start_time="soon"): "bad_number",
        make_csv_line(pricing_strategy="1.5"): "bad_number",
        make_csv_line(country_code="2147483648"): "bad_number",
        make_csv_line(amount=" NA"): "bad_number",
        HEADER: "bad_number",
        make_csv_line(start_time="2026-02-30"): "bad_time",
    }
    parsed_rows = parse_lines(
        make_lines_df(spark, only=[*expected_statuses, "", None])
    ).collect()
    assert len(parsed_rows) == len(expected_statuses)
    assert {row.line_text: row.status for row in parsed_rows} == expected_statuses
    assert all(
        row[name] is None
        for row in parsed_rows
        if row.status != "accepted"
        for name in DELIVERED_TRANSACTIONS.names
    )


def test_parse_lines_casts_numbers_and_only_unquotes_strings(spark):
    string_fields = {
        "customer_id": " C1 ",
        "product_category": '"a, ""b"""',
        "channel_id": "na",
    }
    line = make_csv_line(**string_fields, amount="1e2", fraud_result='"1.0"')
    row = parse_lines(make_lines_df(spark, only=[line])).first()
    assert (row.customer_id, row.product_category, row.channel_id, row.batch_id) == (
        " C1 ",
        'a, "b"',
        "na",
        None,
    )
    assert (row.amount, row.fraud_result) == (100.0, 1)


def test_single_value_widens_inferred_type_only_for_its_file(spark):
    lines_df = make_lines_df(
        spark,
        whole=["1", " -2 ", "NA", '"x'],
        huge=["1", "9" * 20],
        words=["1.5", "1.5kg"],
        empty=[None],
    )
    types_df = infer_file_types(lines_df)
    assert types_df.count() == 4 * 16
    assert collect_sorted(
        types_df.filter("column_no = 1").drop("column_no", "column_name")
    ) == [
        ("empty", None, 0, 0),
        ("huge", "double", 2, 0),
        ("whole", "bigint", 2, 1),
        ("words", "string", 2, 0),
    ]


def test_request_validation_lists_all_errors_in_field_order(spark):
    invalid_fields = {
        "amount": None,
        "txn_value": True,
        "transaction_hour": 1.5,
        "transaction_day": [1],
        "Transaction_Year": 1,
    }
    del (payload_without_year := VALID_PAYLOAD | invalid_fields)["transaction_year"]
    payloads = [
        json.dumps(
            VALID_PAYLOAD
            | {"amount": " 12.5 ", "transaction_hour": "2.0", "extra": {"amount": "x"}}
        ),
        json.dumps(payload_without_year),
        json.dumps(VALID_PAYLOAD)[:-1],
        None,
    ]
    requests_df = create_local_df(spark, enumerate(payloads), "id int, payload string")
    results = collect_by_key(with_request_fields(requests_df, MODEL_INPUTS), "id")
    assert (
        results[0].is_valid,
        results[0].errors,
        results[0].amount,
        results[0].transaction_hour,
    ) == (True, None, 12.5, 2)
    assert results[1].errors.split(",") == [
        "amount:not_number",
        "txn_value:not_number",
        "transaction_hour:not_whole",
        "transaction_day:not_number",
        "transaction_year:missing",
    ]
    assert (
        results[1].is_valid,
        results[1].transaction_hour,
        results[1].transaction_month,
    ) == (False, None, 6)
    assert results[2][2:] == results[3][2:] == (False, "payload:malformed", *[None] * 7)


def test_integer_fields_must_fit_64_bits_unless_read_as_doubles(spark):
    requests_df = create_local_df(
        spark,
        [(json.dumps(VALID_PAYLOAD | {"transaction_year": 1e30}),)],
        "payload string",
    )
    assert (
        with_request_fields(requests_df, MODEL_INPUTS).first().errors
        == "transaction_year:not_whole"
    )
    assert (
        with_request_fields(requests_df, MODEL_INPUTS, as_doubles=True)
        .first()
        .transaction_year
        == 1e30
    )


@pytest.mark.parametrize("quote", ["", '"'])
def test_numeric_literals_are_validated_at_full_precision(spark, quote):
    rows = [
        (literal, payload_with_year(quote + literal + quote))
        for literal in HIGH_PRECISION_LITERALS
    ]
    requests_df = create_local_df(spark, rows, "numeral string, payload string")
    integer_results, double_results = (
        collect_by_key(
            with_request_fields(requests_df, MODEL_INPUTS, as_doubles), "numeral"
        )
        for as_doubles in (False, True)
    )
    assert {
        literal: (
            integer_results[literal].transaction_year,
            double_results[literal].is_valid,
        )
        for literal in integer_results
    } == HIGH_PRECISION_LITERALS


def test_form_fields_are_validated_independently_with_inclusive_bounds(spark):
    forms = [
        VALID_PAYLOAD
        | dict(
            applicant_id=1,
            amount=-5.0,
            transaction_hour=0,
            transaction_day=31,
            transaction_month=2,
        ),
        VALID_PAYLOAD
        | dict(
            applicant_id=2,
            amount=NAN,
            pricing_strategy=3,
            transaction_hour=24,
            transaction_day=None,
        ),
    ]
    assert collect_sorted(
        find_form_errors(table(spark, forms, APPLICANTS), ["applicant_id"])
    ) == [
        (2, "amount", "missing", None),
        (2, "pricing_strategy", "out_of_range", 3),
        (2, "transaction_day", "missing", None),
        (2, "transaction_hour", "out_of_range", 24),
    ]
