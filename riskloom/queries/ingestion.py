"""Ingestion queries that parse and validate CSV lines, timestamps, scoring requests and application forms."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import MODEL_INPUTS, MONEY
from riskloom.functions.csv_fields import MISSING_TOKENS
from riskloom.operators.ingest import STATUS, infer_file_types, with_parsed_times
from riskloom.operators.validation import (
    SERVICE_FIELDS,
    INTEGER_FIELDS,
    find_form_errors,
    with_request_fields,
)
from riskloom.queries.sql_parts import format_each, numeral, present, timed, union_each
from riskloom.runtime import new_shared_path
from riskloom.sources.deliveries import LoadedLines
from riskloom.sources.schemas import DELIVERED_TRANSACTIONS
from riskloom.sources.tables import read_table

ELAPSED_UNTIL = datetime(2026, 2, 1)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines as typed records, quarantine invalid ones, and return each line's status and fields."""
    line_store = LoadedLines(spark, new_shared_path(spark, "lines"))
    line_store.store_lines(read_table(spark, data_dir, "export_lines"))
    return line_store.all().select("line_id", STATUS, *DELIVERED_TRANSACTIONS.names)


_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",][^,]*|)'
_INTEGER_COLUMNS = ("country_code", "pricing_strategy", "fraud_result")

_SPLIT_LINES_CTE = f"""
split_lines AS (
    SELECT *, line_no > 1 AND coalesce(line_text, '') <> '' AS is_data,
        regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{0,15}}') AS in_shape,
        list_transform(
            list_transform(
                regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
                lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)),
            lambda f: if(f IN {MISSING_TOKENS}, NULL, f)) AS fields
    FROM export_lines)"""


def _accepted_value_sql(name: str) -> str:
    value_sql = (
        f"{name}_number::INT"
        if name in _INTEGER_COLUMNS
        else f"{name}_number" if name in MONEY else name
    )
    return f"CASE WHEN status = 'accepted' THEN {value_sql} END AS {name}"


PARSED_LINES_CTE = f"""
parsed_lines AS (
    WITH {_SPLIT_LINES_CTE},
    texts AS (
        SELECT line_id, file_name, in_shape,
            {", ".join(f"fields[{index}] AS {name}" for index, name in enumerate(DELIVERED_TRANSACTIONS.names, 1))}
        FROM split_lines WHERE is_data),
    numbers AS (SELECT *, {format_each(numeral("{0}") + " AS {0}_number", (*MONEY, *_INTEGER_COLUMNS))} FROM texts),
    {timed("(SELECT line_id, start_time, 0e0 AS amount, 0e0 AS txn_value FROM texts)")},
    checked AS (
        SELECT numbers.*, CASE
            WHEN NOT in_shape THEN 'bad_shape'
            WHEN {format_each("({0} IS NOT NULL AND {0}_number IS NULL)", (*MONEY, *_INTEGER_COLUMNS), " OR ")}
                OR {format_each("{0}_number IS DISTINCT FROM try_cast({0}_number AS INT)", _INTEGER_COLUMNS, " OR ")}
                THEN 'bad_number'
            WHEN numbers.start_time IS NOT NULL AND wall_time IS NULL THEN 'bad_time'
            ELSE 'accepted' END AS status
        FROM numbers JOIN (SELECT line_id, wall_time FROM timed) USING (line_id))
    SELECT line_id, file_name, status, {", ".join(map(_accepted_value_sql, DELIVERED_TRANSACTIONS.names))} FROM checked)"""

CSV_INGEST_SQL = (
    f"WITH {PARSED_LINES_CTE} SELECT * EXCLUDE (file_name) FROM parsed_lines"
)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file from all of its values."""
    return infer_file_types(read_table(spark, data_dir, "export_lines"))


CSV_TYPE_INFERENCE_SQL = rf"""
WITH {_SPLIT_LINES_CTE},
cells AS (
    SELECT file_name, column_no::INT AS column_no, coalesce(is_data AND in_shape, false) AS usable,
        CASE WHEN usable THEN fields[column_no] END AS field
    FROM split_lines, range(1, 17) AS places(column_no))
SELECT file_name, column_no, {DELIVERED_TRANSACTIONS.names}[column_no] AS column_name,
    CASE count(field)
        WHEN 0 THEN NULL
        WHEN count_if(regexp_full_match(field, ' *[+-]?\d+ *') AND try_cast(field AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN count({numeral("field")}) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(field) AS value_count, count(*) FILTER (usable AND field IS NULL) AS missing_count
FROM cells GROUP BY file_name, column_no
"""


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse transaction timestamps into wall-clock and UTC time, with the whole days elapsed until ``ELAPSED_UNTIL``."""
    start_times = read_table(spark, data_dir, "raw_transactions").select(
        "transaction_id", "start_time"
    )
    return with_parsed_times(start_times, "start_time", ELAPSED_UNTIL)


PARSE_TIMESTAMPS_SQL = f"""
WITH {timed()}
SELECT transaction_id, start_time,
    CASE WHEN start_time IS NULL THEN 'missing' WHEN wall_time IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
    wall_time, utc_time,
    floor((epoch_us(TIMESTAMP '{ELAPSED_UNTIL}') - epoch_us(utc_time)) / 86400e6)::BIGINT AS elapsed_days
FROM timed
"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate logged requests and validate them against the scoring service's ten required fields."""
    requests = read_table(spark, data_dir, "score_requests").select(
        "request_id", "payload"
    )
    return with_request_fields(requests.distinct()).drop("payload")


def _request_value_sql(name: str) -> str:
    data_type = "BIGINT" if name in INTEGER_FIELDS else "DOUBLE"
    return f"(max(value) FILTER (field = '{name}' AND reason IS NULL))::{data_type} AS {name}"


def request_fields(fields: tuple[str, ...]) -> str:
    """Build the ``request_fields`` CTE: distinct requests with their validation errors and required field values."""
    return f"""
request_fields AS (
    WITH objects AS (
        SELECT DISTINCT request_id, received_at,
            CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
        FROM score_requests),
    given AS (
        SELECT request_id, entry.key AS field, arg_max(coalesce(entry.value ->> '$', 'null'), entry.id) AS written
        FROM objects, json_each(body) AS entry GROUP BY ALL),
    checked AS (
        SELECT *, {numeral("written")} AS value, CASE
            WHEN written IS NULL THEN 'missing'
            WHEN value IS NULL THEN 'not_number'
            WHEN field IN {tuple(sorted(INTEGER_FIELDS))} AND value IS DISTINCT FROM try_cast(value AS BIGINT)
                THEN 'not_whole' END AS reason
        FROM (SELECT *, unnest({list(fields)}) AS field, unnest(range({len(fields)})) AS place FROM objects)
        LEFT JOIN given USING (request_id, field))
    SELECT request_id, received_at, count(reason) = 0 AS is_valid,
        if(count(body) = 0, 'payload:malformed', string_agg(field || ':' || reason, ',' ORDER BY place)) AS errors,
        {", ".join(map(_request_value_sql, fields))}
    FROM checked GROUP BY request_id, received_at)"""


VALIDATE_REQUESTS_SQL = f"WITH {request_fields(SERVICE_FIELDS)} SELECT * EXCLUDE (received_at) FROM request_fields"


def validate_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing or out-of-range field in each application form."""
    return find_form_errors(read_table(spark, data_dir, "applicants"), ["applicant_id"])


VALIDATE_APPLICANTS_SQL = f"""
SELECT applicant_id, feature, if(x IS NULL, 'missing', 'out_of_range') AS reason, x::INT AS given_value
FROM ({union_each(f"SELECT applicant_id, '{{0}}' AS feature, {present('{0}')} AS x FROM applicants", MODEL_INPUTS)})
WHERE x IS NULL OR CASE feature
    WHEN 'pricing_strategy' THEN x NOT IN (0, 1, 2, 4)
    WHEN 'transaction_hour' THEN x NOT BETWEEN 0 AND 23
    WHEN 'transaction_day' THEN x NOT BETWEEN 1 AND 31
    WHEN 'transaction_month' THEN x NOT BETWEEN 1 AND 12 END
"""
