"""Read and write whole tables as Parquet or CSV."""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructField, StructType

from riskloom.functions.csv_fields import (
    INFERRED_TYPES,
    is_complete_record,
    infer_type_index,
    null_if_missing,
)
from riskloom.functions.numbers import parse_as_type
from riskloom.operators.columns import require_columns
from riskloom.runtime import create_local_df, materialize_columnar
from riskloom.sources.files import HadoopPath
from riskloom.sources.schemas import SCHEMAS_BY_TABLE

# Headers in partner exports that differ from our column names by more than their case style.
HEADER_ALIASES = {"Value": "txn_value", "TransactionStartTime": "start_time"}

# These options round-trip commas, quotes, line breaks, leading and trailing whitespace, and empty strings.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable across tasks, so keep them small.
_CSV_ROWS_PER_FILE = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, using its declared schema if it has one."""
    reader = (
        spark.read.schema(SCHEMAS_BY_TABLE[name])
        if name in SCHEMAS_BY_TABLE
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not HadoopPath(spark, path).exists():
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame backed by the new files."""
    df.write.parquet(path, "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_input(
    spark: SparkSession,
    path: str,
    declared: StructType,
    required_columns: Iterable[str],
    from_partner: bool = False,
) -> DataFrame:
    """Read Parquet or CSV input with the declared types, raising if any of ``required_columns`` is missing.

    Passing the schema directly to Spark would silently fill missing columns with nulls, so the source columns are
    inspected first. CSV is read with ``read_partner_csv`` if ``from_partner`` is set, otherwise with ``read_csv``.
    """
    if not re.search(
        r"\.csv(\.(gz|bz2|zst))?$",
        HadoopPath(spark, path).first_data_file() or "",
        re.IGNORECASE,
    ):
        raw_df = spark.read.parquet(path)
        df = raw_df.to(
            StructType([_resolve_field(field, declared) for field in raw_df.schema])
        )
    else:
        df = (read_partner_csv if from_partner else read_csv)(spark, path, declared)
    return require_columns(df, required_columns, path)


def _resolve_field(field: StructField, declared: StructType) -> StructField:
    return declared[field.name] if field.name in declared.names else field


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any existing output."""
    df.write.mode("overwrite").options(
        **_CSV_FORMAT, lineSep="\n", maxRecordsPerFile=_CSV_ROWS_PER_FILE
    ).csv(path)


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    # With a null sentinel that never occurs in the data, only unquoted empty fields are null and empty strings are kept.
    reader = spark.read.options(
        **_CSV_FORMAT, multiLine=True, nullValue=uuid.uuid4().hex
    )
    # Fail on malformed rows and on headers that differ between files.
    return reader.options(mode="FAILFAST", enforceSchema=False)


def read_csv(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read ``write_csv`` output losslessly. Columns come from the header; undeclared ones are read as strings."""
    header_schema = _csv_reader(spark).option("lineSep", "\n").csv(path).schema
    schema = StructType([_resolve_field(field, declared) for field in header_schema])
    return _csv_reader(spark).option("lineSep", "\n").schema(schema).csv(path)


def read_partner_csv(
    spark: SparkSession,
    path: str,
    declared: StructType | None = None,
    known_names: Iterable[str] = (),
) -> DataFrame:
    """Read externally produced CSV. Tokens such as ``NA`` become null, and malformed numbers fail the job.

    Headers such as ``CustomerId`` are normalized if they match a declared column or one of ``known_names``. Types of
    undeclared columns are inferred from all their values, which requires an extra scan.

    Files of any size are splittable if each record is a single line. With multiline fields, record boundaries can only
    be found by reading from the start of a file, so the files are parsed once and materialized as Parquet.
    """
    types = {field.name: field.dataType for field in declared or []}
    is_multiline = (
        not spark.read.text(path).filter(~is_complete_record(F.col("value"))).isEmpty()
    )
    raw_df = _csv_reader(spark).option("multiLine", is_multiline).csv(path)
    raw_df = materialize_columnar(raw_df) if is_multiline else raw_df
    renamed_df = raw_df.toDF(
        *(
            _resolve_column_name(header, {*types, *known_names})
            for header in raw_df.columns
        )
    )
    string_cols = {
        name: null_if_missing(F.col(f"`{name}`")) for name in renamed_df.columns
    }
    if undeclared := [name for name in string_cols if name not in types]:
        widest_type_indices = renamed_df.agg(
            *(F.max(infer_type_index(string_cols[name])) for name in undeclared)
        ).first()
        for name, type_index in zip(undeclared, widest_type_indices):
            types[name] = (
                StringType()
                if type_index is None
                else DataType.fromDDL(INFERRED_TYPES[type_index])
            )
    return renamed_df.select(
        *(
            _parse_or_raise(name, text, types[name]).alias(name)
            for name, text in string_cols.items()
        )
    )


def _resolve_column_name(header: str, declared: Iterable[str]) -> str:
    name = HEADER_ALIASES.get(
        header, re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", header).lower()
    )
    return name if name in declared else header


def _parse_or_raise(name: str, text: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, NumericType):
        return text.cast(data_type)
    error_message = F.concat(
        F.lit(f"{name} is not a {data_type.simpleString()}: "), text
    )
    return F.when(
        text.isNotNull(),
        F.coalesce(parse_as_type(text, data_type), F.raise_error(error_message)),
    )
