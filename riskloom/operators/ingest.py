"""Parse raw CSV lines (``file_name``, ``line_no``, ``line_text``) into typed records."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from riskloom.functions.csv_fields import (
    INFERRED_TYPES,
    infer_type_index,
    split_line,
    null_if_missing,
)
from riskloom.functions.numbers import parse_number_array
from riskloom.functions.times import (
    elapsed_days,
    parse_local_timestamp,
    timestamp_literal,
    parse_utc_offset,
)
from riskloom.sources.schemas import DELIVERED_TRANSACTIONS

STATUS = "status"
ACCEPTED = "accepted"
BAD_SHAPE, BAD_NUMBER, BAD_TIME = REJECTIONS = ("bad_shape", "bad_number", "bad_time")


def is_data_line() -> Column:
    """Return a predicate that excludes header and empty lines."""
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def parse_lines(
    lines: DataFrame,
    schema: StructType = DELIVERED_TRANSACTIONS,
    time_cols: Sequence[str] = ("start_time",),
) -> DataFrame:
    """Parse each data line into the schema's fields by position and add a ``status``. Rejected lines get null fields.

    Missing-value tokens and absent trailing fields become null. Strings are unquoted but otherwise unchanged.
    ``time_cols`` remain strings, but their values must parse as timestamps.
    """
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    raw = {name: F.col(f"_text_{name}") for name in schema.names}
    is_integral = [isinstance(field.dataType, IntegralType) for field in numeric_fields]

    def cast_field(field: StructField) -> Column:
        if field not in numeric_fields:
            return raw[field.name]
        index = numeric_fields.index(field)
        return F.col("_numbers")[index][
            "whole" if is_integral[index] else "number"
        ].try_cast(field.dataType)

    def has_parse_error(parsed: dict[str, Column]) -> Column:
        return reduce(
            or_,
            (raw[name].isNotNull() & value.isNull() for name, value in parsed.items()),
            F.lit(False),
        )

    status = (
        F.when(F.col("_fields").isNull(), BAD_SHAPE)
        .when(
            has_parse_error(
                {field.name: F.col(field.name) for field in numeric_fields}
            ),
            BAD_NUMBER,
        )
        .when(
            has_parse_error(
                {name: parse_local_timestamp(raw[name]) for name in time_cols}
            ),
            BAD_TIME,
        )
        .otherwise(ACCEPTED)
    )
    validated = (
        lines.filter(is_data_line())
        .withColumn("_fields", split_line(F.col("line_text"), len(schema)))
        .withColumns(
            {
                f"_text_{name}": null_if_missing(F.get("_fields", i))
                for i, name in enumerate(schema.names)
            }
        )
        .withColumn(
            "_numbers",
            parse_number_array(
                F.array(*(raw[field.name] for field in numeric_fields)), is_integral
            ),
        )
        .withColumns({field.name: cast_field(field) for field in schema})
        .withColumn(STATUS, status)
    )
    is_accepted = F.col(STATUS) == ACCEPTED
    return validated.select(
        *lines.columns,
        STATUS,
        *(F.when(is_accepted, F.col(name)).alias(name) for name in schema.names),
    )


def infer_file_types(
    lines: DataFrame, names: Sequence[str] = tuple(DELIVERED_TRANSACTIONS.names)
) -> DataFrame:
    """Infer the narrowest compatible type per file and column, and count present and missing values.

    Header, empty and malformed lines are not counted, but a file with only such lines still gets one row per column.
    """
    fields = F.when(is_data_line(), split_line(F.col("line_text"), len(names)))
    tokenized = lines.select("file_name", fields.alias("fields"))
    exploded = tokenized.select(
        "file_name",
        F.col("fields").isNotNull().alias("usable"),
        F.posexplode(
            F.array(*(null_if_missing(F.get("fields", i)) for i in range(len(names))))
        ).alias("at", "text"),
    )
    column_stats = exploded.groupBy("file_name", "at").agg(
        F.max(infer_type_index(F.col("text"))).alias("widest"),
        F.count("text").alias("value_count"),
        F.count_if(F.col("usable") & F.col("text").isNull()).alias("missing_count"),
    )
    return column_stats.select(
        "file_name",
        (F.col("at") + 1).alias("column_no"),
        F.get(F.lit(list(names)), "at").alias("column_name"),
        F.get(F.lit(list(INFERRED_TYPES)), "widest").alias("inferred_type"),
        "value_count",
        "missing_count",
    )


def with_parsed_times(df: DataFrame, time_col: str, as_of: datetime) -> DataFrame:
    """Parse ``time_col`` and add ``status``, ``wall_time``, ``utc_time`` and ``elapsed_days`` up to ``as_of``."""
    text = F.col(time_col)
    wall_time = F.col("wall_time")
    status = (
        F.when(text.isNull(), "missing")
        .when(wall_time.isNull(), "unreadable")
        .otherwise("ok")
    )
    timestamped = df.withColumn("wall_time", parse_local_timestamp(text))
    parsed = timestamped.withColumn("utc_time", wall_time - parse_utc_offset(text))
    days = elapsed_days(F.col("utc_time"), timestamp_literal(as_of))
    return parsed.select(
        *df.columns,
        status.alias(STATUS),
        wall_time,
        "utc_time",
        days.alias("elapsed_days"),
    )
