"""Helpers for column selection, validation, reshaping and value counts."""

import math
import sys
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

from riskloom.errors import MissingColumnsError
from riskloom.functions.numbers import number
from riskloom.runtime import create_local_df

COLUMN_NAME = "column_name"


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "the table"
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing every missing column."""
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {missing}; it has {available}"
        )
    return df


def _columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    return _columns_of_type(df, NumericType)


def text_columns(df: DataFrame) -> list[str]:
    return _columns_of_type(df, StringType)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.withColumns(
        {name: number(name) for name in _columns_of_type(df, DoubleType, FloatType)}
    )


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by exact name, ignoring any that do not exist."""
    excluded = set(names)
    return df.select(*(name for name in df.columns if name not in excluded))


def pad_groups(df: DataFrame, key: str, groups: Iterable) -> DataFrame:
    """Append a null placeholder row for each group, so that aggregating by ``key`` also reports empty groups."""
    placeholders_df = create_local_df(
        df.sparkSession, [(group,) for group in groups], StructType([df.schema[key]])
    )
    return df.unionByName(placeholders_df.coalesce(1), allowMissingColumns=True)


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot non-missing values to ``keep``, ``column_name`` and ``value``, so one scan covers all columns."""
    return _unpivot(df, {name: number(name) for name in columns}, keep, "value")


def unpivot_categorical(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    partitioned: bool = False,
) -> DataFrame:
    """Unpivot non-null values to ``keep``, ``column_name`` and ``category``, casting them to strings.

    Set ``partitioned`` if ``df`` is already partitioned by columns in ``keep``, so grouping by them avoids a shuffle.
    """
    return _unpivot(
        df,
        {name: F.col(name).cast("string") for name in columns},
        keep,
        "category",
        partitioned,
    )


def _unpivot(
    df: DataFrame,
    exprs: Mapping[str, Column],
    keep: Sequence[str],
    value_column: str,
    partitioned: bool = False,
) -> DataFrame:
    converted_df = require_columns(df, exprs).withColumns(dict(exprs))
    if partitioned:
        # Spark loses the output partitioning after ``unpivot``, but preserves it through a generator like ``stack``.
        stack_args = [arg for name in exprs for arg in (F.lit(name), F.col(name))]
        long_df = converted_df.select(
            *keep,
            F.stack(F.lit(len(exprs)), *stack_args).alias(COLUMN_NAME, value_column),
        )
    else:
        long_df = converted_df.unpivot(
            list(keep), list(exprs), COLUMN_NAME, value_column
        )
    return long_df.filter(F.col(value_column).isNotNull())


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each value of each column, per group. Values keep their type; a row's other value columns are null."""
    values_df = nan_as_null(require_columns(df, columns).select(*by, *columns))
    return values_df.groupingSets(
        [[*by, name] for name in columns], *by, *columns
    ).count()


def most_frequent(column: str) -> Column:
    """Aggregate ``value_counts`` output into the column's non-null mode, breaking ties by smallest value."""
    candidate = F.when(
        F.col(column).isNotNull(), F.struct(-F.col("count"), F.col(column))
    )
    return F.min(candidate)[column].alias(column)


def with_bucket_indexes(
    df: DataFrame, thresholds: Mapping[str, Iterable[float]], prefix: str
) -> DataFrame:
    """Add ``<prefix><column>``: the number of the column's thresholds strictly below its value. Nulls stay null."""
    # Buckets include their lower edge, but a value equal to a threshold belongs in the bucket below. Bucketizer needs
    # at least two buckets, so a column without thresholds gets a sentinel split at the largest float.
    splits = [
        [
            -math.inf,
            *(
                sorted({math.nextafter(value, math.inf) for value in values})
                or [sys.float_info.max]
            ),
            math.inf,
        ]
        for values in thresholds.values()
    ]
    output_columns = [prefix + name for name in thresholds]
    return Bucketizer(
        splitsArray=splits, inputCols=list(thresholds), outputCols=output_columns
    ).transform(df)
