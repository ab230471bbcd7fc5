"""DataFrame helpers shared by the corpus operators: deduplication, word counts, output columns and checkpointing."""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import quote_identifier
from riskloom.runtime import materialize_columnar, parallelism

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COALESCE_PARTITIONS_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def text_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def word_count(col_name: str) -> Column:
    """Count the words in a text column, delimited by ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(text_or_empty(col_name), F.lit(WORD_PATTERN)).cast("long")


def compute_num_partitions(
    spark: SparkSession, total_size: float, max_partition_size: float
) -> int:
    """Return enough partitions to stay within ``max_partition_size``, and at least ``spark.sql.shuffle.partitions``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_size / max_partition_size),
    )


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a query's shuffle files when it ends, rather than at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage so it survives executor loss, and delete its upstream shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return materialize_columnar(df)


def checkpoint_id_table(df: DataFrame) -> DataFrame:
    """Like ``checkpoint_table``, for a narrow table of ids and counts from a shuffle sized for whole documents.

    Adaptive query execution normally coalesces such small partitions. If that is disabled, repartition to one file per
    core, because creating a file costs far more than writing the few rows in it.
    """
    spark = df.sparkSession
    coalescing_enabled = all(
        spark.conf.get(conf_key).lower() == "true"
        for conf_key in _COALESCE_PARTITIONS_CONFS
    )
    return checkpoint_table(
        df if coalescing_enabled else df.repartition(parallelism(spark))
    )


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Join per-key aggregates onto ``df``, which should be checkpointed, without forcing a key's rows into one task.

    Partial aggregation runs before the shuffle. Checkpointing the aggregates lets Spark split skewed join keys.
    """
    return df.join(checkpoint_id_table(df.groupBy(key).agg(*aggregates)), key)


def deduplicate_by_id(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Drop rows with a null id and, for each id, keep the row with the greatest ``order_cols`` values.

    Ids are usually unique, so check the id column alone first to avoid shuffling the wide columns.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if (
        not non_null_df.groupBy(F.col(key).alias("id"))
        .count()
        .filter("count > 1")
        .count()
    ):
        return non_null_df
    max_row = F.max_by(
        F.struct(*map(quote_identifier, non_null_df.columns)), F.struct(*order_cols)
    )
    return (
        non_null_df.groupBy(F.col(key).alias("id"))
        .agg(max_row.alias("row"))
        .select("row.*")
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct_expr: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once per row and add the named fields as columns."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct_expr)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )
