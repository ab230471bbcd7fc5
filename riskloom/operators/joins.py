"""Skew-aware joins of per-customer values to transactions, where one customer may account for a third of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.columns import require_columns, text_columns
from riskloom.runtime import broadcast_limit, group_row_limit, parallelism

ROW_COUNT = "row_count"
# A row's salt bucket, and the number of salt buckets for its key.
SALT, SALTS = "_salt", "_salts"

_BYTES_PER_FIELD = 8
_BYTES_PER_ENTRY = 32
# A key has up to 24 groups, whose sums are shuffled twice. With more rows per key, partial aggregation can be cheaper.
_MIN_ROWS_FOR_PARTIAL_AGG = 48


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key; ``how`` is ``left``, ``inner`` or ``left_semi``.

    ``lookup`` is read more than once, so it should be materialized. Its ``row_count`` column holds the number of rows
    in ``df`` per key and is dropped from the result. If the lookup's estimated size is small enough, it is broadcast
    to avoid a shuffle. Otherwise both sides are shuffled, with hot keys salted across several tasks.
    """
    lookup = lookup.filter(F.col(key).isNotNull())
    row_bytes = F.lit(_BYTES_PER_ENTRY + _BYTES_PER_FIELD * len(lookup.columns))
    for name in text_columns(lookup):
        row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    lookup_bytes, total_rows = lookup.agg(F.sum(row_bytes), F.sum(ROW_COUNT)).first()

    if (lookup_bytes or 0) <= broadcast_limit(df.sparkSession):
        joined = df.join(F.broadcast(lookup.drop(ROW_COUNT)), key, how)
    else:
        joined = _salted_join(
            df, lookup, key, how, group_row_limit(df.sparkSession, total_rows)
        )
    input_cols = df.columns
    return joined.select(
        *input_cols, *(name for name in joined.columns if name not in input_cols)
    )


def copartition_by_key(
    df: DataFrame, lookup: DataFrame, key: str, value_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both tables so that an aggregation within each key and the subsequent join share one shuffle.

    Callers should group and join by ``key`` and ``SALT``. Hot keys are salted by a hash of the input partition ID and
    ``value_cols``, and ``lookup`` gets the number of salts as ``SALTS``. Repartitioning is skipped if ``lookup`` has no
    ``row_count``, or if there are enough rows per key that partial aggregation before the shuffle may be cheaper.
    ``lookup`` is read more than once, so it should be materialized.
    """
    spark = require_columns(df, value_cols).sparkSession
    passthrough = df.withColumn(SALT, F.lit(0)), lookup.withColumns(
        {SALT: F.lit(0), SALTS: F.lit(1)}
    )
    if ROW_COUNT not in lookup.columns:
        return passthrough
    num_keys, total_rows = lookup.agg(F.count("*"), F.sum(ROW_COUNT)).first()
    if not total_rows or total_rows >= num_keys * _MIN_ROWS_FOR_PARTIAL_AGG:
        return passthrough

    # Each task holds both partial and final aggregates, so it gets half the rows of a normal shuffle partition.
    max_partitions = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    limit = group_row_limit(spark, total_rows)
    num_partitions = min(
        max_partitions, max(parallelism(spark), total_rows // limit + 1)
    )
    rows_per_salt = min(limit, total_rows // max_partitions + 1)
    salted_df, salted_lookup = _with_salts(
        df, lookup, key, rows_per_salt, F.hash(F.spark_partition_id(), *value_cols)
    )
    # A shuffle hash join avoids sorting the aggregates but cannot spill, so only hint it when each task has few keys.
    if num_keys <= limit * num_partitions:
        salted_lookup = salted_lookup.hint("shuffle_hash")
    return salted_df.repartition(num_partitions, key, SALT), salted_lookup


def _salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str, rows_per_salt: int
) -> DataFrame:
    """Join on key and salt. The broadcast list of hot keys is bounded by ``group_row_limit``.

    The salt is derived from the input partition ID. Unlike a content hash, this spreads out identical rows, and
    unlike a random salt, it is deterministic across task retries.
    """
    salted_df, salted_lookup = _with_salts(
        df, lookup, key, rows_per_salt, F.spark_partition_id()
    )
    return salted_df.join(salted_lookup.drop(SALTS, ROW_COUNT), [key, SALT], how).drop(
        SALT
    )


def _with_salts(
    df: DataFrame, lookup: DataFrame, key: str, rows_per_salt: int, salt_source: Column
) -> tuple[DataFrame, DataFrame]:
    """Assign each hot key one salt per ``rows_per_salt`` rows, and replicate its lookup row for each salt.

    The integer expression ``salt_source`` determines each row's salt. Null keys never match, but are salted as well.
    """
    salt_counts = lookup.withColumn(
        SALTS, F.greatest(F.ceil(F.col(ROW_COUNT) / rows_per_salt), F.lit(1))
    )
    hot_keys = salt_counts.filter(F.col(SALTS) > 1).select(key, SALTS)
    salted_lookup = salt_counts.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.col(SALTS) - 1))
    )

    salt = F.when(F.col(key).isNull(), salt_source).otherwise(
        F.pmod(salt_source, F.coalesce(SALTS, F.lit(1)))
    )
    return (
        df.join(F.broadcast(hot_keys), key, "left").withColumn(SALT, salt).drop(SALTS),
        salted_lookup,
    )
