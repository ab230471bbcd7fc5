"""Spark execution helpers for size limits, partitioning, checkpointing, caching and concurrent jobs."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources.files import HadoopPath, scratch_area

ROWS_PER_TASK_KEY = "spark.riskloom.rowsPerTask"
BROADCAST_BYTES_KEY = "spark.riskloom.broadcastBytes"
MODEL_BYTES_KEY = "spark.riskloom.modelBytes"
MAX_HOT_GROUPS = 1 << 18

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

Item = TypeVar("Item")
Result = TypeVar("Result")


def group_row_limit(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a skewed group must be split. At most ``MAX_HOT_GROUPS`` can exceed it."""
    return max(
        int(spark.conf.get(ROWS_PER_TASK_KEY, "100000")), total_rows // MAX_HOT_GROUPS
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def require_broadcastable(spark: SparkSession, size: int, what: str) -> None:
    """Raise ``ValueError`` if a fitted artifact of ``size`` bytes is too large to broadcast."""
    if size > (limit := int(spark.conf.get(MODEL_BYTES_KEY, str(1 << 30)))):
        raise ValueError(
            f"{what} would take {size} bytes on every executor, but {MODEL_BYTES_KEY} is {limit}"
        )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where that is unset, the folder lies in the scratch area of the session's default file system and lasts as long as
    the application. A cluster whose default is each machine's own disk must have the setting.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir
            and HadoopPath(spark, configured_dir).holds(HadoopPath(spark, current_dir))
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        temp_dir = scratch_area(spark) / f"riskloom-{uuid.uuid4().hex}"
        if temp_dir.path.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(temp_dir.path)
        temp_dir.remove_at_exit()
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temp_shared_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory path on shared storage and delete it when the context exits."""
    path = new_shared_path(spark, purpose)
    try:
        yield path
    finally:
        HadoopPath(spark, path).remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it is not recomputed and survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_columnar(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. Transaction-level data benefits from its compression and column pruning."""
    spark = frame.sparkSession
    path = new_shared_path(frame.sparkSession, "rows")
    frame.write.parquet(path)
    HadoopPath(spark, path).remove_at_exit()
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


@contextmanager
def pinned_file_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits identical across repeated scans in this context, even if the cluster's core count changes."""
    if spark.conf.get(_MIN_PARTITIONS_KEY, None):
        yield
        return
    spark.conf.set(_MIN_PARTITIONS_KEY, parallelism(spark))
    try:
        yield
    finally:
        spark.conf.unset(_MIN_PARTITIONS_KEY)


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work. Inputs with enough partitions are not shuffled."""
    cores = parallelism(df.sparkSession)
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def materialize_for_iteration(
    frame: DataFrame, rows: int, rows_per_task: int
) -> DataFrame:
    """Materialize a DataFrame of known, bounded size for an iterative algorithm.

    Spark seeds its random number generators per partition. The partition count therefore depends only on data size,
    and rows are hash-partitioned and sorted by all columns, making seeded algorithms reproducible on any cluster.
    """
    num_partitions = max(1, math.ceil(rows / rows_per_task))
    return materialize(
        frame.repartition(num_partitions, *frame.columns).sortWithinPartitions(
            *frame.columns
        )
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python values, using Arrow to avoid starting Python workers to read it."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_lookup_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Like ``create_local_df``, with a broadcast join hint. Use only for lookups that do not grow with the data."""
    return F.broadcast(create_local_df(spark, rows, schema).coalesce(1))


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 10,
) -> list[Result]:
    """Run ``action`` on each item in a thread pool and return the results in input order.

    On failure, items that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
