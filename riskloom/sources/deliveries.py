"""Ingestion of CSV deliveries from a landing directory into a table of parsed lines.

A *delivery* is a top-level entry in the landing directory: either one CSV file, or a Spark-style directory of part
files that each have a header. Fields never contain line breaks, so files of any size are splittable.

Spark ignores files whose names start with ``_`` or ``.``. Such a delivery must be stored under its ``landing_name``
and is reported under its original name. If it is left hidden, the job fails rather than silently dropping data.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from riskloom.errors import ConsistencyError
from riskloom.functions.money import exact_sum
from riskloom.operators.ingest import ACCEPTED, REJECTIONS, STATUS, parse_lines
from riskloom.runtime import broadcast_limit, materialize, pinned_file_splits
from riskloom.sources.files import HadoopPath
from riskloom.sources.schemas import BIGINT, DELIVERED_TRANSACTIONS, TEXT, build_schema
from riskloom.sources.tables import read_if_present

LOADED_LINES = build_schema(
    build_schema(line_id=BIGINT, file_name=TEXT, line_no=BIGINT, line_text=TEXT),
    DELIVERED_TRANSACTIONS,
    status=TEXT,
)

_SCHEME_AND_HOST = r"^[^/]*:(//[^/]*)?"
_UNSAFE_NAME = r"^[_.~]|[:\\*?\[\]{}]|\._COPYING_$"
_ESCAPED_NAME = "^~((?:[0-9a-f]{2})+)$"
# Markers, checksums and incomplete uploads, which are intentionally hidden.
_METADATA_FILE_PATTERN = (
    r"_(SUCCESS|temporary|spark_metadata|started_.*|committed_.*)|.*\.(crc|tmp)"
)


def landing_name(name: str) -> str:
    """Escape a delivery name as ``~`` plus its hex-encoded bytes if it is unsafe for Spark's file listing."""
    return f"~{name.encode().hex()}" if re.search(_UNSAFE_NAME, name) else name


def require_no_hidden_data(spark: SparkSession, landing: str) -> int:
    """Raise if the file system lists hidden data that Spark would skip. Return the number of bytes to be read."""
    landing_dir = HadoopPath(spark, landing)
    hidden = [(entry, entry.size()) for entry in landing_dir.hidden()]
    if skipped := [
        entry.path
        for entry, size in hidden
        if size and not re.fullmatch(_METADATA_FILE_PATTERN, entry.name)
    ]:
        raise ConsistencyError(
            f"Spark cannot read the hidden deliveries {skipped}; give each its landing_name"
        )
    return landing_dir.size() - sum(size for _, size in hidden)


def scan_text(reader: DataFrameReader | DataStreamReader, landing: str) -> DataFrame:
    """Read all delivery lines as a batch or streaming DataFrame, with source file and split metadata."""
    text_df = (
        reader.schema(build_schema(value=TEXT))
        .option("recursiveFileLookup", "true")
        .text(landing)
    )
    return text_df.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_size").alias("_file_bytes"),
        F.col("value").alias("line_text"),
    )


def _delivery_name(path: Column, landing: HadoopPath) -> Column:
    """Return the unescaped first path segment below ``landing``, or the file name if ``landing`` is the file itself."""
    depth = re.sub(_SCHEME_AND_HOST, "", landing.path).rstrip("/").count("/")
    segments = F.split(F.regexp_replace(path, _SCHEME_AND_HOST, ""), "/")
    segment = F.coalesce(F.get(segments, depth + 1), F.element_at(segments, -1))
    name = F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))
    unescaped = F.unhex(F.regexp_extract(name, _ESCAPED_NAME, 1)).cast("string")
    return F.when(name.rlike(_ESCAPED_NAME), unescaped).otherwise(name)


def _summarize_splits(sequenced: DataFrame) -> DataFrame:
    """Return each file split's first sequence number, total line count and count of non-empty, non-header lines."""
    is_non_empty = F.col("line_text") != ""
    is_first_split = F.col("_split") == 0
    header_count = (is_first_split & F.min_by(is_non_empty, "_sequence")).cast("int")
    return sequenced.groupBy("_path", "_file_bytes", "_split").agg(
        F.min("_sequence").alias("first"),
        F.count("*").alias("lines"),
        (F.count_if(is_non_empty) - header_count).alias("data_lines"),
    )


def _numbered(sequenced: DataFrame, splits: DataFrame, landing: str) -> DataFrame:
    """Assign ``file_name`` and ``line_no`` to each line without sorting the lines.

    Sequence numbers are consecutive within a split, so line numbers can be derived from the split's first sequence
    number and the cumulative line count of the file's preceding splits.
    """
    spark = sequenced.sparkSession
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("_path").orderBy("_split")
    ) - F.col("lines")
    offsets = splits.select(
        "_path",
        "_split",
        _delivery_name(F.col("_path"), HadoopPath(spark, landing)).alias("file_name"),
        (preceding_line_count - F.col("first") + 1).alias("_shift"),
    )
    size = splits.agg(F.sum(2 * F.octet_length("_path") + 64)).first()[0] or 0
    joined_df = sequenced.join(
        F.broadcast(offsets) if size <= broadcast_limit(spark) else offsets,
        ["_path", "_split"],
    )
    return joined_df.select(
        "file_name",
        (F.col("_sequence") + F.col("_shift")).alias("line_no"),
        "line_text",
    )


class LoadedLines:
    """A table of ingested lines partitioned by ``status``, holding accepted records and quarantined lines.

    Both come from a single write, so each line is parsed once and the two stay consistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def store_lines(self, lines_df: DataFrame) -> None:
        """Parse rows of ``file_name``, ``line_no``, ``line_text`` and optional ``line_id``, and overwrite the table."""
        quarantined_text = F.when(F.col(STATUS) != ACCEPTED, F.col("line_text"))
        parsed_df = parse_lines(lines_df).withColumns(
            {"line_no": F.col("line_no").cast("bigint"), "line_text": quarantined_text}
        )
        parsed_df.write.option("partitionOverwriteMode", "static").parquet(
            self._path, "overwrite", STATUS
        )

    def load(self, landing: str) -> dict[str, int]:
        """Run ``store_text`` on a whole landing directory, reconciling its size with that of the files read."""
        return self.store_text(
            scan_text(self._spark.read, landing),
            landing,
            require_no_hidden_data(self._spark, landing),
        )

    def store_text(
        self, text: DataFrame, landing: str, expected_bytes: int | None = None
    ) -> dict[str, int]:
        """Overwrite the table from ``scan_text`` output, verify that no lines were lost and return counts by status."""
        sequenced = text.withColumn("_sequence", F.monotonically_increasing_id())
        # The files are scanned twice rather than cached, so both scans must assign the same sequence numbers.
        with pinned_file_splits(text.sparkSession):
            splits = materialize(_summarize_splits(sequenced))
            file_bytes = F.when(F.col("_split") == 0, F.col("_file_bytes"))
            lines_read, bytes_read = (
                total or 0
                for total in splits.agg(F.sum("data_lines"), F.sum(file_bytes)).first()
            )
            if expected_bytes not in (None, bytes_read):
                raise ConsistencyError(
                    f"{landing} holds {expected_bytes} bytes, but the files read hold {bytes_read}"
                )
            self.store_lines(_numbered(sequenced, splits, landing))
        status_counts = dict(self.all().groupBy(STATUS).count().collect())
        if sum(status_counts.values()) != lines_read:
            raise ConsistencyError(
                f"read {lines_read} data lines from {landing} but stored {status_counts}"
            )
        return status_counts

    def all(self) -> DataFrame:
        return read_if_present(self._spark, self._path, LOADED_LINES)

    def records(self) -> DataFrame:
        """Return the accepted records with their delivery name."""
        return (
            self.all()
            .filter(F.col(STATUS) == ACCEPTED)
            .select("file_name", *DELIVERED_TRANSACTIONS.names)
        )

    def quarantine(self) -> DataFrame:
        rejected_df = self.all().filter(F.col(STATUS) != ACCEPTED)
        return rejected_df.select(
            "file_name", "line_no", "line_text", F.col(STATUS).alias("reason")
        )

    def receipts(self) -> DataFrame:
        """Return each delivery's line counts by status and the total amount of its accepted records."""
        counts = [
            F.count_if(F.col(STATUS) == status).alias(status)
            for status in (ACCEPTED, *REJECTIONS)
        ]
        return (
            self.all()
            .groupBy("file_name")
            .agg(*counts, exact_sum("amount").alias("total_amount"))
        )
