"""Crash-safe updates for tables that are both the source and the target of a write.

Each change is fully staged before any data visible to readers is modified. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.runtime import cached, create_local_df
from riskloom.sources.files import HadoopPath

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

MAX_SEGMENTS = 8

_COMPLETE = "_COMPLETE"


class WriteAheadLog:
    """Stages changes in ``<path>.journal`` until they are applied by ``publish``, which must be idempotent."""

    def __init__(
        self, spark: SparkSession, path: str, publish: Callable[[DataFrame], None]
    ):
        self._spark, self._publish = spark, publish
        journal_dir = HadoopPath(spark, f"{path.rstrip('/')}.journal")
        self._pending = journal_dir / "pending"
        self._applied = journal_dir / "applied"

    def recover(self) -> None:
        """Replay fully staged changes that are not yet applied. Call this before reading the table for an update."""
        for change_id in self._pending.names():
            if (self._pending / change_id / _COMPLETE).exists() and not (
                self._applied / change_id
            ).exists():
                self._publish(
                    self._spark.read.parquet((self._pending / change_id).path)
                )
                (self._applied / change_id).touch()

    def commit(self, rows: DataFrame) -> None:
        """Stage and publish ``rows``, which may be derived from the target table."""
        staging_dir = self._pending / uuid.uuid4().hex
        rows.write.parquet(staging_dir.path)
        (staging_dir / _COMPLETE).touch()
        self.recover()
        staging_dir.remove()


class SnapshotTable:
    """A table replaced by writing a new snapshot once to a staging directory and swapping it in with two renames.

    The old snapshot moves to ``<path>.versions/previous`` and is retained until the table's owner deletes it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._live = HadoopPath(spark, path)
        versions_dir = HadoopPath(spark, f"{path.rstrip('/')}.versions")
        self._drafts = versions_dir / "drafts"
        self._next = versions_dir / "next"
        self._previous = versions_dir / "previous"

    def replace(self, write_snapshot: Callable[[str], None]) -> None:
        """Call ``write_snapshot`` with a staging path and swap in the result. The callback may read the live table."""
        staging_dir = self._drafts / uuid.uuid4().hex
        write_snapshot(staging_dir.path)
        staging_dir.move_to(self._next)
        self.recover()

    def recover(self) -> None:
        """Complete an interrupted swap. Call this before reading or rewriting the table."""
        if self._next.exists():
            if self._live.exists():
                self._live.move_to(self._previous / uuid.uuid4().hex)
            self._next.move_to(self._live)


@dataclass(frozen=True)
class _Manifest:
    """The active segment slots of a ``KeyedTable``, oldest first, and the IDs of the changes already applied."""

    slots: Sequence[int] = ()
    changes: Sequence[str] = ()


class KeyedTable:
    """A merge-on-read table of Parquet segments that exposes the latest row for each key.

    An upsert writes only the changed rows to a new segment and commits a numbered manifest of the active segments.
    Above ``MAX_SEGMENTS``, size-tiered compaction merges the newest segments, including older ones only if they are not
    much larger, so write amplification is logarithmic. Slots freed by compaction are reused.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self._spark = spark
        self._folder = HadoopPath(spark, path)
        self._schema = schema
        self._key = key

    def read(self) -> DataFrame:
        return self._current(self._latest()[1].slots)

    def upsert(
        self,
        updates_df: DataFrame,
        change_id: str | None = None,
        merge: MergeFunction | None = None,
    ) -> None:
        """Insert or replace rows by key, or combine them with existing rows using ``merge(existing_df, updates_df)``.

        Passing a ``change_id`` makes the upsert idempotent: each ID is applied only once.
        """
        number, manifest = self._latest()
        if change_id in manifest.changes:
            return
        base_manifest = _Manifest(
            manifest.slots,
            manifest.changes if change_id is None else [*manifest.changes, change_id],
        )
        if merge is None:
            manifest = self._commit(
                number + 1, base_manifest, updates_df, manifest.slots
            )
        else:
            with cached(updates_df.to(self._schema)) as cached_updates_df:
                merged_df = merge(
                    self._current(manifest.slots, only=cached_updates_df),
                    cached_updates_df,
                )
                manifest = self._commit(
                    number + 1, base_manifest, merged_df, manifest.slots
                )
        if len(manifest.slots) > MAX_SEGMENTS:
            self._compact(number + 2, manifest)

    def _compact(self, number: int, version: _Manifest) -> None:
        sizes = [self._slot(slot).size() for slot in version.slots]
        start = len(version.slots) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted_df = self._current(version.slots[start:])
        self._commit(
            number,
            _Manifest(version.slots[:start], version.changes),
            compacted_df,
            version.slots,
        )

    def _commit(
        self,
        number: int,
        base_manifest: _Manifest,
        rows: DataFrame,
        active_slots: Sequence[int],
    ) -> _Manifest:
        """Write ``rows`` to a free slot, rebalanced by size, and commit ``base_manifest`` plus the new segment."""
        slot = next(candidate for candidate in count() if candidate not in active_slots)
        rows.to(self._schema).hint("rebalance").write.parquet(
            self._slot(slot).path, "overwrite"
        )
        manifest = _Manifest([*base_manifest.slots, slot], base_manifest.changes)
        self._manifest(number).create_text(json.dumps(asdict(manifest)))
        return manifest

    def _current(
        self, slots: Sequence[int], only: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key in the given segments, optionally restricted to the keys in ``only``."""
        if not slots:
            return create_local_df(self._spark, [], self._schema)
        segments = [
            self._spark.read.schema(self._schema).parquet(self._slot(slot).path)
            for slot in reversed(slots)
        ]
        df = reduce(
            DataFrame.union,
            (
                segment.withColumn("_age", F.lit(age))
                for age, segment in enumerate(segments)
            ),
        )
        if only is not None:
            keys_df = only.select(F.col(self._key).alias("_wanted"))
            df = df.join(
                keys_df, F.col(self._key).eqNullSafe(F.col("_wanted")), "left_semi"
            )
        if len(segments) == 1:
            return df.drop("_age")
        latest_row = F.min_by(F.struct(*self._schema.names), "_age")
        return df.groupBy(self._key).agg(latest_row.alias("_row")).select("_row.*")

    def _latest(self) -> tuple[int, _Manifest]:
        """Return the latest manifest number and manifest.

        Manifest numbers are contiguous, so a binary search avoids listing the directory.
        """
        number = bisect_left(
            range(1, 1 << 32),
            True,
            key=lambda candidate: not self._manifest(candidate).exists(),
        )
        return number, (
            _Manifest(**json.loads(self._manifest(number).read_text()))
            if number
            else _Manifest()
        )

    def _manifest(self, number: int) -> HadoopPath:
        return self._folder / f"manifests/{number}.json"

    def _slot(self, slot: int) -> HadoopPath:
        return self._folder / f"segments/{slot}"
