"""Shuffle one record per corpus word without the overhead of one Spark row per word.

Records are the columns of a ``uint64`` matrix with one row per field. Each task serializes the records for a shard into
one compressed block. Spark shuffles the blocks as ordinary rows, so lost blocks are recomputed from lineage as usual.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

BLOCK_SCHEMA = "shard int, kind int, records binary"

_RECORDS_PER_BATCH = 1 << 18
# Blocks with at most this many values are too small for compression to be worth its overhead.
_LOW_CARDINALITY_THRESHOLD = 256
_UINT32_MAX = np.iinfo(np.uint32).max


def to_records(*fields: np.ndarray) -> np.ndarray:
    """Stack fields into a record matrix. Doubles and signed integers keep their bits, so a ``view`` restores them."""
    return np.stack(
        [
            field.view(np.uint64) if field.dtype == float else field.astype(np.uint64)
            for field in fields
        ]
    )


def group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize the keys. Return each record's group id and the index of one representative record per group."""
    group_ids, unique_keys = pd.factorize(keys)
    representatives = np.empty(len(unique_keys), np.int64)
    representatives[group_ids] = np.arange(len(keys))
    return group_ids, representatives


def serialize_records(records: np.ndarray) -> bytes:
    """Encode a block. Small values are byte-shuffled to compress well; hashes do not compress and are appended last."""
    header = records.shape[1].to_bytes(4) + bytes([len(records)])
    if records.size <= _LOW_CARDINALITY_THRESHOLD:
        return header + records.tobytes()
    is_wide = records >= _UINT32_MAX
    narrow = np.where(is_wide, 0, records + 1).astype("<u4", order="C")
    byte_planes = (
        narrow.view(np.uint8)
        .reshape(len(records), -1, 4)
        .transpose(0, 2, 1)
        .reshape(4 * len(records), -1)
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [header]
    for values in (*byte_planes, records[is_wide]):
        parts += [
            compressor.compress(values.tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, compressor.flush()])


def deserialize_records(block: bytes) -> np.ndarray:
    num_records = int.from_bytes(block[:4])
    num_fields = block[4]
    if num_fields * num_records <= _LOW_CARDINALITY_THRESHOLD:
        return np.frombuffer(block[5:], np.uint64).reshape(num_fields, num_records)
    data = zstandard.ZstdDecompressor().decompressobj().decompress(block[5:])
    byte_planes = np.frombuffer(data, np.uint8, 4 * num_fields * num_records).reshape(
        num_fields, 4, num_records
    )
    narrow = np.stack([byte_planes[:, byte] for byte in range(4)], axis=-1).view("<u4")[
        ..., 0
    ]
    records = (narrow - 1).astype(np.uint64)
    records[narrow == 0] = np.frombuffer(data, np.uint64, offset=byte_planes.size)
    return records


def _blocks(
    shards: Sequence[int], kind: int, parts: Sequence[np.ndarray]
) -> pa.RecordBatch:
    serialized = pa.array([serialize_records(part) for part in parts], pa.binary())
    columns = [
        pa.array(shards, pa.int32()),
        pa.array([kind] * len(parts), pa.int32()),
        serialized,
    ]
    return pa.record_batch(columns, ["shard", "kind", "records"])


def to_record_batch(records: np.ndarray, names: Sequence[str]) -> pa.RecordBatch:
    """Convert records to an Arrow batch with one ``long`` column per field."""
    return pa.record_batch(
        [np.ascontiguousarray(field).view(np.int64) for field in records], list(names)
    )


class ShardReader:
    """Reads the blocks received by one shard. Block kinds must be read in ascending order."""

    def __init__(self, batches: Iterable[pa.RecordBatch]):
        self._blocks = (block for batch in batches for block in zip(*batch.columns))
        self._next = next(self._blocks, None)
        self.shard: int | None = self._next[0].as_py() if self._next else None

    @property
    def next_kind(self) -> int | None:
        return self._next[1].as_py() if self._next else None

    def stream(self, kind: int) -> Iterator[np.ndarray]:
        """Yield the records of one kind in batches of bounded size."""
        while self.next_kind == kind:
            parts, num_buffered = [], 0
            while self.next_kind == kind and num_buffered < _RECORDS_PER_BATCH:
                parts.append(deserialize_records(self._next[2].as_py()))
                num_buffered += parts[-1].shape[1]
                self._next = next(self._blocks, None)
            yield np.hstack(parts)

    def whole(self, kind: int, num_fields: int) -> np.ndarray:
        return np.hstack([np.empty((num_fields, 0), np.uint64), *self.stream(kind)])

    def keep(self, kind: int, records: np.ndarray) -> pa.RecordBatch:
        """Build blocks assigned to this shard, to be persisted and passed to a later exchange as ``resident``."""
        parts = [
            records[:, start : start + _RECORDS_PER_BATCH]
            for start in range(0, records.shape[1], _RECORDS_PER_BATCH)
        ]
        return _blocks([self.shard] * len(parts), kind, parts)


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions records across ``shards`` tasks.

    Blocks would shrink to single records if every task wrote to millions of shards, so a task writes to at most
    ``fan_out`` of them. With more shards, records take several shuffles, each resolving one digit of the shard id.
    """

    shards: int
    fan_out: int = 1024

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.shards)) >> 32

    def send(
        self, kind: int, records: np.ndarray, hashes: np.ndarray
    ) -> pa.RecordBatch:
        """Build the blocks that route each record to the shard for its hash. Must be called inside a Spark task."""
        return self._forward(kind, records, self.shard_of(hashes), self._strides()[0])

    def receive(
        self,
        blocks: DataFrame,
        process_shard: Callable[[ShardReader], Iterator[pa.RecordBatch]],
        schema: str = BLOCK_SCHEMA,
        resident: DataFrame | None = None,
    ) -> DataFrame:
        """Shuffle and run ``process_shard`` once for each shard that has data in ``blocks`` or ``resident``."""
        for stride in self._strides()[1:]:
            blocks = self._deliver(blocks, partial(self._relay, stride), BLOCK_SCHEMA)
        return self._deliver(
            blocks if resident is None else blocks.unionByName(resident),
            process_shard,
            schema,
        )

    def _deliver(
        self,
        blocks: DataFrame,
        process_shard: Callable[[ShardReader], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (reader := ShardReader(batches)).shard is not None:
                yield from process_shard(reader)

        return (
            blocks.repartitionById(self.shards, "shard")
            .sortWithinPartitions("kind")
            .mapInArrow(process_partition, schema)
        )

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.shards:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _relay(self, stride: int, reader: ShardReader) -> Iterator[pa.RecordBatch]:
        while (kind := reader.next_kind) is not None:
            for records in reader.stream(kind):
                yield self._forward(kind, records[:-1], records[-1], stride)

    def _forward(
        self, kind: int, records: np.ndarray, shards: np.ndarray, stride: int
    ) -> pa.RecordBatch:
        """Route each record to a shard in the range of ``stride`` shards that contains its destination."""
        digits = (shards // stride % self.fan_out).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        block_starts = np.flatnonzero(np.diff(digits[order], prepend=-1))
        payload = records if stride == 1 else np.vstack([records, shards])
        partition_id = TaskContext.get().partitionId()
        range_starts = (shards[order[block_starts]] // stride * stride).tolist()
        targets = [
            start + partition_id % min(stride, self.shards - start)
            for start in range_starts
        ]
        return _blocks(
            targets,
            kind,
            np.split(payload.take(order, axis=1), block_starts, axis=1)[1:],
        )
