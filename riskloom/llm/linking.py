"""Cluster near duplicates by shared hash keys, without materializing all pairs in a cluster.

Exact duplicates are reduced to one representative. Representatives that share keys are packed into blocks of bounded
size, so a large group spans many blocks. Each pair of blocks that share a key forms a tile, which one task compares. A
tile returns one row per item rather than per edge: its edge count in the tile and the smallest id reachable there.

The members of a large group that are very close to its leader form its *core*. The triangle inequality guarantees that
they match each other, so no tile compares them, and a dense cluster is processed in linear time.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.exchange import (
    BLOCK_SCHEMA,
    Exchange,
    ShardReader,
    to_record_batch,
    group,
)
from riskloom.llm.tables import (
    checkpoint_table,
    checkpoint_id_table,
    compute_num_partitions,
    with_group_aggregates,
)
from riskloom.llm.texts import combine_hashes

Comparison = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]

_KEYS_PER_TASK = 1_000_000
_ITEMS_PER_BLOCK = 512
_SIZE_PER_BLOCK = 1 << 19
_KEYS = 0


def assign_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Checkpoint ``id`` and ``size`` with each ``digest``'s smallest id (``original``) and row count (``copies``)."""
    aggregates = F.min("id").alias("original"), F.count("*").alias("copies")
    return checkpoint_id_table(
        with_group_aggregates(checkpoint_table(profiles), "digest", *aggregates).drop(
            "digest"
        )
    )


def find_shared_keys(
    items: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    estimated_records: float,
    exact_duplicates: DataFrame,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Checkpoint the keys that occur more than once, as rows of ``key``, ``id``, ``extra``, ``size`` and ``copies``.

    ``extract_keys`` yields about ``estimated_records`` records of a key, an id and the ``extra`` fields. Most keys are
    unique and are never materialized as rows, nor are the keys of items other than originals. To avoid skew from hot
    keys, only one record per key and batch is sent to that key's shard.
    """
    exchange = Exchange(
        compute_num_partitions(items.sparkSession, estimated_records, _KEYS_PER_TASK)
    )
    columns = ["key", "id", *extra]

    def send_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in (
            records for batch in batches for records in extract_keys(batch)
        ):
            group_ids, representatives = group(records[0])
            shard_keys = combine_hashes(records[0], records[1])
            shard_keys[representatives] = records[0, representatives]
            yield exchange.send(
                _KEYS,
                np.vstack([records, np.bincount(group_ids)[group_ids] > 1]),
                shard_keys,
            )

    def filter_repeated_keys(reader: ShardReader) -> Iterator[pa.RecordBatch]:
        records = reader.whole(_KEYS, len(columns) + 1)
        group_ids, _ = group(records[0])
        yield to_record_batch(
            records[:-1, (records[-1] == 1) | (np.bincount(group_ids)[group_ids] > 1)],
            columns,
        )

    # Which record is sent to a key's shard depends on row order, so sort to keep task retries deterministic.
    sent = items.sortWithinPartitions("id").mapInArrow(send_keys, BLOCK_SCHEMA)
    repeated_keys = exchange.receive(
        sent, filter_repeated_keys, ", ".join(f"{name} long" for name in columns)
    )
    return checkpoint_id_table(
        repeated_keys.join(
            exact_duplicates.filter("id = original").drop("original"), "id"
        )
    )


def cluster_duplicates(
    items: DataFrame,
    keys: DataFrame,
    exact_duplicates: DataFrame,
    compare: Comparison,
    is_core_match: Comparison,
) -> DataFrame:
    """Return ``id``, ``size``, ``n_links`` and ``component_id`` for every row of ``exact_duplicates``.

    ``keys`` is a checkpointed subset of the ``find_shared_keys`` output. Each pair of items that share one of these
    keys is evaluated exactly once. ``compare`` takes rows of ``items`` and two arrays of row indices, and returns a
    boolean matrix of matching pairs. ``is_core_match`` likewise flags items close enough to a leader to join its core.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile.sort_by("id"), compare)

    blocks = _blocks(items, keys, is_core_match)
    tile_assignments = checkpoint_id_table(
        blocks.select("id", "copies", "block").join(_tile_sides(keys, blocks), "block")
    )
    tiles = items.join(tile_assignments.hint("shuffle_hash"), "id").groupBy(
        "low", "high"
    )
    core_members = with_group_aggregates(
        blocks.filter("core IS NOT NULL"), "core", F.sum("copies").alias("total")
    )
    core_edges = core_members.select("id", "core", F.col("total") - F.col("copies"))
    edges = checkpoint_id_table(
        tiles.applyInArrow(compare_tile, "id long, lower long, links long").union(
            core_edges
        )
    )

    roots = connected_components(edges.filter("lower < id").select("id", "lower"))
    link_stats = edges.select("id", "links").unionByName(
        roots, allowMissingColumns=True
    )
    link_stats = link_stats.groupBy(F.col("id").alias("original")).agg(
        F.sum("links").alias("links"), F.min("root").alias("root")
    )
    return exact_duplicates.join(
        checkpoint_id_table(link_stats), "original", "left"
    ).select(
        "id",
        "size",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "original").alias("component_id"),
    )


def _blocks(items: DataFrame, keys: DataFrame, is_core_match: Comparison) -> DataFrame:
    """Assign each item a ``block``, a nullable ``core`` and a ``leader``, the smallest id that has one of its keys."""

    def find_core_members(block: pa.Table) -> pa.Table:
        is_leader = block["is_leader"].to_numpy()
        members = np.flatnonzero(~is_leader)
        core_members = block.take(
            members[is_core_match(block, np.flatnonzero(is_leader), members)[0]]
        )
        return pa.table({"id": core_members["id"], "core": core_members["leader"]})

    shared_keys = with_group_aggregates(
        keys, "key", F.min("id").alias("first"), F.max("id").alias("last")
    ).filter("first < last")
    leader_assignments = checkpoint_id_table(
        shared_keys.groupBy("id", "size", "copies").agg(F.min("first").alias("leader"))
    )
    blocks = _split(leader_assignments.withColumn("core", F.lit(None).cast("long")))
    oversized_groups = blocks.filter("pieces > 1").select(
        "id", "leader", "block", F.lit(False).alias("is_leader")
    )
    if not oversized_groups.count():
        return blocks
    leaders = oversized_groups.withColumns(
        {"id": F.col("leader"), "is_leader": F.lit(True)}
    ).distinct()
    core_candidates = items.join(
        checkpoint_id_table(oversized_groups.union(leaders)).hint("shuffle_hash"), "id"
    )
    cores = core_candidates.groupBy("leader", "block").applyInArrow(
        find_core_members, "id long, core long"
    )
    return _split(checkpoint_id_table(leader_assignments.join(cores, "id", "left")))


def _split(leader_assignments: DataFrame) -> DataFrame:
    """Put each leader's core and non-core items in separate blocks, hash-splitting oversized ones into ``pieces``."""
    block_fraction = F.greatest(
        F.col("size") / _SIZE_PER_BLOCK, F.lit(1 / _ITEMS_PER_BLOCK)
    )
    groups = leader_assignments.withColumn("crowd", F.xxhash64("leader", "core"))
    sized_groups = with_group_aggregates(
        groups, "crowd", F.ceil(F.sum(block_fraction)).alias("pieces")
    )
    return checkpoint_id_table(
        sized_groups.withColumn(
            "block", F.xxhash64("crowd", F.pmod(F.xxhash64("id"), F.col("pieces")))
        )
    )


def _tile_sides(keys: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return one row per ``block`` of each block pair (``low``, ``high``) that shares a key but not a core."""
    block_keys = checkpoint_id_table(
        keys.join(blocks, "id").select("key", "block", "core").distinct()
    )
    block_pairs = block_keys.toDF("key", "low", "low_core").join(
        block_keys.toDF("key", "high", "high_core"), "key"
    )
    tiles = (
        block_pairs.filter("low <= high AND (low_core = high_core) IS NOT TRUE")
        .select("low", "high")
        .distinct()
    )
    return tiles.withColumn(
        "block", F.explode(F.array_distinct(F.array("low", "high")))
    )


def _find_tile_edges(tile: pa.Table, compare: Comparison) -> pa.Table:
    ids, copies, block, low, high = (
        tile[name].to_numpy() for name in ("id", "copies", "block", "low", "high")
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    matches = compare(tile, left, right)
    rows, columns = np.nonzero(np.triu(matches, 1) if low[0] == high[0] else matches)
    src = np.concatenate([left[rows], right[columns]])
    dst = np.concatenate([right[columns], left[rows]])

    labels = np.arange(len(ids))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    link_counts = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
    return pa.table({"id": ids, "lower": ids[labels], "links": link_counts}).filter(
        link_counts > 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the smallest id in its component, given (``id``, ``lower``) edges.

    Each iteration attaches a vertex to its smallest neighbour's parent and moves its other edges to the parents of
    their endpoints (Liu and Tarjan, 2019). This takes O(log^2 n) iterations at worst, each checkpointed, and no task
    has to hold an entire component.
    """
    while True:
        parents = checkpoint_id_table(
            edges.groupBy("id").agg(F.min("lower").alias("parent"))
        )
        edges_with_parents = edges.join(parents, "id").join(
            parents.toDF("lower", "above"), "lower", "left"
        )
        new_dst = F.coalesce("above", "lower")
        new_src = F.when(F.col("lower") == F.col("parent"), F.col("id")).otherwise(
            F.col("parent")
        )
        updated_edges = edges_with_parents.filter(new_src != new_dst).select(
            F.greatest(new_src, new_dst).alias("id"),
            F.least(new_src, new_dst).alias("lower"),
            ((new_src != F.col("id")) | (new_dst != F.col("lower"))).alias("moved"),
        )
        edges = checkpoint_id_table(
            updated_edges.groupBy("id", "lower").agg(F.max("moved").alias("moved"))
        )
        if not edges.filter("moved").count():
            return edges.select("id", F.col("lower").alias("root"))
