"""Train many trees in one Spark job by parallelizing over independent fits instead of rows.

Spark ML partitions the rows and runs a job for every level of every boosted tree, about 9,000 jobs per hyperparameter
search. When the binned data is small enough to broadcast, each task can train its trees end to end.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import LABEL
from riskloom.models.growing import (
    LEAF,
    TREE_FIELDS,
    TreeGrower,
    Tree,
    predict_pruned,
    from_bytes,
    left_children,
    pack_partition,
    to_bytes,
)
from riskloom.models.model import NODE_SCHEMA
from riskloom.operators.scoring import MODEL_ID, PROBABILITY

_ROWS_PER_BLOCK = 100_000
# Probabilities rounded to multiples of this sum exactly, so the order in which trees are read cannot break a tie.
_PROBABILITY_RESOLUTION = 2.0**-40
_TREE_SCHEMA = ", ".join(
    ["fit_no bigint", "tree_no bigint", *(f"{name} binary" for name in TREE_FIELDS)]
)
_NODE_TABLE_SCHEMA = NODE_SCHEMA.append(pa.field("rows", pa.int32()))


def partition_into_blocks(binned_df: DataFrame, num_rows: int) -> DataFrame:
    """Pack roughly ``num_rows`` rows of bin indices and labels into one ``block`` of bounded size per partition."""
    return binned_df.repartition(
        max(1, math.ceil(num_rows / _ROWS_PER_BLOCK))
    ).mapInArrow(pack_partition, "block binary")


def grow_trees(
    blocks_df: DataFrame,
    class_weights: Sequence[float],
    method: Callable[..., Iterator[Tree]],
    fit_args: Sequence[tuple],
) -> DataFrame:
    """Run a ``method`` of ``TreeGrower`` in one task per argument tuple in ``fit_args``, returning one row per tree."""

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fit_no, serialized_blocks in zip(
                batch["id"].to_pylist(), batch["blocks"]
            ):
                grower = TreeGrower(
                    [from_bytes(block) for block in serialized_blocks], class_weights
                )
                for tree_no, tree in enumerate(method(grower, *fit_args[fit_no])):
                    fields = {name: [to_bytes(tree[name])] for name in TREE_FIELDS}
                    yield pa.record_batch(
                        {"fit_no": [fit_no], "tree_no": [tree_no], **fields}
                    )

    tasks_df = blocks_df.sparkSession.range(len(fit_args), numPartitions=len(fit_args))
    broadcast_df = F.broadcast(blocks_df.agg(F.collect_list("block").alias("blocks")))
    return tasks_df.crossJoin(broadcast_df).mapInArrow(fit_partition, _TREE_SCHEMA)


def score_forests(
    trees: DataFrame, blocks_df: DataFrame, forests: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Return ``model_id``, label and ``probability`` for each combination of forest and row in the blocks.

    Each forest is a (tree count, max depth, min split) tuple that selects and prunes a prefix of the stored ``trees``.
    Trees are streamed against each block, so no process holds a whole forest in memory, and each row traverses a tree
    only once for all forests.
    """
    fields = [name for name in TREE_FIELDS if name in trees.columns]

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_cache, sums, tree_counts = {}, {}, Counter()
        for batch in batches:
            for row, (block_no, tree_no) in enumerate(
                zip(batch["block_no"].to_pylist(), batch["tree_no"].to_pylist())
            ):
                if block_no not in block_cache:
                    block_cache[block_no] = from_bytes(batch["block"][row])
                    sums[block_no] = np.zeros(
                        (len(forests), block_cache[block_no].shape[1])
                    )
                pruning_params = {
                    model_id: params
                    for model_id, (num_trees, *params) in enumerate(forests)
                    if tree_no < num_trees
                }
                tree = {name: from_bytes(batch[name][row]) for name in fields}
                tree["leaf_value"] = (
                    np.rint(tree["leaf_value"] / _PROBABILITY_RESOLUTION)
                    * _PROBABILITY_RESOLUTION
                )
                for model_id, predictions in zip(
                    pruning_params,
                    predict_pruned(
                        tree, block_cache[block_no], list(pruning_params.values())
                    ),
                ):
                    sums[block_no][model_id] += predictions
                    tree_counts[block_no, model_id] += 1
        for block_no, block in block_cache.items():
            for model_id, (num_trees, *_) in enumerate(forests):
                if tree_counts[block_no, model_id] != num_trees:
                    raise RuntimeError(
                        f"a block of rows met {tree_counts[block_no, model_id]} of a forest's {num_trees} trees"
                    )
                model_ids = np.full(block.shape[1], model_id)
                labels = block[-1].astype(np.int32)
                yield pa.record_batch(
                    {
                        MODEL_ID: model_ids,
                        LABEL: labels,
                        PROBABILITY: sums[block_no][model_id] / num_trees,
                    }
                )

    indexed_blocks_df = blocks_df.withColumn(
        "block_no", F.monotonically_increasing_id()
    )
    pairs_df = trees.coalesce(1).crossJoin(
        indexed_blocks_df.hint("shuffle_replicate_nl")
    )
    return pairs_df.mapInArrow(
        score_partition, f"{MODEL_ID} bigint, {LABEL} int, {PROBABILITY} double"
    )


def build_node_table(
    trees: pa.Table, bin_edges: Mapping[str, Sequence[float]]
) -> pa.Table:
    """Convert ``grow_trees`` output to an ordered node table, with thresholds in the original feature units."""
    feature_names = pa.array(list(bin_edges))
    thresholds = np.concatenate(list(bin_edges.values()), dtype=float)
    offsets = np.cumsum([0, *map(len, bin_edges.values())])
    trees, node_tables = (
        trees.sort_by([("fit_no", "ascending"), ("tree_no", "ascending")]),
        [],
    )
    for tree_no in range(len(trees)):
        tree = {name: from_bytes(trees[name][tree_no]) for name in TREE_FIELDS}
        left = left_children(tree)
        node_columns = {
            "tree_no": np.full(len(left), tree_no),
            "node_no": np.arange(len(left)),
            "feature": feature_names.take(
                pa.array(tree["input_no"], mask=left == LEAF)
            ),
            "threshold": thresholds.take(
                offsets[tree["input_no"]] + tree["last_left_bin"], mode="clip"
            ),
            "left_no": left,
            "right_no": left + (left != LEAF),
        }
        node_tables.append(pa.table(tree | node_columns, schema=_NODE_TABLE_SCHEMA))
    return pa.concat_tables(node_tables).combine_chunks()
