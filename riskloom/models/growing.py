"""Executor-side code for parallel tree training: Spark ML's regression trees, implemented in NumPy on binned data.

A *block* is a matrix with one row of bin indices per feature, a final row of labels, and one column per sample. This
module is pickled by value and shipped with the tasks, so it must not import anything else from the package.
"""

from __future__ import annotations

import io
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = -1
# A tree has one array per field. Nodes are in level order, so the children of split k are nodes 2k + 1 and 2k + 2.
Tree = dict[str, np.ndarray]
TREE_FIELDS = ("input_no", "last_left_bin", "cover", "leaf_value", "rows")

# A gain below _NO_GAIN, or an improvement by less than a factor of _TIE, is treated as floating-point noise.
_NO_GAIN, _TIE = 1e-18, 1 + 1e-9
# Adjacent features are aggregated in one pass as long as their bin combinations average at least this many samples.
_ROWS_PER_COMBINATION = 128


def to_bytes(array: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), array)
    return buffer.getvalue()


def from_bytes(scalar: pa.Scalar) -> np.ndarray:
    return np.load(io.BytesIO(scalar.as_py()))


def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition of bin indices and labels into a single ``block``."""
    if arrays := [
        np.stack([column.to_numpy() for column in batch.columns])
        for batch in batches
        if len(batch)
    ]:
        block = np.hstack(arrays)
        yield pa.record_batch(
            {"block": [to_bytes(block.astype(np.min_scalar_type(int(block.max()))))]}
        )


def left_children(tree: Tree) -> np.ndarray:
    is_split = tree["input_no"] != LEAF
    return np.where(is_split, 2 * np.cumsum(is_split) - 1, LEAF)


def predict_pruned(
    tree: Tree, block: np.ndarray, pruning_params: Sequence[tuple[int, int]]
) -> Iterator[np.ndarray]:
    """Yield per-sample predictions with the tree pruned to each (max depth, min samples to split) pair."""
    left = left_children(tree)
    num_rows = block.shape[1]
    is_split = left != LEAF
    offsets = tree["input_no"].astype(np.intp) * num_rows
    leaf_ids = np.zeros(num_rows, np.intp)
    rows = np.arange(num_rows)
    node_ids = np.zeros(num_rows, np.intp)
    while len(rows):
        if not (is_active := _take_unchecked(is_split, node_ids)).all():
            leaf_ids[rows], active_indices = node_ids, np.flatnonzero(is_active)
            rows = _take_unchecked(rows, active_indices)
            node_ids = _take_unchecked(node_ids, active_indices)
        node_ids = _take_unchecked(left, node_ids) + (
            _take_unchecked(block, _take_unchecked(offsets, node_ids) + rows)
            > _take_unchecked(tree["last_left_bin"], node_ids)
        )

    for max_depth, min_split in pruning_params:
        values = tree["leaf_value"].copy()
        level_nodes = np.zeros(1, np.intp)
        depth = 0
        while len(parents := level_nodes[is_split[level_nodes]]):
            pruned = (
                parents
                if depth >= max_depth
                else parents[tree["rows"][parents] < min_split]
            )
            values[left[pruned]] = values[left[pruned] + 1] = values[pruned]
            level_nodes = np.arange(left[parents[0]], left[parents[-1]] + 2)
            depth = depth + 1
        yield _take_unchecked(values, leaf_ids)


class TreeGrower:
    """Trains trees on the samples in the given blocks. Samples are sorted first, so storage order has no effect."""

    def __init__(self, blocks: Sequence[np.ndarray], class_weights: Sequence[float]):
        block = np.hstack(blocks)
        *bins, self._labels = block[:, np.lexsort(block)]
        self._weights = np.take(class_weights, self._labels)
        nonempty_bins = [
            np.flatnonzero(np.bincount(feature_bins)) for feature_bins in bins
        ]
        self._widths = np.array([len(bin_ids) for bin_ids in nonempty_bins])
        self._ranks = np.stack(
            [
                np.searchsorted(*pair).astype(block.dtype)
                for pair in zip(nonempty_bins, bins)
            ]
        )
        # Each split threshold is the midpoint between two consecutive non-empty bins.
        self._last_left_bins = np.zeros((len(bins), self._widths.max()), block.dtype)
        for thresholds, bin_ids in zip(self._last_left_bins, nonempty_bins):
            thresholds[: len(bin_ids) - 1] = (bin_ids[:-1] + bin_ids[1:]) // 2

    def boosted(
        self, trees: int, learning_rate: float, max_depth: int
    ) -> Iterator[Tree]:
        """Yield trees boosted on log loss, in log-odds. As in Spark ML, the first fits the labels with step size 1."""
        signed_labels = 2.0 * self._labels - 1
        sample_counts = np.ones(len(self._labels))
        half_log_odds = np.zeros(len(signed_labels))
        targets = signed_labels
        step_size = 1.0
        for _ in range(trees):
            tree, leaf_ids = self._tree(
                targets, sample_counts, max_depth, _NO_GAIN, self._every_input
            )
            half_log_odds += step_size * _take_unchecked(tree["leaf_value"], leaf_ids)
            yield tree | {"leaf_value": 2 * step_size * tree["leaf_value"]}
            targets = (
                4 * signed_labels / (1 + np.exp(2 * signed_labels * half_log_odds))
            )
            step_size = learning_rate

    def bagged(
        self, tree_ids: Iterable[int], max_depth: int, min_gain: float, seed: int
    ) -> Iterator[Tree]:
        """Yield a random forest tree per ID, each with its own Poisson bootstrap and per-node feature subsampling."""
        for tree_id in tree_ids:
            rng = np.random.default_rng([seed % 2**64, tree_id])
            while not (sample_counts := rng.poisson(size=len(self._labels))).any():
                continue
            yield self._tree(
                self._labels,
                sample_counts,
                max_depth,
                min_gain,
                partial(self._random_inputs, rng),
            )[0]

    def _tree(
        self,
        targets: np.ndarray,
        sample_counts: np.ndarray,
        max_depth: int,
        min_gain: float,
        iter_candidates: Callable[..., Iterator],
    ) -> tuple[Tree, np.ndarray]:
        """Fit a tree, counting each sample ``sample_counts`` times, and return it with each in-bag sample's leaf.

        At each level, ``iter_candidates`` yields the candidate features, one per node, along with the node IDs, bin
        ranks and moments to aggregate into histograms.
        """
        # Store the weight in the real part and the weighted target in the imaginary part to sum both in one pass.
        all_moments = (self._weights * sample_counts).astype(complex)
        np.multiply(all_moments.real, targets, out=all_moments.imag)
        rows, leaf_ids = np.flatnonzero(sample_counts > 0), np.zeros(
            len(sample_counts), np.intp
        )
        moments, node_ids, level_offset, num_nodes, levels = (
            _take_unchecked(all_moments, rows),
            np.zeros(len(rows), np.intp),
            0,
            1,
            [],
        )
        while True:
            best_gains = np.full(num_nodes, min_gain)
            best_inputs = np.full(num_nodes, LEAF)
            best_ranks = np.zeros(num_nodes, self._ranks.dtype)
            for inputs, *histogram_args in (
                iter_candidates(num_nodes, rows, node_ids, moments)
                if len(levels) < max_depth
                else ()
            ):
                gains, split_ranks = _find_best_splits(
                    self._widths[inputs], *histogram_args
                )
                improved = gains > best_gains * _TIE
                best_gains[improved], best_inputs[improved], best_ranks[improved] = (
                    gains[improved],
                    inputs[improved],
                    split_ranks[improved],
                )
            is_split = best_inputs != LEAF
            levels.append(
                (
                    best_inputs.astype(np.int16),
                    self._last_left_bins[best_inputs, best_ranks],
                    level_offset + np.flatnonzero(is_split),
                )
            )
            if not is_split.all():
                leaf_ids[rows] = level_offset + node_ids
                if not is_split.any():
                    break
                active_indices = np.flatnonzero(_take_unchecked(is_split, node_ids))
                rows, node_ids, moments = (
                    _take_unchecked(array, active_indices)
                    for array in (rows, node_ids, moments)
                )
            goes_right = self._ranks_of(best_inputs, rows, node_ids) > _take_unchecked(
                best_ranks, node_ids
            )
            node_ids = _take_unchecked(2 * np.cumsum(is_split) - 2, node_ids)
            node_ids += goes_right
            level_offset = level_offset + num_nodes
            num_nodes = 2 * np.count_nonzero(is_split)

        input_nos, last_left_bins, parents_by_level = zip(*levels)
        tree = {
            "input_no": np.concatenate(input_nos),
            "last_left_bin": np.concatenate(last_left_bins),
        }
        left = left_children(tree)
        node_moments = _sums(leaf_ids, all_moments, len(left))
        node_sizes = np.bincount(leaf_ids, sample_counts, len(left)).astype(np.int32)
        for parents in reversed(parents_by_level):
            for sums in (node_moments, node_sizes):
                sums[parents] = sums[left[parents]] + sums[left[parents] + 1]
        return (
            tree
            | {
                "cover": node_moments.real.copy(),
                "leaf_value": node_moments.imag / node_moments.real,
                "rows": node_sizes,
            },
            leaf_ids,
        )

    def _ranks_of(
        self, inputs: np.ndarray, rows: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        flat_indices = _take_unchecked(inputs * len(self._labels), node_ids)
        flat_indices += rows
        return _take_unchecked(self._ranks, flat_indices)

    def _random_inputs(
        self,
        rng: np.random.Generator,
        num_nodes: int,
        rows: np.ndarray,
        node_ids: np.ndarray,
        moments: np.ndarray,
    ) -> Iterator[tuple]:
        shuffled = rng.random((num_nodes, len(self._widths))).argsort().T
        for inputs in shuffled[: math.ceil(math.sqrt(len(shuffled)))]:
            yield inputs, node_ids, self._ranks_of(inputs, rows, node_ids), moments

    def _every_input(
        self,
        num_nodes: int,
        rows: np.ndarray,
        node_ids: np.ndarray,
        moments: np.ndarray,
    ) -> Iterator[tuple]:
        for inputs, combination_ids, first_rows in self._bundles:
            keys = node_ids * len(first_rows)
            keys += (
                combination_ids
                if len(rows) == len(combination_ids)
                else _take_unchecked(combination_ids, rows)
            )
            sums = _sums(keys, moments, num_nodes * len(first_rows)).reshape(
                num_nodes, -1
            )
            cell_nodes, cell_combinations = np.nonzero(has_rows := sums.real > 0)
            sums = sums[has_rows]
            for input_no in inputs:
                yield np.full(num_nodes, input_no), cell_nodes, _take_unchecked(
                    _take_unchecked(self._ranks[input_no], first_rows),
                    cell_combinations,
                ), sums

    @cached_property
    def _bundles(self) -> list[tuple[list[int], np.ndarray, np.ndarray]]:
        """Bundles of adjacent features, with each sample's bin combination ID and each combination's first sample."""
        bundles = []
        for input_no, ranks in enumerate(self._ranks):
            if bundles:
                joint_keys = bundles[-1][1] * self._widths[input_no] + ranks
                _, first_rows, combination_ids = np.unique(
                    joint_keys, return_index=True, return_inverse=True
                )
                if len(first_rows) * _ROWS_PER_COMBINATION <= len(ranks):
                    bundles[-1] = (
                        [*bundles[-1][0], input_no],
                        combination_ids,
                        first_rows,
                    )
                    continue
            bundles.append(
                (
                    [input_no],
                    ranks.astype(np.intp),
                    np.unique(ranks, return_index=True)[1],
                )
            )
        return bundles


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in bounds. NumPy's default mode takes about three times as long."""
    return values.take(indices, mode="wrap")


def _sums(keys: np.ndarray, moments: np.ndarray, num_keys: int) -> np.ndarray:
    np.add.at(sums := np.zeros(num_keys, complex), keys, moments)
    return sums


def _find_best_splits(
    num_bins: np.ndarray, node_ids: np.ndarray, ranks: np.ndarray, moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's maximum variance reduction and the first bin rank achieving it. Ranks up to it go left."""
    offsets = num_bins.cumsum() - num_bins
    keys = _take_unchecked(offsets, node_ids)
    keys += ranks
    histogram = _sums(keys, moments, num_bins.sum())
    nonempty_bins = np.flatnonzero(histogram.real > 0)
    starts = nonempty_bins.searchsorted(offsets)
    ends = nonempty_bins.searchsorted(offsets + num_bins)
    lengths = ends - starts

    prefix_sums = np.concatenate(
        [[0], _take_unchecked(histogram, nonempty_bins)]
    ).cumsum()
    totals = prefix_sums[ends] - prefix_sums[starts]
    left_sums = prefix_sums[1:] - prefix_sums[starts].repeat(lengths)
    weight_products = left_sums.real * (totals.real.repeat(lengths) - left_sums.real)
    weight_products[ends - 1] = np.inf
    gains = (
        left_sums.imag - left_sums.real * (totals.imag / totals.real).repeat(lengths)
    ) ** 2 / weight_products
    best_gains = np.maximum.reduceat(gains, starts)
    best_indices = np.flatnonzero(gains * _TIE >= best_gains.repeat(lengths))
    return (
        best_gains,
        nonempty_bins[best_indices[best_indices.searchsorted(starts)]] - offsets,
    )
