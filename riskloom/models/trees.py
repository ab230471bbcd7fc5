"""Tree ensembles stored as flat arrays, with vectorized evaluation over Arrow batches.

Spark ML can neither load externally trained trees nor explain its own, so prediction and explanation run in NumPy on
the executors. This module is pickled by value with the tasks and must not import anything else from the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = -1

# A root-to-leaf path, as (split node, branch taken) pairs.
Path = tuple[tuple[int, int], ...]

_BITS_PER_BYTE = 8
_QUADRATURE = [
    np.polynomial.legendre.leggauss(num_points) for num_points in range(1, 34)
]


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """An additive tree ensemble, with one array entry per node.

    ``feature`` is a feature index, or ``LEAF``. A row goes to ``children[node, 0]`` if its value is at most the
    threshold, else to ``children[node, 1]``; a leaf is its own child. ``cover`` is the training weight of a node.
    """

    fill_values: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    cover: np.ndarray
    value: np.ndarray

    def thresholds_of(self, feature: int) -> list[float]:
        return np.unique(self.threshold[self.feature == feature]).tolist()

    def expected_value(self) -> float:
        """Return the SHAP base value: the sum of each tree's cover-weighted mean leaf value."""
        leaves = np.flatnonzero(self.feature == LEAF)
        roots = self.roots[np.searchsorted(self.roots, leaves, side="right") - 1]
        return float(
            np.sum(self.value[leaves] * self.cover[leaves] / self.cover[roots])
        )

    def predict(self, *columns: pa.Array) -> pa.Array:
        """Sum the leaf values for each row. Trees are added in a fixed order, so the same leaves give the same sum."""
        inputs = self._filled(columns)
        predictions = np.zeros(inputs.shape[1])
        for root, end in pairwise([*self.roots, len(self.value)]):
            find_leaves = (
                self._test_every_split
                if end - root <= 1 << _BITS_PER_BYTE
                else self._descend
            )
            predictions += self.value[root:end].take(find_leaves(root, inputs))
        return pa.array(predictions)

    def explain(self, *columns: pa.Array) -> pa.Array:
        """Compute exact Shapley values per row and feature, marginalizing unknown features by node cover.

        Like the prediction, Shapley values are additive over leaves. Adjacent leaves share a small set of splits, so
        their contributions are precomputed in a lookup table covering every outcome of those splits.
        """
        inputs = self._filled(columns)
        num_features, num_rows = inputs.shape
        lookup_values = np.zeros((num_rows, num_features))
        direct_values = np.zeros((num_features, num_rows))
        for splits, paths, table in self._leaf_groups:
            decisions = [
                inputs[self.feature[split]] > self.threshold[split] for split in splits
            ]
            if table is None:
                self._add_shapley_values(
                    direct_values, paths, dict(zip(splits, decisions))
                )
            else:
                lookup_values += table.take(_bits_to_int(decisions), axis=0)
        offsets = np.arange(num_rows + 1, dtype=np.int32) * num_features
        return pa.ListArray.from_arrays(
            offsets, (lookup_values + direct_values.T).ravel()
        )

    def _filled(self, columns: Sequence[pa.Array]) -> np.ndarray:
        inputs = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
        return np.where(np.isnan(inputs), self.fill_values[:, None], inputs)

    def _descend(self, root: int, inputs: np.ndarray) -> np.ndarray:
        """Traverse the tree level by level and return each row's leaf index relative to the root."""
        row_nodes = np.full(inputs.shape[1], root)
        active_rows = np.arange(inputs.shape[1])
        while (
            active_rows := active_rows[self.feature[row_nodes[active_rows]] != LEAF]
        ).size:
            node = row_nodes[active_rows]
            goes_right = inputs[self.feature[node], active_rows] > self.threshold[node]
            row_nodes[active_rows] = self.children.take(2 * node + goes_right)
        return row_nodes - root

    def _test_every_split(self, root: int, inputs: np.ndarray) -> np.ndarray:
        """Like ``_descend``, but uses byte arithmetic instead of indexing. Several times faster for small trees."""

        def get_leaf_offset(node: int) -> np.ndarray:
            if self.feature[node] == LEAF:
                return np.uint8(node - root)
            left, right = map(get_leaf_offset, self.children[node])
            return left ^ (left ^ right) * (
                inputs[self.feature[node]] > self.threshold[node]
            ).view(np.uint8)

        return get_leaf_offset(root)

    def _paths(self, node: int, path: Path = ()) -> Iterator[Path]:
        if self.feature[node] != LEAF:
            for branch, child in enumerate(self.children[node]):
                yield from self._paths(child, (*path, (node, branch)))
        elif path:
            yield path

    @cached_property
    def _leaf_groups(self) -> list[tuple[list[int], list[Path], np.ndarray | None]]:
        """Groups of adjacent leaves and their splits. Multi-leaf groups get a byte-indexed Shapley lookup table."""
        groups: list[tuple[set[int], list[Path]]] = []
        for path in chain.from_iterable(map(self._paths, self.roots)):
            splits = {split for split, _ in path}
            if not groups or len(groups[-1][0] | splits) > _BITS_PER_BYTE:
                groups.append((set(), []))
            groups[-1][0].update(splits)
            groups[-1][1].append(path)

        def build_table(splits: list[int], paths: list[Path]) -> np.ndarray:
            table = np.zeros((len(self.fill_values), 1 << len(splits)))
            self._add_shapley_values(
                table, paths, dict(zip(splits, _enumerate_bit_patterns(len(splits))))
            )
            return table.T.copy()

        return [
            (
                sorted(nodes),
                paths,
                build_table(sorted(nodes), paths) if len(paths) > 1 else None,
            )
            for nodes, paths in groups
        ]

    def _add_shapley_values(
        self, totals: np.ndarray, paths: list[Path], decisions: dict[int, np.ndarray]
    ) -> None:
        """Add each path's Shapley values to ``totals`` (features x rows) in place, given the rows' split decisions."""
        for path in paths:
            fractions, matches = {}, {}
            for split, branch in path:
                feature = self.feature[split]
                fractions[feature] = (
                    fractions.get(feature, 1.0)
                    * self.cover[self.children[split, branch]]
                    / self.cover[split]
                )
                matches[feature] = matches.get(feature, True) & (
                    decisions[split] == bool(branch)
                )
            leaf_value = self.value[self.children[path[-1]]]
            cover_fractions = np.array(list(fractions.values()))
            if 1 << len(matches) < totals.shape[1]:
                table = leaf_value * _reach_shapley_values(
                    _enumerate_bit_patterns(len(matches)), cover_fractions
                )
                values = table.take(_bits_to_int(list(matches.values())), axis=1)
            else:
                values = leaf_value * _reach_shapley_values(
                    np.array(list(matches.values())), cover_fractions
                )
            for feature, contribution in zip(matches, values):
                totals[feature] += contribution


def _bits_to_int(bits: Sequence[np.ndarray]) -> np.ndarray:
    """Pack boolean flags into one integer per row, least significant bit first."""
    uint_type = np.min_scalar_type((1 << len(bits)) - 1).type
    return sum(
        flags.view(np.uint8) * uint_type(1 << position)
        for position, flags in enumerate(bits)
    )


def _enumerate_bit_patterns(num_bits: int) -> np.ndarray:
    """Return all bit patterns, ordered so that ``_bits_to_int`` maps them to 0, 1, 2 and so on."""
    return (np.arange(1 << num_bits) >> np.arange(num_bits)[:, None] & 1).astype(bool)


def _reach_shapley_values(
    matches: np.ndarray, cover_fractions: np.ndarray
) -> np.ndarray:
    """Compute Shapley values, per feature and row, for the probability of reaching one leaf.

    The probability is a product with one factor per feature: its cover fraction if unknown, or whether the row
    satisfies its splits if known. For such a game the Shapley value is the integral of the partial derivative along
    the straight line from all unknown to all known (Owen, "Multilinear Extensions of Games", 1972). The integrand is a
    polynomial, so Gauss-Legendre quadrature integrates it exactly.
    """
    points, weights = _QUADRATURE[len(cover_fractions) // 2]
    delta = matches - cover_fractions[:, None]
    factors = cover_fractions[:, None, None] + delta[:, :, None] * ((points + 1) / 2)
    return delta * ((factors.prod(axis=0) / factors) @ weights) / 2
