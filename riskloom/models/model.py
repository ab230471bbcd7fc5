"""The common representation used to score, explain and save models of all three families."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.models.trees import LEAF, TreeEnsemble
from riskloom.sources.schemas import TREE_NODES

LOGISTIC, FOREST, BOOSTING = FAMILIES = ("logistic", "forest", "boosting")
NODE_SCHEMA = to_arrow_schema(TREE_NODES)


@dataclass(frozen=True)
class ModelInput:
    """An input feature with its imputation value and, for logistic models, its scaling and coefficient."""

    feature: str
    fill_value: float
    center: float | None = None
    spread: float | None = None
    coef: float | None = None


@dataclass(frozen=True, eq=False)
class RiskModel:
    """A fitted classifier together with its preprocessing.

    Its *output* is the log-odds of high risk, except for forests, which output the probability directly:

    - logistic: ``intercept`` plus the sum of ``coef * (x - center) / spread``
    - boosting: ``intercept`` plus the sum of the trees' leaf values
    - forest: the mean of the trees' leaf values
    """

    family: str
    inputs: tuple[ModelInput, ...]
    intercept: float = 0.0
    nodes: pa.Table = field(default_factory=NODE_SCHEMA.empty_table, repr=False)
    name: str | None = None
    version: int | None = None

    def __post_init__(self) -> None:
        if self.family not in FAMILIES:
            raise ValueError(
                f"unknown model family {self.family!r}; choose from {FAMILIES}"
            )

    @property
    def features(self) -> list[str]:
        return [model_input.feature for model_input in self.inputs]

    @property
    def is_linear(self) -> bool:
        return self.family == LOGISTIC

    @property
    def offset(self) -> float:
        """The constant term of the output: the intercept, or 0 for a forest."""
        return 0.0 if self.family == FOREST else self.intercept

    @property
    def base_value(self) -> float:
        """The expected output when no feature values are known."""
        return self.offset + (0.0 if self.is_linear else self.trees.expected_value())

    @cached_property
    def trees(self) -> TreeEnsemble:
        nodes = self.nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        columns = {
            name: nodes[name].fill_null(0).to_numpy()
            for name in nodes.column_names
            if name != "feature"
        }
        feature_indices = (
            pc.index_in(nodes["feature"], pa.array(self.features))
            .fill_null(LEAF)
            .to_numpy()
            .astype(np.intp)
        )

        tree_keys = columns["tree_no"].astype(np.int64) << 32
        node_keys = tree_keys + columns["node_no"]
        node_indices = np.arange(len(nodes))
        children = [
            np.where(
                feature_indices == LEAF,
                node_indices,
                np.searchsorted(node_keys, tree_keys + columns[child_col]),
            )
            for child_col in ("left_no", "right_no")
        ]
        roots = np.flatnonzero(columns["node_no"] == 0)
        return TreeEnsemble(
            fill_values=np.array(
                [model_input.fill_value for model_input in self.inputs], dtype=float
            ),
            roots=roots,
            feature=feature_indices,
            threshold=columns["threshold"],
            children=np.stack(children, axis=1),
            cover=columns["cover"],
            value=columns["leaf_value"] / (len(roots) if self.family == FOREST else 1),
        )
