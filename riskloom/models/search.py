"""Hyperparameter search for each model family, scored by cross-validated ROC AUC."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import FOLDS, LABEL, MODEL_INPUTS, SEED
from riskloom.errors import InsufficientDataError
from riskloom.models.learners import (
    STANDARD_LIMITS,
    Settings,
    TrainingSet,
    TreeLimits,
    fit_model,
    trial_scores,
)
from riskloom.models.model import BOOSTING, FOREST, LOGISTIC, RiskModel
from riskloom.operators.metrics import evaluate
from riskloom.operators.scoring import MODEL_ID
from riskloom.operators.splits import FOLD
from riskloom.runtime import run_concurrently, materialize_columnar

log = logging.getLogger(__name__)

ParamGrid = Mapping[str, Sequence]

# The hyperparameter grid for each family, and the number of combinations to evaluate.
PARAM_GRIDS: Mapping[str, ParamGrid] = {
    LOGISTIC: {"c": (0.01, 0.1, 1.0, 10.0)},
    FOREST: {"trees": (100, 200), "max_depth": (5, 10, None), "min_split": (2, 5)},
    BOOSTING: {"trees": (100, 200), "learning_rate": (0.05, 0.1), "max_depth": (3, 5)},
}
NUM_CANDIDATES = 5


@dataclass(frozen=True)
class Candidate:
    settings: Settings
    fold_aucs: tuple[float, ...]

    @property
    def mean_auc(self) -> float:
        return fmean(self.fold_aucs)


@dataclass(frozen=True)
class SearchResult:
    """Candidates ranked from best to worst, with ties in sampling order, and the best model refitted on all rows."""

    candidates: list[Candidate]
    model: RiskModel
    fold_sizes: list[int]

    @property
    def best(self) -> Candidate:
        return self.candidates[0]


def sample_hyperparameters(
    grid: ParamGrid, num_candidates: int = NUM_CANDIDATES, seed: int = SEED
) -> list[Settings]:
    """Sample combinations without replacement, or return all in order if the grid has at most ``num_candidates``."""
    names = sorted(grid)
    param_sets = [
        dict(zip(names, values)) for values in product(*(grid[name] for name in names))
    ]
    if len(param_sets) <= num_candidates:
        return param_sets
    return [
        param_sets[index]
        for index in np.random.RandomState(seed).permutation(len(param_sets))[
            :num_candidates
        ]
    ]


def search(
    df: DataFrame,
    grids: Mapping[str, ParamGrid] = PARAM_GRIDS,
    inputs: Sequence[str] = MODEL_INPUTS,
    num_folds: int = FOLDS,
    num_candidates: int = NUM_CANDIDATES,
    seed: int = SEED,
    limits: TreeLimits = STANDARD_LIMITS,
) -> dict[str, SearchResult]:
    """Run a cross-validated search of each family's grid on labeled rows with a ``fold`` column.

    Imputation values, scaling and class weights are refitted with each fold held out and shared across families. A
    single fit does not saturate a cluster, so families and folds run concurrently.
    """
    spark = df.sparkSession
    training_df = materialize_columnar(df.select(*inputs, LABEL, FOLD))
    fold_sizes = _fold_sizes(training_df, range(num_folds))
    tree_limits = limits if set(grids) != {LOGISTIC} else None
    subsets = [
        *(training_df.filter(F.col(FOLD) != fold) for fold in range(num_folds)),
        training_df,
    ]
    build_training_set = partial(
        TrainingSet, inputs=inputs, trees=tree_limits, many_fits=tree_limits is not None
    )
    *fold_training_sets, full_training_set = run_concurrently(
        spark, build_training_set, subsets
    )

    def search_family(family: str) -> SearchResult:
        param_sets = sample_hyperparameters(grids[family], num_candidates, seed)

        def evaluate_fold(fold: int) -> list[float]:
            with trial_scores(
                fold_training_sets[fold],
                family,
                param_sets,
                training_df.filter(F.col(FOLD) == fold),
                seed,
            ) as scored_df:
                auc_by_model = dict(
                    evaluate(scored_df, [MODEL_ID])
                    .select(MODEL_ID, "roc_auc")
                    .collect()
                )
            return [auc_by_model[model_id] for model_id in range(len(param_sets))]

        candidate_aucs = zip(*run_concurrently(spark, evaluate_fold, range(num_folds)))
        ranked = sorted(
            map(Candidate, param_sets, candidate_aucs),
            key=lambda candidate: -candidate.mean_auc,
        )
        log.info(
            "best %s settings: %s, mean ROC AUC %.4f",
            family,
            ranked[0].settings,
            ranked[0].mean_auc,
        )
        return SearchResult(
            ranked,
            fit_model(full_training_set, family, ranked[0].settings, seed),
            fold_sizes,
        )

    return dict(zip(grids, run_concurrently(spark, search_family, grids)))


def _fold_sizes(df: DataFrame, folds: Sequence[int]) -> list[int]:
    counts = {
        (fold, label): count
        for fold, label, count in df.groupBy(FOLD, LABEL).count().collect()
    }
    if missing := [pair for pair in product(folds, (0, 1)) if pair not in counts]:
        raise InsufficientDataError(
            f"every fold needs both classes; these (fold, label) pairs have no row: {missing}"
        )
    return [counts[fold, 0] + counts[fold, 1] for fold in folds]
