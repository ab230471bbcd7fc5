"""Logistic regression by Newton's method, sharing a few passes over the data across regularization strengths."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_PASSES = 200
# A fit has converged when the next step's predicted decrease is below this fraction of the objective.
_TOLERANCE = 1e-10


def fit_logistic_coefficients(df: DataFrame, c_values: Sequence[float]) -> np.ndarray:
    """Return the coefficients, then the intercept, for each ``c``. They minimize half the coefficients' squared L2 norm
    plus ``c`` times the weighted log loss. The columns of ``df`` are the features, the 0/1 label and the weight.
    """
    num_params = len(df.columns) - 1
    penalty_mask = np.append(np.ones(num_params - 1), 0)
    coefs = np.zeros((len(c_values), num_params))
    steps = np.zeros((len(c_values), num_params))
    best_objectives = np.full(len(c_values), np.inf)
    unconverged = list(range(len(c_values)))
    for _ in range(_MAX_PASSES):
        trial_coefs = (coefs + steps)[unconverged]
        for index, trial, sums in zip(
            unconverged.copy(),
            trial_coefs,
            _aggregate_loss_and_derivatives(df, trial_coefs),
        ):
            (loss,), gradient, hessian = np.split(
                c_values[index] * sums, [1, 1 + num_params]
            )
            objective = loss + penalty_mask @ trial**2 / 2
            gradient = gradient + penalty_mask * trial
            if objective > best_objectives[index]:
                steps[index] /= 2
                continue
            coefs[index], best_objectives[index] = trial, objective
            steps[index] = -np.linalg.solve(
                hessian.reshape(num_params, num_params) + np.diag(penalty_mask),
                gradient,
            )
            if -gradient @ steps[index] <= _TOLERANCE * objective:
                unconverged.remove(index)
        if not unconverged:
            return coefs + steps
    raise ArithmeticError(f"the logistic fit did not settle in {_MAX_PASSES} passes")


def _aggregate_loss_and_derivatives(df: DataFrame, coefs: np.ndarray) -> np.ndarray:
    """Return the total weighted log loss, its gradient and its flattened Hessian for each coefficient vector."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        num_models, num_params = coefs.shape
        sums = np.zeros((num_models, 1 + num_params + num_params**2))
        for batch in batches:
            *inputs, labels, weights = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            x = np.stack([*inputs, np.ones(len(batch))])
            for total, logits in zip(sums, coefs @ x):
                exp_neg_abs = np.exp(-np.abs(logits))
                loss = weights @ (
                    np.maximum(logits, 0) + np.log1p(exp_neg_abs) - labels * logits
                )
                gradient = x @ (
                    weights
                    * (
                        np.where(logits > 0, 1, exp_neg_abs) / (1 + exp_neg_abs)
                        - labels
                    )
                )
                hessian = (x * (weights * exp_neg_abs / (1 + exp_neg_abs) ** 2)) @ x.T
                total += np.concatenate([[loss], gradient, hessian.ravel()])
        yield pa.record_batch({"place": np.arange(sums.size), "part": sums.ravel()})

    partial_sums_df = df.mapInArrow(aggregate_partition, "place bigint, part double")
    sums = np.array(
        [
            total
            for _, total in sorted(
                partial_sums_df.groupBy("place").agg(F.sum("part")).collect()
            )
        ]
    )
    if not np.isfinite(sums).all():
        raise ValueError("a logistic model needs finite inputs")
    return sums.reshape(len(coefs), -1)
