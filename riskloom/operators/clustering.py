"""K-means customer segmentation on standardized RFM values, and the risk label derived from the segments.

Ten restarts of about twenty iterations each would scan the data hundreds of times, so the restarts run on a grid
histogram with a bounded number of cells. Only the lowest-cost result is refined to convergence, using Lloyd iterations
over the full dataset. Spark ML's ``KMeans`` is not used because it does not accept initial centers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import CLUSTERS, LABEL, RFM, SEED
from riskloom.errors import InsufficientDataError
from riskloom.functions.numbers import double_array_literal
from riskloom.operators.preprocess import Standardizer
from riskloom.runtime import run_concurrently

Z_SCORES = tuple(f"{name}_z" for name in RFM)
NUM_RESTARTS = 10
CELLS_PER_UNIT = 16

_MAX_CELLS, _MAX_STEPS_ON_CELLS = 50_000, 300
_REFINEMENT, _COARSENING = 32, 3
# A grid is fine enough to compare restarts if its within-cell scatter is at most this fraction of the k-means cost.
_SCATTER_TOLERANCE = 0.25
# The fit has converged once another iteration would reassign at most this fraction of the customers.
_CONVERGENCE_TOLERANCE = 0.001


@dataclass(frozen=True)
class Clusters:
    """The centers of non-empty clusters, and the sum of squared distances to them."""

    centers: list[list[float]]
    cost: float

    def nearest(self) -> Column:
        """Return the index of the center nearest to each row's z-scores."""
        # A single constant array keeps the centers out of the generated code, avoiding a recompile per Lloyd iteration.
        centers = F.array(*map(double_array_literal, self.centers))
        axes = range(len(Z_SCORES))
        distances = F.transform(
            centers,
            lambda center, i: F.struct(
                _squared_distance([center[axis] for axis in axes]), i.alias("at")
            ),
        )
        return F.array_min(distances)["at"]


def _squared_distance(point: Sequence[Column | float]) -> Column:
    diffs = [F.col(name) - coordinate for name, coordinate in zip(Z_SCORES, point)]
    return sum(diff * diff for diff in diffs)


def with_z_scores(rfm: DataFrame, columns: Sequence[str] = RFM) -> DataFrame:
    """Standardize a materialized RFM table by mean and sample standard deviation. A constant column becomes 0.

    ``columns`` lists the recency, frequency and monetary columns. Output columns always use the ``Z_SCORES`` names.
    """
    scaler = Standardizer(columns, sample=True).fit(rfm)
    return rfm.withColumns(
        {
            z_score: scaler.scaled(name)
            for name, z_score in zip(columns, Z_SCORES, strict=True)
        }
    )


def fit_clusters(
    points_df: DataFrame,
    k_values: Sequence[int],
    seed: int = SEED,
    num_restarts: int = NUM_RESTARTS,
    cells_per_unit: float = CELLS_PER_UNIT,
) -> dict[int, Clusters]:
    """Fit k-means for each k by selecting the lowest-cost restart and refining it on the full dataset.

    A result has fewer than k clusters only if there are fewer than k distinct points.
    """
    can_refine = True
    while True:
        cells = np.array(
            _aggregate_grid_cells(points_df, cells_per_unit).take(_MAX_CELLS + 1)
        ).reshape(-1, len(Z_SCORES) + 2)
        if len(cells) > _MAX_CELLS:
            cells_per_unit = cells_per_unit / _COARSENING
            can_refine = False
            continue
        best_fits = [
            _fit_best_kmeans(cells[:, 2:], cells[:, 0], k, num_restarts, seed)
            for k in k_values
        ]
        if not can_refine or all(
            cells[:, 1].sum() <= _SCATTER_TOLERANCE * fit.cost for fit in best_fits
        ):
            return dict(
                zip(
                    k_values,
                    run_concurrently(
                        points_df.sparkSession,
                        lambda fit: _refine_until_converged(points_df, fit),
                        best_fits,
                    ),
                )
            )
        cells_per_unit *= _REFINEMENT


def _refine_until_converged(points_df: DataFrame, initial_fit: Clusters) -> Clusters:
    """Run Lloyd iterations until the fraction of reassigned points is within the convergence tolerance."""
    prev_fit = fit = initial_fit
    while fit.centers:
        assigned_df = points_df.withColumns(
            {"_cluster": fit.nearest(), "_moved": fit.nearest() != prev_fit.nearest()}
        )
        cost = F.count("*") * sum(map(F.var_pop, Z_SCORES))
        agg_exprs = (
            F.array(*map(F.avg, Z_SCORES)),
            cost,
            F.count("*"),
            F.count_if("_moved"),
        )
        clusters, means, costs, sizes, reassigned = zip(
            *assigned_df.groupBy("_cluster").agg(*agg_exprs).collect()
        )
        if prev_fit is not initial_fit and sum(
            reassigned
        ) <= _CONVERGENCE_TOLERANCE * sum(sizes):
            return Clusters(prev_fit.centers, fit.cost)
        centers = dict(enumerate(fit.centers)) | dict(zip(clusters, means))
        prev_fit = fit
        fit = Clusters(list(centers.values()), sum(costs))
    return fit


def _aggregate_grid_cells(points_df: DataFrame, cells_per_unit: float) -> DataFrame:
    """Compute each cell's count, scatter and centroid. Cells widen away from the mean, so long tails need only a few."""
    cell_keys = {
        f"cell_{name}": F.rint(F.asinh(name) * float(cells_per_unit))
        for name in Z_SCORES
    }
    variances = [
        F.when(F.min(name) < F.max(name), F.var_pop(name)).otherwise(0.0)
        for name in Z_SCORES
    ]
    agg_exprs = F.count("*"), F.count("*") * sum(variances), *map(F.avg, Z_SCORES)
    return (
        points_df.withColumns(cell_keys)
        .groupBy(*cell_keys)
        .agg(*agg_exprs)
        .drop(*cell_keys)
    )


def _fit_best_kmeans(
    centroids: np.ndarray, weights: np.ndarray, k: int, num_restarts: int, seed: int
) -> Clusters:
    """Return the best of several weighted k-means runs on the grid cells, each initialized with greedy k-means++."""
    order = np.lexsort(centroids.round(9).T)
    rng = np.random.default_rng(seed)
    centroids, weights = centroids[order], weights[order]
    if len(weights) <= k:
        return Clusters(centroids.tolist(), 0.0)

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return np.square(centroids[:, None] - centers).sum(axis=2)

    def run_kmeans() -> Clusters:
        centers = rng.choice(centroids, 1, p=weights / weights.sum())
        while len(centers) < k:
            min_sq_dist = squared_distances(centers).min(axis=1)
            candidates = rng.choice(
                centroids, k + 1, p=weights * min_sq_dist / (weights @ min_sq_dist)
            )
            centers = np.vstack(
                [
                    centers,
                    candidates[
                        np.argmin(
                            weights
                            @ np.minimum(
                                min_sq_dist[:, None], squared_distances(candidates)
                            )
                        )
                    ],
                ]
            )
        for _ in range(_MAX_STEPS_ON_CELLS):
            member_weights = (
                squared_distances(centers).argmin(axis=1) == np.arange(k)[:, None]
            ) * weights
            totals = member_weights.sum(axis=1, keepdims=True)
            prev_centers = centers
            centers = np.divide(
                member_weights @ centroids, totals, out=centers.copy(), where=totals > 0
            )
            if np.array_equal(centers, prev_centers):
                break
        return Clusters(
            centers[totals[:, 0] > 0].tolist(),
            float(weights @ squared_distances(centers).min(axis=1)),
        )

    return min(
        (run_kmeans() for _ in range(num_restarts)),
        key=lambda fit: (-len(fit.centers), fit.cost),
    )


def _profile_clusters(
    points_df: DataFrame, fits: dict[int, Clusters], columns: Sequence[str] = ()
) -> DataFrame:
    """Compute size, means and cost per fit and cluster. ``segment`` ranks clusters by ascending mean monetary value."""
    assignments = [
        F.struct(F.lit(k).alias("k"), fit.nearest().alias("cluster"))
        for k, fit in fits.items()
    ]
    assigned_df = points_df.select(
        "*", F.inline(F.array(*assignments).cast("array<struct<k: int, cluster: int>>"))
    )
    clusters_df = assigned_df.groupBy("k", "cluster").agg(
        F.count("*").alias("customer_count"),
        *(F.avg(name).alias(f"mean_{name}") for name in (*columns, *Z_SCORES)),
        (F.count("*") * sum(map(F.var_pop, Z_SCORES))).alias("segment_cost"),
    )
    k_window = Window.partitionBy("k")
    return clusters_df.withColumns(
        {
            "segment": F.row_number().over(
                k_window.orderBy(f"mean_{Z_SCORES[-1]}", "cluster")
            )
            - 1,
            "total_customers": F.sum("customer_count").over(k_window),
        }
    )


def _with_segments(points_df: DataFrame, fit: Clusters) -> DataFrame:
    profiles = {
        row["cluster"]: row
        for row in _profile_clusters(points_df, {len(fit.centers): fit}).collect()
    }

    def get_cluster_stat(field: str) -> Column:
        values = [
            profiles[cluster][field] if cluster in profiles else 0
            for cluster in range(len(fit.centers))
        ]
        return F.get(double_array_literal(values), "_cluster")

    distance = F.sqrt(
        _squared_distance([get_cluster_stat(f"mean_{name}") for name in Z_SCORES])
    )
    assigned_df = points_df.withColumn("_cluster", fit.nearest())
    return assigned_df.withColumns(
        {"segment": get_cluster_stat("segment").cast("int"), "distance": distance}
    ).drop("_cluster")


def segment_customers(
    rfm: DataFrame, k: int = CLUSTERS, seed: int = SEED, columns: Sequence[str] = RFM
) -> DataFrame:
    """Add z-scores, ``segment`` (0 is the lowest spend) and centroid ``distance`` to a materialized RFM table."""
    points_df = with_z_scores(rfm, columns)
    fit = fit_clusters(points_df, [k], seed)[k]
    if len(fit.centers) < k:
        raise InsufficientDataError(
            f"{k} segments need as many distinct customers; found {len(fit.centers)}"
        )
    return _with_segments(points_df, fit)


def cluster_labels(
    rfm: DataFrame,
    k: int = CLUSTERS,
    seed: int = SEED,
    output: str = LABEL,
    columns: Sequence[str] = RFM,
) -> DataFrame:
    """Label a materialized RFM table: 1 for the cluster with the lowest mean monetary value, 0 otherwise."""
    if (num_customers := len(rfm.take(k))) < k:
        raise InsufficientDataError(
            f"{k} clusters need as many customers; found {num_customers}"
        )
    points_df = with_z_scores(rfm, columns)
    segmented_df = _with_segments(points_df, fit_clusters(points_df, [k], seed)[k])
    return segmented_df.withColumn(output, (F.col("segment") == 0).cast("int")).drop(
        *Z_SCORES, "segment", "distance"
    )


def segment_profiles(
    rfm: DataFrame,
    k_values: Sequence[int] = range(2, 7),
    seed: int = SEED,
    columns: Sequence[str] = RFM,
) -> DataFrame:
    """Return the size, mean RFM values and cost of every segment, for each k that yields k non-empty clusters."""
    points_df = with_z_scores(rfm, columns)
    fits = {
        k: fit
        for k, fit in fit_clusters(points_df, k_values, seed).items()
        if len(fit.centers) == k
    }
    mean_columns = [f"mean_{name}" for name in columns]
    profiles_df = _profile_clusters(points_df, fits, columns)
    return profiles_df.select(
        "k",
        "segment",
        "total_customers",
        "customer_count",
        *mean_columns,
        "segment_cost",
    )
