"""Cheaper approximations of the exact operators. Each documents its error bound, and none shuffles input rows."""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from math import inf, nextafter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import LABEL, LABEL_QUANTILE, RFM
from riskloom.functions.numbers import number, double_array_literal
from riskloom.operators.columns import (
    COLUMN_NAME,
    pad_groups,
    numeric_columns,
    unpivot_categorical,
    text_columns,
)
from riskloom.operators.labels import RISK_INCREASES_WITH
from riskloom.operators.ordering import ROWS, Slice, ValueOrder
from riskloom.operators.scoring import PROBABILITY
from riskloom.runtime import cached, create_local_df, parallelism

_SKETCHES_PER_CORE = 4
_HLL_LOG_REGISTERS = 14
_MAX_TRACKED_VALUES = 6000
# Scales probabilities to span many slices. Multiplying by a power of two keeps distinct scores distinct.
_SCORE_SCALE = 2.0**20


def _limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count based on cores, since each partition yields a sketch and one task merges them all."""
    spark = df.sparkSession
    cores = max(parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.coalesce(_SKETCHES_PER_CORE * cores)


def _quantile_sketch(
    column: str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Aggregate a column into its count and approximate quantiles, with extra accuracy to allow for merge error."""
    estimates = F.percentile_approx(
        number(column), double_array_literal(probabilities), round(4 / rank_error)
    )
    return F.struct(
        F.count(number(column)).alias("value_count"), estimates.alias("estimates")
    )


def approx_percentiles(
    table: DataFrame, percents: Sequence[int] = (25, 50, 75), rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of every numeric column in one scan, each within ``rank_error`` of the true rank."""
    probabilities = [percent / 100 for percent in percents]
    sketches = [
        F.struct(
            F.lit(name).alias(COLUMN_NAME),
            _quantile_sketch(name, probabilities, rank_error).alias("sketch"),
        )
        for name in numeric_columns(table)
    ]
    per_column = (
        _limit_sketch_partitions(table)
        .agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
    )
    return per_column.select(
        "*", F.posexplode(F.lit(list(percents))).alias("place", "quantile_percent")
    ).select(
        COLUMN_NAME,
        "quantile_percent",
        "sketch.value_count",
        F.get("sketch.estimates", "place").alias("estimate"),
    )


def approx_text_summary(table: DataFrame) -> DataFrame:
    """Compute each string column's exact count, distinct count (to about 1%) and top value in bounded memory.

    The error in the top value's count is below 0.1% of the column's value count. It may be null if no value exceeds
    that frequency.
    """
    columns = text_columns(table)
    sketches_df = (
        unpivot_categorical(_limit_sketch_partitions(table), columns)
        .groupBy(COLUMN_NAME)
        .agg(
            F.count("*").alias("value_count"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64("category"), _HLL_LOG_REGISTERS)
            ).alias("distinct"),
            F.expr(f"get(approx_top_k(category, 1, {_MAX_TRACKED_VALUES}), 0)").alias(
                "top"
            ),
        )
    )
    per_column = pad_groups(sketches_df, COLUMN_NAME, columns).groupBy(COLUMN_NAME)
    return per_column.agg(
        F.coalesce(F.max("value_count"), F.lit(0)).alias("value_count"),
        F.coalesce(F.max("distinct"), F.lit(0)).alias("distinct_estimate"),
        F.max("top.item").alias("top_value"),
        F.max("top.count").alias("top_count_estimate"),
    )


def add_approx_rank_labels(
    rfm: DataFrame, quantile: float = LABEL_QUANTILE, steps: int = 1000
) -> DataFrame:
    """Add ``risk_score``, ``threshold`` and the label to a materialized RFM table without a global sort.

    Each column is summarized by ``steps`` evenly spaced quantiles, and a value's position among them estimates its
    rank. Scores and threshold are within ``2 / steps`` of the exact ones, and identical RFM values get equal scores.
    """
    probabilities = [(step + 0.5) / steps for step in range(steps)]
    sketches = (
        _limit_sketch_partitions(rfm)
        .agg(
            *(
                _quantile_sketch(name, probabilities, 1 / steps).alias(name)
                for name in RFM
            )
        )
        .first()
    )

    bucketed_df, ranks = rfm, []
    for name, increases_risk in RISK_INCREASES_WITH.items():
        value_count, cut_points = sketches[name]
        if not value_count:
            ranks.append(F.lit(None))
            continue
        # Give each cut point its own bucket, so a heavily tied value gets the midrank of the quantiles it spans.
        edges = sorted(
            {-inf, *cut_points, *(nextafter(point, inf) for point in cut_points)}
        )
        midranks = [
            (bisect_left(cut_points, edge) + bisect_right(cut_points, edge))
            / (2 * steps)
            for edge in edges
        ]
        bucketizer = Bucketizer(
            splits=[*edges, inf],
            inputCol=name,
            outputCol=f"_{name}_bucket",
            handleInvalid="keep",
        )
        bucketed_df = bucketizer.transform(bucketed_df)
        percentile_rank = F.get(
            double_array_literal(midranks), F.col(f"_{name}_bucket").cast("int")
        )
        ranks.append(
            (percentile_rank if increases_risk else 1 - percentile_rank)
            + 0.5 / value_count
        )

    scored_df = bucketed_df.select(
        *rfm.columns, (sum(ranks) / len(ranks)).alias("risk_score")
    )
    score_quantiles = ValueOrder(scored_df, "risk_score").quantiles([quantile])
    threshold = F.lit(float(score_quantiles[()][0]) if score_quantiles else None).cast(
        "double"
    )
    return scored_df.withColumns(
        {
            "threshold": threshold,
            LABEL: F.when(F.col("risk_score") >= threshold, 1).otherwise(0),
        }
    )


def bounded_roc_auc(
    scored_df: DataFrame, key: str, groups: Sequence, width: float = 0.004
) -> DataFrame:
    """Compute guaranteed ROC AUC bounds, at most ``width`` apart, and their midpoint for each of a few groups.

    Uses only row counts per slice of the score range. Positive-negative pairs are resolved if they fall in different
    slices or in a slice with a single score. Slices with too many unresolved pairs are subdivided in another pass,
    which reads the scores cached by the first.
    """
    with cached(
        scored_df.select(
            key, LABEL, (F.col(PROBABILITY) * _SCORE_SCALE).alias("_score")
        )
    ) as scaled_df:
        return _area_bounds(scaled_df, key, groups, width)


def _area_bounds(
    stretched: DataFrame, key: str, groups: Sequence, width: float
) -> DataFrame:
    order = ValueOrder(stretched, "_score", [key], [LABEL])
    positives = order.totals(LABEL)
    negatives = {
        group: size - positives[group] for group, size in order.totals().items()
    }

    def select_slices_to_refine() -> list[Slice]:
        selected = []
        for group, slices in order.slices.items():
            max_unresolved = width * positives[group] * negatives[group]
            unresolved = sum(map(_count_unresolved_pairs, slices))
            if unresolved > max_unresolved:
                for candidate in sorted(
                    slices, key=_count_unresolved_pairs, reverse=True
                ):
                    if unresolved > max_unresolved / 2:
                        selected.append(candidate)
                        unresolved -= _count_unresolved_pairs(candidate)
        return selected

    def compute_bounds(group: tuple) -> tuple:
        counts = positives.get(group, 0), negatives.get(group, 0)
        if not (num_pairs := counts[0] * counts[1]):
            return *group, *counts, None, None, None
        estimate = sum(map(_estimate_concordant_pairs, order.slices[group])) / num_pairs
        margin = sum(map(_count_unresolved_pairs, order.slices[group])) / (
            2 * num_pairs
        )
        return (
            *group,
            *counts,
            estimate,
            max(estimate - margin, 0.0),
            min(estimate + margin, 1.0),
        )

    order.refine(select_slices_to_refine)
    metric_fields = "positives bigint, negatives bigint, auc_estimate double, auc_lower double, auc_upper double"
    schema = f"{key} {dict(stretched.dtypes)[key]}, {metric_fields}"
    return create_local_df(
        stretched.sparkSession, [compute_bounds((group,)) for group in groups], schema
    )


def _count_negatives(sums: dict[str, int]) -> int:
    return sums[ROWS] - sums[LABEL]


def _count_unresolved_pairs(scores: Slice) -> int:
    return 0 if scores.tied else scores.sums[LABEL] * _count_negatives(scores.sums)


def _estimate_concordant_pairs(scores: Slice) -> float:
    return scores.sums[LABEL] * (
        _count_negatives(scores.before) + _count_negatives(scores.sums) / 2
    )
