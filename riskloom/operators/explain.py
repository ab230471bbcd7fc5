"""Model explainability: exact per-row Shapley (SHAP) contributions and their summary statistics.

A row's contributions and the model's base value sum to the model output. Logistic models use each input's training
mean as its baseline. Trees marginalize over unknown inputs, weighting each branch by its training cover.

Contribution quartiles need several passes, so they are computed on pre-aggregated data. Rows that fall between the
same split thresholds are equivalent to a tree model, so they are grouped into a *cell* that is explained once. A
logistic contribution depends on a single input, so rows are counted per distinct value of each input instead.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import MONEY, SEED
from riskloom.errors import ConsistencyError, ModelNotFoundError
from riskloom.functions.numbers import number, double_array_literal, pearson
from riskloom.models.model import ModelInput, RiskModel
from riskloom.operators.columns import pad_groups, require_columns, with_bucket_indexes
from riskloom.operators.ordering import ValueOrder, with_row_number
from riskloom.operators.scoring import (
    MODEL_ID,
    PROBABILITY,
    filled,
    linear_terms,
    model_output,
    apply_batch_udf,
    risk_band,
    to_probability,
)
from riskloom.runtime import create_local_df, create_lookup_df, materialize, parallelism

OUTPUT = "model_output"

# Expected effect of higher input values on risk: customers with larger transaction amounts are lower risk.
RAISES, LOWERS = "raises", "lowers"
EXPECTED_DIRECTIONS: Mapping[str, str] = dict.fromkeys(MONEY, LOWERS)

_ADDITIVITY_TOLERANCE = 1e-9
_FIRST_SAMPLE = 12_000
_STANDARD_ERRORS = 4


def _contributions(model: RiskModel) -> Column:
    """Return each row's contributions as an array in input order."""
    if model.is_linear:
        return F.array(*linear_terms(model))
    return apply_batch_udf(model, model.trees.explain, "array<double>")


def _with_explanation_columns(rows: DataFrame, model: RiskModel) -> DataFrame:
    require_columns(rows, model.features, "the table to explain")
    return rows.withColumns(
        {"_contributions": _contributions(model), OUTPUT: model_output(model)}
    )


def _magnitude_sort_key(value: Column) -> Column:
    """Return a sort key for descending magnitude, rounded to nine decimals to ignore floating-point noise."""
    return -F.rint(F.abs(value) * 1e9)


def with_contributions(
    rows: DataFrame, model: RiskModel, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns, ``base_value``, one ``shap_<input>`` per input and ``model_output`` for each row."""
    shap_cols = [
        F.col("_contributions")[place].alias(f"shap_{name}")
        for place, name in enumerate(model.features)
    ]
    return _with_explanation_columns(rows, model).select(
        *keep, F.lit(model.base_value).alias("base_value"), *shap_cols, OUTPUT
    )


def build_waterfall(
    rows: DataFrame, model: RiskModel, keep: Sequence[str]
) -> DataFrame:
    """Return one waterfall step per row and input, from the base value to the output, largest contribution first.

    Each row's steps are sorted and accumulated within an array to avoid a shuffle.
    """
    step_structs = [
        F.struct(
            _magnitude_sort_key(F.col("_contributions")[place]).alias("size"),
            F.lit(place).alias("place"),
            F.lit(model_input.feature).alias("feature"),
            filled(model_input).alias("input_value"),
            F.col("_contributions")[place].alias("contribution"),
        )
        for place, model_input in enumerate(model.inputs)
    ]
    ordered = _with_explanation_columns(rows, model).select(
        *keep,
        F.sort_array(F.array(*step_structs)).alias("steps"),
        to_probability(model, F.col(OUTPUT)).alias(PROBABILITY),
    )
    base = F.lit(model.base_value)
    running_outputs = accumulate(
        (F.col("steps")[i]["contribution"] for i in range(len(step_structs))),
        initial=base,
    )
    steps = ordered.withColumn("reached", F.array(*running_outputs)).select(
        *keep, PROBABILITY, "reached", F.posexplode("steps").alias("done", "step")
    )
    step_no = F.col("done") + 1
    return steps.select(
        *keep,
        "step.feature",
        step_no.alias("step_no"),
        "step.input_value",
        "step.contribution",
        base.alias("base_value"),
        F.get("reached", step_no).alias("running_output"),
        PROBABILITY,
        risk_band(F.col(PROBABILITY)).alias("risk_band"),
    )


def _cells(rows: DataFrame, model: RiskModel) -> DataFrame:
    """Aggregate rows that fall between the same split thresholds into one row per cell.

    Each cell has a row count ``_weight`` and a hash ``_cell``. For each input, it has the mean (null if missing) under
    the input's name, plus ``_low_<input>``, ``_high_<input>`` and ``_variance_<input>``.
    """
    names = model.features
    inputs = require_columns(rows, names, "the table to explain").select(
        *(number(name).alias(name) for name in names)
    )
    thresholds = {
        name: model.trees.thresholds_of(place) for place, name in enumerate(names)
    }
    bucketed = with_bucket_indexes(inputs, thresholds, "_between_")
    keys = [f"_between_{name}" for name in names]

    agg_exprs = [F.count("*").alias("_weight")]
    for name in names:
        low, high = F.min(name), F.max(name)
        mean = F.least(F.greatest(F.avg(name), low), high)
        agg_exprs += [
            mean.alias(name),
            low.alias(f"_low_{name}"),
            high.alias(f"_high_{name}"),
        ]
        agg_exprs.append(F.var_pop(name).alias(f"_variance_{name}"))
    cell_hash = F.xxhash64(*(F.coalesce(key, F.lit(-1.0)) for key in keys))
    return (
        bucketed.groupBy(*keys)
        .agg(*agg_exprs)
        .withColumn("_cell", cell_hash)
        .drop(*keys)
    )


def _tree_contribution_stats(rows: DataFrame, model: RiskModel) -> DataFrame:
    """Return ``_cell_input_stats`` for each cell and input, along with the cell's ``_weight``."""
    # Cells are small but expensive to explain, so Spark would otherwise coalesce them into too few partitions.
    num_partitions = max(parallelism(rows.sparkSession), rows.rdd.getNumPartitions())
    explained = materialize(
        _with_explanation_columns(
            _cells(rows, model).repartition(num_partitions, "_cell"), model
        )
    )
    _check_additivity(explained, model)
    stats = F.array(
        *(
            _cell_input_stats(place, model_input)
            for place, model_input in enumerate(model.inputs)
        )
    )
    return explained.select("_weight", F.inline(stats))


def _linear_contribution_stats(rows: DataFrame, model: RiskModel) -> DataFrame:
    """Return the same columns as ``_tree_contribution_stats``, with one row per input and distinct value."""
    _check_additivity(_with_explanation_columns(rows, model), model)
    terms = [
        F.struct(
            F.lit(place).alias("place"),
            filled(model_input).alias("low"),
            term.alias("shap"),
        )
        for place, (model_input, term) in enumerate(
            zip(model.inputs, linear_terms(model))
        )
    ]
    counts = (
        rows.select(F.inline(F.array(*terms)))
        .groupBy("place", "low", "shap")
        .agg(F.count("*").alias("_weight"))
    )
    offset = F.col("low") - F.get(
        double_array_literal([model_input.fill_value for model_input in model.inputs]),
        "place",
    )
    return materialize(counts).withColumns(
        {"high": F.col("low"), "offset": offset, "variance": F.lit(0.0)}
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("_weight") * value) / F.sum("_weight")


def summarize_contributions(rows: DataFrame, model: RiskModel) -> DataFrame:
    """Return each input's importance, exact contribution quantiles and value-contribution correlation.

    Raises ``ConsistencyError`` if the base value and contributions do not sum to the model output for any row.
    """
    stats = (
        _linear_contribution_stats if model.is_linear else _tree_contribution_stats
    )(rows, model)
    raw_quartiles = ValueOrder(stats, "shap", ["place"], ["_weight"]).quantiles(
        [0.25, 0.5, 0.75], "_weight"
    )
    quartiles = {
        place: tuple(map(float, values)) for (place,), values in raw_quartiles.items()
    }
    quartile_lookup = create_lookup_df(
        rows.sparkSession,
        [
            (place, name, *quartiles.get(place, [None] * 3))
            for place, name in enumerate(model.features)
        ],
        "place int, feature string, shap_q1 double, shap_median double, shap_q3 double",
    )

    shap = F.col("shap")
    by_input = pad_groups(stats, "place", range(len(model.inputs))).groupBy("place")
    summary = by_input.agg(
        _weighted_mean(F.abs(shap)).alias("mean_abs_shap"),
        _weighted_mean(shap).alias("mean_shap"),
        F.min(shap).alias("shap_min"),
        F.max(shap).alias("shap_max"),
        _value_correlation().alias("value_correlation"),
    )
    sort_keys = [_magnitude_sort_key(F.col("mean_abs_shap")), F.col("place")]
    return with_row_number(
        summary.join(quartile_lookup, "place"), "importance_rank", sort_keys
    ).select(
        "feature",
        "importance_rank",
        "mean_abs_shap",
        "mean_shap",
        *(f"shap_{stat}" for stat in ("min", "q1", "median", "q3", "max")),
        "value_correlation",
    )


def _cell_input_stats(place: int, model_input: ModelInput) -> Column:
    """Return an input's contribution and imputed value statistics in a cell. ``offset`` is mean minus fill value."""
    name = model_input.feature
    fill = F.lit(float(model_input.fill_value))
    return F.struct(
        F.lit(place).alias("place"),
        F.col("_contributions")[place].alias("shap"),
        (F.coalesce(name, fill) - fill).alias("offset"),
        F.zeroifnull(f"_variance_{name}").alias("variance"),
        F.coalesce(f"_low_{name}", fill).alias("low"),
        F.coalesce(f"_high_{name}", fill).alias("high"),
    )


def _value_correlation() -> Column:
    """Aggregate ``_cell_input_stats`` into the value-contribution correlation across all underlying rows."""
    shap, offset = F.col("shap"), F.col("offset")
    mean_shap = _weighted_mean(shap)
    mean_offset = _weighted_mean(offset)
    correlation = pearson(
        _weighted_mean(shap * offset) - mean_shap * mean_offset,
        _weighted_mean(shap * shap) - mean_shap * mean_shap,
        _weighted_mean(offset * offset + F.col("variance")) - mean_offset * mean_offset,
    )
    return F.when(
        (F.min("low") < F.max("high")) & (F.min(shap) < F.max(shap)), correlation
    )


def flag_directions(
    summary: DataFrame,
    expected: Mapping[str, str] = EXPECTED_DIRECTIONS,
    min_correlation: float = 0.05,
) -> DataFrame:
    """Report whether higher values of each input raise or lower risk, and flag conflicts with ``expected``.

    ``summary`` is the output of ``summarize_contributions``. The observed direction is null if the absolute
    correlation is below ``min_correlation``.
    """
    correlation = F.col("value_correlation")
    observed = F.when(correlation >= min_correlation, RAISES).when(
        correlation <= -min_correlation, LOWERS
    )
    expected_direction = F.map_from_arrays(
        F.lit(list(expected)), F.lit(list(expected.values()))
    )[F.col("feature")]
    return summary.select(
        "feature",
        "importance_rank",
        correlation,
        expected_direction.alias("expected_direction"),
        observed.alias("observed_direction"),
        F.coalesce(observed != expected_direction, F.lit(False)).alias("is_concerning"),
    )


def _check_additivity(explained: DataFrame, model: RiskModel) -> None:
    shap_cols = [F.col("_contributions")[place] for place in range(len(model.inputs))]
    relative_error = F.abs(model.base_value + sum(shap_cols) - F.col(OUTPUT)) / (
        1 + sum(map(F.abs, shap_cols))
    )
    max_error = explained.agg(F.max(relative_error)).first()[0] or 0.0
    if not max_error <= _ADDITIVITY_TOLERANCE:
        raise ConsistencyError(
            f"contributions miss the model's output by {max_error:.3g}; are its covers consistent?"
        )


def mean_contributions(rows: DataFrame, models: Mapping[int, RiskModel]) -> DataFrame:
    """Return the signed mean contribution and magnitude rank per model and input. Only partial sums are shuffled."""
    if not models:
        raise ModelNotFoundError("there is no model to explain")
    terms = [
        (model_id, name)
        for model_id, model in models.items()
        for name in model.features
    ]
    term_lookup = create_lookup_df(
        rows.sparkSession,
        [(place, *term) for place, term in enumerate(terms)],
        f"place int, {MODEL_ID} bigint, feature string",
    )
    require_columns(
        rows, dict.fromkeys(name for _, name in terms), "the table to explain"
    )
    explained = rows.select(
        F.concat(*map(_contributions, models.values())).alias("_contributions")
    )
    exploded = explained.select(F.posexplode("_contributions").alias("place", "shap"))
    by_term = pad_groups(exploded, "place", range(len(terms))).groupBy("place")
    means = by_term.agg(F.avg("shap").alias("mean_shap")).join(term_lookup, "place")
    rank_window = Window.partitionBy(MODEL_ID).orderBy(
        _magnitude_sort_key(F.col("mean_shap")), "place"
    )
    return means.select(
        MODEL_ID,
        "feature",
        "mean_shap",
        F.row_number().over(rank_window).alias("direction_rank"),
    )


def estimate_importance(
    rows: DataFrame,
    model: RiskModel,
    tolerance: float = 0.03,
    seed: int = SEED,
    with_inputs: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Estimate each input's mean absolute contribution from a seeded sample of rows.

    All rows are counted, but only the sample is passed to ``with_inputs``, which may derive the model's inputs, and
    explained. The sample grows until four standard errors are within ``tolerance`` times the largest estimate.
    """
    abs_exprs = [f"abs(_contributions[{place}])" for place in range(len(model.inputs))]
    means, stddevs = (
        ", ".join(f"zeroifnull({agg}({expr}))" for expr in abs_exprs)
        for agg in ("avg", "stddev")
    )
    agg_exprs = "count(*)", f"array({means})", f"array_max(array({stddevs}))"
    row_count = rows.count()
    target_size = _FIRST_SAMPLE
    while True:
        sample = _with_explanation_columns(
            with_inputs(
                rows.sample(target_size / row_count, seed)
                if target_size < row_count
                else rows
            ),
            model,
        )
        sample_size, estimates, max_stddev = sample.selectExpr(*agg_exprs).first()
        error = _STANDARD_ERRORS * max_stddev / math.sqrt(sample_size or 1)
        max_error = tolerance * max(estimates)
        if error <= max_error or target_size >= row_count:
            break
        target_size *= max(2.0, (error / max_error) ** 2)

    ranked = sorted(zip(model.features, estimates), key=lambda pair: -pair[1])
    return create_local_df(
        rows.sparkSession,
        [
            (name, row_count, estimate, rank)
            for rank, (name, estimate) in enumerate(ranked, start=1)
        ],
        "feature string, row_count bigint, importance_estimate double, importance_rank int",
    )
