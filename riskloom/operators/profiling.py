"""Exact data profiling: shape, missing values, summary statistics, distributions, correlations and outliers."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import cached_property, reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from riskloom.functions.numbers import number, pearson
from riskloom.functions.times import timestamp_literal
from riskloom.operators.columns import (
    COLUMN_NAME,
    pad_groups,
    nan_as_null,
    numeric_columns,
    unpivot_categorical,
    unpivot_numeric,
    text_columns,
)
from riskloom.operators.ordering import ColumnValueCounts, to_fraction, with_row_number
from riskloom.runtime import create_lookup_df

_WHISKER_IQR_MULTIPLIER = Fraction(3, 2)
# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39
_SMALLEST_DENSITY = 1e-300


def overview(table: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and null/NaN count, plus the table's shape."""
    column_stats = [
        F.struct(
            F.lit(name).alias(COLUMN_NAME),
            F.lit(data_type).alias("data_type"),
            F.count(name).alias("present"),
        )
        for name, data_type in table.dtypes
    ]
    counts_df = nan_as_null(table).agg(
        F.count("*").alias("row_count"), F.array(*column_stats).alias("columns")
    )
    missing_count = F.col("row_count") - F.col("col.present")
    return counts_df.select("row_count", F.posexplode("columns")).select(
        f"col.{COLUMN_NAME}",
        (F.col("pos") + 1).alias("column_no"),
        "col.data_type",
        "row_count",
        F.lit(len(column_stats)).alias("column_count"),
        missing_count.alias("missing_count"),
        F.try_divide(100.0 * missing_count, F.col("row_count")).alias(
            "missing_percent"
        ),
    )


def first_rows(table: DataFrame, order_col: str, num_rows: int = 5) -> DataFrame:
    """Return the first rows by a timestamp or ID column, numbered as ``row_no``. The other columns break ties.

    The sort column is read on its own first, so the full scan can skip files that contain only later rows.
    """
    cutoff = (
        table.select(order_col)
        .orderBy(order_col)
        .limit(num_rows)
        .agg(F.max(order_col))
        .first()[0]
    )
    bound = (
        timestamp_literal(cutoff)
        if isinstance(table.schema[order_col].dataType, TimestampNTZType)
        else F.lit(cutoff)
    )
    candidates_df = table.filter(
        F.col(order_col).isNull() | (F.col(order_col) <= bound)
    )
    sort_keys = [
        F.col(order_col),
        *(F.col(name) for name in table.columns if name != order_col),
    ]
    return with_row_number(
        nan_as_null(candidates_df).orderBy(*sort_keys).limit(num_rows),
        "row_no",
        sort_keys,
    )


def _category_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        unpivot_categorical(table, columns)
        .groupBy(COLUMN_NAME, "category")
        .agg(F.count("*").alias("value_count"))
    )


def category_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts for low-cardinality columns, ranked by descending frequency."""
    rank_window = Window.partitionBy(COLUMN_NAME).orderBy(
        F.desc("value_count"), "category"
    )
    return _category_counts(table, columns).withColumn(
        "count_rank", F.row_number().over(rank_window)
    )


def text_summary(table: DataFrame) -> DataFrame:
    """Return the count, distinct count and mode (smallest value on ties) of each text column, including IDs."""
    columns = text_columns(table)
    count = F.col("value_count")
    mode = F.min(F.when(count.isNotNull(), F.struct(-count, "category", "value_count")))
    per_column = pad_groups(
        _category_counts(table, columns), COLUMN_NAME, columns
    ).groupBy(COLUMN_NAME)
    return per_column.agg(
        F.coalesce(F.sum(count), F.lit(0)).alias("value_count"),
        F.count("category").alias("distinct_count"),
        mode["category"].alias("top_value"),
        mode["value_count"].alias("top_count"),
    )


def correlations(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the pairwise-complete Pearson correlation of each ordered column pair; null if either is constant."""
    pair_aggs = {
        frozenset(pair): _pairwise_correlation(*pair).alias(f"pair_{index}")
        for index, pair in enumerate(combinations_with_replacement(columns, 2))
    }
    aggregated_df = table.select(*(number(name).alias(name) for name in columns)).agg(
        *pair_aggs.values()
    )
    pair_aliases = dict(zip(pair_aggs, aggregated_df.columns))
    cells = [
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            f"{pair_aliases[frozenset((a, b))]}.*",
        )
        for a, b in product(columns, repeat=2)
    ]
    return aggregated_df.select(F.array(*cells).alias("cells")).select(
        F.inline("cells")
    )


def _pairwise_correlation(col_a: str, col_b: str) -> Column:
    a = F.when(F.col(col_b).isNotNull(), F.col(col_a))
    b = F.when(F.col(col_a).isNotNull(), F.col(col_b))
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    coefficient = (
        F.lit(1.0)
        if col_a == col_b
        else pearson(F.covar_pop(a, b), F.var_pop(a), F.var_pop(b))
    )
    return F.struct(
        F.count(a).alias("pair_count"),
        F.when(both_vary, coefficient).alias("correlation"),
    )


class Distributions(ColumnValueCounts):
    """Distribution statistics for a table's numeric columns, all derived from a single value-count aggregation."""

    def __init__(self, table: DataFrame, columns: Sequence[str] | None = None):
        self._table = table
        self._columns = list(columns or numeric_columns(table))
        super().__init__(table, self._columns)

    @cached_property
    def quartiles(self) -> dict[str, list[Fraction]]:
        """The exact Q1, median and Q3 of each non-empty column."""
        brackets = self.brackets([0.25, 0.5, 0.75])
        return {
            name: [bracket.interpolated for bracket in col_brackets]
            for name, col_brackets in brackets.items()
        }

    def summary(self) -> DataFrame:
        """Return the count, mean, sample standard deviation, min, quartiles and max of each column."""
        stats = {
            name: tuple(map(float, quartiles))
            for name, quartiles in self.quartiles.items()
        }
        counts_df = self._with_figures(
            self.counts, stats, "q1 double, median_value double, q3 double"
        )
        mean, stddev = _mean_and_stddev("median_value")
        per_column = pad_groups(counts_df, COLUMN_NAME, self._columns).groupBy(
            COLUMN_NAME
        )
        return per_column.agg(
            _count_where(F.lit(True)).alias("value_count"),
            mean.alias("mean_value"),
            stddev.alias("std_value"),
            F.min("value").alias("min_value"),
            *(F.max(name).alias(name) for name in ("q1", "median_value", "q3")),
            F.max("value").alias("max_value"),
        )

    def histogram(
        self, columns: Sequence[str], bins: int | None = None, decimals: int = 2
    ) -> DataFrame:
        """Count values in equal-width bins, including empty bins. By default the bin count is derived from the data.

        Values are scaled to integers by ``10**decimals``, so a value on an edge always falls in the bin to its right.
        Extreme outliers can require millions of bins, so the bins are generated on the executors.
        """
        spark = self._table.sparkSession
        scale = 10**decimals
        bin_params, empty_bin_dfs = {}, []
        for name in self._with_values(columns):
            low, high = self.extremes[name]
            low, high, num_bins = (
                (low, high, bins or self._bin_total(name))
                if low < high
                else (low - 0.5, high + 0.5, 1)
            )
            bin_params[name] = (
                num_bins,
                low,
                high,
                round(to_fraction(low) * scale),
                round((to_fraction(high) - to_fraction(low)) * scale),
            )
            empty_bin_dfs.append(
                spark.range(num_bins).select(F.lit(name), "id", F.lit(0))
            )
        schema = "bin_total bigint, low double, high double, low_units bigint, span_units bigint"

        num_bins = F.col("bin_total")
        scaled_offset = (
            F.rint(F.col("value") * scale).cast("bigint") - F.col("low_units")
        ).cast("decimal(18,0)")
        bin_no = F.least(
            F.call_function("div", scaled_offset * num_bins, F.col("span_units")),
            num_bins - 1,
        )
        binned_df = self._with_figures(self.counts, bin_params, schema).select(
            COLUMN_NAME, bin_no.alias("bin_no"), "count"
        )
        bin_counts_df = (
            reduce(DataFrame.union, empty_bin_dfs, binned_df)
            .groupBy(COLUMN_NAME, "bin_no")
            .sum("count")
        )

        def get_bin_edge(index: Column) -> Column:
            return F.col("low") + (F.col("high") - F.col("low")) * index / num_bins

        return self._with_figures(bin_counts_df, bin_params, schema).select(
            COLUMN_NAME,
            "bin_no",
            num_bins,
            get_bin_edge(F.col("bin_no")).alias("lower_edge"),
            get_bin_edge(F.col("bin_no") + 1).alias("upper_edge"),
            F.col("sum(count)").alias("value_count"),
        )

    def density(self, columns: Sequence[str], num_points: int = 200) -> DataFrame:
        """Estimate each non-constant column's Gaussian kernel density on a uniform grid, using Scott's bandwidth.

        Each distinct value is paired only with the grid points within its kernel cutoff.
        """
        kde_params = {}
        for name, stddev in self._deviations(columns).items():
            low, high = self.extremes[name]
            kde_params[name] = (
                low,
                high,
                stddev * self.sizes[name] ** -0.2,
                self.sizes[name],
            )
        counts_df = self._with_figures(
            self.counts,
            kde_params,
            "low double, high double, bandwidth double, size bigint",
        )

        value = F.col("value")
        low = F.col("low")
        span = F.col("high") - F.col("low")
        bandwidth = F.col("bandwidth")
        last_index = num_points - 1
        grid_pos = (value - low) / span * last_index
        radius = _KERNEL_CUTOFF * bandwidth / span * last_index
        # Pair the minimum value with the whole grid so that points beyond every kernel's cutoff are still reported.
        end_index = F.when(value == low, last_index).otherwise(
            F.least(F.ceil(grid_pos + radius), F.lit(last_index))
        )
        grid_indices = F.sequence(
            F.greatest(F.floor(grid_pos - radius), F.lit(0)).cast("int"),
            end_index.cast("int"),
        )
        grid_value = low + span * F.col("point_no") / last_index
        distance = (grid_value - value) / bandwidth
        kernel_sums_df = (
            counts_df.withColumn("point_no", F.explode(grid_indices))
            .groupBy(COLUMN_NAME, "point_no")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("low", "high", "bandwidth", "size")
                ),
                F.sum(F.col("count") * F.exp(-distance * distance / 2)).alias("mass"),
            )
        )
        density = F.col("mass") / F.col("size") / (bandwidth * math.sqrt(2 * math.pi))
        thresholded = F.when(density < _SMALLEST_DENSITY, 0.0).otherwise(density)
        return kernel_sums_df.select(
            COLUMN_NAME,
            "point_no",
            grid_value.alias("grid_value"),
            bandwidth,
            thresholded.alias("density"),
        )

    def box_plot(self, columns: Sequence[str]) -> DataFrame:
        """Return quartiles, whiskers and outlier counts. Whiskers end at the furthest values within 1.5 IQR."""
        value = F.col("value")
        inlier_value = F.when(
            value.between(F.col("low_fence"), F.col("high_fence")), value
        )
        per_column = pad_groups(
            self._with_fences(self.counts, columns), COLUMN_NAME, columns
        ).groupBy(COLUMN_NAME)
        return per_column.agg(
            _count_where(F.lit(True)).alias("value_count"),
            *(F.max(name).alias(name) for name in ("q1", "median_value", "q3")),
            F.min(inlier_value).alias("lower_whisker"),
            F.max(inlier_value).alias("upper_whisker"),
            _count_where(value < F.col("low_fence")).alias("low_outliers"),
            _count_where(value > F.col("high_fence")).alias("high_outliers"),
        )

    def outliers(self, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
        """Return one row per value outside the box plot fences, with the ``keep`` columns of its source row."""
        values_df = self._with_fences(
            unpivot_numeric(self._table, columns, keep), columns
        )
        is_low = F.col("value") < F.col("low_fence")
        return values_df.filter(is_low | (F.col("value") > F.col("high_fence"))).select(
            COLUMN_NAME,
            *keep,
            F.col("value").alias("outlier_value"),
            F.when(is_low, "low").otherwise("high").alias("direction"),
            F.when(is_low, F.col("low_fence"))
            .otherwise(F.col("high_fence"))
            .alias("fence"),
        )

    def _with_values(self, columns: Sequence[str]) -> list[str]:
        return [name for name in columns if name in self.sizes]

    def _with_figures(
        self, df: DataFrame, stats: dict[str, tuple], schema: str
    ) -> DataFrame:
        """Join per-column statistics onto ``df`` by column name, dropping rows for columns that have none."""
        rows = [(name, *values) for name, values in stats.items()]
        return df.join(
            create_lookup_df(df.sparkSession, rows, f"{COLUMN_NAME} string, {schema}"),
            COLUMN_NAME,
        )

    def _with_fences(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        stats = {}
        for name in self._with_values(columns):
            q1, median, q3 = self.quartiles[name]
            fence_offset = _WHISKER_IQR_MULTIPLIER * (q3 - q1)
            stats[name] = tuple(
                map(float, (q1, median, q3, q1 - fence_offset, q3 + fence_offset))
            )
        schema = "q1 double, median_value double, q3 double, low_fence double, high_fence double"
        return self._with_figures(df, stats, schema)

    def _deviations(self, columns: Sequence[str]) -> dict[str, float]:
        """Return the sample standard deviation of each non-constant column."""
        non_constant = [
            name
            for name in self._with_values(columns)
            if self.extremes[name][0] < self.extremes[name][1]
        ]
        approx_medians = {name: (self.near_median(name),) for name in non_constant}
        counts_df = self._with_figures(self.counts, approx_medians, "center double")
        return dict(
            counts_df.groupBy(COLUMN_NAME).agg(_mean_and_stddev("center")[1]).collect()
        )

    def _bin_total(self, name: str) -> int:
        """Return the larger of the Sturges and Freedman-Diaconis bin counts, computed without rounding error."""
        size, (low, high), (q1, _, q3) = (
            self.sizes[name],
            self.extremes[name],
            self.quartiles[name],
        )
        sturges_bins = (size - 1).bit_length() + 1
        if q1 == q3:
            return sturges_bins
        fd_bins_cubed = (
            (to_fraction(high) - to_fraction(low)) / (2 * (q3 - q1))
        ) ** 3 * size
        rounded_root = round(math.cbrt(fd_bins_cubed))
        return max(
            sturges_bins,
            rounded_root if rounded_root**3 >= fd_bins_cubed else rounded_root + 1,
        )


def _count_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))


def _mean_and_stddev(center_col: str) -> tuple[Column, Column]:
    """Return mean and sample stddev aggregates over value counts, centered to avoid catastrophic cancellation."""
    offset = F.col("value") - F.col(center_col)
    count = F.col("count")
    n = F.sum(count)
    offset_sum = F.sum(count * offset)
    sum_squares = F.sum(count * offset * offset)
    return F.max(center_col) + offset_sum / n, F.sqrt(
        F.try_divide(sum_squares - offset_sum * offset_sum / n, n - 1)
    )
