"""Exact ranks, quantiles and running totals without a global sort.

An unpartitioned window runs in a single task, and ``percentile`` holds every distinct value in one buffer. This module
instead splits a column into range buckets, called *slices*, and counts their rows in one aggregation. The counts give
each slice's offset, so rows only need sorting within their slice, and a quantile only needs the slice that contains
it. Oversized slices are split again. Single-value slices need no sorting, so even heavy skew, such as one value in a
third of all rows, does not cause a bottleneck.

Only slice metadata is collected and broadcast. Its size depends on how many orders of magnitude the values span and
on ``_NEW_SLICES_PER_PASS``, not on the row count.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.numbers import number, double_array_literal, quote_identifier
from riskloom.operators.columns import COLUMN_NAME, unpivot_numeric
from riskloom.runtime import group_row_limit, create_lookup_df, materialize

Group = tuple
Value = int | float | Decimal

ROWS = "_rows"

# Initial slices are log-scaled, so they need no column statistics: each spans 0.4% of its values' magnitude.
_SLICES_PER_LOG_UNIT = 256
_LAST_COARSE_SLICE = 1 << 19
_NEW_SLICES_PER_PASS = 1 << 16
_MAX_SUBSLICES = 1 << 11


@dataclass(eq=False)
class Slice:
    """One group's range bucket from ``low`` to ``high``, with its totals and those of all preceding slices."""

    group: Group
    number: int
    low: Value
    high: Value
    sums: dict[str, int]
    before: dict[str, int] = field(default_factory=dict)

    @property
    def tied(self) -> bool:
        return self.low == self.high


class ValueOrder:
    """Order statistics of a numeric column for a small number of groups, such as columns, classes or months.

    ``by`` lists the non-null grouping columns, and ``weights`` lists integer-valued columns to sum alongside the row
    count. Nulls are ignored, and NaN must already be converted to null. The input is read once per pass, so it should
    be a plain scan or materialized. A lower ``resolution`` collects fewer, wider slices without changing the results.
    """

    def __init__(
        self,
        df: DataFrame,
        value: str,
        by: Sequence[str] = (),
        weights: Sequence[str] = (),
        resolution: int = _SLICES_PER_LOG_UNIT,
    ):
        self._frame = df.filter(F.col(value).isNotNull())
        self._value = value
        self._by = list(by)
        self._weights = list(weights)
        self._types = dict(df.dtypes)
        self._resolution = resolution
        self._keys = [*by, "_slice"]
        self._cuts: list[DataFrame] = []
        self._next_number = _LAST_COARSE_SLICE + 1
        self.slices: dict[Group, list[Slice]] = {}
        self._measure(self._with_slice(self._frame), replacing=())

    def totals(self, weight: str = ROWS) -> dict[Group, int]:
        """Return the row count, or the sum of ``weight``, for each non-empty group."""
        return {
            group: slices[-1].before[weight] + slices[-1].sums[weight]
            for group, slices in self.slices.items()
        }

    def extremes(self) -> dict[Group, tuple[Value, Value]]:
        return {
            group: (slices[0].low, slices[-1].high)
            for group, slices in self.slices.items()
        }

    def slice_at(self, group: Group, position: int, weight: str = ROWS) -> Slice:
        """Return the slice containing a zero-based position in the group's sorted rows."""
        return self.slices[group][
            bisect_right(
                self.slices[group], position, key=lambda slc: slc.before[weight]
            )
            - 1
        ]

    def quantiles(
        self, probabilities: Sequence[float], weight: str = ROWS
    ) -> dict[Group, list[Fraction]]:
        """Compute exact quantiles, linearly interpolated at zero-based position ``probability * (n - 1)``."""
        return {
            group: [bracket.interpolated for bracket in brackets]
            for group, brackets in self.brackets(probabilities, weight).items()
        }

    def brackets(
        self, probabilities: Sequence[float], weight: str = ROWS
    ) -> dict[Group, list[QuantileBracket]]:
        """Return the two adjacent values that bound each quantile."""
        group_positions = {
            group: [to_fraction(p) * (n - 1) for p in probabilities]
            for group, n in self.totals(weight).items()
        }
        bounds = {
            group: [fn(pos) for pos in positions for fn in (math.floor, math.ceil)]
            for group, positions in group_positions.items()
        }
        values = self.values_at(bounds, weight)
        return {
            group: [
                QuantileBracket(
                    values[group][math.floor(pos)],
                    values[group][math.ceil(pos)],
                    pos % 1,
                )
                for pos in positions
            ]
            for group, positions in group_positions.items()
        }

    def values_at(
        self, positions: Mapping[Group, Sequence[int]], weight: str = ROWS
    ) -> dict[Group, dict[int, Value]]:
        """Return the values at zero-based positions in each sorted group. Each row spans ``weight`` positions."""
        max_rows = self._row_limit()
        self.refine(
            lambda: [
                slc
                for slc in self._holders(positions, weight)
                if slc.sums[ROWS] > max_rows
            ]
        )

        values: dict[Group, dict[int, Value]] = {group: {} for group in positions}
        unresolved_slices = []
        for slc, slice_positions in self._holders(positions, weight).items():
            if slc.tied:
                values[slc.group].update(dict.fromkeys(slice_positions, slc.low))
            else:
                unresolved_slices.append(
                    (*slc.group, slc.number, slc.before[weight], slice_positions)
                )
        if unresolved_slices:
            for *group, position, value in self._pick(
                unresolved_slices, weight
            ).collect():
                values[tuple(group)][position] = value
        return values

    def with_mean_position(
        self,
        df: DataFrame,
        position_col: str,
        count_col: str,
        groups: Sequence[Group] = (),
    ) -> DataFrame:
        """Add each row's one-based rank, averaging ties, and the number of ranked rows in its group.

        ``df`` must contain the rows this instance was built from, or just those in ``groups``, and may have extra
        columns. Null values get null results. No shuffle is needed if every relevant slice has a single value.
        """
        offsets_df, window = self._with_offsets(df, [ROWS])
        doubled_rank = F.col(f"_sum{ROWS}") + 1
        if not all(
            slc.tied for group in groups or self.slices for slc in self.slices[group]
        ):
            doubled_rank = F.when(F.col("_tied"), doubled_rank).otherwise(
                F.rank().over(window) + F.count("*").over(window)
            )
        mean_rank = F.col(f"_before{ROWS}") + doubled_rank / 2
        return offsets_df.select(
            *df.columns, mean_rank.alias(position_col), F.col("_count").alias(count_col)
        )

    def with_running_totals(self, df: DataFrame) -> DataFrame:
        """Replace each weight with its cumulative sum within the group, ordered by value and including ties."""
        offsets_df, window = self._with_offsets(df, self._weights)

        def build_running_total(weight: str) -> Column:
            local_sum = F.when(F.col("_tied"), F.col(f"_sum{weight}")).otherwise(
                F.sum(weight).over(window)
            )
            return (F.col(f"_before{weight}") + local_sum).alias(weight)

        return offsets_df.select(
            *(
                build_running_total(name) if name in self._weights else name
                for name in df.columns
            )
        )

    def refine(self, select_slices: Callable[[], Iterable[Slice]]) -> None:
        """Split slices into equal-width subslices, one pass at a time, until ``select_slices`` has none to split."""
        while slices_to_split := [slc for slc in select_slices() if not slc.tied]:
            num_subslices = min(
                _MAX_SUBSLICES, max(2, _NEW_SLICES_PER_PASS // len(slices_to_split))
            )
            first_new_number, splits = self._next_number, []
            for parent in slices_to_split:
                splits.append(
                    (
                        *parent.group,
                        parent.number,
                        parent.low,
                        float(parent.high - parent.low),
                        num_subslices,
                        self._next_number,
                    )
                )
                self._next_number += num_subslices + 1
            columns = f"_low {self._types[self._value]}, _span double, _parts int, _first bigint"
            self._cuts.append(self._lookup(splits, columns))
            self._measure(
                self._with_slice(self._frame).filter(
                    F.col("_slice") >= first_new_number
                ),
                replacing=slices_to_split,
            )

    def _row_limit(self) -> int:
        return group_row_limit(self._frame.sparkSession, sum(self.totals().values()))

    def _all_slices(self) -> list[Slice]:
        return [slc for slices in self.slices.values() for slc in slices]

    def _lookup(self, rows: Iterable[Sequence], columns: str) -> DataFrame:
        """Build a broadcast lookup table with one row per slice: group keys, slice number, then ``columns``."""
        schema = ", ".join(
            [
                *(f"{quote_identifier(name)} {self._types[name]}" for name in self._by),
                "_slice bigint",
                columns,
            ]
        )
        return create_lookup_df(self._frame.sparkSession, rows, schema)

    def _with_slice(self, df: DataFrame) -> DataFrame:
        value = quote_identifier(self._value)
        log_bucket = f"least(floor(log1p(abs(double({value}))) * {self._resolution}), {_LAST_COARSE_SLICE})"
        sliced_df = df.withColumn(
            "_slice", F.expr(f"bigint(sign({value})) * {log_bucket}")
        )
        for splits_df in self._cuts:
            refined_slice = F.expr(
                f"coalesce(_first + floor(double({value} - _low) / _span * _parts), _slice) AS _slice"
            )
            sliced_df = sliced_df.join(splits_df, self._keys, "left").select(
                *df.columns, refined_slice
            )
        return sliced_df

    def _measure(self, sliced_df: DataFrame, replacing: Iterable[Slice]) -> None:
        sum_names = [ROWS, *self._weights]
        num_group_cols = len(self._by)
        summary_df = sliced_df.groupBy(*self._keys).agg(
            F.min(self._value),
            F.max(self._value),
            F.count("*"),
            *map(F.sum, self._weights),
        )
        replaced_slices = set(replacing)
        current_slices = [
            slc for slc in self._all_slices() if slc not in replaced_slices
        ]
        for row in summary_df.collect():
            slice_number, low, high, *sums = row[num_group_cols:]
            current_slices.append(
                Slice(
                    row[:num_group_cols],
                    slice_number,
                    low,
                    high,
                    dict(zip(sum_names, map(int, sums))),
                )
            )

        self.slices = {}
        for slc in sorted(current_slices, key=lambda s: s.low):
            preceding = self.slices.setdefault(slc.group, [])
            slc.before = {
                name: (
                    preceding[-1].before[name] + preceding[-1].sums[name]
                    if preceding
                    else 0
                )
                for name in sum_names
            }
            preceding.append(slc)

    def _holders(
        self, positions: Mapping[Group, Sequence[int]], weight: str
    ) -> dict[Slice, list[int]]:
        positions_by_slice = defaultdict(list)
        for group, group_positions in positions.items():
            for position in set(group_positions):
                positions_by_slice[self.slice_at(group, position, weight)].append(
                    position
                )
        return positions_by_slice

    def _pick(self, unresolved_slices: Sequence[Sequence], weight: str) -> DataFrame:
        """Return one row per requested position, sorting distinct values only in the slices that contain one."""
        positions_df = self._lookup(
            unresolved_slices, "_before bigint, _positions array<bigint>"
        )
        counts_df = (
            self._with_slice(self._frame)
            .join(positions_df, self._keys)
            .groupBy(*self._keys, "_before", "_positions", self._value)
            .agg((F.count("*") if weight == ROWS else F.sum(weight)).alias("_weight"))
        )
        cumulative_weight = F.sum("_weight").over(
            Window.partitionBy(*self._keys).orderBy(self._value)
        )
        return (
            counts_df.withColumn("_end", F.col("_before") + cumulative_weight)
            .withColumn("_position", F.explode("_positions"))
            .filter("_position >= _end - _weight AND _position < _end")
            .select(*self._by, "_position", self._value)
        )

    def _with_offsets(
        self, df: DataFrame, weights: Sequence[str]
    ) -> tuple[DataFrame, WindowSpec]:
        """Return the rows joined with their slice's totals and offsets, plus a window with bounded partition sizes.

        Rows in single-value slices and rows with null values need no sorting, so they are salted by input partition.
        """
        max_rows = self._row_limit()
        self.refine(
            lambda: [slc for slc in self._all_slices() if slc.sums[ROWS] > max_rows]
        )

        group_counts = self.totals()
        columns = ["_tied boolean", "_count bigint"]
        for name in weights:
            sum_type = (
                "decimal(38,0)"
                if self._types.get(name, "").startswith("decimal")
                else "bigint"
            )
            columns += [f"_before{name} {sum_type}", f"_sum{name} {sum_type}"]
        rows = [
            (*slc.group, slc.number, slc.tied, group_counts[slc.group])
            + tuple(
                totals[name] for name in weights for totals in (slc.before, slc.sums)
            )
            for slc in self._all_slices()
        ]
        offsets_df = self._with_slice(df).join(
            self._lookup(rows, ", ".join(columns)), self._keys, "left"
        )
        salted_df = offsets_df.withColumn(
            "_salt", F.when(~F.col("_tied"), 0).otherwise(F.spark_partition_id())
        )
        return salted_df, Window.partitionBy(*self._keys, "_salt").orderBy(self._value)


@dataclass(frozen=True)
class QuantileBracket:
    """The two adjacent values that bound a quantile, and the interpolation ``fraction`` between them."""

    below: Value
    above: Value
    fraction: Fraction

    @property
    def interpolated(self) -> Fraction:
        return (
            to_fraction(self.below)
            + (to_fraction(self.above) - to_fraction(self.below)) * self.fraction
        )


def to_fraction(value: Value | Fraction) -> Fraction:
    """Convert a number via its string form, so 0.1 becomes exactly 1/10 rather than the nearest double."""
    return Fraction(str(value))


class ColumnValueCounts:
    """Value counts for several numeric columns, computed in one scan, and the exact quantiles derived from them.

    ``counts`` has ``column_name``, ``value`` and ``count``. It is much smaller than the input and has no hot keys.
    All-null columns are omitted.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        resolution: int = _SLICES_PER_LOG_UNIT,
    ):
        self.counts = materialize(
            unpivot_numeric(df, columns).groupBy(COLUMN_NAME, "value").count()
        )
        self._order = ValueOrder(
            self.counts, "value", [COLUMN_NAME], ["count"], resolution
        )
        self.sizes = {
            name: size for (name,), size in self._order.totals("count").items()
        }
        self.extremes = {
            name: bounds for (name,), bounds in self._order.extremes().items()
        }

    def brackets(
        self, probabilities: Sequence[float]
    ) -> dict[str, list[QuantileBracket]]:
        return {
            name: brackets
            for (name,), brackets in self._order.brackets(
                probabilities, "count"
            ).items()
        }

    def values_if_few(self, max_distinct: int) -> dict[str, list[float]]:
        """Return the distinct values of each column whose cardinality is at most ``max_distinct``."""
        low_cardinality_df = (
            self.counts.groupBy(COLUMN_NAME)
            .count()
            .filter(F.col("count") <= max_distinct)
            .select(COLUMN_NAME)
        )
        return dict(
            self.counts.join(F.broadcast(low_cardinality_df), COLUMN_NAME)
            .groupBy(COLUMN_NAME)
            .agg(F.collect_list("value"))
            .collect()
        )

    def moments(
        self, fill_values: Mapping[str, float], row_count: int
    ) -> dict[str, tuple[float, float]]:
        """Return each column's mean and population standard deviation over ``row_count`` rows after imputation."""
        if not fill_values:
            return {}
        offset = (
            F.col("value")
            - F.map_from_arrays(
                F.lit(list(fill_values)), double_array_literal(fill_values.values())
            )[F.col(COLUMN_NAME)]
        )
        sums_df = self.counts.groupBy(COLUMN_NAME).agg(
            F.sum(offset * F.col("count")), F.sum(offset * offset * F.col("count"))
        )
        return {
            name: (
                fill_values[name] + total / row_count,
                math.sqrt(sum_squares / row_count - (total / row_count) ** 2),
            )
            for name, total, sum_squares in sums_df.collect()
        }

    def near_median(self, column: str) -> float:
        """Return an approximate median without another pass over the data."""
        return self._order.slice_at((column,), self.sizes[column] // 2, "count").low


class PercentileRanking:
    """Percentile ranks for several columns: the one-based rank, averaging ties, divided by the non-null count.

    The values 10, 20, 20, 30 rank as 0.25, 0.625, 0.625, 1, which differs from both ``percent_rank`` and ``cume_dist``.
    ``rows`` is the input plus the helper columns needed to evaluate ``position``, ``count`` and ``rank``.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()):
        numeric_df = df.select(*by, *(number(name).alias(name) for name in columns))
        order = ValueOrder(
            numeric_df.unpivot(list(by), list(columns), "_column", "_value"),
            "_value",
            [*by, "_column"],
        )
        self.counts = order.totals()
        self.rows = df
        for name in columns:
            values_df = self.rows.withColumns(
                {"_column": F.lit(name), "_value": number(name)}
            )
            groups = [group for group in self.counts if group[-1] == name]
            ranked_df = order.with_mean_position(
                values_df, f"_position_{name}", f"_count_{name}", groups
            )
            self.rows = ranked_df.drop("_column", "_value")

    @staticmethod
    def count(column: str) -> Column:
        return F.col(f"_count_{column}")

    def position(self, column: str, ascending: bool = True) -> Column:
        position = F.col(f"_position_{column}")
        return position if ascending else self.count(column) + 1 - position

    def rank(self, column: str, ascending: bool = True) -> Column:
        return self.position(column, ascending) / self.count(column)


def with_row_number(
    small_df: DataFrame, output_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add one-based row numbers to a small, fixed-size DataFrame, sorted by ``order_by`` ascending with nulls first."""
    sorted_rows = F.sort_array(
        F.collect_list(
            F.struct(F.struct(*order_by).alias("key"), F.struct("*").alias("row"))
        )
    )
    indexed_df = small_df.agg(sorted_rows.alias("entries")).select(
        F.posexplode("entries.row").alias("place", "row")
    )
    return indexed_df.select((F.col("place") + 1).alias(output_col), "row.*")
