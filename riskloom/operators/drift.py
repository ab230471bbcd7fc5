"""Feature and score drift between incoming data and a model's training baseline.

Drift is measured by the population stability index (PSI), using only row counts per period, feature and bin.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import number
from riskloom.operators.columns import COLUMN_NAME, unpivot_numeric
from riskloom.operators.ordering import ValueOrder
from riskloom.runtime import create_lookup_df

BINS = 10
# Conventional PSI threshold for a significant distribution shift.
PSI_ALERT_THRESHOLD = 0.25

_MIN_BIN_PROPORTION = 0.0001

BinEdges = Mapping[str, Sequence[float]]


def compute_decile_edges(baseline_df: DataFrame, columns: Sequence[str]) -> BinEdges:
    """Return the nine decile edges of each column, or an empty list for a column with no values."""
    order = ValueOrder(unpivot_numeric(baseline_df, columns), "value", [COLUMN_NAME])
    ranks = {
        group: [(decile * size - 1) // BINS for decile in range(1, BINS)]
        for group, size in order.totals().items()
    }
    values = order.values_at(ranks)
    return {
        name: [values[name,][rank] for rank in ranks.get((name,), [])]
        for name in columns
    }


def _bin_counts(
    df: DataFrame, bin_edges: BinEdges, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the bin ``counts`` per group and ``feature``. The last bin is reserved for missing values.

    Bin indexes are unpivoted as separate columns. Collecting them into an array first generates a method too large for
    the JVM to JIT-compile, which runs several times slower.
    """

    def assign_bin(name: str) -> Column:
        value = number(name)
        bin_expr = F.when(value.isNull(), BINS)
        for index, edge in enumerate(sorted(bin_edges[name])):
            bin_expr = bin_expr.when(value <= edge, index)
        return bin_expr.otherwise(len(bin_edges[name])).alias(name)

    binned_df = df.unpivot(
        list(by), [assign_bin(name) for name in bin_edges], "feature", "bin"
    )
    counts = F.array(*(F.count_if(F.col("bin") == index) for index in range(BINS + 1)))
    return binned_df.groupBy(*by, "feature").agg(counts.alias("counts"))


def compute_psi(
    baseline_df: DataFrame,
    current_df: DataFrame,
    bin_edges: BinEdges,
    period: str,
    threshold: float = PSI_ALERT_THRESHOLD,
) -> DataFrame:
    """Compute ``row_count``, ``missing_count``, ``psi`` and ``is_drifted`` per ``period`` and feature.

    A value's bin is the number of its feature's edges below it. If the baseline is empty, ``psi`` and ``is_drifted``
    are null.
    """
    baseline_counts = _bin_counts(baseline_df, bin_edges).collect()
    proportions = [
        (name, [count / sum(counts) for count in counts])
        for name, counts in baseline_counts
    ]
    expected_df = create_lookup_df(
        current_df.sparkSession, proportions, "feature string, shares array<double>"
    )

    def compute_psi_term(count: Column, proportion: Column) -> Column:
        actual, expected = (
            F.greatest(p, F.lit(_MIN_BIN_PROPORTION))
            for p in (count / F.col("row_count"), proportion)
        )
        return (actual - expected) * F.log(actual / expected)

    def sum_array(values: Column, zero: Column) -> Column:
        return F.aggregate(values, zero, lambda acc, x: acc + x)

    joined_df = _bin_counts(current_df, bin_edges, [period]).join(
        expected_df, "feature", "left"
    )
    counts_df = joined_df.withColumn(
        "row_count", sum_array(F.col("counts"), F.lit(0).cast("bigint"))
    )
    psi_df = counts_df.withColumn(
        "psi", sum_array(F.zip_with("counts", "shares", compute_psi_term), F.lit(0.0))
    )
    missing_count = F.col("counts")[BINS].alias("missing_count")
    is_drifted = (F.col("psi") >= threshold).alias("is_drifted")
    return psi_df.select(
        period, "feature", "row_count", missing_count, "psi", is_drifted
    )
