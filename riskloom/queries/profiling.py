"""Data profiling queries for the raw transactions."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import CATEGORIES, CUSTOMER, MONEY
from riskloom.operators.approximate import approx_percentiles, approx_text_summary
from riskloom.operators.columns import nan_as_null
from riskloom.operators.ordering import PercentileRanking
from riskloom.operators.profiling import (
    Distributions,
    category_counts,
    correlations,
    first_rows,
    text_summary,
)
from riskloom.plans.profiling import (
    INGESTED_AT,
    CORRELATION_COLUMNS,
    profile_transactions,
)
from riskloom.queries.sql_parts import (
    SELECT_NAN_AS_NULL,
    unpivot_categories,
    present,
    union_each,
)
from riskloom.runtime import new_shared_path
from riskloom.sources.schemas import DOUBLE, INT, RAW_TRANSACTIONS, TEXT
from riskloom.sources.tables import read_table, table_path

_NUMERIC_COLUMNS = [
    field.name for field in RAW_TRANSACTIONS if field.dataType in (INT, DOUBLE)
]
_TEXT_COLUMNS = [field.name for field in RAW_TRANSACTIONS if field.dataType == TEXT]


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")


def _cells(columns: Iterable[str]) -> str:
    template = (
        f"SELECT '{{0}}' AS column_name, {present('{0}')} AS x, * FROM raw_transactions"
    )
    return f"cells AS (SELECT *, round(x * 100)::BIGINT AS cents FROM ({union_each(template, columns)}))"


def profiling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profiling report and return its overview of columns, types and missing values."""
    report = profile_transactions(
        spark,
        table_path(data_dir, "raw_transactions"),
        new_shared_path(spark, "profile"),
    )
    return report["overview"]


PROFILING_JOB_SQL = " UNION ALL ".join(
    f"""
    SELECT '{field.name}' AS column_name, {position} AS column_no, '{field.dataType.simpleString()}' AS data_type,
        count(*) AS row_count, {len(RAW_TRANSACTIONS)} AS column_count,
        count(*) - count({present(field.name) if field.dataType == DOUBLE else field.name}) AS missing_count,
        100 * missing_count / nullif(row_count, 0) AS missing_percent
    FROM raw_transactions""" for position, field in enumerate(RAW_TRANSACTIONS, start=1)
)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five transactions by ingestion time."""
    return first_rows(_read_transactions(spark, data_dir), INGESTED_AT)


PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY ingested_at, {" NULLS FIRST, ".join(RAW_TRANSACTIONS.names)})::INT AS row_no, *
FROM (SELECT {SELECT_NAN_AS_NULL} FROM raw_transactions)
QUALIFY row_no <= 5
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return Distributions(_read_transactions(spark, data_dir)).summary()


DESCRIBE_NUMERIC_SQL = f"""
WITH {_cells(_NUMERIC_COLUMNS)}
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM cells GROUP BY column_name
"""


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric column in one scan, with a relative rank error of at most 0.001."""
    return approx_percentiles(_read_transactions(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, exact distinct count and most frequent value of each string column."""
    return text_summary(_read_transactions(spark, data_dir))


DESCRIBE_CATEGORICAL_SQL = union_each(
    """
    SELECT '{0}' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(*) AS distinct_count,
        first({0} ORDER BY n DESC, {0}) AS top_value, max(n) AS top_count
    FROM (SELECT {0}, count(*) AS n FROM raw_transactions WHERE {0} IS NOT NULL GROUP BY 1)""",
    _TEXT_COLUMNS,
)


def approx_categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count and dominant value of each string column in bounded memory."""
    return approx_text_summary(_read_transactions(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each product category, channel, provider and pricing strategy."""
    return category_counts(_read_transactions(spark, data_dir), CATEGORIES)


VALUE_COUNTS_SQL = f"""
WITH {unpivot_categories("raw_transactions")}
SELECT column_name, category, count(*) AS value_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INT AS count_rank
FROM cells GROUP BY column_name, category
"""


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's exact percentile rank by amount, both ascending and descending."""
    ranking = PercentileRanking(
        nan_as_null(
            _read_transactions(spark, data_dir).select("transaction_id", "amount")
        ),
        ["amount"],
    )
    return ranking.rows.select(
        "transaction_id",
        "amount",
        ranking.rank("amount").alias("rank_ascending"),
        ranking.rank("amount", ascending=False).alias("rank_descending"),
    )


PERCENTILE_RANK_SQL = """
SELECT transaction_id, amount,
    if(amount IS NULL, NULL, (rank() OVER up + count(*) OVER up) / 2 / count(amount) OVER ()) AS rank_ascending,
    if(amount IS NULL, NULL, (rank() OVER down + count(*) OVER down) / 2 / count(amount) OVER ()) AS rank_descending
FROM (SELECT transaction_id, if(isnan(amount), NULL, amount) AS amount FROM raw_transactions)
WINDOW up AS (ORDER BY amount NULLS LAST), down AS (ORDER BY amount DESC NULLS LAST)
"""


def _monetary_distributions(spark: SparkSession, data_dir: str) -> Distributions:
    return Distributions(_read_transactions(spark, data_dir), MONEY)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of the monetary columns, deriving the bin width from the data."""
    return _monetary_distributions(spark, data_dir).histogram(MONEY)


HISTOGRAM_SQL = f"""
WITH {_cells(MONEY)},
measured AS (
    SELECT column_name, count(x) AS n, min(cents) AS least_cents, max(cents) - min(cents) AS spread,
        quantile_cont(cents, 0.75) - quantile_cont(cents, 0.25) AS iqr
    FROM cells GROUP BY column_name HAVING n > 0),
layout AS (
    SELECT column_name, if(spread = 0, least_cents - 50, least_cents) AS low, if(spread = 0, 100, spread) AS span,
        if(spread = 0, 1, ceil(greatest(log2(n) + 1, spread * cbrt(n) / nullif(2 * iqr, 0))))::BIGINT AS bin_total
    FROM measured),
counts AS (
    SELECT column_name, least((cents - low)::HUGEINT * bin_total // span, bin_total - 1)::BIGINT AS bin_no,
        count(*) AS n
    FROM cells JOIN layout USING (column_name) WHERE x IS NOT NULL GROUP BY ALL)
SELECT column_name, bin_no, bin_total, (low + span / bin_total * bin_no) / 100 AS lower_edge,
    (low + span / bin_total * (bin_no + 1)) / 100 AS upper_edge, coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(bin_total)) AS bin_no FROM layout) LEFT JOIN counts USING (column_name, bin_no)
"""


def density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gaussian kernel density estimates of the monetary columns."""
    return _monetary_distributions(spark, data_dir).density(MONEY)


DENSITY_SQL = f"""
WITH {_cells(MONEY)},
measured AS (
    SELECT column_name, min(x) AS low, max(x) AS high, stddev_samp(x) * pow(count(x), -0.2) AS bandwidth
    FROM cells GROUP BY column_name HAVING low < high),
grid AS (SELECT *, low + (high - low) * point_no / 199 AS grid_value FROM measured, range(200) AS points(point_no)),
curve AS (
    SELECT column_name, point_no::INT AS point_no, grid_value, bandwidth,
        avg(exp(-pow((grid_value - x) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
    FROM grid JOIN cells USING (column_name) GROUP BY column_name, point_no, grid_value, bandwidth)
SELECT * REPLACE (if(density < 1e-300, 0, density) AS density) FROM curve
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between amount, value and the fraud flag."""
    return correlations(_read_transactions(spark, data_dir), CORRELATION_COLUMNS)


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM raw_transactions WHERE NOT isnan({a}::DOUBLE) AND NOT isnan({b}::DOUBLE)"""
    for a, b in product(CORRELATION_COLUMNS, repeat=2)
)


def boxplot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the monetary columns."""
    return _monetary_distributions(spark, data_dir).box_plot(MONEY)


_IQR_FENCES_CTE = f"""{_cells(MONEY)},
fenced AS (
    SELECT * FROM cells JOIN (
        SELECT column_name, quantile_cont(cents, [0.25, 0.75]) AS q,
            q[1] - 1.5 * (q[2] - q[1]) AS low_fence, q[2] + 1.5 * (q[2] - q[1]) AS high_fence
        FROM cells GROUP BY column_name) USING (column_name))"""

BOXPLOT_SUMMARY_SQL = f"""
WITH {_IQR_FENCES_CTE}
SELECT column_name, count(x) AS value_count,
    quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3,
    min(x) FILTER (cents >= low_fence) AS lower_whisker, max(x) FILTER (cents <= high_fence) AS upper_whisker,
    count(*) FILTER (cents < low_fence) AS low_outliers, count(*) FILTER (cents > high_fence) AS high_outliers
FROM fenced GROUP BY column_name
"""


def outlier_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose amount or value falls outside the 1.5 * IQR fences."""
    return _monetary_distributions(spark, data_dir).outliers(
        MONEY, keep=["transaction_id", CUSTOMER, "fraud_result"]
    )


OUTLIER_TRANSACTIONS_SQL = f"""
WITH {_IQR_FENCES_CTE}
SELECT column_name, transaction_id, customer_id, fraud_result, x AS outlier_value,
    if(cents < low_fence, 'low', 'high') AS direction, if(cents < low_fence, low_fence, high_fence) / 100 AS fence
FROM fenced WHERE cents NOT BETWEEN low_fence AND high_fence
"""
