"""Imputation, scaling and encoding queries that fit on one table and transform another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import CATEGORIES, CUSTOMER, MODEL_INPUTS
from riskloom.operators.features import (
    filter_labeled,
    with_amount_statistics,
    with_calendar,
)
from riskloom.operators.preprocess import (
    PROCESSED_NUMERIC_COLUMNS,
    FeatureEncoder,
    MedianImputer,
    ModeImputer,
    Standardizer,
    build_preprocessor,
)
from riskloom.queries.sql_parts import (
    LABELED_ROWS,
    PROCESSED_CTES,
    format_each,
    present,
    timed,
)
from riskloom.runtime import materialize_columnar
from riskloom.sources.tables import read_table

_INDEX_COLUMNS = [f"{name}_index" for name in CATEGORIES]
_NUMERIC_VALUE_SQL = present("{0}")


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labeled(read_table(spark, data_dir, "training_rows"))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing applicant features with the training set medians."""
    imputer = MedianImputer(MODEL_INPUTS).fit(_read_training_rows(spark, data_dir))
    return imputer.transform(read_table(spark, data_dir, "applicants"))


IMPUTE_MEDIAN_SQL = f"""
SELECT applicant_id, {format_each(f"if(fill_{{0}} IS NULL, NULL, coalesce({_NUMERIC_VALUE_SQL}, fill_{{0}})) AS {{0}}", MODEL_INPUTS)}
FROM applicants, (SELECT {format_each(f"median({_NUMERIC_VALUE_SQL}) AS fill_{{0}}", MODEL_INPUTS)} FROM {LABELED_ROWS})
"""


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in transactions with the training set modes."""
    imputer = ModeImputer(CATEGORIES).fit(_read_training_rows(spark, data_dir))
    return imputer.transform(read_table(spark, data_dir, "raw_transactions")).select(
        "transaction_id", *CATEGORIES
    )


def _fill_with_mode_sql(source: str) -> str:
    mode_sql = f"(SELECT {{0}} FROM {source} WHERE {{0}} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    return format_each(
        f"if({mode_sql} IS NULL, NULL, coalesce({{0}}, {mode_sql})) AS {{0}}",
        CATEGORIES,
    )


IMPUTE_MODE_SQL = (
    f"SELECT transaction_id, {_fill_with_mode_sql(LABELED_ROWS)} FROM raw_transactions"
)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize applicant features using the training set means and population standard deviations."""
    scaler = Standardizer(MODEL_INPUTS).fit(_read_training_rows(spark, data_dir))
    return scaler.transform(read_table(spark, data_dir, "applicants"))


_SCALING_STATS_SQL = f"avg({_NUMERIC_VALUE_SQL}) AS center_{{0}}, if(min({_NUMERIC_VALUE_SQL}) < max({_NUMERIC_VALUE_SQL}), stddev_pop({_NUMERIC_VALUE_SQL}), 1) AS spread_{{0}}"
_SCALED_VALUE_SQL = f"({_NUMERIC_VALUE_SQL} - center_{{0}}) / spread_{{0}} AS {{0}}"

STANDARD_SCALE_SQL = f"""
SELECT applicant_id, {format_each(_SCALED_VALUE_SQL, MODEL_INPUTS)}
FROM applicants, (SELECT {format_each(_SCALING_STATS_SQL, MODEL_INPUTS)} FROM {LABELED_ROWS})
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's one-hot vector indices, using the categories seen in the training set."""
    encoder = FeatureEncoder(CATEGORIES).fit(_read_training_rows(spark, data_dir))
    encoded = encoder.transform(read_table(spark, data_dir, "raw_transactions"))
    return encoded.select(
        "transaction_id", *_INDEX_COLUMNS, F.lit(encoder.size).alias("vector_size")
    )


_SORTED_VALUES_SQL = format_each(
    "list_sort(list_distinct(list({0}))) AS all_{0}", CATEGORIES
)


def _vector_positions_sql(offset_sql: str) -> str:
    columns = []
    for name in CATEGORIES:
        columns.append(
            f"({offset_sql} + list_position(all_{name}, {name}) - 1)::INT AS {name}_index"
        )
        offset_sql += f" + len(all_{name})"
    return ", ".join([*columns, f"({offset_sql})::INT AS vector_size"])


ONE_HOT_SQL = f"""
SELECT transaction_id, {_vector_positions_sql("0")} FROM raw_transactions, (SELECT {_SORTED_VALUES_SQL} FROM {LABELED_ROWS})
"""


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the processed table into model inputs: ten standardized numeric features, then the one-hot indices."""
    features = with_calendar(
        with_amount_statistics(read_table(spark, data_dir, "raw_transactions"))
    )
    processed = materialize_columnar(
        features.select(CUSTOMER, *PROCESSED_NUMERIC_COLUMNS, *CATEGORIES)
    )
    preprocessor = build_preprocessor().fit(processed)
    vector_size = F.lit(preprocessor.stages[-1].size).alias("vector_size")
    return preprocessor.transform(processed).select(
        CUSTOMER, *PROCESSED_NUMERIC_COLUMNS, *_INDEX_COLUMNS, vector_size
    )


PREPROCESS_FEATURES_SQL = f"""
WITH {timed()}, {PROCESSED_CTES},
filled AS (
    SELECT customer_id, {format_each("coalesce({0}, median({0}) OVER ()) AS {0}", PROCESSED_NUMERIC_COLUMNS)},
        {_fill_with_mode_sql("processed")}
    FROM processed),
learned AS (SELECT {format_each(_SCALING_STATS_SQL, PROCESSED_NUMERIC_COLUMNS)}, {_SORTED_VALUES_SQL} FROM filled)
SELECT customer_id, {format_each(_SCALED_VALUE_SQL, PROCESSED_NUMERIC_COLUMNS)},
    {_vector_positions_sql(format_each("(center_{0} IS NOT NULL)::INT", PROCESSED_NUMERIC_COLUMNS, " + "))}
FROM filled, learned
"""
