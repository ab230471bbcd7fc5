"""Spark ML stages that impute, scale and encode columns.

These stages fit, transform, save and load like the built-in ones, but their semantics differ: Spark's ``Imputer`` uses
the lower of the two middle values and does not support strings, ``StandardScaler`` only supports the sample standard
deviation, and ``StringIndexer`` sorts numbers lexicographically.

A column that is all null at fit time is output as null and excluded from the feature vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import (
    AMOUNT_STATISTICS,
    CALENDAR,
    CATEGORIES,
    MONEY,
    STANDARD_COLUMNS,
    TransactionColumns,
)
from riskloom.functions.numbers import number, double_array_literal, sigmoid
from riskloom.operators.columns import (
    drop_columns,
    most_frequent,
    require_columns,
    value_counts,
)
from riskloom.operators.features import (
    UNUSED_COLUMNS,
    with_amount_statistics,
    with_calendar,
)
from riskloom.operators.ordering import ColumnValueCounts
from riskloom.operators.scoring import PROBABILITY
from riskloom.runtime import create_lookup_df, materialize, require_broadcastable

FEATURES = "features"
PROCESSED_NUMERIC_COLUMNS = (*MONEY, *AMOUNT_STATISTICS, *CALENDAR)

_BYTES_PER_CATEGORY = 256


class _Stage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, columns: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(columns))


class _FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    state = Param(
        Params._dummy(),
        "state",
        "what was learned about each column; null for an unusable column",
    )

    def __init__(self, learned: dict[str, Any] | None = None):
        super().__init__()
        self._set(state=learned or {})

    @property
    def learned(self) -> dict[str, Any]:
        return self.getOrDefault(self.state)


class MedianImputer(_Stage, Estimator):
    """Computes each column's exact, interpolated median. For example, the median of 1, 2, 3, 4 is 2.5."""

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        columns = self.getInputCols()
        brackets = ColumnValueCounts(dataset, columns).brackets([0.5])
        medians = {
            name: float(bracket.interpolated) for name, (bracket,) in brackets.items()
        }
        return MedianImputerModel({name: medians.get(name) for name in columns})


class MedianImputerModel(_FittedStage):
    """Casts columns to double and replaces null and NaN with the fitted median."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def impute(name: str, median: float | None) -> Column:
            return (
                F.lit(None).cast("double")
                if median is None
                else F.coalesce(number(name), F.lit(median))
            )

        imputed_cols = {
            name: impute(name, median) for name, median in self.learned.items()
        }
        return require_columns(dataset, imputed_cols).withColumns(imputed_cols)


class ModeImputer(_Stage, Estimator):
    """Computes each categorical column's mode, breaking ties by the smallest value."""

    def _fit(self, dataset: DataFrame) -> ModeImputerModel:
        columns = self.getInputCols()
        return ModeImputerModel(
            value_counts(dataset, columns)
            .agg(*map(most_frequent, columns))
            .first()
            .asDict()
        )


class ModeImputerModel(_FittedStage):
    """Replaces nulls with the fitted mode and leaves unseen values unchanged."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dtypes = dict(require_columns(dataset, self.learned).dtypes)

        def impute(name: str, mode: Any) -> Column:
            return (
                F.lit(None) if mode is None else F.coalesce(name, F.lit(mode))
            ).cast(dtypes[name])

        return dataset.withColumns(
            {name: impute(name, mode) for name, mode in self.learned.items()}
        )


class Standardizer(_Stage, Estimator):
    """Computes each column's mean and population or sample standard deviation. Constant columns use a scale of 1."""

    sample = Param(
        Params._dummy(),
        "sample",
        "whether to divide by n - 1",
        TypeConverters.toBoolean,
    )

    def __init__(self, columns: Sequence[str] = (), sample: bool = False):
        super().__init__(columns)
        self._set(sample=sample)

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        stddev_fn = F.stddev_samp if self.getOrDefault(self.sample) else F.stddev_pop

        def build_scaling_stats(name: str) -> Column:
            value = number(name)
            low, high = F.min(value), F.max(value)
            stats = F.array(F.avg(value), stddev_fn(value))
            constant_stats = F.array(low, F.lit(1.0))
            return (
                F.when(low < high, stats).when(low == high, constant_stats).alias(name)
            )

        columns = self.getInputCols()
        stats_row = (
            require_columns(dataset, columns)
            .agg(*map(build_scaling_stats, columns))
            .first()
        )
        return StandardizerModel(stats_row.asDict())


class StandardizerModel(_FittedStage):
    """Standardizes columns as ``(value - mean) / stddev``. Missing values stay null."""

    def scaled(self, name: str) -> Column:
        mean, stddev = self.learned[name] or (None, None)
        return (number(name) - F.lit(mean)) / F.lit(stddev)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return require_columns(dataset, self.learned).withColumns(
            {name: self.scaled(name) for name in self.learned}
        )


class FeatureEncoder(_Stage, Estimator):
    """Fits the feature vector layout: ``numbers`` first, then each categorical column's one-hot values, sorted."""

    numberCols = Param(
        Params._dummy(),
        "numberCols",
        "filled numeric columns",
        TypeConverters.toListString,
    )

    def __init__(self, categories: Sequence[str] = (), numbers: Sequence[str] = ()):
        super().__init__(categories)
        self._set(numberCols=list(numbers))

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        categories = self.getInputCols()
        numbers = self.getOrDefault(self.numberCols)
        counts = (
            require_columns(dataset, numbers)
            .agg(*map(F.count, map(number, numbers)))
            .first()
            if numbers
            else ()
        )
        non_empty_cols = [name for name, count in zip(numbers, counts) if count]
        return FeatureEncoderModel.of(
            non_empty_cols, _category_counts(dataset, categories)
        )


def _category_counts(
    dataset: DataFrame, categories: Sequence[str]
) -> dict[str, dict[Any, int]]:
    """Collect value counts per column. The values are stored in the model, so their size is checked first."""
    if not categories:
        return {}
    counts_df = materialize(value_counts(dataset, categories))
    size_bytes = counts_df.agg(
        F.sum(F.octet_length(F.concat_ws("", *categories)) + _BYTES_PER_CATEGORY)
    ).first()[0]
    require_broadcastable(
        dataset.sparkSession, size_bytes or 0, f"the values of {list(categories)}"
    )
    rows = counts_df.collect()
    return {
        name: {row[name]: row["count"] for row in rows if row[name] is not None}
        for name in categories
    }


class FeatureEncoderModel(_FittedStage):
    """Adds the sparse ``features`` vector and, per categorical column, its one-hot position as ``<name>_index``.

    Null and unseen values are encoded as all zeros and have a null index.
    """

    @classmethod
    def of(
        cls, numbers: Sequence[str], categories: Mapping[str, Iterable]
    ) -> FeatureEncoderModel:
        return cls(
            {
                "numbers": list(numbers),
                "categories": {
                    name: sorted(values) for name, values in categories.items()
                },
            }
        )

    @property
    def size(self) -> int:
        return len(self.learned["numbers"]) + sum(
            map(len, self.learned["categories"].values())
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numbers = self.learned["numbers"]
        categories = self.learned["categories"]
        dtypes = dict(require_columns(dataset, [*numbers, *categories]).dtypes)
        encoded_df = dataset.drop(FEATURES)
        offset = len(numbers)
        input_cols = list(numbers)
        for name, values in categories.items():
            lookup_df = create_lookup_df(
                dataset.sparkSession,
                enumerate(values),
                f"_place int, _value {dtypes[name]}",
            )
            indexed_df = encoded_df.join(
                lookup_df, F.col(name) == F.col("_value"), "left"
            )
            encoded_df = indexed_df.withColumn(
                f"{name}_index", F.col("_place") + offset
            )
            if values:
                input_cols.append(f"_indicators_{name}")
                encoded_df = _one_hot_encode(
                    encoded_df, "_place", len(values), input_cols[-1]
                )
            encoded_df = encoded_df.drop("_place", "_value")
            offset = offset + len(values)
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol=FEATURES, handleInvalid="keep"
        ).transform(encoded_df)
        return assembled_df.drop(*input_cols[len(numbers) :])


def _one_hot_encode(
    df: DataFrame, index_col: str, num_categories: int, output_col: str
) -> DataFrame:
    """One-hot encode an index column, mapping nulls to an extra last category that the encoder drops.

    The category count is set in the column metadata so that fitting does not scan the data.
    """
    metadata = {"ml_attr": {"type": "nominal", "num_vals": num_categories + 1}}
    filled_df = df.withColumn(
        index_col, F.coalesce(index_col, F.lit(num_categories))
    ).withMetadata(index_col, metadata)
    return (
        OneHotEncoder(inputCol=index_col, outputCol=output_col)
        .fit(filled_df)
        .transform(filled_df)
    )


class LogisticScorer(_FittedStage):
    """Adds the ``probability`` predicted by a logistic regression on ``FeatureEncoderModel`` features.

    Reads the numeric and category index columns directly, so scoring never has to assemble the feature vector.
    """

    @classmethod
    def of(
        cls,
        encoder: FeatureEncoderModel,
        coefficients: Sequence[float],
        intercept: float,
    ) -> LogisticScorer:
        return cls(
            {
                **encoder.learned,
                "coefficients": list(coefficients),
                "intercept": intercept,
            }
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        coefficients = self.learned["coefficients"]
        terms = [
            coefficient * F.col(name)
            for name, coefficient in zip(self.learned["numbers"], coefficients)
        ]
        for name in self.learned["categories"]:
            terms.append(
                F.coalesce(
                    F.get(double_array_literal(coefficients), f"{name}_index"),
                    F.lit(0.0),
                )
            )
        return dataset.withColumn(
            PROBABILITY, sigmoid(sum(terms, F.lit(self.learned["intercept"])))
        )


class AmountStatistics(_Stage, Transformer):
    """Adds per-customer amount statistics to each transaction."""

    def __init__(
        self,
        customer: str = STANDARD_COLUMNS.customer,
        amount: str = STANDARD_COLUMNS.amount,
    ):
        super().__init__([customer, amount])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        customer, amount = self.getInputCols()
        return with_amount_statistics(
            dataset, TransactionColumns(customer=customer, amount=amount)
        )


class CalendarFields(_Stage, Transformer):
    """Adds the hour, day, month and year of a timestamp column."""

    def __init__(self, time: str = STANDARD_COLUMNS.time):
        super().__init__([time])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_calendar(dataset, *self.getInputCols())


class ColumnRemover(_Stage, Transformer):
    """Removes columns, ignoring those that are absent."""

    def __init__(self, columns: Sequence[str] = UNUSED_COLUMNS):
        super().__init__(columns)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return drop_columns(dataset, self.getInputCols())


class Preprocessor(FeatureEncoder):
    """Equivalent to fitting ``MedianImputer``, ``Standardizer``, ``ModeImputer`` and ``FeatureEncoder`` in sequence.

    Numeric and categorical value counts are each computed once and reused to derive all four stages.
    """

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        numbers, medians, scaling_stats = self.getOrDefault(self.numberCols), {}, {}
        if numbers:
            numeric_counts = ColumnValueCounts(dataset, numbers)
            medians = {
                name: float(bracket.interpolated)
                for name, (bracket,) in numeric_counts.brackets([0.5]).items()
            }
            moments = numeric_counts.moments(medians, dataset.count())
            scaling_stats = {
                name: (mean, stddev or 1.0) for name, (mean, stddev) in moments.items()
            }
        category_counts = _category_counts(dataset, self.getInputCols())
        modes = {
            name: max(sorted(counts), key=counts.get, default=None)
            for name, counts in category_counts.items()
        }
        return PipelineModel(
            [
                MedianImputerModel(dict.fromkeys(numbers) | medians),
                StandardizerModel(dict.fromkeys(numbers) | scaling_stats),
                ModeImputerModel(modes),
                FeatureEncoderModel.of(
                    [name for name in numbers if name in medians], category_counts
                ),
            ]
        )


def build_preprocessor(
    numbers: Sequence[str] = PROCESSED_NUMERIC_COLUMNS,
    categories: Sequence[str] = CATEGORIES,
) -> Preprocessor:
    """Build an estimator that converts the processed table into feature vectors.

    Each vector holds the imputed, standardized numeric columns followed by the imputed, one-hot encoded categories.
    """
    return Preprocessor(categories, numbers)
