"""Tests for fitting, saving and loading preprocessing stages."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import SparseVector

from riskloom.operators.preprocess import (
    AmountStatistics,
    CalendarFields,
    ColumnRemover,
    FeatureEncoder,
    MedianImputer,
    ModeImputer,
    Standardizer,
    build_preprocessor,
)
from riskloom.runtime import MODEL_BYTES_KEY, create_local_df
from tests.builders import NAN, random_payments, table
from tests.support import collect_sorted

SCHEMA = "id int, size double, constant double, blank double, word string, plan int, unknown string"


@pytest.fixture
def seen(spark):
    rows = zip([1.0, 2.0, 3.0, 4.0, NAN], "babac", [10, 4, 10, 4, None])
    return create_local_df(
        spark,
        [(0, size, 0.1, None, word, plan, None) for size, word, plan in rows],
        SCHEMA,
    )


@pytest.fixture
def unseen(spark):
    return create_local_df(
        spark,
        [(1, NAN, 0.1, 7.0, None, None, "x"), (2, 5.0, 1.1, None, "A", 10, None)],
        SCHEMA,
    )


def test_median_imputer_averages_middle_values_for_even_count(seen, unseen):
    imputed_df = MedianImputer(["size", "plan", "blank"]).fit(seen).transform(unseen)
    assert collect_sorted(imputed_df.select("id", "size", "plan", "blank")) == [
        (1, 2.5, 7.0, None),
        (2, 5.0, 10.0, None),
    ]


def test_mode_imputer_breaks_ties_by_smallest_value_in_native_type(seen, unseen):
    imputed_df = ModeImputer(["word", "plan", "unknown"]).fit(seen).transform(unseen)
    assert collect_sorted(imputed_df.select("id", "word", "plan", "unknown")) == [
        (1, "a", 4, None),
        (2, "A", 10, None),
    ]


@pytest.mark.parametrize(("sample", "deviation"), [(False, 1.118034), (True, 1.290994)])
def test_standardizer_maps_constant_to_zero_and_does_not_impute(
    seen, unseen, sample, deviation
):
    scaled_df = (
        Standardizer(["size", "constant", "blank"], sample).fit(seen).transform(unseen)
    )
    expected = [(1, None, 0.0, None), (2, pytest.approx(2.5 / deviation), 1.0, None)]
    assert (
        collect_sorted(scaled_df.select("id", "size", "constant", "blank")) == expected
    )


def test_one_hot_encoding_sorts_numeric_categories_by_value_and_ignores_unseen_values(
    seen, unseen
):
    encoder = FeatureEncoder(["word", "unknown", "plan"]).fit(seen)
    first, second = encoder.transform(unseen).orderBy("id").collect()
    assert encoder.size == 5
    assert (first.word_index, first.plan_index, list(first.features)) == (
        None,
        None,
        [0, 0, 0, 0, 0],
    )
    assert (second.word_index, second.plan_index, list(second.features)) == (
        None,
        4,
        [0, 0, 0, 0, 1],
    )


def test_feature_vector_has_usable_numeric_features_before_one_hot_features(
    seen, unseen
):
    pipeline_model = build_preprocessor(
        ["blank", "size", "constant"], ["word", "unknown", "plan"]
    ).fit(seen)
    row = pipeline_model.transform(unseen).filter("id = 1").first()
    assert (row.blank, row.word_index, row.unknown_index, row.plan_index) == (
        None,
        2,
        None,
        5,
    )
    assert list(row.features) == [0, 0, 1, 0, 0, 1, 0]


def test_high_cardinality_encoding_is_sparse_and_limited_only_by_model_bytes(
    spark, configure
):
    df = spark.range(20_000).selectExpr("id", "id + 0.5D AS size")
    vector = (
        FeatureEncoder(["id"], ["size"])
        .fit(df)
        .transform(df)
        .filter("id = 12345")
        .first()
        .features
    )
    assert isinstance(vector, SparseVector) and vector == SparseVector(
        20_001, {0: 12345.5, 12_346: 1}
    )
    configure(MODEL_BYTES_KEY, 100_000)
    with pytest.raises(ValueError, match=MODEL_BYTES_KEY):
        FeatureEncoder(["id"]).fit(df)


def test_encoder_keeps_column_with_null_in_first_row(spark):
    df = create_local_df(
        spark, [(None, None), (1.0, None), (2.0, NAN)], "size double, blank double"
    ).coalesce(1)
    assert FeatureEncoder(numbers=["size", "blank"]).fit(df).learned["numbers"] == [
        "size"
    ]


def test_full_pipeline_save_load_round_trip(spark, tmp_path):
    transactions = table(spark, random_payments(10))
    pipeline = Pipeline(
        stages=[
            AmountStatistics(),
            CalendarFields(),
            ColumnRemover(),
            build_preprocessor(),
        ]
    )
    pipeline.save(str(tmp_path / "plan"))
    pipeline_model = Pipeline.load(str(tmp_path / "plan")).fit(transactions)
    pipeline_model.save(str(tmp_path / "fitted"))

    def collect_feature_vectors(model):
        return sorted(
            tuple(row.features)
            for row in model.transform(transactions).select("features").collect()
        )

    assert collect_feature_vectors(
        PipelineModel.load(str(tmp_path / "fitted"))
    ) == collect_feature_vectors(pipeline_model)
