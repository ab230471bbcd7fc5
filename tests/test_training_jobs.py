"""Tests for training jobs and experiments, using ensembles small enough to fit in seconds."""

import json
from dataclasses import replace

import pandas as pd
import pytest

from riskloom.config import LABEL, MODEL_INPUTS, LabeledColumns
from riskloom.errors import InsufficientDataError
from riskloom.models.model import BOOSTING, FAMILIES, FOREST, LOGISTIC
from riskloom.operators.features import labeled_transactions
from riskloom.operators.splits import split_by_customer
from riskloom.plans import training
from riskloom.plans.experiments import (
    holdout_explanations,
    holdout_scores,
    measure_leakage,
    train_on_outcome,
)
from riskloom.plans.training import (
    TrainingOptions,
    label_train_and_score,
    get_run_log,
    train_champion,
    train_from_csv,
)
from riskloom.sources.model_store import ModelStore
from riskloom.sources.schemas import TRAINING_ROWS
from tests.brute_force import impute_inputs, probability, roc_auc, shapley_values
from tests.builders import (
    VALID_PAYLOAD,
    random_payments,
    table,
    training_rows,
    write_parquet,
)
from tests.support import InjectedFailure, collect_by_key, fail_once

ROWS = training_rows(1500)
SMALL_OPTIONS = TrainingOptions(
    grids={
        LOGISTIC: {"c": (1.0,)},
        FOREST: {"trees": (3, 5), "max_depth": (3, None), "min_split": (2, 5)},
        BOOSTING: {"trees": (2, 4), "learning_rate": (0.1,), "max_depth": (2,)},
    }
)
FOREST_ONLY_OPTIONS = replace(
    SMALL_OPTIONS, grids={FOREST: {"trees": (5,), "max_depth": (3,)}}
)


def held_out_rows(spark):
    return (
        split_by_customer(table(spark, ROWS, TRAINING_ROWS))
        .where("side = 'test'")
        .toArrow()
        .to_pylist()
    )


def test_training_evaluates_logs_and_saves_each_family_and_registers_champion(
    spark, tmp_path
):
    model_dir = str(tmp_path / "models")
    data_path = write_parquet(tmp_path / "rows.parquet", ROWS, TRAINING_ROWS)
    summary = collect_by_key(
        train_champion(spark, data_path, "trial", model_dir, SMALL_OPTIONS), "family"
    )

    store = ModelStore(spark, model_dir)
    holdout_rows = held_out_rows(spark)
    log_entries = {
        (row.family, row.entry): row
        for row in get_run_log(spark, model_dir).read("trial").collect()
    }
    valid_row_count = sum(
        row["customer_id"] is not None and row[LABEL] is not None for row in ROWS
    )
    for family in FAMILIES:
        result, model = summary[family], store.load(f"trial-{family}")
        scores = probability(model, impute_inputs(model, holdout_rows))
        assert model.features == list(MODEL_INPUTS)
        assert result.train_rows + len(holdout_rows) == valid_row_count
        assert (result.tp + result.fp, result.fn + result.tn) == (
            (scores > 0.5).sum(),
            (scores <= 0.5).sum(),
        )
        assert (
            result.roc_auc
            == pytest.approx(roc_auc((row[LABEL] for row in holdout_rows), scores))
            and result.roc_auc > 0.7
        )
        assert log_entries[family, "roc_auc"].number_value == result.roc_auc
        assert all(
            log_entries[family, name].kind == "param"
            for name in json.loads(result.params)
        )

    best = max(summary.values(), key=lambda result: result.roc_auc)
    assert [result for result in summary.values() if result.is_champion] == [best]
    assert (store.load().family, store.load().version) == (best.family, 1)


def test_training_accepts_csv_with_partner_headers_null_tokens_and_decimal_labels(
    spark, tmp_path
):
    csv_path = str(tmp_path / "export.csv")
    model_dir = str(tmp_path / "models")
    export_pdf = pd.DataFrame(ROWS).assign(
        Visits=3, transaction_count=lambda pdf: pdf[LABEL]
    )
    export_pdf.rename(
        columns={"customer_id": "CustomerId", "txn_value": "Value"}
    ).to_csv(csv_path, index=False, na_rep="NA")
    options = replace(SMALL_OPTIONS, grids={LOGISTIC: SMALL_OPTIONS.grids[LOGISTIC]})
    summary = train_champion(spark, csv_path, "trial", model_dir, options).first()
    scored_pdf = train_from_csv(spark, csv_path, "trial", model_dir, options).toPandas()

    assert ModelStore(spark, model_dir).load().features == [
        *MODEL_INPUTS,
        "Visits",
    ] and set(scored_pdf.input_count) == {8}
    holdout_pdf = scored_pdf[scored_pdf.side == "test"]
    assert set(holdout_pdf.row_id) == {row["row_id"] for row in held_out_rows(spark)}
    assert len(scored_pdf) == summary.train_rows + len(holdout_pdf)
    assert roc_auc(holdout_pdf[LABEL], holdout_pdf.probability) == pytest.approx(
        summary.roc_auc, abs=1e-3
    )


def test_training_supports_custom_label_column(spark, tmp_path):
    model_dir = str(tmp_path)
    columns = LabeledColumns("buyer", "is_large", "line")
    df = table(spark, ROWS, TRAINING_ROWS).withColumnsRenamed(
        {"customer_id": "buyer", "row_id": "line"}
    )
    df = df.selectExpr("*", "if(line = 0, 7, int(txn_value > 400)) AS is_large")
    families = {LOGISTIC: {"c": 1.0}, FOREST: {"trees": 20}, BOOSTING: {"trees": 2}}
    scored_df = train_on_outcome(df, columns, "large", model_dir, families=families)
    assert scored_df.schema.simpleString() == (
        "struct<family:string,line:bigint,buyer:string,is_large:int,side:string,probability:double,test_roc_auc:double>"
    )
    for family, family_pdf in scored_df.toPandas().groupby("family"):
        holdout_pdf = family_pdf[family_pdf.side == "test"]
        assert len(family_pdf) == sum(
            row["customer_id"] is not None for row in ROWS[1:]
        )
        assert family_pdf.groupby("buyer").side.nunique().max() == 1
        assert (
            0.9
            < family_pdf.test_roc_auc.mean()
            == pytest.approx(roc_auc(holdout_pdf.is_large, holdout_pdf.probability))
        )
        assert ModelStore(spark, model_dir).load(f"large-{family}").family == family
    assert (
        get_run_log(spark, model_dir)
        .read("large")
        .where("entry = 'label' AND text_value = 'is_large'")
        .count()
        == 3
    )
    assert (
        split_by_customer(
            df.where("line > 0"), names=replace(columns, label=LABEL)
        ).columns[-1]
        == "side"
    )
    with pytest.raises(InsufficientDataError, match="train side"):
        train_on_outcome(df.where("is_large = 0"), columns, "large", model_dir)


def test_no_champion_is_registered_without_true_positives(spark, tmp_path, caplog):
    constant_feature_rows = [
        VALID_PAYLOAD | {"row_id": i, "customer_id": str(i), LABEL: i % 2}
        for i in range(20)
    ]
    data_path = write_parquet(
        tmp_path / "rows.parquet", constant_feature_rows, TRAINING_ROWS
    )
    model_dir = str(tmp_path / "models")
    summary_df = train_champion(
        spark,
        data_path,
        "trial",
        model_dir,
        replace(SMALL_OPTIONS, grids={BOOSTING: SMALL_OPTIONS.grids[BOOSTING]}),
    )
    assert summary_df.select("f1", "roc_auc", "is_champion").collect() == [
        (0.0, 0.5, False)
    ]
    assert ModelStore(spark, model_dir).versions("champion") == []
    assert "no champion was registered" in caplog.text


def test_training_fails_if_test_split_is_missing_a_class(spark, tmp_path):
    rows = [
        VALID_PAYLOAD | {"row_id": i, "customer_id": str(i), LABEL: int(i < 2)}
        for i in range(20)
    ]
    data_path = write_parquet(tmp_path / "rows.parquet", rows, TRAINING_ROWS)
    with pytest.raises(InsufficientDataError, match="test side"):
        train_champion(spark, data_path, "trial", str(tmp_path / "models"))


def test_restarted_run_skips_completed_stages_and_registers_once(spark, tmp_path):
    payments = random_payments(200)
    model_dir = str(tmp_path / "models")
    raw_path = write_parquet(tmp_path / "raw.parquet", payments)
    args = (
        spark,
        raw_path,
        str(tmp_path / "run"),
        "trial",
        model_dir,
        FOREST_ONLY_OPTIONS,
    )
    with fail_once(training, "train_champion", "after"), pytest.raises(InjectedFailure):
        label_train_and_score(*args)
    with fail_once(training, "labeled_transactions"):
        customers_pdf = label_train_and_score(*args).toPandas()

    assert ModelStore(spark, model_dir).versions("champion") == [1]
    assert get_run_log(spark, model_dir).read().where("entry = 'roc_auc'").count() == 1
    assert (
        len(customers_pdf),
        customers_pdf.row_count.sum(),
        set(customers_pdf.family),
    ) == (201, len(payments) - 1, {FOREST})
    holdout_pdf = customers_pdf[customers_pdf.side == "test"]
    assert (
        len(holdout_pdf) == 41
        and roc_auc(holdout_pdf[LABEL], holdout_pdf.mean_probability) > 0.8
    )
    expected_holdout_df = split_by_customer(
        labeled_transactions(table(spark, payments))
    ).where("side = 'test'")
    assert {row.customer_id for row in expected_holdout_df.collect()} == set(
        holdout_pdf.customer_id
    )


def test_holdout_rows_do_not_affect_training(spark):
    holdout_ids = {row["row_id"] for row in held_out_rows(spark)}
    perturbed_rows = [
        row | {"amount": -1e6} if row["row_id"] in holdout_ids else row for row in ROWS
    ]
    baseline_df, perturbed_df = (
        holdout_scores(table(spark, rows, TRAINING_ROWS), BOOSTING, {"trees": 2})
        .where("side = 'train'")
        .sort("row_id")
        for rows in (ROWS, perturbed_rows)
    )
    assert [row.probability for row in baseline_df.collect()] == pytest.approx(
        [row.probability for row in perturbed_df.collect()]
    )


def test_explanations_match_exact_shapley_values_of_reloaded_tree_models(
    spark, tmp_path
):
    families = {FOREST: {"trees": 3}, BOOSTING: {"trees": 3}}
    contributions = holdout_explanations(
        table(spark, ROWS, TRAINING_ROWS), str(tmp_path), families
    ).collect()
    holdout_rows, expected = held_out_rows(spark), {}
    for family in families:
        model = ModelStore(spark, str(tmp_path)).load(family)
        for row, values in zip(
            holdout_rows, shapley_values(model, impute_inputs(model, holdout_rows))
        ):
            expected |= {
                (family, row["row_id"], name): value
                for name, value in zip(model.features, values)
            }
    assert {
        (row.family, row.row_id, row.feature): row.contribution for row in contributions
    } == pytest.approx(expected)


def test_customer_statistics_leak_the_label(spark):
    payments = random_payments(300)
    results = collect_by_key(
        measure_leakage(labeled_transactions(table(spark, payments)), {"trees": 3}),
        "feature_set",
    )
    assert results["safe"][1:5] == (7, 301, len(payments) - 1, 61)
    assert results["leaky"][1:6] == (11, *results["safe"][2:6])
    assert 0.7 < results["safe"].roc_auc < results["leaky"].roc_auc
