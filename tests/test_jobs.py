"""Tests for batch jobs: outputs, reports, reruns and failure recovery."""

from datetime import date, datetime
from itertools import count

import pytest

from riskloom.cli import main
from riskloom.config import LABEL, RFM
from riskloom.errors import MissingColumnsError, ModelNotFoundError
from riskloom.operators.features import labeled_transactions
from riskloom.operators.labels import label_customers
from riskloom.plans import preparation
from riskloom.plans.labeling import (
    IncrementalLabelStore,
    backfill_labels,
    label_by_cluster,
    read_label_history,
)
from riskloom.plans.preparation import (
    FeatureReport,
    add_labels,
    build_features,
    prepare_deliveries,
    read_processed,
)
from riskloom.plans.profiling import profile_transactions
from riskloom.plans.serving import explain_applicants, score_applicants
from riskloom.sources.deliveries import LoadedLines
from riskloom.sources.files import HadoopPath
from riskloom.sources.model_store import ModelStore
from riskloom.sources.schemas import APPLICANTS, LABELED, PROCESSED, RAW_TRANSACTIONS
from tests.builders import (
    VALID_PAYLOAD,
    HEADER,
    make_amount_model,
    make_csv_line,
    make_payment,
    random_payments,
    table,
    write_parquet,
)
from tests.support import InjectedFailure, collect_by_key, collect_sorted, fail_once

PAYMENTS = random_payments(20)


@pytest.fixture
def raw_path(tmp_path):
    return write_parquet(tmp_path / "raw.parquet", PAYMENTS)


@pytest.fixture
def models(spark, tmp_path):
    ModelStore(spark, str(tmp_path / "models")).save(make_amount_model(version=3))
    return str(tmp_path / "models")


def test_build_features_overwrites_output_and_reports_unparseable_timestamps(
    spark, raw_path, tmp_path
):
    processed_path = str(tmp_path / "processed")
    main(["features", raw_path, processed_path])
    assert build_features(spark, raw_path, processed_path) == FeatureReport(
        len(PAYMENTS), unreadable_times=1
    )
    assert read_processed(spark, processed_path).schema == PROCESSED
    assert read_processed(spark, processed_path).count() == len(PAYMENTS)


def test_build_features_requires_only_columns_it_uses(spark, tmp_path):
    no_ids_path = write_parquet(tmp_path / "a.parquet", PAYMENTS, RAW_TRANSACTIONS[4:])
    assert build_features(spark, no_ids_path, str(tmp_path / "processed")).rows == len(
        PAYMENTS
    )
    no_customer_path = write_parquet(
        tmp_path / "b.parquet", PAYMENTS, RAW_TRANSACTIONS[5:]
    )
    with pytest.raises(MissingColumnsError, match="customer_id"):
        build_features(spark, no_customer_path, str(tmp_path / "processed"))


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_in_place_labeling_recovers_from_failure_at_any_swap_step(
    spark, raw_path, tmp_path, monkeypatch, renames
):
    original_move = HadoopPath.move_to
    call_counter = count()

    def move_or_fail(source, target):
        if next(call_counter) == renames:
            raise InjectedFailure
        original_move(source, target)

    processed_path = str(tmp_path / "processed")
    build_features(spark, raw_path, processed_path)
    monkeypatch.setattr(HadoopPath, "move_to", move_or_fail)
    with pytest.raises(InjectedFailure):
        add_labels(spark, raw_path, processed_path)
    assert not list(tmp_path.glob("processed*/**/*.parquet"))

    report = add_labels(spark, raw_path, processed_path)
    stored_df = read_processed(spark, processed_path)
    assert stored_df.schema == LABELED
    assert collect_sorted(stored_df) == collect_sorted(
        labeled_transactions(table(spark, PAYMENTS))
    )
    assert (report.high_risk_customers, report.customers) == (5, 21)


def test_preparation_resumes_after_last_completed_stage(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_path = str(tmp_path / "prepared")
    landing_dir.mkdir()
    invalid_line = make_csv_line(customer_id="a", amount="ten", start_time="2030-01-01")
    (landing_dir / "1.csv").write_text(
        "\n".join(
            [
                HEADER,
                make_csv_line(customer_id="a", start_time="2025-01-01"),
                invalid_line,
            ]
        )
    )
    (landing_dir / "2.csv").write_text(
        "\n".join(
            [HEADER, make_csv_line(customer_id="b"), "", make_csv_line(customer_id="b")]
        )
    )
    with fail_once(preparation, "label_customers"), pytest.raises(InjectedFailure):
        prepare_deliveries(spark, str(landing_dir), output_path)
    with fail_once(preparation, "with_amount_statistics"):
        labeled_df = prepare_deliveries(spark, str(landing_dir), output_path)
    expected = [("a", 10.5, 1), ("b", 21.0, 0), ("b", 21.0, 0)]
    assert (
        collect_sorted(
            labeled_df.select("customer_id", "total_transaction_amount", LABEL)
        )
        == expected
    )
    assert collect_sorted(LoadedLines(spark, f"{output_path}/lines").quarantine()) == [
        ("1.csv", 3, invalid_line, "bad_number")
    ]


def test_cluster_job_measures_recency_from_now_and_logs_undated_customers(
    spark, raw_path, caplog
):
    with caplog.at_level("INFO", "riskloom"):
        customers = label_by_cluster(spark, raw_path, clusters=2).collect()
    assert "left out 1 customers" in caplog.text
    assert len(customers) == 20 and {row[LABEL] for row in customers} == {0, 1}
    assert (
        min(row.recency for row in customers)
        >= (datetime.now() - datetime(2026, 2, 10)).days
    )


def test_backfill_fills_missing_months_and_recomputes_only_requested_months(
    spark, raw_path, tmp_path
):
    history_path = str(tmp_path / "history")
    december = date(2025, 12, 1)
    main(["backfill", raw_path, history_path, "--months", "2025-12"])
    assert backfill_labels(spark, raw_path, history_path) == [
        date(2025, 11, 1),
        date(2026, 1, 1),
        date(2026, 2, 1),
    ]
    assert backfill_labels(spark, raw_path, history_path) == []

    before = set(read_label_history(spark, history_path).collect())
    corrected_path = write_parquet(
        tmp_path / "corrected.parquet",
        [*PAYMENTS, make_payment("late", 1.0, "2025-11-05")],
    )
    backfill_labels(spark, corrected_path, history_path, [december])
    after = read_label_history(spark, history_path).collect()
    assert len(after) == len(before) + 1
    assert {row.month_start for row in before ^ set(after)} == {december}


def test_incremental_labels_match_full_recompute(spark, tmp_path):
    first_batch = PAYMENTS[:100:2]
    later_batch = [*PAYMENTS[1:100:2], *PAYMENTS[100:]]
    store = IncrementalLabelStore(spark, str(tmp_path))
    for load_id, rows in [
        ("first", first_batch),
        ("later", later_batch),
        ("later", later_batch),
    ]:
        store.apply(load_id, table(spark, rows))

    columns = ["customer_id", *RFM, "risk_score", LABEL]
    changes_df = store.changes("first", "later")
    assert collect_sorted(changes_df.select(*columns)) == collect_sorted(
        label_customers(table(spark, PAYMENTS)).select(*columns)
    )
    change_types = {
        (None, 0): "new",
        (None, 1): "new",
        (0, 0): "same",
        (1, 1): "same",
        (0, 1): "raised",
        (1, 0): "cleared",
    }
    assert all(
        row.label_change == change_types[row.old_label, row[LABEL]]
        for row in changes_df.collect()
    )


def test_profile_rerun_overwrites_every_section(spark, raw_path, tmp_path):
    profile_transactions(spark, raw_path, str(tmp_path / "report"))
    report = profile_transactions(
        spark, write_parquet(tmp_path / "none.parquet", []), str(tmp_path / "report")
    )
    row_counts = {
        "overview": 17,
        "numeric_summary": 5,
        "text_summary": 11,
        "correlations": 9,
        "box_plot": 2,
    }
    empty_sections = dict.fromkeys(
        ["preview", "category_counts", "histogram", "density"], 0
    )
    assert {
        name: section.count() for name, section in report.items()
    } == row_counts | empty_sections


def test_scoring_uses_latest_model_version_and_overwrites_output(
    spark, models, tmp_path
):
    applicants_path = write_parquet(
        tmp_path / "forms.parquet", [{"applicant_id": 1}], APPLICANTS
    )
    output_path = str(tmp_path / "scores")
    main(["score", models, applicants_path, output_path])
    assert collect_sorted(spark.read.parquet(output_path)) == [
        (1, 3, 0.5, 1, "High Risk")
    ]
    ModelStore(spark, models).save(make_amount_model(version=10, intercept=-1.0))
    assert collect_sorted(
        score_applicants(spark, models, applicants_path, output_path)
    ) == [(1, 10, 0.2689, 0, "Low Risk")]


def test_scoring_raises_on_missing_model_or_input_column(spark, models, tmp_path):
    applicants_path = write_parquet(
        tmp_path / "forms.parquet", [VALID_PAYLOAD], APPLICANTS[:-1]
    )
    with pytest.raises(ModelNotFoundError, match="challenger"):
        score_applicants(
            spark, models, applicants_path, str(tmp_path / "scores"), "challenger"
        )
    with pytest.raises(MissingColumnsError, match="transaction_year"):
        score_applicants(spark, models, applicants_path, str(tmp_path / "scores"))


def test_quarantines_out_of_range_applicants_and_explains_valid_ones(
    spark, models, tmp_path
):
    applicants = [
        {"applicant_id": 1},
        VALID_PAYLOAD
        | {"applicant_id": 2, "pricing_strategy": 3, "transaction_month": 13},
    ]
    output_path = str(tmp_path / "explained")
    waterfall_df = explain_applicants(
        spark,
        models,
        write_parquet(tmp_path / "forms.parquet", applicants, APPLICANTS),
        output_path,
    )
    assert collect_sorted(
        waterfall_df.select("applicant_id", "step_no", "feature")
    ) == [(1, *step) for step in enumerate(VALID_PAYLOAD, 1)]
    quarantined = collect_by_key(
        spark.read.parquet(f"{output_path}/quarantine"), "applicant_id"
    )
    assert list(quarantined) == [2]
    assert quarantined[2].broken_rules == [
        "pricing_strategy:out_of_range",
        "transaction_month:out_of_range",
    ]
