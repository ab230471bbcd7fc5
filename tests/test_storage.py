"""Tests for CSV I/O, journaled tables, the run log and the model store. All edge-case strings are synthetic."""

from dataclasses import replace
from datetime import datetime

import pytest

from riskloom.errors import ConsistencyError, MissingColumnsError, ModelNotFoundError
from riskloom.models.model import BOOSTING, FOREST
from riskloom.runtime import create_local_df
from riskloom.sources import deliveries
from riskloom.sources import stored as stored_tables
from riskloom.sources.deliveries import LoadedLines, landing_name
from riskloom.sources.files import HadoopPath, require_no_path_overlap
from riskloom.sources.model_store import ModelStore, load_served_model
from riskloom.sources.schemas import (
    BIGINT,
    DOUBLE,
    RAW_TRANSACTIONS,
    TEXT,
    TRAINING_RUNS,
    build_schema,
)
from riskloom.sources.stored import WriteAheadLog, KeyedTable
from riskloom.sources.tables import read_csv, read_input, read_partner_csv, write_csv
from riskloom.sources.tracking import RunLog, ModelVersionLog
from tests.builders import (
    HEADER,
    NAN,
    make_amount_model,
    make_csv_line,
    random_tree_model,
    table,
)
from tests.support import InjectedFailure, collect_sorted, fail_once

COUNTS_SCHEMA = build_schema(key=TEXT, total=BIGINT)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        '"a',
        'a"',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\t",
        "#a",
    ]
    texts += ["NA", "市場🎁", "é", "﻿a", "a\0b", "x" * 50_000]
    schema = build_schema(text=TEXT, number=DOUBLE, again=TEXT)
    rows = [(text, 0.1 + index * 1e11, text) for index, text in enumerate(texts)]
    source_df = create_local_df(spark, [*rows, (None, None, None)], schema)
    write_csv(source_df.limit(1), str(tmp_path))
    write_csv(source_df, str(tmp_path))
    assert collect_sorted(read_csv(spark, str(tmp_path), schema)) == collect_sorted(
        source_df
    )


def test_empty_table_preserves_csv_header(spark, tmp_path):
    write_csv(create_local_df(spark, [], COUNTS_SCHEMA), str(tmp_path))
    assert read_csv(spark, str(tmp_path), COUNTS_SCHEMA).schema == COUNTS_SCHEMA


def test_partner_csv_normalizes_column_names_parses_nulls_and_infers_types(
    spark, tmp_path
):
    path = tmp_path / "export.csv"
    lines = [
        "CustomerId,Value,PricingStrategy,Visits,Net.Weight,Note",
        "007,1e2,2.0,3,1,x",
        "NA,,null,N/A,1.5,1",
    ]
    path.write_text("\r\n".join(lines))
    df = read_input(
        spark, str(path), RAW_TRANSACTIONS, ["customer_id"], from_partner=True
    )
    assert df.columns == [
        "customer_id",
        "txn_value",
        "pricing_strategy",
        "Visits",
        "Net.Weight",
        "Note",
    ]
    assert [data_type for _, data_type in df.dtypes] == [
        "string",
        "double",
        "int",
        "bigint",
        "double",
        "string",
    ]
    assert collect_sorted(df) == [
        (None, None, None, None, 1.5, "1"),
        ("007", 100.0, 2, 3, 1.0, "x"),
    ]
    with pytest.raises(MissingColumnsError, match="start_time"):
        read_input(
            spark, str(path), RAW_TRANSACTIONS, ["start_time"], from_partner=True
        )


@pytest.mark.parametrize("note", ['a, "b"', 'two\n"lines"'])
def test_partner_csv_is_read_in_splits_unless_multiline(
    spark, tmp_path, configure, note
):
    configure("spark.sql.files.maxPartitionBytes", 50_000)
    escaped_note = note.replace('"', '""')
    (tmp_path / "export.csv").write_text(
        "Id,Note\n" + "".join(f'{key},"{escaped_note}"\n' for key in range(10_000))
    )
    df = read_partner_csv(spark, str(tmp_path))
    assert collect_sorted(df) == [(key, note) for key in range(10_000)]
    assert (
        df.inputFiles()[0].endswith(".parquet")
        if "\n" in note
        else df.rdd.getNumPartitions() > 3
    )


def test_partner_csv_malformed_number_error_reports_column_and_value(spark, tmp_path):
    (tmp_path / "export.csv").write_text("amount\n12kg\n")
    with pytest.raises(Exception, match="amount is not a double: 12kg"):
        read_partner_csv(spark, str(tmp_path), RAW_TRANSACTIONS).collect()


def test_rejects_output_path_that_overlaps_input(spark, tmp_path):
    require_no_path_overlap(spark, f"{tmp_path}/raw", f"{tmp_path}/raw-2026")
    for output_path in (f"{tmp_path}/raw/", str(tmp_path)):
        with pytest.raises(ValueError, match="would replace"):
            require_no_path_overlap(spark, output_path, f"file://{tmp_path}/raw")


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_lines_are_numbered_across_splits_and_only_the_first_is_a_header(
    spark, tmp_path, configure, broadcast_bytes
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    configure("spark.riskloom.broadcastBytes", broadcast_bytes)
    landing_dir = tmp_path / "in box"
    (landing_dir / "parts").mkdir(parents=True)
    (landing_dir / "a+b 50%.csv").write_text(
        "\r\n".join(["Any,Header", *[make_csv_line()] * 100, "", HEADER, " "])
    )
    for part in ("0", "1"):
        (landing_dir / "parts" / part).write_text(
            f"{HEADER}\n{make_csv_line(amount='0.10')}\n"
        )
    line_store = LoadedLines(spark, str(tmp_path / "lines"))
    assert line_store.load(str(landing_dir)) == {"accepted": 103, "bad_number": 1}
    assert collect_sorted(line_store.quarantine()) == [
        ("a+b 50%.csv", 103, HEADER, "bad_number")
    ]
    assert collect_sorted(line_store.receipts()) == [
        ("a+b 50%.csv", 101, 0, 1, 0, 1050.0),
        ("parts", 2, 0, 0, 0, 0.2),
    ]


def test_line_numbers_are_stable_when_parallelism_increases_between_passes(
    spark, tmp_path, configure, monkeypatch
):
    def number_with_higher_parallelism(*args):
        configure("spark.sql.leafNodeDefaultParallelism", 29)
        return original_numbered(*args)

    original_numbered = deliveries._numbered
    monkeypatch.setattr(deliveries, "_numbered", number_with_higher_parallelism)
    configure("spark.sql.files.openCostInBytes", 1)
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, *[make_csv_line()] * 300, HEADER])
    )
    line_store = LoadedLines(spark, str(tmp_path / "lines"))
    assert line_store.load(str(tmp_path / "a.csv")) == {
        "accepted": 300,
        "bad_number": 1,
    }
    assert collect_sorted(line_store.quarantine()) == [
        ("a.csv", 302, HEADER, "bad_number")
    ]


@pytest.mark.parametrize("name", ["_b.csv", ".c.csv", "d.csv._COPYING_"])
def test_file_ignored_by_spark_is_rejected_until_renamed(spark, tmp_path, name):
    landing_dir = tmp_path / "landing"
    line_store = LoadedLines(spark, str(tmp_path / "lines"))
    landing_dir.mkdir()
    for file_name in ("a.csv", name, "_SUCCESS"):
        (landing_dir / file_name).write_text(f"{HEADER}\n{make_csv_line()}")
    with pytest.raises(ConsistencyError):
        line_store.load(str(landing_dir))
    (landing_dir / name).rename(landing_dir / landing_name(name))
    assert line_store.load(str(landing_dir)) == {"accepted": 2}
    assert {row.file_name for row in line_store.records().collect()} == {"a.csv", name}


def merge_totals(stored, changes):
    return (
        stored.unionByName(changes)
        .groupBy("key")
        .sum("total")
        .toDF(*COUNTS_SCHEMA.names)
    )


def test_upsert_bounds_write_amplification_and_segment_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_tables, "MAX_SEGMENTS", 3)
    counts_table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, "key")
    expected = {}

    def upsert_and_measure_bytes(keys, total):
        existing_files = set(tmp_path.rglob("*.parquet"))
        changes = {f"k{key}": total for key in keys}
        counts_table.upsert(create_local_df(spark, changes.items(), COUNTS_SCHEMA))
        expected.update(changes)
        return sum(
            file.stat().st_size
            for file in set(tmp_path.rglob("*.parquet")) - existing_files
        )

    full_load_bytes = upsert_and_measure_bytes(range(50_000), 0)
    assert all(
        upsert_and_measure_bytes(range(batch * 700, batch * 700 + 1000), batch)
        < full_load_bytes / 6
        for batch in range(1, 7)
    )
    assert collect_sorted(counts_table.read()) == sorted(expected.items())
    assert len(list(tmp_path.glob("segments/*"))) <= 5


@pytest.mark.parametrize("when", ["before", "after"])
def test_upsert_with_change_id_is_idempotent_across_failures_and_retries(
    spark, tmp_path, when
):
    def apply_change(change_id, total):
        counts_table = KeyedTable(spark, str(tmp_path / "counts"), COUNTS_SCHEMA, "key")
        counts_table.upsert(
            create_local_df(spark, [("k", total), (None, total)], COUNTS_SCHEMA),
            change_id,
            merge_totals,
        )
        return collect_sorted(counts_table.read())

    apply_change("2026/01", 1)
    with fail_once(HadoopPath, "create_text", when), pytest.raises(InjectedFailure):
        apply_change("2026/02", 10)
    # Writing the manifest commits the change atomically: none of it is visible before, and all of it is after.
    assert {total for _, total in apply_change("2026/03", 100)} == {
        101 if when == "before" else 111
    }
    assert (
        apply_change("2026/02", 10)
        == apply_change("2026/02", 10)
        == apply_change("2026/01", 1)
        == [(None, 111), ("k", 111)]
    )


def run(run_id, session=1, auc=0.8, f1=0.3, hour=0, **overrides):
    fields = {
        "run_id": run_id,
        "session_id": session,
        "experiment": "e",
        "family": "forest",
        "test_roc_auc": auc,
    }
    return (
        fields | {"test_f1": f1, "started_at": datetime(2026, 1, 1, hour)} | overrides
    )


def test_run_log_preserves_experiment_names_and_deduplicates_entries(spark, tmp_path):
    names = ["Nightly", "nightly", "a/b 50%", "été", "", "007", "x" * 400]
    params = [
        None,
        {"param": None},
        {"param": "depth", "setting": "5"},
        {"param": "depth", "setting": None},
    ]
    runs = [
        run(run_id, auc=NAN, f1=None, experiment=name, params=params)
        for run_id, name in enumerate(names)
    ]
    log = RunLog(spark, str(tmp_path / "log"))
    log.append(table(spark, runs[:3], TRAINING_RUNS))
    log.append(
        table(
            spark, [*runs, run(50, f1=None), run(51, auc=None, f1=None)], TRAINING_RUNS
        )
    )
    expected = [
        (run_id, "param", "depth", name, "forest", None, None)
        for run_id, name in enumerate(names)
    ]
    assert collect_sorted(log.read()) == [
        *expected,
        (50, "metric", "roc_auc", "e", "forest", None, 0.8),
    ]
    assert collect_sorted(log.read("nightly")) == [expected[1]]


def test_champions_get_sequential_versions_exactly_once_after_failure(spark, tmp_path):
    tied_runs = [
        run(9, session=1, hour=5),
        run(8, session=1, hour=5),
        run(7, session=1, hour=6),
        run(6, session=2, hour=5),
    ]
    ineligible_runs = [run(5, session=2, auc=0.99, f1=0.0), run(4, session=3, auc=NAN)]

    def register(*runs):
        version_log = ModelVersionLog(spark, str(tmp_path / "versions"))
        version_log.adopt(
            create_local_df(
                spark,
                [(1, "logistic"), (4, "boosting")],
                "model_version int, family string",
            )
        )
        version_log.register_champions(table(spark, runs, TRAINING_RUNS))
        return collect_sorted(
            version_log.read().select("model_version", "run_id", "is_latest")
        )

    register()
    with fail_once(WriteAheadLog, "commit", "after"), pytest.raises(InjectedFailure):
        register(*tied_runs, *ineligible_runs)
    previous_versions = [
        (1, None, False),
        (4, None, False),
        (5, 6, False),
        (6, 8, False),
    ]
    assert register(*tied_runs, *ineligible_runs, run(3, session=4, auc=0.6)) == [
        *previous_versions,
        (7, 3, True),
    ]


def test_model_save_load_round_trip(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    models = [
        make_amount_model(intercept=0.1 + 0.2),
        random_tree_model(FOREST),
        random_tree_model(BOOSTING),
    ]
    for name, model in zip(["../a b", "50% é", "_Champion"], models):
        store.save(replace(model, name=name))
        loaded = load_served_model(spark, str(tmp_path), name)
        assert (loaded.family, loaded.inputs, loaded.intercept) == (
            model.family,
            model.inputs,
            model.intercept,
        )
        assert loaded.nodes == model.nodes
    assert sorted(store.names()) == ["../a b", "50% é", "_Champion"]


def test_latest_model_is_highest_complete_version(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    for version in (12, 9):
        store.save(make_amount_model(version=version))
    (tmp_path / "model-champion" / "13" / "nodes").mkdir(parents=True)
    assert not store.save(make_amount_model(version=12, intercept=5.0))
    assert (store.load().version, store.load().intercept) == (12, 0.0)
    assert [
        store.register(random_tree_model(FOREST), "champion", origin)
        for origin in "aba"
    ] == [13, 14, 13]
    with pytest.raises(ModelNotFoundError, match="'Champion'"):
        store.load("Champion")
