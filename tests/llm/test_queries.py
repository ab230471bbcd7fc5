"""Integration tests for the built-in corpus queries and the pipeline, using the sample data."""

import hashlib
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from riskloom.llm import queries, statements
from riskloom.llm.tables import checkpoint_table
from riskloom.runtime import create_local_df
from riskloom.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, data_dir

DATASET_NAME = "sf0.01"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def total_word_count(rows):
    return sum(len(brute_force.tokenize(row.text)) for row in rows)


@pytest.fixture(scope="module")
def texts(spark):
    return dict(
        read_table(spark, data_dir(DATASET_NAME), "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    ("query", "statement", "unstated"),
    [
        (queries.similar_documents, statements.SIMILAR_DOCUMENTS_SQL, ()),
        (queries.embedding_duplicates, statements.EMBEDDING_DUPLICATES_SQL, ()),
        (queries.nearest_embeddings, statements.EXACT_NEIGHBOURS_SQL, ()),
        (queries.katz_scores, statements.UNIGRAM_BASELINE_SQL, ("score",)),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, query, statement, unstated):
    assert_matches_sql(
        query(spark, data_dir(DATASET_NAME)).drop(*unstated),
        statement,
        data_dir(DATASET_NAME),
    )


@pytest.mark.parametrize(
    ("query", "rules"),
    [
        (queries.pii_spans, brute_force.PII_PATTERNS),
        (queries.secret_spans, brute_force.SECRET_PATTERNS),
    ],
)
def test_span_reports(spark, texts, query, rules):
    report_df = query(spark, data_dir(DATASET_NAME))
    assert report_df.dtypes[:-2] == [
        (name, "bigint") for name in ("doc_id", *(f"n_{kind}" for kind in rules))
    ]
    for doc_id, *counts, digest, serialized_spans in report_df.collect():
        expected_spans = brute_force.spans(texts[doc_id], rules)
        assert counts == [
            Counter(kind for kind, *_ in expected_spans)[kind] for kind in rules
        ]
        assert digest == sha256(
            ",".join(":".join(map(str, span)) for span in expected_spans)
        )
        actual_spans = [
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", serialized_spans)
        ]
        assert [span for span in actual_spans if span[0] in rules] == expected_spans
        # Any additional span must match a reference pattern when checked in isolation.
        assert all(
            brute_force.spans(texts[doc_id][start:end], rules)
            for _, start, end in actual_spans
        )


def test_decoded_digests_match_source_texts(spark, texts):
    actual = dict(
        queries.token_digests(spark, data_dir(DATASET_NAME))
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    assert actual == {doc_id: sha256(text) for doc_id, text in texts.items()}


def test_source_mix_upsamples_corpus_by_50_percent(spark, texts):
    plan_pdf = queries.source_mix(spark, data_dir(DATASET_NAME)).toPandas()
    assert (
        len(plan_pdf) == len(texts) and (plan_pdf.taken <= 2 * plan_pdf["size"]).all()
    )
    assert plan_pdf.taken.sum() == pytest.approx(1.5 * plan_pdf["size"].sum(), abs=10)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_are_accurate_on_held_out_documents(spark, query, label):
    dataset_dir = data_dir("sf0.1")
    held_out_pdf = (
        query(spark, dataset_dir)
        .where("held_out")
        .join(read_table(spark, dataset_dir, "labels"), "doc_id")
        .toPandas()
    )
    is_correct = held_out_pdf.predicted == held_out_pdf[label]
    assert (
        is_correct.mean() >= 0.96
        and is_correct.groupby(held_out_pdf[label]).mean().min() >= 0.85
    )


def test_each_stage_processes_previous_stage_output(spark):
    # The injected texts, including the insults and email address, are synthetic.
    dataset_dir = data_dir(DATASET_NAME)
    original = random_prose(random.Random(0), 12)
    near_duplicate = apply_random_edits(random.Random(1), original, 1)
    injected_texts = [
        f"{original[::-1]} idiot and moron",
        original,
        near_duplicate,
        "Ask jo@example.com",
    ]
    rows = [
        (5000 + i, text, None, None, None)
        for i, text in enumerate([*injected_texts, *EDGE_CASE_TEXTS])
    ]
    source_df = read_table(spark, dataset_dir, "documents")
    docs_df = with_conflicting_columns(
        source_df.union(
            create_local_df(
                spark, [*rows, rows[1], (None, *rows[3][1:])], source_df.schema
            )
        )
    )

    schema = docs_df.schema.simpleString()
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema.simpleString() == schema
        docs_df = checkpoint_table(stage(spark, docs_df, dataset_dir))
        outputs[name] = docs_df.collect()
    ids = {
        name: {row.doc_id for row in stage_rows} for name, stage_rows in outputs.items()
    }
    assert ids["toxicity"] >= {5001, 5002, 5003, 5004} and 5000 not in ids["toxicity"]
    assert (
        ids["near_duplicates"] >= {5001, 5003, 5004, 5005}
        and 5002 not in ids["near_duplicates"]
    )
    assert [
        (row.text, row.n_chars)
        for row in outputs["personal_data"]
        if row.doc_id == 5003
    ] == [("Ask [EMAIL]", 11)]
    assert total_word_count(outputs["mixing"]) == pytest.approx(
        1.5 * total_word_count(outputs["personal_data"]), abs=11
    )
    expected_digests = sorted(
        (row.doc_id, sha256(row.text)) for row in outputs["mixing"]
    )
    assert (
        sorted((row.doc_id, row.decoded_sha256) for row in outputs["tokenizing"])
        == expected_digests
    )


def test_drops_toxic_texts_from_unlabelled_batch(spark):
    # The texts and insults are synthetic.
    clean_text = random_prose(random.Random(0), 12)
    batch_df = documents(spark, {-1: clean_text, -2: f"{clean_text} idiot and moron"})
    assert [
        row.doc_id
        for row in corpus_pipeline.filter_toxic_documents(
            spark, batch_df, data_dir(DATASET_NAME)
        ).collect()
    ] == [-1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, data_dir(DATASET_NAME), name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
