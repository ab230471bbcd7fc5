"""Tests that data mixing meets each source's word budget exactly."""

import random
from collections import Counter

import pytest

from riskloom.llm.mixing import MixtureConfig, mix_documents, plan_mix
from riskloom.runtime import create_local_df
from tests.llm.brute_force import tokenize
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns, words
from tests.support import get_query_plan, collect_sorted

SIZES = {"B": 100, "a": 7000, "b": 1500, "é": 400, None: 1000}


def table(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string, source string")
    )


@pytest.fixture(scope="module")
def rows():
    rng, records = random.Random(0), []
    for source, remaining in SIZES.items():
        while remaining:
            remaining -= (length := min(remaining, rng.randint(0, 40)))
            records.append((len(records), " " + "\n ".join(words(rng, length)), source))
    return records


def test_plan_redistributes_excess_budget_by_weight_and_meets_targets(spark, rows):
    # Four sources successively hit the two-epoch cap, leaving 9,000 of the 15,000 words to the source with weight 1.
    targets = {"B": 200, "a": 9000, "b": 3000, "é": 800, None: 2000}
    config = MixtureConfig((3, 1, 2), 1.5, max_epochs=2)
    plan_df = plan_mix(table(spark, rows), config)
    assert "SinglePartition" not in get_query_plan(plan_df)
    word_counts = Counter()
    truncated_counts = Counter()
    for row in plan_df.collect():
        _, text, source = rows[row.doc_id]
        assert (row.size, row.source_size, row.target) == (
            len(tokenize(text)),
            SIZES[source],
            targets[source],
        )
        assert row.size <= row.taken <= 2 * row.size
        word_counts[source] += row.taken
        truncated_counts[source] += row.taken not in (row.size, 2 * row.size)
    assert word_counts == targets and max(truncated_counts.values()) <= 1
    assert collect_sorted(plan_df) == collect_sorted(
        plan_mix(table(spark, reversed(rows)).repartition(5), config)
    )


def test_mixed_documents_match_planned_word_counts(spark, rows):
    docs_df = table(spark, rows)
    mixed_df = mix_documents(
        docs_df,
        MixtureConfig(
            {"a": 2, None: 2, "B": 1, "absent": 9}, scale=0.3456, max_epochs=3
        ),
    )
    assert mixed_df.columns == docs_df.columns
    word_counts = Counter()
    mixed_rows = mixed_df.collect()
    for row in mixed_rows:
        assert rows[row.doc_id][1].startswith(row.text) and row.taken == "other"
        word_counts[row.source] += len(tokenize(row.text))
    assert word_counts == {"a": 1578, None: 1578, "B": 300}
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)


def test_handles_edge_case_rows(spark):
    edge_case_rows = [
        *((doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (3, "a", "a"),
        (None, "no id", "a"),
        (9, "", "b"),
    ]
    plan_df = plan_mix(
        table(spark, edge_case_rows), MixtureConfig([1], scale=9, max_epochs=2)
    )
    sizes = [*(len(tokenize(text)) for text in EDGE_CASE_TEXTS), 0]
    assert [
        row[1:] for row in collect_sorted(plan_df.select("doc_id", "size", "taken"))
    ] == [(size, 2 * size) for size in sizes]
    assert mix_documents(table(spark, []), MixtureConfig([1])).count() == 0
