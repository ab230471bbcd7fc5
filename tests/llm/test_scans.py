"""Tests for PII and secret detection. All addresses, numbers and credentials here are synthetic."""

import random
import re

import pytest

from riskloom.llm import secret_scan
from riskloom.llm.personal_data import detect_pii, mask_pii
from riskloom.llm.secret_scan import find_secrets
from riskloom.llm.spans import DetectionRule
from riskloom.llm.trigrams import (
    MATCH_ALL,
    candidates,
    build_trigram_postings,
    build_trigram_query,
    write_index,
)
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tests.support import get_query_plan, collect_sorted

FRAGMENTS = (
    "a",
    "x.y",
    "@",
    "b.org",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "1",
    "25",
    "256",
    "007",
    "1.2.",
    "\U0001f600",
)
PII_FRAGMENTS = (
    "4111 1111 1111 1111",
    "378282246310005",
    "+1 (202) 555-0143",
    "10.0.0.255",
    "jo@example.com",
    "é\n",
)
SECRET_FRAGMENTS = (
    "Token",
    "PASSWD",
    "api_key",
    "apikey",
    "ſecret",
    " ",
    "=",
    ":",
    '"',
    "AKIA",
    "ABCDEFG",
    "0a1b2c3d",
    "İ",
)


def make_fuzz_texts(fragments):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 50))) for _ in range(600)]


def span_tuples(row, kinds=None):
    return [
        (span.kind, span.start, span.end)
        for span in row.spans
        if kinds is None or span.kind in kinds
    ]


def collect_matches(spark, detector, *texts):
    rows = detector(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.spans]
        for row in rows
    ]


@pytest.mark.parametrize(
    ("find", "pieces", "rules"),
    [
        (detect_pii, FRAGMENTS * 3 + PII_FRAGMENTS, brute_force.PII_PATTERNS),
        (find_secrets, SECRET_FRAGMENTS, brute_force.SECRET_PATTERNS),
    ],
)
def test_spans_match_reference_regexes_without_python_udfs(spark, find, pieces, rules):
    texts = [
        *make_fuzz_texts(pieces),
        *EDGE_CASE_TEXTS[:-1],
        " ".join(make_fuzz_texts(pieces)),
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (0, texts[-1]), (0, texts[0])]
    result_df = find(documents(spark, rows))
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))
    collected = result_df.collect()
    assert len(collected) == len(rows) and {
        kind for row in collected for kind, *_ in span_tuples(row)
    } >= set(rules)
    assert all(
        span_tuples(row, rules) == brute_force.spans(row.text, rules)
        and row.rules == "other"
        for row in collected
    )
    assert find(documents(spark, {})).collect() == []


def test_scans_scale_to_long_repetitive_text_and_many_matches(spark):
    texts = [
        "7" * 400_000,
        "a" * 400_000 + " @",
        "+" + "1 " * 200_000,
        "a@b" + ".c" * 200_000,
        "1.1.1.1 é " * 30_000,
    ]
    docs_df = documents(spark, enumerate(texts))
    counts_df = detect_pii(docs_df).selectExpr("doc_id", "size(spans)")
    assert collect_sorted(counts_df) == list(enumerate([0, 0, 0, 1, 30_000]))
    assert mask_pii(docs_df).where("doc_id = 4").first().text == "[IP] é " * 30_000
    assert span_tuples(find_secrets(docs_df).where("doc_id = 0").first()) == [
        ("hex", 0, 400_000)
    ]


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": [("iban", "GB82 WEST 1234 5698 7654 32", 0.85)],
        "GB83 WEST 1234 5698 7654 32": [],
        "4111111111111111 or 4111111111111112": [("card", "4111111111111111", 0.75)],
        "Card: 4111111111111111": [("card", "4111111111111111", 1.0)],
        "+1 (202) 555-0143 4111111111111111": [
            ("adjoining_phone", "+1 (202) 555-0143", 0.6),
            ("adjoining_card", "4111111111111111", 0.6),
        ],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.8)],
        "part 123-45-6789 and 123456780 at 12:30:45": [],
        "routing 123456780, bank 123456781": [("routing", "123456780", 0.65)],
        "(202) 555-0143 is my phone": [("local_phone", "(202) 555-0143", 0.75)],
        "2001:db8::8a2e:7334": [("ipv6", "2001:db8::8a2e:7334", 0.6)],
    }
    assert collect_matches(spark, detect_pii, *cases) == list(cases.values())


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "\ufeff\U0001f600 jo@example.com\ufeff, 10.0.0.1": "\ufeff\U0001f600 [EMAIL]\ufeff, [IP]",
        "1.2.3.4@example.com or +378282246310005.": "[EMAIL] or [PHONE].",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs_df = documents(spark, enumerate(cases))
    masked_df = mask_pii(docs_df)
    assert masked_df.columns == docs_df.columns
    assert collect_sorted(masked_df.select("doc_id", "text")) == list(
        enumerate(cases.values())
    )


def test_detects_known_credential_formats(spark):
    cases = {
        "github": "ghp_" + "Z" * 36,
        "slack": "xoxb-" + "Z" * 12,
        "stripe": "sk_live_" + "Z" * 20,
        "google": "AIza" + "Z" * 35,
        "jwt": ".".join(["eyJ" + "Z" * 9] * 3),
        "url_password": "://jo:made-up@",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nZZZZ\n-----END RSA PRIVATE KEY-----",
    }
    matches = collect_matches(
        spark, find_secrets, *(f"({secret})" for secret in cases.values())
    )
    assert [span[:2] for spans in matches for span in spans] == list(cases.items())


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(subquery, text) for subquery in query.parts
    )


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(1)
    atoms = (
        "a",
        "b",
        "C",
        "abC",
        "[ab]",
        "[^a]",
        ".",
        "(?:ab|Cab)",
        "(?:|bb)",
        r"\b",
        "(?!a)b",
    )
    texts = [
        "".join(rng.choices(["a", "b", "C", "ab", "abC"], k=9)) for _ in range(200)
    ]
    selective_count = 0
    for _ in range(400):
        parts = (
            f"(?:{rng.choice(atoms)}){rng.choice(['', '', '', '?', '*', '+', '{2}', '{2,3}'])}"
            for _ in range(4)
        )
        query = build_trigram_query(pattern := "".join(parts))
        selective_count += query != MATCH_ALL
        assert all(
            matches_query(query, text) for text in texts if re.search(pattern, text)
        ), pattern
    assert selective_count > 100


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{16,}", "secret|[0-9]+", "ab.cd", "(?:abc)*", r"\p{L}abc", "[a[b]]cd"],
)
def test_rule_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_stored_index_supports_arbitrary_rules(spark, tmp_path):
    boundary_texts = [
        " " * offset + "AKIA" + "Z" * 16 for offset in range(16_380, 16_386)
    ]
    docs_df = documents(
        spark,
        enumerate(
            ["plain", "an Akia car", "a kia", "ticket-42", None, *boundary_texts]
        ),
    )
    index = write_index(build_trigram_postings(docs_df), str(tmp_path / "index"))
    candidates_df = candidates(
        index, {7: build_trigram_query(secret_scan.ACCESS_KEY.pattern)}
    )
    assert collect_sorted(candidates_df) == [
        (doc_id, [7]) for doc_id in (1, *range(5, 11))
    ]
    result_df = find_secrets(
        docs_df,
        rules=[DetectionRule("ticket", "ticket-[0-9]+"), secret_scan.ACCESS_KEY],
        index=index,
    )
    assert collect_sorted(result_df.where("size(spans) = 1").select("doc_id")) == [
        (doc_id,) for doc_id in (3, *range(5, 11))
    ]
    assert (
        find_secrets(docs_df, rules=[DetectionRule("number", "[0-9]+")])
        .where("size(spans) = 1")
        .count()
        == 1
    )
