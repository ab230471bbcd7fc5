"""Secret detection that uses a trigram index to prefilter the documents scanned by each rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.spans import (
    DetectionRule,
    filter_and_sort_spans,
    spans_when,
    find_rule_spans,
)
from riskloom.llm.tables import checkpoint_table, temp_column_name
from riskloom.llm.trigrams import (
    MATCH_ALL,
    candidates,
    build_trigram_postings,
    build_trigram_query,
)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _has_long_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 12


ASSIGNMENT = DetectionRule("assign", _ASSIGNMENT_PATTERN, _has_long_value, 0.8)
ACCESS_KEY = DetectionRule("access", "AKIA[A-Z0-9]{14,}")
HEX = DetectionRule(
    "hex",
    "[0-9a-f]{16,}",
    None,
    0.4,
    ("key", "secret", "token", "password"),
    ("commit", "checksum", "sha256"),
)

# Generic rules first, followed by the published formats of widely used credentials.
RULES = (
    ASSIGNMENT,
    ACCESS_KEY,
    HEX,
    DetectionRule(
        "private_key",
        "-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\\s]*+(?:-----END [A-Z ]+-----)?",
    ),
    DetectionRule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    DetectionRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    DetectionRule("stripe", "[rs]k_live_[A-Za-z0-9]{16,}"),
    DetectionRule("google", "AIza[A-Za-z0-9_-]{35}"),
    DetectionRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    DetectionRule("url_password", r"://[^\s:/@]++:[^\s/@]{4,}+@", score=0.8),
)


def find_secrets(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rules: Sequence[DetectionRule] = RULES,
    index: DataFrame | None = None,
    min_score: float = 0.0,
) -> DataFrame:
    """Add a ``spans`` column with the position, kind and confidence score of each secret in the full text.

    ``index`` is the materialized output of ``build_trigram_postings`` for these documents, which speeds up repeated
    scans. If omitted, only the posting lists that the rules need are built. A rule with no required trigrams scans
    every text. Prefiltering does not change the results.

    Null or empty texts have no spans, and empty input gives empty output. Rows with the same id, including null, are
    selected as candidates together, but each gets the spans of its own text. Spans with the same start are sorted by
    rule order. An existing ``spans`` column is replaced, and other columns pass through unchanged.
    """
    queries = {
        rule_index: query
        for rule_index, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if index is None:
        index = build_trigram_postings(
            docs,
            key,
            text,
            set().union(*(query.trigrams() for query in queries.values())),
        )

    # Checkpoint the candidates so Spark knows their size: it broadcasts them if small and shuffles otherwise.
    candidate_id_col = temp_column_name()
    candidate_rules_col = temp_column_name()
    candidates_df = checkpoint_table(candidates(index, queries)).toDF(
        candidate_id_col, candidate_rules_col
    )
    joined_df = docs.join(
        candidates_df, F.col(key).eqNullSafe(F.col(candidate_id_col)), "left"
    )

    def scan_candidates(rule_index: int, rule: DetectionRule) -> Column:
        spans = find_rule_spans(F.col(text), rule, rule_index)
        return (
            spans_when(F.array_contains(candidate_rules_col, rule_index), spans)
            if rule_index in queries
            else spans
        )

    span_lists = [
        scan_candidates(rule_index, rule) for rule_index, rule in enumerate(rules)
    ]
    return joined_df.withColumn(
        "spans", filter_and_sort_spans(span_lists, min_score)
    ).drop(candidate_id_col, candidate_rules_col)
