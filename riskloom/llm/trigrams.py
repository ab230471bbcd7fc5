"""An inverted index of character trigrams, and conversion of regular expressions to Boolean trigram queries.

Follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Only printable ASCII is indexed, and it is
lowercased, so one index supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TRIGRAM_PATTERN = "[ -~]{3}"
# Splitting text into chunks that overlap by two characters bounds the trigrams in memory, regardless of text length.
_TEXT_CHUNK_PATTERN = r"(?s)(?=(.{3,16386})).{1,16384}"
_MAX_EXACT_STRINGS = 32
# Java and Python parse nested or intersected character classes and octal escapes differently.
_AMBIGUOUS_SYNTAX_PATTERN = re.compile(r"\[[^\]]*\[|\\\]|&&|\\0")


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean AND or OR over ``parts``, each of which is a trigram or a nested query."""

    needs_all: bool
    parts: frozenset[str | TrigramQuery]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def holds(self, trigrams: Column) -> Column:
        """Return a Boolean column indicating whether an array of trigrams satisfies the query."""
        conditions = [
            (
                F.array_contains(trigrams, part)
                if isinstance(part, str)
                else part.holds(trigrams)
            )
            for part in self.parts
        ]
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions,
            F.lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.parts if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    """Combine queries with OR, dropping redundant clauses whose parts are a strict superset of another's."""
    clauses = {_all_of([query]) for query in queries}
    minimal_clauses = frozenset(
        clause
        for clause in clauses
        if not any(other.parts < clause.parts for other in clauses)
    )
    return (
        next(iter(minimal_clauses))
        if len(minimal_clauses) == 1
        else TrigramQuery(False, minimal_clauses)
    )


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(
            True,
            frozenset(map(str.lower, re.findall(f"(?=({_TRIGRAM_PATTERN}))", text))),
        )
        for text in known
    )


def _analyze_sequence(elements: Iterable[tuple]) -> set[str] | TrigramQuery:
    """Return the exact strings a sequence of regex elements matches or, if too many, a query every match satisfies."""
    required, exact_strings = [], {""}
    for element in elements:
        match_info = _analyze_element(*element)
        if isinstance(match_info, TrigramQuery):
            required, exact_strings = [*required, exact_strings, match_info], {""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            required, exact_strings = [*required, exact_strings], match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyze_alternation(
    branches: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and sum(map(len, branches)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyze_element(opcode: object, argument: object) -> set[str] | TrigramQuery:
    match opcode, argument:
        case syntax.LITERAL, code_point:
            return {chr(code_point)}
        case syntax.IN, members:
            return _analyze_alternation(
                [_analyze_element(*member) for member in members]
            )
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case (syntax.SUBPATTERN, (*_, subpattern)) | (syntax.ATOMIC_GROUP, subpattern):
            return _analyze_sequence(subpattern)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_repeats,
            max_repeats,
            subpattern,
        ):
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(subpattern)])
            return _as_query(_analyze_sequence(list(subpattern) * min(min_repeats, 3)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if no required trigram can be derived."""
    if _AMBIGUOUS_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _build_trie_pattern(texts: Iterable[str]) -> str:
    """Build a regex matching any of the given equal-length strings, with common prefixes factored out."""
    groups = groupby(sorted(filter(None, texts)), operator.itemgetter(0))
    branches = [
        rf"\x{ord(first):02x}" + _build_trie_pattern([text[1:] for text in group])
        for first, group in groups
    ]
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else "".join(branches)


def build_trigram_postings(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    allowlist: Collection[str] | None = None,
) -> DataFrame:
    """Build a (``trigram``, ``id``) posting for each trigram in each full text, optionally limited to ``allowlist``.

    Null and empty texts produce no rows. Very long texts may produce duplicate rows, which do not affect searches.
    """
    pattern = (
        _TRIGRAM_PATTERN
        if allowlist is None
        else _build_trie_pattern(allowlist) or "(?!)"
    )
    chunks_df = docs.select(
        F.col(key).alias("id"),
        F.explode(F.regexp_extract_all(text, F.lit(_TEXT_CHUNK_PATTERN), 1)).alias(
            "piece"
        ),
    )
    trigrams = F.array_distinct(
        F.regexp_extract_all("piece", F.lit(f"(?i)(?=({pattern}))"), 1)
    )
    return chunks_df.select(F.explode(trigrams).alias("trigram"), "id").withColumn(
        "trigram", F.lower("trigram")
    )


def write_index(postings: DataFrame, path: str) -> DataFrame:
    """Write postings to Parquet sorted by trigram, so that a search reads only the row groups for its trigrams."""
    postings.orderBy("trigram", "id").write.parquet(path)
    return postings.sparkSession.read.schema(postings.schema).parquet(path)


def candidates(postings: DataFrame, queries: Mapping[int, TrigramQuery]) -> DataFrame:
    """Return ``id`` and ``rules`` (the keys of the matching queries) for each document that matches any query.

    Posting list intersections and unions for all queries run in a single aggregation by document, so very common
    trigrams do not cause skew.
    """
    query_trigrams = sorted(_all_of(queries.values()).trigrams())
    doc_trigrams_df = (
        postings.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("id")
        .agg(F.collect_set("trigram").alias("trigrams"))
    )
    matches = [
        F.when(query.holds(F.col("trigrams")), rule_id)
        for rule_id, query in queries.items()
    ]
    rules = F.array_compact(F.array(*matches).cast("array<int>"))
    return doc_trigrams_df.select("id", rules.alias("rules")).filter(
        F.size("rules") > 0
    )
