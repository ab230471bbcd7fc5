"""Locate, score and mask regex matches using only built-in Spark functions.

All operations are row-local, so they need no shuffle, and run in time linear in the text length regardless of the
number of matches. A span is a struct of ``start`` and ``end`` (code points, end exclusive), ``rule`` (its index in the
rule list), ``kind`` and ``score``.
"""

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = (
    "array<struct<start: int, rule: int, end: int, kind: string, score: double>>"
)

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, OPPOSITION = 0.35, 0.2

_SCAN_CHUNK_SIZE = 256
_BYTES_PER_CODE_POINT = 4
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule that detects and scores one kind of span.

    ``pattern`` is a Java regex that yields leftmost non-overlapping matches and must not match the empty string.
    Matches that fail the ``confirms`` validator are dropped, and their text is not rescanned. The rest get ``score``,
    plus ``SUPPORT`` if a ``supporting`` word is in the context window and minus ``OPPOSITION`` if an ``opposing`` word
    is. The window covers ``CONTEXT_BEFORE`` characters before the match and ``CONTEXT_AFTER`` after it, and stops at
    the rule's neighbouring matches.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column] | None = None
    score: float = 1.0
    supporting: tuple[str, ...] = ()
    opposing: tuple[str, ...] = ()


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would otherwise recompute it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def spans_when(condition: Column, spans: Column) -> Column:
    """Return ``spans`` where ``condition`` holds, and otherwise an empty array without scanning the text."""
    return F.when(condition, spans).otherwise(F.array().cast(SPANS_SCHEMA))


def find_rule_spans(text: Column, rule: DetectionRule, rule_index: int) -> Column:
    """Return the spans of a rule's valid matches. Offsets are derived from the gaps left by splitting on its pattern."""

    def is_valid(match: Column) -> Column:
        return rule.confirms(match) if rule.confirms else F.lit(True)

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            score = _score(rule, gaps[i], gaps[i + 1])
            fields = F.struct(
                end - F.length(matches[i]),
                F.lit(rule_index),
                end,
                F.lit(rule.kind),
                score,
            )
            return F.when(is_valid(matches[i]), fields)

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.array_compact(
            F.transform(_prefix_scan(segment_lengths, operator.add), build_span)
        ).cast(SPANS_SCHEMA)

    def locate_if_any_valid(matches: Column) -> Column:
        spans = evaluate_once(
            F.split(text, rule.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return spans_when(F.exists(matches, is_valid), spans)

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_if_any_valid
    )


def _score(rule: DetectionRule, text_before: Column, text_after: Column) -> Column:
    context = F.concat_ws(
        " ",
        F.right(text_before, F.lit(CONTEXT_BEFORE)),
        F.left(text_after, F.lit(CONTEXT_AFTER)),
    )
    score = F.lit(rule.score)
    for words, adjustment in ((rule.supporting, SUPPORT), (rule.opposing, -OPPOSITION)):
        if words:
            words_pattern = "|".join(rf"\Q{word}\E" for word in words)
            score += (
                context.rlike(rf"(?i)\b(?:{words_pattern})\b").cast("double")
                * adjustment
            )
    return F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 6)


def filter_and_sort_spans(span_lists: Iterable[Column], min_score: float) -> Column:
    """Return all spans scoring at least ``min_score``, sorted by start and then by rule."""
    spans = F.concat(F.array().cast(SPANS_SCHEMA), *span_lists)
    return F.sort_array(F.filter(spans, lambda span: span["score"] >= min_score))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-empty array of non-negative integers.

    Spark copies an array on every append, so values are scanned in small chunks and the carries are applied afterwards.
    """

    def scan(array: Column) -> Column:
        initial = F.array(F.lit(0))
        return F.aggregate(
            array,
            initial,
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def scan_chunks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array), F.lit(_SCAN_CHUNK_SIZE))
        return F.transform(
            starts,
            lambda start: F.slice(
                scan(F.slice(array, start, _SCAN_CHUNK_SIZE)), 2, _SCAN_CHUNK_SIZE
            ),
        )

    def apply_carries(chunks: Column) -> Column:
        carries = F.slice(
            scan(F.transform(chunks, lambda chunk: F.element_at(chunk, -1))),
            1,
            F.size(chunks),
        )
        return F.zip_with(
            chunks,
            carries,
            lambda chunk, carry: F.transform(
                chunk, lambda value: combine(carry, value)
            ),
        )

    return F.flatten(evaluate_once(evaluate_once(values, scan_chunks), apply_carries))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans are merged and use the first span's kind."""

    def build_masked_text(
        span_list: Column, utf32_text: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(
                utf32_text,
                start * _BYTES_PER_CODE_POINT + 1,
                (end - start) * _BYTES_PER_CODE_POINT,
            )
            # Decoding strips one leading byte order mark, so prepend one to preserve any in the text itself.
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(span_list, render_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    def mask_if_any_spans(span_list: Column) -> Column:
        max_ends = F.array_prepend(_prefix_scan(span_list["end"], F.greatest), 0)
        # UTF-32 is fixed-width, so slicing does not need to scan the text from the start.
        masked_text = evaluate_once(
            F.encode(text, "UTF-32"),
            lambda utf32_text: evaluate_once(
                max_ends, lambda ends: build_masked_text(span_list, utf32_text, ends)
            ),
        )
        return F.when(F.size(span_list) > 0, masked_text).otherwise(text)

    return evaluate_once(spans, mask_if_any_spans)
