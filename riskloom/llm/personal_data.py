"""PII detection: regexes find candidate spans, checksums validate them, and context keywords adjust their scores."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.spans import (
    DetectionRule,
    filter_and_sort_spans,
    evaluate_once,
    mask_spans,
    spans_when,
    find_rule_spans,
)

MIN_SCORE = 0.5


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _to_digit_array(digits: Column) -> Column:
    return F.split(digits, "").cast("array<int>")


def _passes_mod10_check(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    def is_valid(digits: Column) -> Column:
        return F.length(digits).between(12, 19) & _passes_mod10_check(
            F.transform(_to_digit_array(F.reverse(digits)), luhn_term)
        )

    return evaluate_once(_extract_digits(match), is_valid)


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 characters, ignoring spaces, and a valid IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    def is_valid(iban: Column) -> Column:
        rotated = F.concat(F.substring(iban, 5, 30), F.substring(iban, 1, 4))
        return F.length(iban).between(15, 34) & (
            F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
        )

    return evaluate_once(F.replace(match, F.lit(" ")), is_valid)


def is_routing_number(match: Column) -> Column:
    """Check the ABA checksum of a nine-digit match: its sum under repeating weights 3, 7, 1 is a multiple of 10."""
    weights = F.lit([3, 7, 1])
    return _passes_mod10_check(
        F.transform(
            _to_digit_array(match), lambda digit, index: digit * weights[index % 3]
        )
    )


def is_ipv4(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_ipv6(match: Column) -> Column:
    """Check that the match has eight groups, or three to seven groups with a single ``::``."""
    num_groups = F.regexp_count(match, F.lit("[^:]+"))
    num_double_colons = F.regexp_count(match, F.lit(":(?=:)"))
    return ((num_double_colons == 0) & (num_groups == 8)) | (
        (num_double_colons == 1) & num_groups.between(3, 7)
    )


def is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


_PHONE_KEYWORDS = ("phone", "telephone", "tel", "mobile", "cell", "fax", "call")
_NETWORK_KEYWORDS = ("ip", "host", "server", "client", "address")
_BANK_KEYWORDS = ("iban", "bank", "account", "transfer", "routing", "aba")
_REFERENCE_KEYWORDS = ("order", "invoice", "tracking", "serial", "isbn", "sku")

# The lookbehinds and possessive quantifiers here do not change what matches. They keep matching linear and avoid
# stack overflows on very long runs of letters or digits.
EMAIL = DetectionRule(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    score=0.9,
    supporting=("email", "e-mail", "mailto", "contact"),
)
IP = DetectionRule(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    is_ipv4,
    0.7,
    _NETWORK_KEYWORDS,
    ("version", "section"),
)
CARD = DetectionRule(
    "card",
    r"[0-9](?:[\x20-]?[0-9])++",
    is_card_number,
    0.75,
    ("card", "credit", "debit"),
    _REFERENCE_KEYWORDS,
)
PHONE = DetectionRule(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    is_phone_number,
    0.75,
    _PHONE_KEYWORDS,
    _REFERENCE_KEYWORDS,
)
IBAN = DetectionRule(
    "iban",
    r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    is_iban,
    0.85,
    _BANK_KEYWORDS,
)
IPV6 = DetectionRule(
    "ipv6",
    r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
    is_ipv6,
    0.6,
    _NETWORK_KEYWORDS,
)

# Next to another number, a card or phone number becomes part of a longer greedy match that fails validation. These
# stricter patterns still detect its standard format.
_CARD_PATTERN = "(?<![0-9])[3-6][0-9]{3}(?:[0-9]{11,12}|(?:[ -][0-9]{4}){3})(?![0-9])"
_PHONE_PATTERN = r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
ADJOINING_CARD = replace(
    CARD,
    kind="adjoining_card",
    pattern=f"(?<=[0-9][ -]){_CARD_PATTERN}|{_CARD_PATTERN}(?=[ -][0-9])",
    score=0.6,
)
ADJOINING_PHONE = replace(
    PHONE,
    kind="adjoining_phone",
    pattern=f"{_PHONE_PATTERN}(?=[ ().-]++[0-9])",
    score=0.6,
)

# These patterns are prone to false positives, so they only reach the default threshold near a supporting keyword.
SOCIAL_SECURITY = DetectionRule(
    "ssn",
    r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
    score=0.45,
    supporting=("ssn", "social security", "taxpayer"),
    opposing=_REFERENCE_KEYWORDS,
)
ROUTING = DetectionRule(
    "routing",
    r"(?<![\w-])[0-9]{9}(?![\w-])",
    is_routing_number,
    0.3,
    _BANK_KEYWORDS,
    _REFERENCE_KEYWORDS,
)
LOCAL_PHONE = DetectionRule(
    "local_phone",
    r"(?<![\w+-])(?<![0-9][ .])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
    score=0.4,
    supporting=_PHONE_KEYWORDS,
    opposing=_REFERENCE_KEYWORDS,
)

# Rules keyed by a prefilter regex found in all of their matches. They are skipped for texts that fail the prefilter.
RULES = {
    "@": (EMAIL,),
    "[0-9]": (
        IP,
        CARD,
        PHONE,
        IBAN,
        ADJOINING_CARD,
        ADJOINING_PHONE,
        SOCIAL_SECURITY,
        ROUTING,
        LOCAL_PHONE,
    ),
    ":[0-9A-Fa-f]": (IPV6,),
}


def find_pii_spans(
    text: Column,
    rules: Mapping[str, Sequence[DetectionRule]] = RULES,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in a text, sorted by start offset and then by rule order."""
    rule_indices = count()
    candidate_spans = [
        spans_when(
            text.rlike(prefilter),
            F.concat(
                *(
                    find_rule_spans(text, rule, next(rule_indices))
                    for rule in rule_group
                )
            ),
        )
        for prefilter, rule_group in rules.items()
    ]
    return filter_and_sort_spans(candidate_spans, min_score)


def detect_pii(
    docs: DataFrame,
    text: str = "text",
    rules: Mapping[str, Sequence[DetectionRule]] = RULES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with the location, kind and confidence score of each PII match in the full text.

    Rows are processed independently, so duplicates are preserved and empty input yields empty output. Null or empty
    text has no spans. Spans of different kinds may overlap; those with the same start are sorted by rule order. An
    existing ``spans`` column is overwritten, and other columns pass through unchanged.
    """
    return docs.withColumn("spans", find_pii_spans(F.col(text), rules, min_score))


def mask_pii(
    docs: DataFrame,
    text: str = "text",
    rules: Mapping[str, Sequence[DetectionRule]] = RULES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace ``detect_pii`` matches with placeholders such as ``[EMAIL]``. Null and PII-free texts are unchanged."""
    return docs.withColumn(
        text, mask_spans(F.col(text), find_pii_spans(F.col(text), rules, min_score))
    )
