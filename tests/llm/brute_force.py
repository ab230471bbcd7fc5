"""Brute-force reference implementations used to verify the operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache
from itertools import combinations

from riskloom.llm.ngrams import MAX_DISCOUNTED_COUNT, good_turing_ratios

START, END = "<start>", "<end>"


def tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def build_katz_scorer(
    train_texts: Sequence[str | None], order: int
) -> Callable[[str | None], tuple]:
    """Return a function mapping a text to its token count, in-vocabulary count, baseline score and Katz score."""

    def extract_ngrams(text: str | None, n: int) -> list[tuple]:
        tokens = [START] * (n - 1) + tokenize(text) + [END]
        return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]

    counts_by_context = defaultdict(Counter)
    ratios = {}
    for n in range(1, order + 1):
        counts = Counter(
            ngram for text in train_texts for ngram in extract_ngrams(text, n)
        )
        count_of_counts = Counter(counts.values())
        ratios[n] = good_turing_ratios(
            [count_of_counts[freq] for freq in range(1, MAX_DISCOUNTED_COUNT + 2)]
        )
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def get_distribution(context: tuple) -> tuple[dict, float]:
        counts = counts_by_context[context]
        discounts = ratios[len(context) + 1]
        discounted = {
            word: count * discounts[min(count, MAX_DISCOUNTED_COUNT + 1)]
            for word, count in counts.items()
        }
        total = counts.total() + (sum(discounted.values()) == counts.total())
        lower_order_mass = (
            math.fsum(get_probability(context[1:], word) for word in discounted)
            if context
            else 0
        )
        return {word: count / total for word, count in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / (1 - lower_order_mass)

    def get_probability(context: tuple, word: bytes | str) -> float:
        seen_probs, backoff = get_distribution(context)
        return seen_probs.get(word) or backoff * (
            get_probability(context[1:], word) if context else 1
        )

    def score_text(text: str | None) -> tuple:
        ngrams = extract_ngrams(text, order)
        unigrams = counts_by_context[()]
        total = unigrams.total() + 0.1 * (len(unigrams) + 1)
        return (
            len(ngrams),
            sum(ngram[-1] in unigrams for ngram in ngrams),
            sum(math.log10((unigrams[ngram[-1]] + 0.1) / total) for ngram in ngrams),
            sum(math.log10(get_probability(ngram[:-1], ngram[-1])) for ngram in ngrams),
        )

    return score_text


def shingles(text: str | None, width: int) -> set[tuple]:
    words = tokenize(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def groups(
    ids: Iterable[int], has_edge: Callable[[int, int], bool]
) -> dict[int, tuple[int, int]]:
    """Return the connected component and degree of each ID by comparing all pairs."""
    adjacency = {node: [] for node in sorted(ids)}
    for src, dst in combinations(adjacency, 2):
        if has_edge(src, dst):
            adjacency[src].append(dst)
            adjacency[dst].append(src)
    roots = {}
    for root in adjacency:
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return {node: (roots[node], len(adjacency[node])) for node in adjacency}


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(_extract_digits(match)) <= 19
        and _passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def spans(text: str | None, rules: Mapping[str, tuple]) -> list[tuple[str, int, int]]:
    matched_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(matched_spans, key=lambda span: span[1])
