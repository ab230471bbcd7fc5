"""Katz backoff computations over the n-grams local to one task.

An n-gram is a column of word codes in reverse order: row 0 is the predicted word, and the other rows are its context.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd

from riskloom.llm.texts import WordSpans, combine_hashes, lengths_to_offsets

START, END, _FIRST_WORD = 0, 1, 2
MAX_DISCOUNTED_COUNT = 5

_EMPTY_NGRAM_HASH = np.uint64(0x243F6A8885A308D3)
_FALLBACK_DISCOUNT = 0.5


def good_turing_ratios(count_of_counts: Sequence[int]) -> np.ndarray:
    """Return Good-Turing discount ratios indexed by n-gram count; the last entry applies to all larger counts.

    ``count_of_counts[r - 1]`` is the number of n-grams seen r times, up to ``MAX_DISCOUNTED_COUNT + 1``. Katz's formula
    is used up to the largest cutoff at which all ratios lie strictly between 0 and 1. If the counts are too sparse or
    irregular for any cutoff, small counts fall back to absolute discounting.
    """
    frequencies = np.array(count_of_counts, float)
    ratios = np.ones(MAX_DISCOUNTED_COUNT + 2)
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if (
            frequencies[:cutoff].all()
            and (correction := (cutoff + 1) * frequencies[cutoff] / frequencies[0]) < 1
        ):
            low_counts = counts[:cutoff]
            discounts = (
                (low_counts + 1)
                * frequencies[low_counts]
                / (low_counts * frequencies[low_counts - 1])
                - correction
            ) / (1 - correction)
            if ((discounts > 0) & (discounts < 1)).all():
                ratios[low_counts] = discounts
                return ratios
    ratios[counts] = 1 - _FALLBACK_DISCOUNT / counts
    return ratios


def hash_suffixes(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return hashes of the last 0, 1, ... n words of each n-gram."""
    hashes = [np.full(ngrams.shape[1], _EMPTY_NGRAM_HASH)]
    for words in ngrams:
        hashes.append(combine_hashes(hashes[-1], words))
    return hashes


class LookupTable:
    """Records keyed by their first field. Looking up a missing key returns zeros for the other fields."""

    def __init__(self, *parts: np.ndarray):
        self._records = np.hstack([*parts, np.zeros((len(parts[0]), 1), np.uint64)])
        self._keys = pd.Index(self._records[0, :-1], copy=False)

    @property
    def records(self) -> np.ndarray:
        return self._records[:, :-1]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the record index of each key, or -1 if it is missing."""
        return self._keys.get_indexer(keys)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._records[1:].take(self.places(keys), axis=1)


def _empty_lookup_field(num_fields: int) -> LookupTable:
    return field(
        default_factory=lambda: LookupTable(np.empty((num_fields, 0), np.uint64))
    )


@dataclass(frozen=True)
class SharedModelState:
    """The small part of the model that is replicated to every task: frequent entries and discount ratios.

    ``words`` lists the fingerprints of frequent words, which are dictionary-encoded so that their codes pack tightly;
    any other word's code is its fingerprint. ``grams`` holds n-gram counts. ``contexts`` holds each context's
    probability denominator and log backoff weight. ``ratios[n]`` holds the Good-Turing ratios of order n.
    """

    words: LookupTable = _empty_lookup_field(1)
    grams: LookupTable = _empty_lookup_field(2)
    contexts: LookupTable = _empty_lookup_field(3)
    ratios: np.ndarray = field(
        default_factory=lambda: np.ones((1, MAX_DISCOUNTED_COUNT + 2))
    )

    @property
    def order(self) -> int:
        return len(self.ratios) - 1

    def with_order(
        self, frequent_ngrams: np.ndarray, count_of_counts: Sequence[int]
    ) -> SharedModelState:
        """Return a copy extended to the next order, given its frequent n-grams with their counts as the last field."""
        ngrams = frequent_ngrams[:-1]
        updated = replace(
            self, ratios=np.vstack([self.ratios, good_turing_ratios(count_of_counts)])
        )
        if len(ngrams) == 1:
            words_by_count = ngrams[0, np.lexsort(frequent_ngrams)[::-1]]
            updated = replace(
                updated, words=LookupTable(words_by_count[None, words_by_count != END])
            )
            ngrams = updated._codes(ngrams[0])[None]
        return replace(
            updated,
            grams=LookupTable(
                self.grams.records,
                np.stack([hash_suffixes(ngrams)[-1], frequent_ngrams[-1]]),
            ),
        )

    def _codes(self, fingerprints: np.ndarray) -> np.ndarray:
        indices = self.words.places(fingerprints)
        return np.where(
            indices < 0, fingerprints, (indices + _FIRST_WORD).astype(np.uint64)
        )

    def ngrams(
        self, texts: Sequence[bytes], order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token, and each text's token count (its words plus ``END``)."""
        words = WordSpans([text.lower() for text in texts])
        rows = [np.insert(self._codes(words.fingerprints()), words.offsets[1:], END)]
        for _ in range(order - 1):
            rows.append(np.roll(rows[-1], 1))
            rows[-1][lengths_to_offsets(words.counts + 1)[:-1]] = START
        return np.stack(rows), words.counts + 1

    def home(self, suffix_hashes: Sequence[np.ndarray]) -> np.ndarray:
        """Return the shard key of an n-gram or context: the hash of its shortest infrequent suffix.

        ``suffix_hashes`` is the output of ``hash_suffixes``. Every other suffix is then either in the same shard or
        replicated to all shards, and frequent words cause no skew.
        """
        shard_keys = suffix_hashes[-1]
        for suffix_hash in reversed(suffix_hashes[1:-1]):
            shard_keys = np.where(
                self.grams.places(suffix_hash) < 0, suffix_hash, shard_keys
            )
        return shard_keys

    def discounted(self, order: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
        return counts * self.ratios[order, np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]

    def weights(
        self,
        totals: np.ndarray,
        count_of_counts: np.ndarray,
        lower_order_mass: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the denominators and log backoff weights that normalize each context's probabilities.

        ``count_of_counts`` holds how many of a context's continuations were seen 1, 2, ... times, and
        ``lower_order_mass`` is the total probability of its continuations under the next lower order. If discounting
        frees no mass for a context, its denominator is incremented by one so that no word has zero probability.
        """
        counts = np.arange(1, len(count_of_counts) + 1)
        leftover_mass = (counts - self.discounted(self.order, counts)) @ count_of_counts
        denominators = totals + (leftover_mass == 0)
        return denominators, np.log10(
            np.where(leftover_mass == 0, 1, leftover_mass)
            / denominators
            / (1 - lower_order_mass)
        )

    def log_probabilities(
        self,
        contexts: LookupTable,
        context_keys: Sequence[np.ndarray],
        match_lengths: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Compute each token's log10 probability by recursive Katz backoff.

        ``match_lengths`` and ``counts`` give the length and count of each token's longest known n-gram. Unigrams back
        off to the unknown word, which gets all of their leftover probability mass.
        """
        if not context_keys:
            return np.zeros(len(match_lengths))
        denominators, backoffs = contexts[context_keys[-1]]
        is_match = match_lengths == len(context_keys)
        backoff_keys = [keys[~is_match] for keys in context_keys[:-1]]

        log_probs = np.empty(len(match_lengths))
        log_probs[is_match] = np.log10(
            self.discounted(len(context_keys), counts[is_match])
            / denominators[is_match]
        )
        log_probs[~is_match] = backoffs.view(float)[~is_match]
        log_probs[~is_match] += self.log_probabilities(
            contexts, backoff_keys, match_lengths[~is_match], counts[~is_match]
        )
        return log_probs
