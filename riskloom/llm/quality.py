"""Line-level text quality scoring with a linear-chain conditional random field (CRF).

Each line has a binary state: good or bad. Emission scores use surface features of the line and its two neighbours, and
transition scores link adjacent states. A document's quality is the expected fraction of its length in good lines.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from riskloom.llm.exchange import group
from riskloom.llm.learning import (
    CHUNK_BYTES,
    Adam,
    SampleLimits,
    sample_labelled_texts,
    sigmoid,
    score_text_column,
)
from riskloom.llm.texts import (
    WordSpans,
    slice_by_size,
    combine_hashes,
    enumerate_runs,
    lengths_to_offsets,
)

THRESHOLD = 0.7

_SENTENCE_PUNCTUATION = b".,;:!?'\"()-"
_SYMBOLS = bytes(sorted(set(string.punctuation.encode()) - set(_SENTENCE_PUNCTUATION)))
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_PUNCTUATION,
    _SYMBOLS,
)
_BYTE_TO_CLASS = sum(
    class_id * np.isin(range(256), list(members))
    for class_id, members in enumerate(_BYTE_CLASSES, 1)
)
_SENTENCE_ENDS = list(b".?\"'")

_STEPS, _RATE, _PENALTY = 200, 0.2, 1e-4
_MAX_CHAIN_LENGTH = 128


@dataclass(frozen=True)
class _LineFeatures:
    """The ``features`` and ``lengths`` of the non-blank lines in a batch of texts, with line ``counts`` per text."""

    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> _LineFeatures:
        words = WordSpans(texts)
        first_words = np.unique(
            np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
        )
        starts = words.starts[first_words[:-1]]
        ends = words.ends[first_words[1:] - 1]
        word_counts = np.diff(first_words)
        line_counts = np.diff(np.searchsorted(starts, words.text_starts))
        lengths = ends - starts
        line_to_text = np.repeat(np.arange(len(texts)), line_counts)
        word_to_line = np.repeat(np.arange(len(word_counts)), word_counts)

        byte_classes = _BYTE_TO_CLASS.astype(np.uint8)[words.data]
        classified_positions = np.flatnonzero(byte_classes)
        position_lines = np.searchsorted(starts, classified_positions, "right") - 1
        position_classes = byte_classes[classified_positions]
        fingerprints = words.fingerprints()
        line_group_ids, _ = group(
            combine_hashes(
                line_to_text.view(np.uint64),
                np.add.reduceat(fingerprints, first_words[:-1]),
            )
        )

        def count_per_line(line_ids: np.ndarray) -> np.ndarray:
            return np.bincount(line_ids, minlength=len(word_counts))

        def duplicate_fraction(hashes: np.ndarray, scope_ids: np.ndarray) -> np.ndarray:
            group_ids, _ = group(combine_hashes(scope_ids.view(np.uint64), hashes))
            return (
                np.bincount(
                    word_to_line,
                    1 - 1 / np.bincount(group_ids)[group_ids],
                    len(word_counts),
                )
                / word_counts
            )

        line_features = np.column_stack(
            [
                *(
                    np.sqrt(
                        count_per_line(
                            position_lines[position_classes == class_index + 1]
                        )
                        / lengths
                    )
                    for class_index in range(4)
                ),
                np.log(lengths) / 8,
                1 / word_counts,
                np.minimum(lengths / word_counts / 20, 1),
                count_per_line(word_to_line[words.ends - words.starts <= 3])
                / word_counts,
                count_per_line(
                    word_to_line[1:][
                        (np.diff(fingerprints) == 0) & (np.diff(word_to_line) == 0)
                    ]
                )
                / word_counts,
                duplicate_fraction(fingerprints, word_to_line),
                1 - 1 / np.bincount(line_group_ids)[line_group_ids],
                byte_classes[starts] == 1,
                np.isin(words.data[ends - 1], _SENTENCE_ENDS),
                np.ones(len(word_counts)),
            ]
        ).astype(np.float32)
        prev_features = (
            np.roll(line_features, 1, axis=0)
            * (np.diff(line_to_text, prepend=-1) == 0)[:, None]
        )
        next_features = (
            np.roll(line_features, -1, axis=0)
            * (np.diff(line_to_text, append=-1) == 0)[:, None]
        )
        return cls(
            np.hstack([line_features, prev_features, next_features]),
            lengths,
            line_counts,
        )


def chain_marginals(
    emissions: np.ndarray, transitions: np.ndarray, chain_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm, vectorized across chains of ``chain_lengths`` lines.

    ``emissions`` is each line's score for good relative to bad, and ``transitions[a, b]`` is the score for moving from
    state a to state b, where 1 is good. Returns each line's probability of being good and the expected count of each
    transition. With only two states, each message is a single log ratio.
    """

    def compute_message(belief: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.logaddexp(scores[0, 1], belief + scores[1, 1]) - np.logaddexp(
            scores[0, 0], belief + scores[1, 0]
        )

    offsets = lengths_to_offsets(chain_lengths)
    forward = emissions.astype(float)
    backward = emissions.astype(float)
    first_lines = offsets[:-1]
    last_lines = offsets[1:] - 1
    has_next = np.zeros(len(emissions), bool)
    for step in range(1, chain_lengths.max(initial=0)):
        is_active = first_lines + step <= last_lines
        first_lines = first_lines[is_active]
        last_lines = last_lines[is_active]
        forward[first_lines + step] += compute_message(
            forward[first_lines + step - 1], transitions
        )
        backward[last_lines - step] += compute_message(
            backward[last_lines - step + 1], transitions.T
        )
        has_next[last_lines - step] = True

    pair_starts = np.flatnonzero(has_next)
    states = np.arange(2)
    joint = (
        transitions[..., None]
        + states[:, None, None] * forward[pair_starts]
        + states[:, None] * backward[pair_starts + 1]
    )
    joint = np.exp(joint - joint.max(axis=(0, 1)))
    return sigmoid(forward + backward - emissions), (
        joint / joint.sum(axis=(0, 1))
    ).sum(axis=2)


@dataclass(frozen=True)
class QualityModel:
    """CRF parameters: emission weights for the line features and a 2x2 transition matrix."""

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def from_examples(cls, texts: Sequence[bytes], labels: np.ndarray) -> QualityModel:
        """Fit by maximizing the L2-regularized conditional likelihood. Each line inherits its document's label.

        Labels never change within a document, so documents are chained in pairs to provide examples of state changes.
        Chains are also split every ``_MAX_CHAIN_LENGTH`` lines, so that one long document does not slow every step.
        """
        batches = slice_by_size(
            np.array([len(text) for text in texts], int), CHUNK_BYTES
        ) or [slice(0)]
        parts = [_LineFeatures.of(texts[batch]) for batch in batches]
        features = np.vstack([part.features for part in parts])
        line_counts = np.concatenate([part.counts for part in parts])
        line_to_text, _ = enumerate_runs(line_counts)
        states = labels[line_to_text]
        line_to_chain = (
            line_to_text // 2 + np.arange(len(line_to_text)) // _MAX_CHAIN_LENGTH
        )
        chain_lengths = np.bincount(line_to_chain)
        pair_starts = np.flatnonzero(np.diff(line_to_chain) == 0)
        observed = np.bincount(
            2 * states[pair_starts] + states[pair_starts + 1], minlength=4
        ).reshape(2, 2)

        weights = {
            "emissions": np.zeros(features.shape[1], np.float32),
            "transitions": np.zeros((2, 2)),
        }
        optimizer = Adam(weights)
        num_lines = max(len(states), 1)
        for step in range(_STEPS):
            good_probs, expected = chain_marginals(
                features @ weights["emissions"], weights["transitions"], chain_lengths
            )
            gradient_sums = {
                "emissions": (good_probs - states).astype(np.float32) @ features,
                "transitions": expected - observed,
            }
            gradients = {
                name: gradient_sums[name] / num_lines + _PENALTY * values
                for name, values in weights.items()
            }
            optimizer.step(gradients, _RATE * (1 - step / _STEPS))
        return cls(**weights)

    def line_marginals(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, _LineFeatures]:
        lines = _LineFeatures.of(texts)
        return (
            chain_marginals(
                lines.features @ self.emissions.astype(float),
                self.transitions,
                lines.counts,
            )[0],
            lines,
        )

    def scores_of(self, texts: Sequence[bytes]) -> np.ndarray:
        good_probs, lines = self.line_marginals(texts)
        line_to_text = np.repeat(np.arange(len(texts)), lines.counts)
        good_length, total_length = (
            np.bincount(line_to_text, weights, len(texts))
            for weights in (good_probs * lines.lengths, lines.lengths)
        )
        return good_length / np.maximum(total_length, 1)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    limits: SampleLimits = SampleLimits(),
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train on a sample, capped by ``limits``, of the documents that ``labels`` marks 1 (good) or 0 (bad).

    Empty texts and null labels are ignored. With no training examples, every line gets a probability of 0.5.
    """
    return QualityModel.from_examples(
        *sample_labelled_texts(docs, labels, label, limits, key, text)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column from 0 to 1: the length-weighted mean of each line's probability of being good.

    Null or blank texts score 0. Rows are scored independently, so duplicates are preserved and empty input gives empty
    output. An existing ``score`` column is replaced, and other columns pass through unchanged.
    """
    return docs.withColumn("score", score_text_column(model.scores_of, text))
