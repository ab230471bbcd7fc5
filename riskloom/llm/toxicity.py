"""Toxicity, judged by a bidirectional gated recurrent network with attention pooling.

The network reads overlapping windows of words. A word's input is an embedding of the word beside the sum of embeddings
of its character n-grams, which carry over to unseen forms. A text is as toxic as its worst window, so one abusive
passage is not diluted by a long document. Labels are per document, and training follows each one's worst window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskloom.config import SEED
from riskloom.llm.exchange import group
from riskloom.llm.learning import (
    CHUNK_BYTES,
    Adam,
    SampleLimits,
    sample_labelled_texts,
    sigmoid,
    score_text_column,
)
from riskloom.llm.recurrent import ForwardPass, init_weights
from riskloom.llm.texts import (
    WordSpans,
    slice_by_size,
    enumerate_runs,
    lengths_to_offsets,
)

THRESHOLD = 0.5
WINDOW, STRIDE = 64, 48

_BYTE_NGRAM_SIZES = (4, 6, 8)
_EMBEDDING_SIZE, _UNITS = 4, 8
_WINDOWS_PER_BATCH = 512
_PUNCTUATION = b'.,;:!?"()[]{}\t\n\v\f\r'
_PUNCTUATION_TO_SPACES = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))

_SUSPECT_TERMS = 16384
_FREQUENT_TERMS = 1024
_MIN_USES = 3
_EVIDENCE_STEPS = 300
_EVIDENCE_PENALTY = 5.0
_MIN_EVIDENCE = 0.05
# How often half of a toxic text is expected to hold nothing toxic.
_UNEXPLAINED = 0.05
_TEXTS_PER_CLASS = 16
_NETWORK_RATE = 0.02
_EMBEDDING_RATE = 0.1
_LONG_TEXT_BYTES = 20_000


class _Terms:
    """The words of some texts, and the terms of each distinct word: first the words themselves, then their n-grams."""

    def __init__(self, texts: Sequence[bytes]):
        self.words = WordSpans(
            [b" %b " % text.lower().translate(_PUNCTUATION_TO_SPACES) for text in texts]
        )
        fingerprints = self.words.fingerprints()
        self.numbers, examples = group(fingerprints)
        self.distinct = len(examples)

        # Character n-grams take in the space on either side of the word.
        starts = self.words.starts[examples] - 1
        lengths = (self.words.ends - self.words.starts)[examples] + 2
        keys = [fingerprints[examples]]
        owners = [np.arange(self.distinct)]
        for size in _BYTE_NGRAM_SIZES:
            words, places = enumerate_runs(np.maximum(lengths - size + 1, 0))
            keys.append(self.words.bytes_at(starts[words] + places, size))
            owners.append(words)
        self.keys = np.concatenate(keys)
        self.owners = np.concatenate(owners)

    def uses(self) -> pd.DataFrame:
        """Which ``text`` uses which distinct ``word``."""
        return pd.DataFrame(
            {"text": enumerate_runs(self.words.counts)[0], "word": self.numbers}
        ).drop_duplicates()

    def frequencies(self) -> pd.Series:
        return (
            pd.Series(np.bincount(self.uses().word)[self.owners])
            .groupby(self.keys, sort=False)
            .sum()
        )


def _iter_term_chunks(texts: Sequence[bytes]) -> Iterator[tuple[int, _Terms]]:
    for chunk in slice_by_size(np.array([len(text) for text in texts]), CHUNK_BYTES):
        yield chunk.start, _Terms(texts[chunk])


def _vocabulary(
    toxic: Sequence[bytes], clean: Sequence[bytes], random: np.random.Generator
) -> pd.Series:
    """The terms that get an embedding, each with the evidence of toxicity that its embedding starts from.

    A few words among hundreds decide a label, and a network left to find them memorizes rare words instead. So a sparse
    noisy-or of the terms is fitted first, by expectation maximization, in which a term that explains many toxic texts
    pushes out those that merely occur in them. Each step deals a text's words into two halves that must both be
    explained, so that no insult hides behind another. The most frequent terms are added as context.
    """
    in_toxic = (
        pd.concat(terms.frequencies() for _, terms in _iter_term_chunks(toxic))
        .groupby(level=0)
        .sum()
    )
    in_toxic = in_toxic[in_toxic >= min(_MIN_USES, len(toxic))]
    in_clean = sum(
        terms.frequencies().reindex(in_toxic.index, fill_value=0)
        for _, terms in _iter_term_chunks(clean)
    )
    suspects = (
        (in_toxic / (in_clean + _EVIDENCE_PENALTY)).nlargest(_SUSPECT_TERMS).index
    )

    def suspects_used(first: int, terms: _Terms) -> pd.DataFrame:
        held = pd.DataFrame(
            {"word": terms.owners, "term": suspects.get_indexer(terms.keys)}
        ).query("term >= 0")
        return terms.uses().merge(held).assign(text=lambda used: used.text + first)

    used = pd.concat(suspects_used(*chunk) for chunk in _iter_term_chunks(toxic))
    text, word, term = (used[name].to_numpy() for name in ("text", "word", "term"))
    exposure = (in_toxic + in_clean)[suspects].to_numpy() + _EVIDENCE_PENALTY
    rates = np.full(len(suspects), 0.01)
    for _ in range(_EVIDENCE_STEPS):
        half = 2 * text + random.integers(2, size=word.max(initial=0) + 1)[word]
        chances = -np.expm1(-np.bincount(half, rates[term]) - _UNEXPLAINED)
        rates *= np.sqrt(np.bincount(term, 1 / chances[half], len(suspects)) / exposure)

    evidence = pd.Series(-np.expm1(-rates), suspects).loc[
        lambda found: found >= _MIN_EVIDENCE
    ]
    return evidence.reindex(
        evidence.index.union(in_clean.nlargest(_FREQUENT_TERMS).index), fill_value=0.0
    )


def _sample_batches(
    texts: Sequence[bytes], random: np.random.Generator
) -> Iterator[list[bytes]]:
    """Endless random batches. A very long text is passed over so often that it takes no more time than a long one."""
    while True:
        drawn = (texts[place] for place in random.choice(len(texts), _TEXTS_PER_CLASS))
        yield [
            text for text in drawn if random.random() * len(text) <= _LONG_TEXT_BYTES
        ]


class _Windows:
    """All windows of some texts, and where the known terms of their distinct words go among the inputs."""

    def __init__(self, texts: Sequence[bytes], vocabulary: pd.Index):
        terms = _Terms(texts)
        rows = vocabulary.get_indexer(terms.keys)
        self.distinct = terms.distinct
        words = terms.words
        known = np.flatnonzero(rows >= 0)
        self.rows = rows[known]
        self.slots = 2 * terms.owners[known] + (known >= terms.distinct)

        counts = np.where(
            words.counts > 0, -(-np.maximum(words.counts - WINDOW, 0) // STRIDE) + 1, 0
        )
        self.texts, places = enumerate_runs(counts)
        self._lasts = lengths_to_offsets(counts[counts > 0])[1:] - 1
        positions = (
            words.offsets[self.texts] + places * STRIDE + np.arange(WINDOW)[:, None]
        )
        self.present = positions < words.offsets[self.texts + 1]
        self.words = np.where(
            self.present, terms.numbers.take(positions, mode="clip"), self.distinct
        )

    def worst(self, logits: np.ndarray) -> np.ndarray:
        """The window with the highest logit in each text that has any."""
        return np.lexsort((logits, self.texts))[self._lasts]


class ToxicityModel:
    """The network and its embeddings. Its size is bounded, whatever it is trained on."""

    def __init__(self, evidence: pd.Series, random: np.random.Generator):
        self._vocabulary = evidence.index
        self._weights = init_weights(2 * _EMBEDDING_SIZE, _UNITS, random)
        self._embeddings = np.outer(evidence, np.ones(_EMBEDDING_SIZE)).astype(
            np.float32
        )

    @classmethod
    def from_examples(
        cls,
        texts: Sequence[bytes],
        labels: np.ndarray,
        steps: int = 150,
        seed: int = SEED,
    ) -> ToxicityModel:
        random = np.random.default_rng(seed)
        clean, toxic = (
            [text for text, label in zip(texts, labels) if label == wanted]
            for wanted in (0, 1)
        )
        if not (clean and toxic):
            blind = cls(pd.Series([], pd.Index([], np.uint64), float), random)
            blind._weights["intercept"][:] = -np.inf
            return blind

        model = cls(_vocabulary(toxic, clean, random), random)
        optimizer = Adam(model._weights)
        for step, harmless, harmful in zip(
            range(steps), _sample_batches(clean, random), _sample_batches(toxic, random)
        ):
            targets = np.repeat([0, 1], [len(harmless), len(harmful)])
            pace = min(1.0, 2 * (1 - step / steps))
            model._learn(
                _Windows(harmless + harmful, model._vocabulary),
                targets,
                optimizer,
                pace,
            )
        return model

    def _learn(
        self, windows: _Windows, labels: np.ndarray, optimizer: Adam, pace: float
    ) -> None:
        """One step on the log loss. Embeddings take plain steps, so that rare terms move little."""
        inputs = self._inputs(windows)
        chosen = windows.worst(self._logits(windows, inputs))
        words = windows.words[:, chosen]
        run = ForwardPass(self._weights, inputs[words], windows.present[:, chosen])
        errors = (sigmoid(run.logits) - labels[windows.texts[chosen]]) / (
            2 * _TEXTS_PER_CLASS
        )
        by_weights, by_steps = run.gradients(errors.astype(np.float32))
        optimizer.step(by_weights, _NETWORK_RATE * pace)

        by_input = np.zeros_like(inputs)
        np.add.at(by_input, words, by_steps * (_EMBEDDING_RATE * pace))
        np.subtract.at(
            self._embeddings,
            windows.rows,
            by_input.reshape(-1, _EMBEDDING_SIZE)[windows.slots],
        )

    def _inputs(self, windows: _Windows) -> np.ndarray:
        """The input of each distinct word, and a last row of zeros for padding."""
        slots = 2 * (windows.distinct + 1)
        sums = [
            np.bincount(windows.slots, values, slots)
            for values in self._embeddings.take(windows.rows, axis=0).T
        ]
        return np.column_stack(sums).astype(np.float32).reshape(-1, 2 * _EMBEDDING_SIZE)

    def _logits(self, windows: _Windows, inputs: np.ndarray) -> np.ndarray:
        logits = np.empty(len(windows.texts))
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            part = slice(start, start + _WINDOWS_PER_BATCH)
            steps = inputs.take(windows.words[:, part], axis=0)
            logits[part] = ForwardPass(
                self._weights, steps, windows.present[:, part]
            ).logits
        return logits

    def scores_of(self, texts: Sequence[bytes]) -> np.ndarray:
        windows = _Windows(texts, self._vocabulary)
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores, windows.texts, sigmoid(self._logits(windows, self._inputs(windows)))
        )
        return scores


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bound: SampleLimits = SampleLimits(),
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train on a ``bound`` sample of the documents that ``labels`` marks 0 or 1, with both classes weighing alike.

    Empty texts and null labels teach nothing. Without examples of both classes the model finds nothing toxic.
    """
    return ToxicityModel.from_examples(
        *sample_labelled_texts(docs, labels, label, bound, key, text)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, from 0 to 1: how likely the worst of all the text's windows is to be toxic.

    A text that is null or has no words scores 0. Every row is scored on its own, so repeated rows stay and an empty
    table stays empty. An input column named ``score`` is replaced, and other columns pass through unread.
    """
    return docs.withColumn("score", score_text_column(model.scores_of, text))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """The rows, unchanged, that ``score_toxicity`` puts below ``threshold``."""
    return docs.where(score_text_column(model.scores_of, text) < threshold)
