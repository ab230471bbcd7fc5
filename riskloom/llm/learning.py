"""What the text classifiers share: a bounded training sample, an optimizer, and scoring on the executors."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import SEED
from riskloom.llm.tables import checkpoint_table
from riskloom.llm.texts import iter_text_chunks
from riskloom.runtime import create_lookup_df

# A classifier's features take some forty times the bytes of their text, so it works on little text at a time.
CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class SampleLimits:
    """The most labelled text that a classifier is fitted on. A document is taken whole or not at all."""

    documents: int = 8000
    text_bytes: int = 32 << 20


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    bound: SampleLimits,
    key: str,
    text: str,
) -> tuple[list[bytes], np.ndarray]:
    """Distinct non-empty texts with their labels, chosen and ordered by hash. Labels other than 0 and 1 are ignored."""
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    known = (
        labels.filter(F.col(label).isin(0, 1))
        .select(key, F.col(label).cast("int"))
        .toDF("id", "label")
    )
    present = known.join(texts.select("id"), "id", "left_semi").distinct()
    chosen = present.orderBy(F.xxhash64(F.lit(SEED), "id", "label")).limit(
        bound.documents
    )
    examples = (
        texts.join(F.broadcast(chosen), "id")
        .filter("text != ''")
        .select("text", "label")
        .distinct()
    )
    examples = checkpoint_table(
        examples.withColumns(
            {"order": F.xxhash64("text", "label"), "size": F.octet_length("text")}
        )
    )

    room, taken = bound.text_bytes, []
    for order, size in (
        examples.select("order", "size")
        .orderBy("order")
        .limit(bound.documents)
        .collect()
    ):
        if size <= room:
            room -= size
            taken.append((order,))
    fitting = examples.join(
        create_lookup_df(docs.sparkSession, taken, "order long"), "order"
    )
    sample = sorted(
        fitting.select("order", F.col("text").cast("binary"), "label").collect()
    )
    return [bytes(row.text) for row in sample], np.array(
        [row.label for row in sample], int
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Gradient descent with the usual moment estimates, on arrays that it changes in place."""

    def __init__(self, parameters: Mapping[str, np.ndarray]):
        self._parameters, self._steps = parameters, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], rate: float) -> None:
        self._steps += 1
        corrected = rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            mean, square = self._moments[name]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            self._parameters[name] -= corrected * mean / (np.sqrt(square) + 1e-8)


def score_text_column(
    scores_of: Callable[[Sequence[bytes]], np.ndarray], text: str
) -> Column:
    """A model's score for each whole text. Nothing is shuffled."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [scores_of(chunk) for _, chunk in iter_text_chunks(texts, CHUNK_BYTES)]
            ),
            pa.float64(),
        )

    # Marked like this, the model is not run a second time for a filter on its score.
    return score.asNondeterministic()(text)
