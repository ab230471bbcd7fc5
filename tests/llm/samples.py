"""Test corpus generators. All texts, addresses, numbers and credentials are synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.runtime import create_local_df

INSULTS = ("idiot", "moron", "scum", "pathetic")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "École \u00a0\u2003 \U0001f600\0\x1c\x85 end",
    "\ufeffx" * 40,
    "z" * 70_000,
]

_SYLLABLES = (
    "an",
    "ble",
    "er",
    "he",
    "ing",
    "ly",
    "on",
    "re",
    "st",
    "th",
    "tion",
    "é",
    "ña",
)
# Column names the operators also use, included to test for name collisions.
_CONFLICTING_COLUMNS = (
    "id",
    "key",
    "size",
    "count",
    "score",
    "spans",
    "epoch",
    "taken",
    "rules",
    "row",
    "token_ids",
    "n_tokens",
)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_prose(rng: random.Random, lines: int) -> str:
    return "\n".join(
        " ".join(words(rng, rng.randint(8, 40))).capitalize() + "."
        for _ in range(lines)
    )


def insert_insults(rng: random.Random, text: str) -> str:
    tokens = text.split(" ")
    for _ in range(3):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("other") for name in (*_CONFLICTING_COLUMNS, "dotted.name")}
    )


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with conflicting columns that operators must tolerate."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    records = [
        (vec_id, None if vector is None else list(vector), label)
        for vec_id, vector, label in rows
    ]
    df = create_local_df(
        spark, records, "vec_id long, embedding array<float>, label int"
    )
    return with_conflicting_columns(df.repartition(3))
