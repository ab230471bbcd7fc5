"""Sample sources to target mixture weights, with exact word budgets.

Each document gets a deterministic pseudorandom sort key, and each source is range-partitioned on that key. A document's
word offset is the total of the earlier ranges plus a running sum within its own, so no task holds a whole source. A
source's budget is a number of full epochs plus a remainder, which ends where that prefix sum reaches it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import SEED
from riskloom.functions.numbers import quote_identifier
from riskloom.llm.tables import (
    WORD_PATTERN,
    deduplicate_by_id,
    checkpoint_table,
    compute_num_partitions,
    temp_column_name,
    word_count,
)

_KEY_BITS = 62
_ROWS_PER_TASK = 1_000_000
_RANGES_PER_TASK = 8


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and size limits for a data mixture.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a sequence assigned
    cyclically to the sources in code point order, nulls last. The total budget is ``scale`` times the corpus word
    count, allocated by weight. Each source is capped at ``max_epochs`` times its own word count, and the excess is
    redistributed to the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 4
    seed: int = SEED

    def weight(self) -> Column:
        """Return the weight expression for a DataFrame with one row per ``source``."""
        source = F.col("source")
        if isinstance(self.weights, Mapping):
            cases = [
                F.when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            ]
            return F.coalesce(*cases, F.lit(0.0))
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(weight) for weight in self.weights])[
            source_index % len(self.weights)
        ]


def _with_word_targets(
    sources: DataFrame, mixture: MixtureConfig, word_budget: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no further source reaches its cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(mixture.max_epochs)
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (word_budget - (capped_words or 0.0)) / uncapped_weight)
            <= level
        ):
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _exclusive_running_sum(
    value_col: str, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def plan_mix(
    docs: DataFrame,
    mixture: MixtureConfig,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns the id, ``size`` (word count), ``source_size``, ``target`` (the source's word budget), ``words_before``
    (word offset in the source's random order) and ``taken`` (words sampled, including repeats). Within a source,
    ``taken`` sums to the rounded target and at most one document is truncated. The result does not depend on how the
    input is partitioned.

    Null or empty text has size 0, and null is treated as a source of its own. Sort key ties are broken by id. Rows with
    a null id are dropped, and duplicate ids keep the greatest row by text and source. Other columns are not read, and
    empty input yields an empty plan.
    """
    deduplicated = deduplicate_by_id(
        docs.select(key, text, source).toDF("id", "text", "source"),
        "id",
        "text",
        "source",
    )
    sizes = checkpoint_table(
        deduplicated.select("id", "source", word_count("text").alias("size"))
    )
    num_docs, total_words = sizes.agg(F.count("*"), F.sum("size")).first()

    range_bits = (
        _RANGES_PER_TASK
        * compute_num_partitions(docs.sparkSession, num_docs, _ROWS_PER_TASK)
    ).bit_length()
    sort_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(mixture.seed), "id"), 64 - _KEY_BITS
    )
    # Wrapping the source in an array makes the join key null-safe.
    keyed = sizes.withColumns(
        {
            "group": F.array("source"),
            "order": sort_key,
            "range": F.shiftright(sort_key, _KEY_BITS - range_bits),
        }
    )
    ranges = checkpoint_table(
        keyed.groupBy("group", "range").agg(F.sum("size").alias("range_size"))
    )
    sources = ranges.groupBy("group").agg(F.sum("range_size").alias("source_size"))
    sources = checkpoint_table(
        sources.withColumn("source", F.col("group")[0]).withColumn(
            "weight", mixture.weight()
        )
    )
    targets = _with_word_targets(
        sources, mixture, mixture.scale * (total_words or 0)
    ).select("group", "source_size", "target")

    ranges = ranges.withColumn(
        "range_start", _exclusive_running_sum("range_size", ["group"], ["range"])
    ).join(targets, "group")
    words_before = F.col("range_start") + _exclusive_running_sum(
        "size", ["group", "range"], ["order", "id"]
    )
    with_offsets = keyed.join(ranges, ["group", "range"]).withColumn(
        "words_before", words_before
    )

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.least(
        F.greatest(budget % epoch_size - F.col("words_before"), F.lit(0)), F.col("size")
    )
    sampled_words = (
        F.call_function("div", budget, epoch_size) * F.col("size") + partial_epoch_words
    )
    return with_offsets.select(
        F.col("id").alias(key),
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "words_before",
    )


def mix_documents(
    docs: DataFrame,
    mixture: MixtureConfig,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    epoch: str = "epoch",
) -> DataFrame:
    """Return one row per document for each zero-based ``epoch`` in which ``plan_mix`` samples it.

    The copy that exhausts a source's budget is truncated after the last budgeted word. Documents without words are
    dropped. An existing ``epoch`` column is overwritten, and other columns pass through. Nulls and duplicate ids are
    handled as in ``plan_mix``.
    """
    size_col = temp_column_name()
    taken_col = temp_column_name()
    plan = (
        plan_mix(docs, mixture, key, text, source)
        .filter("taken > 0")
        .select(key, "size", "taken")
    )
    sampled_docs = deduplicate_by_id(docs, key, text, source).join(
        plan.toDF(key, size_col, taken_col).hint("shuffle_hash"), key
    )
    exploded = sampled_docs.withColumn(
        epoch,
        F.explode(F.sequence(F.lit(0), F.ceil(F.col(taken_col) / F.col(size_col)) - 1)),
    )

    remaining_words = F.col(taken_col) - F.col(epoch) * F.col(size_col)
    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    truncated_text = F.array_join(
        F.slice(words_with_whitespace, 1, remaining_words.cast("int")), ""
    )
    output_text = F.when(remaining_words < F.col(size_col), truncated_text).otherwise(
        F.col(text)
    )
    return exploded.withColumn(text, output_text).select(
        *map(quote_identifier, dict.fromkeys([*docs.columns, epoch]))
    )
