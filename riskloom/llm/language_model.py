"""Distributed Katz backoff language model with sharded n-gram and context tables.

The model is not pruned. N-grams and contexts are partitioned by ``ngrams.SharedModelState.home``. Scoring shuffles each
token to its n-gram's shard to find the longest match and then, unless its context is frequent, to that context's shard
to look up the backoff weights. Words and n-grams are identified by 64-bit fingerprints.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.exchange import (
    BLOCK_SCHEMA,
    Exchange,
    ShardReader,
    to_records,
    to_record_batch,
    group,
    serialize_records,
    deserialize_records,
)
from riskloom.llm.ngrams import (
    MAX_DISCOUNTED_COUNT,
    SharedModelState,
    LookupTable,
    hash_suffixes,
)
from riskloom.llm.tables import (
    shuffle_cleanup,
    deduplicate_by_id,
    checkpoint_table,
    compute_num_partitions,
    text_or_empty,
)
from riskloom.llm.texts import iter_text_chunks, mix64
from riskloom.runtime import create_local_df, new_shared_path
from riskloom.sources.files import HadoopPath

BASE_PSEUDO_COUNT = 0.1

# Block kinds. A shard receives them in this order, so its lookup tables load before the records that probe them.
(
    _GRAMS,
    _CONTEXTS,
    _COUNTS,
    _CONTEXT_SUMS,
    _TOKENS,
    _DOCUMENT_SUMS,
    _FREQUENT,
    _SPECTRUM,
) = range(8)
_COUNT_OF_COUNTS_FIELDS = (
    "tokens",
    "distinct",
    *(f"seen_{count}" for count in range(1, MAX_DISCOUNTED_COUNT + 2)),
)
_SCORE_SCHEMA = "id long, n_tokens long, n_known long, base_score double, score double"

_TEXT_BYTES_PER_SHARD = 12 << 20
_MAX_FREQUENT = 1 << 22
_MIN_FREQUENT_COUNT = 100

Batches = Iterator[pa.RecordBatch]


def _encode_table_block(
    inbox: ShardReader, kind: int, records: np.ndarray
) -> pa.RecordBatch:
    """Sort by key and split keys into 32-bit halves. Consecutive upper halves are similar, so they compress well."""
    records = records.take(np.argsort(records[0]), axis=1)
    return inbox.keep(
        kind, np.vstack([records[0] >> 32, records[0] & 0xFFFFFFFF, records[1:]])
    )


def _table(inbox: ShardReader, kind: int, common: LookupTable) -> LookupTable:
    parts = (
        np.vstack([part[0] << 32 | part[1], part[2:]]) for part in inbox.stream(kind)
    )
    return LookupTable(common.records, *parts)


def _merge_ngram_counts(ngram_counts: np.ndarray) -> np.ndarray:
    """Sum the counts per distinct n-gram. Each record holds an n-gram's words followed by a count."""
    group_ids, representatives = group(hash_suffixes(ngram_counts[:-1])[-1])
    return to_records(
        *ngram_counts[:-1].take(representatives, axis=1),
        np.bincount(group_ids, ngram_counts[-1]).astype(np.int64),
    )


def _emit_ngram_counts(
    common: SharedModelState, exchange: Exchange, batches: Batches
) -> Batches:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            ngrams, _ = common.ngrams(texts, common.order + 1)
            ngram_counts = _merge_ngram_counts(
                np.vstack([ngrams, np.ones_like(ngrams[0])])
            )
            yield exchange.send(
                _COUNTS, ngram_counts, common.home(hash_suffixes(ngram_counts[:-1]))
            )


def _count_shard_ngrams(
    common: SharedModelState, exchange: Exchange, frequent_from: int, inbox: ShardReader
) -> Batches:
    """Build a shard's n-gram table for the next order and emit partial aggregates for that order's contexts."""
    lower_order_table = _table(inbox, _GRAMS, common.grams)
    ngram_counts = _merge_ngram_counts(inbox.whole(_COUNTS, common.order + 2))
    ngrams = ngram_counts[:-1]
    counts = ngram_counts[-1]
    *_, lower_order_keys, keys = hash_suffixes(ngrams)
    is_rare = counts < frequent_from
    yield inbox.keep(_FREQUENT, ngram_counts[:, ~is_rare])
    yield _encode_table_block(inbox, _GRAMS, np.stack([keys[is_rare], counts[is_rare]]))

    group_ids, representatives = group(hash_suffixes(ngrams[1:])[-1])
    contexts = ngrams[1:].take(representatives, axis=1)
    totals = np.bincount(group_ids, counts).astype(np.int64)
    count_of_counts = [
        np.bincount(group_ids[counts == count], minlength=len(totals))
        for count in range(1, MAX_DISCOUNTED_COUNT + 2)
    ]
    lower_order_counts = np.bincount(
        group_ids,
        common.discounted(common.order, lower_order_table[lower_order_keys][0]),
    )
    sums = to_records(*contexts, totals, lower_order_counts, *count_of_counts[:-1])
    yield exchange.send(_CONTEXT_SUMS, sums, common.home(hash_suffixes(contexts)))
    yield inbox.keep(
        _SPECTRUM,
        np.array([totals.sum(), len(counts), *map(np.sum, count_of_counts)], np.uint64)[
            :, None
        ],
    )


def _compute_context_weights(
    common: SharedModelState, frequent_from: int, inbox: ShardReader
) -> Batches:
    """Build a shard's table of context weights for the most recently counted order."""
    lower_order_table = _table(inbox, _CONTEXTS, common.contexts)
    context_length = common.order - 1
    sums = inbox.whole(_CONTEXT_SUMS, context_length + 2 + MAX_DISCOUNTED_COUNT)
    group_ids, representatives = group(hash_suffixes(sums[:context_length])[-1])
    keys = hash_suffixes(sums[:context_length].take(representatives, axis=1))

    totals = np.bincount(group_ids, sums[context_length]).astype(np.int64)
    lower_order_mass = np.bincount(group_ids, sums[context_length + 1].view(float)) / (
        lower_order_table[keys[-2]][0] if context_length else 1
    )
    count_of_counts = np.stack(
        [np.bincount(group_ids, field) for field in sums[context_length + 2 :]]
    )
    records = to_records(
        keys[-1], *common.weights(totals, count_of_counts, lower_order_mass)
    )
    yield inbox.keep(_FREQUENT, records[:, totals >= frequent_from])
    yield _encode_table_block(inbox, _CONTEXTS, records[:, totals < frequent_from])


def _emit_tokens(
    common: SharedModelState, exchange: Exchange, shards: range, batches: Batches
) -> Batches:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            ngrams, lengths = common.ngrams(texts, common.order)
            ids = np.repeat(batch["id"][rows].to_numpy().view(np.uint64), lengths)
            keys = hash_suffixes(ngrams)
            # Frequent n-grams are available on every shard, so partition them by document id to avoid skew.
            partition_hashes = np.where(
                common.grams.places(keys[-1]) < 0, common.home(keys), mix64(ids)
            )
            target_shards = exchange.shard_of(partition_hashes)
            selected = np.flatnonzero(
                (target_shards >= shards.start) & (target_shards < shards.stop)
            )
            yield exchange.send(
                _TOKENS,
                np.vstack([ids[selected], ngrams.take(selected, axis=1)]),
                partition_hashes[selected],
            )


def _sum_by_document(sums: np.ndarray) -> np.ndarray:
    """Sum records by document id. The record fields follow ``_SCORE_SCHEMA``."""
    group_ids, representatives = group(sums[0])
    counts = (np.bincount(group_ids, field).astype(np.int64) for field in sums[1:3])
    return to_records(
        sums[0, representatives],
        *counts,
        *(np.bincount(group_ids, field.view(float)) for field in sums[3:]),
    )


def _emit_document_sums(exchange: Exchange, sums: np.ndarray) -> pa.RecordBatch:
    doc_sums = _sum_by_document(sums)
    return exchange.send(_DOCUMENT_SUMS, doc_sums, mix64(doc_sums[0]))


def _match_longest_ngrams(
    common: SharedModelState, exchange: Exchange, base_total: float, inbox: ShardReader
) -> Batches:
    """Find each token's longest known n-gram. Score tokens with a frequent context locally and forward the rest."""
    table = _table(inbox, _GRAMS, common.grams)
    for tokens in inbox.stream(_TOKENS):
        ids, contexts = tokens[0], tokens[2:]
        counts_by_order = np.stack(
            [table[keys][0] for keys in hash_suffixes(tokens[1:])[1:]]
        )
        match_lengths = np.count_nonzero(counts_by_order, axis=0)
        counts = counts_by_order[match_lengths - 1, np.arange(len(ids))]

        context_keys, log_probs = hash_suffixes(contexts), np.zeros(len(ids))
        is_frequent = common.contexts.places(context_keys[-1]) >= 0
        local, remote = np.flatnonzero(is_frequent), np.flatnonzero(~is_frequent)
        log_probs[local] = common.log_probabilities(
            common.contexts,
            [keys[local] for keys in context_keys],
            match_lengths[local],
            counts[local],
        )
        base_scores = np.log10((counts_by_order[0] + BASE_PSEUDO_COUNT) / base_total)
        yield _emit_document_sums(
            exchange,
            to_records(
                ids, np.ones_like(ids), counts_by_order[0] > 0, base_scores, log_probs
            ),
        )
        forwarded = to_records(
            ids[remote],
            match_lengths[remote],
            counts[remote],
            *contexts.take(remote, axis=1),
        )
        yield exchange.send(
            _TOKENS, forwarded, common.home([keys[remote] for keys in context_keys])
        )


def _apply_backoff(
    common: SharedModelState, exchange: Exchange, inbox: ShardReader
) -> Batches:
    table = _table(inbox, _CONTEXTS, common.contexts)
    for tokens in inbox.stream(_TOKENS):
        log_probs = common.log_probabilities(
            table, hash_suffixes(tokens[3:]), *tokens[1:3]
        )
        zeros = np.zeros_like(tokens[0])
        yield _emit_document_sums(
            exchange, to_records(tokens[0], zeros, zeros, zeros, log_probs)
        )
    for sums in inbox.stream(_DOCUMENT_SUMS):
        yield _emit_document_sums(exchange, sums)


def _aggregate_document_scores(inbox: ShardReader) -> Batches:
    for sums in inbox.stream(_DOCUMENT_SUMS):
        doc_sums = _sum_by_document(sums)
        columns = [*doc_sums[:3].view(np.int64), *doc_sums[3:].view(float)]
        yield pa.record_batch(
            columns, [field.split()[0] for field in _SCORE_SCHEMA.split(",")]
        )


def _read_count_of_counts(batches: Batches) -> Batches:
    return (
        to_record_batch(records, _COUNT_OF_COUNTS_FIELDS)
        for records in ShardReader(batches).stream(_SPECTRUM)
    )


class _StageOutput:
    """The output blocks of one stage, materialized to shared storage and partitioned by kind."""

    def __init__(self, blocks: DataFrame):
        spark = blocks.sparkSession
        self._folder = HadoopPath(spark, new_shared_path(spark, "ngrams"))
        with shuffle_cleanup(spark):
            blocks.write.partitionBy("kind").parquet(
                self._folder.path, compression="uncompressed"
            )
        self._folder.remove_at_exit()
        self._blocks = (
            spark.read.schema(BLOCK_SCHEMA)
            .parquet(self._folder.path)
            .select(*blocks.columns)
        )

    def of_kind(self, kind: int) -> DataFrame:
        return self._blocks.filter(F.col("kind") == kind)

    def frequent(self, num_fields: int) -> np.ndarray:
        parts = (
            deserialize_records(row.records)
            for row in self.of_kind(_FREQUENT).collect()
        )
        return np.hstack([np.empty((num_fields, 0), np.uint64), *parts])

    def discard(self, kind: int) -> None:
        (self._folder / f"kind={kind}").remove()


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: sharded ``tables``, shared state (``common``), training token count and vocabulary size."""

    tables: DataFrame
    common: SharedModelState
    exchange: Exchange
    train_tokens: int
    vocabulary_size: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 2, text: str = "text") -> KatzModel:
        """Count all n-grams up to ``order`` over the full texts, discount them and compute the backoff weights.

        Texts are tokenized into words, with A-Z lowercased, plus an end token. A null or empty text has only the end
        token. Duplicate rows are counted and other columns are not read. Empty input leaves only the unknown token.
        """
        if order < 1:
            raise ValueError(f"the order must be at least 1, not {order}")
        texts = docs.select(text_or_empty(text).alias("text"))
        corpus_bytes = texts.agg(F.sum(F.octet_length("text") + 3)).first()[0] or 0
        exchange = Exchange(
            compute_num_partitions(
                docs.sparkSession, corpus_bytes, _TEXT_BYTES_PER_SHARD
            )
        )
        # There are at most corpus_bytes / 2 tokens, so at most _MAX_FREQUENT n-grams per order are frequent.
        frequent_from = max(
            _MIN_FREQUENT_COUNT, corpus_bytes // (2 * _MAX_FREQUENT) + 1
        )

        common = SharedModelState()
        ngrams = None
        contexts = None
        tables = []
        totals = []
        while common.order < order:
            count_blocks = texts.mapInArrow(
                partial(_emit_ngram_counts, common, exchange), BLOCK_SCHEMA
            )
            count_ngrams = partial(_count_shard_ngrams, common, exchange, frequent_from)
            count_output = _StageOutput(
                exchange.receive(count_blocks, count_ngrams, resident=ngrams)
            )
            shard_stats = count_output.of_kind(_SPECTRUM).mapInArrow(
                _read_count_of_counts, " long, ".join(_COUNT_OF_COUNTS_FIELDS) + " long"
            )
            num_tokens, num_distinct, *count_of_counts = (
                total or 0 for total in shard_stats.groupBy().sum().first()
            )
            common = common.with_order(
                count_output.frequent(common.order + 2), count_of_counts
            )

            compute_weights = partial(_compute_context_weights, common, frequent_from)
            weight_output = _StageOutput(
                exchange.receive(
                    count_output.of_kind(_CONTEXT_SUMS),
                    compute_weights,
                    resident=contexts,
                )
            )
            count_output.discard(_CONTEXT_SUMS)
            common = replace(
                common,
                contexts=LookupTable(
                    common.contexts.records, weight_output.frequent(3)
                ),
            )
            ngrams = count_output.of_kind(_GRAMS)
            contexts = weight_output.of_kind(_CONTEXTS)
            tables += [ngrams, contexts]
            totals.append((num_tokens, num_distinct))
        return cls(reduce(DataFrame.unionByName, tables), common, exchange, *totals[0])

    def score(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text", passes: int = 2
    ) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per integer id.

        ``score`` is the log10 probability of the full text, with out-of-vocabulary words mapped to one unknown token.
        ``base_score`` is the same under an additively smoothed unigram baseline. The texts are scanned ``passes``
        times, each for a subset of the shards, which divides scratch disk usage without changing the results.

        A null or empty text is scored as one end token. Rows with a null id are dropped, and duplicate ids keep the
        greatest text. Other columns are not read, and empty input returns no rows.
        """
        texts = docs.select(
            F.col(key).cast("long").alias("id"), text_or_empty(text).alias("text")
        )
        texts = deduplicate_by_id(texts, "id", "text")
        bounds = sorted(
            {
                self.exchange.shards * pass_index // passes
                for pass_index in range(passes + 1)
            }
        )
        partial_sums = reduce(
            DataFrame.union,
            (
                checkpoint_table(self._sums(texts, range(*shards)))
                for shards in pairwise(bounds)
            ),
        )
        return partial_sums.groupBy(F.col("id").alias(key)).agg(
            *(F.sum(name).alias(name) for name in partial_sums.columns[1:])
        )

    def _sums(self, texts: DataFrame, shards: range) -> DataFrame:
        """Compute partial sums per document over the tokens routed to ``shards``."""
        common = self.common
        exchange = self.exchange
        kind = F.col("kind")
        base_total = self.train_tokens + BASE_PSEUDO_COUNT * (self.vocabulary_size + 1)
        ngrams = self.tables.filter(
            (kind == _GRAMS) & F.col("shard").between(shards[0], shards[-1])
        )
        contexts = self.tables.filter(kind == _CONTEXTS)

        tokens = texts.mapInArrow(
            partial(_emit_tokens, common, exchange, shards), BLOCK_SCHEMA
        )
        matched = exchange.receive(
            tokens,
            partial(_match_longest_ngrams, common, exchange, base_total),
            resident=ngrams,
        )
        scored = exchange.receive(
            matched, partial(_apply_backoff, common, exchange), resident=contexts
        )
        return exchange.receive(scored, _aggregate_document_scores, _SCORE_SCHEMA)

    def save(self, path: str) -> None:
        """Write the model to a new directory. The manifest is written last, so its absence marks an incomplete save."""
        spark = self.tables.sparkSession
        common = self.common
        self.tables.write.partitionBy("kind").parquet(f"{path}/tables")
        serialized = [
            [
                serialize_records(table.records)
                for table in (common.words, common.grams, common.contexts)
            ]
        ]
        create_local_df(
            spark, serialized, "words binary, grams binary, contexts binary"
        ).write.parquet(f"{path}/common")
        manifest = {
            "ratios": common.ratios.tolist(),
            "shards": self.exchange.shards,
            "train_tokens": self.train_tokens,
            "vocabulary_size": self.vocabulary_size,
        }
        (HadoopPath(spark, path) / "model.json").create_text(json.dumps(manifest))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        manifest = json.loads((HadoopPath(spark, path) / "model.json").read_text())
        lookups = (
            LookupTable(deserialize_records(serialized))
            for serialized in spark.read.parquet(f"{path}/common").first()
        )
        common = SharedModelState(*lookups, np.array(manifest.pop("ratios")))
        exchange = Exchange(manifest.pop("shards"))
        return cls(
            spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/tables"),
            common,
            exchange,
            **manifest,
        )
