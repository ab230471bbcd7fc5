"""Queries that run each corpus operator, with its production settings, on a full table in a data directory.

The tables are ``documents`` (doc_id, text, source), ``embeddings`` (vec_id, embedding, label) and ``labels`` (doc_id,
quality, toxic). See ``statements`` for reference implementations of the queries that can be expressed in SQL.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import personal_data, quality, secret_scan, toxicity
from riskloom.llm.byte_pairs import (
    ROUND_TRIP_COLUMNS,
    Tokenizer,
    add_round_trip_columns,
)
from riskloom.llm.jaccard import cluster_by_jaccard
from riskloom.llm.language_model import KatzModel
from riskloom.llm.lattice import LatticeHash, cluster_embeddings
from riskloom.llm.mixing import MixtureConfig, plan_mix
from riskloom.llm.neighbours import OneBitIndex
from riskloom.llm.spans import DetectionRule
from riskloom.runtime import spread
from riskloom.sources.tables import read_table

TRAINING_MIXTURE = MixtureConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document's id hashes to ``fold``. Used to select a deterministic holdout set."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a bigram Katz model and a unigram baseline, trained on 90% of the corpus."""
    docs = spread(_read_document_texts(spark, data_dir))
    held_out = _is_in_fold(0, 10)
    model = KatzModel.fit(docs.filter(~held_out), order=2)
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return OneBitIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings linked by cosine similarity >= 0.98, and flag one per cluster to keep."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), LatticeHash(threshold=0.98)
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by Jaccard similarity >= 0.9 on three-word shingles."""
    return cluster_by_jaccard(
        spread(_read_document_texts(spark, data_dir)), width=3, threshold=0.9
    )


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's probability of being toxic, training on the labels of 80% of the corpus."""
    docs = _read_document_texts(spark, data_dir)
    held_out = _is_in_fold(0, 5)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        toxicity.score_toxicity(spread(docs), model), held_out, toxicity.THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of each text that is in good lines, training on the labels of 75% of the corpus."""
    docs = _read_document_texts(spark, data_dir)
    held_out = _is_in_fold(2, 4)
    model = quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        quality.score_quality(spread(docs), model), held_out, quality.THRESHOLD
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and their decoded bytes."""
    return add_round_trip_columns(
        spread(_read_document_texts(spark, data_dir)), load_multilingual_tokenizer()
    ).select("doc_id", *ROUND_TRIP_COLUMNS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a training mixture 1.5 times the size of the corpus."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIXTURE)


def _build_span_report(
    spans_df: DataFrame, counted_rules: Sequence[DetectionRule]
) -> DataFrame:
    """Report, per document, a span count for each of ``counted_rules``, a digest of those spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    kinds = [rule.kind for rule in counted_rules]
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts of email addresses, IP addresses, card numbers and phone numbers."""
    counted_rules = (
        personal_data.EMAIL,
        personal_data.IP,
        personal_data.CARD,
        personal_data.PHONE,
    )
    return _build_span_report(
        personal_data.detect_pii(_read_document_texts(spark, data_dir)), counted_rules
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts of assignments, access keys and long hex strings."""
    counted_rules = (secret_scan.ASSIGNMENT, secret_scan.ACCESS_KEY, secret_scan.HEX)
    return _build_span_report(
        secret_scan.find_secrets(_read_document_texts(spark, data_dir)), counted_rules
    )
