"""Build a tokenized training mix from raw documents: ``python corpus_pipeline.py DATA_FOLDER OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder, and processes the full output of the
previous stage. All but the last preserve the columns of ``docs``. See the operators' docstrings for edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.byte_pairs import ROUND_TRIP_COLUMNS, add_round_trip_columns
from riskloom.llm.jaccard import drop_near_duplicates
from riskloom.llm.mixing import mix_documents
from riskloom.llm.personal_data import mask_pii
from riskloom.llm.queries import TRAINING_MIXTURE, load_multilingual_tokenizer
from riskloom.llm.tables import checkpoint_table, temp_column_name
from riskloom.llm.toxicity import drop_toxic, fit_toxicity
from riskloom.runtime import spread
from riskloom.session import build_session
from riskloom.sources.tables import read_table


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, since the text may have changed."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labeled data in ``sf_dir``, so ``docs`` needs no labels.

    Null texts, empty texts and duplicate rows are kept.
    """
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(spread(docs), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of near-duplicates.

    Documents match at a Jaccard threshold of 0.8 on five-word shingles. All texts without words are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. All rows are kept, and texts without PII are unchanged."""
    return _refresh_char_count(mask_pii(docs))


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to meet its word budget. Texts without words are dropped."""
    epoch_col = temp_column_name()
    return _refresh_char_count(
        mix_documents(docs, TRAINING_MIXTURE, epoch=epoch_col).drop(epoch_col)
    )


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and round-trip verification hashes for every row, including duplicates."""
    return add_round_trip_columns(
        docs, load_multilingual_tokenizer(), keep_ids=True
    ).select("doc_id", "token_ids", *ROUND_TRIP_COLUMNS)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_pii),
    ("mixing", resample_sources),
    ("tokenizing", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing to Parquet after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mask, mix and tokenize a corpus."
    )
    parser.add_argument(
        "data_folder", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized mix")
    args = parser.parse_args()
    run(build_session(), args.data_folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
