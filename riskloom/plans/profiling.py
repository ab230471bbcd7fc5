"""Data profiling job for raw transactions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import CATEGORIES, MONEY
from riskloom.operators.profiling import (
    Distributions,
    category_counts,
    correlations,
    first_rows,
    overview,
    text_summary,
)
from riskloom.plans.preparation import read_transactions
from riskloom.runtime import run_concurrently
from riskloom.sources.files import require_no_path_overlap
from riskloom.sources.tables import replace_table

CORRELATION_COLUMNS = (*MONEY, "fraud_result")
INGESTED_AT = "ingested_at"


def _table_sections(transactions: DataFrame) -> dict[str, DataFrame]:
    sort_column = (
        INGESTED_AT if INGESTED_AT in transactions.columns else transactions.columns[0]
    )
    return {
        "text_summary": text_summary(transactions),
        "overview": overview(transactions),
        "preview": first_rows(transactions, sort_column),
        "category_counts": category_counts(transactions, CATEGORIES),
        "correlations": correlations(transactions, CORRELATION_COLUMNS),
    }


def _distribution_sections(transactions: DataFrame) -> dict[str, DataFrame]:
    distributions = Distributions(transactions)
    return {
        "numeric_summary": distributions.summary(),
        "histogram": distributions.histogram(MONEY),
        "density": distributions.density(MONEY),
        "box_plot": distributions.box_plot(MONEY),
    }


def profile_transactions(
    spark: SparkSession, raw_path: str, report_folder: str
) -> dict[str, DataFrame]:
    """Write each section of the profile as a table under ``report_folder``, and return the stored sections by name.

    A rerun overwrites every section. Sections are independent and are computed concurrently.
    """
    require_no_path_overlap(spark, report_folder, raw_path)
    transactions = read_transactions(
        spark, raw_path, [*CORRELATION_COLUMNS, *CATEGORIES]
    )

    def write_sections(
        build_sections: Callable[[DataFrame], dict[str, DataFrame]],
    ) -> dict[str, DataFrame]:
        sections = build_sections(transactions)
        tables = run_concurrently(
            spark,
            lambda name: replace_table(sections[name], f"{report_folder}/{name}"),
            sections,
        )
        return dict(zip(sections, tables))

    general, numeric = run_concurrently(
        spark, write_sections, [_table_sections, _distribution_sections]
    )
    return general | numeric
