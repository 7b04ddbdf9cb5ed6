"""Cleaned views of the input tables, shared across jobs."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import MEASURES, TOTAL
from panelspark.functions.text import normalize_category
from panelspark.operators.columns import complete_cases, null_non_finite
from panelspark.operators.index import PanelIndex
from panelspark.operators.panel import select_periods, total_by_period
from panelspark.runtime import repartition_small_scan
from panelspark.sources.indicators import parse_responses
from panelspark.sources.tables import read_table
from panelspark.sources.workbooks import parse_workbooks, read_workbooks

FUND_SERIES = PanelIndex(("fund_id",))
CATEGORY_SERIES = FUND_SERIES.by("category")
# A fund's dataset can have multiple rows per year, so row_id breaks ties.
FUND_ROWS = PanelIndex(("fund_id",), tiebreak="row_id")

# Ordering for deduplicating driver rows within a year: the most recently received row is kept.
COVERAGE_VERSION = ("received_at", "row_id")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop ledger lines with a missing year or amount, and normalize categories."""
    return complete_cases(lines, ["year", "amount"]).withColumn(
        "category", normalize_category(F.col("category"))
    )


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(read_table(spark, data_dir, "ledger_lines"))


def fund_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ``spend_total`` per fund and year."""
    return total_by_period(ledger(spark, data_dir), FUND_SERIES, TOTAL)


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact total ``amount`` per fund, category and year."""
    return total_by_period(ledger(spark, data_dir), CATEGORY_SERIES, "amount")


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_non_finite(read_table(spark, data_dir, "coverage_rows"))


def fund_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "funds").select("fund_id", "country")


def load_workbooks(
    spark: SparkSession, data_dir: str, workbook_dir: str | None
) -> DataFrame:
    return parse_workbooks(read_workbooks(spark, data_dir, workbook_dir))


def load_responses(
    spark: SparkSession, data_dir: str, indicator: str | None = None
) -> DataFrame:
    """Load, parse and classify responses, optionally filtered to one ``indicator``."""
    responses = read_table(spark, data_dir, "indicator_responses")
    filtered = (
        responses.where(F.col("indicator") == indicator) if indicator else responses
    )
    return parse_responses(repartition_small_scan(filtered))


def fund_years(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Load all rows of the wide datasets, replacing non-finite values with null."""
    return null_non_finite(
        read_table(spark, data_dir, "fund_years").selectExpr(
            "row_id", "fund_id", "year", *measures
        )
    )


def load_dated_rows(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    return complete_cases(fund_years(spark, data_dir, measures), ["year"])


def partition_by_fund(
    rows: DataFrame, index: PanelIndex = FUND_ROWS
) -> tuple[DataFrame, PanelIndex]:
    """Partition rows for per-fund processing and return them with an index suited to the largest fund's size."""
    index = index.suited_to(rows)
    return index.colocate(rows), index


def fund_panel(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = MEASURES,
    years: Collection[int] | None = None,
) -> tuple[DataFrame, PanelIndex]:
    """Return the wide dataset rows with a non-null year, optionally filtered to ``years``, and their index."""
    return partition_by_fund(
        select_periods(load_dated_rows(spark, data_dir, measures), FUND_ROWS, years)
    )


def complete_panel(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> tuple[DataFrame, PanelIndex]:
    """Like ``fund_panel``, but drop rows with a null in any of ``measures``."""
    rows, index = fund_panel(spark, data_dir, measures)
    return complete_cases(rows, measures), index
