"""Jobs that build and export yearly datasets from ledger lines, drivers and indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import (
    CATEGORY_TO_COLUMN,
    DRIVER_HEADERS,
    DRIVERS,
    GDP_INDICATOR,
    MEASURES,
    TOTAL,
)
from panelspark.operators.panel import join_totals, pivot_categories
from panelspark.plans import inputs
from panelspark.plans.indicator_intake import gdp_series, with_gdp
from panelspark.plans.inputs import FUND_ROWS
from panelspark.runtime import cached
from panelspark.sources import indicators
from panelspark.sources.outputs import Csv, OutputFolder


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each fund's ledger lines by year, exact to the cent."""
    return inputs.fund_totals(spark, data_dir)


def join_drivers_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join driver rows to yearly spending totals, dropping years that are missing from either side."""
    drivers = inputs.coverage(spark, data_dir)
    joined = join_totals(
        drivers, inputs.ledger(spark, data_dir), FUND_ROWS.suited_to(drivers), TOTAL
    )
    return joined.select("row_id", "fund_id", "year", *DRIVERS, TOTAL)


def consolidate_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the standard spending categories into columns, and join them and their total to each driver row."""
    drivers = inputs.coverage(spark, data_dir)
    lines = inputs.ledger(spark, data_dir)
    wide = pivot_categories(
        drivers, lines, FUND_ROWS.suited_to(drivers), CATEGORY_TO_COLUMN, TOTAL
    )
    return wide.select("row_id", "fund_id", "year", *MEASURES)


def publish_dataset_with_gdp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the wide dataset used by the analyses, enriched with the GDP of each fund's country.

    Writes ``dataset`` (CSV) and ``rejected_responses``.
    """
    wide = consolidate_wide(spark, data_dir).where(F.col("year").isNotNull())
    with cached(inputs.load_responses(spark, data_dir, GDP_INDICATOR)) as responses:
        written = OutputFolder(spark, output_dir).write_all(
            dataset=Csv(
                with_gdp(
                    wide, inputs.fund_countries(spark, data_dir), gdp_series(responses)
                )
            ),
            rejected_responses=indicators.rejected(responses),
        )
    n_categories = F.size(F.array_compact(F.array(*CATEGORY_TO_COLUMN.values()))).alias(
        "n_categories"
    )
    return written["dataset"].select(
        "row_id",
        "fund_id",
        "year",
        "country",
        "insured",
        n_categories,
        TOTAL,
        "gdp_usd",
    )


def export_dataset_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the wide datasets with their standard file headers, preserving all finite values.

    Writes ``dataset`` (CSV).
    """
    return OutputFolder(spark, output_dir).write(
        "dataset", Csv(inputs.fund_years(spark, data_dir), DRIVER_HEADERS)
    )
