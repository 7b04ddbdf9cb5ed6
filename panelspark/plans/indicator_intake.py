"""Jobs that convert stored statistics service responses into yearly time series."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import GDP_FIRST_YEAR, GDP_INDICATOR, GDP_LAST_YEAR
from panelspark.operators.skew import lookup_join
from panelspark.plans import inputs
from panelspark.runtime import cached
from panelspark.sources import indicators
from panelspark.sources.outputs import Csv, OutputFolder


def gdp_series(parsed: DataFrame) -> DataFrame:
    return indicators.indicator_series(
        parsed, GDP_INDICATOR, GDP_FIRST_YEAR, GDP_LAST_YEAR, "gdp_usd"
    )


def with_gdp(rows: DataFrame, countries: DataFrame, gdp: DataFrame) -> DataFrame:
    """Add the fund's ``country`` and that country's ``gdp_usd`` for the row's year, preserving the row count."""
    with_country = rows.join(countries, "fund_id", "left")
    enriched = lookup_join(
        with_country,
        gdp.select("country", "year", "gdp_usd"),
        ["country", "year"],
        "left",
    )
    return enriched.select(*rows.columns, "country", "gdp_usd")


def indicator_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each response is valid and how much of the requested data it covers."""
    return indicators.audit_responses(inputs.load_responses(spark, data_dir))


def ingest_indicator_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten valid responses into yearly observations, deduplicating on ``response_id``.

    Writes ``observations`` and ``rejected_responses``.
    """
    with cached(inputs.load_responses(spark, data_dir)) as parsed:
        written = OutputFolder(spark, output_dir).write_all(
            observations=indicators.observations(
                parsed.dropDuplicates(["response_id"])
            ),
            rejected_responses=indicators.rejected(parsed),
        )
    return written["observations"].select(
        "response_id", "position", "country", "indicator", "year", "value"
    )


def publish_gdp_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    indicator: str = GDP_INDICATOR,
    first_year: int = GDP_FIRST_YEAR,
    last_year: int = GDP_LAST_YEAR,
) -> DataFrame:
    """Publish the most recently fetched GDP value for each country and year.

    Writes ``gdp_series`` (CSV) and ``rejected_responses``.
    """
    with cached(inputs.load_responses(spark, data_dir, indicator)) as parsed:
        written = OutputFolder(spark, output_dir).write_all(
            gdp_series=Csv(
                indicators.indicator_series(
                    parsed, indicator, first_year, last_year, "gdp_usd"
                )
            ),
            rejected_responses=indicators.rejected(parsed),
        )
    return written["gdp_series"]
