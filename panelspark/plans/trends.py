"""Jobs that measure spending growth and its correlation with other measures."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import EXPLANATORY_MEASURES, KEY_DRIVERS, SELECTED_YEARS, TOTAL
from panelspark.functions.names import alias_columns
from panelspark.operators import growth, panel, quality, ranking
from panelspark.operators.index import PanelIndex
from panelspark.operators.skew import lookup_join
from panelspark.operators.summary import summarize
from panelspark.plans import inputs
from panelspark.plans.inputs import CATEGORY_SERIES, FUND_SERIES
from panelspark.sources import indicators

COUNTRY_SERIES = PanelIndex(("country",))


def country_growth_and_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's spending growth rates and detect drift between its recent and earlier years.

    Lines are pre-aggregated by fund before the country join, so a country with most of the funds is not a hot key.
    """
    with_country = inputs.fund_totals(spark, data_dir).join(
        inputs.fund_countries(spark, data_dir), "fund_id", "left"
    )
    totals = panel.total_by_period(
        with_country.fillna({"country": "unknown"}), COUNTRY_SERIES, TOTAL, amount=TOTAL
    )
    return summarize(
        totals,
        COUNTRY_SERIES,
        F.count("*").alias("n"),
        growth.growth_rates(TOTAL),
        quality.drift(TOTAL),
    )


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compound and mean spending growth rates per fund and category."""
    period_aggs = alias_columns(
        n=F.count("*"), first_year=F.min("year"), last_year=F.max("year")
    )
    return summarize(
        inputs.category_totals(spark, data_dir),
        CATEGORY_SERIES,
        *period_aggs,
        growth.growth_rates("amount")
    )


def selected_period_growth(
    spark: SparkSession, data_dir: str, *, years: Collection[int] = SELECTED_YEARS
) -> DataFrame:
    """Compute each fund's total spending and growth rates over ``years``, which need not be consecutive."""
    totals = panel.select_periods(
        inputs.fund_totals(spark, data_dir), FUND_SERIES, years
    )
    total_spend = F.sum(TOTAL).cast(totals.schema[TOTAL].dataType).alias(TOTAL)
    return summarize(
        totals,
        FUND_SERIES,
        F.count("*").alias("n"),
        total_spend,
        growth.growth_rates(TOTAL),
    )


def yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative change between consecutive rows for the total and the forecasting drivers."""
    measures = (TOTAL, *KEY_DRIVERS)
    changes = growth.percent_changes(
        *inputs.fund_panel(spark, data_dir, measures), measures
    )
    return changes.select("row_id", "measure", "fund_id", "year", "value", "change")


def elasticity_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Collection[int] | None = None,
    top: int | None = 5
) -> DataFrame:
    """Rank each fund's measures by how closely their percent changes track those of the total."""
    return ranking.elasticities(
        *inputs.fund_panel(spark, data_dir, years=years),
        EXPLANATORY_MEASURES,
        TOTAL,
        top
    )


def sensitivity_ranking(
    spark: SparkSession, data_dir: str, *, top: int = 6, shock: float = 0.05
) -> DataFrame:
    """Estimate the change in each fund's total after a ``shock`` to the measures most correlated with it."""
    return ranking.sensitivities(
        *inputs.fund_panel(spark, data_dir), EXPLANATORY_MEASURES, TOTAL, top, shock
    )


def indicator_elasticity_ranking(
    spark: SparkSession, data_dir: str, *, top: int | None = 5
) -> DataFrame:
    """Rank the indicators for each fund's country by how closely their changes track the fund's spending changes."""
    indicator_values = indicators.latest_values(
        inputs.load_responses(spark, data_dir)
    ).where(F.col("value").isNotNull())
    totals = FUND_SERIES.colocate(inputs.fund_totals(spark, data_dir))
    with_country = totals.join(inputs.fund_countries(spark, data_dir), "fund_id")
    with_indicators = lookup_join(
        with_country, indicator_values.drop("response_id"), ["country", "year"]
    )
    return ranking.rank_by_comovement(
        with_indicators, FUND_SERIES, "indicator", "value", TOTAL, top
    )
