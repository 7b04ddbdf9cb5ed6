"""Jobs that compute summary metrics and chart data for each fund."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import (
    CATEGORY_COLUMNS,
    EXPLANATORY_MEASURES,
    KEY_DRIVERS,
    MEASURES,
    SELECTED_YEARS,
    TOTAL,
    TREND_MEASURES,
)
from panelspark.functions.names import alias_columns
from panelspark.functions.numeric import all_not_null
from panelspark.functions.text import normalize_category
from panelspark.operators import growth, panel, ranking
from panelspark.operators.summary import distinct_periods, last_observation, summarize
from panelspark.plans import inputs
from panelspark.plans.inputs import FUND_ROWS, FUND_SERIES
from panelspark.runtime import cached
from panelspark.sources.outputs import OutputFolder
from panelspark.sources.tables import read_table

# Minimum and maximum number of categories in a share chart.
MIN_TOP_SHARES, MAX_TOP_SHARES = 3, 30


def check_top_shares(top: int) -> None:
    if not MIN_TOP_SHARES <= top <= MAX_TOP_SHARES:
        raise ValueError(
            f"top must be between {MIN_TOP_SHARES} and {MAX_TOP_SHARES}, not {top}."
        )


def ledger_overview(
    spark: SparkSession, data_dir: str, *, years: Collection[int] = SELECTED_YEARS
) -> DataFrame:
    """Count each fund's lines, years and categories, and how many lines fall in the selected ``years``."""
    lines = read_table(spark, data_dir, "ledger_lines").where(F.col("year").isNotNull())
    line_counts = lines.groupBy(
        "fund_id", normalize_category(F.col("category")).alias("category"), "year"
    ).count()
    selected_count = F.when(F.col("year").isin(list(years)), F.col("count")).otherwise(
        0
    )
    return summarize(
        FUND_SERIES.colocate(line_counts),
        FUND_SERIES,
        *alias_columns(
            n_lines=F.sum("count"),
            n_selected=F.sum(selected_count),
            years=distinct_periods("year"),
            n_years=F.size(distinct_periods("year")),
            first_year=F.min("year"),
            last_year=F.max("year"),
            n_categories=F.count_distinct("category").cast("int"),
        ),
    )


def reference_year_spending(
    spark: SparkSession, data_dir: str, *, reference_year: int | None = None
) -> DataFrame:
    """Break down each fund's spending by category for ``reference_year`` (default: its latest reported year)."""
    totals = panel.reference_period(
        inputs.category_totals(spark, data_dir), FUND_SERIES, reference_year
    )
    return totals.select("fund_id", "category", "year", "amount", "n_lines")


def top_category_shares(
    spark: SparkSession,
    data_dir: str,
    *,
    reference_year: int | None = None,
    top: int = 10,
) -> DataFrame:
    """Rank each fund's top categories by share of spending in its reference year."""
    amounts = reference_year_spending(spark, data_dir, reference_year=reference_year)
    amounts = FUND_SERIES.with_totals(amounts, {TOTAL: F.sum("amount")})
    shares = ranking.top_shares(amounts, FUND_SERIES.keys, TOTAL, top)
    return shares.select("fund_id", "rank", "year", "category", "amount", "share")


def first_rows(spark: SparkSession, data_dir: str, *, count: int = 30) -> DataFrame:
    """Preview the earliest rows of each fund's dataset."""
    preview_columns = ("insured", "beneficiaries", TOTAL)
    rows = panel.first_rows(
        inputs.load_dated_rows(spark, data_dir, preview_columns), FUND_ROWS, count
    )
    return rows.select("fund_id", "position", "row_id", "year", *preview_columns)


def last_complete_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's latest row and its latest row with no null measures."""
    row = F.struct("row_id", "year", F.col(TOTAL).alias("total"))
    latest = summarize(
        inputs.load_dated_rows(spark, data_dir).withColumn(
            "is_complete", all_not_null(MEASURES)
        ),
        FUND_ROWS,
        *alias_columns(
            last=last_observation(FUND_ROWS, row),
            complete=last_observation(FUND_ROWS, row, F.col("is_complete")),
        ),
    )
    fields = [
        (struct, field)
        for struct in ("last", "complete")
        for field in ("row_id", "year", "total")
    ]
    return latest.select(
        "fund_id",
        *[F.col(struct)[field].alias(f"{struct}_{field}") for struct, field in fields],
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a non-null total and forecasting drivers, numbered chronologically within each fund."""
    measures = (TOTAL, *KEY_DRIVERS)
    rows, index = inputs.complete_panel(spark, data_dir, measures)
    values = [F.col(name).cast("double") for name in measures]
    return index.with_position(rows).select(
        "row_id", "fund_id", "year", F.col("position").cast("int"), *values
    )


def measure_series(
    spark: SparkSession, data_dir: str, *, years: Collection[int] | None = None
) -> DataFrame:
    """Return each fund's trend series in long format: total, categories, insured people and beneficiaries."""
    series = panel.unpivot_measures(
        *inputs.fund_panel(spark, data_dir, TREND_MEASURES, years), TREND_MEASURES
    )
    return series.select(
        "row_id", "measure", "fund_id", "year", F.col("position").cast("int"), "value"
    )


def publish_spending_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: Collection[int] | None = None,
    reference_year: int | None = None,
    top: int = 10,
) -> DataFrame:
    """Publish the spending dashboard tables for each fund.

    Counts, growth, trends and elasticities use the selected ``years`` (default: all). Shares come from
    the first row of ``reference_year`` (default: the fund's latest), even if it is not in ``years``.
    Writes ``summary``, ``trend_series``, the ``top`` ``category_shares`` and ``elasticities``.
    """
    check_top_shares(top)
    rows, index = inputs.fund_panel(spark, data_dir)
    selected = panel.select_periods(rows, index, years)
    reference_rows = panel.first_rows(
        panel.reference_period(rows, index, reference_year), index, 1
    )
    shares = ranking.top_column_shares(
        reference_rows, index, CATEGORY_COLUMNS, TOTAL, top
    )
    period_aggs = alias_columns(
        n_rows=F.count("*"),
        n_years=F.size(distinct_periods("year")).cast("long"),
        first_year=F.min("year"),
    )
    metrics = summarize(selected, index, *period_aggs, growth.growth_rates(TOTAL))
    summary = metrics.join(shares.where(F.col("rank") == 1), "fund_id", "left").select(
        "fund_id",
        "n_rows",
        "n_years",
        "first_year",
        F.coalesce("year", F.lit(reference_year)).alias("reference_year"),
        "cagr",
        "mean_growth",
        *alias_columns(
            top_category=F.when(F.col("share").isNotNull(), F.col("category")),
            top_share=F.col("share"),
        ),
    )
    with cached(rows):
        written = OutputFolder(spark, output_dir).write_all(
            summary=summary,
            trend_series=panel.unpivot_measures(selected, index, TREND_MEASURES),
            category_shares=shares,
            elasticities=ranking.elasticities(
                selected, index, EXPLANATORY_MEASURES, TOTAL
            ),
        )
    return written["summary"]
