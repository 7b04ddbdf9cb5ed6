"""Resumable end-to-end study pipeline, from raw workbooks and responses to a report per fund."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import DRIVERS, GDP_INDICATOR, KEY_DRIVERS, MODEL_FEATURES, TOTAL
from panelspark.functions.names import alias_columns
from panelspark.operators import evaluation, profiling
from panelspark.operators.conditional_forecasting import check_horizon, fit_arimax
from panelspark.operators.growth import growth_rates
from panelspark.operators.index import PanelIndex
from panelspark.operators.panel import latest_deliveries
from panelspark.operators.reports import quality_findings
from panelspark.operators.summary import last_observation, summarize
from panelspark.plans import inputs
from panelspark.plans.data_quality import yearly_reports
from panelspark.plans.indicator_intake import gdp_series, with_gdp
from panelspark.runtime import cached
from panelspark.sources import indicators, workbooks
from panelspark.sources.outputs import OutputFolder
from panelspark.sources.tables import table_path

# A fund's rows all come from one sheet, so the file format's row limit bounds the group size.
STUDY_ROWS = PanelIndex(("fund_id",), tiebreak="sheet_row")
HEADLINE_COLUMNS = (
    "workbook_id",
    "n_rows",
    "last_year",
    "last_total",
    "rows_with_gdp",
    "cagr",
    "outlier_count",
    "drift",
    "best_model",
    "next_forecast",
)


def _build_leaderboards(dataset: DataFrame) -> DataFrame:
    predictions = evaluation.holdout_predictions(
        dataset, STUDY_ROWS, MODEL_FEATURES, TOTAL
    )
    return evaluation.leaderboard(predictions, STUDY_ROWS.keys)


def _build_reports(
    dataset: DataFrame, leaderboards: DataFrame, forecasts: DataFrame
) -> DataFrame:
    summary_aggs = alias_columns(
        workbook_id=F.max("workbook_id"),
        last_total=last_observation(STUDY_ROWS, F.col(TOTAL)),
        rows_with_gdp=F.count("gdp_usd"),
    )
    findings = quality_findings(
        dataset, STUDY_ROWS, TOTAL, DRIVERS, also=[*summary_aggs, growth_rates(TOTAL)]
    )
    best_models = summarize(leaderboards, STUDY_ROWS, evaluation.best_model())
    next_forecasts = forecasts.where(F.col("step") == 1).select(
        "fund_id", F.col("forecast").alias("next_forecast")
    )
    return yearly_reports(
        findings.join(best_models, "fund_id", "left").join(
            next_forecasts, "fund_id", "left"
        ),
        STUDY_ROWS,
    )


def study_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    workbook_dir: str | None = None,
    steps: int = 6,
) -> DataFrame:
    """Build a dataset, select a model, and produce a forecast and report from each fund's latest valid workbook.

    The stages write ``workbook_rows``, ``rejected_workbooks``, ``gdp`` and ``rejected_responses``;
    then ``dataset``; then ``statistics``, ``leaderboards`` and ``forecasts``; and finally ``reports``.
    A rerun with the same output folder skips completed tables. It fails if the input files or
    ``steps`` have changed since the previous run.
    """
    check_horizon(steps)
    input_paths = [workbook_dir or table_path(data_dir, "workbooks")]
    input_paths += [
        table_path(data_dir, name) for name in ("funds", "indicator_responses")
    ]
    output = OutputFolder.resumable(spark, output_dir, input_paths, steps=steps)
    with (
        cached(
            inputs.load_workbooks(spark, data_dir, workbook_dir)
        ) as parsed_workbooks,
        cached(inputs.load_responses(spark, data_dir, GDP_INDICATOR)) as responses,
    ):
        ingested = output.write_missing(
            workbook_rows=lambda: workbooks.build_yearly_dataset(parsed_workbooks),
            rejected_workbooks=lambda: workbooks.rejected(
                parsed_workbooks, workbooks.intake_error()
            ),
            gdp=lambda: gdp_series(responses),
            rejected_responses=lambda: indicators.rejected(responses),
        )

    latest_rows = latest_deliveries(
        ingested["workbook_rows"], ["fund_id"], "received_at", "workbook_id"
    )
    countries = inputs.fund_countries(spark, data_dir)
    enriched = output.write_missing(
        dataset=lambda: with_gdp(latest_rows, countries, ingested["gdp"])
    )
    dataset = STUDY_ROWS.colocate(enriched["dataset"])

    analyses = output.write_missing(
        statistics=lambda: profiling.describe(
            dataset, STUDY_ROWS, (*DRIVERS, TOTAL, "gdp_usd")
        ),
        leaderboards=lambda: _build_leaderboards(dataset),
        forecasts=lambda: fit_arimax(dataset, STUDY_ROWS, KEY_DRIVERS, TOTAL).forecast(
            steps
        ),
    )
    written = output.write_missing(
        reports=lambda: _build_reports(
            dataset, analyses["leaderboards"], analyses["forecasts"]
        )
    )
    return written["reports"].select("fund_id", *HEADLINE_COLUMNS)
