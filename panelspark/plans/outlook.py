"""Jobs that publish driver-based forecasts through a target year or with calibrated prediction intervals."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import KEY_DRIVERS, TOTAL
from panelspark.functions.names import alias_columns
from panelspark.functions.numeric import all_not_null
from panelspark.operators import conformal
from panelspark.operators.columns import complete_cases
from panelspark.operators.conditional_forecasting import (
    MAX_STEPS,
    MIN_ROWS,
    check_horizon,
    fit_arimax,
    forecast_holdout,
)
from panelspark.operators.panel import latest_versions, select_periods
from panelspark.operators.skew import lookup_join
from panelspark.plans import inputs
from panelspark.plans.inputs import FUND_ROWS, FUND_SERIES
from panelspark.plans.projections import VARIABLES
from panelspark.runtime import cached, computed_once
from panelspark.sources.outputs import OutputFolder

FUTURE, CHECK = "future", "check"


def _history_sizes(
    spark: SparkSession, data_dir: str, years: Collection[int] | None = None
) -> DataFrame:
    """Count the rows usable for modeling per fund as ``n_rows``, including funds with none."""
    rows = inputs.fund_years(spark, data_dir, VARIABLES)
    usable = select_periods(rows, FUND_ROWS, years).where(
        all_not_null(["year", *VARIABLES])
    )
    row_counts = usable.groupBy("fund_id").agg(F.count("*").alias("n_rows"))
    return (
        rows.select("fund_id")
        .distinct()
        .join(row_counts, "fund_id", "left")
        .fillna({"n_rows": 0})
    )


def _country_totals(series: DataFrame) -> DataFrame:
    value = F.coalesce("reported", "forecast")
    return series.groupBy("country", "year").agg(
        *alias_columns(reported=F.sum("reported"), reporting_funds=F.count("reported")),
        *alias_columns(forecast=F.sum("forecast"), forecast_funds=F.count("forecast")),
        *alias_columns(country_total=F.sum(value), country_funds=F.count(value)),
    )


def spending_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_year: int = 2030,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Forecast every fund's spending through a common target year so it can be aggregated by country.

    Funds' reported data ends in different years, so each has its own horizon of at most 20 years. The
    ``arimax_forecast`` model is fitted on the selected ``years`` (default: all); the target year affects only
    the horizon. If a year has multiple complete rows, the one with the highest ``row_id`` is reported.

    Writes ``series``, ``parameters``, ``projected_drivers``, ``country_totals`` (with reported and forecast
    subtotals) and ``funds_without_forecast`` (reason: too_short, reaches_target, too_far_from_target or failed).
    """
    rows, index = inputs.fund_panel(spark, data_dir, VARIABLES, years)
    models = fit_arimax(rows, index, KEY_DRIVERS, TOTAL)
    horizon = target_year - F.col("last_period").cast("long")
    forecasts = models.forecast_through(target_year)
    complete_rows = complete_cases(rows, VARIABLES).select(
        *index.columns, F.col(TOTAL).alias("reported")
    )
    reported = latest_versions(complete_rows, FUND_SERIES.columns, ["row_id"]).drop(
        "row_id"
    )
    forecast_rows = forecasts.select(
        *FUND_SERIES.columns, "step", "forecast", "lower", "upper"
    )
    series = reported.unionByName(forecast_rows, allowMissingColumns=True)
    series = series.join(
        inputs.fund_countries(spark, data_dir), "fund_id", "left"
    ).fillna({"country": "unknown"})
    series = series.select(
        *FUND_SERIES.columns,
        "country",
        "reported",
        "step",
        "forecast",
        "lower",
        "upper",
    )

    reason = F.when(F.col("n_rows") < MIN_ROWS, "too_short").when(
        horizon < 1, "reaches_target"
    )
    reason = reason.when(horizon > MAX_STEPS, "too_far_from_target").when(
        F.col("status") == "failed", "failed"
    )
    fit_status = models.fits.select("fund_id", "last_period", "status")
    funds = (
        _history_sizes(spark, data_dir, years)
        .join(fit_status, "fund_id", "left")
        .where(reason.isNotNull())
    )
    excluded_funds = funds.select(
        "fund_id",
        "n_rows",
        *alias_columns(last_year=F.col("last_period"), reason=reason),
    )
    with cached(models.fits), cached(series):
        written = OutputFolder(spark, output_dir).write_all(
            series=series,
            parameters=models.parameters(),
            projected_drivers=forecasts.select("fund_id", "step", "year", *KEY_DRIVERS),
            country_totals=_country_totals(series),
            funds_without_forecast=excluded_funds,
        )
    totals = written["country_totals"].select(
        "country", "year", "country_total", "country_funds"
    )
    enriched = lookup_join(written["series"], totals, ["country", "year"])
    return enriched.select(*series.columns, "country_total", "country_funds")


def _coverage_by_step(intervals: DataFrame) -> DataFrame:
    model_interval = F.struct(
        *alias_columns(
            interval=F.lit("model"),
            lower=F.col("model_lower"),
            upper=F.col("model_upper"),
        )
    )
    calibrated_interval = F.struct(
        F.lit("calibrated").alias("interval"), "lower", "upper"
    )
    unpivoted = intervals.select(
        "step", "actual", F.inline(F.array(model_interval, calibrated_interval))
    )
    return conformal.coverage(unpivoted, ["step", "interval"])


def _uncalibrated_steps(intervals: DataFrame, steps: int) -> DataFrame:
    """Return the steps that have no rows, or where a forecast has too few calibration scores for an interval."""
    count_aggs = alias_columns(
        n_scores=F.count("score"), n_uncalibrated=F.count_if(F.col("factor").isNull())
    )
    all_steps = intervals.sparkSession.range(1, steps + 1).select(
        F.col("id").cast("int").alias("step")
    )
    step_counts = all_steps.join(
        intervals.groupBy("step").agg(*count_aggs), "step", "left"
    )
    return step_counts.where(~F.col("n_uncalibrated").eqNullSafe(0)).fillna(0)


def calibrated_forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    steps: int = 6,
    level: float = 0.95,
) -> DataFrame:
    """Compute conformal prediction intervals for ``arimax_forecast``, calibrated on other funds' errors.

    The model's own intervals treat its parameters and projected drivers as known, so their coverage is far
    too low. Each fund is therefore also forecast with its last ``steps`` years held out; those rows have ``kind``
    check, and the rest future. At each step, the other funds' holdout errors set a fund's interval half-width as
    a multiple of its ``scale``. The fund's own error is excluded, so ``covered`` is an out-of-sample test.

    Writes ``intervals``, ``coverage`` (coverage and median width of the model's 95% and the calibrated intervals),
    ``refused_funds`` (too little history for a given kind) and ``thin_steps`` (too few calibration scores).
    """
    check_horizon(steps)
    rows, index = inputs.fund_panel(spark, data_dir, VARIABLES)
    future = (
        fit_arimax(rows, index, KEY_DRIVERS, TOTAL)
        .scaled_forecast(steps)
        .withColumn("kind", F.lit(FUTURE))
    )
    holdout = forecast_holdout(rows, index, KEY_DRIVERS, TOTAL, steps).withColumn(
        "kind", F.lit(CHECK)
    )
    model_bounds = alias_columns(model_lower=F.col("lower"), model_upper=F.col("upper"))
    forecasts = holdout.unionByName(future, allowMissingColumns=True)
    forecasts = forecasts.select(
        "fund_id", "kind", "step", "year", "actual", "forecast", "scale", *model_bounds
    )
    intervals = computed_once(
        conformal.calibrate(computed_once(forecasts), index.keys, ["step"], level)
    )
    expected = _history_sizes(spark, data_dir).withColumn(
        "kind", F.explode(F.lit([FUTURE, CHECK]))
    )
    rejected = expected.join(intervals, ["fund_id", "kind"], "left_anti").withColumn(
        "reason", F.lit("too_short")
    )
    written = OutputFolder(spark, output_dir).write_all(
        intervals=intervals,
        coverage=_coverage_by_step(intervals),
        refused_funds=rejected,
        thin_steps=_uncalibrated_steps(intervals, steps),
    )
    return written["intervals"].drop("model_lower", "model_upper")
