"""Jobs that forecast spending from projections of its key drivers."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import KEY_DRIVERS, TOTAL
from panelspark.functions.numeric import all_not_null
from panelspark.operators import conditional_forecasting, growth
from panelspark.operators.conditional_forecasting import (
    MIN_ROWS,
    check_horizon,
    fit_arimax,
)
from panelspark.operators.summary import summarize
from panelspark.plans import econometrics, inputs
from panelspark.runtime import cached
from panelspark.sources.outputs import OutputFolder

VARIABLES = (TOTAL, *KEY_DRIVERS)


def project_drivers(spark: SparkSession, data_dir: str, *, steps: int = 6) -> DataFrame:
    """Extrapolate each fund's key drivers at their mean historical growth rate."""
    projections = growth.project_measures(
        *inputs.fund_panel(spark, data_dir, KEY_DRIVERS), KEY_DRIVERS, steps
    )
    return projections.withColumnRenamed("measure", "driver")


def arimax_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: Collection[int] | None = None,
    steps: int = 6,
) -> DataFrame:
    """Forecast each fund's total from its projected drivers, with 95% intervals, up to 20 years ahead.

    Writes ``forecasts``, ``parameters`` and ``refused_funds``.
    """
    check_horizon(steps)
    rows, index = inputs.fund_panel(spark, data_dir, VARIABLES, years)
    models = fit_arimax(rows, index, KEY_DRIVERS, TOTAL)
    row_counts = summarize(
        rows, index, F.count_if(all_not_null(VARIABLES)).alias("n_rows")
    )
    with cached(models.fits):
        written = OutputFolder(spark, output_dir).write_all(
            forecasts=models.forecast(steps),
            parameters=models.parameters(),
            refused_funds=row_counts.where(F.col("n_rows") < MIN_ROWS).withColumn(
                "reason", F.lit("too_short")
            ),
        )
    return written["forecasts"]


def arimax_coefficient_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parameter significance tests and information criteria for each fund's forecast model."""
    rows, index = inputs.fund_panel(spark, data_dir, VARIABLES)
    return fit_arimax(
        rows, index, KEY_DRIVERS, TOTAL, inference=True
    ).coefficient_tests()


def forecast_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the one-step-ahead residuals of each fund's forecast model satisfy its noise assumptions."""
    return fit_arimax(
        *inputs.fund_panel(spark, data_dir, VARIABLES), KEY_DRIVERS, TOTAL
    ).residual_diagnostics()


def arimax_backtest(
    spark: SparkSession, data_dir: str, *, test_years: int = 3
) -> DataFrame:
    """Backtest each fund's forecast and prediction interval on held-out years."""
    rows, index = inputs.fund_panel(spark, data_dir, VARIABLES)
    return conditional_forecasting.backtest_arimax(
        rows, index, KEY_DRIVERS, TOTAL, test_years
    )


def scenario_forecast(
    spark: SparkSession, data_dir: str, *, steps: int = 6
) -> DataFrame:
    """Project each fund's total with the reduced regression, with drivers at trend and 5% below and above it."""
    rows, index = inputs.complete_panel(spark, data_dir, econometrics.VARIABLES)
    models = econometrics.reduced_models(
        growth.first_differences(rows, index, VARIABLES), index
    )
    return conditional_forecasting.scenario_forecast(
        rows, models, KEY_DRIVERS, TOTAL, steps
    )
