"""Jobs that produce and backtest univariate spending forecasts.

Model selection jobs always return a ``converged`` column. The other model-fitting jobs include it
when ``show_convergence`` is set.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import TOTAL
from panelspark.functions.names import alias_columns
from panelspark.operators import forecasting, splits
from panelspark.operators.forecasting import Arima, Smoothing
from panelspark.operators.index import PanelIndex
from panelspark.operators.panel import total_by_period
from panelspark.plans import inputs
from panelspark.plans.inputs import CATEGORY_SERIES, FUND_SERIES
from panelspark.runtime import cached
from panelspark.sources.outputs import OutputFolder

MONTHS = 12
UNSUITABLE_REASON = "unsuited_to_model"
# Monthly periods are encoded as the number of months since January of year 0.
MONTHLY_SERIES = PanelIndex(("fund_id",), "period")


def _monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = inputs.ledger(spark, data_dir).where(F.col("month").between(1, MONTHS))
    period = F.col("year").cast("long") * MONTHS + F.col("month") - 1
    return MONTHLY_SERIES.colocate(
        total_by_period(lines.withColumn("period", period), MONTHLY_SERIES, TOTAL)
    )


def _monthly_forecast_columns() -> list[Column | str]:
    period = F.col("period")
    date_cols = alias_columns(
        year=F.floor(period / MONTHS).try_cast("int"),
        month=(F.pmod(period, F.lit(MONTHS)) + 1).cast("int"),
    )
    return ["fund_id", "step", *date_cols, "n", "forecast"]


def _convergence_columns(show_convergence: bool) -> list[str]:
    return ["converged"] if show_convergence else []


def _lag_coefficients(array_col: str, prefix: str, lags: int) -> list[Column]:
    return [
        F.col(array_col)[lag].alias(f"{prefix}{lag + 1}" if lag else prefix)
        for lag in range(lags)
    ]


def arima_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    order: Sequence[int] = (1, 1, 1),
    steps: int = 6,
    show_convergence: bool = False,
) -> DataFrame:
    """Forecast each fund's yearly total with an ARIMA model of the given ``order`` (p, d, q).

    AR coefficients are returned as ``phi``, ``phi2``, ... and MA coefficients as ``theta``, ``theta2``, ...
    A ``constant`` is included if d is 0.
    """
    model = Arima(*order)
    totals = FUND_SERIES.colocate(inputs.fund_totals(spark, data_dir))
    forecasts = forecasting.forecast(totals, FUND_SERIES, TOTAL, model, steps)
    coefficients = [
        *_lag_coefficients("ar", "phi", model.p),
        *_lag_coefficients("ma", "theta", model.q),
    ]
    if model.d == 0:
        coefficients.append(F.col("constant"))
    fit_cols = (
        *coefficients,
        "sigma2",
        "log_likelihood",
        *_convergence_columns(show_convergence),
    )
    return forecasts.select("fund_id", "step", "year", "n", "forecast", *fit_cols)


def arima_order_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    differences: int = 1,
    max_terms: int = 2,
    steps: int = 6,
) -> DataFrame:
    """Forecast each fund's yearly total with the best ARIMA order such that p + q <= ``max_terms``."""
    candidates = [
        Arima(p, differences, terms - p)
        for terms in range(max_terms + 1)
        for p in range(terms + 1)
    ]
    totals = FUND_SERIES.colocate(inputs.fund_totals(spark, data_dir))
    forecasts = forecasting.best_arima_forecast(
        totals, FUND_SERIES, TOTAL, candidates, steps
    )
    fit_cols = ("p", "d", "q", "ar", "ma", "sigma2", "aicc", "converged")
    return forecasts.select("fund_id", "step", "year", "n", "forecast", *fit_cols)


def holt_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    trend: str = "additive",
    steps: int = 6,
    show_convergence: bool = False,
) -> DataFrame:
    """Forecast each fund's yearly spending per category with exponential smoothing (Holt's linear trend by default).

    ``trend`` is none, additive or multiplicative. A multiplicative trend requires a strictly positive series.
    """
    totals = CATEGORY_SERIES.colocate(inputs.category_totals(spark, data_dir))
    forecasts = forecasting.forecast(
        totals, CATEGORY_SERIES, "amount", Smoothing(trend), steps
    )
    initial_states = alias_columns(level0=F.col("states")[0], trend0=F.col("states")[1])
    fit_cols = (
        "alpha",
        "beta",
        *initial_states,
        "sse",
        *_convergence_columns(show_convergence),
    )
    return forecasts.select(
        "fund_id", "category", "step", "year", "n", "forecast", *fit_cols
    )


def seasonal_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    trend: str = "additive",
    season: str = "additive",
    steps: int = MONTHS,
    show_convergence: bool = False,
) -> DataFrame:
    """Forecast the spending of funds that report monthly, using Holt-Winters exponential smoothing.

    ``trend`` and ``season`` are each none, additive or multiplicative. Multiplicative components require
    a strictly positive series.
    ``states`` holds the initial level and trend, followed by the seasonal effects for January to December.
    """
    model = Smoothing(trend, season, MONTHS)
    forecasts = forecasting.forecast(
        _monthly_totals(spark, data_dir), MONTHLY_SERIES, TOTAL, model, steps
    )
    fit_cols = (
        "alpha",
        "beta",
        "gamma",
        "states",
        "sse",
        *_convergence_columns(show_convergence),
    )
    return forecasts.select(*_monthly_forecast_columns(), *fit_cols)


def smoothing_variant_selection(
    spark: SparkSession, data_dir: str, *, held_out_years: int = 2, steps: int = MONTHS
) -> DataFrame:
    """Forecast each fund's monthly spending with the best of nine exponential smoothing variants, by holdout RMSE."""
    forecasts = forecasting.best_smoothing_forecast(
        _monthly_totals(spark, data_dir),
        MONTHLY_SERIES,
        TOTAL,
        MONTHS,
        held_out_years * MONTHS,
        steps,
    )
    selection_cols = ("trend", "season", "holdout_rmse", "variant_rmse")
    return forecasts.select(
        *_monthly_forecast_columns(),
        *selection_cols,
        "alpha",
        "beta",
        "gamma",
        "sse",
        "converged",
    )


def holdout_cutoff(
    spark: SparkSession, data_dir: str, *, test_years: int = 3
) -> DataFrame:
    """Split each fund's yearly totals into train and test sets, flagging funds with insufficient history."""
    rows = splits.guarded_holdout(
        inputs.fund_totals(spark, data_dir), FUND_SERIES, test_years
    )
    return rows.select(
        "fund_id", "year", TOTAL, F.col("cutoff").alias("cutoff_year"), "split"
    )


def baseline_metrics(
    spark: SparkSession, data_dir: str, *, test_years: int = 3
) -> DataFrame:
    """Score the naive (last-value) forecast on the last ``test_years`` of each category, as a baseline for models."""
    totals = inputs.category_totals(spark, data_dir)
    return forecasting.score_naive_baseline(
        totals, CATEGORY_SERIES, "amount", test_years
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_years: int = 3,
    order: Sequence[int] = (1, 1, 1),
    trend: str = "additive",
    show_convergence: bool = False,
) -> DataFrame:
    """Backtest ARIMA and exponential smoothing, holding out each fund's last ``test_years``.

    ``order`` is the ARIMA model's (p, d, q), and ``trend`` is the smoothing model's trend: none, additive or
    multiplicative. Writes ``backtest``, which always includes ``converged``, and ``refused_funds``,
    which lists the funds with insufficient history or with training data unsuitable for a model.
    """
    models = {"ARIMA": Arima(*order), "ETS": Smoothing(trend)}
    totals = FUND_SERIES.colocate(inputs.fund_totals(spark, data_dir))
    with cached(splits.guarded_holdout(totals, FUND_SERIES, test_years)) as rows:
        output = OutputFolder(spark, output_dir)
        scored = output.write(
            "backtest",
            forecasting.backtest(rows, FUND_SERIES, TOTAL, models, test_years),
        )
        reason = (
            F.when(F.col("split") == splits.TOO_SHORT, splits.TOO_SHORT)
            .otherwise(UNSUITABLE_REASON)
            .alias("reason")
        )
        rejected = rows.join(scored.select("fund_id"), "fund_id", "left_anti")
        output.write(
            "refused_funds",
            rejected.groupBy("fund_id", reason).agg(F.count("*").alias("n_years")),
        )
    metric_cols = ("mae", "rmse", "r2", *_convergence_columns(show_convergence))
    return scored.select(
        "fund_id",
        "model",
        "step",
        "year",
        "n_train",
        "actual",
        "forecast",
        *metric_cols,
    )
