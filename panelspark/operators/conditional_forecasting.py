"""Conditional forecasts of a target, assuming its drivers continue at their historical growth."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.distributions import normal_cdf
from panelspark.functions.metrics import error_metrics
from panelspark.functions.names import column, alias_columns
from panelspark.functions.numeric import (
    sum_columns,
    all_not_null,
    to_double_array,
    finite_or_null,
    safe_divide,
)
from panelspark.functions.residuals import chi_squared_2df_sf, jarque_bera
from panelspark.functions.series import (
    demean,
    differenced,
    lagged_product_sum,
    power_sum,
)
from panelspark.kernels import arimax
from panelspark.kernels.batching import apply_kernel
from panelspark.operators import splits
from panelspark.operators.columns import complete_cases
from panelspark.operators.growth import growth_paths, projected
from panelspark.operators.index import PanelIndex
from panelspark.operators.moments import element_for_term, explode_terms
from panelspark.operators.panel import latest_versions, explode_forecast_steps
from panelspark.operators.regression import OlsModels
from panelspark.operators.summary import collect_in_time_order, summarize
from panelspark.runtime import computed_once

MIN_ROWS = 8
MAX_STEPS = 20
# Critical value for a two-sided 95% normal interval.
INTERVAL_Z_SCORE = 1.959964
SCENARIOS = {"low": 0.95, "base": 1.0, "high": 1.05}


def check_horizon(steps: int) -> None:
    if not 1 <= steps <= MAX_STEPS:
        raise ValueError(
            f"The horizon must be between 1 and {MAX_STEPS} periods, not {steps}."
        )


def _projection(i: int) -> Column:
    return projected(F.col("paths")[i], F.col("step"))


@dataclass(frozen=True)
class ArimaxModels:
    """One regression with ARIMA(1,1,1) errors per series. The ``fit`` column of ``fits`` is null if fitting failed."""

    index: PanelIndex
    drivers: tuple[str, ...]
    fits: DataFrame

    def _estimates(self) -> list[Column]:
        slopes = [
            F.col("fit.slopes")[i].alias(f"b_{name}")
            for i, name in enumerate(self.drivers)
        ]
        return [*slopes, F.col("fit.phi"), F.col("fit.theta"), F.col("fit.sigma2")]

    def _criteria(self) -> list[Column]:
        n_params = len(self._estimates())
        n_obs = F.col("n_rows") - 2
        deviance = -2 * F.col("fit.log_likelihood")
        return alias_columns(
            log_likelihood=F.col("fit.log_likelihood"),
            aic=deviance + 2 * n_params,
            bic=deviance + n_params * F.log(n_obs),
            hqic=deviance + 2 * n_params * F.log(F.log(n_obs)),
        )

    def parameters(self) -> DataFrame:
        """Return the estimates and information criteria. Forecasts diverge if the errors are not ``stationary``."""
        stationary = (F.abs("fit.phi") < 1).alias("stationary")
        return self.fits.select(
            *self.index.keys,
            "n_rows",
            *self._estimates(),
            *self._criteria(),
            stationary,
            "status",
        )

    def _ahead(self, steps: int | Column) -> DataFrame:
        """Expand the fits to one row per ``step``, adding ``forecast``, ``std_error``, ``lower`` and ``upper``."""
        window = Window.partitionBy(*self.index.keys).orderBy("step")
        # A shock to the differences decays by phi each step, so its effect on the level is the cumulative sum.
        decay = F.pow("fit.phi", F.col("step") - 1)
        cum_decay = F.col("_carry")
        steps_df = explode_forecast_steps(self.fits, self.index, steps).withColumn(
            "_carry", F.sum(decay).over(window)
        )
        driver_effect = sum_columns(
            F.col("fit.slopes")[i] * _projection(i) for i in range(len(self.drivers))
        )
        mean = (
            driver_effect
            + F.col("fit.last_error")
            + cum_decay * F.col("fit.next_change")
        )
        shock_variance = F.sum(
            (cum_decay + F.col("fit.theta") * (cum_decay - decay)) ** 2
        ).over(window)
        state_variance = (F.col("fit.next_variance") - 1) * cum_decay**2
        std_error = F.sqrt(F.col("fit.sigma2") * (shock_variance + state_variance))
        margin = INTERVAL_Z_SCORE * std_error
        return steps_df.select(
            "*",
            *alias_columns(
                forecast=mean,
                std_error=std_error,
                lower=mean - margin,
                upper=mean + margin,
            ),
        )

    def forecast(self, steps: int | Column) -> DataFrame:
        """Return the projected drivers, conditional mean and 95% prediction interval.

        The interval treats parameters and drivers as known. ``steps`` may be a column expression that
        sets the horizon per series.
        """
        drivers = [_projection(i).alias(name) for i, name in enumerate(self.drivers)]
        output_cols = ("forecast", "lower", "upper", *self._estimates(), "status")
        return self._ahead(steps).select(
            *self.index.keys, "step", self.index.period, *drivers, *output_cols
        )

    def forecast_through(self, period: int) -> DataFrame:
        """Forecast through ``period`` for the series that end 1 to ``MAX_STEPS`` periods before it."""
        horizon = period - F.col("last_period").cast("long")
        return replace(
            self, fits=self.fits.where(horizon.between(1, MAX_STEPS))
        ).forecast(horizon.cast("int"))

    def scaled_forecast(self, steps: int) -> DataFrame:
        """Return forecasts and intervals with a ``scale`` that makes errors comparable across series.

        Short series are often badly overfitted, so the standard error alone is too small. The scale combines
        it in quadrature with the step number times the root mean square of the target's past changes.
        """
        scale = finite_or_null(
            F.hypot("std_error", F.col("step") * F.col("typical_change"))
        ).alias("scale")
        output_cols = ("forecast", "lower", "upper", scale)
        return self._ahead(steps).select(
            *self.index.keys, "step", self.index.period, *output_cols
        )

    def coefficient_tests(self) -> DataFrame:
        """Return a t-test and 95% confidence interval per parameter. Requires models fitted with ``inference``.

        Standard errors account for uncertainty in phi and theta. No test is reported for a theta that is
        ``on_bound`` (at -1 or 1) or for the slope of a redundant driver, because it would not be valid.
        """
        estimate = F.array(*self._estimates())[F.col("slot")]
        std_error = element_for_term("fit.std_error")
        margin = F.col("fit.t_critical") * std_error
        return explode_terms(
            self.fits, [*self.drivers, "phi", "theta", "sigma2"]
        ).select(
            *self.index.keys,
            "term",
            "n_rows",
            *alias_columns(
                estimate=estimate,
                on_bound=(F.col("term") == "theta")
                & (F.abs(estimate) > arimax.THETA_BOUND),
                std_error=std_error,
                t_value=safe_divide(estimate, std_error),
                p_value=element_for_term("fit.p_value"),
                ci_low=estimate - margin,
                ci_high=estimate + margin,
            ),
            *self._criteria(),
            "status",
        )

    def residual_diagnostics(self) -> DataFrame:
        return with_error_diagnostics(
            self.fits.select(
                *self.index.keys,
                "n_rows",
                F.array_compact("fit.errors").alias("errors"),
            )
        )


def with_error_diagnostics(df: DataFrame) -> DataFrame:
    """Test an array of one-step ``errors`` for lag-1 autocorrelation, heteroskedasticity and non-normality."""
    n = F.array_size("errors").cast("double")
    deviations = F.col("_deviations")
    sum_sq = F.col("_squares")
    third_size = F.round(n / 3).cast("int")
    first_third = F.slice("errors", 1, third_size)
    last_third = F.slice(F.reverse("errors"), 1, third_size)
    ratio_and_dof = F.array("variance_ratio", third_size)
    variance_test = apply_kernel(
        arimax.variance_ratio_test, arimax.VARIANCE_TEST_SCHEMA, ratio_and_dof
    )
    skewness = safe_divide(F.sqrt(n) * power_sum(deviations, 3), sum_sq**1.5)
    kurtosis = safe_divide(n * power_sum(deviations, 4), sum_sq**2)
    return (
        df.withColumn(
            "_deviations",
            F.when(
                F.array_min("errors") < F.array_max("errors"), demean(F.col("errors"))
            ),
        )
        .withColumn("_squares", power_sum(deviations, 2))
        .withColumn(
            "ljung_box",
            safe_divide(
                n
                * (n + 2)
                * safe_divide(lagged_product_sum(deviations, 1), sum_sq) ** 2,
                n - 1,
            ),
        )
        .withColumn("_tail", -F.sqrt("ljung_box"))
        .withColumn("ljung_box_p", 2 * normal_cdf("_tail"))
        .withColumn(
            "variance_ratio",
            safe_divide(power_sum(last_third, 2), power_sum(first_third, 2)),
        )
        .withColumn("variance_ratio_p", variance_test["p_value"])
        .withColumn("jarque_bera", jarque_bera(n, skewness, kurtosis))
        .withColumn("jarque_bera_p", chi_squared_2df_sf(F.col("jarque_bera")))
        .drop("_deviations", "_squares", "_tail")
    )


def fit_arimax(
    df: DataFrame,
    index: PanelIndex,
    drivers: Sequence[str],
    target: str,
    inference: bool = False,
) -> ArimaxModels:
    """Fit each series with at least ``MIN_ROWS`` complete rows. ``inference`` adds standard errors at extra cost."""
    variables = [*drivers, target]
    series = summarize(
        complete_cases(df, variables),
        index,
        growth_paths(index, drivers),
        *alias_columns(
            n_rows=F.count("*"),
            table=collect_in_time_order(index, to_double_array(variables)),
        ),
    ).where(F.col("n_rows") >= MIN_ROWS)
    fit = apply_kernel(
        arimax.fit_arimax, arimax.ARIMAX_SCHEMA, "table", inference=inference
    )
    succeeded = (
        F.col("fit.log_likelihood").isNotNull() & F.col("fit.sigma2").isNotNull()
    )
    target_diffs = differenced(F.transform("table", lambda row: row[len(drivers)]))
    series = series.withColumn(
        "typical_change", F.sqrt(power_sum(target_diffs, 2) / (F.col("n_rows") - 1))
    )
    fits = (
        series.withColumn("fit", fit)
        .drop("table")
        .withColumns(
            {
                "fit": F.when(succeeded, F.col("fit")),
                "status": F.when(succeeded, "ok").otherwise("failed"),
            }
        )
    )
    return ArimaxModels(index, tuple(drivers), fits)


def forecast_holdout(
    df: DataFrame, index: PanelIndex, drivers: Sequence[str], target: str, steps: int
) -> DataFrame:
    """Hold out each series' last ``steps`` periods and return their ``scaled_forecast`` and ``actual`` values.

    Steps are measured in periods, so a gap leaves some steps without a row and pushes later periods beyond
    the horizon. If a period has several rows, the latest one supplies the actual value.
    """
    split_df = splits.holdout(complete_cases(df, [*drivers, target]), index, steps)
    join_keys = index.by(index.period).keys
    forecasts = fit_arimax(
        split_df.where(splits.is_train()), index, drivers, target
    ).scaled_forecast(steps)
    test_df = split_df.where(splits.is_test()).select(
        *index.columns, column(target).cast("double").alias("actual")
    )
    return forecasts.join(
        latest_versions(test_df, join_keys, index.order[1:]).select(
            *join_keys, "actual"
        ),
        list(join_keys),
    )


def backtest_arimax(
    df: DataFrame,
    index: PanelIndex,
    drivers: Sequence[str],
    target: str,
    test_periods: int = 3,
) -> DataFrame:
    """Score out-of-sample forecasts of each series' last periods, holding out both the target and the drivers.

    ``coverage`` is the fraction of the ``n_test`` held-out rows inside their 95% interval, and
    ``baseline_rmse`` is the error of a naive forecast that repeats the last training value. Each series is
    forecast through its last period, across any gaps. Series with ``status`` too_short or failed have no scores.
    """
    keys, actual = list(index.keys), column(target)
    split_df = splits.holdout(
        complete_cases(df, [*drivers, target]), index, test_periods
    )
    models = fit_arimax(split_df.where(splits.is_train()), index, drivers, target)
    end_periods = summarize(split_df, index, F.max(index.period).alias("_end"))
    models = replace(models, fits=computed_once(index.attach(models.fits, end_periods)))
    forecasts = (
        models.forecast(F.col("_end") - F.col("last_period"))
        .where(F.col("status") == "ok")
        .drop(*drivers)
    )
    test_df = splits.with_last_training_value(split_df, index, target, "_last")
    scores = summarize(
        index.by(index.period).attach(test_df, forecasts),
        index,
        F.count("*").alias("n_test"),
        *error_metrics(actual, F.col("forecast")),
        *alias_columns(
            coverage=F.avg(
                actual.between(F.col("lower"), F.col("upper")).cast("double")
            ),
            baseline_rmse=F.sqrt(F.avg((actual - F.col("_last")) ** 2)),
        ),
    )
    row_counts = summarize(
        df, index, F.count_if(all_not_null([*drivers, target])).alias("n_rows")
    )
    statuses = index.attach(
        row_counts, models.fits.select(*keys, "status"), "left"
    ).fillna({"status": splits.TOO_SHORT})
    return index.attach(statuses, scores, "left")


def scenario_forecast(
    levels: DataFrame,
    models: OlsModels,
    drivers: Sequence[str],
    target: str,
    steps: int,
    scenarios: Mapping[str, float] = SCENARIOS,
) -> DataFrame:
    """Forecast the target under each scenario, using regressions of its differences on those of ``drivers``.

    ``levels`` holds the data before differencing. Each scenario multiplies the projected drivers by its factor.
    """
    check_horizon(steps)
    index = models.index
    paths = F.col("paths")
    estimate = F.col("estimate")
    paths_df = summarize(levels, index, growth_paths(index, [*drivers, target]))
    steps_df = explode_forecast_steps(
        index.attach(paths_df, models.fits.select(*index.keys, "estimate")),
        index,
        steps,
    )
    factors = F.map_from_arrays(
        F.lit(list(scenarios)), F.lit([float(factor) for factor in scenarios.values()])
    )
    effects = [
        estimate[i + 1] * (F.col("factor") * _projection(i) - paths[i]["last"])
        for i in range(len(drivers))
    ]
    forecast = (
        paths[len(drivers)]["last"] + F.col("step") * estimate[0] + sum_columns(effects)
    )
    return steps_df.select("*", F.explode(factors).alias("scenario", "factor")).select(
        *index.keys, "scenario", "step", index.period, forecast.alias("forecast")
    )
