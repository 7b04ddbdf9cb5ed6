"""Univariate forecasting and backtesting of many series with ARIMA and exponential smoothing.

Each series is aggregated into one row, and each task fits a batch of series at a time. The output
has one row per series and ``step``, with the fitted parameters repeated on every row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.metrics import error_metrics
from panelspark.functions.names import column, alias_columns
from panelspark.functions.series import power_sum
from panelspark.kernels import arima, smoothing
from panelspark.kernels.batching import apply_kernel
from panelspark.operators import splits
from panelspark.operators.index import PanelIndex
from panelspark.operators.panel import ranked, explode_forecast_steps
from panelspark.operators.summary import collect_in_time_order, summarize

# Trend and seasonal component types. The order must match the kernel's integer codes.
FORMS = ("none", "additive", "multiplicative")
MIN_VALUES = 8


@dataclass(frozen=True)
class Arima:
    """ARIMA(p, d, q) model fitted by exact Gaussian maximum likelihood. Includes a constant only if ``d`` is 0."""

    p: int = 1
    d: int = 1
    q: int = 1

    def __post_init__(self) -> None:
        if min(self.p, self.d, self.q) < 0:
            raise ValueError("ARIMA orders must not be negative.")

    def accepts(self, history: Column) -> Column:
        return F.size(history) > self.d

    def fit(self, history: Column, steps: int) -> Column:
        order = (self.p, self.d, self.q)
        return apply_kernel(
            arima.fit_arima,
            arima.ARIMA_SCHEMA,
            history["value"],
            order=order,
            steps=steps,
        )


def _season_positions(history: Column, season_length: int) -> Column:
    return F.transform(
        history["period"], lambda period: F.pmod(period, F.lit(season_length))
    )


def _supports_form(
    history: Column, trend: Column, season: Column, season_length: int
) -> Column:
    """Check whether the given trend and seasonal components can be fitted to a series.

    Multiplicative components require positive values. Seasonality requires at least two cycles of
    observations, with every seasonal position present.
    """
    is_additive = (trend != smoothing.MULTIPLICATIVE) & (
        season != smoothing.MULTIPLICATIVE
    )
    has_all_positions = (
        F.size(F.array_distinct(_season_positions(history, season_length)))
        == season_length
    )
    supports_seasonality = (F.size(history) >= 2 * season_length) & has_all_positions
    return (is_additive | (F.array_min(history["value"]) > 0)) & (
        (season == smoothing.ABSENT) | supports_seasonality
    )


def _fit_smoothing_column(
    history: Column, trend: Column, season: Column, season_length: int, steps: int
) -> Column:
    inputs = history["value"], _season_positions(history, season_length), trend, season
    options = {
        "pooled": smoothing.POOLED_CHUNKS,
        "season_length": season_length,
        "steps": steps,
    }
    return apply_kernel(
        smoothing.fit_smoothing, smoothing.SMOOTHING_SCHEMA, *inputs, **options
    )


@dataclass(frozen=True)
class Smoothing:
    """Undamped Holt-Winters exponential smoothing. ``trend`` and ``season`` must each be one of ``FORMS``.

    An observation's seasonal position is its period modulo ``season_length``, so gaps do not shift it.
    """

    trend: str = "additive"
    season: str = "none"
    season_length: int = 1

    def __post_init__(self) -> None:
        if self.trend not in FORMS or self.season not in FORMS:
            raise ValueError(f"trend and season must each be one of {FORMS}")
        if self.season_length < (1 if self.season == "none" else 2):
            raise ValueError("A season needs a season_length of at least 2.")

    def _codes(self) -> tuple[Column, Column]:
        return F.lit(FORMS.index(self.trend)), F.lit(FORMS.index(self.season))

    def accepts(self, history: Column) -> Column:
        return (F.size(history) > 0) & _supports_form(
            history, *self._codes(), self.season_length
        )

    def fit(self, history: Column, steps: int) -> Column:
        return _fit_smoothing_column(history, *self._codes(), self.season_length, steps)


def _collect_history(index: PanelIndex, value: str, condition: Column) -> Column:
    observation = F.struct(
        *alias_columns(period=F.col(index.period), value=column(value).cast("double"))
    )
    return collect_in_time_order(index, observation, condition).alias("history")


def _build_histories(
    df: DataFrame, index: PanelIndex, value: str, min_values: int
) -> DataFrame:
    has_value = column(value).isNotNull()
    aggregates = alias_columns(
        n=F.count(column(value)),
        last_period=F.max(F.when(has_value, F.col(index.period))),
    )
    return summarize(
        df, index, *aggregates, _collect_history(index, value, has_value)
    ).where(F.col("n") >= min_values)


def _explode_forecasts(
    fitted_df: DataFrame, index: PanelIndex, steps: int
) -> DataFrame:
    steps_df = explode_forecast_steps(
        fitted_df.select("*", "fit.*"), index, steps
    ).drop("history", "fit", "last_period")
    return steps_df.withColumn("forecast", F.element_at("forecast", F.col("step")))


def forecast(
    df: DataFrame,
    index: PanelIndex,
    value: str,
    model: Arima | Smoothing,
    steps: int,
    min_values: int = MIN_VALUES,
) -> DataFrame:
    """Fit ``model`` to each supported series with at least ``min_values`` values and forecast ``steps`` periods."""
    series_df = _build_histories(df, index, value, min_values).where(
        model.accepts(F.col("history"))
    )
    return _explode_forecasts(
        series_df.withColumn("fit", model.fit(F.col("history"), steps)), index, steps
    )


def best_arima_forecast(
    df: DataFrame,
    index: PanelIndex,
    value: str,
    candidates: Sequence[Arima],
    steps: int,
    min_values: int = MIN_VALUES,
) -> DataFrame:
    """Forecast each series using the candidate with the lowest ``aicc`` (AIC corrected for small samples).

    Ties go to the earlier candidate. All candidates must have the same ``d``, because likelihoods are
    not comparable across orders of differencing.
    """
    if len({model.d for model in candidates}) != 1:
        raise ValueError("The candidates must all have the same order of differencing.")
    history, fit = F.col("history"), F.col("fit")
    fits = [
        F.struct(
            *alias_columns(
                p=F.lit(model.p),
                d=F.lit(model.d),
                q=F.lit(model.q),
                fit=model.fit(history, steps),
            )
        )
        for model in candidates
    ]
    series_df = _build_histories(df, index, value, min_values).where(
        candidates[0].accepts(history)
    )
    trials_df = series_df.withColumn("fits", F.array(*fits)).select(
        "*", F.posexplode("fits").alias("place", "candidate")
    )
    n_params = F.col("p") + F.col("q") + F.when(F.col("d") == 0, 2).otherwise(1)
    n_obs = F.col("n") - F.col("d")
    aicc = F.when(
        n_obs > n_params + 1,
        2 * n_params * n_obs / (n_obs - n_params - 1) - 2 * fit["log_likelihood"],
    )
    trials_df = trials_df.select(*series_df.columns, "place", "candidate.*").withColumn(
        "aicc", aicc
    )
    best_df = ranked(
        trials_df, index.keys, [F.asc_nulls_last("aicc"), "place"], top=1
    ).drop("rank", "place")
    return _explode_forecasts(best_df, index, steps)


def best_smoothing_forecast(
    df: DataFrame,
    index: PanelIndex,
    value: str,
    season_length: int,
    held_out: int,
    steps: int,
) -> DataFrame:
    """Forecast each series using the smoothing variant that best predicts its last ``held_out`` values.

    Every supported variant is trained on the earlier values, of which at least two seasons are required.
    The variant with the lowest ``holdout_rmse`` is refitted on the full series; ties go to the simpler one.
    ``variant_rmse`` maps each evaluated variant to its holdout RMSE.
    """
    history = F.col("history")
    trend = F.col("trend")
    season = F.col("season")
    training = F.slice(history, 1, F.size(history) - held_out)
    actual = F.slice(history["value"], -held_out, held_out)
    code_pairs = product(range(len(FORMS)), repeat=2)
    variants = F.array(
        *[
            F.struct(*alias_columns(trend=F.lit(t), season=F.lit(s)))
            for t, s in code_pairs
        ]
    )
    candidates = _build_histories(
        df, index, value, 2 * season_length + held_out
    ).select("*", F.inline(variants))
    candidates = candidates.where(
        _supports_form(history, trend, season, season_length)
        & _supports_form(training, trend, season, season_length)
    )
    trials_df = candidates.withColumn(
        "trial", _fit_smoothing_column(training, trend, season, season_length, held_out)
    )
    errors = F.zip_with(
        actual, "trial.forecast", lambda observed, predicted: observed - predicted
    )
    trials_df = trials_df.withColumn(
        "holdout_rmse", F.sqrt(power_sum(errors, 2) / held_out)
    ).drop("trial")

    form_names = F.lit(list(FORMS))
    rmse_entry = F.struct(
        F.concat_ws("/", form_names[trend], form_names[season]), "holdout_rmse"
    )
    trials_df = index.with_totals(
        trials_df, {"variant_rmse": F.collect_list(rmse_entry)}
    )
    best_df = ranked(
        trials_df, index.keys, [F.asc_nulls_last("holdout_rmse"), season, trend], top=1
    ).drop("rank")
    fitted_df = best_df.withColumn(
        "fit", _fit_smoothing_column(history, trend, season, season_length, steps)
    )
    rmse_by_variant = F.map_from_entries(F.sort_array("variant_rmse"))
    labelled_df = fitted_df.withColumns(
        {
            "trend": form_names[trend],
            "season": form_names[season],
            "variant_rmse": rmse_by_variant,
        }
    )
    return _explode_forecasts(labelled_df, index, steps)


def backtest(
    split_df: DataFrame,
    index: PanelIndex,
    value: str,
    models: Mapping[str, Arima | Smoothing],
    test_periods: int,
) -> DataFrame:
    """Fit each model on the training rows of a ``guarded_holdout`` split and evaluate it on the test rows.

    Returns one row per series, ``model`` and ``step``, with the model's metrics and ``converged`` flag repeated
    on each. Periods must be unique within a series. Only series supported by every model are included.
    """
    history = F.col("history")
    held_out = collect_in_time_order(
        index, F.struct(index.period, column(value).alias("actual")), splits.is_test()
    )
    series_df = summarize(
        split_df,
        index,
        _collect_history(index, value, splits.is_train()),
        held_out.alias("held_out"),
    )
    for model in models.values():
        series_df = series_df.where(model.accepts(history))
    fits = {
        f"_fit_{i}": model.fit(history, test_periods)
        for i, model in enumerate(models.values())
    }
    forecasts = [
        F.struct(
            *alias_columns(
                model=F.lit(name),
                forecast=F.col(fit)["forecast"],
                converged=F.col(fit)["converged"],
            )
        )
        for name, fit in zip(models, fits)
    ]
    fitted_df = series_df.withColumns(fits | {"n_train": F.size(history).cast("long")})
    forecasts_df = fitted_df.withColumn("fits", F.array(*forecasts))
    steps_df = forecasts_df.select("*", F.inline("fits")).select(
        "*", F.posexplode("held_out").alias("slot", "row")
    )
    predicted = F.col("forecast")[F.col("slot")]
    step_struct = F.struct(
        (F.col("slot") + 1).alias("step"), "row.*", predicted.alias("forecast")
    )
    scored_df = steps_df.groupBy(*index.keys, "model", "n_train", "converged").agg(
        F.collect_list(step_struct).alias("steps"),
        *error_metrics(F.col("row.actual"), predicted),
    )
    return scored_df.select(
        *index.keys,
        "model",
        "n_train",
        F.inline("steps"),
        "mae",
        "rmse",
        "r2",
        "converged",
    )


def score_naive_baseline(
    df: DataFrame, index: PanelIndex, value: str, test_periods: int = 3
) -> DataFrame:
    """Compute error metrics for the naive baseline, which predicts the last training value for every test period."""
    test_df = splits.with_last_training_value(
        splits.guarded_holdout(df, index, test_periods), index, value, "predicted"
    )
    return summarize(
        test_df,
        index,
        F.max("predicted").alias("predicted"),
        *error_metrics(column(value), F.col("predicted")),
    )
