"""Check forecasts against reference implementations: dense covariance matrices, direct recursions and grid search."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from panelspark import PanelIndex
from panelspark.kernels import smoothing
from panelspark.operators import forecasting
from panelspark.operators.forecasting import Arima, Smoothing
from panelspark.plans import forecasts
from tests.support import brute_force
from tests.support.frames import assert_same_rows, series_frame, to_pandas
from tests.support.odd_tables import line

PARAMETER_GRID = np.arange(11) / 10


@pytest.fixture(scope="module")
def lines(table):
    return brute_force.valid_ledger_lines(table("ledger_lines"))


@pytest.fixture(scope="module")
def monthly(lines):
    monthly_lines = lines[lines.month.between(1, 12)]
    return monthly_lines.assign(
        period=(12 * monthly_lines.year + monthly_lines.month - 1).astype(int)
    )


def iter_fitted_series(fits: pd.DataFrame, series, keys: list[str], steps: int):
    """Assert that exactly the expected series were forecast, then yield each one with its forecast rows."""
    expected_series = {tuple(ids.values()): totals for ids, totals in series}
    groups = dict(list(fits.sort_values("step").groupby(keys)))
    assert set(groups) == set(expected_series)
    for key, rows in groups.items():
        assert list(rows.step) == list(range(1, steps + 1)) and set(rows.n) == {
            len(expected_series[key])
        }
        yield expected_series[key], rows


def arma_covariance(phi, theta, size: int) -> np.ndarray:
    phi = np.asarray(phi)[..., None, None]
    theta = np.asarray(theta)[..., None, None]
    lag = np.abs(np.subtract.outer(np.arange(size), np.arange(size)))
    off_diagonal = (1 + phi * theta) * (phi + theta) * phi ** np.maximum(lag - 1, 0)
    return np.where(lag == 0, 1 + 2 * phi * theta + theta**2, off_diagonal) / (
        1 - phi**2
    )


def arma_fit(diffs: np.ndarray, phi, theta):
    """Return the maximum likelihood innovation variance and the corresponding log likelihood."""
    n = len(diffs)
    cov = arma_covariance(phi, theta, len(diffs))
    sigma2 = np.linalg.solve(cov, diffs) @ diffs / n
    return (
        sigma2,
        -n / 2 * (np.log(2 * math.pi * sigma2) + 1) - np.linalg.slogdet(cov)[1] / 2,
    )


def test_arima(result, lines):
    series = [
        pair
        for pair in brute_force.ledger_series(lines, ["fund_id"])
        if len(pair[1]) >= 8
    ]
    grid = np.meshgrid(np.linspace(-0.9, 0.9, 19), np.linspace(-0.9, 0.9, 19))
    for totals, rows in iter_fitted_series(
        result("arima_forecast"), series, ["fund_id"], 6
    ):
        y, fit = totals.to_numpy(float), rows.iloc[0]
        diffs, n = np.diff(y), len(y) - 1
        assert (rows.year == totals.index[-1] + rows.step).all()
        if not diffs.any():
            assert (rows.forecast == y[0]).all() and fit[
                ["phi", "theta", "sigma2", "log_likelihood"]
            ].isna().all()
            continue
        assert max(abs(fit.phi), abs(fit.theta)) < 1
        np.testing.assert_allclose(
            [fit.sigma2, fit.log_likelihood],
            arma_fit(diffs, fit.phi, fit.theta),
            rtol=1e-7,
        )
        assert fit.log_likelihood >= arma_fit(diffs, *grid)[1].max() - 1e-7
        cov = arma_covariance(fit.phi, fit.theta, n + 6)
        expected = y[-1] + (cov[n:, :n] @ np.linalg.solve(cov[:n, :n], diffs)).cumsum()
        np.testing.assert_allclose(rows.forecast, expected, rtol=1e-7)


def test_selected_order_aicc_is_no_worse_than_random_walk_or_default(result, lines):
    series = [
        pair
        for pair in brute_force.ledger_series(lines, ["fund_id"])
        if len(pair[1]) >= 8
    ]
    default_fits = dict(
        list(result("arima_forecast").sort_values("step").groupby("fund_id"))
    )
    for totals, rows in iter_fitted_series(
        result("arima_order_selection"), series, ["fund_id"], 6
    ):
        diffs = np.diff(totals.to_numpy(float))
        fit = rows.iloc[0]
        default_fit = default_fits[fit.fund_id]
        n = len(diffs)
        expected_by_order = {
            (0, 0): float(totals.iloc[-1]),
            (1, 1): default_fit.forecast,
        }
        assert (len(fit.ar), len(fit.ma)) == (fit.p, fit.q) and np.isfinite(
            rows.forecast
        ).all()
        np.testing.assert_allclose(
            rows.forecast, expected_by_order.get((fit.p, fit.q), rows.forecast)
        )
        if diffs.any():
            random_walk_aicc = 2 * n / (n - 2) - 2 * arma_fit(diffs, 0.0, 0.0)[1]
            assert (
                fit.aicc
                <= min(
                    random_walk_aicc,
                    6 * n / (n - 4) - 2 * default_fit.log_likelihood.iloc[0],
                )
                + 1e-6
            )


def single_forecast(spark, values, model, steps: int) -> pd.DataFrame:
    return to_pandas(
        forecasting.forecast(
            series_frame(spark, values), PanelIndex(), "value", model, steps
        ).orderBy("step")
    )


@pytest.mark.parametrize(
    ("model", "expected"),
    [
        (Arima(0, 0, 0), [3.875, 3.875]),
        (Arima(0, 1, 0), [6, 6]),
        (Arima(0, 2, 0), [10, 14]),
    ],
)
def test_arima_matches_closed_form_forecasts(spark, model, expected):
    np.testing.assert_allclose(
        single_forecast(spark, [3, 1, 4, 1, 5, 9, 2, 6], model, 2).forecast, expected
    )


def test_arima_recovers_simulated_parameters(spark):
    shocks = np.random.default_rng(5).normal(size=3000)
    y = np.zeros(3000)
    for t in range(2, len(y)):
        y[t] = 0.6 * y[t - 1] - 0.4 * y[t - 2] + shocks[t] + 0.5 * shocks[t - 1]
    rows = single_forecast(spark, y + 50, Arima(2, 0, 1), 40)
    fit = rows.iloc[-1]
    np.testing.assert_allclose(
        [*fit.ar, *fit.ma, fit.constant, fit.sigma2], [0.6, -0.4, 0.5, 50, 1], atol=0.08
    )
    assert fit.forecast == pytest.approx(fit.constant)


def exponential_smoothing(y, season_indices, alpha, beta, gamma, states):
    """Return one-step errors and the final level, trend and seasonals. Extra axes of ``states`` are broadcast."""
    level, trend, *seasonals = states
    errors = []
    for value, season_index in zip(y, season_indices):
        error = value - level - trend - seasonals[season_index]
        level = level + trend + alpha * error
        trend = trend + alpha * beta * error
        seasonals[season_index] = seasonals[season_index] + gamma * error
        errors.append(error)
    return np.array(errors), level, trend, np.array(seasonals)


def min_sse(y, season_indices, alpha, beta) -> float:
    """Return the minimum SSE over all initial states, using least squares since the errors are linear in them."""
    n_states = max(season_indices) + 3
    base_errors = exponential_smoothing(
        y, season_indices, alpha, beta, 0, np.zeros(n_states)
    )[0]
    jacobian = exponential_smoothing(
        0 * y, season_indices, alpha, beta, 0, np.eye(n_states)
    )[0]
    return (
        (
            base_errors
            - jacobian @ np.linalg.lstsq(jacobian, base_errors, rcond=1e-10)[0]
        )
        ** 2
    ).sum()


def test_holt(result, lines):
    series = [
        pair
        for pair in brute_force.ledger_series(lines, ["fund_id", "category"])
        if len(pair[1]) >= 8
    ]
    fits = result("holt_forecast")
    assert (
        fits.notna().all().all()
        and fits.alpha.between(0, 1).all()
        and fits.beta.between(0, 1).all()
    )
    for totals, rows in iter_fitted_series(fits, series, ["fund_id", "category"], 6):
        y, season_indices, fit = totals.to_numpy(float), [0] * len(totals), rows.iloc[0]
        errors, level, trend, _ = exponential_smoothing(
            y, season_indices, fit.alpha, fit.beta, 0, [fit.level0, fit.trend0, 0]
        )
        assert (rows.year == totals.index[-1] + rows.step).all()
        np.testing.assert_allclose(
            [fit.sse, *rows.forecast],
            [errors @ errors, *(level + rows.step * trend)],
            atol=1e-6,
        )
        best_grid_sse = min(
            min_sse(y, season_indices, alpha, beta)
            for beta, alpha in itertools.combinations_with_replacement(
                PARAMETER_GRID, 2
            )
        )
        assert fit.sse <= best_grid_sse * (1 + 1e-6) + 1e-3


def test_seasonal(result, monthly):
    series = brute_force.ledger_series(monthly, ["fund_id"], "period")
    series = [
        (ids, totals)
        for ids, totals in series
        if len(totals) >= 24 and len(set(totals.index % 12)) == 12
    ]
    fits = result("seasonal_forecast")
    assert (
        fits.notna().all().all()
        and fits[["alpha", "beta", "gamma"]].stack().between(0, 1).all()
    )
    for totals, rows in iter_fitted_series(fits, series, ["fund_id"], 12):
        y, season_indices, fit = (
            totals.to_numpy(float),
            list(totals.index % 12),
            rows.iloc[0],
        )
        errors, level, trend, seasonals = exponential_smoothing(
            y, season_indices, fit.alpha, fit.beta, fit.gamma, fit.states
        )
        assert (12 * rows.year + rows.month - 1 == totals.index[-1] + rows.step).all()
        expected = level + rows.step * trend + seasonals[rows.month - 1]
        np.testing.assert_allclose(
            [fit.sse, *rows.forecast], [errors @ errors, *expected], atol=1e-6
        )
        assert (
            fit.sse
            <= min(min_sse(y, season_indices, alpha, 0) for alpha in PARAMETER_GRID)
            * (1 + 1e-6)
            + 1e-3
        )


def make_noiseless_series(trend: str, season: str, length: int) -> np.ndarray:
    t = np.arange(length)
    base = {
        "none": np.full(length, 100.0),
        "additive": 100.0 + 4 * t,
        "multiplicative": 100 * 1.03**t,
    }[trend]
    seasonal = np.array([0.2, -0.1, -0.3, 0.2])[t % 4]
    return {
        "none": base,
        "additive": base + 100 * seasonal,
        "multiplicative": base * (1 + seasonal),
    }[season]


@pytest.mark.parametrize(
    ("trend", "season"), list(itertools.product(forecasting.FORMS, repeat=2))
)
def test_smoothing_variants_extrapolate_noiseless_series(spark, trend, season):
    series = make_noiseless_series(trend, season, 46)
    rows = single_forecast(spark, series[:40], Smoothing(trend, season, 4), 6)
    np.testing.assert_allclose(rows.forecast, series[40:], rtol=1e-5)


def test_analytic_jacobian_matches_central_differences_for_all_variants():
    rng = np.random.default_rng(0)
    variants = np.array(list(itertools.product(range(3), repeat=2))).T
    y = rng.uniform(0.5, 1, (9, 30))
    season_indices = rng.integers(4, size=(9, 30))
    row_indices = np.arange(9)
    y[::2, 22:] = np.nan
    is_multiplicative = (
        np.column_stack([variants[0], *[variants[1]] * 4]) == smoothing.MULTIPLICATIVE
    )
    params = np.column_stack(
        [rng.uniform(0.2, 0.8, (9, 4)), is_multiplicative + rng.normal(0, 0.02, (9, 5))]
    )[:, None]
    objective = smoothing._SmoothingResiduals(
        y, smoothing._seasonal_source_indices(season_indices, 4), *variants
    )
    forward, backward, center = (
        objective.residuals(params + 1e-6 * sign * np.eye(9), row_indices)
        for sign in (1, -1, 0)
    )
    residuals, jacobian = objective.linearized(params, row_indices)
    np.testing.assert_allclose(residuals, center[:, :1])
    np.testing.assert_allclose(jacobian[:, 0], (forward - backward) / 2e-6, atol=1e-6)


def test_smoothing_selection_recovers_generating_variant(spark):
    variants = list(itertools.product(forecasting.FORMS[1:], repeat=2))
    rows = [
        ("/".join(variant), t, float(value))
        for variant in variants
        for t, value in enumerate(make_noiseless_series(*variant, 48))
    ]
    panel_df = spark.createDataFrame(rows, "made_by string, year int, value double")
    selected_df = forecasting.best_smoothing_forecast(
        panel_df, PanelIndex(("made_by",)), "value", 4, held_out=8, steps=1
    )
    assert_same_rows(
        selected_df,
        [
            {"made_by": "/".join(variant), "trend": variant[0], "season": variant[1]}
            for variant in variants
        ],
    )


def test_smoothing_selection_evaluates_eligible_variants_per_fund(result, monthly):
    series = [
        pair
        for pair in brute_force.ledger_series(monthly, ["fund_id"], "period")
        if len(pair[1]) >= 48
    ]
    for totals, rows in iter_fitted_series(
        result("smoothing_variant_selection"), series, ["fund_id"], 12
    ):
        fit = rows.iloc[0]
        rmse_by_variant = dict(rows.variant_rmse.iloc[0])
        n_trends = 3 if totals.min() > 0 else 2
        assert len(rmse_by_variant) == n_trends * (
            n_trends if len(set(totals.index[:-24] % 12)) == 12 else 1
        )
        assert (
            fit.holdout_rmse
            == rmse_by_variant[f"{fit.trend}/{fit.season}"]
            == min(rmse_by_variant.values())
        )
        assert np.isfinite(rows.forecast).all()


def test_backtest(spark, data_dir, lines, tmp_path):
    backtest_pdf = to_pandas(
        forecasts.forecast_backtest(spark, data_dir, str(tmp_path))
    ).sort_values("step")
    series = list(brute_force.ledger_series(lines, ["fund_id"]))
    predicted = {
        key: rows.forecast.to_numpy()
        for key, rows in backtest_pdf.groupby(["fund_id", "model"])
    }
    expected = [
        ids
        | {
            "model": model,
            "step": step,
            "year": year,
            "n_train": len(totals) - 3,
            "actual": actual,
        }
        | brute_force.regression_metrics(
            totals.iloc[-3:], predicted[ids["fund_id"], model]
        )
        for ids, totals in series
        if len(totals) > 5
        for model in ("ARIMA", "ETS")
        for step, (year, actual) in enumerate(totals.iloc[-3:].items(), 1)
    ]
    assert np.isfinite(backtest_pdf.forecast).all()
    assert_same_rows(backtest_pdf, expected, ["fund_id", "model", "step"])
    expected_rejected = [
        ids | {"n_years": len(totals)} for ids, totals in series if len(totals) <= 5
    ]
    assert_same_rows(pd.read_parquet(tmp_path / "refused_funds"), expected_rejected)


def test_backtest_does_not_leak_holdout_years(spark, tables_of):
    history = [
        line(1, 2000 + t, amount)
        for t, amount in enumerate(np.random.default_rng(2).uniform(1, 9, 15).cumsum())
    ]
    backtest_df = forecasts.forecast_backtest(spark, tables_of(ledger_lines=history))
    for model, job in {
        "ARIMA": forecasts.arima_forecast,
        "ETS": forecasts.holt_forecast,
    }.items():
        expected_df = job(spark, tables_of(ledger_lines=history[:-3]), steps=3).select(
            "year", "forecast"
        )
        assert_same_rows(backtest_df.where(backtest_df.model == model), expected_df)


def test_batching_slow_fits_across_chunks_saves_iterations_without_changing_results(
    monkeypatch,
):
    rng = np.random.default_rng(5)
    batch_sizes = []
    linearized = smoothing._SmoothingResiduals.linearized
    y = 50 + rng.normal(size=(45, 24)).cumsum(1)
    season_indices = np.tile(np.arange(24) % 4, (45, 1))
    inputs = y, season_indices, np.arange(45) % 3, np.arange(45) // 3 % 3
    monkeypatch.setattr(
        smoothing._SmoothingResiduals,
        "linearized",
        lambda *args: batch_sizes.append(len(args[2])) or linearized(*args),
    )
    monkeypatch.setattr(smoothing, "chunk_rows", lambda length: 9)

    def fit(row_slice: slice) -> dict[str, np.ndarray]:
        with np.errstate(all="ignore"):
            return smoothing.fit_smoothing(
                *(values[row_slice] for values in inputs), season_length=4, steps=3
            )

    chunk_fits = [fit(slice(start, start + 9)) for start in range(0, 45, 9)]
    separate_iterations = len(batch_sizes)
    for name, values in fit(slice(None)).items():
        np.testing.assert_allclose(
            values,
            np.concatenate([chunk[name] for chunk in chunk_fits]),
            rtol=1e-6,
            atol=1e-6,
        )
    assert (
        max(batch_sizes) == 9
        and len(batch_sizes) - separate_iterations < separate_iterations
    )
