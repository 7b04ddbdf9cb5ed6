"""Validate the ARIMAX model against a reference built on the dense covariance matrix of its MA(1) component."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from panelspark import PanelIndex
from panelspark.domain import KEY_DRIVERS, TOTAL
from panelspark.kernels import arimax, optimize
from panelspark.operators.conditional_forecasting import fit_arimax
from panelspark.plans import projections
from tests.support import brute_force
from tests.support.frames import assert_same_rows, to_pandas
from tests.support.odd_tables import make_valid_rows

DRIVERS = list(KEY_DRIVERS)
SLOPE_COLUMNS = [f"b_{name}" for name in DRIVERS]


@pytest.fixture(scope="module")
def funds(table):
    return {
        fund_id: rows
        for fund_id, rows in brute_force.funds(table("fund_years"), [TOTAL, *DRIVERS])
        if len(rows) >= 8
    }


@pytest.fixture(scope="module")
def fits(result, funds):
    """Return the input rows, forecast rows and model parameters for each successfully fitted fund."""
    fitted = result("arimax_forecast").query("status == 'ok'").sort_values("step")
    return [
        (funds[fund_id], forecast, forecast.iloc[0])
        for fund_id, forecast in fitted.groupby("fund_id")
    ]


def moving_average_covariance(theta: float, size: int) -> np.ndarray:
    return (1 + theta**2) * np.eye(size) + theta * (
        np.eye(size, k=1) + np.eye(size, k=-1)
    )


def whiten(levels: np.ndarray, phi: float, theta: float) -> tuple[np.ndarray, float]:
    """Return the whitened innovations of a series or matrix of levels and the MA(1) covariance log determinant."""
    diffs = np.diff(levels, axis=0)
    cholesky_factor = np.linalg.cholesky(
        moving_average_covariance(theta, len(diffs) - 1)
    )
    return (
        np.linalg.solve(cholesky_factor, diffs[1:] - phi * diffs[:-1]),
        2 * np.log(np.diag(cholesky_factor)).sum(),
    )


def regression_errors(rows: pd.DataFrame, fit: pd.Series) -> np.ndarray:
    return rows[TOTAL].to_numpy() - rows[DRIVERS].to_numpy() @ fit[
        SLOPE_COLUMNS
    ].to_numpy(float)


def test_projects_drivers_for_all_eligible_funds_with_low_fit_failure_rate(
    result, funds
):
    forecast = result("arimax_forecast")
    expected = [
        {"fund_id": fund_id, "step": step, "year": rows.year.max() + step}
        | {
            name: rows[name].iloc[-1]
            * (1 + brute_force.mean_growth(rows[name])) ** step
            for name in DRIVERS
        }
        for fund_id, rows in funds.items()
        for step in range(1, 7)
    ]
    assert_same_rows(forecast, expected, ["fund_id", "step"])
    failed = forecast.status == "failed"
    estimates = forecast[
        ["forecast", "lower", "upper", *SLOPE_COLUMNS, "phi", "theta", "sigma2"]
    ]
    assert failed.mean() <= 0.1
    assert (
        estimates[failed].isna().all().all()
        and np.isfinite(estimates[~failed]).all().all()
    )


def test_forecast_matches_conditional_distribution(fits):
    for rows, forecast, fit in fits:
        errors = regression_errors(rows, fit)
        diffs = np.diff(errors)
        observed_ma = diffs[1:] - fit.phi * diffs[:-1]
        m = len(diffs) - 1
        cov = moving_average_covariance(fit.theta, m + 6)
        weights = np.linalg.solve(cov[:m, :m], cov[:m, m:]).T
        to_levels = np.tril(np.ones((6, 6))) @ np.linalg.inv(
            np.eye(6) - fit.phi * np.eye(6, k=-1)
        )
        shift = to_levels @ (weights @ observed_ma + fit.phi * diffs[-1] * np.eye(6)[0])
        mean = (
            forecast[DRIVERS].to_numpy() @ fit[SLOPE_COLUMNS].to_numpy(float)
            + errors[-1]
            + shift
        )
        half_width = 1.959964 * np.sqrt(
            fit.sigma2
            * np.diag(to_levels @ (cov[m:, m:] - weights @ cov[:m, m:]) @ to_levels.T)
        )
        np.testing.assert_allclose(
            forecast[["forecast", "lower", "upper"]].T,
            [mean, mean - half_width, mean + half_width],
            rtol=1e-6,
        )


def test_fitted_likelihood_is_no_worse_than_grid_search(fits):
    log_likelihood_gaps = []
    for rows, _, fit in fits:
        innovations, log_determinant = whiten(
            regression_errors(rows, fit), fit.phi, fit.theta
        )
        assert fit.sigma2 == pytest.approx((innovations**2).mean(), rel=1e-6)
        deviances = []
        for phi, theta in itertools.product(
            np.linspace(-1.5, 1.5, 16), np.linspace(-1.2, 1.2, 13)
        ):
            whitened, grid_log_determinant = whiten(
                rows[[TOTAL, *DRIVERS]].to_numpy(), phi, theta
            )
            resid = (
                whitened[:, 0]
                - whitened[:, 1:]
                @ np.linalg.lstsq(whitened[:, 1:], whitened[:, 0], rcond=1e-10)[0]
            )
            deviances.append(
                len(innovations) * math.log((resid**2).mean()) + grid_log_determinant
            )
        log_likelihood_gaps.append(
            (len(innovations) * math.log(fit.sigma2) + log_determinant - min(deviances))
            / 2
        )
    assert max(log_likelihood_gaps) < 0.05


def test_most_one_step_forecasts_are_close_to_last_observed_total(fits):
    is_close = [
        fit.forecast == pytest.approx(rows[TOTAL].iloc[-1], rel=0.1)
        for rows, _, fit in fits
    ]
    assert np.mean(is_close) > 0.6


def test_residual_diagnostics(result, funds, fits):
    diagnostics = result("forecast_residual_diagnostics")
    expected = []
    errors_by_fund = dict(zip(diagnostics.fund_id, diagnostics.errors))
    for rows, _, fit in fits:
        errors = whiten(regression_errors(rows, fit), fit.phi, fit.theta)[
            0
        ] / math.sqrt(fit.sigma2)
        np.testing.assert_allclose(errors_by_fund[fit.fund_id], errors, atol=1e-6)
        errors = np.array(errors_by_fund[fit.fund_id])
        m = len(errors)
        h = round(len(errors) / 3)
        centred = errors - errors.mean()
        q = (
            m
            * (m + 2)
            * (centred[1:] @ centred[:-1] / (centred @ centred)) ** 2
            / (m - 1)
        )
        first_sse = errors[:h] @ errors[:h]
        last_sse = errors[-h:] @ errors[-h:]
        ratio = last_sse / first_sse if first_sse else math.nan
        jarque_bera = brute_force.shape(errors)[2]
        tail_prob = brute_force.f_tail(ratio, h, h)
        expected.append(
            {
                "fund_id": fit.fund_id,
                "ljung_box": q,
                "ljung_box_p": math.erfc(math.sqrt(q / 2)),
            }
            | {
                "variance_ratio": ratio,
                "variance_ratio_p": 2 * min(tail_prob, 1 - tail_prob),
            }
            | {"jarque_bera": jarque_bera, "jarque_bera_p": math.exp(-jarque_bera / 2)}
        )
    row_counts = pd.DataFrame(
        {"fund_id": fund_id, "n_rows": len(rows)} for fund_id, rows in funds.items()
    )
    assert_same_rows(
        diagnostics, row_counts.merge(pd.DataFrame(expected), how="left"), ["fund_id"]
    )


def test_coefficient_tests_match_forecast_model(result, fits):
    coefs = result("arimax_coefficient_tests").query("status == 'ok'")
    terms = dict(
        zip(
            [*DRIVERS, "phi", "theta", "sigma2"],
            [*SLOPE_COLUMNS, "phi", "theta", "sigma2"],
        )
    )
    expected = []
    for rows, _, fit in fits:
        m = len(rows) - 2
        log_determinant = whiten(regression_errors(rows, fit), fit.phi, fit.theta)[1]
        deviance = m * (math.log(2 * math.pi * fit.sigma2) + 1) + log_determinant
        criteria = {
            "log_likelihood": -deviance / 2,
            "aic": deviance + 12,
            "bic": deviance + 6 * math.log(m),
        }
        expected += [
            {"fund_id": fit.fund_id, "term": term, "estimate": fit[column]} | criteria
            for term, column in terms.items()
        ]
    assert_same_rows(coefs, expected, ["fund_id", "term"])
    on_bound = coefs.on_bound.astype(bool)
    assert (
        on_bound.any()
        and (
            on_bound == ((coefs.term == "theta") & (coefs.estimate.abs() > 0.99))
        ).all()
    )
    assert (
        coefs.p_value[on_bound].isna().all()
        and coefs.std_error[~on_bound].notna().mean() > 0.9
    )
    full_rank = (
        coefs[~on_bound]
        .groupby("fund_id")
        .filter(lambda group: group.std_error.notna().all())
    )
    two_sided_p = [
        brute_force.f_tail(t * t, 1, n - 7)
        for t, n in zip(full_rank.t_value, full_rank.n_rows)
    ]
    np.testing.assert_allclose(full_rank.p_value, two_sided_p, atol=1e-7)


@pytest.mark.parametrize("n_rows", [14, 20])
def test_short_series_have_low_false_positive_rate_and_detect_strong_driver(
    spark, n_rows
):
    random_walks = np.random.default_rng(n_rows).normal(size=(400, n_rows, 4)).cumsum(1)
    rows = pd.DataFrame(random_walks.reshape(-1, 4), columns=["strong", "a", "b", "y"])
    rows = rows.assign(
        series=rows.index // n_rows,
        year=rows.index % n_rows,
        y=rows.y + 4 * rows.strong,
    )
    models = fit_arimax(
        spark.createDataFrame(rows),
        PanelIndex(("series",)),
        ["strong", "a", "b"],
        "y",
        inference=True,
    )
    coefs = to_pandas(models.coefficient_tests())
    rejection_rate = (coefs.p_value < 0.05).groupby(coefs.term).mean()
    assert (
        rejection_rate["strong"] > 0.9
        and rejection_rate[["a", "b", "phi", "theta"]].max() <= 0.1
    )


def test_unconverged_fit_is_treated_as_failed(monkeypatch):
    monkeypatch.setattr(optimize, "MAX_STEPS", 0)
    random_walks = np.random.default_rng(0).normal(size=(3, 14, 2)).cumsum(1)
    assert np.isnan(arimax.fit_arimax(random_walks, inference=False)["sigma2"]).all()


def test_confidence_intervals_cover_true_parameters_of_simulated_series(spark):
    rng, rows = np.random.default_rng(3), []
    for series_id in range(200):
        x = rng.normal(size=150).cumsum()
        innovations = rng.normal(0, 2, 151)
        diff = 0.0
        error = 0.0
        for t in range(150):
            diff = 0.5 * diff + innovations[t + 1] + 0.3 * innovations[t]
            error += diff
            rows.append(
                {"series": series_id, "year": t, "x": x[t], "y": 7 * x[t] + error}
            )
    panel = spark.createDataFrame(pd.DataFrame(rows))
    coefs = to_pandas(
        fit_arimax(
            panel, PanelIndex(("series",)), ["x"], "y", inference=True
        ).coefficient_tests()
    )
    true_params = coefs.term.map({"x": 7, "phi": 0.5, "theta": 0.3, "sigma2": 4})
    assert (
        true_params.between(coefs.ci_low, coefs.ci_high)
        .groupby(coefs.term)
        .mean()
        .between(0.88, 0.99)
        .all()
    )


def test_backtest_scores_forecast_against_holdout_rows(spark, tables_of):
    rows = make_valid_rows(1, [*range(2000, 2016), 2018])
    forecast = to_pandas(
        projections.arimax_forecast(spark, tables_of(fund_years=rows[:-3]))
    )
    holdout = pd.DataFrame(rows[-3:])[["year", TOTAL]].merge(forecast)
    expected = brute_force.regression_metrics(holdout[TOTAL], holdout.forecast) | {
        "n_test": 3,
        "coverage": holdout[TOTAL].between(holdout.lower, holdout.upper).mean(),
        "baseline_rmse": brute_force.regression_metrics(
            holdout[TOTAL], rows[-4][TOTAL]
        )["rmse"],
    }
    input_dir = tables_of(fund_years=rows + make_valid_rows(2, range(2000, 2010)))
    assert_same_rows(
        projections.arimax_backtest(spark, input_dir).where("status = 'ok'"), [expected]
    )


def test_backtest_handles_year_gaps_and_reports_status_for_every_fund(spark, tables_of):
    rows = make_valid_rows(1, [*range(1990, 2002), 2023, 2024, 2025]) + make_valid_rows(
        2, range(2000, 2010)
    )
    rows += [
        row | {TOTAL: value}
        for fund, value in ((3, 5.0), (4, None))
        for row in make_valid_rows(fund, range(15))
    ]
    expected = {
        "fund_id": [1, 2, 3, 4],
        "status": ["ok", "too_short", "failed", "too_short"],
    }
    backtest_df = projections.arimax_backtest(spark, tables_of(fund_years=rows))
    assert_same_rows(backtest_df, expected | {"n_test": [3, None, None, None]})


def test_forecast_validates_horizon_and_rejects_short_series(
    spark, tables_of, tmp_path
):
    input_dir = tables_of(
        fund_years=make_valid_rows(1, range(2000, 2007))
        + make_valid_rows(2, range(2000, 2015))
    )
    for steps in (0, 21):
        with pytest.raises(ValueError, match="horizon"):
            projections.arimax_forecast(spark, input_dir, steps=steps)
    forecast = projections.arimax_forecast(spark, input_dir, str(tmp_path), steps=20)
    assert_same_rows(
        forecast, [{"fund_id": 2, "year": year} for year in range(2015, 2035)]
    )
    assert_same_rows(
        pd.read_parquet(tmp_path / "refused_funds"),
        [{"fund_id": 1, "n_rows": 7, "reason": "too_short"}],
    )
    assert_same_rows(
        pd.read_parquet(tmp_path / "parameters"),
        [{"fund_id": 2, "n_rows": 15, "status": "ok"}],
    )
