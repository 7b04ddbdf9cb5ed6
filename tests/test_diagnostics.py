import math

import numpy as np
import pandas as pd
import pytest

from panelspark import PanelIndex
from panelspark.domain import CANDIDATE_DRIVERS, TOTAL
from panelspark.operators import normality, stationarity
from panelspark.plans import diagnostics
from tests.support import brute_force
from tests.support.frames import assert_same_rows, series_frame
from tests.support.odd_tables import make_valid_rows

VARIABLES = [TOTAL, *CANDIDATE_DRIVERS]


@pytest.fixture(scope="module")
def funds(table):
    return brute_force.funds(table("fund_years"), VARIABLES)


@pytest.fixture(scope="module")
def lines(table):
    return brute_force.valid_ledger_lines(table("ledger_lines"))


def apply_log_transforms(pdf: pd.DataFrame) -> tuple[list[str], pd.DataFrame]:
    log_columns = [
        name
        for name in CANDIDATE_DRIVERS
        if brute_force.shapiro_wilk(pdf[name].to_numpy(float))[1] <= 0.05
    ]
    return log_columns, pdf.assign(
        **{name: np.log1p(pdf[name].where(pdf[name] > -1)) for name in log_columns}
    )


def test_shapiro_wilk_matches_published_example(spark):
    # Weights of eleven men, from Shapiro and Wilk (1965).
    weights_df = series_frame(
        spark, [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    )
    actual = normality.shapiro_wilk(weights_df, PanelIndex(), "value").first()
    assert (actual.w, actual.p_value) == (
        pytest.approx(0.78881, 1e-5),
        pytest.approx(0.006704, 1e-4),
    )
    assert actual.normal is False


def test_normality(result, funds):
    expected = []
    for fund_id, fund_pdf in funds:
        for name in CANDIDATE_DRIVERS:
            w, p = brute_force.shapiro_wilk(fund_pdf[name].to_numpy(float))
            is_normal = None if math.isnan(p) else bool(p > 0.05)
            expected.append(
                {
                    "fund_id": fund_id,
                    "variable": name,
                    "n": len(fund_pdf),
                    "w": w,
                    "p_value": p,
                    "normal": is_normal,
                }
            )
    assert_same_rows(result("normality_test"), expected, ["fund_id", "variable"])


def test_conditional_log(result, funds):
    expected = []
    for _, fund_pdf in funds:
        log_columns, transformed = apply_log_transforms(fund_pdf)
        long_pdf = transformed.melt(
            ["row_id", "fund_id", "year"], list(CANDIDATE_DRIVERS)
        )
        expected.append(
            long_pdf.assign(
                feature=long_pdf.variable.replace(
                    {name: f"log_{name}" for name in log_columns}
                )
            )
        )
    assert_same_rows(
        result("conditional_log"), pd.concat(expected), ["row_id", "variable"]
    )


def test_always_log_forces_log_transform(spark, tables_of):
    input_dir = tables_of(fund_years=make_valid_rows(1, [2020, 2021]))
    features = (
        diagnostics.conditional_log(spark, input_dir, always_log=["insured"])
        .toPandas()
        .feature
    )
    assert {name for name in features if name.startswith("log_")} == {"log_insured"}


@pytest.mark.parametrize(
    ("job", "test", "accepts"),
    [
        ("adf_test", brute_force.adf, lambda p: p < 0.05),
        ("kpss_test", brute_force.kpss, lambda p: p > 0.05),
    ],
)
def test_adf_and_kpss_match_reference(result, lines, job, test, accepts):
    expected = []
    for keys, totals in brute_force.ledger_series(lines, ["fund_id"]):
        lags, statistic, p = test(totals.to_numpy(float))
        is_stationary = None if math.isnan(p) else bool(accepts(p))
        expected.append(
            keys
            | {
                "n": len(totals),
                "lags": lags,
                "statistic": statistic,
                "p_value": p,
                "stationary": is_stationary,
            }
        )
    assert_same_rows(result(job), expected, ["fund_id"])


def test_dickey_fuller_with_fixed_lags(spark):
    y = np.random.default_rng(1).normal(size=40)
    coefficients, std_errors, _ = brute_force.ols(
        np.diff(y)[1:], np.column_stack([y[1:-1], np.diff(y)[:-1]])
    )
    actual = stationarity.dickey_fuller(
        series_frame(spark, y), PanelIndex(), "value", lags=1
    ).first()
    assert (actual.lags, actual.statistic, actual.stationary) == (
        1,
        pytest.approx(coefficients[1] / std_errors[1]),
        True,
    )


def test_stationarity_report(spark, data_dir, funds, tmp_path):
    expected = []
    for fund_id, fund_pdf in funds:
        log_columns, transformed = apply_log_transforms(fund_pdf)
        transformed = transformed.dropna(subset=VARIABLES)
        for name in VARIABLES if len(fund_pdf) >= 3 else []:
            adf_p, kpss_p = (
                test(transformed[name].to_numpy(float))[2]
                for test in (brute_force.adf, brute_force.kpss)
            )
            verdict = ["I(1)", "ambiguous", "I(0)"][
                int(adf_p < 0.05) + int(kpss_p > 0.05)
            ]
            expected.append(
                {
                    "fund_id": fund_id,
                    "variable": name,
                    "logged": name in log_columns,
                    "n": len(transformed),
                }
                | {
                    "adf_p": adf_p,
                    "kpss_p": kpss_p,
                    "verdict": None if math.isnan(adf_p + kpss_p) else verdict,
                }
            )
    assert_same_rows(
        diagnostics.stationarity_report(spark, data_dir, str(tmp_path)),
        expected,
        ["fund_id", "variable"],
    )
    assert {"w", "p_value", "logged"} <= set(
        pd.read_parquet(tmp_path / "normality").columns
    )
    assert {"adf_statistic", "kpss_statistic", "verdict"} <= set(
        pd.read_parquet(tmp_path / "stationarity").columns
    )


def test_integration_order(result, lines):
    expected = []
    for keys, totals in brute_force.ledger_series(lines, ["fund_id", "category"]):
        for diff_order in range(3 if len(totals) >= 8 else 0):
            values = np.diff(totals.to_numpy(), diff_order).astype(float)
            adf_p = brute_force.adf(values)[2]
            kpss_p = brute_force.kpss(values)[2]
            is_stationary = np.ptp(values) == 0 or (adf_p < 0.05 and kpss_p > 0.05)
            if is_stationary or diff_order == 2:
                stats = {
                    "differences": diff_order if is_stationary else None,
                    "adf_p": adf_p,
                    "kpss_p": kpss_p,
                }
                expected.append(keys | {"n": len(totals)} | stats)
                break
    assert_same_rows(result("integration_order"), expected, ["fund_id", "category"])
