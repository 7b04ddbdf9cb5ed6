"""Single-series reference implementations that follow the definitions and share no code with the library."""

import itertools
import math
import re
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa

NORMAL = NormalDist()
_QUADRATURE = np.polynomial.legendre.leggauss(120)


def number(cell) -> float:
    if isinstance(cell, str) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell.strip()
    ):
        cell = float(cell)
    return cell if isinstance(cell, float) and math.isfinite(cell) else math.nan


def whole(cell) -> float:
    return (
        number(cell)
        if number(cell) % 1 == 0 and abs(number(cell)) < 2**31
        else math.nan
    )


def normal_cdf(z: float) -> float:
    return math.erfc(-z / math.sqrt(2)) / 2


def clean_rows(table: pa.Table, required_columns=()) -> pd.DataFrame:
    """Return rows with a year and finite values in ``required_columns``, in chronological order."""
    pdf = (
        table.to_pandas()
        .replace([np.inf, -np.inf], np.nan)
        .dropna(subset=["year", *required_columns])
    )
    return pdf.sort_values(["year", "row_id"])


def funds(table: pa.Table, required_columns=()):
    return clean_rows(table, required_columns).groupby("fund_id")


def valid_ledger_lines(table: pa.Table) -> pd.DataFrame:
    lines = table.to_pandas().dropna(subset=["year", "amount"])
    return lines.assign(
        category=lines.category.str.strip(" ").str.lower(), year=lines.year.astype(int)
    )


def ledger_series(lines: pd.DataFrame, keys: list[str], period: str = "year"):
    """Yield each group's key values as a dict, paired with its exact totals by period."""
    totals = lines.groupby([*keys, period]).amount.sum().reset_index()
    for key_values, rows in totals.groupby(keys):
        yield dict(zip(keys, key_values)), rows.set_index(period).amount


def unexplained(y: np.ndarray, x: np.ndarray, intercept: bool = True) -> float:
    """Return ``1 - R²`` for ``y`` regressed on ``x``, or 0 if ``y`` is constant and an intercept is fitted."""
    if intercept:
        if np.ptp(y) == 0:
            return 0.0
        y = y - y.mean()
        x = (x - x.mean(0))[:, np.ptp(x, axis=0) > 0]
    x = x[:, x.any(0)]
    x = x / np.linalg.norm(x, axis=0)
    residual = y - x @ np.linalg.lstsq(x, y, rcond=1e-10)[0]
    return residual @ residual / (y @ y)


def unexplained_variance_ratios(x: np.ndarray) -> np.ndarray:
    return np.array(
        [unexplained(x[:, i], np.delete(x, i, 1)) for i in range(x.shape[1])]
    )


def independent(x: np.ndarray) -> bool:
    return bool((unexplained_variance_ratios(x) >= 1e-9).all())


def ols(y: np.ndarray, x: np.ndarray):
    """Return the OLS coefficients (intercept first), their standard errors and the residuals."""
    design = np.column_stack([np.ones(len(y)), x])
    norms = np.linalg.norm(design, axis=0)
    norms[norms == 0] = 1
    pseudoinverse = np.linalg.pinv(design / norms, rcond=1e-11) / norms[:, None]
    residual = y - design @ (pseudoinverse @ y)
    variance = residual @ residual / max(len(y) - design.shape[1], 1)
    return pseudoinverse @ y, np.sqrt(variance * (pseudoinverse**2).sum(1)), residual


def f_tail(f: float, d1: int, d2: int) -> float:
    """Compute the F survival function by quadrature of the beta density, after a substitution that makes it smooth."""
    nodes, weights = _QUADRATURE

    def integrate(limit: float) -> float:
        angle = (nodes + 1) * limit / 2
        return limit * weights @ (np.sin(angle) ** (d2 - 1) * np.cos(angle) ** (d1 - 1))

    return integrate(math.atan2(math.sqrt(d2), math.sqrt(d1 * f))) / integrate(
        math.pi / 2
    )


def shape(residuals: np.ndarray) -> tuple[float, float, float]:
    """Return the skewness, kurtosis and Jarque-Bera statistic."""
    z = (residuals - residuals.mean()) / residuals.std()
    skewness, kurtosis = (z**3).mean(), (z**4).mean()
    return skewness, kurtosis, len(z) / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)


def shapiro_wilk(x: np.ndarray) -> tuple[float, float]:
    n = len(x)
    if n < 3 or np.ptp(x) == 0:
        return math.nan, math.nan
    scores = np.array(
        [NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    corrections = [
        [-2.706056, 4.434685, -2.07119, -0.147981, 0.221157, 0],
        [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0],
    ][: 2 if n > 5 else 1]
    weights = scores / np.linalg.norm(scores)
    k = len(corrections)
    if n > 3:
        tail_weights = weights[::-1][:k] + [np.polyval(c, n**-0.5) for c in corrections]
        inner_weights = (
            scores[k:-k]
            / np.linalg.norm(scores[k:-k])
            * math.sqrt(1 - 2 * tail_weights @ tail_weights)
        )
        weights = np.concatenate([-tail_weights, inner_weights, tail_weights[::-1]])
    w = np.corrcoef(weights, np.sort(x))[0, 1] ** 2
    if n == 3:
        return w, max(0, 1 - 6 / math.pi * math.acos(math.sqrt(w)))
    if n <= 11:
        transformed_w = -math.log(-2.273 + 0.459 * n - math.log(1 - w))
        mean = np.polyval([-0.0006714, 0.025054, -0.39978, 0.544], n)
        log_std = np.polyval([-0.0020322, 0.062767, -0.77857, 1.3822], n)
    else:
        transformed_w = math.log(1 - w)
        mean = np.polyval([0.0038915, -0.083751, -0.31082, -1.5861], math.log(n))
        log_std = np.polyval([0.0030302, -0.082676, -0.4803], math.log(n))
    return w, normal_cdf((mean - transformed_w) / math.exp(log_std))


def adf(y: np.ndarray) -> tuple[float, float, float]:
    """Return the lag order, statistic and p-value of the augmented Dickey-Fuller test."""
    n, diffs = len(y), np.diff(y)
    max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)

    def build_regression_inputs(lags: int, start: int):
        t = np.arange(start, n - 1)
        return diffs[t], np.column_stack(
            [y[t], *[diffs[t - lag] for lag in range(1, lags + 1)]]
        )

    aic_by_lags = {}
    for lags in range(max_lags + 1):
        response, x = build_regression_inputs(lags, max_lags)
        if independent(np.column_stack([response, x])):
            aic_by_lags[lags] = (
                len(response) * math.log((ols(response, x)[2] ** 2).sum()) + 2 * lags
            )
    if not aic_by_lags:
        return math.nan, math.nan, math.nan
    lags = min(aic_by_lags, key=aic_by_lags.get)
    estimates, std_errors, _ = ols(*build_regression_inputs(lags, lags))
    t = estimates[1] / std_errors[1]
    z_score = np.polyval(
        (
            [0.038269, 1.4412, 2.1659]
            if t <= -1.61
            else [-0.010368, -0.12745, 0.93202, 1.7339]
        ),
        t,
    )
    return lags, t, 0.0 if t < -18.83 else 1.0 if t > 2.74 else normal_cdf(z_score)


def kpss(y: np.ndarray) -> tuple[float, float, float]:
    """Return the lag order, statistic and p-value of the KPSS test."""
    n = len(y)
    if n < 3 or np.ptp(y) == 0:
        return math.nan, math.nan, math.nan
    residuals = y - y.mean()
    autocov = np.correlate(residuals, residuals, "full")[n - 1 :] / n
    j = np.arange(1, int(n ** (2 / 9)) + 1)
    s0 = autocov[0] + 2 * autocov[j].sum()
    s1 = 2 * (j * autocov[j]).sum()
    if abs(s0) < 1e-13 * autocov[0]:
        return math.nan, math.nan, math.nan
    lags = min(n - 1, int(1.1447 * (n * (s1 / s0) ** 2) ** (1 / 3)))
    j = np.arange(1, lags + 1)
    statistic = (
        (residuals.cumsum() ** 2).sum()
        / n**2
        / (autocov[0] + 2 * ((1 - j / (lags + 1)) * autocov[j]).sum())
    )
    return (
        lags,
        statistic,
        np.interp(statistic, [0.347, 0.463, 0.574, 0.739], [0.1, 0.05, 0.025, 0.01]),
    )


def _lasso_by_enumeration(z: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    """Solve the lasso by enumerating sign patterns until one satisfies the KKT conditions."""
    gram = z.T @ z / len(y)
    target_cov = z.T @ y / len(y)
    for signs in map(np.array, itertools.product((1, -1, 0), repeat=z.shape[1])):
        active, slopes = signs != 0, np.zeros(z.shape[1])
        slopes[active] = np.linalg.solve(
            gram[np.ix_(active, active)], target_cov[active] - alpha * signs[active]
        )
        if (np.sign(slopes) == signs).all() and (
            np.abs(target_cov - gram @ slopes)[~active] <= alpha
        ).all():
            return slopes
    raise AssertionError("no optimum found")


def linear_predictions(
    train: pd.DataFrame, test: pd.DataFrame, features, target, ridge=0.0, lasso=0.0
) -> np.ndarray:
    nonconstant_features = [name for name in features if train[name].nunique() > 1]
    x = train[nonconstant_features].to_numpy(float)
    y = train[target].to_numpy(float)
    z = (x - x.mean(0)) / x.std(0)
    y_centred = (y - y.mean()) * (np.ptp(y) > 0)
    if lasso:
        slopes = _lasso_by_enumeration(z, y_centred, lasso)
    else:
        penalty = math.sqrt(ridge) * np.eye(len(nonconstant_features))
        slopes = np.linalg.lstsq(
            np.vstack([z, penalty]),
            np.append(y_centred, np.zeros(len(nonconstant_features))),
            rcond=1e-9,
        )[0]
    return (
        y.mean()
        + (test[nonconstant_features].to_numpy(float) - x.mean(0)) / x.std(0) @ slopes
    )


def _tree_predictions(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, depth: float, rng
) -> np.ndarray:
    best_gain, split = 0.0, None
    for feature in (
        rng.permutation(x.shape[1]) if depth and len(x_test) and np.ptp(y) > 0 else []
    ):
        order = np.argsort(x[:, feature])
        values = x[order, feature]
        n_left = np.arange(1, len(y))
        gains = (
            (y - y.mean())[order].cumsum()[:-1] ** 2
            / (n_left * (len(y) - n_left))
            * (np.diff(values) > 0)
        )
        if gains.max() > best_gain * (1 + 1e-9):
            best_gain = gains.max()
            split = (feature, values[gains.argmax() :][:2].mean())
    predictions = np.full(len(x_test), y.mean())
    for compare in (np.less_equal, np.greater) if split else []:
        train_mask = compare(x[:, split[0]], split[1])
        test_mask = compare(x_test[:, split[0]], split[1])
        predictions[test_mask] = _tree_predictions(
            x[train_mask], y[train_mask], x_test[test_mask], depth - 1, rng
        )
    return predictions


def forest_tree_predictions(
    x: np.ndarray,
    y: np.ndarray,
    x_test: np.ndarray,
    n_trees: int,
    depth: float = math.inf,
) -> np.ndarray:
    """Return per-tree predictions from regression trees grown recursively on bootstrap samples."""
    rng = np.random.default_rng(0)
    return np.array(
        [
            _tree_predictions(x[i], y[i], x_test, depth, rng)
            for i in rng.integers(len(y), size=(n_trees, len(y)))
        ]
    )


def holdout_split(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    is_holdout = rows.year.isin(sorted(set(rows.year))[-3:])
    return rows[~is_holdout], rows[is_holdout]


def time_series_folds(rows: pd.DataFrame) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    test_size = len(rows) // 5
    return [
        (rows.iloc[:split], rows.iloc[split : split + test_size])
        for split in range(len(rows) - 4 * test_size, len(rows), test_size)
    ]


def regression_metrics(actual, predicted) -> dict[str, float]:
    actual = np.asarray(actual, float)
    error = actual - np.asarray(predicted, float)
    rmse = math.sqrt((error**2).mean())
    r2 = float(rmse < 0.005) if np.ptp(actual) == 0 else 1 - rmse**2 / actual.var()
    return {"mae": np.abs(error).mean(), "rmse": rmse, "r2": r2}


def mean_growth(values: np.ndarray) -> float:
    growth_rates = [
        current / previous - 1
        for previous, current in itertools.pairwise(values)
        if previous
    ]
    return float(np.mean(growth_rates)) if growth_rates else 0.0


def quality_metrics(values) -> dict:
    """Compute IQR outlier bounds, the outlier count and drift metrics for the non-null values."""
    values = pd.Series(values, dtype=float).dropna().to_numpy()
    if len(values) < 8:
        nan_metrics = dict.fromkeys(
            ("low", "high", "mean_change", "var_change"), math.nan
        )
        return nan_metrics | {"outlier_count": 0, "drift": False}
    q1, q3 = np.percentile(values, [25, 75])
    low = q1 - 1.5 * (q3 - q1)
    high = q3 + 1.5 * (q3 - q1)
    baseline, recent = values[:-3], values[-3:]
    baseline_var, recent_var = (
        np.var(window - window[0], ddof=1) for window in (baseline, recent)
    )
    mean_change = (recent.mean() - baseline.mean()) / (baseline.mean() + 1e-9)
    var_change = (recent_var - baseline_var) / (baseline_var + 1e-9)
    return {
        "low": low,
        "high": high,
        "mean_change": mean_change,
        "var_change": var_change,
        "outlier_count": int(((values < low) | (values > high)).sum()),
        "drift": bool(abs(mean_change) > 0.2 or abs(var_change) > 0.5),
    }
