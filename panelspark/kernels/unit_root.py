"""Regression kernels for the augmented Dickey-Fuller (ADF) test (Said and Dickey 1984)."""

import numpy as np

from panelspark.kernels.linalg import (
    COLLINEARITY_TOLERANCE,
    diagonal,
    cov_to_corr,
    sweep,
)

ADF_SCHEMA = "lags int, statistic double"
CROSS_PRODUCT_SCHEMA = "products array<array<double>>"


def _build_design_matrix(y, n_lags):
    """Build one row per first difference, holding the lagged level, the lagged differences and the difference."""
    y = np.pad(y, ((0, 0), (0, 2)), constant_values=np.nan)
    diff = np.diff(y)
    return np.stack(
        [y[:, :-1], *[np.roll(diff, lag, 1) for lag in range(1, n_lags + 1)], diff], 2
    )


def _valid_row_mask(design, first_row):
    return np.isfinite(design[:, :, -1]) & (
        np.arange(design.shape[1]) >= first_row[:, None]
    )


def _rounding_tolerance(peak):
    return 16 * np.spacing(np.nan_to_num(peak))


def _centred_cross_products(design, row_mask, tolerance):
    """Return the centred cross-products and row count over the rows in ``row_mask``.

    Columns that stay within ``tolerance`` of their mean are treated as constant.
    """
    count = row_mask.sum(1)
    design = np.where(row_mask[:, :, None], design, 0)
    centred = (design - design.sum(1, keepdims=True) / count[:, None, None]) * row_mask[
        :, :, None
    ]
    centred *= np.abs(centred).max(1, keepdims=True) > tolerance[:, None, None]
    return centred.mT @ centred, count


def _fit_nested_models(products, count):
    """Regress the last column on the first 1, 2, ... columns, given their centred cross-products.

    Returns the AIC (infinite for a degenerate regression) and the t-statistic of the first column
    for each model size.
    """
    matrix, _ = cov_to_corr(products)
    is_valid, aics, t_stats = True, [], []
    for k in range(products.shape[2] - 1):
        matrix, valid_pivot = sweep(matrix, k)
        unexplained = matrix[:, -1, -1]
        slopes = matrix[:, -1, : k + 1]
        vif = slopes**2 / unexplained[:, None] - diagonal(matrix)[:, : k + 1]
        is_valid = (
            is_valid
            & valid_pivot
            & (unexplained >= COLLINEARITY_TOLERANCE)
            & (vif <= 1 / COLLINEARITY_TOLERANCE).all(1)
        )
        aics.append(np.where(is_valid, count * np.log(unexplained) + 2 * k, np.inf))
        t_stats.append(
            slopes[:, 0] / np.sqrt(-matrix[:, 0, 0] * unexplained / (count - k - 2))
        )
    return np.stack(aics, 1), np.stack(t_stats, 1)


def _select_lag_order(aics, max_lags, choose_lags):
    """Return the allowed lag order with the lowest AIC, and whether any allowed order has a valid fit."""
    allowed = (np.less_equal if choose_lags else np.equal)(
        np.arange(aics.shape[1]), max_lags[:, None]
    )
    aics = np.where(allowed, aics, np.inf)
    return aics.argmin(1).astype(np.int32), np.isfinite(aics.min(1))


def dickey_fuller(y, max_lags, *, choose_lags):
    """Compute the ADF statistic (the t-statistic of the lagged level) at the lag order with the lowest AIC.

    Lag orders are compared on the rows available at ``max_lags``, then the selected model is refitted on all its rows.
    """
    design = _build_design_matrix(y, max_lags.max())
    tolerance = _rounding_tolerance(np.nan_to_num(np.abs(y)).max(1))
    aics, _ = _fit_nested_models(
        *_centred_cross_products(design, _valid_row_mask(design, max_lags), tolerance)
    )
    lags, has_fit = _select_lag_order(aics, max_lags, choose_lags)
    _, t_stats = _fit_nested_models(
        *_centred_cross_products(design, _valid_row_mask(design, lags), tolerance)
    )
    return {
        "lags": lags,
        "statistic": np.where(has_fit, t_stats[np.arange(len(y)), lags], np.nan),
    }


def regression_products(y, lags, slope):
    """Compute cross-products of the constant, difference and regressors over segment rows that have all ``lags``.

    The series' ``slope`` is subtracted from the differences to avoid catastrophic cancellation when centring later.
    """
    design = _build_design_matrix(y, lags.max())
    row_mask = _valid_row_mask(design, lags)[:, :, None]
    design[:, :, 1:] -= slope[:, None, None]
    columns = np.concatenate(
        [row_mask, np.where(row_mask, np.roll(design, 1, 2), 0)], 2
    )
    return {"products": columns.mT @ columns}


def fit_products(products, max_lags, peak, *, choose_lags):
    """Compute the best lag order and ADF statistic from ``regression_products`` summed over each series' segments."""
    padding = (0, max(3 - products.shape[1], 0))
    products = np.nan_to_num(np.pad(products, ((0, 0), padding, padding)))
    count = products[:, 0, :1]
    sums = products[:, 0, 1:]
    uncentred = products[:, 1:, 1:]
    centred = uncentred - sums[:, :, None] * (sums / count)[:, None]
    has_variance = diagonal(centred) > np.maximum(
        count * _rounding_tolerance(peak)[:, None] ** 2, 1e-12 * diagonal(uncentred)
    )
    response_last = np.roll(
        centred * has_variance[:, :, None] * has_variance[:, None], -1, (1, 2)
    )
    aics, t_stats = _fit_nested_models(response_last, count[:, 0])
    lags, has_fit = _select_lag_order(aics, max_lags, choose_lags)
    return {
        "lags": lags,
        "statistic": np.where(has_fit, t_stats[np.arange(len(lags)), lags], np.nan),
    }
