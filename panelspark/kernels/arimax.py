"""Regression with ARIMA(1,1,1) errors and no intercept, fitted by Gaussian maximum likelihood.

The errors are not assumed stationary, so the first two rows only initialize the recursion. After that,
``w[t] - phi * w[t-1]`` of the differenced errors ``w`` is an MA(1) process, whose likelihood is exact.
``phi`` is unconstrained. ``theta`` is reported in [-1, 1], because ``1 / theta`` describes the same process.
"""

import itertools
from collections import namedtuple

import numpy as np

from panelspark.kernels.linalg import matvec, diagonal, cov_to_corr, sweep_regressors
from panelspark.kernels.optimize import (
    select_best_candidate,
    power_of_two_scale,
    minimize,
    sum_of_squares,
)
from panelspark.kernels.special import f_survival, t_critical, t_two_sided_p_value

ARIMAX_SCHEMA = """slopes array<double>, phi double, theta double, sigma2 double, log_likelihood double,
    std_error array<double>, p_value array<double>, t_critical double, last_error double, next_change double,
    next_variance double, errors array<double>"""
VARIANCE_TEST_SCHEMA = "p_value double"

# The likelihood is flat at theta's bounds, so estimates beyond this threshold are treated as on the boundary.
THETA_BOUND = 0.99

_GRID_POINTS, _GRID_REACH = 25, 2.5
_PARAM_BOUNDS = np.array([np.inf, 1])
_VALLEY_OFFSETS = (0.05, 0.25, 0.55, 0.9, 1.3, 1.75, 2.3)
# An innovation variance this small, relative to the differenced response, is floating-point noise.
_PERFECT_FIT_TOLERANCE = 1e-22

_Profile = namedtuple(
    "_Profile", "errors log_determinant variances slopes slope_variances"
)


def _whiten(z, theta):
    """Return standardized MA(1) innovations along the last axis, and their variances including one step ahead."""
    theta = theta[..., None]
    sums = np.cumsum(
        np.cumprod(np.where(np.arange(z.shape[-1] + 2) > 0, theta**2, 1), -1), -1
    )
    # Scaled by ``sums``, the innovations satisfy q[t] = z[t] - theta * q[t-1].
    # Recursive doubling solves this in O(log n) steps.
    q, factor, shift = z * sums[..., :-2], -theta, 1
    while shift < z.shape[-1]:
        q[..., shift:] += factor * q[..., :-shift]
        factor, shift = factor**2, 2 * shift
    return q / np.sqrt(sums[..., :-2] * sums[..., 1:-1]), sums[..., 1:] / sums[..., :-1]


def _compute_innovations(columns, observed, params):
    """Filter and whiten an array shaped [series, candidate, column, time] with each candidate's ``phi`` and ``theta``."""
    whitened, variances = _whiten(
        columns[..., 1:] - params[..., 0, None, None] * columns[..., :-1],
        params[..., 1:2],
    )
    log_determinant = (np.log(variances[:, :, 0, :-1]) * observed[:, None]).sum(2)
    return whitened * observed[:, None, None], log_determinant, variances[:, :, 0]


def _profile_slopes(diffs, observed, params):
    """Estimate slopes by generalized least squares for fixed ``phi`` and ``theta``. Collinear regressors get slope 0."""
    whitened, log_determinant, variances = _compute_innovations(
        diffs[:, None], observed, params
    )
    corr, norms = cov_to_corr(whitened @ whitened.mT)
    swept, is_independent = sweep_regressors(corr)
    inverse_norms = is_independent / norms[..., :-1]
    slopes = swept[..., -1, :-1] * norms[..., -1:] * inverse_norms
    errors = whitened[..., -1, :] - matvec(whitened[..., :-1, :].mT, slopes)
    return _Profile(
        errors,
        log_determinant,
        variances,
        slopes,
        -diagonal(swept)[..., :-1] * inverse_norms**2,
    )


def _minimize_multistart(residual_fn, n_series):
    """Minimize from the best grid point of each region where the likelihood of a short series tends to peak.

    The regions are the two bounds of theta and the interior, each on both sides of the line
    ``phi = -theta``, where the AR and MA terms cancel.
    """
    rows, starts = np.arange(n_series), []
    for thetas, side in itertools.product(
        ([-1.0], [-0.7, -0.25, 0.25, 0.7], [1.0]), (-1, 1)
    ):
        grid = np.array(
            [
                (side * offset - theta, theta)
                for theta in thetas
                for offset in _VALLEY_OFFSETS
            ]
        )
        starts.append(
            select_best_candidate(
                residual_fn, grid[None, np.abs(grid[:, 0]) < 1.7], rows
            )[0]
        )
    starts = np.concatenate(starts)[:, None]
    params, converged = minimize(
        lambda params, run_ids: residual_fn(params, run_ids % n_series),
        starts,
        len(starts),
        -_PARAM_BOUNDS,
        _PARAM_BOUNDS,
        1e-7,
    )
    best = (
        sum_of_squares(
            residual_fn(params.reshape(-1, n_series, 2).swapaxes(0, 1), rows)
        ).argmin(1)
        * n_series
        + rows
    )
    return params[best], converged[best]


def _compute_standard_errors(diffs, observed, estimates, dof):
    """Compute standard errors as likelihood-weighted RMS deviations from ``estimates`` over a grid of phi and theta.

    A short series identifies phi and theta poorly, and its likelihood often peaks at a bound of theta.
    The curvature there would badly understate the uncertainty of the slopes, so this uses model
    averaging instead (Buckland, Burnham and Augustin 1997). The grid is densest near the estimates.
    """
    sqrt_n = np.sqrt(observed.sum(1, keepdims=True))
    uniform_grid = np.arcsinh(_GRID_REACH * sqrt_n) * np.linspace(-1, 1, _GRID_POINTS)
    offsets = np.sinh(uniform_grid) / sqrt_n
    widths = np.cosh(uniform_grid)
    dof = dof[:, None]
    log_weights, squared_errors = [], []
    for offset, width in zip(offsets.T[..., None], widths.T[..., None]):
        params = estimates[:, None, -3:-1] + np.stack(
            np.broadcast_arrays(offsets, offset), 2
        )
        fit = _profile_slopes(diffs, observed, params)
        sigma2 = (sum_of_squares(fit.errors) / dof)[..., None]
        log_weight = (
            np.log(widths * width)
            - (fit.log_determinant + dof * np.log(sigma2[..., 0])) / 2
        )
        log_weights.append(np.where(np.abs(params[..., 1]) <= 1, log_weight, -np.inf))
        within_var = np.concatenate(
            [sigma2 * fit.slope_variances, 0 * params, 2 * sigma2**2 / dof[..., None]],
            2,
        )
        squared_errors.append(
            within_var
            + (np.concatenate([fit.slopes, params, sigma2], 2) - estimates[:, None])
            ** 2
        )
    log_weights = np.concatenate(log_weights, 1)[..., None]
    weights = np.exp(log_weights - log_weights.max(1, keepdims=True))
    return np.sqrt(
        (weights * np.concatenate(squared_errors, 1)).sum(1, where=weights > 0)
        / weights.sum(1)
    )


def _compute_inference_stats(diffs, observed, estimates, free_slopes):
    """Return standard errors, two-sided p-values and the 95% critical value, based on Student's t distribution."""
    dof = observed.sum(1) - free_slopes.sum(1)
    std_error = _compute_standard_errors(diffs, observed, estimates, dof)
    std_error[:, :-3][~free_slopes] = np.nan
    std_error[np.abs(estimates[:, -2]) > THETA_BOUND, -2] = np.nan
    return (
        std_error,
        t_two_sided_p_value(estimates / std_error, dof[:, None] - 2),
        t_critical(dof - 2, 0.95),
    )


def fit_arimax(table, *, inference):
    """Fit a batch shaped [series, time, column], with the response last. A perfect or unconverged fit gives NaN.

    ``last_error``, ``next_change`` and ``next_variance`` form the initial forecast state: the last
    regression error, its expected next difference, and the variance of that difference in units of ``sigma2``.
    """
    all_rows = np.arange(len(table))
    n = np.isfinite(table[:, :, 0]).sum(1) - 2
    diffs = np.nan_to_num(np.diff(table, axis=1)).mT
    scale = power_of_two_scale(diffs, 2)
    diffs, x_scale, y_scale = diffs / scale, scale[:, :-1, 0], scale[:, -1, 0]
    observed = np.arange(diffs.shape[2] - 1) < n[:, None]

    def compute_residuals(params, rows):
        """Return residuals scaled so that least squares maximizes the likelihood with slopes and variance profiled out."""
        fit = _profile_slopes(diffs[rows], observed[rows], params)
        return fit.errors * np.exp(fit.log_determinant / (2 * n[rows, None]))[..., None]

    params, converged = _minimize_multistart(compute_residuals, len(table))
    phi, theta = params.T
    fit = _Profile(
        *(field[:, 0] for field in _profile_slopes(diffs, observed, params[:, None]))
    )
    sigma2 = sum_of_squares(fit.errors) / n
    sigma2 = np.where(converged & (sigma2 > _PERFECT_FIT_TOLERANCE), sigma2, np.nan)

    estimates = np.column_stack([fit.slopes, params, sigma2])
    std_error = np.nan * estimates
    p_value = np.nan * estimates
    critical_value = np.nan * n
    if inference:
        std_error, p_value, critical_value = _compute_inference_stats(
            diffs, observed, estimates, fit.slope_variances > 0
        )

    slope_scale = y_scale[:, None] / x_scale
    last_row = table[all_rows, n + 1]
    last_diffs = diffs[all_rows, :, n]
    last_error_diff = last_diffs[:, -1] - (last_diffs[:, :-1] * fit.slopes).sum(1)
    last_shock = fit.errors[all_rows, n - 1] / np.sqrt(fit.variances[all_rows, n - 1])
    return {
        "slopes": fit.slopes * slope_scale,
        "phi": phi,
        "theta": theta,
        "sigma2": sigma2 * y_scale**2,
        "log_likelihood": -(n * (np.log(2 * np.pi * sigma2) + 1) + fit.log_determinant)
        / 2
        - n * np.log(y_scale),
        "std_error": std_error
        * np.column_stack([slope_scale, np.ones_like(params), y_scale**2]),
        "p_value": p_value,
        "t_critical": critical_value,
        "last_error": last_row[:, -1]
        - (last_row[:, :-1] * fit.slopes * slope_scale).sum(1),
        "next_change": (phi * last_error_diff + theta * last_shock) * y_scale,
        "next_variance": fit.variances[all_rows, n],
        "errors": np.where(observed, fit.errors / np.sqrt(sigma2)[:, None], np.nan),
    }


def variance_ratio_test(ratio_and_degrees):
    """Return the two-sided F-test p-value for each variance ratio, with equal degrees of freedom in both samples."""
    ratio, dof = ratio_and_degrees.T
    return {"p_value": 2 * f_survival(np.maximum(ratio, 1 / ratio), dof, dof)}
