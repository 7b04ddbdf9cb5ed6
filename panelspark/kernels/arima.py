"""ARIMA(p, d, q) fitted by exact Gaussian maximum likelihood, constrained to be stationary and invertible."""

import itertools

import numpy as np

from panelspark.kernels.optimize import power_of_two_scale, minimize

ARIMA_SCHEMA = """forecast array<double>, ar array<double>, ma array<double>, constant double, sigma2 double,
    log_likelihood double, converged boolean"""

_MAX_PARTIAL_CORRELATION = 0.999


def _pacf_to_coefficients(pacf):
    """Convert partial autocorrelations to lag coefficients along axis 0. Values in (-1, 1) give a stable polynomial."""
    coefficients = pacf[:0]
    for pacf_k in pacf:
        coefficients = np.concatenate(
            [coefficients - pacf_k * coefficients[::-1], pacf_k[None]]
        )
    return coefficients


def _unpack_params(params, p):
    params = np.moveaxis(params, -1, 0)
    return (
        _pacf_to_coefficients(params[:p]),
        -_pacf_to_coefficients(-params[p:-1]),
        params[-1],
    )


def _kalman_filter(series, ar, ma, constant):
    """Return one-step-ahead predictions and their variances in units of sigma², using stationary initialization.

    Past the end of a series, each prediction replaces the missing observation, which yields multi-step forecasts.
    """
    size = max(len(ar), len(ma) + 1)
    ar = np.concatenate([ar, np.zeros((size - len(ar), *constant.shape))])
    loading = np.concatenate(
        [
            np.ones((1, *constant.shape)),
            ma,
            np.zeros((size - len(ma) - 1, *constant.shape)),
        ]
    )
    noise_cov = loading[:, None] * loading
    transition = np.eye(size, k=1) + np.moveaxis(ar, 0, -1)[..., None] * np.eye(size)[0]
    kronecker = np.einsum("...ij,...kl->...ikjl", transition, transition).reshape(
        *constant.shape, size**2, -1
    )
    noise_vec = np.moveaxis(noise_cov.reshape(size**2, *constant.shape), 0, -1)[
        ..., None
    ]
    cov = np.moveaxis(
        np.linalg.solve(np.eye(size**2) - kronecker, noise_vec)[..., 0], -1, 0
    ).reshape(noise_cov.shape)
    state = np.zeros((size, len(series), constant.shape[1]))
    predictions, variances = [], []
    for value in series.T[:, :, None]:
        predictions.append(state[0] + constant)
        variances.append(cov[0, 0])
        error = np.where(np.isnan(value), 0, value - predictions[-1])
        gain = cov[1:, 0] / cov[0, 0]
        filtered_state = state[1:] + gain * error
        filtered_cov = cov[1:, 1:] - gain[:, None] * cov[0, 1:]
        state = ar * (state[0] + error)
        cov = noise_cov.copy()
        state[:-1] += filtered_state
        cov[:-1, :-1] += filtered_cov
    return np.moveaxis(predictions, 0, -1), np.moveaxis(variances, 0, -1)


def _build_initial_grid(size):
    """Build the grid of starting values: steps of 0.1 for up to two coefficients, otherwise at most about 700 points."""
    fine_axis = [-0.99, *np.linspace(-0.9, 0.9, 19), 0.99]
    points_per_axis = int(730 ** (1 / max(size, 1)))
    axis = fine_axis if size <= 2 else np.linspace(-1, 1, 2 * points_per_axis + 1)[1::2]
    return np.array(
        [
            [*point, 0.0]
            for point in itertools.product(sorted(axis, key=abs), repeat=size)
        ]
    )


def fit_arima(y, *, order, steps):
    """Fit and forecast each series. The model includes a constant only when there is no differencing."""
    p, d, q = order
    all_rows = np.arange(len(y))
    length = np.isfinite(y).sum(1)
    series, n = np.diff(y, d), length - d
    centre = (
        0 * y[:, :1] if d else y[:, :1] + np.nanmean(y - y[:, :1], 1, keepdims=True)
    )
    scale = power_of_two_scale(series - centre, 1)
    series = (series - centre) / scale

    def compute_innovations(params, rows):
        """Return the standardized innovations and the mean log variance term of the likelihood."""
        predictions, variances = _kalman_filter(
            series[rows], *_unpack_params(params, p)
        )
        observed = np.isfinite(series[rows, None])
        errors = np.where(
            observed, (series[rows, None] - predictions) / np.sqrt(variances), 0
        )
        return (
            errors,
            (np.log(variances) * observed).sum(2, keepdims=True) / n[rows, None, None],
        )

    def compute_residuals(params, rows):
        errors, log_variance = compute_innovations(params, rows)
        return errors * np.exp(log_variance / 2)

    upper = np.array([_MAX_PARTIAL_CORRELATION] * (p + q) + [0 if d else np.inf])
    params, converged = minimize(
        compute_residuals, _build_initial_grid(p + q)[None], len(y), -upper, upper
    )

    errors, log_variance = compute_innovations(params[:, None], all_rows)
    sigma2 = (errors[:, 0] ** 2).sum(1) / n * scale[:, 0] ** 2
    ar, ma, constant = _unpack_params(params[:, None], p)
    predictions, _ = _kalman_filter(
        np.pad(series, ((0, 0), (0, steps)), constant_values=np.nan), ar, ma, constant
    )
    forecast = (
        np.take_along_axis(predictions[:, 0], n[:, None] + np.arange(steps), 1) * scale
        + centre
    )
    for diff_order in reversed(range(d)):
        forecast = np.diff(y, diff_order)[
            all_rows, length - diff_order - 1, None
        ] + forecast.cumsum(1)
    # The likelihood of a zero-variance series is undefined, so report its parameters as NaN.
    valid_mask = np.where(sigma2 > 0, 1, np.nan)
    return {
        "forecast": forecast,
        "ar": ar[:, :, 0].T * valid_mask[:, None],
        "ma": ma[:, :, 0].T * valid_mask[:, None],
        "constant": (constant * scale + centre)[:, 0],
        "sigma2": sigma2 * valid_mask,
        "log_likelihood": -n
        / 2
        * (np.log(2 * np.pi * sigma2) + 1 + log_variance[:, 0, 0]),
        "converged": converged,
    }
