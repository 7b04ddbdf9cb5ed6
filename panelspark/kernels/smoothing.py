"""Holt-Winters exponential smoothing, with smoothing weights and initial states fitted by least squares.

The parameter vector holds alpha, beta / alpha and gamma / (1 - alpha), followed by the initial level,
trend and seasonal effects. Fitting these ratios keeps the weights in the usual admissible region.
"""

import itertools
from collections import namedtuple
from functools import partial

import numpy as np

from panelspark.kernels.batching import chunk_rows
from panelspark.kernels.optimize import (
    select_best_candidate,
    power_of_two_scale,
    levenberg_marquardt_step,
    in_parts,
    minimize,
    sum_of_squares,
)

SMOOTHING_SCHEMA = """forecast array<double>, alpha double, beta double, gamma double, states array<double>,
    sse double, converged boolean"""

ABSENT, ADDITIVE, MULTIPLICATIVE = 0, 1, 2
# A few percent of fits need about 100x more iterations, so batch these stragglers across this many chunks.
POOLED_CHUNKS = 16

# The states before each time step and the resulting prediction, each of shape [time, series, candidate].
_Trace = namedtuple("_Trace", "level trend effect prediction")


def _get_component_operators(form, candidates):
    """Return functions that combine a component with the level and, if multiplicative, divide an error by a factor."""
    multiplicative = (form[:, None] == MULTIPLICATIVE).repeat(candidates, 1)
    if not multiplicative.any():
        return np.add, lambda error, factor: error
    if multiplicative.all():
        return np.multiply, np.divide
    return (
        lambda base, component: np.where(
            multiplicative, base * component, base + component
        ),
        lambda error, factor: np.where(multiplicative, error / factor, error),
    )


def _seasonal_source_indices(slots, season_length):
    """Return the seasonal effect index per time and series: an initial slot, or ``season_length`` + last update time."""
    series_idx = np.arange(len(slots))
    source_idx = np.empty_like(slots.T)
    latest_idx = np.tile(np.arange(season_length), (len(slots), 1))
    for t, slot in enumerate(slots.T):
        source_idx[t], latest_idx[series_idx, slot] = (
            latest_idx[series_idx, slot],
            season_length + t,
        )
    return source_idx


def _run_smoothing(params, y, source_idx, trend_form, season_form, traced=True):
    """Run the Holt-Winters recursion. Errors count as 0 past the end of a series, so later predictions are forecasts.

    If ``traced`` is false, only the predictions are stored.
    """
    alpha, beta_ratio, gamma_ratio, level, trend = np.moveaxis(
        params[..., :5], -1, 0
    ).copy()
    apply_trend, scale_trend_error = _get_component_operators(
        trend_form, alpha.shape[1]
    )
    apply_season, scale_error = _get_component_operators(season_form, alpha.shape[1])
    season_length = params.shape[2] - 5
    observed = np.isfinite(y.T)[:, :, None]
    seasonal = season_form.any()
    predictions = np.empty((y.shape[1], *alpha.shape))
    effects = np.zeros((season_length + y.shape[1], *alpha.shape))
    effects[:season_length], effect, states = (
        np.moveaxis(params[..., 5:], -1, 0),
        np.zeros_like(alpha),
        [],
    )
    flat_effects = effects.reshape(-1, alpha.shape[1])
    flat_indices = source_idx * len(y) + np.arange(len(y))
    trend_weight = alpha * beta_ratio
    mask_changed = [True, *np.diff(observed, axis=0).any((1, 2))]
    # Fill the buffer with the observations; each is overwritten in place by its prediction.
    predictions[:] = np.nan_to_num(y.T)[:, :, None]
    for t, (value, flat_idx, next_effect) in enumerate(
        zip(predictions, flat_indices, effects[season_length:])
    ):
        if mask_changed[t]:
            level_weight = observed[t] * alpha
            season_weight = observed[t] * (1 - alpha) * gamma_ratio
        base = apply_trend(level, trend)
        effect = flat_effects.take(flat_idx, 0) if seasonal else effect
        if traced:
            states += level, trend, effect
        prediction = apply_season(base, effect)
        error, value[...] = value - prediction, prediction
        correction = level_weight * scale_error(error, effect)
        level, trend = base + correction, trend + trend_weight * scale_trend_error(
            correction, level
        )
        if seasonal:
            np.add(effect, season_weight * scale_error(error, base), next_effect)
    return _Trace(
        *np.array(states).reshape(-1, 3, *alpha.shape).swapaxes(0, 1), predictions
    )


def _step_derivatives(params, trace, error, trend_form, season_form):
    """Differentiate each step's new level, trend, effect and prediction by the previous states and three weights."""
    alpha, beta_ratio, gamma_ratio = np.moveaxis(params[..., :3], -1, 0)
    d_level, d_trend, d_effect, d_alpha, d_beta, d_gamma = np.eye(6)[
        ..., None, None, None
    ]
    is_mul_trend, is_mul_season = (
        form[:, None] == MULTIPLICATIVE for form in (trend_form, season_form)
    )
    level, trend = (
        np.where(is_mul_trend, state, 1) for state in (trace.level, trace.trend)
    )
    base = np.where(
        is_mul_season,
        np.where(is_mul_trend, level * trend, trace.level + trace.trend),
        1,
    )
    effect = np.where(is_mul_season, trace.effect, 1)
    level_error = error / effect
    season_error = error / base

    d_base = trend * d_level + level * d_trend
    d_prediction = effect * d_base + base * d_effect
    d_correction = level_error * d_alpha - alpha / effect * (
        d_prediction + is_mul_season * level_error * d_effect
    )
    growth = alpha * level_error / level
    d_growth = (d_correction - is_mul_trend * growth * d_level) / level
    d_season_error = -(d_prediction + is_mul_season * season_error * d_base) / base
    d_new_trend = (
        d_trend
        + alpha * beta_ratio * d_growth
        + growth * (beta_ratio * d_alpha + alpha * d_beta)
    )
    d_season_weight = (1 - alpha) * d_gamma - gamma_ratio * d_alpha
    d_new_effect = (
        d_effect
        + (1 - alpha) * gamma_ratio * d_season_error
        + season_error * d_season_weight
    )
    return np.moveaxis(
        [d_base + d_correction, d_new_trend, d_new_effect, d_prediction],
        (0, 1),
        (-2, -1),
    )


def _compute_jacobian(steps, source_idx, size):
    """Compute the prediction Jacobian by forward accumulation, with one matrix product by ``steps`` per time step.

    ``derivs`` has four rows per time step. The entries before the first time step hold the initial values.
    """
    (n_times, n_series, n_candidates), season_length, identity = (
        steps.shape[:3],
        size - 5,
        np.eye(size),
    )
    derivs = np.zeros((1 + season_length + n_times, n_series, n_candidates, 4, size))
    derivs[0, ..., :3, :], derivs[season_length, ..., :2, :] = (
        identity[:3],
        identity[3:5],
    )
    derivs[1 : 1 + season_length, ..., 2, :] = identity[5:, None, None]
    prev_idx = np.arange(n_times)[:, None] + season_length + 0 * source_idx
    input_idx = np.stack(
        [prev_idx, prev_idx, source_idx + 1, *[0 * source_idx] * 3], -1
    )[:, :, None]
    flat_indices = (
        input_idx * n_series * n_candidates
        + np.arange(n_series * n_candidates).reshape(n_series, -1, 1)
    ) * 4 + [0, 1, 2] * 2
    flat_derivs = derivs.reshape(-1, size)
    for step, flat_idx, out in zip(
        np.ascontiguousarray(steps), flat_indices, derivs[1 + season_length :]
    ):
        np.matmul(step, flat_derivs.take(flat_idx, 0), out)
    return derivs[1 + season_length :, ..., 3, :]


class _SmoothingResiduals:
    """One-step-ahead residuals for a batch of series, exposed through the callbacks that ``optimize`` expects."""

    def __init__(self, y, source_idx, trend_form, season_form):
        self.y = y
        self.sources = source_idx
        self.forms = (trend_form, season_form)
        self.lengths = np.isfinite(y).sum(1)
        self.latest = None

    def _series(self, rows):
        max_length = self.lengths[rows].max()
        return (
            self.y[rows, :max_length],
            self.sources[:max_length, rows],
            *(form[rows] for form in self.forms),
        )

    def residuals(self, params, rows, traced=True):
        """Return the residuals. ``traced`` must be true for these candidates to be passed to ``linearized`` next."""
        y, *model_args = self._series(rows)
        trace = _run_smoothing(params, y, *model_args, traced)
        self.latest = (params, rows, trace) if traced else None
        errors = np.subtract(
            trace.prediction, y.T[:, :, None], None if traced else trace.prediction
        )
        errors[~np.isfinite(y.T)] = 0
        return np.moveaxis(errors, 0, -1)

    def linearized(self, params, rows):
        """Return the residuals and Jacobian.

        The optimizer always moves to one of the candidates it evaluated last, so the cached trace can be reused.
        """
        (cached_params, cached_rows, cached_trace), (y, source_idx, *forms) = (
            self.latest,
            self._series(rows),
        )
        row_idx = np.searchsorted(cached_rows, rows)
        candidate_idx = (cached_params[row_idx] == params).all(2).argmax(1)
        trace = _Trace(
            *(
                values[: y.shape[1], row_idx, candidate_idx, None]
                for values in cached_trace
            )
        )
        observed = np.isfinite(y.T)[:, :, None]
        error = np.where(observed, y.T[:, :, None] - trace.prediction, 0)
        jacobian = _compute_jacobian(
            _step_derivatives(params, trace, error, *forms), source_idx, params.shape[2]
        )
        return np.moveaxis(-error, 0, -1), np.moveaxis(
            np.where(observed[..., None], jacobian, 0), 0, -1
        )


def _build_weight_grids(seasonal):
    """Build grids of initial smoothing weights, each small enough to evaluate in one batch."""
    grid_values = np.arange(11) / 10
    if not seasonal:
        return [
            [
                (alpha, beta / max(alpha, 0.1), 0)
                for beta in grid_values[grid_values <= alpha]
            ]
            for alpha in grid_values
        ]
    adaptive_grid = list(itertools.product((0.1, 0.4, 0.8), (0.2,), (0.0, 0.3)))
    return [
        [(alpha, 0, 0) for alpha in alphas]
        for alphas in (grid_values[:6], grid_values[6:])
    ] + [adaptive_grid]


def _select_initial_params(residuals, rows, weights, default_states, max_states):
    """Select the best candidate ``weights`` for each series, together with their fitted initial states.

    Additive errors are linear in the states, so one undamped step from ``default_states`` solves for them exactly.
    """
    guess, lower, upper = (
        np.concatenate(
            [weights[rows], np.repeat(states[rows, None], weights.shape[1], 1)], 2
        )
        for states in (default_states, -max_states, max_states)
    )
    solved = levenberg_marquardt_step(
        residuals, guess, rows, lower, upper, damping=[1e-11]
    )
    return select_best_candidate(
        residuals, np.concatenate([guess[:, -1:], solved], 1), rows
    )[0]


def fit_smoothing(y, slots, trend_form, season_form, *, season_length, steps):
    """Fit and forecast each series with its own trend and seasonal form. ``slots`` holds each value's season index."""
    series_idx = np.arange(len(y))
    n = np.isfinite(y).sum(1)
    scale = power_of_two_scale(y, 1)
    y = np.pad(y / scale, ((0, 0), (0, steps)), constant_values=np.nan)
    future_slots = (
        slots[series_idx, n - 1, None] + np.arange(y.shape[1]) - n[:, None] + 1
    ) % season_length
    slots = np.where(
        np.isnan(y), future_slots, np.pad(slots, ((0, 0), (0, steps)))
    ).astype(int)
    source_idx = _seasonal_source_indices(slots, season_length)
    objective = _SmoothingResiduals(y, source_idx, trend_form, season_form)

    # Absent components have their weight and states fixed at 0. Multiplicative states start at 1, additive ones at 0.
    level_form = np.full(len(y), ADDITIVE)
    state_forms = np.column_stack(
        [level_form, trend_form, *[season_form] * season_length]
    )
    max_weights = np.column_stack([level_form, trend_form, season_form]) != ABSENT
    max_states = np.where(state_forms == ABSENT, 0, np.inf)
    is_multiplicative = state_forms == MULTIPLICATIVE
    default_states = np.column_stack(
        [np.nanmean(y[:, :season_length], 1), is_multiplicative[:, 1:]]
    )

    grids = [
        np.array(grid) * max_weights[:, None]
        for grid in _build_weight_grids(season_length > 1)
    ]
    chunk_size = chunk_rows(n.max())
    untraced_residuals = partial(objective.residuals, traced=False)
    starts = np.empty((len(y), len(grids), season_length + 5))
    for rows, (grid_idx, weights) in itertools.product(
        in_parts(series_idx, chunk_size), enumerate(grids)
    ):
        starts[rows, grid_idx] = _select_initial_params(
            untraced_residuals, rows, weights, default_states, max_states
        )
    lower = np.column_stack([0 * max_weights, -max_states])
    upper = np.column_stack([max_weights, max_states])
    params, converged = minimize(
        objective.residuals,
        starts,
        len(y),
        lower,
        upper,
        1e-6,
        objective.linearized,
        chunk_size,
    )

    predictions = (
        _run_smoothing(
            params[:, None], y, source_idx, trend_form, season_form, traced=False
        )
        .prediction[..., 0]
        .T
    )
    alpha = params[:, 0]
    return {
        "forecast": np.take_along_axis(predictions, n[:, None] + np.arange(steps), 1)
        * scale,
        "alpha": alpha,
        "beta": alpha * params[:, 1],
        "gamma": (1 - alpha) * params[:, 2],
        "states": params[:, 3:] * np.where(is_multiplicative, 1, scale),
        "sse": sum_of_squares(np.where(np.isnan(y), 0, y - predictions))
        * scale[:, 0] ** 2,
        "converged": converged,
    }
