"""Bounded non-linear least squares, vectorized over a batch of series.

``residuals(params, rows)`` takes candidates of shape [series, candidate, parameter] for the series
indexed by ``rows`` and returns [series, candidate, time], zero-padded past the end of each series. Models
with analytic derivatives also provide ``linearized(params, rows)``, which returns the residuals and their
Jacobian of shape [series, candidate, parameter, time].
"""

import numpy as np

from panelspark.kernels.linalg import matvec, cov_to_corr

MAX_STEPS = 500

_INITIAL_STEPS = 2
_FINITE_DIFF_STEP = 1e-6
_DAMPING = np.array([1e-11, 0.02, 0.7, 20.0])


def sum_of_squares(errors):
    return np.nan_to_num(
        np.einsum("...t,...t->...", errors, errors), nan=np.inf, posinf=np.inf
    )


def select_best_candidate(residuals, candidates, rows):
    """Return the candidate with the lowest sum of squares for each series, along with that loss."""
    losses = sum_of_squares(residuals(candidates, rows))
    candidates = np.broadcast_to(candidates, (len(rows), *candidates.shape[1:]))
    return candidates[np.arange(len(rows)), losses.argmin(1)], losses.min(1)


def _finite_differences(residuals, params, rows, free_idx):
    n_series, n_candidates, n_params = params.shape
    perturbed = params[:, :, None] + np.vstack(
        [np.zeros(n_params), _FINITE_DIFF_STEP * np.eye(n_params)[free_idx]]
    )
    errors = residuals(perturbed.reshape(n_series, -1, n_params), rows).reshape(
        n_series, n_candidates, len(free_idx) + 1, -1
    )
    diffs = np.ascontiguousarray(errors[:, :, 1:])
    diffs -= np.ascontiguousarray(errors[:, :, :1])
    return errors[:, :, 0], np.divide(diffs, _FINITE_DIFF_STEP, diffs)


def levenberg_marquardt_step(
    residuals, params, rows, lower, upper, damping=_DAMPING, linearized=None
):
    """Take one Levenberg-Marquardt step from every candidate, once per damping value.

    Parameters with equal lower and upper bounds, or with an active bound constraint, are held fixed.
    """
    n_series, _, n_params = params.shape
    lower = np.broadcast_to(lower, params.shape)
    upper = np.broadcast_to(upper, params.shape)
    free_idx = np.flatnonzero((lower < upper).any((0, 1)))
    if linearized:
        errors, jacobian = linearized(params, rows)
        jacobian = jacobian.take(free_idx, 2)
    else:
        errors, jacobian = _finite_differences(residuals, params, rows, free_idx)
    gradient = matvec(jacobian, errors)
    can_move = np.where(
        gradient > 0, (params > lower)[..., free_idx], (params < upper)[..., free_idx]
    )
    hessian, scale = cov_to_corr(
        jacobian @ jacobian.mT * can_move[..., None] * can_move[..., None, :]
    )
    # Bounded parameters also get absolute damping, or they would overshoot where the residuals are insensitive to them.
    loss = np.nan_to_num(sum_of_squares(errors[:, :, None]), posinf=0)
    damping_scale = 1 + np.isfinite(upper[..., free_idx]) * loss / scale**2
    lhs = (
        hessian[:, :, None]
        + np.multiply.outer(damping, np.eye(len(free_idx)))
        * damping_scale[:, :, None, None]
    )
    rhs = np.nan_to_num(gradient * can_move / scale, posinf=0, neginf=0)
    new_params = np.repeat(params[:, :, None], len(damping), 2)
    new_params[..., free_idx] -= (
        np.linalg.solve(lhs, rhs[:, :, None, :, None])[..., 0] / scale[:, :, None]
    )
    return np.clip(new_params, lower[:, :, None], upper[:, :, None]).reshape(
        n_series, -1, n_params
    )


def in_parts(rows, width):
    """Split ``rows`` into consecutive chunks of at most ``width`` rows."""
    return [rows[start : start + width] for start in range(0, len(rows), width)]


def minimize(
    residuals, starts, series, lower, upper, tolerance=1e-9, linearized=None, width=None
):
    """Minimize each series' loss from its best entry in ``starts`` while relative improvement exceeds ``tolerance``.

    Series are dropped from the batch as they converge. Returns the parameters and whether each series converged
    within ``MAX_STEPS``. A series whose optimum is at infinity never converges.

    At most ``width`` series are evaluated at once. A step costs about the same for one series as for several, so
    unconverged series from all chunks are regrouped into new chunks each time the step count triples.
    """

    def run_steps(rows, n_steps):
        for _ in range(n_steps):
            if not len(rows):
                break
            bounds = lower[rows, None], upper[rows, None]
            trials = levenberg_marquardt_step(
                residuals, params[rows, None], rows, *bounds, linearized=linearized
            )
            # The undamped step often undershoots when residuals are large, so also try an extended step.
            extended = np.clip(
                params[rows] + 3 * (trials[:, 0] - params[rows]),
                lower[rows],
                upper[rows],
            )
            new_params, new_loss = select_best_candidate(
                residuals, np.concatenate([trials, extended[:, None]], 1), rows
            )
            improved = new_loss < loss[rows] * (1 - tolerance)
            rows = rows[improved]
            params[rows], loss[rows] = new_params[improved], new_loss[improved]
        return rows

    def start_chunk(rows, n_steps):
        params[rows], loss[rows] = select_best_candidate(
            residuals, starts[rows] if len(starts) > 1 else starts, rows
        )
        return run_steps(
            rows[
                np.isfinite(loss[rows])
                & (loss[rows] > 0)
                & (lower[rows] < upper[rows]).any(1)
            ],
            n_steps,
        )

    def resume_chunk(rows, n_steps):
        # Re-evaluate first, since ``linearized`` may reuse state cached by the last ``residuals`` call.
        residuals(params[rows, None], rows)
        return run_steps(rows, n_steps)

    params, loss, width = (
        np.empty((series, starts.shape[2])),
        np.empty(series),
        width or series,
    )
    lower, upper = np.broadcast_to(lower, params.shape), np.broadcast_to(
        upper, params.shape
    )
    total_steps = MAX_STEPS if series <= width else min(_INITIAL_STEPS, MAX_STEPS)
    unconverged = np.concatenate(
        [start_chunk(rows, total_steps) for rows in in_parts(np.arange(series), width)]
    )
    while len(unconverged) and (
        extra_steps := min(2 * total_steps, MAX_STEPS - total_steps)
    ):
        unconverged, total_steps = (
            np.concatenate(
                [
                    resume_chunk(rows, extra_steps)
                    for rows in in_parts(unconverged, width)
                ]
            ),
            total_steps + extra_steps,
        )
    return params, np.isfinite(loss) & ~np.isin(np.arange(series), unconverged)


def power_of_two_scale(values, axis):
    """Return a power of two near the largest magnitude. Dividing by it improves conditioning with no precision loss."""
    return np.ldexp(
        1.0, np.frexp(np.nan_to_num(np.abs(values)).max(axis, keepdims=True))[1]
    )
