"""Linear models fitted from sufficient statistics: counts, means and population covariances.

The response, if any, is the last variable. Per-term arrays start with the intercept.
"""

import numpy as np

from panelspark.kernels.linalg import (
    matvec,
    diagonal,
    inflation,
    pseudo_inverse,
    cov_to_corr,
    sweep_regressors,
)
from panelspark.kernels.special import f_survival, t_critical, t_two_sided_p_value

VIF_SCHEMA = "vif array<double>"
PRUNING_SCHEMA = "removed_in array<int>, vif array<double>"
OLS_SCHEMA = """rank int, well_posed boolean, unexplained double, f_statistic double, f_p double,
    condition_number double, t_critical double, slopes array<double>, estimate array<double>,
    std_error array<double>, p_value array<double>, vif array<double>,
    scaled_estimate array<double>, scaled_std_error array<double>"""
PRUNED_OLS_SCHEMA = f"{OLS_SCHEMA}, removed_in array<int>"
PENALIZED_SCHEMA = (
    "independent boolean, scales array<double>, slopes array<array<double>>"
)


def compute_vif(mean, cov):
    """Compute variance inflation factors for the intercept (from its uncentred R^2) and every variable."""
    corr, scale = cov_to_corr(cov)
    scaled_mean = np.where(diagonal(cov) > 0, mean / scale, np.sign(mean))
    vif = inflation(
        corr,
        np.concatenate(
            [scaled_mean[:, None], np.broadcast_to(np.eye(cov.shape[1]), cov.shape)], 1
        ),
    )
    vif[:, 0] += 1
    return {"vif": vif}


def prune_by_vif(cov, *, limit, removal_priority):
    """Drop the highest-VIF variable until no VIF exceeds ``limit``. ``removed_in`` is 0 for retained variables."""
    corr, _ = cov_to_corr(cov)
    removed_in = np.zeros(cov.shape[:2], np.int32)
    vif = inflation(corr)
    for step in range(1, cov.shape[1] + 1):
        rows = np.flatnonzero(vif.max(1) > limit)
        is_max = vif[rows] >= vif[rows].max(1, keepdims=True) * (1 - 1e-9)
        drop_idx = np.where(
            is_max, np.broadcast_to(removal_priority, vif.shape)[rows], -1
        ).argmax(1)
        removed_in[rows, drop_idx] = step
        corr[rows, drop_idx, :] = corr[rows, :, drop_idx] = 0
        corr[rows, drop_idx, drop_idx] = 1
        vif[rows] = inflation(corr[rows])
    return {"removed_in": removed_in, "vif": np.where(removed_in > 0, np.nan, vif)}


def _build_unscaling_matrix(mean, scale):
    """Build the matrix that maps the response mean and standardized slopes to unscaled coefficients."""
    n_terms = mean.shape[1] + 1
    matrix = (
        np.eye(n_terms)
        / np.concatenate([np.ones((len(mean), 1)), scale], 1)[:, None, :]
    )
    matrix[:, 0, 1:] = -mean / scale
    return matrix


def _add_intercept_block(block):
    """Prepend a row and column to ``block`` for the intercept, which is orthogonal to centred variables."""
    matrix = np.pad(block, ((0, 0), (1, 0), (1, 0)))
    matrix[:, 0, 0] = 1
    return matrix


def _min_norm_projection(null_directions, identified):
    """Return the projection that removes the null space component of a solution."""
    directions = np.nan_to_num(null_directions * ~identified[:, :, None])
    norms = np.linalg.norm(directions, axis=1, keepdims=True)
    directions = directions / np.where(norms > 0, norms, 1)
    null_projection = directions @ np.linalg.pinv(directions, rcond=1e-13)
    return np.eye(null_projection.shape[1]) - null_projection * ~identified[:, None, :]


def _condition_number(mean, cov, inverse_gram):
    """Return the condition number of the unscaled design matrix.

    The smallest singular value is computed from the inverse Gram matrix to limit rounding error.
    """
    design_means = np.concatenate([np.ones((len(mean), 1)), mean], 1)
    gram = (
        np.pad(cov, ((0, 0), (1, 0), (1, 0)))
        + design_means[:, :, None] * design_means[:, None]
    )
    max_eigvals = [
        np.linalg.eigvalsh(np.nan_to_num(matrix, posinf=0, neginf=0))[:, -1]
        for matrix in (gram, inverse_gram)
    ]
    return np.sqrt(max_eigvals[0] * max_eigvals[1])


def fit_ols(mean, cov, n, *, level):
    """Fit ordinary least squares with an intercept and classical standard errors.

    Under collinearity, ``estimate`` is the minimum-norm solution, while ``slopes`` drops each regressor
    that is collinear with earlier ones. The ``scaled_*`` outputs are per standard deviation of the regressor.
    """
    corr, scale = cov_to_corr(cov)
    x_mean = mean[:, :-1]
    x_scale = scale[:, :-1]
    y_scale = scale[:, -1:]
    swept, retained = sweep_regressors(corr)
    rank = retained.sum(1) + 1
    unexplained = np.where(rank < n, np.clip(swept[:, -1, -1], 0, 1), 0)
    error_variance = (unexplained / (n - rank))[:, None] * y_scale**2
    vif = compute_vif(x_mean, cov[:, :-1, :-1])["vif"]

    unscale = _build_unscaling_matrix(x_mean, x_scale)
    swept_retained = swept[:, :-1, :-1] * retained[:, :, None]
    scaled_slopes = swept[:, :-1, -1] * retained * y_scale
    # Each dropped regressor minus its fit on the retained ones is a null direction: it changes no fitted value.
    null_directions = unscale[:, :, 1:] @ (
        (np.eye(retained.shape[1]) - swept_retained) * ~retained[:, None, :]
    )
    transform = _min_norm_projection(null_directions, np.isfinite(vif)) @ unscale
    estimate = matvec(transform, np.concatenate([mean[:, -1:], scaled_slopes], 1))
    inverse_gram = (
        transform
        @ _add_intercept_block(-swept_retained * retained[:, None, :])
        @ transform.mT
    )
    std_error = np.sqrt(error_variance * diagonal(inverse_gram))

    f_statistic = (1 - unexplained) / (rank - 1) / (unexplained / (n - rank))
    inverse_corr = pseudo_inverse(corr[:, :-1, :-1])
    return {
        "rank": rank.astype(np.int32),
        "well_posed": np.isfinite(inflation(corr)).all(1) & (rank < n),
        "unexplained": np.where(cov[:, -1, -1] > 0, unexplained, np.nan),
        "f_statistic": f_statistic,
        "f_p": np.where(
            cov[:, -1, -1] > 0, f_survival(f_statistic, rank - 1, n - rank), np.nan
        ),
        "condition_number": np.where(
            retained.all(1),
            _condition_number(x_mean, cov[:, :-1, :-1], inverse_gram),
            np.inf,
        ),
        "t_critical": t_critical(n - rank, level),
        "slopes": scaled_slopes / x_scale,
        "estimate": estimate,
        "std_error": std_error,
        "p_value": t_two_sided_p_value(estimate / std_error, (n - rank)[:, None]),
        "vif": vif,
        "scaled_estimate": matvec(inverse_corr, corr[:, :-1, -1]) * y_scale,
        "scaled_std_error": np.sqrt(error_variance * diagonal(inverse_corr)),
    }


def pruned_least_squares(mean, cov, n, removal_priority, *, limit, level):
    """Run ``fit_ols`` after VIF pruning. Pruned regressors are treated as all-zero columns."""
    removed_in = prune_by_vif(
        cov[:, :-1, :-1], limit=limit, removal_priority=removal_priority
    )["removed_in"]
    retained = np.pad(removed_in == 0, ((0, 0), (0, 1)), constant_values=True)
    mean = np.where(retained, mean, 0)
    cov = np.where(retained[:, :, None] & retained[:, None], cov, 0)
    return fit_ols(mean, cov, n, level=level) | {"removed_in": removed_in}


def _solve_lasso(corr, target, alpha):
    """Minimize ``b' corr b / 2 - target' b + alpha |b|`` exactly, using feature-sign search (Lee et al. 2007).

    Coordinate descent would converge slowly because a fund's drivers are nearly collinear. In exact
    arithmetic a sign pattern never repeats, so a series that revisits one is optimal up to rounding error.
    """
    n_features = target.shape[1]
    slopes = np.zeros_like(target)
    rows = np.arange(len(target))
    optimal_on_support = np.ones(len(target), bool)
    visited = np.empty((0, *slopes.shape))
    while True:
        neg_gradient = (target[rows] - matvec(corr[rows], slopes[rows])) * (
            slopes[rows] == 0
        )
        unconverged = ~optimal_on_support | (
            np.abs(neg_gradient).max(1) > alpha * (1 + 1e-9)
        )
        sign_pattern = np.full(slopes.shape, np.nan)
        sign_pattern[rows[optimal_on_support]] = np.sign(
            slopes[rows[optimal_on_support]]
        )
        unconverged &= ~(visited == sign_pattern).all(2).any(0)[rows]
        visited = np.concatenate([visited, sign_pattern[None]])
        rows = rows[unconverged]
        neg_gradient = neg_gradient[unconverged]
        optimal_on_support = optimal_on_support[unconverged]
        if not len(rows):
            return slopes
        current = slopes[rows]
        entering = (
            np.arange(n_features) == np.abs(neg_gradient).argmax(1)[:, None]
        ) & optimal_on_support[:, None]
        signs = np.sign(np.where(entering, neg_gradient, current))
        support = signs != 0
        eigvals, eigvecs = np.linalg.eigh(
            np.where(
                support[:, :, None] & support[:, None], corr[rows], np.eye(n_features)
            )
        )
        rotated = matvec(
            eigvecs.mT, (target[rows] - alpha * signs) * support
        ) / np.maximum(eigvals, 1e-14)
        proposed = matvec(eigvecs, rotated) * support
        zero_crossing = np.where(
            proposed * signs < 0, current / (current - proposed), np.inf
        )
        step_size = np.minimum(zero_crossing.min(1, keepdims=True), 1)
        slopes[rows] = np.where(
            zero_crossing <= step_size, 0, current + step_size * (proposed - current)
        )
        optimal_on_support = step_size[:, 0] == 1


def fit_penalized_slopes(cov, n, *, penalties):
    """Fit unscaled slopes for each ``(ridge, lasso)`` pair of penalties on the standardized slopes.

    Constant features get slope 0. ``independent`` is true when none of the non-constant features are collinear.
    """
    corr, scale = cov_to_corr(cov)
    feature_corr = corr[:, :-1, :-1]
    target = corr[:, :-1, -1] * scale[:, -1:]
    slopes = []
    for ridge, lasso in penalties:
        ridge_corr = feature_corr + np.eye(target.shape[1]) * (ridge / n)[:, None, None]
        slopes.append(
            _solve_lasso(ridge_corr, target, lasso)
            if lasso
            else matvec(pseudo_inverse(ridge_corr), target)
        )
    has_variance = diagonal(feature_corr) > 0
    return {
        "independent": (np.isfinite(inflation(feature_corr)) | ~has_variance).all(1),
        "scales": scale,
        "slopes": np.stack(slopes, 1) * (has_variance / scale[:, :-1])[:, None],
    }
