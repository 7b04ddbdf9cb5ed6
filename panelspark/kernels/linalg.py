"""Linear algebra helpers for correlation matrices and collinearity detection."""

import numpy as np

# A variable is treated as collinear when 1 - R^2 of its regression on the other variables is below this.
COLLINEARITY_TOLERANCE = 1e-9
# Correlation matrix eigenvalues below this are treated as zero: rounding error from an exact linear dependence.
_EIGENVALUE_TOLERANCE = 1e-12
_LOADING_TOLERANCE = 1e-15


def matvec(matrix, vector):
    return (matrix @ vector[..., None])[..., 0]


def diagonal(matrix):
    return np.diagonal(matrix, axis1=-2, axis2=-1)


def cov_to_corr(cov):
    """Return the correlation matrix and standard deviations. Constant variables get zero correlations and scale 1."""
    has_variance = diagonal(cov) > 0
    scale = np.sqrt(np.where(has_variance, diagonal(cov), 1))
    inv_scale = has_variance / scale
    return (
        np.nan_to_num(
            cov * inv_scale[..., :, None] * inv_scale[..., None, :], posinf=0, neginf=0
        ),
        scale,
    )


def sweep(matrix, k):
    """Apply the sweep operator (Goodnight 1979) to variable ``k``, unless it is collinear with those already swept.

    In the result, the swept block holds its negative inverse, the unswept block holds residual cross-products, and
    the off-diagonal blocks hold regression coefficients. Returns the new matrix and a mask of where ``k`` was swept.
    """
    valid_pivot = matrix[..., k, k] >= COLLINEARITY_TOLERANCE
    pivot = np.where(valid_pivot, matrix[..., k, k], 1)
    coefficients = matrix[..., k, :] / pivot[..., None]
    swept = matrix - matrix[..., :, k, None] * coefficients[..., None, :]
    swept[..., k, :] = swept[..., :, k] = coefficients
    swept[..., k, k] = -1 / pivot
    return np.where(valid_pivot[..., None, None], swept, matrix), valid_pivot


def sweep_regressors(corr):
    """Sweep all but the last variable, in order. Return the swept matrix and a mask of the retained regressors."""
    retained = np.zeros((*corr.shape[:-2], corr.shape[-1] - 1), bool)
    for k in range(retained.shape[-1]):
        corr, retained[..., k] = sweep(corr, k)
    return corr, retained


def _eigendecompose(corr):
    """Return eigenvectors and reciprocal eigenvalues, using 0 for null space directions."""
    eigvals, eigvecs = np.linalg.eigh(corr)
    return eigvecs, np.where(
        eigvals > _EIGENVALUE_TOLERANCE,
        1 / np.maximum(eigvals, _EIGENVALUE_TOLERANCE),
        0,
    )


def pseudo_inverse(corr):
    eigvecs, inv_eigvals = _eigendecompose(corr)
    return (eigvecs * inv_eigvals[..., None, :]) @ eigvecs.mT


def inflation(corr, contrasts=None):
    """Return each variable's variance inflation factor (VIF), ``1 / (1 - R^2)``; infinite if constant or collinear.

    A variable that is not involved in an exact linear dependence among the others still has a finite VIF.
    If ``contrasts`` is given, return ``c' inv(corr) c`` for each of its rows ``c`` instead.
    """
    eigvecs, inv_eigvals = _eigendecompose(corr)
    loadings = (eigvecs if contrasts is None else contrasts @ eigvecs) ** 2
    vif = matvec(loadings, inv_eigvals)
    is_collinear = matvec(loadings, inv_eigvals == 0) > _LOADING_TOLERANCE * np.maximum(
        vif, 1
    )
    return np.where(is_collinear | (vif > 1 / COLLINEARITY_TOLERANCE), np.inf, vif)
