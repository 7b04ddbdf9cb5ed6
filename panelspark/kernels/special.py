"""Tail probabilities and critical values for the F and Student t distributions."""

import math

import numpy as np

# Above this many degrees of freedom the distributions are effectively unchanged, but log-gamma loses precision.
_MAX_DEGREES_OF_FREEDOM = 1e8


def _log_beta(a, b):
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)


def _incomplete_beta(a, b, x, complement):
    """Evaluate the regularized incomplete beta function at ``x = 1 - complement`` using Lentz's continued fraction."""
    swapped = x > (a + 1) / (a + b + 2)
    a, b, x, complement = np.where(
        swapped,
        np.broadcast_arrays(b, a, complement, x),
        np.broadcast_arrays(a, b, x, complement),
    )
    c = np.ones_like(x)
    d = 1 / (1 - (a + b) * x / (a + 1))
    fraction, unconverged = d, np.isfinite(x)
    for m in range(1, 10_000):
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        for term in (even, odd):
            c, d = 1 + term / c, 1 / (1 + term * d)
            fraction = np.where(unconverged, fraction * c * d, fraction)
        unconverged = unconverged & (np.abs(c * d - 1) > 1e-14)
        if not unconverged.any():
            break
    value = (
        np.exp(a * np.log(x) + b * np.log(complement) - _log_beta(a, b)) * fraction / a
    )
    return np.where(swapped, 1 - value, value)


def _clip_degrees_of_freedom(dof):
    return np.where(dof > 0, np.minimum(dof, _MAX_DEGREES_OF_FREEDOM), np.nan)


def f_survival(f, numerator_dof, denominator_dof):
    """Return the probability that an F variable exceeds ``f``, or NaN if the degrees of freedom are not positive."""
    d1 = _clip_degrees_of_freedom(numerator_dof)
    d2 = _clip_degrees_of_freedom(denominator_dof)
    odds = d1 * f / d2
    return _incomplete_beta(d2 / 2, d1 / 2, 1 / (1 + odds), 1 / (1 + 1 / odds))


def t_two_sided_p_value(t, dof):
    return f_survival(t * t, 1, dof)


def t_critical(dof, level):
    """Return the ``t`` with two-sided p-value ``1 - level``, using Newton's method, which converges from below."""
    unique_dof, inverse_idx = np.unique(
        _clip_degrees_of_freedom(dof), return_inverse=True
    )
    t = np.full(unique_dof.shape, 1e-3)
    log_norm_const = -_log_beta(unique_dof / 2, 0.5) - np.log(unique_dof) / 2
    for _ in range(60):
        density = np.exp(
            log_norm_const - (unique_dof + 1) / 2 * np.log1p(t * t / unique_dof)
        )
        step = (t_two_sided_p_value(t, unique_dof) - (1 - level)) / (2 * density)
        t = t + step
        if not (step > 1e-7 * t).any():
            break
    return t[inverse_idx]
