"""Normality tests based on sample size, population skewness and Pearson kurtosis (3 for a normal distribution)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_OMNIBUS_ROWS = 8


def jarque_bera(n: Column, skewness: Column, kurtosis: Column) -> Column:
    return n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)


def _skewness_z_score(n: Column, skewness: Column) -> Column:
    """Convert skewness to a z-score using D'Agostino's (1970) transformation."""
    scaled = skewness * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    # Kurtosis of the sample skewness, expressed as excess kurtosis to preserve precision for large n.
    excess_kurtosis = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_1 = 2 * excess_kurtosis / (F.sqrt(4 + 2 * excess_kurtosis) + 2)
    return F.asinh(scaled * F.sqrt(w2_minus_1 / 2)) / F.sqrt(F.log1p(w2_minus_1) / 2)


def _kurtosis_z_score(n: Column, kurtosis: Column) -> Column:
    """Convert kurtosis to a z-score using Anscombe and Glynn's (1983) transformation."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    scaled = (kurtosis - 3 * (n - 1) / (n + 1)) / F.sqrt(variance)
    skew = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    dof = 6 + 8 / skew * (2 / skew + F.sqrt(1 + 4 / skew**2))
    ratio = F.try_divide(1 - 2 / dof, 1 + scaled * F.sqrt(2 / (dof - 4)))
    return (1 - 2 / (9 * dof) - F.cbrt(ratio)) / F.sqrt(2 / (9 * dof))


def omnibus_statistic(n: Column, skewness: Column, kurtosis: Column) -> Column:
    """Return D'Agostino and Pearson's K² statistic, or null if ``n`` is below ``MIN_OMNIBUS_ROWS``."""
    n = F.when(n >= MIN_OMNIBUS_ROWS, n.cast("double"))
    return _skewness_z_score(n, skewness) ** 2 + _kurtosis_z_score(n, kurtosis) ** 2


def chi_squared_2df_sf(statistic: Column) -> Column:
    """Return the p-value for either test: the chi-squared survival function with two degrees of freedom."""
    return F.exp(-statistic / 2)
