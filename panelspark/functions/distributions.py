"""Standard normal distribution functions, which Spark SQL lacks, as native expressions that run in the JVM.

Each function references its argument many times, so it takes a column name rather than an expression.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.names import quote_identifier

# Numerator and denominator of Hart's (1968) approximation 5666 to the normal tail, lowest power first.
_CDF_TAIL_COEFFS = (
    (
        220.206867912376,
        221.213596169931,
        112.079291497871,
        33.912866078383,
        6.37396220353165,
        0.700383064443688,
        0.0352624965998911,
    ),
    (
        440.413735824752,
        793.826512519948,
        637.333633378831,
        296.564248779674,
        86.7807322029461,
        16.064177579207,
        1.75566716318264,
        0.0883883476483184,
    ),
)

# Numerators and denominators of Acklam's approximation to the normal quantile, lowest power first.
_QUANTILE_CENTRAL_COEFFS = (
    (
        2.506628277459239,
        -30.66479806614716,
        138.3577518672690,
        -275.9285104469687,
        220.9460984245205,
        -39.69683028665376,
    ),
    (
        1.0,
        -13.28068155288572,
        66.80131188771972,
        -155.6989798598866,
        161.5858368580409,
        -54.47609879822406,
    ),
)
_QUANTILE_TAIL_COEFFS = (
    (
        2.938163982698783,
        4.374664141464968,
        -2.549732539343734,
        -2.400758277161838,
        -0.3223964580411365,
        -0.007784894002430293,
    ),
    (
        1.0,
        3.754408661907416,
        2.445134137142996,
        0.3224671290700398,
        0.007784695709041462,
    ),
)


def _horner_sql(x: str, coefficients: Sequence[float]) -> str:
    constant, *higher_order = coefficients
    return (
        f"({constant!r}D + {x} * {_horner_sql(x, higher_order)})"
        if higher_order
        else f"{constant!r}D"
    )


def _rational_sql(x: str, coefficients: tuple[Sequence[float], Sequence[float]]) -> str:
    return f"({_horner_sql(x, coefficients[0])} / {_horner_sql(x, coefficients[1])})"


def evaluate_polynomial(col_name: str, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial on the named column, with coefficients ordered lowest power first."""
    return F.expr(_horner_sql(quote_identifier(col_name), coefficients))


def normal_cdf(col_name: str) -> Column:
    """Evaluate the standard normal cumulative distribution function on the named column."""
    z = f"abs({quote_identifier(col_name)})"
    continued_fraction = (
        f"({z} + 1 / ({z} + 2 / ({z} + 3 / ({z} + 4 / ({z} + 0.65D)))))"
    )
    scaled_tail = f"if({z} < 7.07D, {_rational_sql(z, _CDF_TAIL_COEFFS)}, 1 / sqrt(2 * pi()) / {continued_fraction})"
    tail = f"exp(-{z} * {z} / 2) * {scaled_tail}"
    return F.expr(f"if({quote_identifier(col_name)} > 0, 1 - {tail}, {tail})")


def normal_quantile(col_name: str) -> Column:
    """Evaluate the inverse of ``normal_cdf`` on (0, 1), with a relative error of about 1e-9."""
    p = quote_identifier(col_name)
    offset = f"({p} - 0.5D)"
    central = f"{offset} * {_rational_sql(f'({offset} * {offset})', _QUANTILE_CENTRAL_COEFFS)}"
    tail = f"-signum({offset}) * {_rational_sql(f'sqrt(-2 * ln(least({p}, 1 - {p})))', _QUANTILE_TAIL_COEFFS)}"
    return F.expr(f"if(abs({offset}) <= 0.47575D, {central}, {tail})")
