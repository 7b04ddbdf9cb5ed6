"""Arithmetic and aggregate expressions that safely handle zeros, constant columns and non-finite values."""

import json
import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.names import column, quote_identifier


def finite_or_null(value: Column) -> Column:
    """Replace infinity and NaN with null. The modulo preserves finite values and evaluates ``value`` only once."""
    return F.nanvl(value % math.inf, F.lit(None))


def all_not_null(col_names: Sequence[str]) -> Column:
    """Return whether all of the named columns are non-null."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in col_names)
        or "true"
    )


def to_double_array(col_names: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return F.array(*[column(name).cast("double") for name in col_names])


def sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null for a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def relative_change(current: Column, previous: Column) -> Column:
    """Return ``current / previous - 1``, or null where it is undefined."""
    return finite_or_null(safe_divide(current, previous) - 1)


def ordinal(major: Column, minor: Column) -> Column:
    """Encode ``major`` (up to 18 digits) and ``minor`` (any 64-bit integer) as one exact decimal sort key.

    Unlike a struct, the key can be binned, and aggregating by it does not require a sort.
    """
    return major.cast("decimal(18,0)") * F.expr(str(2**64)) + minor.cast("long")


def interpolate(x: Column, points: Sequence[tuple[float, float]]) -> Column:
    """Linearly interpolate between ``points`` at ``x``, clamping to the endpoint values outside their range."""
    result = F.when(x < points[0][0], points[0][1])
    for (x0, y0), (x1, y1) in pairwise(points):
        result = result.when(x < x1, y0 + (x - x0) * ((y1 - y0) / (x1 - x0)))
    return result.when(x.isNotNull(), points[-1][1])


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array of any length from JSON, since ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def bucket_index(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Return the 0-based index of the last of the ascending ``lower_bounds`` that is <= ``value``, or 0 if none is."""
    bounds = array_literal(lower_bounds, "bigint")
    strides = F.lit(
        [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))]
    )

    def binary_search(x: Column) -> Column:
        return F.aggregate(
            strides,
            F.lit(0),
            lambda i, step: F.when(F.get(bounds, i + step) <= x, i + step).otherwise(i),
        )

    # Wrap the value in an array so that it is evaluated once rather than at every search step.
    return F.transform(F.array(value), binary_search)[0]


def is_constant(value: Column) -> Column:
    """Aggregate: return whether all non-null values are equal. Unlike checking for zero variance, this is exact."""
    return F.min(value) == F.max(value)


def mean(value: Column) -> Column:
    """Aggregate: return the mean as a double. A constant column yields exactly its value."""
    return F.when(is_constant(value), F.min(value).cast("double")).otherwise(
        safe_divide(F.sum(value), F.count(value))
    )


def variance(value: Column) -> Column:
    """Aggregate: return the sample variance. A constant column yields exactly 0, regardless of partitioning."""
    return F.when(is_constant(value) & (F.count(value) > 1), 0.0).otherwise(
        F.var_samp(value)
    )


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: return Pearson's r over pairwise-complete rows, or null if either column is constant on them."""
    both_vary = ~is_constant(F.when(y.isNotNull(), x)) & ~is_constant(
        F.when(x.isNotNull(), y)
    )
    r = F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x))
    )
    return F.when(
        both_vary & (F.abs(r) < math.inf),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)),
    )
