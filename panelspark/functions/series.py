"""Arithmetic on short time series stored in array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.names import alias_columns


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def demean(values: Column) -> Column:
    """Subtract the mean from each value, returning doubles."""
    return F.zip_with(
        values,
        F.array_repeat(F.try_divide(total(values), F.size(values)), F.size(values)),
        _subtract,
    )


def _subtract(left: Column, right: Column) -> Column:
    return left - right


def _lagged_slices(values: Column, lag: Column | int) -> tuple[Column, Column]:
    """Return two aligned slices of the series: one without the first ``lag`` values and one without the last ``lag``."""
    length = F.greatest(F.size(values) - lag, F.lit(0))
    return F.slice(values, lag + 1, length), F.slice(values, 1, length)


def differenced(values: Column) -> Column:
    """Return the first differences of the series. Decimals stay exact."""
    return F.zip_with(*_lagged_slices(values, 1), _subtract)


def lagged_product_sum(values: Column, lag: Column | int) -> Column:
    """Return the sum of ``values[t] * values[t - lag]`` over the series."""
    return total(
        F.zip_with(
            *_lagged_slices(values, lag), lambda current, lagged: current * lagged
        )
    )


def sum_squared_cumsums(values: Column) -> Column:
    """Return the sum of the squared cumulative sums of the series."""

    def accumulate(acc: Column, x: Column) -> Column:
        cumsum = acc["running"] + x
        return F.struct(
            *alias_columns(running=cumsum, squares=acc["squares"] + cumsum * cumsum)
        )

    return F.aggregate(
        values,
        F.struct(*alias_columns(running=F.lit(0.0), squares=F.lit(0.0))),
        accumulate,
    )["squares"]


def sum_squared_rolling_sums(values: Column, window_size: Column) -> Column:
    """Return the sum of the squared rolling sums of the series, including partial windows at both ends."""
    lagged = F.concat(F.array_repeat(F.lit(0.0), window_size), values)
    return sum_squared_cumsums(
        F.zip_with(values, lagged, lambda new, old: F.coalesce(new, F.lit(0.0)) - old)
    )


def power_sum(values: Column, power: int) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x**power)
