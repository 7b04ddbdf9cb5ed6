"""Growth rates, row-over-row changes, and projections based on historical growth.

Rates are per row rather than per unit of time: consecutive values count as one step even across a gap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns
from panelspark.functions.numeric import finite_or_null, safe_divide, relative_change
from panelspark.operators.columns import complete_cases, is_decimal
from panelspark.operators.index import PanelIndex
from panelspark.operators.panel import melt, explode_forecast_steps
from panelspark.operators.summary import Summary, summarize


def _previous(name: str) -> Column:
    return column(f"_previous_{name}")


def _with_previous(df: DataFrame, index: PanelIndex, names: Sequence[str]) -> DataFrame:
    return index.with_previous(df, {f"_previous_{name}": name for name in names})


def growth_rates(value: str) -> Summary:
    """Build a summary of ``cagr`` and ``mean_growth`` over the non-null values, expressed as fractions.

    CAGR requires at least two values, with the first and last positive. The mean skips changes from zero.
    """
    x = column(value)
    position_col = f"_seen_{value}"
    n = F.count(column(value))
    position = F.when(x.isNotNull(), column(position_col))
    first = F.min_by(x, position)
    last = F.max_by(x, position)

    def prepare(df: DataFrame, index: PanelIndex) -> DataFrame:
        return _with_previous(
            index.with_position(df, position_col, f"_count_{value}", value),
            index,
            [value],
        )

    cagr = F.when(
        (n > 1) & (first > 0) & (last > 0),
        F.pow(safe_divide(last, first), safe_divide(F.lit(1), n - 1)) - 1,
    )
    return Summary(
        alias_columns(
            cagr=cagr, mean_growth=F.avg(relative_change(x, _previous(value)))
        ),
        prepare,
    )


def _forward_filled_change(name: str) -> Column:
    return relative_change(F.coalesce(column(name), _previous(name)), _previous(name))


def percent_changes(
    df: DataFrame, index: PanelIndex, measures: Sequence[str]
) -> DataFrame:
    """Compute each measure's ``change`` from the previous row, as a fraction.

    Nulls are forward-filled, so the values 1, null, 2 give the changes null, 0, 1.
    """
    long_df = _with_previous(
        melt(df, measures, index.columns), index.by("measure"), ["value"]
    )
    return long_df.select(
        *index.columns,
        "measure",
        "value",
        _forward_filled_change("value").alias("change"),
    )


def difference_name(name: str) -> str:
    return f"d_{name}"


def first_differences(
    df: DataFrame,
    index: PanelIndex,
    measures: Sequence[str],
    levels: Sequence[str] = (),
) -> DataFrame:
    """Compute ``d_<measure>`` between consecutive complete rows. Measures in ``levels`` are not differenced."""
    lagged_df = _with_previous(complete_cases(df, measures), index, measures)

    def build_feature(name: str) -> Column:
        if name in levels:
            return column(name).cast("double").alias(name)
        # Subtract decimals directly to keep monetary amounts exact. Cast other types to avoid integer overflow.
        current = column(name) if is_decimal(df, name) else column(name).cast("double")
        return finite_or_null((current - _previous(name)).cast("double")).alias(
            difference_name(name)
        )

    return lagged_df.where(_previous(measures[0]).isNotNull()).select(
        *index.columns, *map(build_feature, measures)
    )


def growth_paths(index: PanelIndex, measures: Sequence[str]) -> Summary:
    """Build a summary of ``last_period`` and ``paths``.

    ``paths`` holds each measure's ``last`` value and mean ``growth`` (0 if undefined).
    """
    paths = [
        F.struct(
            *alias_columns(
                measure=F.lit(name),
                last=F.max_by(column(name).cast("double"), "_row"),
                growth=F.coalesce(F.avg(_forward_filled_change(name)), F.lit(0.0)),
            )
        )
        for name in measures
    ]

    def prepare(df: DataFrame, index: PanelIndex) -> DataFrame:
        return _with_previous(index.with_position(df, "_row", "_rows"), index, measures)

    return Summary(
        alias_columns(last_period=F.max(index.period), paths=F.array(*paths)), prepare
    )


def projected(path: Column, step: Column) -> Column:
    """Return the value of a ``growth_paths`` entry after compounding its growth for ``step`` periods."""
    return path["last"] * F.pow(1 + path["growth"], step)


def project_measures(
    df: DataFrame, index: PanelIndex, measures: Sequence[str], steps: int
) -> DataFrame:
    """Extrapolate each measure from the series' last row at its mean growth rate; null if the last value is null."""
    paths_df = summarize(df, index, growth_paths(index, measures)).withColumn(
        "path", F.explode("paths")
    )
    return explode_forecast_steps(paths_df, index, steps).select(
        *index.keys,
        "path.measure",
        "step",
        index.period,
        "path.growth",
        projected(F.col("path"), F.col("step")).alias("projected"),
    )
