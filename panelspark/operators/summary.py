"""Composable per-series aggregates that are computed in a single aggregation, without joins."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.index import PanelIndex


@dataclass(frozen=True)
class Summary:
    """Aliased ``aggregates``, and a ``prepare`` step that adds the helper columns they depend on."""

    aggregates: Sequence[Column]
    prepare: Callable[[DataFrame, PanelIndex], DataFrame] = lambda df, index: df


def summarize(df: DataFrame, index: PanelIndex, *specs: Summary | Column) -> DataFrame:
    """Return one row per series: its keys, followed by the columns of each summary or aggregate expression."""
    aggregates = []
    for spec in specs:
        summary = spec if isinstance(spec, Summary) else Summary([spec])
        df = summary.prepare(df, index)
        aggregates.extend(summary.aggregates)
    return df.groupBy(*index.keys).agg(*aggregates)


def collect_in_time_order(
    index: PanelIndex, value: Column, where: Column | None = None
) -> Column:
    """Aggregate a series into a time-ordered array, for models that process it sequentially.

    Use only on a panel with about one row per period, never on the underlying fact table.
    """
    entry = F.struct(*index.order, value.alias("_entry"))
    return F.sort_array(
        F.collect_list(entry if where is None else F.when(where, entry))
    )["_entry"]


def distinct_periods(period: str) -> Column:
    """Aggregate the distinct non-null periods into a sorted array, whose size is bounded by the date range."""
    return F.sort_array(F.collect_set(period))


def last_observation(
    index: PanelIndex, value: Column, where: Column | None = None
) -> Column:
    """Aggregate a series to the ``value`` of its last row, or of the last row that satisfies ``where``."""
    sort_key = F.struct(*index.order)
    return F.max_by(value, sort_key if where is None else F.when(where, sort_key))
