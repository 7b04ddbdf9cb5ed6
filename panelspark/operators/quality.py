"""Data quality checks for duplicate and missing periods, unreconciled totals, outliers and drift."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.names import column, with_pushdown_barrier, alias_columns
from panelspark.functions.numeric import to_double_array, mean, variance
from panelspark.operators import quantiles, skew
from panelspark.operators.index import PanelIndex
from panelspark.operators.panel import row_total
from panelspark.operators.profiling import QUANTILE_ACCURACY
from panelspark.operators.summary import Summary, distinct_periods, summarize

_PERIODS_PER_CHUNK = 65_536


@dataclass(frozen=True)
class OutlierRule:
    """IQR rule: outliers lie strictly more than ``reach`` interquartile ranges below Q1 or above Q3."""

    reach: float = 1.5
    min_values: int = 8

    def fences(self, q1: Column, q3: Column, n: Column) -> dict[str, Column]:
        """Return the ``low`` and ``high`` fences, which are null if ``n`` is below ``min_values``.

        The multiplier is a decimal literal so that decimal fences stay exact.
        """
        margin = F.expr(repr(self.reach)) * (q3 - q1)
        has_min_values = n >= self.min_values
        return {
            "low": F.when(has_min_values, q1 - margin),
            "high": F.when(has_min_values, q3 + margin),
        }


@dataclass(frozen=True)
class DriftRule:
    """Drift thresholds for comparing the mean and variance of the last ``recent`` values with the earlier baseline."""

    recent: int = 3
    min_earlier: int = 5
    mean_limit: float = 0.2
    variance_limit: float = 0.5
    # Added to the baseline statistic, so that a change from exactly zero is large instead of undefined.
    epsilon: float = 1e-9

    @property
    def min_values(self) -> int:
        return self.recent + self.min_earlier

    def change(self, baseline: Column, recent: Column) -> Column:
        return F.try_divide(recent - baseline, baseline + self.epsilon)

    def verdict(self, mean_change: Column, var_change: Column) -> list[Column]:
        has_drift = (F.abs(mean_change) > self.mean_limit) | (
            F.abs(var_change) > self.variance_limit
        )
        return alias_columns(
            mean_change=mean_change,
            var_change=var_change,
            drift=F.coalesce(has_drift, F.lit(False)),
        )


def duplicate_aggregates(row_count: Column, period: Column) -> list[Column]:
    """Return aggregates that summarize duplicates, given one row per period with its original ``row_count``."""
    duplicated_periods = F.sort_array(F.collect_list(F.when(row_count > 1, period)))
    return alias_columns(
        n_rows=F.sum(row_count),
        n_duplicates=F.sum(row_count - 1),
        repeated_periods=duplicated_periods,
    )


def duplicate_periods(df: DataFrame, index: PanelIndex) -> DataFrame:
    """Count the rows beyond the first in each period and list the duplicated periods. Null counts as one period."""
    counts_df = df.groupBy(*index.keys, index.period).count()
    return summarize(
        counts_df, index, *duplicate_aggregates(F.col("count"), F.col(index.period))
    )


def gaps(period_col: str) -> Column:
    """Return an aggregate that lists each range of missing periods as ``first`` and ``last``, in ascending order."""

    def gap_between(period: Column, next_period: Column) -> Column:
        return F.when(
            next_period - 1 > period,
            F.struct(*alias_columns(first=period + 1, last=next_period - 1)),
        )

    periods = distinct_periods(period_col)
    return F.array_compact(
        F.zip_with(periods, F.slice(periods, 2, F.size(periods)), gap_between)
    )


def expand_gaps(gap_ranges: Column) -> Column:
    """Expand ``gap_ranges`` into an array of individual periods."""
    return F.flatten(
        F.transform(gap_ranges, lambda gap: F.sequence(gap["first"], gap["last"]))
    )


def missing_periods(df: DataFrame, index: PanelIndex) -> DataFrame:
    """Return one row per missing period between each series' first and last. Long gaps are expanded in chunks."""
    periods_df = index.colocate(df.select(*index.keys, index.period).distinct())
    period = F.col(index.period)
    gap_end = F.col("_last")
    chunk_start = F.col("_start")
    next_period = F.lead(period).over(Window.partitionBy(*index.keys).orderBy(period))
    gaps_df = periods_df.withColumn("_last", next_period - 1).where(gap_end > period)
    chunks_df = gaps_df.withColumn(
        "_start", F.explode(F.sequence(period + 1, gap_end, F.lit(_PERIODS_PER_CHUNK)))
    )
    chunk_periods = F.sequence(
        chunk_start,
        F.least(F.try_add(chunk_start, F.lit(_PERIODS_PER_CHUNK - 1)), gap_end),
    )
    return chunks_df.select(*index.keys, F.explode(chunk_periods).alias(index.period))


def unreconciled_totals(
    df: DataFrame, component_cols: Sequence[str], total_col: str, tolerance: float
) -> DataFrame:
    """Return rows where ``total_col`` and ``sum_of_parts`` differ by more than ``tolerance``, with the ``difference``."""
    summed_df = df.withColumns(
        {
            "sum_of_parts": row_total(component_cols),
            "n_parts_missing": len(component_cols)
            - F.size(F.array_compact(to_double_array(component_cols))),
        }
    )
    return summed_df.withColumn(
        "difference", column(total_col) - F.col("sum_of_parts")
    ).where(F.abs("difference") > tolerance)


def _is_outside_fences(value_col: str) -> Column:
    return (column(value_col) < F.col("low")) | (column(value_col) > F.col("high"))


def outliers(
    value_col: str, label_col: str | None = None, rule: OutlierRule = OutlierRule()
) -> Summary:
    """Build a summary of the ``low`` and ``high`` fences and the ``outlier_count``.

    If ``label_col`` is given, ``outliers`` lists that column's values for the outlier rows.
    """

    def add_fences(df: DataFrame, index: PanelIndex) -> DataFrame:
        quartiles_df = index.with_quantiles(
            df, value_col, {"_q1": 0.25, "_q3": 0.75}, "_values"
        )
        return quartiles_df.withColumns(
            rule.fences(F.col("_q1"), F.col("_q3"), F.col("_values"))
        )

    aggregates = alias_columns(
        low=F.first("low").cast("double"),
        high=F.first("high").cast("double"),
        outlier_count=F.count_if(_is_outside_fences(value_col)),
    )
    if label_col:
        aggregates += alias_columns(
            outliers=F.sort_array(
                F.collect_list(F.when(_is_outside_fences(value_col), column(label_col)))
            )
        )
    return Summary(aggregates, add_fences)


def find_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rule: OutlierRule = OutlierRule(),
) -> DataFrame:
    """Return the rows outside their group's exact fences, along with those fences. Supports groups of any size."""
    result_df = quantiles.with_quantiles(
        df, keys, value_col, {"_q1": 0.25, "_q3": 0.75}, "_values"
    )
    fences = rule.fences(F.col("_q1"), F.col("_q3"), F.col("_values"))
    result_df = result_df.select(
        "*", with_pushdown_barrier(*alias_columns(**fences))
    ).where(_is_outside_fences(value_col))
    return result_df.select(
        *map(column, df.columns),
        F.col("low").cast("double"),
        F.col("high").cast("double"),
    )


def approximate_outlier_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rule: OutlierRule = OutlierRule(),
) -> DataFrame:
    """Approximate each group's quartiles, then take an exact count of the values outside the resulting fences."""
    values_df = df.select(*keys, column(value_col)).where(column(value_col).isNotNull())
    sketch = F.percentile_approx(column(value_col), [0.25, 0.75], QUANTILE_ACCURACY)
    sketch = F.when(F.count("*") >= rule.min_values, sketch)
    quartiles_df = values_df.groupBy(*keys).agg(
        *alias_columns(n=F.count("*"), q1=sketch[0], q3=sketch[1])
    )
    joined_df = skew.lookup_join(
        values_df,
        quartiles_df.withColumns(rule.fences(F.col("q1"), F.col("q3"), F.col("n"))),
        keys,
    )
    return joined_df.groupBy(*keys, "n", "q1", "q3").agg(
        F.count_if(_is_outside_fences(value_col)).alias("outlier_count")
    )


def drift(value_col: str, rule: DriftRule = DriftRule()) -> Summary:
    """Build a summary of ``mean_change`` and ``var_change``, as fractions, and the ``drift`` flag.

    If the series is too short, both changes are null and ``drift`` is false.
    """
    position_col = f"_seen_{value_col}"
    count_col = f"_count_{value_col}"
    value = F.when(column(count_col) >= rule.min_values, column(value_col))
    is_recent = column(position_col) > column(count_col) - rule.recent
    baseline = F.when(~is_recent, value)
    recent = F.when(is_recent, value)
    return Summary(
        rule.verdict(
            rule.change(mean(baseline), mean(recent)),
            rule.change(variance(baseline), variance(recent)),
        ),
        lambda df, index: index.with_position(df, position_col, count_col, value_col),
    )


def drift_history(
    df: DataFrame, index: PanelIndex, value_col: str, rule: DriftRule = DriftRule()
) -> DataFrame:
    """Run the drift check as of every period. ``streak`` counts the consecutive drifting periods ending there."""
    value = column(value_col)
    position = F.col("_position")
    baseline_window = index.window.rowsBetween(Window.unboundedPreceding, -rule.recent)
    recent_window = index.window.rowsBetween(1 - rule.recent, Window.currentRow)
    expanding_window = index.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Means of identical values can differ by floating-point error, but their windowed variance is exactly 0.
    mean_change = F.when(
        F.min(value).over(expanding_window) == F.max(value).over(expanding_window), 0.0
    ).otherwise(
        rule.change(
            F.try_divide(
                F.sum(value).over(baseline_window).cast("double"),
                F.count(value).over(baseline_window),
            ),
            F.sum(value).over(recent_window).cast("double") / rule.recent,
        )
    )
    changes_df = df.where(value.isNotNull()).withColumns(
        {
            "_position": F.row_number().over(index.window),
            "mean_change": mean_change,
            "var_change": rule.change(
                F.var_samp(value).over(baseline_window),
                F.var_samp(value).over(recent_window),
            ),
        }
    )
    drift_df = changes_df.where(position >= rule.min_values).select(
        *index.columns,
        position,
        *rule.verdict(F.col("mean_change"), F.col("var_change")),
    )
    last_stable_position = F.coalesce(
        F.max(F.when(~F.col("drift"), position)).over(expanding_window),
        F.lit(rule.min_values - 1),
    )
    return drift_df.withColumn("streak", position - last_stable_position).drop(
        "_position"
    )


def alerts(
    df: DataFrame,
    index: PanelIndex,
    value_col: str,
    outlier_rule: OutlierRule = OutlierRule(),
    drift_rule: DriftRule = DriftRule(),
) -> DataFrame:
    """Return one row per series, with ``alerts`` mapping each failed check to its metric. Periods must be unique."""
    expected_periods = F.max(index.period).cast("long") - F.min(index.period) + 1
    metrics_df = summarize(
        df,
        index,
        outliers(value_col, rule=outlier_rule),
        drift(value_col, drift_rule),
        (expected_periods - F.count("*")).alias("gaps"),
    )
    checks = {
        f"missing_{index.period}s": ("gaps", 0),
        "outliers": ("outlier_count", 0),
        "mean_drift": ("mean_change", drift_rule.mean_limit),
        "variance_drift": ("var_change", drift_rule.variance_limit),
    }
    violations = [
        F.when(F.abs(name) > threshold, F.col(name).cast("double"))
        for name, threshold in checks.values()
    ]
    failed_checks = F.map_filter(
        F.map_from_arrays(F.lit(list(checks)), F.array(*violations)),
        lambda _, metric: metric.isNotNull(),
    )
    return metrics_df.select(*index.keys, failed_checks.alias("alerts"))
