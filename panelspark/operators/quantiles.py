"""Exact quantiles for groups of any size.

Spark's ``percentile`` keeps a whole group in one task's memory. Here regular groups are sorted in
a window, which can spill to disk, and large groups are never shuffled into one partition: the target
ranks are located by iteratively refining histograms. Decimal values are interpolated with decimal
arithmetic, so that comparing a value with a quantile is exact.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns
from panelspark.functions.numeric import safe_divide
from panelspark.operators import skew
from panelspark.operators.columns import is_decimal
from panelspark.runtime import computed_once, scratch_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_BUCKETS_PER_LOG_UNIT = 32
_BUCKETS_PER_REFINEMENT = 4096


def _neighbour_ranks(n: Column, probabilities: Mapping[str, float]) -> list[Column]:
    """Return the 1-based ranks of the two values that each quantile is interpolated between."""
    offsets = [(n - 1) * p for p in probabilities.values()]
    return [
        round_fn(offset) + 1 for offset in offsets for round_fn in (F.floor, F.ceil)
    ]


def _interpolation_fraction(n: Column, p: float, as_decimal: bool) -> Column:
    """Return the quantile's fractional position between its lower and upper neighbours, optionally as a decimal."""
    scale = max(1, -Decimal(str(p)).as_tuple().exponent)
    numerator = (n - 1) * round(p * 10**scale) % 10**scale
    if not as_decimal:
        return numerator / 10**scale
    return (numerator.cast(f"decimal({scale},0)") * Decimal(1).scaleb(-scale)).cast(
        f"decimal({scale},{scale})"
    )


def _interpolate_quantiles(
    n: Column, neighbours: Column, probabilities: Mapping[str, float], as_decimal: bool
) -> list[Column]:
    quantiles = []
    for i, (name, p) in enumerate(probabilities.items()):
        lower = neighbours[2 * i]
        upper = neighbours[2 * i + 1]
        quantiles.append(
            (lower + _interpolation_fraction(n, p, as_decimal) * (upper - lower)).alias(
                name
            )
        )
    return quantiles


def _bucket_aggregates() -> list[Column]:
    return alias_columns(size=F.count("*"), low=F.min("_value"), high=F.max("_value"))


def _preceding_row_count(*partition_cols: str) -> Column:
    cumulative_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(cumulative_window) - F.col("size")


def _select_rank_buckets(buckets_df: DataFrame) -> DataFrame:
    """Keep the bucket that contains each target rank, and make the rank relative to that bucket."""
    relative_ranks_df = buckets_df.withColumn(
        "rank", F.col("rank") - F.col("before")
    ).drop("before")
    return relative_ranks_df.where(F.col("rank").between(1, F.col("size")))


def _initial_targets(
    df: DataFrame, keys: Sequence[str], ranks_fn: Callable[[Column], list[Column]]
) -> DataFrame:
    """Compute each group's moments and a search target for each requested rank, in one pass.

    A target locates the value for ``slot`` at position ``rank`` among the ``size`` values from
    ``low`` to ``high``. It is resolved once ``low`` equals ``high``.
    """
    group_window = Window.partitionBy(*keys)
    size, n = F.col("size"), F.col("n")
    histogram_df = df.groupBy(*keys, "_coarse").agg(
        *_bucket_aggregates(),
        *alias_columns(
            centre=F.avg(F.col("_value").cast("double")), spread=F.var_pop("_value")
        ),
    )
    histogram_df = histogram_df.withColumns(
        {
            "before": _preceding_row_count(*keys),
            "n": F.sum(size).over(group_window),
            "mean": F.sum(size * F.col("centre")).over(group_window)
            / F.sum(size).over(group_window),
            "min_value": F.min("low").over(group_window),
            "max_value": F.max("high").over(group_window),
        }
    )
    sum_of_squares = F.sum(
        size * (F.col("spread") + (F.col("centre") - F.col("mean")) ** 2)
    ).over(group_window)
    sum_of_squares = F.when(
        F.col("min_value") < F.col("max_value"), sum_of_squares
    ).otherwise(0.0)
    histogram_df = histogram_df.withColumn(
        "std", F.sqrt(safe_divide(sum_of_squares, n - 1))
    ).drop("centre", "spread")
    return _select_rank_buckets(
        histogram_df.select(
            "*", F.posexplode(F.array(*ranks_fn(n))).alias("slot", "rank")
        )
    )


def _refine_targets(
    df: DataFrame, keys: Sequence[str], targets_df: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Narrow each unresolved range by splitting it into equal-width buckets, or distinct values if it fits in a task."""
    value = F.col("_value")
    low = F.col("low")
    high = F.col("high")
    unresolved_df = targets_df.where(low < high)
    join_keys = [*keys, "_coarse"]
    joined_df = (
        df.join(F.broadcast(unresolved_df), join_keys)
        if can_broadcast
        else skew.salted_join(df, unresolved_df, join_keys)
    )
    fits_in_task = F.col("size") <= skew.TASK_ROWS
    bucket_cols = alias_columns(
        _single=F.when(fits_in_task, value),
        _part=F.when(
            ~fits_in_task,
            F.floor(safe_divide(value - low, high - low) * _BUCKETS_PER_REFINEMENT),
        ),
    )
    passthrough_cols = [
        name for name in targets_df.columns if name not in ("size", "low", "high")
    ]
    buckets_df = (
        joined_df.where(value.between(low, high))
        .groupBy(*passthrough_cols, *bucket_cols)
        .agg(*_bucket_aggregates())
    )
    refined_df = _select_rank_buckets(
        buckets_df.withColumn("before", _preceding_row_count(*keys, "slot"))
    )
    return refined_df.select(*targets_df.columns).unionByName(
        targets_df.where(low == high)
    )


def _log_bucket(value: Column) -> Column:
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks_fn: Callable[[Column], list[Column]],
    initial_bucket: Column | None = None,
) -> DataFrame:
    """Find order statistics of finite values without sorting any group.

    ``ranks_fn`` maps a group's size to the requested 1-based ranks. Each group with a non-null
    value yields one row: ``ranked`` lists the values at those ranks, and ``n``, ``mean``, ``std``,
    ``min_value`` and ``max_value`` come from the same scan.

    The first histogram uses log-scale buckets unless ``initial_bucket`` is given, which must be
    non-decreasing in the value. Two scans are enough for groups of tens of millions of rows, and each
    additional scan handles groups 4096 times larger.
    """
    initial_bucket = (
        _log_bucket(column(value_col).cast("double"))
        if initial_bucket is None
        else initial_bucket
    )
    values_df = df.where(column(value_col).isNotNull()).select(
        *keys, *alias_columns(_value=column(value_col), _coarse=initial_bucket)
    )
    targets_df = _initial_targets(values_df, keys, ranks_fn)
    is_final_pass = False
    while not is_final_pass:
        targets_df = computed_once(targets_df)
        is_oversized = (F.col("low") < F.col("high")) & (F.col("size") > skew.TASK_ROWS)
        is_final_pass, can_broadcast = targets_df.agg(
            F.count_if(is_oversized) == 0, skew.fits_broadcast()
        ).first()
        targets_df = _refine_targets(values_df, keys, targets_df, can_broadcast)
    ranked_values = F.sort_array(F.collect_list(F.struct("slot", "low")))["low"]
    return targets_df.groupBy(*keys, "n", "mean", "std", "min_value", "max_value").agg(
        ranked_values.alias("ranked")
    )


def describe_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and named quantiles for groups of any size."""
    stats_df = values_at_ranks(
        df, keys, value_col, lambda n: _neighbour_ranks(n, probabilities)
    )
    quantiles = _interpolate_quantiles(
        F.col("n"), F.col("ranked"), probabilities, is_decimal(df, value_col)
    )
    return stats_df.select("*", *quantiles).drop("ranked")


def with_sorted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    count_col: str,
) -> DataFrame:
    """Add each group's named quantiles and non-null count (``count_col``) by sorting the group."""
    rank_window = Window.partitionBy(*keys).orderBy(column(value_col).asc_nulls_last())
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = df.withColumns(
        {
            "_rank": F.row_number().over(rank_window),
            count_col: F.count(column(value_col)).over(group_window),
        }
    )
    neighbours = [
        F.max(F.when(F.col("_rank") == rank, column(value_col))).over(group_window)
        for rank in _neighbour_ranks(column(count_col), probabilities)
    ]
    quantiles = _interpolate_quantiles(
        column(count_col),
        F.col("_neighbours"),
        probabilities,
        is_decimal(df, value_col),
    )
    return (
        ranked_df.withColumn("_neighbours", F.array(*neighbours))
        .select("*", *quantiles)
        .drop("_rank", "_neighbours")
    )


def with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    count_col: str,
) -> DataFrame:
    """Add the same columns as ``with_sorted_quantiles``, without sorting or shuffling the rows of hot keys.

    ``df`` is scanned at most three times: to count rows per key, to process the regular rows, and to
    materialize the hot-key rows.
    """
    regular_df, hot_df = skew.split_hot_keys(df, keys)
    regular_df = with_sorted_quantiles(
        regular_df, keys, value_col, probabilities, count_col
    )
    if hot_df is None:
        return regular_df
    hot_df = computed_once(hot_df, scratch_table)
    hot_stats_df = describe_large_groups(hot_df, keys, value_col, probabilities)
    hot_stats_df = hot_stats_df.select(
        *keys, F.col("n").alias(count_col), *map(column, probabilities)
    )
    return regular_df.unionByName(
        skew.lookup_join(hot_df, hot_stats_df, keys, "left").fillna({count_col: 0})
    )
