"""Prediction intervals with coverage guarantees, using split-conformal calibration across series (Lei et al. 2018).

The nonconformity *score* is the absolute holdout error divided by the forecast's ``scale``. If series
are exchangeable, a new score's rank among the other series' scores is uniformly distributed. Multiplying
the scale by the matching order statistic therefore gives the target coverage, even for a misspecified model.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import alias_columns
from panelspark.functions.numeric import finite_or_null, safe_divide
from panelspark.operators.quantiles import describe_large_groups, values_at_ranks
from panelspark.operators.skew import lookup_join


def _conformal_rank(n_scores: Column, level: float) -> Column:
    """Compute ``ceil(level * (n_scores + 1))`` in integer arithmetic to avoid floating-point rounding errors."""
    ratio = Fraction(str(level))
    return F.call_function(
        "div",
        (n_scores + 1) * ratio.numerator + ratio.denominator - 1,
        F.lit(ratio.denominator),
    )


def calibrate(
    forecasts: DataFrame,
    keys: Sequence[str],
    pool_keys: Sequence[str],
    level: float = 0.95,
) -> DataFrame:
    """Add a prediction interval to each ``forecast``, calibrated on the other series in its pool (e.g. its horizon).

    Scores come from rows with an ``actual`` value, at most one per series and pool. Adds ``score``,
    ``n_scores`` (the number of scores from other series), ``factor``, ``lower``, ``upper`` and ``covered``
    (whether the interval contains the actual value). The last four are null if there are too few scores
    to guarantee ``level``.

    Excluding a series' own score shifts the target rank by at most one, so each pool needs only three order
    statistics and is never fully sorted or shuffled to a single partition. The input is scanned four times.
    """
    if not 0 < level < 1:
        raise ValueError(f"The level must lie between 0 and 1, not {level}.")

    def get_target_ranks(n: Column) -> list[Column]:
        leave_one_out_rank = _conformal_rank(n - 1, level)
        return [
            F.least(rank, n)
            for rank in (
                _conformal_rank(n, level),
                leave_one_out_rank,
                leave_one_out_rank + 1,
            )
        ]

    scored_df = forecasts.withColumn(
        "score",
        finite_or_null(
            safe_divide(F.abs(F.col("actual") - F.col("forecast")), F.col("scale"))
        ),
    )
    calibration_df = scored_df.where(F.col("score").isNotNull()).select(
        *keys, *pool_keys, F.col("score").alias("_own")
    )
    pool_stats_df = values_at_ranks(
        calibration_df, pool_keys, "_own", get_target_ranks
    ).select(*pool_keys, *alias_columns(_n=F.col("n"), _at=F.col("ranked")))
    scored_df = lookup_join(
        scored_df.join(calibration_df, [*keys, *pool_keys], "left"),
        pool_stats_df,
        pool_keys,
        "left",
    )

    own_score = F.col("_own")
    order_stats = F.col("_at")
    n_scores = F.zeroifnull("_n") - own_score.isNotNull().cast("long")
    factor = (
        F.when(own_score.isNull(), order_stats[0])
        .when(own_score > order_stats[1], order_stats[1])
        .otherwise(order_stats[2])
    )
    factor = F.when(_conformal_rank(n_scores, level) <= n_scores, factor)
    lower = F.col("forecast") - factor * F.col("scale")
    upper = F.col("forecast") + factor * F.col("scale")
    interval_cols = alias_columns(
        factor=factor,
        lower=lower,
        upper=upper,
        covered=F.col("actual").between(lower, upper),
    )
    return scored_df.select(
        *forecasts.columns, "score", n_scores.alias("n_scores"), *interval_cols
    )


def coverage(intervals: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute ``coverage`` and exact ``median_width`` per group, over the ``n`` intervals with an ``actual`` value."""
    valid_df = intervals.withColumn(
        "width", finite_or_null(F.col("upper") - F.col("lower"))
    ).dropna(subset=["actual", "width"])
    is_covered = F.col("actual").between(F.col("lower"), F.col("upper"))
    coverage_df = valid_df.groupBy(*group_keys).agg(
        F.avg(is_covered.cast("double")).alias("coverage")
    )
    widths_df = describe_large_groups(
        valid_df, group_keys, "width", {"median_width": 0.5}
    )
    return widths_df.join(coverage_df, list(group_keys)).select(
        *group_keys, "n", "coverage", "median_width"
    )
