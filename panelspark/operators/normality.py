"""Shapiro-Wilk normality test using one sort and one aggregation, and log transforms based on its result."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.distributions import (
    normal_cdf,
    normal_quantile,
    evaluate_polynomial,
)
from panelspark.functions.names import column, alias_columns
from panelspark.functions.numeric import all_not_null, is_constant, safe_divide
from panelspark.operators.index import PanelIndex
from panelspark.operators.panel import melt
from panelspark.operators.summary import summarize

SIGNIFICANCE = 0.05

# Polynomial coefficients from Royston's (1995) algorithm AS R94, lowest power first.
# Corrections to the largest and second largest weights, as polynomials in 1 / sqrt(n):
_OUTER_WEIGHT = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_NEXT_WEIGHT = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
# Normalizing transform of W for n <= 11, as polynomials in n:
_SMALL_GAMMA = (-2.273, 0.459)
_SMALL_MEAN = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_LOG_DEVIATION = (1.3822, -0.77857, 0.062767, -0.0020322)
# Normalizing transform of W for n > 11, as polynomials in ln(n):
_LARGE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_LOG_DEVIATION = (-0.4803, -0.082676, 0.0030302)


def _score_sums(df: DataFrame, index: PanelIndex, value: str) -> DataFrame:
    """Aggregate the sorted values and their normal scores, keeping the tail terms separate for weight correction."""
    n = F.col("n")
    x = F.col("x")
    score = F.col("score")
    depth = F.col("depth")
    values_df = df.select(*index.keys, column(value).cast("double").alias("x")).where(
        x.isNotNull()
    )
    values_df = index.with_totals(
        index.with_value_rank(values_df, "x", "rank", "n"), {"lowest": F.min(x)}
    )
    values_df = values_df.withColumns(
        {
            "x": x - F.col("lowest"),
            "depth": F.least("rank", n + 1 - F.col("rank")),
            "p": (F.col("rank") - 0.375) / (n + 0.25),
        }
    ).withColumn("score", normal_quantile("p"))
    is_inner = depth > F.when(n > 5, 2).otherwise(1)
    return summarize(
        values_df,
        index,
        *alias_columns(
            n=F.count("*"),
            squares=F.when(~is_constant(x), F.regr_sxx(x, x)),
            norm=F.sqrt(F.sum(score * score)),
            inner_squares=F.sum(F.when(is_inner, score * score)),
            inner_product=F.sum(F.when(is_inner, score * x)),
            outer_score=F.max(score),
            outer_range=F.max(x),
            next_score=F.max(F.when(depth == 2, score)),
            next_range=F.sum(F.when(depth == 2, F.signum(score) * x)),
        ),
    )


def _with_statistic(sums_df: DataFrame) -> DataFrame:
    n = F.col("n")
    outer_weight = F.col("outer_weight")
    next_weight = F.col("next_weight")
    outer_weight_expr = F.try_divide("outer_score", "norm") + evaluate_polynomial(
        "u", _OUTER_WEIGHT
    )
    next_weight_expr = F.try_divide("next_score", "norm") + evaluate_polynomial(
        "u", _NEXT_WEIGHT
    )
    weights_df = sums_df.withColumn("u", 1 / F.sqrt(n)).withColumns(
        {
            "outer_weight": outer_weight_expr,
            "next_weight": F.when(n > 5, next_weight_expr).otherwise(0),
        }
    )
    inner_scale = F.sqrt(
        safe_divide(
            1 - 2 * outer_weight**2 - 2 * next_weight**2, F.col("inner_squares")
        )
    )
    weighted_sum = (
        outer_weight * F.col("outer_range")
        + next_weight * F.col("next_range")
        + inner_scale * F.col("inner_product")
    )
    weighted_sum = F.when(n > 3, weighted_sum).when(
        n == 3, math.sqrt(0.5) * F.col("outer_range")
    )
    w = safe_divide(weighted_sum**2, F.col("squares"))
    return weights_df.withColumn("w", F.when(w > 1, 1.0).otherwise(w))


def _with_p_value(stats_df: DataFrame) -> DataFrame:
    n, w = F.col("n"), F.col("w")
    transformed_w = -F.log(evaluate_polynomial("n", _SMALL_GAMMA) - F.log1p(-w))
    small_sample_z = (evaluate_polynomial("n", _SMALL_MEAN) - transformed_w) * F.exp(
        -evaluate_polynomial("n", _SMALL_LOG_DEVIATION)
    )
    large_sample_z = (evaluate_polynomial("log_n", _LARGE_MEAN) - F.log1p(-w)) * F.exp(
        -evaluate_polynomial("log_n", _LARGE_LOG_DEVIATION)
    )
    exact_p_value = F.greatest(
        F.lit(0.0), 6 / math.pi * (F.asin(F.sqrt(w)) - math.pi / 3)
    )
    z_score = F.when(n <= 11, small_sample_z).otherwise(large_sample_z)
    scored_df = stats_df.withColumn("log_n", F.log(n)).withColumn("z", z_score)
    return scored_df.withColumn(
        "p_value",
        F.when(w == 1, 1.0)
        .when((n == 3) & (w < 1), exact_p_value)
        .otherwise(normal_cdf("z")),
    )


def shapiro_wilk(
    df: DataFrame, index: PanelIndex, value: str, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Run the Shapiro-Wilk test on each series, returning ``w``, ``p_value`` and ``normal``.

    All three are null if the series is constant or has fewer than three values. Royston's p-value
    approximation is calibrated for up to 5000 values.
    """
    results_df = _with_p_value(_with_statistic(_score_sums(df, index, value)))
    return results_df.select(
        *index.keys,
        "n",
        "w",
        "p_value",
        (F.col("p_value") > significance).alias("normal"),
    )


def needs_log_transform(variable: str, forced: Collection[str] = ()) -> Column:
    """Check whether a ``shapiro_wilk`` result rejects normality or its variable is listed in ``forced``."""
    return F.col("normal").eqNullSafe(False) | F.col(variable).isin(list(forced))


def apply_log_transforms(
    df: DataFrame, index: PanelIndex, variables: Sequence[str], transforms_df: DataFrame
) -> DataFrame:
    """Unpivot to ``variable`` and ``value``, applying ln(1 + x) to variables marked ``logged`` in ``transforms_df``.

    The logarithm is null for x <= -1, in which case ``row_complete`` is false for all values from that input row.
    """
    logged_names = F.collect_list(F.when(F.col("logged"), F.col("variable"))).alias(
        "logged"
    )
    transformed_cols = {
        name: F.when(F.array_contains("logged", name), F.log1p(column(name))).otherwise(
            column(name)
        )
        for name in variables
    }
    wide_df = index.attach(
        df, summarize(transforms_df, index, logged_names)
    ).withColumns(transformed_cols)
    wide_df = wide_df.withColumn("row_complete", all_not_null(variables))
    long_df = melt(
        wide_df, variables, [*index.columns, "logged", "row_complete"], "variable"
    )
    return long_df.withColumn("logged", F.array_contains("logged", F.col("variable")))
