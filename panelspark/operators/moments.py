"""Moment tables: sufficient statistics for linear models.

Built-in aggregations reduce a series of any length to one row whose size depends only on the
number of columns. Only these aggregated rows are sent to Python.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns
from panelspark.functions.numeric import sum_columns, to_double_array, is_constant, mean


def moment_table(df: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Compute ``n``, the ``mean`` vector and the population covariance matrix ``cov`` per key, given complete rows.

    The variance of a constant column is exactly 0. Each matrix row is aggregated separately, because
    a single aggregation over all cells would be too wide for Spark's code generation.
    """
    x = F.col("_x")
    cells_df = df.select(*keys, to_double_array(names).alias("_row")).select(
        "*", F.posexplode("_row").alias("_slot", "_x")
    )
    covariances = F.array(
        *[F.expr(f"covar_pop(_x, _row[{i}])") for i in range(len(names))]
    )
    column_stats_df = cells_df.groupBy(*keys, "_slot").agg(
        *alias_columns(
            n=F.count("*"),
            mean=mean(x),
            cov=F.when(
                is_constant(x), F.array_repeat(F.lit(0.0), len(names))
            ).otherwise(covariances),
        )
    )
    sorted_stats = F.sort_array(F.collect_list(F.struct("_slot", "mean", "cov")))
    return column_stats_df.groupBy(*keys, "n").agg(
        *alias_columns(mean=sorted_stats["mean"], cov=sorted_stats["cov"])
    )


def linear_prediction(features: Sequence[str], means: Column, slopes: Column) -> Column:
    """Return a row's fitted value. ``means`` holds the feature means followed by the response mean.

    Centring the features avoids catastrophic cancellation between a large intercept and large terms.
    """
    return means[len(features)] + sum_columns(
        slopes[i] * (column(name) - means[i]) for i, name in enumerate(features)
    )


def explode_terms(fits: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Explode each row into one row per ``term``. ``slot`` is the term's index in the row's array columns."""
    return fits.select("*", F.posexplode(F.lit(list(terms))).alias("slot", "term"))


def element_for_term(name: str) -> Column:
    """Return the element of an array column that corresponds to the row's term."""
    return F.col(name)[F.col("slot")]
