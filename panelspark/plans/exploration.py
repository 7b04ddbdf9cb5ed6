"""Exploratory data analysis jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import MAIN_MEASURES, MEASURES
from panelspark.functions.names import alias_columns
from panelspark.operators import profiling, quantiles
from panelspark.plans import inputs
from panelspark.runtime import cached
from panelspark.sources.outputs import OutputFolder


def measure_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute equal-width histograms of each fund's main measures."""
    return profiling.histograms(
        *inputs.fund_panel(spark, data_dir, MAIN_MEASURES), MAIN_MEASURES, bins
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations of each fund's main measures."""
    return profiling.correlation_matrix(
        *inputs.fund_panel(spark, data_dir, MAIN_MEASURES), MAIN_MEASURES
    )


def exploratory_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each fund's dataset, and return the descriptive statistics of all its measures.

    Writes ``columns``, ``statistics``, ``histograms`` and ``correlations``.
    """
    rows, index = inputs.fund_panel(spark, data_dir)
    with cached(rows):
        written = OutputFolder(spark, output_dir).write_all(
            columns=profiling.column_profile(rows, index, ("year", *MEASURES)),
            statistics=profiling.describe(rows, index, MEASURES),
            histograms=profiling.histograms(rows, index, MAIN_MEASURES),
            correlations=profiling.correlation_matrix(rows, index, MAIN_MEASURES),
        )
    return written["statistics"]


def describe_ledger_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics of ledger line amounts per category, across all funds."""
    stats = quantiles.describe_large_groups(
        inputs.ledger(spark, data_dir), ["category"], "amount"
    )
    quartiles = [F.col(name).cast("double") for name in quantiles.QUARTILES]
    return stats.select(
        "category", "n", "mean", "std", "min_value", *quartiles, "max_value"
    )


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of ledger line amounts per category and year in a single pass."""
    return profiling.approximate_quartiles(
        inputs.ledger(spark, data_dir), ["category", "year"], "amount"
    )


def approx_reporting_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct funds and (fund, category) pairs with spending in each year."""
    counts = alias_columns(
        n_lines=F.count("*"),
        n_funds=profiling.approximate_distinct("fund_id"),
        n_series=profiling.approximate_distinct("fund_id", "category"),
    )
    return inputs.ledger(spark, data_dir).groupBy("year").agg(*counts)
