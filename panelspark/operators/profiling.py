"""Descriptive statistics of the measures in a panel."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns
from panelspark.functions.numeric import correlation, to_double_array, mean, variance
from panelspark.operators.index import PanelIndex
from panelspark.operators.panel import melt, ranked
from panelspark.operators.quantiles import QUARTILES
from panelspark.operators.summary import summarize

# Sketch sizes: quantile rank error is at most 0.04%, and distinct count error is about 0.8%.
QUANTILE_ACCURACY = 2500
_DISTINCT_SKETCH_BITS = 14


def column_profile(
    df: DataFrame, index: PanelIndex, columns: Sequence[str]
) -> DataFrame:
    """Return the ``data_type``, non-null count (``n_filled``) and row count (``n_rows``) per series and column."""
    dtypes = dict(df.dtypes)
    counts_df = summarize(
        df,
        index,
        *alias_columns(
            n_rows=F.count("*"), filled=F.array(*[F.count(column(c)) for c in columns])
        ),
    )
    per_column_df = counts_df.select(
        "*", F.posexplode("filled").alias("slot", "n_filled")
    )
    metadata_cols = alias_columns(
        column_name=F.lit(list(columns))[F.col("slot")],
        data_type=F.lit([dtypes[name] for name in columns])[F.col("slot")],
    )
    return per_column_df.select(*index.keys, *metadata_cols, "n_filled", "n_rows")


def missing_rates(
    df: DataFrame, index: PanelIndex, columns: Sequence[str]
) -> DataFrame:
    """Rank columns by null percentage (0 to 100), in descending order."""
    null_count = F.col("n_rows") - F.col("n_filled")
    rates_df = column_profile(df, index, columns).select(
        *index.keys,
        "column_name",
        *alias_columns(
            n_missing=null_count, missing_pct=F.try_divide(100 * null_count, "n_rows")
        ),
    )
    return ranked(rates_df, index.keys, [F.desc("n_missing"), "column_name"])


def describe(df: DataFrame, index: PanelIndex, measures: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each measure."""
    measure_index = index.by("measure")
    value = F.col("value")
    return summarize(
        measure_index.with_quantiles(
            melt(df, measures, index.keys), "value", QUARTILES, "n"
        ),
        measure_index,
        *alias_columns(
            n=F.count(value),
            mean=mean(value),
            std=F.sqrt(variance(value)),
            min_value=F.min(value),
        ),
        *[F.max(name).alias(name) for name in QUARTILES],
        F.max(value).alias("max_value"),
    )


def histograms(
    df: DataFrame, index: PanelIndex, measures: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram of each measure, including empty bins.

    The last bin includes its upper edge. The range of a constant measure is padded by 0.5 on each side.
    """
    if bins < 1:
        raise ValueError(f"bins must be at least 1, not {bins}")
    measure_index = index.by("measure")
    low = F.col("low")
    high = F.col("high")
    values_df = melt(df, measures, index.keys).where(F.col("value").isNotNull())
    values_df = measure_index.with_totals(
        values_df, {"low": F.min("value"), "high": F.max("value")}
    )
    padding = F.when(low == high, 0.5).otherwise(0.0)
    values_df = values_df.withColumns({"low": low - padding, "high": high + padding})
    bin_index = F.least(
        F.floor(F.try_divide(bins * (F.col("value") - low), high - low)),
        F.lit(bins - 1),
    )
    bin_counts = F.array(*[F.count_if(F.col("slot") == i) for i in range(bins)])
    bounds = alias_columns(low=F.max(low), high=F.max(high))
    counts_df = summarize(
        values_df.withColumn("slot", bin_index),
        measure_index,
        *bounds,
        bin_counts.alias("counts"),
    )
    bin_number = F.col("slot") + 1
    edges = alias_columns(
        bin_start=low + (bin_number - 1) * (high - low) / bins,
        bin_end=low + bin_number * (high - low) / bins,
    )
    per_bin_df = counts_df.select("*", F.posexplode("counts").alias("slot", "n"))
    return per_bin_df.select(*measure_index.keys, bin_number.alias("bin"), *edges, "n")


def correlation_matrix(
    df: DataFrame, index: PanelIndex, measures: Sequence[str]
) -> DataFrame:
    """Compute Pearson's r for every ordered pair of measures, over the ``n`` rows where both are non-null.

    The upper triangle is computed and then mirrored, which halves the work and keeps the matrix symmetric.
    """
    index_pairs = combinations_with_replacement(range(len(measures)), 2)
    pair_array = F.expr(
        "array("
        + ", ".join(f"struct({a} AS a, {b} AS b)" for a, b in index_pairs)
        + ")"
    )
    a, b = F.col("a"), F.col("b")
    pairs_df = df.select(*index.keys, to_double_array(measures).alias("row")).select(
        "*", F.inline(pair_array)
    )
    pairs_df = pairs_df.select(
        *index.keys, a, b, *alias_columns(x=F.col("row")[a], y=F.col("row")[b])
    )
    upper_df = summarize(
        pairs_df,
        index.by("a", "b"),
        *alias_columns(n=F.regr_count("y", "x"), r=correlation(F.col("x"), F.col("y"))),
    )
    mirrored_df = upper_df.withColumn(
        "side", F.explode(F.array_distinct(F.array(a, b)))
    )
    measure_names = F.lit(list(measures))
    return mirrored_df.select(
        *index.keys,
        *alias_columns(
            measure_a=measure_names[F.col("side")],
            measure_b=measure_names[a + b - F.col("side")],
        ),
        "n",
        F.when(a == b, F.signum("r")).otherwise(F.col("r")).alias("correlation"),
    )


def approximate_quartiles(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max, in one pass with bounded memory per group."""
    value = column(value_col)
    sketch = F.percentile_approx(value, list(QUARTILES.values()), QUANTILE_ACCURACY)
    stats_df = df.groupBy(*keys).agg(
        *alias_columns(
            n=F.count(value),
            min_value=F.min(value),
            sketch=sketch,
            max_value=F.max(value),
        )
    )
    # Clamp the quartiles: the sketch stores doubles, which can round a high-precision decimal past the exact min or max.
    quartiles = [
        F.least(F.greatest(F.col("sketch")[i], "min_value"), "max_value").alias(name)
        for i, name in enumerate(QUARTILES)
    ]
    return stats_df.select(*keys, "n", "min_value", *quartiles, "max_value")


def approximate_distinct(*columns: str) -> Column:
    """Return an aggregate that estimates the number of distinct combinations of ``columns``."""
    row_hash = F.xxhash64(*[column(name) for name in columns])
    return F.hll_sketch_estimate(F.hll_sketch_agg(row_hash, _DISTINCT_SKETCH_BITS))
