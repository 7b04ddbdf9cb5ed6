"""Distributed aggregations for stationarity tests on series too long for one task.

Each series is split into segments of bounded length, each prefixed with the earlier values its lags need.
Segments are reduced locally to sums of products, and only those partial sums are combined.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns
from panelspark.functions.numeric import is_constant, mean, safe_divide
from panelspark.functions.series import lagged_product_sum, total
from panelspark.kernels import unit_root
from panelspark.kernels.batching import apply_kernel
from panelspark.operators import skew
from panelspark.operators.index import PanelIndex
from panelspark.operators.summary import collect_in_time_order, summarize
from panelspark.runtime import computed_once

SEGMENT_ROWS = 32_768


def _collect_sorted(sort_key: str, value: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(sort_key, value)))[value]


@dataclass(frozen=True)
class Segments:
    """Overlapping segments of long series, with per-series statistics.

    ``rows`` holds the ``values`` of each ``segment``, centred on the series mean. The last ``own`` values
    belong to the segment; the rest are overlap from earlier segments.

    ``series`` holds each series' length ``n``, mean first difference ``slope``, maximum absolute value
    ``peak``, and ``varies`` (true if it is not constant).
    """

    index: PanelIndex
    rows: DataFrame
    series: DataFrame

    def _with(self, settings: DataFrame, lags_col: str) -> DataFrame:
        lags_df = settings.select(
            *self.index.keys, F.col(lags_col).cast("int").alias("lags")
        )
        return self.index.attach(self.rows, lags_df.where(F.col("lags") >= 0))

    def lagged_products(self, settings: DataFrame, lags_col: str) -> DataFrame:
        """Compute ``lagged_products`` of each centred series, from lag 0 to its ``lags_col`` value in ``settings``."""
        keys = self.index.keys
        values = F.col("values")
        lag = F.col("lag")
        product = lagged_product_sum(values, lag) - lagged_product_sum(
            F.slice(values, 1, F.size(values) - F.col("own")), lag
        )
        per_lag_df = self._with(settings, lags_col).withColumn(
            "lag", F.explode(F.sequence(F.lit(0), "lags"))
        )
        sums_df = per_lag_df.groupBy(*keys, "lag").agg(F.sum(product).alias("product"))
        return sums_df.groupBy(*keys).agg(
            _collect_sorted("lag", "product").alias("lagged_products")
        )

    def regression_products(self, settings: DataFrame, lags_col: str) -> DataFrame:
        """Compute the cross-product matrix ``products`` of each series' Dickey-Fuller regression.

        The lag order is read from ``lags_col`` in ``settings``.
        """
        keys = self.index.keys
        slice_length = F.least(F.size("values"), F.col("own") + F.col("lags") + 1)
        inputs = (F.slice("values", -slice_length, slice_length), "lags", "slope")
        matrix = apply_kernel(
            unit_root.regression_products, unit_root.CROSS_PRODUCT_SCHEMA, *inputs
        )["products"]
        matrix_df = self._with(settings, lags_col).withColumn("matrix", matrix)
        matrix_df = matrix_df.select(
            *keys, "lags", F.posexplode("matrix").alias("i", "row")
        )
        cells_df = matrix_df.select("*", F.posexplode("row").alias("j", "cell")).where(
            F.greatest("i", "j") < F.col("lags") + 3
        )
        sums_df = cells_df.groupBy(*keys, "i", "j").agg(F.sum("cell").alias("cell"))
        matrix_df = sums_df.groupBy(*keys, "i").agg(
            _collect_sorted("j", "cell").alias("row")
        )
        return matrix_df.groupBy(*keys).agg(
            _collect_sorted("i", "row").alias("products")
        )

    def squared_sums(self, settings: DataFrame, lags_col: str) -> DataFrame:
        """Compute each series' sum of squared cumulative sums (``running``) and squared rolling sums (``moving``).

        The rolling window size is the ``lags_col`` value in ``settings`` plus one.
        """
        keys = self.index.keys
        running = F.col("running")
        enters_window = F.col("side") == 0
        preceding = (
            Window.partitionBy(*keys)
            .orderBy("segment")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals_df = self.rows.select(
            *keys,
            "segment",
            total(F.slice("values", -F.col("own"), F.col("own"))).alias("sum"),
        )
        prefix_sums_df = totals_df.select(
            *keys,
            "segment",
            F.coalesce(F.sum("sum").over(preceding), F.lit(0.0)).alias("base"),
        )
        segment_values = F.posexplode(
            F.slice("values", -F.col("own"), F.col("own"))
        ).alias("offset", "value")
        values_df = self._with(settings, lags_col).join(
            prefix_sums_df, [*keys, "segment"]
        )
        values_df = values_df.select(
            *keys, "segment", "start", "lags", "base", segment_values
        )
        segment_window = Window.partitionBy(*keys, "segment").orderBy("offset")
        values_df = values_df.withColumn(
            "running", F.col("base") + F.sum("value").over(segment_window)
        )
        # A rolling sum is the cumulative sum at the end of the window minus the one just before its start.
        position = F.col("start") + F.col("offset")
        boundaries_df = values_df.select(
            "*",
            F.posexplode(F.array(position, position + F.col("lags") + 1)).alias(
                "side", "place"
            ),
        )
        sums_df = boundaries_df.groupBy(*keys, "place").agg(
            *alias_columns(
                running=F.sum(F.when(enters_window, running)),
                moving=F.sum(F.when(enters_window, running).otherwise(-running)),
            )
        )
        return sums_df.groupBy(*keys).agg(
            *alias_columns(
                running=F.sum(running**2), moving=F.sum(F.col("moving") ** 2)
            )
        )


def split_into_segments(
    df: DataFrame, index: PanelIndex, value: str, overlap: Column
) -> Segments:
    """Split each series' non-null values into segments. ``overlap`` is the maximum lookback as a function of ``n``."""
    x = F.col("_x")
    n = F.col("n")
    segment_length = min(SEGMENT_ROWS, skew.TASK_ROWS)
    values_df = df.select(*index.columns, column(value).cast("double").alias("_x"))
    sort_key = F.when(x.isNotNull(), F.struct(*index.order))
    slope = safe_divide(F.max_by(x, sort_key) - F.min_by(x, sort_key), F.count(x) - 1)
    aggregates = alias_columns(
        n=F.count(x),
        centre=mean(x),
        slope=slope,
        peak=F.max(F.abs(x)),
        varies=~is_constant(x),
    )
    stats_df = computed_once(summarize(values_df, index, *aggregates))

    position = F.col("position")
    first_segment, last_segment = (
        F.floor((pos - 1) / segment_length)
        for pos in (position, F.least(position + overlap, n))
    )
    numbered_df = index.attach(
        index.with_position(values_df.where(x.isNotNull())), stats_df.drop("n")
    )
    replicated_df = numbered_df.withColumn(
        "segment", F.explode(F.sequence(first_segment, last_segment))
    )
    segments_df = replicated_df.groupBy(*index.keys, "segment", "slope").agg(
        *alias_columns(
            values=collect_in_time_order(index, x - F.col("centre")),
            own=F.count_if(F.col("segment") == first_segment).cast("int"),
        )
    )
    return Segments(
        index,
        computed_once(
            segments_df.withColumn("start", F.col("segment") * segment_length)
        ),
        stats_df,
    )
