"""Panel indexes, which partition a table into ordered series and provide per-series window operations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns
from panelspark.operators import quantiles, skew
from panelspark.runtime import checkpoint, task_count

# Whether any series is too long for one task. Set to true or false to skip the job that counts rows per series.
LONG_SERIES_SETTING = "spark.panelspark.longSeries"

_THROUGH_CURRENT_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class PanelIndex:
    """The columns that identify a series (``keys``) and order its rows.

    ``period`` is an integer column with step 1, such as a year. If a series can have duplicate periods,
    ``tiebreak`` names an integer column, unique within the series, that orders them. Keys must not be
    null. With no keys, the whole table is treated as one series.
    """

    keys: tuple[str, ...] = ()
    period: str = "year"
    tiebreak: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.keys, str):
            raise TypeError(
                f"keys must be a tuple of column names, such as ({self.keys!r},)"
            )

    @property
    def order(self) -> tuple[str, ...]:
        return (self.period, self.tiebreak) if self.tiebreak else (self.period,)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.order)

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def by(self, *extra_keys: str) -> PanelIndex:
        """Return an index with additional keys, e.g. for one series per measure or per fold."""
        return replace(self, keys=(*self.keys, *extra_keys))

    def suited_to(self, df: DataFrame) -> PanelIndex:
        """Return the equivalent ``BlockedIndex`` if any series in ``df`` is too long for one task, else this index."""
        conf_value = df.sparkSession.conf.get(LONG_SERIES_SETTING, None)
        has_long_series = (
            conf_value.lower() == "true"
            if conf_value
            else skew.hot_keys(df, self.keys) is not None
        )
        return (
            BlockedIndex(self.keys, self.period, self.tiebreak)
            if has_long_series
            else self
        )

    def set_apart_oversized(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into series that fit in one task and oversized series (None if there are none)."""
        return df, None

    def colocate(self, df: DataFrame) -> DataFrame:
        """Repartition by series key so later windows and aggregations, even with extra keys, avoid a shuffle."""
        return (
            df.repartition(task_count(df.sparkSession), *self.keys) if self.keys else df
        )

    def attach(
        self, df: DataFrame, per_series_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a table that has at most one row per series."""
        if not self.keys:
            return skew.attach_single_row(df, per_series_df, how)
        return df.join(per_series_df, list(self.keys), how)

    def with_position(
        self,
        df: DataFrame,
        position: str = "position",
        length: str = "n",
        count_col: str | None = None,
    ) -> DataFrame:
        """Add each series' running and total count of rows, or of non-null ``count_col`` values if given."""
        count = F.count(column(count_col) if count_col else "*")
        return df.withColumns(
            {
                position: count.over(self.window.rowsBetween(*_THROUGH_CURRENT_FRAME)),
                length: count.over(self.window.rowsBetween(*_UNBOUNDED_FRAME)),
            }
        )

    def with_previous(self, df: DataFrame, sources: Mapping[str, str]) -> DataFrame:
        """Add the last non-null value from preceding rows. ``sources`` maps output columns to source columns."""
        preceding = self.window.rowsBetween(*_PRECEDING_FRAME)
        return df.withColumns(
            {
                name: F.last(column(source), True).over(preceding)
                for name, source in sources.items()
            }
        )

    def with_recency(self, df: DataFrame, name: str) -> DataFrame:
        """Add the descending dense rank of the period within each series, so the latest period is 1."""
        return df.withColumn(
            name,
            F.dense_rank().over(
                Window.partitionBy(*self.keys).orderBy(F.desc(self.period))
            ),
        )

    def with_value_rank(
        self, df: DataFrame, value: str, rank: str, length: str
    ) -> DataFrame:
        """Add a row number ordered by ``value``, which must not be null, and the row count of each series."""
        return replace(self, period=value, tiebreak=None).with_position(
            df, rank, length
        )

    def with_totals(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add series-level aggregates to every row."""
        series_window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {
                name: aggregate.over(series_window)
                for name, aggregate in aggregates.items()
            }
        )

    def with_quantiles(
        self, df: DataFrame, value: str, probabilities: Mapping[str, float], count: str
    ) -> DataFrame:
        """Add the series' exact quantiles of ``value`` and its ``count`` of non-null values."""
        return quantiles.with_sorted_quantiles(
            df, self.keys, value, probabilities, count
        )


@dataclass(frozen=True)
class BlockedIndex(PanelIndex):
    """Skew-tolerant ``PanelIndex`` that gives the same results without shuffling a whole series to one task.

    Rows are sorted within blocks, each covering one period and a range of ``TASK_ROWS`` tiebreak values.
    Per-series windows run over just one summary row per block, propagating counts and last values across blocks.
    """

    @property
    def _block(self) -> list[str]:
        return [*self.keys, self.period, "_block"]

    @property
    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.period, "_block")

    @property
    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self._block).orderBy(self.order[-1])

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_block", F.floor(F.col(self.order[-1]) / skew.TASK_ROWS))

    def set_apart_oversized(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        return skew.split_hot_keys(df, self.keys)

    def colocate(self, df: DataFrame) -> DataFrame:
        return df

    def attach(
        self, df: DataFrame, per_series_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return skew.lookup_join(df, per_series_df, self.keys, how)

    def with_position(
        self,
        df: DataFrame,
        position: str = "position",
        length: str = "n",
        count_col: str | None = None,
    ) -> DataFrame:
        blocked_df = self._in_blocks(df.drop(position, length))
        count = F.count(column(count_col) if count_col else "*")
        offsets = alias_columns(
            _before=F.sum("_size").over(
                self._across_blocks.rowsBetween(*_THROUGH_CURRENT_FRAME)
            )
            - F.col("_size"),
            **{
                length: F.sum("_size").over(
                    self._across_blocks.rowsBetween(*_UNBOUNDED_FRAME)
                )
            },
        )
        offsets_df = (
            blocked_df.groupBy(*self._block)
            .agg(count.alias("_size"))
            .select(*self._block, *offsets)
        )
        running_count = F.col("_before") + count.over(
            self._within_block.rowsBetween(*_THROUGH_CURRENT_FRAME)
        )
        return (
            blocked_df.join(offsets_df, self._block)
            .withColumn(position, running_count)
            .drop("_block", "_before")
        )

    def with_previous(self, df: DataFrame, sources: Mapping[str, str]) -> DataFrame:
        blocked_df = self._in_blocks(df.drop(*sources))
        last_in_block = {}
        last_before_block = {}
        previous = {}
        for name, source in sources.items():
            value = column(source)
            last_in_block[name] = F.max_by(
                value, F.when(value.isNotNull(), F.col(self.order[-1]))
            )
            last_before_block[name] = F.last(column(name), True).over(
                self._across_blocks.rowsBetween(*_PRECEDING_FRAME)
            )
            previous_in_block = F.last(value, True).over(
                self._within_block.rowsBetween(*_PRECEDING_FRAME)
            )
            previous[name] = F.coalesce(previous_in_block, column(name))
        block_summary_df = (
            blocked_df.groupBy(*self._block)
            .agg(*alias_columns(**last_in_block))
            .withColumns(last_before_block)
        )
        return (
            blocked_df.join(block_summary_df, self._block)
            .withColumns(previous)
            .drop("_block")
        )

    def with_recency(self, df: DataFrame, name: str) -> DataFrame:
        join_keys = [*self.keys, self.period]
        return skew.lookup_join(
            df, super().with_recency(df.select(*join_keys).distinct(), name), join_keys
        )

    def with_value_rank(
        self, df: DataFrame, value: str, rank: str, length: str
    ) -> DataFrame:
        # Range partitioning spreads a long series over many tasks, even when values are tied. Checkpoint so
        # that the row IDs recording the sort order stay stable.
        sorted_df = df.withColumn("_sorted", F.spark_partition_id()).orderBy(
            *self.keys, value, "_sorted"
        )
        sorted_df = checkpoint(
            sorted_df.withColumn("_sorted", F.monotonically_increasing_id())
        )
        row_id_index = replace(self, period="_whole", tiebreak="_sorted")
        return row_id_index.with_position(
            sorted_df.withColumn("_whole", F.lit(0)), rank, length
        ).drop("_whole", "_sorted")

    def with_totals(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        return self.attach(df, df.groupBy(*self.keys).agg(*alias_columns(**aggregates)))

    def with_quantiles(
        self, df: DataFrame, value: str, probabilities: Mapping[str, float], count: str
    ) -> DataFrame:
        return quantiles.with_quantiles(df, self.keys, value, probabilities, count)
