"""Operators for building panels from ledgers, and for reshaping and filtering them."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.names import column
from panelspark.functions.numeric import sum_columns
from panelspark.operators.index import PanelIndex


def total_by_period(
    ledger: DataFrame, index: PanelIndex, total: str, amount: str = "amount"
) -> DataFrame:
    """Sum and count (``n_lines``) ledger lines per series and period, skipping those with a null period or amount.

    Lines are partially aggregated before the shuffle, so series with many lines do not cause skew.
    """
    valid_df = ledger.where(
        F.col(index.period).isNotNull() & column(amount).isNotNull()
    )
    return valid_df.groupBy(*index.keys, index.period).agg(
        F.sum(column(amount)).alias(total), F.count("*").alias("n_lines")
    )


def join_totals(
    drivers: DataFrame,
    ledger: DataFrame,
    index: PanelIndex,
    total: str,
    amount: str = "amount",
) -> DataFrame:
    """Inner join the ledger's period totals to ``drivers``, dropping periods missing from either side."""
    totals_df = total_by_period(ledger, index, total, amount).drop("n_lines")
    return index.by(index.period).attach(drivers, totals_df)


def row_total(names: Collection[str]) -> Column:
    """Sum the named columns, treating nulls as 0."""
    return sum_columns(F.coalesce(column(name), F.lit(0)) for name in names)


def pivot_categories(
    drivers: DataFrame,
    ledger: DataFrame,
    index: PanelIndex,
    columns: Mapping[str, str],
    total: str,
    category: str = "category",
    amount: str = "amount",
) -> DataFrame:
    """Pivot the ledger to one column per category, left join it to ``drivers`` and add a ``total`` column.

    ``columns`` maps categories to column names. Lines in other categories are ignored.
    """
    period_index = index.by(index.period)
    category_totals_df = total_by_period(ledger, index.by(category), amount, amount)
    pivot_cols = [
        F.max(F.when(column(category) == value, column(amount))).alias(name)
        for value, name in columns.items()
    ]
    wide_df = period_index.attach(
        drivers, category_totals_df.groupBy(*period_index.keys).agg(*pivot_cols), "left"
    )
    return wide_df.withColumn(
        total,
        row_total(columns.values()).cast(category_totals_df.schema[amount].dataType),
    )


def latest_versions(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the highest ``version``. Partial aggregation drops older rows before the shuffle."""
    value_cols = [column(name) for name in df.columns if name not in (*keys, *version)]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*version, *value_cols)).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def latest_deliveries(
    df: DataFrame, keys: Sequence[str], arrival: str, delivery_id: str
) -> DataFrame:
    """Return all rows of the most recent delivery (e.g. a file) for each key. Ties go to the highest ID."""
    latest_df = latest_versions(
        df.select(*keys, arrival, delivery_id), keys, [arrival, delivery_id]
    )
    return df.join(latest_df.select(delivery_id), delivery_id, "left_semi")


def melt(
    df: DataFrame,
    measures: Sequence[str],
    keep: Sequence[str],
    name: str = "measure",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and measure, casting values to double.

    Unlike ``unpivot``, this preserves the input's partitioning, so the data can be shuffled once in
    wide format and needs no further shuffle in long format.
    """
    stack_args = [
        arg
        for measure in measures
        for arg in (F.lit(measure), column(measure).cast("double"))
    ]
    return df.select(
        *[column(id_col) for id_col in keep],
        F.stack(F.lit(len(measures)), *stack_args).alias(name, value),
    )


def unpivot_measures(
    df: DataFrame, index: PanelIndex, measures: Sequence[str]
) -> DataFrame:
    """Unpivot to one series per measure, numbered by ``position``. Nulls are dropped separately for each measure."""
    long_df = melt(df, measures, index.columns).where(F.col("value").isNotNull())
    return index.by("measure").with_position(long_df).drop("n")


def select_periods(
    df: DataFrame, index: PanelIndex, periods: Collection[int] | None
) -> DataFrame:
    """Filter to the given periods, which need not be contiguous. None keeps all rows."""
    return df if periods is None else df.where(F.col(index.period).isin(list(periods)))


def reference_period(
    df: DataFrame, index: PanelIndex, period: int | None = None
) -> DataFrame:
    """Return the rows for ``period``, defaulting to the latest period of each series."""
    if period is not None:
        return df.where(F.col(index.period) == period)
    return (
        index.with_recency(df, "_recency")
        .where(F.col("_recency") == 1)
        .drop("_recency")
    )


def ranked(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    top: int | None = None,
    name: str = "rank",
) -> DataFrame:
    """Number each group's rows by ``order`` and keep the ``top`` rows. Spark pushes the limit below the shuffle."""
    ranked_df = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df if top is None else ranked_df.where(F.col(name) <= top)


def first_rows(df: DataFrame, index: PanelIndex, count: int = 30) -> DataFrame:
    """Return the first ``count`` rows of each series, numbered by ``position``."""
    return ranked(df, index.keys, index.order, count, "position")


def explode_forecast_steps(
    df: DataFrame,
    index: PanelIndex,
    steps: int | Column,
    last_period: str = "last_period",
) -> DataFrame:
    """Explode each row over ``step`` 1 to ``steps``, setting the period to ``last_period + step``."""
    if isinstance(steps, int) and steps < 1:
        raise ValueError(f"steps must be at least 1, not {steps}")
    exploded_df = df.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    return exploded_df.withColumn(
        index.period, F.try_add(F.col(last_period), F.col("step"))
    )
