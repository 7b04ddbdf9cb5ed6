"""Time-based train/test splits. Each adds a ``split`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import column
from panelspark.functions.numeric import ordinal
from panelspark.operators.index import PanelIndex
from panelspark.operators.quantiles import values_at_ranks

TRAIN = "train"
TEST = "test"
TOO_SHORT = "too_short"
MIN_TRAINING_PERIODS = 3


def is_train() -> Column:
    return F.col("split") == TRAIN


def is_test() -> Column:
    return F.col("split") == TEST


def _split_label(is_holdout: Column) -> Column:
    return F.when(is_holdout, TEST).otherwise(TRAIN)


def _drop_null_periods(
    df: DataFrame, index: PanelIndex, count: int | Column
) -> DataFrame:
    if isinstance(count, int) and count < 1:
        raise ValueError(f"A split needs at least one test period or fold, not {count}")
    return df.where(F.col(index.period).isNotNull())


def holdout(df: DataFrame, index: PanelIndex, test_periods: int = 3) -> DataFrame:
    """Hold out the last ``test_periods`` distinct periods of each series. A short series has only test rows."""
    rows = index.with_recency(_drop_null_periods(df, index, test_periods), "_recency")
    return rows.withColumn(
        "split", _split_label(F.col("_recency") <= test_periods)
    ).drop("_recency")


def guarded_holdout(
    df: DataFrame, index: PanelIndex, test_periods: int = 3
) -> DataFrame:
    """Split like ``holdout``, adding the first test period as ``cutoff``.

    Series with fewer than ``MIN_TRAINING_PERIODS`` training periods are labeled ``too_short``.
    """
    recency = F.col("_recency")
    rows = index.with_totals(
        index.with_recency(_drop_null_periods(df, index, test_periods), "_recency"),
        {
            "_periods": F.max(recency),
            "cutoff": F.max(F.when(recency == test_periods, F.col(index.period))),
        },
    )
    has_enough_periods = F.col("_periods") >= test_periods + MIN_TRAINING_PERIODS
    return rows.withColumns(
        {
            "cutoff": F.when(has_enough_periods, F.col("cutoff")),
            "split": F.when(
                has_enough_periods, _split_label(recency <= test_periods)
            ).otherwise(TOO_SHORT),
        }
    ).drop("_recency", "_periods")


def with_last_training_value(
    df: DataFrame, index: PanelIndex, value: str, output_col: str
) -> DataFrame:
    """Return the test rows, with each series' last training ``value`` in ``output_col``."""
    with_train_values = df.withColumn("_known", F.when(is_train(), column(value)))
    return (
        index.with_previous(with_train_values, {output_col: "_known"})
        .where(is_test())
        .drop("_known")
    )


def _training_row_count(n: Column, fold: Column | int, n_folds: Column | int) -> Column:
    """Return the number of training rows in ``fold``. Test blocks are equal in size and the last ends the series."""
    return n - (n_folds - fold) * F.floor(n / (n_folds + 1))


def _explode_folds(df: DataFrame, n_folds: Column | int) -> DataFrame:
    return df.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))


def expanding_folds(
    df: DataFrame, index: PanelIndex, n_folds: int | Column = 4
) -> DataFrame:
    """Build expanding-window cross-validation folds, repeating each row for every ``fold`` it belongs to.

    Each fold tests on one block of rows and trains on all earlier rows. Rows are assigned by ``position``
    among the series' ``n`` rows, and a series is dropped unless it has more rows than folds.
    ``n_folds`` may be a column expression that is constant within each series.
    """
    n = F.col("n")
    position = F.col("position")
    fold = F.col("fold")
    fold_rows = _explode_folds(
        index.with_position(_drop_null_periods(df, index, n_folds)).where(n > n_folds),
        n_folds,
    )
    fold_rows = fold_rows.where(position <= _training_row_count(n, fold + 1, n_folds))
    return fold_rows.withColumn(
        "split", _split_label(position > _training_row_count(n, fold, n_folds))
    )


def pooled_holdout(
    df: DataFrame, index: PanelIndex, test_periods: int = 3
) -> DataFrame:
    """Hold out the last distinct periods of the whole table, so that future data cannot leak across series."""
    rows = _drop_null_periods(df, index, test_periods)
    latest_periods = (
        rows.select(index.period)
        .distinct()
        .orderBy(F.desc(index.period))
        .limit(test_periods)
    )
    cutoff = latest_periods.agg(F.min(index.period)).first()[0]
    return rows.withColumn("split", _split_label(F.col(index.period) >= F.lit(cutoff)))


def pooled_folds(df: DataFrame, index: PanelIndex, n_folds: int = 4) -> DataFrame:
    """Build folds like ``expanding_folds``, treating the whole table as one series. ``tiebreak`` must be unique.

    Only the fold boundaries are looked up, which avoids a global sort and row numbering.
    """
    if index.tiebreak is None:
        raise ValueError(
            "Pooled folds need a tiebreak column to order the rows of a period."
        )
    rows = _drop_null_periods(df, index, n_folds).withColumn(
        "_order", ordinal(F.col(index.period), F.col(index.tiebreak))
    )

    def boundary_ranks(n: Column) -> list[Column]:
        return [_training_row_count(n, fold, n_folds) for fold in range(n_folds + 1)]

    boundary_row = (
        values_at_ranks(rows, [], "_order", boundary_ranks, F.col(index.period))
        .where(F.col("n") > n_folds)
        .first()
    )
    boundaries = F.lit(boundary_row["ranked"] if boundary_row else None).cast(
        "array<decimal(38,0)>"
    )
    fold_rows = _explode_folds(rows, n_folds).where(
        F.col("_order") <= boundaries[F.col("fold") + 1]
    )
    return fold_rows.withColumn(
        "split", _split_label(F.col("_order") > boundaries[F.col("fold")])
    ).drop("_order")
