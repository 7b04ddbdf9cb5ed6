"""Rank categories by share of a total, and measures by correlation with a target.

Ties are broken by name, so every ranking is deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns
from panelspark.functions.numeric import (
    all_not_null,
    correlation,
    safe_divide,
    relative_change,
)
from panelspark.operators.columns import complete_cases
from panelspark.operators.index import PanelIndex
from panelspark.operators.panel import melt, ranked
from panelspark.operators.summary import summarize

# Round correlations to this many decimals when ranking, so that floating-point noise cannot reorder ties.
_TIE_DECIMALS = 9
MIN_CHANGE_PAIRS = 3


def top_shares(
    df: DataFrame, keys: Sequence[str], total_col: str, top_n: int = 10
) -> DataFrame:
    """Rank ``category`` and ``amount`` rows by ``share`` of ``total_col``. The share is null if the total is 0 or null."""
    shares_df = df.withColumn("share", safe_divide(F.col("amount"), column(total_col)))
    return ranked(shares_df, keys, [F.desc_nulls_last("share"), "category"], top_n)


def top_column_shares(
    df: DataFrame,
    index: PanelIndex,
    categories: Sequence[str],
    total_col: str,
    top_n: int = 10,
    include_total: bool = False,
) -> DataFrame:
    """Apply ``top_shares`` to wide-format data with one row per series. Null amounts are treated as 0."""
    amount_cols = [*categories, total_col] if include_total else categories
    amounts_df = melt(
        df, amount_cols, [*index.keys, index.period, total_col], "category", "amount"
    )
    return top_shares(
        amounts_df.withColumn("amount", F.coalesce("amount", F.lit(0.0))),
        index.keys,
        total_col,
        top_n,
    )


def _rank_by_abs_correlation(
    correlations_df: DataFrame, index: PanelIndex, name_col: str, top_n: int | None
) -> DataFrame:
    return ranked(
        correlations_df,
        index.keys,
        [F.round(F.abs("correlation"), _TIE_DECIMALS).desc(), name_col],
        top_n,
    )


def rank_by_comovement(
    df: DataFrame,
    index: PanelIndex,
    name_col: str,
    value_col: str,
    target: str,
    top_n: int | None = 5,
) -> DataFrame:
    """Rank long-format series, identified by ``name_col``, by the correlation of their percent changes with the target's.

    Rows missing either value are dropped first, so a change may span a gap. ``n`` counts the pairs of changes.
    """
    series_index = index.by(name_col)
    lagged_df = series_index.with_previous(
        complete_cases(df, [value_col, target]), {"_x": value_col, "_y": target}
    )
    changes_df = lagged_df.withColumns(
        {
            "_x": relative_change(column(value_col), F.col("_x")),
            "_y": relative_change(column(target), F.col("_y")),
        }
    )
    correlations_df = summarize(
        changes_df,
        series_index,
        *alias_columns(
            n=F.regr_count("_y", "_x"),
            correlation=correlation(F.col("_x"), F.col("_y")),
        ),
    )
    valid_df = correlations_df.where(
        (F.col("n") >= MIN_CHANGE_PAIRS) & F.col("correlation").isNotNull()
    )
    return _rank_by_abs_correlation(valid_df, index, name_col, top_n).select(
        *index.keys, "rank", name_col, "n", "correlation"
    )


def elasticities(
    df: DataFrame,
    index: PanelIndex,
    measures: Sequence[str],
    target: str,
    top_n: int | None = 5,
) -> DataFrame:
    """Rank measures by the correlation of their percent changes with the target's, a proxy for elasticity."""
    return rank_by_comovement(
        melt(df, measures, [*index.columns, target]),
        index,
        "measure",
        "value",
        target,
        top_n,
    )


def sensitivities(
    df: DataFrame,
    index: PanelIndex,
    measures: Sequence[str],
    target: str,
    top_n: int = 5,
    shock: float = 0.05,
    min_correlation: float = 0.3,
) -> DataFrame:
    """Estimate the percent change of the target after a ``shock`` to its most correlated measures.

    A measure that is 0 in the last complete row cannot change by a percentage. It is dropped after
    ranking, which leaves a gap in the ranks.
    """
    numbered_df = index.with_position(df, "_row", "_rows")
    numbered_df = numbered_df.withColumn(
        "_complete_row", F.when(all_not_null([*measures, target]), F.col("_row"))
    )
    correlations_df = summarize(
        melt(numbered_df, measures, [*index.keys, "_complete_row", target]),
        index.by("measure"),
        *alias_columns(
            correlation=correlation(F.col("value"), column(target)),
            latest=F.max_by("value", "_complete_row"),
        ),
    )
    top_df = _rank_by_abs_correlation(
        correlations_df.where(F.abs("correlation") > min_correlation),
        index,
        "measure",
        top_n,
    )
    impact = (F.col("correlation") * (shock * 100)).alias("impact_pct")
    return top_df.where(F.col("latest") != 0).select(
        *index.keys, "rank", "measure", "correlation", impact
    )
