"""Deduplicate records by key across multiple sources, using source precedence."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns


class Source(NamedTuple):
    """A named source of candidate ``rows``. For each key, the row with the highest ``version`` columns is used."""

    name: str
    rows: DataFrame
    version: Sequence[str]


def select_by_precedence(
    sources: Sequence[Source],
    keys: Sequence[str],
    value_cols: Sequence[str],
    source_col: str,
) -> DataFrame:
    """Return each key's latest ``value_cols``, including nulls, from the first source that contains the key.

    ``source_col`` holds that source's name, and ``n_candidates`` counts the key's rows across all sources.
    Each source is partially aggregated before its shuffle, so a key may have any number of rows.
    """

    def get_latest_records(priority: int, source: Source) -> DataFrame:
        row = F.struct(F.lit(source.name).alias(source_col), *map(column, value_cols))
        aggregates = alias_columns(
            _row=F.max_by(row, F.struct(*source.version)),
            _place=F.lit(priority),
            n_candidates=F.count("*"),
        )
        return source.rows.groupBy(*keys).agg(*aggregates)

    candidates_df = reduce(
        DataFrame.union,
        [
            get_latest_records(priority, source)
            for priority, source in enumerate(sources)
        ],
    )
    selected_df = candidates_df.groupBy(*keys).agg(
        *alias_columns(
            _row=F.min_by("_row", "_place"), n_candidates=F.sum("n_candidates")
        )
    )
    return selected_df.select(*keys, "_row.*", "n_candidates")
