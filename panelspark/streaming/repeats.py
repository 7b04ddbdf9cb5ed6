"""Detect duplicate periods in a stream of panel rows, with no limit on how late a duplicate can arrive.

A duplicate is either *resent* (its values were already seen for that period) or a *revision* (its values are new).
Distinguishing them requires the full version history, which is too large for executor state. Versions are
stored as SHA-256 digests, clustered by period and then by digest: the rows of one period, even within a single
series, are spread across all tasks, and a micro-batch reads only the files whose range overlaps its periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns
from panelspark.operators.index import PanelIndex
from panelspark.operators.quality import duplicate_aggregates
from panelspark.runtime import cached
from panelspark.sources.keyed_table import int_hash_position
from panelspark.sources.outputs import OutputFolder
from panelspark.streaming.feeds import LiveTable, batch_writer, open_keyed_table

_VERSION_COLUMNS = ("slot", "digest")


def _slot(period: Column) -> Column:
    """Return the storage slot for a period. Nulls and periods outside the int range share slot 0 with period 0."""
    return F.zeroifnull(period.try_cast("int"))


def _count_rows_per_version(
    df: DataFrame, index: PanelIndex, value_columns: Sequence[str]
) -> DataFrame:
    """Return each distinct version with its ``n_rows``. The ``place`` key is a struct, so its fields may be null."""
    dtypes = dict(df.dtypes)
    index_columns = (*index.keys, index.period)
    # Adding zero normalizes -0.0 to 0.0.
    normalized_values = [
        (column(name) + 0.0 if dtypes[name] == "double" else column(name)).alias(name)
        for name in value_columns
    ]
    version_keys = alias_columns(
        place=F.struct(*map(column, index_columns)),
        slot=_slot(column(index.period)),
        digest=F.unhex(
            F.sha2(
                F.to_json(F.struct(*map(column, index_columns), *normalized_values)),
                256,
            )
        ),
    )
    return df.groupBy(*version_keys).agg(F.count("*").alias("n_rows"))


def _sum_counts(*dfs: DataFrame) -> DataFrame:
    """Union the inputs and sum ``n_rows`` and ``n_versions`` per ``place``. An input may lack either column."""
    union_df, *other_dfs = dfs
    for other_df in other_dfs:
        union_df = union_df.unionByName(other_df, allowMissingColumns=True)
    return union_df.groupBy("place").agg(
        *alias_columns(n_rows=F.sum("n_rows"), n_versions=F.sum("n_versions"))
    )


def _summarize_by_series(counts_df: DataFrame, index: PanelIndex) -> DataFrame:
    n_rows = F.col("n_rows")
    n_versions = F.col("n_versions")
    period = column(index.period)
    return (
        counts_df.select("place.*", n_rows, n_versions)
        .groupBy(*map(column, index.keys))
        .agg(
            *duplicate_aggregates(n_rows, period),
            *alias_columns(
                n_resent=F.sum(n_rows - n_versions), n_revisions=F.sum(n_versions - 1)
            ),
            F.sort_array(F.collect_list(F.when(n_versions > 1, period))).alias(
                "revised_periods"
            ),
        )
    )


def repeated_periods(
    stream_df: DataFrame,
    index: PanelIndex,
    value_columns: Sequence[str],
    output: OutputFolder,
) -> LiveTable:
    """Compute the ``duplicate_periods`` metrics per series, plus ``n_resent``, ``n_revisions`` and ``revised_periods``.

    Rows of one period are the same version if all their ``value_columns`` match under null-safe equality.
    Null periods and keys are treated like any other value. The result is independent of row order and
    micro-batch boundaries, and replaying a batch after a restart is idempotent.

    Maintains the tables ``seen_versions`` and ``period_counts``. A batch rewrites only the periods it contains.
    """
    one_version = F.lit(1).alias("n_versions")
    empty_df = _count_rows_per_version(
        output.spark.createDataFrame([], stream_df.schema), index, value_columns
    )
    versions_schema = empty_df.select(*_VERSION_COLUMNS).schema
    counts_schema = _sum_counts(empty_df.select("*", one_version)).schema
    period_position = int_hash_position(_slot(F.col("place")[index.period]), "place")
    versions_table = open_keyed_table(
        output,
        "seen_versions",
        _VERSION_COLUMNS,
        versions_schema,
        position=int_hash_position(*_VERSION_COLUMNS),
    )
    counts_table = open_keyed_table(
        output, "period_counts", ["place"], counts_schema, position=period_position
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if counts_table.has_applied(batch_id):
            return
        with cached(
            _count_rows_per_version(batch_df, index, value_columns)
        ) as versions_df:
            with cached(
                versions_df.join(
                    versions_table.read(matching=versions_df, before=batch_id),
                    list(_VERSION_COLUMNS),
                    "anti",
                )
            ) as new_versions_df:
                versions_table.upsert(new_versions_df, batch_id)
                counts_table.upsert(
                    _sum_counts(
                        versions_df,
                        new_versions_df.select("place", one_version),
                        counts_table.read(matching=versions_df),
                    ),
                    batch_id,
                )

    writer = batch_writer(stream_df, output, "period_counts", process_batch)
    return LiveTable(
        output.spark, [writer], lambda: _summarize_by_series(counts_table.read(), index)
    )
