"""Hot key detection and skew-aware joins.

The thresholds here only select the execution plan. They do not affect results.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.runtime import computed_once, estimated_bytes

log = logging.getLogger(__name__)

# Maximum number of rows for a single key that one task should sort or join.
TASK_ROWS = 500_000
# Inputs smaller than this fit in a single task, so hot key detection is skipped.
SMALL_INPUT_BYTES = 8 << 20
BROADCAST_BYTES = 64 << 20


def fits_broadcast() -> Column:
    """Return an aggregate that checks whether the rows can be broadcast, using JSON size as a conservative estimate."""
    return (
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))
        <= BROADCAST_BYTES
    )


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with more than ``TASK_ROWS`` rows and their counts (``key_rows``), or None if there are none.

    The result has a broadcast hint if its measured size is small enough.
    """
    if estimated_bytes(df) < SMALL_INPUT_BYTES:
        return None
    hot_keys_df = computed_once(
        df.groupBy(*keys)
        .agg(F.count("*").alias("key_rows"))
        .where(F.col("key_rows") > TASK_ROWS)
    )
    n_hot_keys, max_key_rows, can_broadcast = hot_keys_df.agg(
        F.count("*"), F.max("key_rows"), fits_broadcast()
    ).first()
    if not n_hot_keys:
        return None
    log.info("Splitting %d hot keys; the largest has %d rows", n_hot_keys, max_key_rows)
    return F.broadcast(hot_keys_df) if can_broadcast else hot_keys_df


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows. The latter is None if there are no hot keys."""
    hot_keys_df = hot_keys(df, keys)
    if hot_keys_df is None:
        return df, None
    if not keys:
        return df.limit(0), df
    return df.join(hot_keys_df, list(keys), "left_anti"), df.join(
        hot_keys_df, list(keys), "left_semi"
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left or anti shuffle join, salting each hot key of ``rows`` (including null) across tasks."""
    on = list(on)
    hot_keys_df = hot_keys(rows, on)
    if hot_keys_df is None:
        return rows.join(lookup_df, on, how)
    hot_keys_df = hot_keys_df.toDF(*[f"_hot_{name}" for name in hot_keys_df.columns])
    n_salts = F.coalesce(F.ceil(F.col("_hot_key_rows") / TASK_ROWS), F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        join_condition = [F.col(name).eqNullSafe(F.col(f"_hot_{name}")) for name in on]
        return (
            df.join(hot_keys_df, join_condition, "left")
            .withColumn("_salt", salt)
            .drop(*hot_keys_df.columns)
        )

    # Salting by input partition also splits identical rows, and gives the same salt when a task is retried.
    salted_df = add_salt(rows, F.pmod(F.spark_partition_id(), n_salts))
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    cheap_part: Column | None = None,
) -> DataFrame:
    """Inner, left or anti join large, possibly skewed ``rows`` to a lookup table with few rows per key.

    ``lookup_df`` is materialized and measured. If it is small, it is broadcast and ``rows`` is not
    shuffled; otherwise the join is salted. Without join keys, the lookup must be a single row.

    Salting first counts ``rows`` per key. If the join key is expensive to compute, pass a cheap component
    of it as ``cheap_part``: if none of its values is hot, no full key can be, so that count is skipped.
    """
    lookup_df = computed_once(lookup_df)
    if not on:
        return attach_single_row(rows, lookup_df, how)
    if lookup_df.agg(fits_broadcast()).first()[0]:
        return rows.join(F.broadcast(lookup_df), list(on), how)
    if (
        cheap_part is not None
        and hot_keys(rows.withColumn("_part", cheap_part), ["_part"]) is None
    ):
        return rows.join(lookup_df, list(on), how)
    return salted_join(rows, lookup_df, on, how)


def attach_single_row(
    rows: DataFrame, single: DataFrame, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a table of at most one row, which Spark evaluates once as a scalar subquery."""
    inline_fn = {"inner": F.inline, "left": F.inline_outer}[how]
    return rows.select(
        "*", inline_fn(single.agg(F.collect_list(F.struct("*"))).scalar())
    )
