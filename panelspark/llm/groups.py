"""Salted aggregations and joins for skewed keys.

Each key is salted into as many buckets as a stage has tasks. Rows are shuffled by key and salt, and only
one row per bucket is shuffled by key alone. The salt is a hash of row columns, so task retries are deterministic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.runtime import task_count


def compute_salt(df: DataFrame, *salt_columns: Column | str) -> Column:
    """Return each row's salt bucket. ``salt_columns`` must vary within a key."""
    return F.pmod(F.xxhash64(*salt_columns), F.lit(task_count(df.sparkSession))).cast(
        "int"
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    **aggregates: tuple[Column, Callable[[str], Column]]
) -> DataFrame:
    """Add group-level aggregates to each row. The ``keys`` must not be null.

    Each aggregate is a pair of a partial aggregate per salt bucket and a function that merges the partial
    results, such as ``size=(F.count("*"), F.sum)``.
    """
    salted_df = df.withColumn("part", compute_salt(df, salt_column))
    partial_df = salted_df.groupBy(*keys, "part").agg(
        *[expr.alias(name) for name, (expr, _) in aggregates.items()]
    )
    window = Window.partitionBy(*keys)
    merged_df = partial_df.withColumns(
        {name: merge(name).over(window) for name, (_, merge) in aggregates.items()}
    )
    return salted_df.join(merged_df, [*keys, "part"]).drop("part")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_column: str
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have at most one row per key. Both sides may be large."""
    salted_df = df.withColumn("part", compute_salt(df, salt_column))
    salted_lookup_df = (
        salted_df.select(*keys, "part").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "part"], "left").drop("part")
