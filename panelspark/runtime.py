"""Runtime helpers for shared scratch storage, caching and parallelism."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from panelspark.sources.files import delete_on_exit, delete_owned_folder

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
_SPLIT_BYTES = 128 << 20
_FINE_SPLITS_PER_CORE = 8
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _default_scratch_folder(spark: SparkSession) -> str | None:
    """Return a path under Spark's session temp directory in local mode, or else under the warehouse if it is shared."""
    if is_local(spark):
        return f"{SparkFiles.getRootDirectory()}/scratch"
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir", "")
    return (
        None
        if urlparse(warehouse_dir).scheme in ("", "file")
        else f"{warehouse_dir}/panelspark-scratch"
    )


def _find_scratch_folder(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    is_outdated = not current_dir or (
        configured_dir and urlparse(configured_dir).path.rstrip("/") not in current_dir
    )
    if is_outdated and (root_dir := configured_dir or _default_scratch_folder(spark)):
        sc.setCheckpointDir(root_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """This application's folder inside ``spark.checkpoint.dir``, which every executor can reach."""
    if folder := _find_scratch_folder(spark):
        return folder
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared scratch directory so that it survives executor loss."""
    scratch_folder(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as Parquet for compression, size statistics and column pruning.

    The table is deleted when the application exits, or earlier by ``drop_scratch_tables``.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    delete_on_exit(spark, path)
    table = spark.read.schema(df.schema).parquet(path)
    _scratch_paths[table] = path
    return table


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete tables returned by ``scratch_table``. They must not be read afterwards."""
    for table in tables:
        delete_owned_folder(table.sparkSession, _scratch_paths.pop(table))


def computed_once(
    df: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpoint
) -> DataFrame:
    """Store a deterministic ``df`` for reuse with ``materialize``, or cache it if there is no shared directory."""
    return materialize(df) if _find_scratch_folder(df.sparkSession) else df.persist()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    owns_cache = not (df.storageLevel.useMemory or df.storageLevel.useDisk)
    try:
        yield df.persist() if owns_cache else df
    finally:
        if owns_cache:
            df.unpersist()


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, which AQE would otherwise size by bytes alone."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        cores, int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few input splits, so that expensive parsing runs on all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    too_small = (
        estimated_bytes(df) < cores * _SPLIT_BYTES and len(df.inputFiles()) < cores
    )
    return df.repartition(cores) if too_small else df


@contextmanager
def finely_split(spark: SparkSession) -> Iterator[None]:
    """Scan files with several splits per core within the context, unless the session already sets a minimum.

    In a CPU-bound scan, having only slightly more splits than cores leaves most cores idle in the last wave of tasks.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    was_unset = spark.conf.get(conf_key, None) is None
    if was_unset:
        spark.conf.set(
            conf_key, _FINE_SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
        )
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(conf_key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
