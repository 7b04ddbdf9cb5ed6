"""Read tables as streams and run the streaming queries that consume them."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from panelspark.runtime import task_count
from panelspark.sources.files import child_names, is_file, get_size_and_mtime, touch
from panelspark.sources.keyed_table import KeyedTable
from panelspark.sources.outputs import OutputFolder, write_parquet
from panelspark.sources.tables import SCHEMAS, read_table, table_path

MAX_FILES_PER_BATCH = 10_000
MIN_PART_BYTES = 1 << 20
# Retention in micro-batches: a reader must finish within this many, or its snapshot's files may be deleted.
RETAINED_VERSIONS = 100
_COPY_MARKER_PREFIX = "_copy_of-"


def _split_file(df: DataFrame, path: str, folder: str, num_batches: int) -> None:
    """Split a file once into enough parts for each batch to use all cores, preserving order and without a shuffle."""
    spark = df.sparkSession
    size, mtime = get_size_and_mtime(spark, path)
    marker = f"{_COPY_MARKER_PREFIX}{size}-{mtime}"
    existing_markers = [
        name
        for name in child_names(spark, folder)
        if name.startswith(_COPY_MARKER_PREFIX)
    ]
    if not existing_markers:
        files_per_batch = min(
            math.ceil(size / num_batches / MIN_PART_BYTES),
            spark.sparkContext.defaultParallelism,
        )
        write_parquet(
            df,
            folder,
            maxRecordsPerFile=math.ceil(df.count() / (num_batches * files_per_batch)),
        )
        touch(spark, f"{folder}/{marker}")
    elif existing_markers != [marker]:
        raise ValueError(
            f"{path} has changed since it was streamed. Use a new output folder, or stream a folder."
        )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    output: OutputFolder,
    num_batches: int,
) -> DataFrame:
    """Read a table as a file stream, spreading its existing data over about ``num_batches`` micro-batches.

    A folder is streamed in place, so files added to it later are picked up. A file stream cannot spread
    one file across batches, so a single-file table is first split, once, into parts under the output folder.
    If that file changes later, new rows cannot be distinguished from old ones, so a rerun raises ``ValueError``.
    """
    if num_batches < 1:
        raise ValueError(f"batches must be at least 1, not {num_batches}")
    folder = path = table_path(data_dir, name)
    if is_file(spark, path):
        folder = output.path(f"{name}_parts")
        _split_file(read_table(spark, data_dir, name), path, folder, num_batches)
    num_files = len(spark.read.schema(SCHEMAS[name]).parquet(folder).inputFiles())
    files_per_batch = (
        min(math.ceil(num_files / num_batches), MAX_FILES_PER_BATCH)
        or MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def open_keyed_table(
    output: OutputFolder, name: str, keys: Sequence[str], schema: StructType, **options
) -> KeyedTable:
    """Open the keyed table ``name`` for a stream to update in each micro-batch."""
    return KeyedTable(
        output.spark,
        output.path(name),
        keys,
        schema,
        keep_versions=RETAINED_VERSIONS,
        **options,
    )


def batch_writer(
    stream: DataFrame,
    output: OutputFolder,
    name: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``batch_handler`` with each micro-batch's new or updated rows and its batch ID."""
    writer = stream.writeStream.outputMode("update").foreachBatch(batch_handler)
    return writer.option("checkpointLocation", output.path(f"checkpoints/{name}"))


def append_writer(
    stream: DataFrame, output: OutputFolder, name: str
) -> DataStreamWriter:
    """Return a writer that appends every row exactly once to the Parquet table ``name``."""
    return stream.writeStream.format("parquet").options(
        path=output.path(name), checkpointLocation=output.path(f"checkpoints/{name}")
    )


@contextmanager
def _cluster_sized_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily size shuffle partitions to the cluster, as a query fixes its state partition count on first start."""
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, task_count(spark))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


@dataclass(frozen=True)
class LiveTable:
    """A stored table maintained by streaming ``writers``, with a ``read`` function that returns its current rows."""

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def _start(self, exit_stack: ExitStack, **trigger_options) -> list[StreamingQuery]:
        queries = []
        with _cluster_sized_state_partitions(self.spark):
            for writer in self.writers:
                queries.append(writer.trigger(**trigger_options).start())
                exit_stack.callback(queries[-1].stop)
        return queries

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start and return the streaming queries, which keep the table up to date until they are stopped."""
        with ExitStack() as exit_stack:
            queries = self._start(exit_stack, processingTime=interval)
            exit_stack.pop_all()
        return queries

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        with ExitStack() as exit_stack:
            for query in self._start(exit_stack, availableNow=True):
                query.awaitTermination()
        return self.read()
