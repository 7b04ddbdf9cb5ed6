"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.names import alias_columns


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size in bytes and its modification time."""
    fs, hadoop_path = _resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def listing_digest(spark: SparkSession, paths: Sequence[str]) -> int:
    """Hash the paths, sizes and modification times of all files under ``paths`` without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return (
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        or 0
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories, unless the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if ``target`` already exists."""
    (fs, source_path), (_, target_path) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}.")


def delete_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created during this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory that this application just created for deletion on exit."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if exists(spark, path)
        else []
    )


def file_metadata_columns(
    id_column: str, path: Column, modified_at: Column
) -> list[Column]:
    """Return the file id, ``fund_id``, ``received_at`` and ``file_name`` columns used by the raw file tables.

    The id is a hash of the path, and ``received_at`` is the modification time. ``fund_id`` comes from the
    ``fund_id=<number>`` partition directory. Without one it is the path hash, so the file counts as its own fund.
    """
    fund_id = F.regexp_extract(path, r"/fund_id=([0-9]+)/", 1).try_cast("bigint")
    cols = alias_columns(
        fund_id=F.coalesce(fund_id, F.xxhash64(path)),
        received_at=modified_at.cast("timestamp_ntz"),
    )
    return [F.xxhash64(path).alias(id_column), *cols, path.alias("file_name")]


def normalize_file_uri(uri: Column) -> Column:
    """Convert a file index URI to the ``binaryFile`` path format: percent-decoded and without an empty host."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "^([^/]*:)///", "$1/"
    )


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``path``, ``modificationTime``, ``length`` and ``content`` of every matching file under ``folder``.

    Spark lists large directory trees on the executors, but its scan skips zero-byte files. These are recovered by
    anti-joining the file index with the scanned paths, which opens no files. Their modification time is null.
    """
    scanned_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    # Keep the file listing in the JVM, which already holds it for the scan.
    uris = spark._jvm.scala.Predef.genericWrapArray(scanned_df._jdf.inputFiles())
    encoder = spark._jvm.Encoders.STRING()
    listed_df = DataFrame(
        spark._jsparkSession.createDataset(uris.toSeq(), encoder).toDF(), spark
    )
    skipped_df = listed_df.select(
        normalize_file_uri(F.col("value")).alias("path")
    ).join(scanned_df.select("path"), "path", "left_anti")
    empty_files_df = skipped_df.withColumns(
        {"length": F.lit(0).cast("long"), "content": F.lit(b"")}
    )
    return scanned_df.unionByName(empty_files_df, allowMissingColumns=True)


def with_file_metadata(files_df: DataFrame, id_column: str) -> DataFrame:
    """Select the ``file_metadata_columns`` and ``content`` of each listed file."""
    return files_df.select(
        *file_metadata_columns(id_column, F.col("path"), F.col("modificationTime")),
        "content",
    )
