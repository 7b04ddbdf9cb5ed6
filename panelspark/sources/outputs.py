"""Write job outputs and read them back."""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from panelspark.runtime import run_concurrently, scratch_folder
from panelspark.sources import files
from panelspark.sources.files import child_names, exists, is_file, touch

log = logging.getLogger(__name__)

_CSV_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"'}
# Spark reads an empty unquoted field as this marker and the marker as null, so a quoted "" stays an empty
# string. The marker is a Unicode noncharacter, so it does not occur in real text.
_NULL_MARKER = chr(0xFFFF)
# Disable Spark's per-table _SUCCESS marker, so that no table is marked complete until its whole group is written.
_SUCCESS = "_SUCCESS"
_UNMARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
_CSV_SCHEMA = "_schema.json"
_ORIGIN = ".made_from-"
_COMMITTED = ".committed"
_IN_PLACE = ".in_place"
_ABANDONED = ".abandoned"


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None, **options
) -> None:
    """Write a table and mark it complete. Output left at ``path`` by an interrupted run is moved to a hidden folder."""
    if exists(df.sparkSession, path):
        parent, _, name = path.rpartition("/")
        files.move(
            df.sparkSession, path, f"{parent}/{_ABANDONED}/{name}-{uuid.uuid4().hex}"
        )
    df.write.options(**options, **_UNMARKED).parquet(path, partitionBy=partition_by)
    touch(df.sparkSession, f"{path}/{_SUCCESS}")
    log.info("Wrote %s", path)


def list_abandoned_attempts(spark: SparkSession, parent: str) -> list[str]:
    """Return the paths of the interrupted writes that ``write_parquet`` archived under ``parent``."""
    return [
        f"{parent}/{_ABANDONED}/{name}"
        for name in child_names(spark, f"{parent}/{_ABANDONED}")
    ]


def is_complete(spark: SparkSession, path: str) -> bool:
    return is_file(spark, f"{path}/{_SUCCESS}")


@dataclass(frozen=True)
class Csv:
    """A table to write as UTF-8 CSV with a header. ``headers`` maps column names to their names in the files."""

    rows: DataFrame
    headers: Mapping[str, str] = field(default_factory=dict)


Table = DataFrame | Csv


def _load_csv(
    spark: SparkSession, path: str, schema: StructType, headers: Mapping[str, str]
) -> DataFrame:
    csv_schema = StructType(
        [
            StructField(headers.get(column.name, column.name), column.dataType)
            for column in schema
        ]
    )
    # Only string values can span lines. Without multiLine, Spark can split the files and read them in parallel.
    has_strings = any(column.dataType.typeName() == "string" for column in schema)
    reader = spark.read.schema(csv_schema).options(**_CSV_DIALECT)
    return reader.csv(
        path, multiLine=has_strings, nullValue=_NULL_MARKER, mode="FAILFAST"
    ).toDF(*schema.names)


def save_table(table: Table, path: str) -> None:
    """Write a table to a path that must not exist yet. A CSV table's schema is stored in a hidden sidecar file."""
    if isinstance(table, Csv):
        writer = table.rows.withColumnsRenamed(dict(table.headers)).write.options(
            **_CSV_DIALECT, **_UNMARKED
        )
        writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        metadata = {
            "schema": table.rows.schema.jsonValue(),
            "headers": dict(table.headers),
        }
        files.write_text(
            table.rows.sparkSession, f"{path}/{_CSV_SCHEMA}", json.dumps(metadata)
        )
    else:
        table.write.options(**_UNMARKED).parquet(path)
    log.info("Wrote %s", path)


def save_tables(spark: SparkSession, folder: str, tables: Mapping[str, Table]) -> None:
    """Write tables concurrently to subfolders named after them, and mark them complete once all writes succeed."""
    run_concurrently(
        spark,
        [
            partial(save_table, table, f"{folder}/{name}")
            for name, table in tables.items()
        ],
    )
    for name in tables:
        touch(spark, f"{folder}/{name}/{_SUCCESS}")


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``save_table``, restoring its original column names and types."""
    if not is_file(spark, f"{path}/{_CSV_SCHEMA}"):
        return spark.read.parquet(path)
    metadata = json.loads(files.read_text(spark, f"{path}/{_CSV_SCHEMA}"))
    return _load_csv(
        spark, path, StructType.fromJson(metadata["schema"]), metadata["headers"]
    )


def save_version(
    spark: SparkSession, parent: str, label: str, tables: Mapping[str, Table]
) -> str:
    """Write tables concurrently to a new subfolder of ``parent`` and return its name, which starts with ``label``.

    If any write fails, the subfolder is deleted.
    """
    version = f"{label}-{uuid.uuid4().hex}"
    try:
        save_tables(spark, f"{parent}/{version}", tables)
    except Exception:
        files.delete_owned_folder(spark, f"{parent}/{version}")
        raise
    return version


def find_marked_versions(names: Iterable[str], marker: str) -> set[str]:
    """Return the versions with a ``marker`` file in a folder listing. Markers are empty, so creating one is atomic."""
    return {name.removesuffix(marker) for name in names if name.endswith(marker)}


class OutputFolder:
    """A job's output folder, with each table in a plain subfolder named after it.

    Rewriting tables replaces them atomically as a group. The new tables are first staged in full
    under ``.versions`` and committed with a marker file; only then are they swapped with the old
    ones by renaming. After an interruption, ``read`` returns the old tables if the marker is missing and
    the new ones if it exists, and the next write completes the swap. Replaced tables are retained under
    ``.versions``, where ``roll_back`` can restore them. The first version needs no renaming, and none
    of its tables is readable until all are written. Concurrent writers are not supported.

    A hidden ownership marker next to each table identifies it as job output; a path without one is never
    replaced. If ``root`` is omitted, output goes to a new folder in the session's shared scratch space.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root) if root else f"{scratch_folder(spark)}/output-{uuid.uuid4().hex}"
        )
        self._versions = f"{self.root}/.versions"

    @classmethod
    def resumable(
        cls, spark: SparkSession, root: str | None, inputs: Sequence[str], **options
    ) -> "OutputFolder":
        """Open a folder for ``write_missing``, fingerprinted by the files under ``inputs`` and the job's ``options``.

        Raises ``ValueError`` if an earlier run used different files or options, since its tables would be stale.
        """
        if root:
            fingerprint = json.dumps(
                [files.listing_digest(spark, inputs), options], sort_keys=True
            )
            marker = _ORIGIN + hashlib.sha256(fingerprint.encode()).hexdigest()
            if any(
                name.startswith(_ORIGIN) and name != marker
                for name in child_names(spark, str(root))
            ):
                raise ValueError(
                    f"The input or the options have changed since {root} was written. Use a new folder."
                )
            touch(spark, f"{root}/{marker}")
        return cls(spark, root)

    def path(self, name: str) -> str:
        """Return the path of a table, or of a subpath within it, creating the table's ownership marker if needed."""
        table = name.partition("/")[0]
        marker = f"{self.root}/.{table}.panelspark"
        if not exists(self.spark, marker):
            if exists(self.spark, f"{self.root}/{table}"):
                raise FileExistsError(
                    f"{self.root}/{table} is not the output of a job; choose another folder."
                )
            touch(self.spark, marker)
        return f"{self.root}/{name}"

    def _committed(self) -> list[str]:
        return sorted(
            find_marked_versions(child_names(self.spark, self._versions), _COMMITTED)
        )

    def _next_label(self) -> str:
        return f"{len(self._committed()) + 1:06d}"

    def _unfinished(self) -> list[str]:
        """Return the folders of committed versions whose tables may not all be swapped in yet, oldest first."""
        names = child_names(self.spark, self._versions)
        versions = find_marked_versions(names, _COMMITTED) - find_marked_versions(
            names, _IN_PLACE
        )
        return [f"{self._versions}/{version}" for version in sorted(versions)]

    def _put_in_place(self, table_names: Collection[str]) -> None:
        for version in self._unfinished():
            for name in set(child_names(self.spark, version)).intersection(table_names):
                if exists(self.spark, f"{self.root}/{name}"):
                    files.move(
                        self.spark, f"{self.root}/{name}", f"{version}.replaced/{name}"
                    )
                files.move(self.spark, f"{version}/{name}", f"{self.root}/{name}")
                self.spark.catalog.refreshByPath(f"{self.root}/{name}")
            if not child_names(self.spark, version):
                touch(self.spark, version + _IN_PLACE)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table, without recomputing or modifying anything."""
        for folder in (*reversed(self._unfinished()), self.root):
            if is_complete(self.spark, f"{folder}/{name}"):
                return load_table(self.spark, f"{folder}/{name}")
        raise FileNotFoundError(f"{self.root} holds no complete table {name}.")

    def replaced(self, name: str) -> list[str]:
        """Return the paths of a table's previous complete versions, newest first. Read them with ``load_table``."""
        paths = [
            f"{self._versions}/{version}.replaced/{name}"
            for version in reversed(self._committed())
        ]
        return [path for path in paths if is_complete(self.spark, path)]

    def roll_back(self) -> list[str]:
        """Atomically restore the tables that the latest version replaced, and return their names.

        The rollback is committed as a new version: nothing is deleted, and a second call undoes the first.
        """
        self._put_in_place(
            [
                name
                for version in self._unfinished()
                for name in child_names(self.spark, version)
            ]
        )
        restore_dir = f"{self._versions}/{self._next_label()}-restored"
        if not exists(self.spark, restore_dir):
            backup_dir = (
                f"{self._versions}/{max(self._committed(), default='')}.replaced"
            )
            complete = [
                is_complete(self.spark, f"{backup_dir}/{name}")
                for name in child_names(self.spark, backup_dir)
            ]
            if not complete or not all(complete):
                raise FileNotFoundError(
                    f"{self.root} has no complete version before its last."
                )
            files.move(self.spark, backup_dir, restore_dir)
        table_names = sorted(child_names(self.spark, restore_dir))
        touch(self.spark, restore_dir + _COMMITTED)
        self._put_in_place(table_names)
        return table_names

    def write(self, name: str, table: Table) -> DataFrame:
        """Write a table, as Parquet unless it is wrapped in ``Csv``, and return it read back from storage."""
        return self.write_all(**{name: table})[name]

    def write_all(self, **tables: Table) -> dict[str, DataFrame]:
        """Like ``write``, but write several independent tables concurrently as a single version."""
        paths = {name: self.path(name) for name in tables}
        self._put_in_place(tables)
        if any(exists(self.spark, path) for path in paths.values()):
            version = save_version(
                self.spark, self._versions, self._next_label(), tables
            )
            touch(self.spark, f"{self._versions}/{version}{_COMMITTED}")
            self._put_in_place(tables)
        else:
            save_tables(self.spark, self.root, tables)

        def read_back(table: Table, path: str) -> DataFrame:
            is_csv = isinstance(table, Csv)
            return (
                load_table(self.spark, path)
                if is_csv
                else self.spark.read.schema(table.schema).parquet(path)
            )

        return {name: read_back(table, paths[name]) for name, table in tables.items()}

    def write_missing(
        self, **builders: Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Like ``write_all``, but reuse tables completed by an earlier run instead of rebuilding them."""

        def read_or_build(name: str) -> DataFrame:
            if is_complete(self.spark, self.path(name)):
                log.info("Keeping %s from an earlier run", self.path(name))
                return self.spark.read.parquet(self.path(name))
            return self.write(name, builders[name]())

        self._put_in_place(builders)
        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, [partial(read_or_build, name) for name in builders]
                ),
            )
        )
