"""Numbered, immutable multi-table releases that are published atomically."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.sources.files import child_names, touch
from panelspark.sources.outputs import (
    OutputFolder,
    Table,
    load_table,
    find_marked_versions,
    save_version,
)

_FOLDER, _PUBLISHED = "releases", ".published"


class Releases:
    """The releases under a job's output folder. The highest-numbered release is the current one.

    Each publish attempt writes to a new subfolder, then creates an empty marker file next to it to publish
    all its tables atomically. Nothing is renamed or overwritten, so this is also safe on object stores, and
    later releases never invalidate a reader's files. Concurrent publishers are not supported.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None) -> None:
        self.spark = spark
        self.output = OutputFolder(spark, output_dir)
        self.path = f"{self.output.root}/{_FOLDER}"

    def _folders(self) -> dict[int, str]:
        versions = find_marked_versions(child_names(self.spark, self.path), _PUBLISHED)
        return {
            int(version.rpartition("-")[0]): f"{self.path}/{version}"
            for version in versions
        }

    def numbers(self) -> list[int]:
        """Return the published release numbers in ascending order."""
        return sorted(self._folders())

    def current(self) -> int | None:
        return max(self._folders(), default=None)

    def folder(self, number: int | None = None) -> str:
        """Return the path of a release (the current one by default), for external tools to read."""
        folders = self._folders()
        if (
            target := max(folders, default=None) if number is None else number
        ) not in folders:
            raise LookupError(
                f"{self.path} has no {'current release' if number is None else f'release {number}'}."
            )
        return folders[target]

    def read(self, number: int | None = None) -> dict[str, DataFrame]:
        """Read all tables of a release (the current one by default)."""
        folder = self.folder(number)
        return {
            name: load_table(self.spark, f"{folder}/{name}")
            for name in child_names(self.spark, folder)
        }

    def table(self, name: str, number: int | None = None) -> DataFrame:
        return load_table(self.spark, f"{self.folder(number)}/{name}")

    def publish(self, number: int, **tables: Table) -> None:
        """Write the tables and publish them as the current release once all writes succeed."""
        if (current := self.current()) is not None and number <= current:
            raise ValueError(f"Release {number} cannot follow release {current}.")
        version = save_version(
            self.spark, self.output.path(_FOLDER), str(number), tables
        )
        touch(self.spark, f"{self.path}/{version}{_PUBLISHED}")
