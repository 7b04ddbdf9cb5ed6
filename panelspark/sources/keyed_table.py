"""Idempotent upserts into plain Parquet, safe to retry after a failure."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from panelspark.functions.numeric import array_literal, bucket_index
from panelspark.operators.skew import fits_broadcast
from panelspark.runtime import cached, task_count
from panelspark.sources.files import (
    child_names,
    delete_owned_folder,
    is_file,
    read_text,
    touch,
    write_text,
)
from panelspark.sources.outputs import list_abandoned_attempts, write_parquet

BUCKET_ROWS = 2_000_000
# Minimum number of rows in a batch that justifies a separate task and output file.
MIN_TASK_ROWS = 4_000
MAX_BROADCAST_POSITIONS = 250_000
_MANIFEST, _APPLIED = "_pieces.json", "_APPLIED"
_HASHES, _LOWEST = 1 << 31, -(1 << 63)
_RANGE_TYPES = (IntegralType, DateType, TimestampNTZType)


def hash_position(*columns: Column | str) -> Column:
    """Return a hash-based position that distributes keys uniformly."""
    return F.pmod(F.xxhash64(*columns), F.lit(_HASHES))


def int_hash_position(int_col: Column | str, *columns: Column | str) -> Column:
    """Return a position that orders rows by ``int_col`` and hash-distributes them within each of its values."""
    return (F.col(int_col) if isinstance(int_col, str) else int_col).cast(
        "long"
    ) * _HASHES + hash_position(*columns)


def date_hash_position(date_col: Column | str, *columns: Column | str) -> Column:
    return int_hash_position(F.unix_date(date_col), *columns)


class Segment(NamedTuple):
    """Metadata for the data one ``batch`` wrote to one ``bucket``: row count and inclusive position range."""

    batch: int
    bucket: int
    rows: int
    low: int
    high: int


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: each bucket's lower bound (``starts``) and the live segments (``pieces``)."""

    starts: list[int]
    pieces: list[Segment]

    def bucket_at(self, position: int) -> int:
        return bisect_right(self.starts, position) - 1

    def by_bucket(self) -> dict[int, list[Segment]]:
        buckets = {}
        for segment in self.pieces:
            buckets.setdefault(self.bucket_at(segment.low), []).append(segment)
        return buckets


class KeyedTable:
    """A merge-on-read table updated in numbered batches. Each key's rows come from the latest batch that wrote it.

    Rows are range-partitioned by ``position``, a non-null long derived from the keys (by default a hash of the
    first key). The table starts with ``buckets`` equal hash ranges, by default one per task. A bucket is split
    when it exceeds ``bucket_rows`` or would skew a batch towards one task, and is compacted into a single segment
    when it reaches ``max_pieces`` segments. This keeps the read and write cost per key independent of table size.

    Each batch is written to its own directory and becomes visible once its commit marker exists, so a failed write
    leaves the table unchanged and reapplying a batch is a no-op. Concurrent writers are not supported. If
    ``keep_versions`` is set, an instance deletes the segments it wrote once none of the latest ``keep_versions``
    versions references them. Segments written by earlier runs are never deleted; see ``unused_folders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType,
        buckets: int | None = None,
        max_pieces: int = 32,
        bucket_rows: int = BUCKET_ROWS,
        position: Column | None = None,
        keep_versions: int | None = None,
    ) -> None:
        if (
            min(max_pieces, bucket_rows, 1 if keep_versions is None else keep_versions)
            < 1
        ):
            raise ValueError(
                "max_pieces, bucket_rows and keep_versions must be at least 1."
            )
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.buckets = buckets or task_count(spark)
        self.max_pieces = max_pieces
        self.bucket_rows = bucket_rows
        self.position = hash_position(keys[0]) if position is None else position
        self.keep_versions = keep_versions
        self._own_pieces: set[Segment] = set()
        self._versions: deque[list[Segment]] = deque(maxlen=keep_versions)

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch-{batch:09d}"

    def _piece_folder(self, segment: Segment) -> str:
        return f"{self._folder(segment.batch)}/_bucket={segment.bucket}"

    def _empty_manifest(self) -> Manifest:
        return Manifest(
            [
                _LOWEST,
                *(
                    bucket * _HASHES // self.buckets
                    for bucket in range(1, self.buckets)
                ),
            ],
            [],
        )

    def _manifest(self, before: int | None = None) -> Manifest:
        if (batch := self.last_batch(before)) is None:
            return self._empty_manifest()
        manifest_json = json.loads(
            read_text(self.spark, f"{self._folder(batch)}/{_MANIFEST}")
        )
        return Manifest(
            manifest_json["starts"],
            [Segment(*segment) for segment in manifest_json["pieces"]],
        )

    def _typed(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Select ``columns`` and cast them to the table schema, since positions depend on the data types."""
        actual = dict(df.dtypes)
        expected = {name: self.schema[name].dataType.simpleString() for name in columns}
        return df.select(
            *[
                name if actual[name] == dtype else F.col(name).cast(dtype)
                for name, dtype in expected.items()
            ]
        )

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        file_schema = StructType(
            [*self.schema.fields, StructField("_batch", LongType())]
        )
        df = self.spark.read.schema(file_schema).parquet(
            *map(self._piece_folder, segments)
        )
        return df if segments else df.limit(0)

    def _current(self, df: DataFrame, manifest: Manifest) -> DataFrame:
        """Drop rows superseded by a later segment. Shuffles only if a bucket has multiple segments."""
        if len(manifest.by_bucket()) < len(manifest.pieces):
            version_rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
            )
            df = df.withColumn("_age", version_rank).where(F.col("_age") == 1)
        return df.select(*self.schema.names)

    def _pieces(
        self, df: DataFrame, starts: Sequence[int], batch: int
    ) -> list[Segment]:
        """Compute the segment metadata for ``df``, with at most one segment per bucket."""
        stats = F.count("*"), F.min(self.position), F.max(self.position)
        return [
            Segment(batch, *row)
            for row in df.groupBy(bucket_index(self.position, starts))
            .agg(*stats)
            .collect()
        ]

    def _cuts(
        self, df: DataFrame, starts: Sequence[int], split_counts: Sequence[int]
    ) -> list[int]:
        """Return the split points that divide each bucket into ``split_counts[bucket]`` roughly equal parts."""
        steps = 4 * max(split_counts)
        n_splits = array_literal(split_counts, "int")[F.col("bucket")]
        positions_df = df.select(
            self.position.alias("position"),
            bucket_index(self.position, starts).alias("bucket"),
        )
        quantiles = F.percentile_approx(
            "position",
            array_literal([i / steps for i in range(steps)], "double"),
            4 * steps,
        )
        quantiles_df = (
            positions_df.where(n_splits > 1)
            .groupBy("bucket")
            .agg(quantiles.alias("grid"))
        )
        split_points = F.transform(
            F.sequence(F.lit(1), n_splits - 1),
            lambda i: F.col("grid")[(i / n_splits * steps).cast("int")],
        )
        return [
            point for (point,) in quantiles_df.select(F.explode(split_points)).collect()
        ]

    def _split(
        self, manifest: Manifest, df: DataFrame, incoming: Sequence[Segment]
    ) -> Manifest:
        """Split buckets that would exceed ``bucket_rows`` or receive more than twice the target rows per task."""
        rows_per_task = max(
            sum(segment.rows for segment in incoming) / self.buckets, MIN_TASK_ROWS
        )
        by_bucket = manifest.by_bucket()
        split_counts = [1] * len(manifest.starts)
        starts = set(manifest.starts)
        affected = []
        for segment in incoming:
            existing = by_bucket.get(segment.bucket, [])
            if (
                segment.rows + sum(old.rows for old in existing) <= self.bucket_rows
                and segment.rows <= 2 * rows_per_task
            ):
                continue
            # Segments entirely below the incoming range (e.g. earlier dates) stay unchanged in the old bucket.
            overlapping = [old for old in existing if old.high >= segment.low]
            if len(overlapping) < len(existing):
                starts.add(segment.low)
            total_rows = segment.rows + sum(old.rows for old in overlapping)
            split_counts[segment.bucket] = math.ceil(
                max(2 * total_rows / self.bucket_rows, segment.rows / rows_per_task)
            )
            affected += overlapping
        if max(split_counts) > 1:
            starts.update(
                self._cuts(
                    df.union(self._scan(affected).drop("_batch")),
                    manifest.starts,
                    split_counts,
                )
            )
        return Manifest(sorted(starts), manifest.pieces)

    def _to_merge(self, base: Manifest, layout: Manifest) -> Manifest:
        """Select the segments to compact: those of buckets at ``max_pieces`` or with a segment split by ``layout``."""
        to_compact = Manifest(base.starts, [])
        for segments in base.by_bucket().values():
            is_split = any(
                layout.bucket_at(segment.low) != layout.bucket_at(segment.high)
                for segment in segments
            )
            to_compact.pieces.extend(
                segments if is_split or len(segments) >= self.max_pieces else []
            )
        return to_compact

    def _placed(
        self,
        df: DataFrame,
        incoming: Sequence[Segment],
        layout: Manifest,
        to_compact: Manifest,
    ) -> DataFrame:
        """Add the ``_bucket`` column and repartition by it."""
        n_partitions = (
            len(incoming)
            + len(to_compact.by_bucket())
            + len(layout.starts)
            - len(to_compact.starts)
        )
        bucketed_df = df.withColumn(
            "_bucket", bucket_index(self.position, layout.starts)
        )
        return bucketed_df.repartitionById(n_partitions or 1, "_bucket")

    def _write(self, df: DataFrame, base: Manifest, batch: int) -> None:
        """Write ``df`` as a batch on top of the ``base`` manifest, compacting fragmented or split buckets."""
        with cached(self._typed(df, self.schema.names)) as df:
            incoming = self._pieces(df, base.starts, batch)
            layout = self._split(base, df, incoming)
            to_compact = self._to_merge(base, layout)
            if to_compact.pieces:
                existing_df = self._current(self._scan(to_compact.pieces), to_compact)
                df = df.unionByName(
                    existing_df.join(df.select(*self.keys), self.keys, "left_anti")
                )
            bucketed_df = self._placed(
                df.withColumn("_batch", F.lit(batch).cast("long")),
                incoming,
                layout,
                to_compact,
            )
            write_parquet(bucketed_df, self._folder(batch), partition_by="_bucket")
        self._commit(
            batch,
            layout,
            to_compact,
            None if to_compact.pieces or layout.starts != base.starts else incoming,
        )

    def _write_absent(self, df: DataFrame, batch: int) -> None:
        """Insert new keys by shuffling ``df`` and its candidate matches by bucket and keeping the oldest row per key.

        Existing rows that are not being compacted have a null ``_batch`` here, so they rank first and are not written.
        """
        base = self._manifest()
        incoming = self._pieces(df, base.starts, batch)
        layout = self._split(base, df, incoming)
        to_compact = self._to_merge(base, layout)
        is_compacted = bucket_index(self.position, base.starts).isin(
            list(to_compact.by_bucket())
        )
        unchanged_df = self.read(matching=df, exact=False).where(~is_compacted)
        pending_df = df.withColumn("_batch", F.lit(batch).cast("long")).unionByName(
            self._scan(to_compact.pieces)
        )
        bucketed_df = self._placed(
            pending_df.unionByName(unchanged_df, allowMissingColumns=True),
            incoming,
            layout,
            to_compact,
        )
        row_number = F.row_number().over(
            Window.partitionBy("_bucket", *self.keys).orderBy(
                F.asc_nulls_first("_batch")
            )
        )
        deduplicated_df = (
            bucketed_df.withColumn("_turn", row_number)
            .where(F.col("_turn") == 1)
            .drop("_turn")
        )
        write_parquet(
            deduplicated_df.where(F.col("_batch").isNotNull()),
            self._folder(batch),
            partition_by="_bucket",
        )
        self._commit(batch, layout, to_compact)

    def _commit(
        self,
        batch: int,
        layout: Manifest,
        compacted: Manifest,
        written: Sequence[Segment] | None = None,
    ) -> None:
        """Write the batch's manifest and commit marker. Without ``written``, scan the output to find its segments."""
        folder = self._folder(batch)
        if written is None:
            written = self._pieces(
                self.spark.read.schema(self.schema).parquet(folder),
                layout.starts,
                batch,
            )
        manifest = Manifest(
            layout.starts, sorted({*layout.pieces, *written} - {*compacted.pieces})
        )
        write_text(self.spark, f"{folder}/{_MANIFEST}", json.dumps(asdict(manifest)))
        touch(self.spark, f"{folder}/{_APPLIED}")
        if self.keep_versions:
            self._retire(written, manifest)

    def _retire(self, written: Sequence[Segment], manifest: Manifest) -> None:
        self._own_pieces.update(written)
        self._versions.append(manifest.pieces)
        for segment in self._own_pieces.difference(*self._versions):
            delete_owned_folder(self.spark, self._piece_folder(segment))
            self._own_pieces.remove(segment)

    def _batches(self) -> list[int]:
        names = [
            name
            for name in child_names(self.spark, self.path)
            if name.startswith("batch-")
        ]
        return sorted(int(name.removeprefix("batch-")) for name in names)

    def last_batch(self, before: int | None = None) -> int | None:
        for batch in reversed(self._batches()):
            if (before is None or batch < before) and is_file(
                self.spark, f"{self._folder(batch)}/{_APPLIED}"
            ):
                return batch
        return None

    def has_applied(self, batch: int) -> bool:
        latest_batch = self.last_batch()
        return latest_batch is not None and batch <= latest_batch

    def read(
        self,
        matching: DataFrame | None = None,
        before: int | None = None,
        exact: bool = True,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        ``matching`` filters the table with a semi join on the key columns it contains, which must include those
        that determine the position. Segments whose range contains none of its positions are pruned, and the min/max
        of its integer, date and timestamp keys are pushed down to skip row groups.

        With ``exact=False`` no rows are shuffled, but the result may include non-matching and superseded rows
        from the scanned segments.
        """
        manifest = self._manifest(before)
        if matching is None or not manifest.pieces:
            return self._current(self._scan(manifest.pieces), manifest)
        keys_df = self._typed(
            matching, [key for key in self.keys if key in matching.columns]
        )
        keys_df = keys_df.distinct() if exact else keys_df
        size_check = (
            fits_broadcast() if exact else F.count("*") <= MAX_BROADCAST_POSITIONS
        )
        range_fields = [
            field
            for field in keys_df.schema
            if isinstance(field.dataType, _RANGE_TYPES)
        ]
        min_max_aggs = [
            F.array(F.min(field.name), F.max(field.name)).cast("array<string>")
            for field in range_fields
        ]
        edges = sorted(
            {
                _LOWEST,
                *(
                    edge
                    for segment in manifest.pieces
                    for edge in (segment.low, segment.high + 1)
                ),
            }
        )
        intervals_agg = F.sort_array(F.collect_set(bucket_index(self.position, edges)))
        interval_ids, can_broadcast, *key_ranges = keys_df.agg(
            intervals_agg, size_check, *min_max_aggs
        ).first()
        hits = [edges[interval_id] for interval_id in interval_ids]
        to_scan = [
            segment
            for segment in manifest.pieces
            if bisect_left(hits, segment.low) < bisect_right(hits, segment.high)
        ]
        df = self._scan(to_scan)
        for field, bounds in zip(range_fields, key_ranges):
            in_range = F.col(field.name).between(
                *[F.lit(bound).cast(field.dataType) for bound in bounds]
            )
            df = df.where(in_range if exact else in_range | F.col(field.name).isNull())
        if not exact:
            positions_df = F.broadcast(keys_df.select(self.position.alias("_at")))
            df = (
                df.withColumn("_at", self.position).join(
                    positions_df, "_at", "left_semi"
                )
                if can_broadcast
                else df
            )
            return df.select(*self.schema.names)
        df = df.join(
            F.broadcast(keys_df) if can_broadcast else keys_df,
            keys_df.columns,
            "left_semi",
        )
        return self._current(df, Manifest(manifest.starts, to_scan))

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Insert or replace all rows for the keys in ``df``. Does nothing if the batch is already applied."""
        if not self.has_applied(batch):
            self._write(df, self._manifest(), batch)

    def add(self, df: DataFrame, batch: int) -> DataFrame:
        """Insert one row per new key and return the inserted rows, even if the batch was already applied.

        Null keys compare equal. The table is assumed to be insert-only, so do not combine this with ``upsert``.
        ``df`` is evaluated several times but shuffled only once.
        """
        if not self.has_applied(batch):
            self._write_absent(self._typed(df, self.schema.names), batch)
        written = [
            segment
            for segment in self._manifest(before=batch + 1).pieces
            if segment.batch == batch
        ]
        return self._scan(written).where(F.col("_batch") == batch).drop("_batch")

    def replace(self, df: DataFrame, batch: int) -> None:
        """Overwrite the table with ``df``. Does nothing if the batch is already applied."""
        if not self.has_applied(batch):
            self._write(df, self._empty_manifest(), batch)

    def unused_folders(self) -> list[str]:
        """List the directories of obsolete segments and aborted writes, which can be deleted once no reader uses them."""
        latest_batch = self.last_batch()
        live_dirs = set(map(self._piece_folder, self._manifest().pieces))
        applied_dirs = [
            self._folder(batch)
            for batch in self._batches()
            if latest_batch is not None and batch <= latest_batch
        ]
        entries = [
            (folder, name)
            for folder in applied_dirs
            for name in child_names(self.spark, folder)
        ]
        obsolete_dirs = {
            f"{folder}/{name}"
            for folder, name in entries
            if name.startswith("_bucket=")
        } - live_dirs
        return sorted([*obsolete_dirs, *list_abandoned_attempts(self.spark, self.path)])
