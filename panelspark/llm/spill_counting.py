"""Count the rows in which each pair of ids occurs, using an external merge sort over spilled runs.

A *record* holds the number of links between a left and a right id in one row. Each task partitions its
records by the low bits of the left id (the *radix*) and, whenever its buffer fills up, spills each
partition as a sorted, zstd-compressed *run*. Runs with the same radix are combined in a k-way heap merge.
They are sorted by left id first, so all pairs of a left id are processed together and its maximum count
is known immediately. Each run then emits the contribution of its links to each row's totals.

Each merge is limited to roughly ``fan_in`` runs and ``MERGE_BYTES``. Larger inputs are merged in multiple
passes, so even a hot pair that occurs in every row is counted across many tasks.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from panelspark.functions.names import alias_columns
from panelspark.llm.batches import lengths_to_offsets
from panelspark.llm.integer_frames import compress, decompress
from panelspark.runtime import task_count

ID_BITS, ROW_BITS = 20, 23
NUM_RADIX_PARTITIONS = 32
FAN_IN = 256
MERGE_BYTES = 64 << 20

# A run stores its distinct ``pairs``, with their record counts in ``sizes``. ``gaps`` delta-encodes each record's
# row number relative to the pair's previous row, or to ``first_row``. A totals run has no records.
RUN_SCHEMA = "radix int, first_row long, bytes long, pairs binary, sizes binary, gaps binary, links binary"
RUN_ARROW_TYPE = pa.struct(
    {"radix": pa.int32(), "first_row": pa.int64(), "bytes": pa.int64()}
    | dict.fromkeys(("pairs", "sizes", "gaps", "links"), pa.binary())
)


def _build_run_row(
    radix: int, first_row: int, pairs: np.ndarray, **columns: np.ndarray
) -> dict:
    frames = {
        name: compress(values)
        for name, values in {"pairs": np.diff(pairs, prepend=0), **columns}.items()
    }
    return {
        "radix": radix,
        "first_row": first_row,
        "bytes": sum(map(len, frames.values())),
        **frames,
    }


def _group_start_indices(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each distinct value in a sorted, non-negative array."""
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _sum_by_key(
    keys: np.ndarray, weights: np.ndarray, kind: str = "quicksort"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total weight of each."""
    order = np.argsort(keys, kind=kind)
    keys = keys[order]
    group_starts = _group_start_indices(keys)
    return keys[group_starts], np.add.reduceat(weights[order], group_starts)


class SpillBuffer:
    """Buffers a task's records until they are spilled. Must span fewer than ``2**ROW_BITS`` rows from ``first_row``."""

    def __init__(self, first_row: int) -> None:
        self.first_row, self.size = first_row, 0
        self.partitions = [[] for _ in range(NUM_RADIX_PARTITIONS)]

    def add(
        self,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        row_ids: np.ndarray,
        link_counts: np.ndarray,
    ) -> None:
        keys, link_counts = _sum_by_key(
            (left_ids << ID_BITS | right_ids) << ROW_BITS | row_ids - self.first_row,
            link_counts,
        )
        radixes = (keys >> ID_BITS + ROW_BITS).astype(np.uint8) % NUM_RADIX_PARTITIONS
        partition_ends = np.bincount(radixes, minlength=NUM_RADIX_PARTITIONS).cumsum()
        for partition, indices in zip(
            self.partitions,
            np.split(np.argsort(radixes, kind="stable"), partition_ends),
        ):
            if len(indices):
                partition.append((keys[indices], link_counts[indices]))
        self.size += len(keys)

    def _run(self, radix: int) -> dict:
        keys, link_counts = _sum_by_key(
            *map(np.concatenate, zip(*self.partitions[radix])), kind="stable"
        )
        pairs = keys >> ROW_BITS
        row_offsets = keys & (1 << ROW_BITS) - 1
        group_starts = _group_start_indices(pairs)
        gaps = np.diff(row_offsets, prepend=0)
        gaps[group_starts] = row_offsets[group_starts]
        sizes = np.diff(group_starts, append=len(keys))
        return _build_run_row(
            radix,
            self.first_row,
            pairs[group_starts],
            sizes=sizes,
            gaps=gaps,
            links=link_counts,
        )

    def runs(self) -> pa.StructArray:
        return pa.array(
            [
                self._run(radix)
                for radix, partition in enumerate(self.partitions)
                if partition
            ],
            RUN_ARROW_TYPE,
        )


class _OpenRun:
    """A run being merged. Its records stay compressed while the merge fills in ``counts`` and ``is_best`` per pair."""

    def __init__(self, row: dict) -> None:
        self.row = row
        self.has_records = row["gaps"] is not None
        self.pairs = decompress(row["pairs"]).cumsum()
        self.counts = decompress(row["sizes"])
        self.is_best = np.zeros(len(self.pairs), bool)

    def stretches(self) -> Iterator[tuple[int, "_OpenRun", slice]]:
        """Iterate over the left ids in order, each with this run and the slice that holds its pairs."""
        left_ids = self.pairs >> ID_BITS
        group_starts = _group_start_indices(left_ids).tolist()
        return zip(
            left_ids[group_starts].tolist(),
            repeat(self),
            map(slice, group_starts, [*group_starts[1:], len(left_ids)]),
        )

    def contributions(self) -> pa.RecordBatch:
        sizes, gaps, link_counts = (
            decompress(self.row[name]) for name in ("sizes", "gaps", "links")
        )
        cumulative_gaps = lengths_to_offsets(gaps)
        row_offsets = cumulative_gaps[1:] - np.repeat(
            cumulative_gaps[lengths_to_offsets(sizes)[:-1]], sizes
        )
        n_best, count_sum = np.zeros((2, row_offsets.max() + 1), np.int64)
        np.add.at(n_best, row_offsets, np.repeat(self.is_best, sizes) * link_counts)
        np.add.at(count_sum, row_offsets, np.repeat(self.counts, sizes) * link_counts)
        row_ids = self.row["first_row"] + np.arange(len(n_best))
        return pa.record_batch(
            {"row": row_ids, "n_best": n_best, "count_sum": count_sum}
        ).filter(count_sum > 0)


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> list[_OpenRun]:
    """Merge runs and count their pairs. If a totals run is present, it already includes the other runs' counts."""
    runs = [_OpenRun(row) for batch in batches for row in batch.to_pylist()]
    has_totals = not all(run.has_records for run in runs)
    counts_by_right_id = np.zeros(1 << ID_BITS, np.int64)
    merged = heapq.merge(*[run.stretches() for run in runs], key=itemgetter(0))
    for _, left_id_group in groupby(merged, key=itemgetter(0)):
        segments = [
            (run, pair_slice, run.pairs[pair_slice] & len(counts_by_right_id) - 1)
            for _, run, pair_slice in left_id_group
        ]
        for run, pair_slice, right_ids in segments:
            if not (has_totals and run.has_records):
                counts_by_right_id[right_ids] += run.counts[pair_slice]
        seen_right_ids = np.concatenate([right_ids for *_, right_ids in segments])
        max_count = counts_by_right_id[seen_right_ids].max()
        for run, pair_slice, right_ids in segments:
            run.counts[pair_slice] = counts = counts_by_right_id[right_ids]
            run.is_best[pair_slice] = counts == max_count
        counts_by_right_id[seen_right_ids] = 0
    return runs


def _distinct_pairs(
    runs: Sequence[_OpenRun],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts, is_best = map(
        np.concatenate, zip(*[(run.pairs, run.counts, run.is_best) for run in runs])
    )
    pairs, first_indices = np.unique(pairs, return_index=True)
    return pairs, counts[first_indices], is_best[first_indices]


def _emit_total_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs = _merge_runs(batches)
    pairs, counts, _ = _distinct_pairs(runs)
    totals_run = _build_run_row(
        runs[0].row["radix"],
        min(run.row["first_row"] for run in runs),
        pairs,
        sizes=counts,
    )
    yield pa.RecordBatch.from_struct_array(pa.array([totals_run], RUN_ARROW_TYPE))


def _emit_pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs, counts, is_best = _distinct_pairs(_merge_runs(batches))
    left_ids, right_ids = np.divmod(pairs, 1 << ID_BITS)
    yield pa.record_batch(
        {"left": left_ids, "right": right_ids, "n_rows": counts, "is_best": is_best}
    )


def _emit_contribution_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    yield from (run.contributions() for run in _merge_runs(batches) if run.has_records)


def _required_merge_count(runs: DataFrame, fan_in: int) -> int:
    """Return the number of merges per radix needed to stay within ``fan_in`` and ``MERGE_BYTES``."""
    loads = runs.groupBy("radix").agg(
        F.greatest(F.count("*") / fan_in, F.sum("bytes") / MERGE_BYTES).alias("load")
    )
    return math.ceil(loads.agg(F.max("load")).first()[0] or 1)


def _merge_bucket(num_merges: int) -> Column:
    return F.pmod(F.xxhash64("first_row", F.lit(num_merges)), F.lit(num_merges))


def _group_by_merge(runs: DataFrame, num_merges: int) -> GroupedData:
    """Group runs by ``merge`` and radix, distributing the groups evenly across partitions."""
    keyed_runs = runs.withColumn(
        "merge", (F.col("merge") * NUM_RADIX_PARTITIONS + F.col("radix")).cast("int")
    )
    num_partitions = min(
        num_merges * NUM_RADIX_PARTITIONS,
        max(num_merges, 2 * task_count(runs.sparkSession)),
    )
    return keyed_runs.repartitionById(num_partitions, "merge").groupBy("merge")


def _prepare_final_merge(runs: DataFrame, num_merges: int, fan_in: int) -> GroupedData:
    """Drop the runs' records and merge their counts until the remaining runs of each radix fit in one merge."""
    totals = runs.withColumns(
        dict.fromkeys(("gaps", "links"), F.lit(None).cast("binary"))
    )
    while num_merges > 1:
        totals = _group_by_merge(
            totals.withColumn("merge", _merge_bucket(num_merges)), num_merges
        ).applyInArrow(_emit_total_batches, RUN_SCHEMA)
        # Merged runs contain more pairs, so use a smaller fan-in for the next pass.
        num_merges = math.ceil(num_merges / max(2, math.isqrt(fan_in)))
    return _group_by_merge(totals.withColumn("merge", F.lit(0)), 1)


def count_token_pairs(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return ``n_rows`` per (``left``, ``right``) pair. ``is_best`` flags the most frequent pairs of each left id."""
    merge_groups = _prepare_final_merge(
        runs, _required_merge_count(runs, fan_in), fan_in
    )
    return merge_groups.applyInArrow(
        _emit_pair_batches, "left long, right long, n_rows long, is_best boolean"
    )


def compute_row_totals(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Aggregate pair counts for each ``row`` that has links.

    ``n_best`` is the number of links whose pair ``is_best``, and ``count_sum`` sums the pair counts over all links.
    """
    num_merges = _required_merge_count(runs, fan_in)
    bucketed_runs = runs.withColumn("merge", _merge_bucket(num_merges))
    if num_merges > 1:
        totals = _prepare_final_merge(runs, num_merges, fan_in).applyInArrow(
            _emit_total_batches, RUN_SCHEMA
        )
        # Every merge needs the totals for its radix. Replicate them in two stages so no single task makes every copy.
        step = math.isqrt(num_merges)
        first_merge_id = F.col("merge")
        replicas = totals.withColumn(
            "merge", F.explode(F.sequence(F.lit(0), F.lit(num_merges - 1), F.lit(step)))
        )
        replicas = replicas.repartition(task_count(runs.sparkSession), "radix", "merge")
        target_merge_ids = F.sequence(
            first_merge_id, F.least(first_merge_id + step, F.lit(num_merges)) - 1
        )
        bucketed_runs = bucketed_runs.unionByName(
            replicas.withColumn("merge", F.explode(target_merge_ids))
        )
    partial_totals = _group_by_merge(bucketed_runs, num_merges).applyInArrow(
        _emit_contribution_batches, "row long, n_best long, count_sum long"
    )
    return partial_totals.groupBy("row").agg(
        *alias_columns(n_best=F.sum("n_best"), count_sum=F.sum("count_sum"))
    )
