"""Range partitioning of the top levels of an LSH forest, so that each range fits in a task.

Each tree sorts all vectors by hash and is split into ranges at the quantiles of that order. A vector
belongs to one range per tree. A query probes the ranges that share its hash prefix, using the same
prefix length in all trees. More trees and shorter prefixes both improve recall, at different costs,
so the cheapest combination that meets the target recall on a sample of queries is chosen.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.batches import concatenated_ranges, lengths_to_offsets

log = logging.getLogger(__name__)

HASH_BITS = 32
MAX_TREES = 24
# Target fraction of a range's capacity. The headroom keeps sampling error from overflowing many ranges.
_FILL_FACTOR = 0.8
# Probing one range for one query costs about as much as shuffling and indexing this many vectors.
_VISIT_COST = 20


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a matrix, scaling each row by a power of two.

    Scaling preserves cosine similarity and keeps the squared values from overflowing.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_lsh_hashes(vectors: pa.Array, num_trees: int, seed: int) -> np.ndarray:
    """Compute a sign random projection hash per tree and vector. Hyperplanes do not depend on ``num_trees``."""
    dims = vectors.value_lengths().to_numpy()
    hashes = np.empty((num_trees, len(vectors)), np.int64)
    for dim in np.unique(dims):
        matrix = to_scaled_matrix(vectors.filter(dims == dim))
        for tree in range(num_trees):
            hyperplanes = np.random.default_rng([seed, 1, tree]).standard_normal(
                (dim, HASH_BITS)
            )
            hashes[tree, dims == dim] = np.packbits(matrix @ hyperplanes > 0).view(
                ">u4"
            )
    return hashes


def _find_range_bounds(
    split_points: np.ndarray, hashes: np.ndarray, prefix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per tree and hash, the first and last range that may contain a hash with the same prefix."""
    suffix_mask = (1 << HASH_BITS - prefix_bits) - 1
    bounds = [
        tree_splits.searchsorted(
            [tree_hashes & ~suffix_mask, tree_hashes | suffix_mask], side="right"
        )
        for tree_splits, tree_hashes in zip(split_points, hashes)
    ]
    return tuple(np.swapaxes(bounds, 0, 1))


@dataclass(frozen=True)
class Routing:
    """Routes vectors and queries to ranges, given per-tree split points (``cuts``) and a query prefix length (``level``)."""

    cuts: np.ndarray
    level: int
    seed: int

    def _ranges(self, prefix_bits: int) -> Column:
        split_points, seed = self.cuts, self.seed

        @F.arrow_udf("array<long>")
        def find_range_ids(vectors: pa.Array) -> pa.Array:
            first, last = (
                bounds.T
                for bounds in _find_range_bounds(
                    split_points,
                    _compute_lsh_hashes(vectors, len(split_points), seed),
                    prefix_bits,
                )
            )
            starts = first + np.arange(len(split_points)) * (split_points.shape[1] + 1)
            counts = last - first + 1
            range_ids = concatenated_ranges(starts.ravel(), counts.ravel())
            return pa.ListArray.from_arrays(
                np.int32(lengths_to_offsets(counts.sum(axis=1))), range_ids
            )

        return find_range_ids("vector")

    def homes(self, vectors: DataFrame) -> DataFrame:
        """Add a ``ranges`` column with the range that contains each ``vector`` in every tree."""
        return vectors.withColumn("ranges", self._ranges(HASH_BITS))

    def visits(self, queries: DataFrame) -> DataFrame:
        """Add a ``ranges`` column with the ranges to probe for each query ``vector``."""
        return queries.withColumn("ranges", self._ranges(self.level))


def _collect_lsh_hashes(df: DataFrame, seed: int) -> list[np.ndarray]:
    """Collect the hashes of each vector column, for all trees, to the driver. ``df`` must be bounded in size."""

    @F.arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        hashes = _compute_lsh_hashes(vectors, MAX_TREES, seed).T.ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * MAX_TREES, hashes
        )

    table = df.select(
        *[hash_vectors(name).alias(name) for name in df.columns]
    ).toArrow()
    return [
        hashes.combine_chunks().flatten().to_numpy().reshape(-1, MAX_TREES).T
        for hashes in table.columns
    ]


def fit_routing(
    vectors: DataFrame,
    queries: DataFrame,
    sample_queries: DataFrame,
    true_neighbors: DataFrame,
    target_recall: float,
    rows_per_range: int,
    sample_rows: int,
    seed: int,
) -> Routing | None:
    """Find the cheapest routing that achieves ``target_recall`` on the ``true_neighbors`` of ``sample_queries``.

    Returns None if nothing is cheaper than an empty prefix, which compares every query with all ``vectors``.
    """
    pairs = true_neighbors.join(
        sample_queries.toDF("query_id", "query"), "query_id"
    ).join(vectors, "id")
    pairs = (
        pairs.groupBy("query_id", "id")
        .agg(F.min(F.struct("query", "vector")).alias("pair"))
        .select("pair.*")
    )
    query_hashes, neighbor_hashes = _collect_lsh_hashes(pairs, seed)
    num_vectors = vectors.count()
    sample_key = F.xxhash64("id", "vector") / 2.0**64 + 0.5
    sampled_vectors = (
        vectors.where(sample_key < 2 * sample_rows / num_vectors)
        .orderBy(sample_key)
        .limit(sample_rows)
    )
    sample_hashes = np.sort(
        *_collect_lsh_hashes(sampled_vectors.select("vector"), seed), axis=1
    )
    if not query_hashes.size or not sample_hashes.size:
        return None
    num_ranges = min(
        math.ceil(num_vectors / (_FILL_FACTOR * rows_per_range)), sample_hashes.shape[1]
    )
    probe_cost = _VISIT_COST * queries.count()
    split_points = sample_hashes[
        :, np.arange(1, num_ranges) * sample_hashes.shape[1] // num_ranges
    ]
    neighbor_ranges = _find_range_bounds(split_points, neighbor_hashes, HASH_BITS)[0]
    candidates = []
    for prefix_bits in range(HASH_BITS + 1):
        first, last = _find_range_bounds(split_points, query_hashes, prefix_bits)
        recalls = np.logical_or.accumulate(
            (first <= neighbor_ranges) & (neighbor_ranges <= last)
        ).mean(axis=1)
        probes_per_query = (last - first + 1).mean(axis=1).cumsum()
        candidates += [
            (
                num_vectors * (n + 1) + probe_cost * probes_per_query[n],
                prefix_bits,
                n + 1,
            )
            for n in np.flatnonzero(recalls >= target_recall)
        ]
    _, prefix_bits, num_trees = min(candidates)
    log.info(
        "Queries ascend to level %d in %d trees of %d ranges",
        prefix_bits,
        num_trees,
        num_ranges,
    )
    return Routing(split_points[:num_trees], prefix_bits, seed) if prefix_bits else None
