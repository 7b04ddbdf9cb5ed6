"""Approximate nearest neighbour search by cosine similarity, using LSH Forest (Bawa, Condie and Ganesan 2005).

Each tree is a sorted array of hashes, one per vector, whose bits are the signs of random
projections. A query descends each tree to its longest matching prefix. All trees then ascend
in sync, one bit at a time, until they yield enough candidates, which are ranked by exact similarity.

The top level of the forest is distributed: ``prefix_ranges`` partitions its trees into hash ranges, and
a query is routed only to the ranges that its prefix covers. Within a range, each task builds further trees
from the seed, which is faster than shuffling them. A range too large for one task is split into vector
shards and query blocks. At both levels, the search is tuned to a target recall on a sample of the queries.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns
from panelspark.llm.batches import concatenated_ranges
from panelspark.llm.documents import get_id_type
from panelspark.llm.prefix_ranges import (
    HASH_BITS,
    Routing,
    fit_routing,
    to_scaled_matrix,
)
from panelspark.operators.skew import lookup_join
from panelspark.runtime import scratch_table, task_count

_QUERIES_PER_BLOCK = 1024

# Takes a shard's vectors and a batch of queries, and yields each query's candidates as row indexes into the shard.
CandidateGenerator = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]


class PrefixForest:
    """An LSH forest over one shard, stored as a single sorted array keyed by tree index and then hash.

    Duplicate vectors share a leaf.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        unique_vectors, leaf_of_row = np.unique(vectors, axis=0, return_inverse=True)
        self.size = len(unique_vectors)
        self.leaf_of_row = leaf_of_row.ravel()
        self.planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1], HASH_BITS), np.float32
        )
        keys = self._keys(unique_vectors)
        order = np.argsort(keys, axis=1)
        self.keys = np.take_along_axis(keys, order, axis=1).ravel()
        self.leaves = order.astype(np.int32).ravel()

    def _keys(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(np.float32)
        hashes = [
            np.packbits(vectors @ planes > 0).view(">u4") for planes in self.planes
        ]
        return (
            np.array(hashes, np.int64)
            + (np.arange(len(self.planes)) << HASH_BITS)[:, None]
        )

    def _descend(self, keys: np.ndarray) -> np.ndarray:
        """Return the longest matching prefix length per tree and query. The best match is adjacent in sort order."""
        tree_starts = (keys >> HASH_BITS) * self.size
        insertion_points = np.searchsorted(self.keys, keys)
        adjacent = np.clip(
            [insertion_points - 1, insertion_points],
            tree_starts,
            tree_starts + self.size - 1,
        )
        return HASH_BITS - np.frexp((self.keys[adjacent] ^ keys).min(axis=0))[1]

    def _ascend(
        self, keys: np.ndarray, depths: np.ndarray, matches_per_tree: int
    ) -> np.ndarray:
        """Return match bounds per tree and query, widened until they average ``matches_per_tree`` or cover all vectors.

        The trees ascend level by level, each starting from its own depth. At each level they widen one at
        a time until there are enough matches. Each tree's count is capped at twice ``matches_per_tree``, so
        a dense bucket in a few trees does not stop the search early in the others.
        """

        def count_capped_matches(bounds: np.ndarray) -> np.ndarray:
            return np.minimum(bounds[1] - bounds[0], 2 * matches_per_tree)

        bounds, target_matches = np.zeros(
            (2, *keys.shape), np.int64
        ), matches_per_tree * len(keys)
        for level in range(depths.max(), -1, -1):
            match_counts = count_capped_matches(bounds).sum(axis=0)
            widened_bounds = bounds.copy()
            suffix_bits = HASH_BITS - level
            if match_counts.min() >= target_matches:
                break
            is_active = (depths >= level) & (match_counts < target_matches)
            prefixes = keys[is_active] >> suffix_bits
            widened_bounds[:, is_active] = np.searchsorted(
                self.keys, [prefixes << suffix_bits, (prefixes + 1) << suffix_bits]
            )
            gains = count_capped_matches(widened_bounds) - count_capped_matches(bounds)
            bounds = np.where(
                match_counts + gains.cumsum(axis=0) - gains < target_matches,
                widened_bounds,
                bounds,
            )
        return bounds

    def candidates(
        self, queries: np.ndarray, matches_per_tree: int
    ) -> Iterator[np.ndarray]:
        """Yield, for each query, the shard row indexes that match in any tree."""
        for start in range(0, len(queries), _QUERIES_PER_BLOCK):
            keys = self._keys(queries[start : start + _QUERIES_PER_BLOCK])
            for low, high in self._ascend(
                keys, self._descend(keys), matches_per_tree
            ).transpose(2, 0, 1):
                match_counts = np.bincount(
                    self.leaves[concatenated_ranges(low, high - low)],
                    minlength=self.size,
                )
                yield np.flatnonzero(match_counts[self.leaf_of_row])


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, candidates: CandidateGenerator
) -> pa.Table:
    """Return the top ``k`` candidates in one shard for each query in one block."""
    results = {"query": [], "row": [], "score": []}
    if len(queries) and len(shard):
        query_vectors, vectors = (
            to_scaled_matrix(table["vector"].combine_chunks())
            for table in (queries, shard)
        )
        ids = shard["id"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        unique_ids, id_ranks = np.unique(ids, return_inverse=True)
        # Rows with duplicate ids can occupy top positions, so over-fetch here and deduplicate below.
        limit = k + len(ids) - len(unique_ids)
        for query_index, (query_id, rows) in enumerate(
            zip(queries["id"].to_numpy(), candidates(vectors, query_vectors))
        ):
            rows = rows[ids[rows] != query_id]
            scores = np.einsum("ij,j->i", vectors[rows], query_vectors[query_index]) / (
                norms[rows] * np.linalg.norm(query_vectors[query_index])
            )
            if len(rows) > limit:
                meets_cutoff = scores >= np.partition(scores, -limit)[-limit]
                rows = rows[meets_cutoff]
                scores = scores[meets_cutoff]
            best = np.lexsort([id_ranks[rows], -scores])
            best = best[
                np.sort(np.unique(id_ranks[rows[best]], return_index=True)[1])[:k]
            ]
            for values, new_values in zip(
                results.values(), ([query_index] * len(best), rows[best], scores[best])
            ):
                values.extend(new_values)
    query_indexes, neighbour_indexes = (
        pa.array(results[name], pa.int64()) for name in ("query", "row")
    )
    scores = pa.array(results["score"], pa.float64())
    return pa.table(
        {
            "query_id": queries["id"].take(query_indexes),
            "id": shard["id"].take(neighbour_indexes),
            "score": scores,
        }
    )


def _usable(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = df.select(
        *alias_columns(id=column(id_column), vector=column(vector_column))
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return vectors.where(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )


def _limit_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector, since no others can be in a query's top ``k``."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        df.distinct()
        .withColumn("place", row_number)
        .where(F.col("place") <= k + 1)
        .drop("place")
    )


def _assign_single_range(df: DataFrame) -> DataFrame:
    return df.withColumn("ranges", F.array(F.lit(0)))


def _search_ranges(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    candidates: CandidateGenerator,
    shard_rows: int,
) -> DataFrame:
    """Search the vectors in each query's ``ranges``. Both inputs must already be deduplicated."""
    range_keys = ["range", "dimensions"]
    cell_keys = ("range", "dimensions", "shard", "block")
    range_columns = alias_columns(
        range=F.explode("ranges"), dimensions=F.size("vector")
    )
    vectors, queries = (
        df.select("id", "vector", *range_columns) for df in (vectors, queries)
    )
    shard_counts, block_counts = (
        df.groupBy(*range_keys).agg(F.ceil(F.count("*") / shard_rows))
        for df in (vectors, queries)
    )
    grid_sizes = shard_counts.join(block_counts, range_keys).toDF(*cell_keys)

    def group_by_cell(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> GroupedData:
        salted = lookup_join(df, grid_sizes, range_keys).withColumn(
            salt_column, F.pmod(F.hash("id", "vector"), F.col(salt_column))
        )
        replicated = salted.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1))
        )
        return replicated.repartition(
            2 * task_count(df.sparkSession), *cell_keys
        ).groupBy(*cell_keys)

    def search_cell(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, candidates)

    cells = group_by_cell(queries, "block", "shard").cogroup(
        group_by_cell(vectors, "shard", "block")
    )
    schema = f"query_id {get_id_type(queries, 'id')}, id {get_id_type(vectors, 'id')}, score double"
    cell_results = cells.applyInArrow(search_cell, schema).repartition("query_id")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = cell_results.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    ranked = ranked.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "id", "score")


def _exact_neighbours(
    vectors: np.ndarray, queries: np.ndarray, k: int, min_similarity: float
) -> list[np.ndarray]:
    """Return each query's ``k`` nearest rows scoring at least ``min_similarity``. Skip exact matches, which are always found."""
    similarities = (
        queries
        @ vectors.T
        / np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1))
    )
    similarities[similarities > 1 - 1e-12] = -np.inf
    nearest = np.argpartition(-similarities, min(k, len(vectors)) - 1, axis=1)[:, :k]
    return [
        rows[scores[rows] >= min_similarity]
        for scores, rows in zip(similarities, nearest)
    ]


@dataclass(frozen=True)
class _SearchParams:
    """Per-task search parameters.

    A task builds ``trees`` trees and increases the matches per tree from ``matches`` until up to ``trials``
    tuning queries reach ``recall``. Only neighbours with a cosine similarity of at least ``floor`` count
    towards recall, since the rest would be outranked by neighbours from another range.
    """

    k: int
    trees: int
    matches: int
    recall: float
    trials: int
    floor: float
    seed: int


def _forest_candidates(
    vectors: np.ndarray, queries: np.ndarray, effort: _SearchParams
) -> Iterator[np.ndarray]:
    forest = PrefixForest(vectors, effort.trees, effort.seed)
    unique_queries = np.unique(queries, axis=0)
    tuning_sample = unique_queries[:: math.ceil(len(unique_queries) / effort.trials)]
    matches_per_tree = effort.matches
    ground_truth = _exact_neighbours(vectors, tuning_sample, effort.k, effort.floor)
    while True:
        hits = np.concatenate(
            list(
                map(
                    np.isin,
                    ground_truth,
                    forest.candidates(tuning_sample, matches_per_tree),
                )
            )
        )
        if hits.sum() >= effort.recall * len(hits):
            return forest.candidates(queries, matches_per_tree)
        matches_per_tree *= 2


def _brute_force_candidates(
    vectors: np.ndarray, queries: np.ndarray
) -> Iterator[np.ndarray]:
    return (np.arange(len(vectors)) for _ in queries)


def _search_with_routing(
    search: Callable,
    vectors: DataFrame,
    queries: DataFrame,
    routing: Routing | None,
    k: int,
) -> DataFrame:
    """Search the ranges each query is routed to, falling back to the whole table if it gets fewer than ``k`` results."""
    if routing is None:
        return search(_assign_single_range(vectors), _assign_single_range(queries))
    results = scratch_table(
        search(
            scratch_table(routing.homes(vectors)),
            scratch_table(routing.visits(queries)),
        )
    )
    complete_ids = results.where(F.col("rank") == k).select("query_id")
    incomplete_queries = scratch_table(
        queries.join(complete_ids.toDF("id"), "id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return results
    return results.join(complete_ids, "query_id", "left_semi").union(
        search(_assign_single_range(vectors), _assign_single_range(incomplete_queries))
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    trees: int = 256,
    matches_per_tree: int = 6,
    min_recall: float = 0.9,
    tuning_queries: int = 128,
    sample_rows: int = 65_536,
    shard_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest ``vectors``: ``query_id``, 1-based ``rank``, neighbour id and ``score``.

    The score is the exact cosine similarity in double precision, with ties broken by the smaller id. A query
    never matches its own id, and gets fewer than ``k`` rows only if fewer than ``k`` neighbours exist.

    Every vector is indexed and every query is searched. Range boundaries come from the hashes of at most
    ``sample_rows`` vectors. The number of ranges probed per query, and the number of matches beyond
    ``matches_per_tree`` in each, are tuned to reach ``min_recall`` with a margin, using the exact neighbours
    of at most ``tuning_queries`` queries. Clustered vectors are therefore cheap to search. With unstructured
    vectors, which no index can prune, each query scans most of the table.

    Rows with a null id, or a vector that is null, empty, zero or has a non-finite component, are dropped.
    Only vectors of the same dimension are compared. Rows that share an id count as one item, scored by its
    nearest vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    if (
        min(k, trees, matches_per_tree, tuning_queries, sample_rows, shard_rows) < 1
        or not 0 <= min_recall <= 1
    ):
        raise ValueError("min_recall must be from 0 to 1, and all counts positive.")
    indexed_vectors = scratch_table(
        _limit_duplicate_vectors(_usable(vectors, id_column, vector_column), k)
    )
    valid_queries = scratch_table(_usable(queries, id_column, vector_column).distinct())
    # Each of the two levels gets a third of the allowed recall loss. The last third covers sampling error in tuning.
    recall_per_level = min_recall ** (1 / 3)
    routing = None
    min_similarity = -1.0
    if indexed_vectors.count() > shard_rows:
        tuning_sample = scratch_table(
            valid_queries.orderBy(F.xxhash64("id", "vector"), "id").limit(
                tuning_queries
            )
        )
        ground_truth = scratch_table(
            _search_ranges(
                _assign_single_range(indexed_vectors),
                _assign_single_range(tuning_sample),
                k,
                _brute_force_candidates,
                shard_rows,
            )
        )
        routing = fit_routing(
            indexed_vectors,
            valid_queries,
            tuning_sample,
            ground_truth,
            recall_per_level,
            shard_rows,
            sample_rows,
            seed,
        )
        min_similarity = ground_truth.agg(
            F.coalesce(F.min("score"), F.lit(min_similarity))
        ).first()[0]
    search_params = _SearchParams(
        k,
        trees,
        max(matches_per_tree, k + 1),
        recall_per_level,
        tuning_queries,
        min_similarity,
        seed,
    )
    search = partial(
        _search_ranges,
        k=k,
        candidates=partial(_forest_candidates, effort=search_params),
        shard_rows=shard_rows,
    )
    return _search_with_routing(
        search, indexed_vectors, valid_queries, routing, k
    ).withColumnRenamed("id", id_column)


def recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return one row with the total count of exact top-``k`` ``neighbours`` and ``recall``, the fraction in ``results``.

    This compares every query with every vector, so pass a sample of the queries when tuning on a large table.
    """
    join_keys = ["query_id", id_column]
    inputs = [
        _assign_single_range(_usable(df, id_column, vector_column).distinct())
        for df in (vectors, queries)
    ]
    ground_truth = _search_ranges(
        *inputs, k, _brute_force_candidates, shard_rows
    ).withColumnRenamed("id", id_column)
    hits = ground_truth.join(
        results.select(*map(column, join_keys), F.lit(1).alias("hit")),
        join_keys,
        "left",
    )
    return hits.agg(
        *alias_columns(
            neighbours=F.count("*"), recall=F.avg(F.coalesce("hit", F.lit(0)))
        )
    )
