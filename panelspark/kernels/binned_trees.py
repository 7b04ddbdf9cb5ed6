"""Executor-side routines for level-wise training of bagged regression trees on binned features.

Rows are packed into binary *blocks*. Each block's bootstrap weights are regenerated from the same seed at every level,
so no per-row, per-tree state is stored. The root is node 1, and the children of node ``i`` are ``2i`` and ``2i + 1``.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from panelspark.kernels.batching import rebatch_by_group
from panelspark.kernels.forest import cut_gains

BLOCK_SCHEMA = "block long, codes binary, targets binary"
HISTOGRAM_SCHEMA = "tree long, block long, sums binary"
SPLIT_SCHEMA = "tree long, features array<long>, cuts array<long>, means array<double>"

# Sized so that a chunk stays in the CPU cache while it is processed for one tree.
_CHUNK_ROWS = 1 << 15
# Poisson(1) quantile lookup table, which approximates how often a row appears in a large bootstrap sample.
_DRAWS = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(9)]),
    np.arange(0.5, 2**16) / 2**16,
)
_DRAWS = _DRAWS.astype(np.uint8)


def _compute_bin_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent values that define at most ``max_bins`` roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_idx = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        target_ranks = np.arange(1, max_bins) * len(values) / max_bins
        lower_idx = np.unique(
            np.rint(np.interp(target_ranks, counts.cumsum()[:-1], lower_idx)).astype(
                int
            )
        )
    return distinct[lower_idx] / 2 + distinct[lower_idx + 1] / 2


@dataclass(frozen=True)
class BinnedForest:
    """Equal-depth trees storing a split feature and inclusive left-bin bound per internal node and a mean per leaf."""

    seed: int
    thresholds: Sequence[np.ndarray]
    features: np.ndarray
    cuts: np.ndarray
    means: np.ndarray

    @classmethod
    def of_roots(
        cls, sample: np.ndarray, n_trees: int, max_bins: int, seed: int
    ) -> "BinnedForest":
        """Create a forest of root-only trees, with quantile bins computed from a ``sample`` of feature rows."""
        return cls(
            seed,
            [_compute_bin_thresholds(values, max_bins) for values in sample.T],
            *np.zeros((3, n_trees, 1), int)
        )

    @property
    def _histogram_shape(self) -> tuple[int, int, int, int]:
        return (
            2,
            len(self.thresholds),
            self.means.shape[1],
            1 + max(map(len, self.thresholds)),
        )

    def _codes(self, columns: Sequence[pa.Array]) -> np.ndarray:
        return np.array(
            [np.searchsorted(*pair) for pair in zip(self.thresholds, columns)],
            np.uint16,
        )

    def _leaves(self, tree: int, codes: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each row."""
        rows = np.arange(codes.shape[1])
        n_leaves = self.means.shape[1]
        node = np.ones_like(rows)
        offsets = self.features[tree] * len(rows)
        for _ in range(n_leaves.bit_length() - 1):
            node += node + (
                codes.take(offsets.take(node) + rows)
                > self.cuts[tree].astype(codes.dtype).take(node)
            )
        return node - n_leaves

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack (``block``, features, target) rows, contiguous by block, into one ``BLOCK_SCHEMA`` row per block."""
        for table, groups in rebatch_by_group(batches, ["block"]):
            for block, *features, target in (table[group].columns for group in groups):
                packed = {
                    "codes": [self._codes(features).tobytes()],
                    "targets": [target.to_numpy().tobytes()],
                }
                yield pa.record_batch({"block": [block[0].as_py()], **packed})

    def _histogram(
        self, tree: int, block: int, codes: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Sum the weights and weighted targets of a tree's bootstrap sample of a block by feature, leaf and bin."""
        rng = np.random.default_rng([self.seed % 2**64, tree, block])
        sums = np.zeros(self._histogram_shape)
        for start in range(0, len(targets), _CHUNK_ROWS):
            counts = _DRAWS.take(
                rng.integers(
                    2**16, size=min(_CHUNK_ROWS, len(targets) - start), dtype=np.uint16
                )
            )
            in_bag = np.flatnonzero(counts > 0)
            weights = counts.take(in_bag).astype(float)
            sample = codes.take(start + in_bag, 1)
            weighted_targets = weights * targets[start:].take(in_bag)
            leaf_offsets = self._leaves(tree, sample) * sums.shape[3]
            for feature, bins in enumerate(sample):
                flat_idx = leaf_offsets + bins
                for total, values in zip(sums[:, feature], (weights, weighted_targets)):
                    total += np.bincount(flat_idx, values, total.size).reshape(
                        total.shape
                    )
        return sums

    def histograms(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one ``HISTOGRAM_SCHEMA`` row per block and tree, for the trees in each block's ``trees`` column."""
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = row["block"]
            targets = np.frombuffer(row["targets"])
            codes = np.frombuffer(row["codes"], np.uint16).reshape(-1, len(targets))
            for tree in row["trees"]:
                sums = self._histogram(tree, block, codes, targets)
                yield pa.record_batch(
                    {"tree": [tree], "block": [block], "sums": [sums.tobytes()]}
                )

    def best_splits(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate histograms sorted by tree and yield each tree's next level as a ``SPLIT_SCHEMA`` row.

        If no split of a leaf has positive gain, all of its rows go to the left child.
        """
        rows = (
            row
            for batch in batches
            for row in zip(batch["tree"].to_pylist(), batch["sums"])
        )
        (_, _, n_leaves, n_bins), leaf_idx = self._histogram_shape, np.arange(
            self.means.shape[1]
        )
        for tree, tree_rows in groupby(rows, itemgetter(0)):
            sums = sum(
                np.frombuffer(histogram.as_py()) for _, histogram in tree_rows
            ).reshape(self._histogram_shape)
            left_sums = sums.cumsum(3)
            with np.errstate(all="ignore"):
                gains = (
                    np.nan_to_num(cut_gains(*left_sums, *left_sums[..., -1:]))
                    .swapaxes(0, 1)
                    .reshape(n_leaves, -1)
                )
            features, cuts = np.divmod(
                np.where(gains.max(1) > 0, gains.argmax(1), n_bins - 1), n_bins
            )
            child_masks = (np.arange(n_bins) > cuts[:, None, None]) == [[False], [True]]
            weights, target_sums = (
                np.where(child_masks, sums[:, features, leaf_idx, None], 0)
                .sum(3)
                .reshape(2, -1)
            )
            means = target_sums / np.maximum(weights, 1)
            yield pa.record_batch(
                {
                    "tree": [tree],
                    "features": [features],
                    "cuts": [cuts],
                    "means": [means],
                }
            )

    def deepened(self, splits: pa.Table) -> "BinnedForest":
        """Return a copy of the forest extended by the level that ``best_splits`` computed."""
        level = splits.sort_by("tree").to_pydict()
        features = np.hstack([self.features, level["features"]])
        cuts = np.hstack([self.cuts, level["cuts"]])
        return replace(
            self, features=features, cuts=cuts, means=np.array(level["means"])
        )

    def predict(self, *columns: pa.Array) -> pa.Array:
        codes = self._codes(columns)
        tree_predictions = (
            means.take(self._leaves(tree, codes))
            for tree, means in enumerate(self.means)
        )
        return pa.array(sum(tree_predictions) / len(self.means))
