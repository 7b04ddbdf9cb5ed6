"""Initial word classes from the exchange algorithm (Kneser and Ney 1993), which greedily maximizes likelihood.

Moving a very frequent word changes the best class of every other word, so parallel updates need a good
initialization. This module computes one by moving *units* sequentially until convergence. A unit is either
one of the most frequent words or a suffix hash bucket of the remaining words. This fits the bigram counts
of the whole corpus in a fixed-size matrix and also gives out-of-vocabulary words a class.
``word_exchange`` then refines the class of each individual word.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.llm.batches import texts_to_bytes
from panelspark.llm.vocabulary import lookup_word_indexes, decode_token_slices

_SUFFIX_BYTES = 3

# Maps a partition's batches to integer ID sequences, each covering whole texts and their end tokens.
Sequences = Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]]


@dataclass(frozen=True)
class Units:
    """The units of the initial clustering: individual ``words``, followed by ``groups`` suffix hash buckets."""

    words: pa.Array
    groups: int

    def __len__(self) -> int:
        return len(self.words) + self.groups

    def of(self, tokens: pa.Array) -> np.ndarray:
        data, offsets = texts_to_bytes(tokens)
        suffix_hashes = np.zeros(len(tokens), np.uint32)
        for from_end in range(1, _SUFFIX_BYTES + 1):
            positions = offsets[1:] - from_end
            suffix_hashes = (
                suffix_hashes
                + data[np.maximum(positions, 0)] * (positions >= offsets[:-1])
            ) * np.uint32(0x9E3779B1)
        word_ids = lookup_word_indexes(tokens, self.words)
        return np.where(
            word_ids >= 0,
            word_ids,
            len(self.words) + (suffix_hashes >> 8) % self.groups,
        )

    def sequences(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            self.of(words)[indexes] for words, indexes in decode_token_slices(batches)
        )


@dataclass(frozen=True)
class UnitClasses:
    """The initial clustering: the class ``assigned`` to each unit, and the class bigram counts in ``pairs``."""

    units: Units
    assigned: np.ndarray
    pairs: np.ndarray

    def __len__(self) -> int:
        return len(self.pairs)

    @property
    def code_type(self) -> np.dtype:
        """The smallest integer dtype that fits a class ID plus one extra bit."""
        return np.min_scalar_type(2 * len(self) - 1)

    def of(self, tokens: pa.Array) -> np.ndarray:
        return self.assigned[self.units.of(tokens)]


def _to_sparse_rows(left_ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    rows, right_ids = np.nonzero(counts)
    offsets = np.searchsorted(rows, np.arange(len(counts) + 1)).astype(np.int32)
    lists = {"rights": right_ids.astype(np.int16), "counts": counts[rows, right_ids]}
    batch = pa.record_batch(
        {"left": left_ids}
        | {name: pa.ListArray.from_arrays(offsets, x) for name, x in lists.items()}
    )
    return batch.filter(np.diff(offsets) > 0)


def _count_pair_batches(
    batches: Iterable[pa.RecordBatch], sequences: Sequences, size: int
) -> Iterator[pa.RecordBatch]:
    pairs = np.zeros(size**2, np.int64)
    for sequence in sequences(batches):
        np.add.at(pairs, np.roll(sequence, 1) * size + sequence, 1)
    yield _to_sparse_rows(np.arange(size), pairs.reshape(size, size))


def _sum_row_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for left_id, right_ids, counts in zip(
            batch["left"].to_pylist(), batch["rights"], batch["counts"]
        ):
            totals.setdefault(left_id, np.zeros(size, np.int64))[
                right_ids.values.to_numpy()
            ] += counts.values.to_numpy()
    if totals:
        yield _to_sparse_rows(np.array(list(totals)), np.stack(list(totals.values())))


def count_bigrams(df: DataFrame, sequences: Sequences, size: int) -> np.ndarray:
    """Return the bigram count matrix for IDs below ``size``. Only this matrix is collected to the driver."""
    schema = "left long, rights array<short>, counts array<long>"
    partial_counts = df.mapInArrow(
        partial(_count_pair_batches, sequences=sequences, size=size), schema
    )
    totals = partial_counts.repartition("left").mapInArrow(
        partial(_sum_row_batches, size=size), schema
    )
    bigrams = np.zeros((size, size))
    for batch in totals.toArrow().to_batches():
        left_ids = batch["left"].take(batch["rights"].value_parent_indices())
        bigrams[left_ids.to_numpy(), batch["rights"].flatten().to_numpy()] = (
            batch["counts"].flatten().to_numpy()
        )
    return bigrams


def witten_bell(pairs: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    """Return the smoothed P(next class | class), weighting ``backoff`` by the number of distinct successors."""
    n_successors = np.maximum(np.count_nonzero(pairs, axis=1, keepdims=True), 1)
    return (pairs + n_successors * backoff) / (
        pairs.sum(axis=1, keepdims=True) + n_successors
    )


def x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _add_unit(
    pairs: np.ndarray,
    target: int,
    left: np.ndarray,
    right: np.ndarray,
    self_loops: float,
) -> None:
    pairs[:, target] += left
    pairs[target] += right
    pairs[target, target] += self_loops


def _insertion_gains(
    pairs: np.ndarray, left: np.ndarray, right: np.ndarray, self_loops: float
) -> np.ndarray:
    """Return how much ``_add_unit`` would increase the sum of n log n over ``pairs``, for each target class."""
    baseline = x_log_x(pairs)
    deltas = (
        x_log_x(pairs + right)
        - baseline
        + (x_log_x(pairs + left[:, None]) - baseline).T
    )
    np.fill_diagonal(
        deltas,
        x_log_x(pairs.diagonal() + left + right + self_loops) - baseline.diagonal(),
    )
    return deltas.sum(axis=1)


def exchange_classes(
    bigrams: np.ndarray, classes: int, tolerance: float = 1e-3
) -> np.ndarray:
    """Assign a class to each row of a bigram count matrix to maximize the class bigram likelihood.

    The most frequent units start in singleton classes and the rest start in the last class. Each sweep
    removes one unit at a time from its class and inserts it into the class with the highest gain.
    Iteration stops when a sweep gains at most ``tolerance`` nats per token.
    """
    totals = bigrams.sum(axis=1)
    by_frequency = np.argsort(-totals, kind="stable")
    assigned = np.minimum(np.argsort(by_frequency), classes - 1)
    membership = np.eye(classes)[assigned]
    incoming = bigrams.T.copy()
    pairs = membership.T @ bigrams @ membership
    class_totals = totals @ membership
    sweep_gain = math.inf
    while sweep_gain > tolerance * totals.sum():
        sweep_gain = 0.0
        for unit in by_frequency[: np.count_nonzero(totals)]:
            old = assigned[unit]
            self_loops = bigrams[unit, unit]
            total = totals[unit]
            left, right = (
                np.bincount(assigned, counts[unit], classes)
                for counts in (incoming, bigrams)
            )
            left[old] -= self_loops
            right[old] -= self_loops
            _add_unit(pairs, old, -left, -right, -self_loops)
            class_totals[old] -= total
            gains = _insertion_gains(pairs, left, right, self_loops) - 2 * (
                x_log_x(class_totals + total) - x_log_x(class_totals)
            )
            new = gains.argmax() if gains.max() - gains[old] > 1e-9 * total else old
            _add_unit(pairs, new, left, right, self_loops)
            class_totals[new] += total
            assigned[unit], sweep_gain = new, sweep_gain + gains[new] - gains[old]
    return assigned


def cluster_units(slices: DataFrame, units: Units, classes: int) -> UnitClasses:
    """Compute the initial classes from the output of ``build_token_slices``, dropping empty classes."""
    bigrams = count_bigrams(slices, units.sequences, len(units))
    used_classes, assigned = np.unique(
        exchange_classes(bigrams, classes), return_inverse=True
    )
    membership = np.eye(len(used_classes))[assigned]
    return UnitClasses(units, assigned, membership.T @ bigrams @ membership)
