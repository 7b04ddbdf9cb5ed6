"""Distributed exchange clustering over a vocabulary of any size, iterated until the likelihood converges.

A word's best move depends only on the class bigram counts and on its *contexts*: how often each class
precedes and follows it. Contexts are stored in a table that is hash-partitioned by word into blocks. Each
round finds the best move for every word, applies many moves in parallel, and updates only the contexts next
to the moved words. Tasks pre-aggregate contexts before the shuffle, so frequent words do not cause skew.

With many classes to choose from, a rare word fits one of them better by chance alone. To avoid overfitting,
each word outside its initial class incurs a penalty of log(number of classes), regardless of its count.
"""

import itertools
import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.batches import concatenated_ranges, lengths_to_offsets
from panelspark.llm.integer_frames import compress, decompress
from panelspark.llm.vocabulary import (
    joined,
    lookup_word_indexes,
    split_words,
    decode_token_slices,
)
from panelspark.llm.word_classes import UnitClasses, x_log_x
from panelspark.operators.skew import fits_broadcast, salted_join
from panelspark.runtime import drop_scratch_tables, scratch_table, task_count

log = logging.getLogger(__name__)

_TOKENS_PER_BLOCK = 1 << 21
_WORDS_PER_CHUNK = 1 << 12
_CONTEXT_SCHEMA = "block int, words string, keys binary, counts binary"
_MOVE_SCHEMA = "word string, old long, new long, gain double"


class _Contexts(NamedTuple):
    """Sparse context ``counts`` with sorted ``keys``, where a key is (index in ``words``) * ``width`` + cell.

    With K classes, the first K cells count the preceding class and the next K count the following class.
    The next cell counts self-loops (the word following itself), and the last holds the class shift
    (current class minus initial class). This makes every update to a word additive.
    """

    words: pa.Array
    keys: np.ndarray
    counts: np.ndarray
    width: int

    @classmethod
    def read(
        cls, batches: Iterable[pa.RecordBatch], classes: int
    ) -> Iterator["_Contexts"]:
        for batch in batches:
            for words, keys, counts in zip(
                batch["words"], batch["keys"], batch["counts"]
            ):
                key_deltas = decompress(keys.as_py())
                zigzag = decompress(counts.as_py())
                yield cls(
                    split_words(words),
                    key_deltas.cumsum(),
                    zigzag >> 1 ^ -(zigzag & 1),
                    2 * classes + 2,
                )

    @classmethod
    def summed(cls, parts: Sequence["_Contexts"]) -> "_Contexts":
        words = pa.chunked_array([part.words for part in parts]).dictionary_encode()
        width = parts[0].width
        id_maps = [chunk.indices.to_numpy().astype(np.int64) for chunk in words.chunks]
        keys = [
            id_map[part.keys // width] * width + part.keys % width
            for id_map, part in zip(id_maps, parts)
        ]
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(
            inverse, np.concatenate([part.counts for part in parts])
        ).astype(np.int64)
        return cls(
            words.chunks[-1].dictionary, keys[counts != 0], counts[counts != 0], width
        )

    def row(self, block: int) -> dict:
        keys = compress(np.diff(self.keys, prepend=0))
        counts = compress(self.counts << 1 ^ self.counts >> 63)
        return {
            "block": np.int32(block),
            "words": joined(self.words),
            "keys": keys,
            "counts": counts,
        }

    def by_block(self, blocks: int) -> pa.RecordBatch:
        """Hash-partition the words that have counts, returning one row per non-empty block."""
        word_ids, cells = np.divmod(self.keys, self.width)
        starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
        unique_ids = word_ids[starts]
        sizes = np.diff(starts, append=len(word_ids))
        word_strings = self.words.take(unique_ids).to_numpy(zero_copy_only=False)
        block_ids = (
            np.fromiter(map(xxhash.xxh32_intdigest, word_strings), np.int64) % blocks
        )
        order = np.argsort(block_ids.astype(np.min_scalar_type(blocks)), kind="stable")
        rows = []
        for members in np.split(order, np.flatnonzero(np.diff(block_ids[order])) + 1):
            entries = concatenated_ranges(starts[members], sizes[members])
            keys = (
                np.repeat(np.arange(len(members)), sizes[members]) * self.width
                + cells[entries]
            )
            part = _Contexts(
                self.words.take(unique_ids[members]),
                keys,
                self.counts[entries],
                self.width,
            )
            rows.append(part.row(block_ids[members[0]]))
        return pa.RecordBatch.from_pylist(rows)

    def cell_sums(self, start: int, stop: int) -> np.ndarray:
        word_ids, cells = np.divmod(self.keys, self.width)
        return np.bincount(
            word_ids, self.counts * ((start <= cells) & (cells < stop)), len(self.words)
        ).astype(np.int64)

    def shifts(self) -> np.ndarray:
        return self.cell_sums(self.width - 1, self.width)


def _neighbour_context_keys(
    indexes: np.ndarray, positions: np.ndarray, word_class: np.ndarray, classes: int
) -> np.ndarray:
    """Return the context keys that the tokens at ``positions`` contribute to their two neighbours."""
    own = word_class[indexes[positions]]
    width = 2 * classes + 2
    return np.append(
        indexes.take(positions + 1, mode="wrap") * width + own,
        indexes[positions - 1] * width + classes + own,
    )


def _sorted(keys: np.ndarray) -> np.ndarray:
    """Sort non-negative keys, downcasting to the narrowest dtype for speed."""
    return np.sort(keys.astype(np.min_scalar_type(keys.max()))).astype(np.int64)


def _initial_context_batches(
    batches: Iterable[pa.RecordBatch], start: UnitClasses, blocks: int
) -> Iterator[pa.RecordBatch]:
    width = 2 * len(start) + 2
    for words, indexes in decode_token_slices(batches):
        loop_keys = indexes[indexes == np.roll(indexes, 1)] * width + width - 2
        keys = _sorted(
            np.append(
                _neighbour_context_keys(
                    indexes, np.arange(len(indexes)), start.of(words), len(start)
                ),
                loop_keys,
            )
        )
        run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        yield _Contexts(
            words, keys[run_starts], np.diff(run_starts, append=len(keys)), width
        ).by_block(blocks)


def _lookup_moves(words: pa.Array, moves: pa.Table) -> list[pa.Array]:
    """Return the word index, old class and new class of the ``moves`` that apply to ``words``."""
    word_ids = lookup_word_indexes(moves["word"], words)
    return (
        pa.table({"at": word_ids, "old": moves["old"], "new": moves["new"]})
        .filter(word_ids >= 0)
        .columns
    )


def _correction_batches(
    batches: Iterable[pa.RecordBatch],
    classes: int,
    blocks: int,
    all_moves: pa.Table | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's context count deltas, using ``all_moves`` if given and its ``moves`` column otherwise."""
    for batch in batches:
        for row, (words, indexes) in enumerate(decode_token_slices([batch])):
            moves = (
                batch["moves"][row].values.flatten()
                if all_moves is None
                else _lookup_moves(words, all_moves)
            )
            moved_ids, *move_classes = (field.to_numpy() for field in moves)
            if not len(moved_ids):
                continue
            old_and_new = np.full((2, len(words)), -1)
            old_and_new[:, moved_ids] = move_classes
            positions = np.flatnonzero((old_and_new[0] >= 0)[indexes])
            # Tag increments and decrements in the lowest bit, so a single sort groups both for summing.
            tagged = [
                2 * _neighbour_context_keys(indexes, positions, labels, classes) + bit
                for bit, labels in enumerate(old_and_new)
            ]
            tagged = _sorted(np.concatenate(tagged))
            keys, is_increment = tagged >> 1, tagged & 1
            run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
            counts = np.add.reduceat(2 * is_increment - 1, run_starts)
            yield _Contexts(words, keys[run_starts], counts, 2 * classes + 2).by_block(
                blocks
            )


def _shift_batches(
    batches: Iterable[pa.RecordBatch], classes: int, blocks: int
) -> Iterator[pa.RecordBatch]:
    width = 2 * classes + 2
    for moves in filter(len, batches):
        shifts = moves["new"].to_numpy() - moves["old"].to_numpy()
        yield _Contexts(
            moves["word"], np.arange(len(moves)) * width + width - 1, shifts, width
        ).by_block(blocks)


def _x_log_x_delta(current: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return x_log_x(current + delta) - x_log_x(current)


def _row_sums(
    table: np.ndarray, row_indexes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``table`` for each segment of ``row_indexes`` delimited by ``offsets``.

    Segments of equal length are summed together. This reads contiguous rows, whereas a running sum would
    stride down each column.
    """
    lengths = np.diff(offsets)
    sums = np.empty((len(offsets) - 1, table.shape[1]))
    for length in np.unique(lengths):
        segments = np.flatnonzero(lengths == length)
        sums[segments] = table.take(
            row_indexes[offsets[segments] + np.arange(length)[:, None]], axis=0
        ).sum(axis=0)
    return sums


class _MoveGains:
    """Log-likelihood gains from moving each word in isolation, given the class bigram counts in ``pairs``.

    ``own`` holds each word's current class. Its contexts are sparse ``counts``, sorted by ``word_ids`` and ``cells``.
    """

    def __init__(
        self,
        pairs: np.ndarray,
        own: np.ndarray,
        word_ids: np.ndarray,
        cells: np.ndarray,
        counts: np.ndarray,
    ):
        classes = len(pairs)
        self.pairs = pairs
        self.own = own
        self.cells = cells
        self.offsets = lengths_to_offsets(np.bincount(word_ids))
        self.totals = np.bincount(word_ids, counts * (cells < classes))
        self.loops = np.bincount(word_ids, counts * (cells == 2 * classes)).astype(
            np.int64
        )
        self.counts = counts - self.loops[word_ids] * (
            cells % classes == own[word_ids]
        ) * (cells < 2 * classes)
        # Lookup tables by (cell, candidate class): the class bigram count, and whether it is on the diagonal.
        self.table = np.vstack([pairs, pairs.T, pairs.diagonal()])
        self.is_inner = (
            np.vstack([np.eye(classes), np.eye(classes), np.ones(classes)]) > 0
        )
        is_diag = self.is_inner[cells, own[word_ids]]
        deltas = _x_log_x_delta(self.table[cells, own[word_ids]], -self.counts)
        diag_delta = _x_log_x_delta(
            pairs[own, own], -np.bincount(word_ids, self.counts * is_diag)
        )
        self.leaving = (
            np.bincount(word_ids, deltas * ~is_diag)
            + diag_delta
            - 2 * _x_log_x_delta(pairs.sum(axis=1)[own], -self.totals)
        )

    def _joining(
        self, cells: np.ndarray, targets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Bound the gain from one count. Three counts share the target's diagonal entry, and n log n is convex."""
        multiplicity = 1 + 2 * self.is_inner[cells, targets]
        return (
            _x_log_x_delta(self.table[cells, targets], multiplicity * counts)
            / multiplicity
        )

    def at_most(self) -> np.ndarray:
        """Return a close upper bound on the gain for each word and class, treating counts independently."""
        unique_keys, key_inverse = np.unique(
            self.counts * len(self.table) + self.cells, return_inverse=True
        )
        counts, cells = np.divmod(unique_keys[:, None], len(self.table))
        insertion_gains = _row_sums(
            self._joining(cells, np.arange(len(self.pairs)), counts),
            key_inverse,
            self.offsets,
        )
        totals, total_inverse = np.unique(self.totals, return_inverse=True)
        size_penalty = 2 * _x_log_x_delta(self.pairs.sum(axis=1), totals[:, None])
        return insertion_gains - size_penalty[total_inverse] + self.leaving[:, None]

    def excess(self, words: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Return the slack in ``at_most``, which comes only from class bigrams that several counts update."""
        lengths = np.diff(self.offsets)[words]
        classes = len(self.pairs)
        old = self.own[words]
        entries = concatenated_ranges(self.offsets[words], lengths)
        move_ids = np.repeat(np.arange(len(words)), lengths)
        old_left, old_right, new_left, new_right = (
            np.bincount(
                move_ids, self.counts[entries] * (self.cells[entries] == cell[move_ids])
            )
            for cell in (old, classes + old, new, classes + new)
        )
        diagonal = new_left, new_right, self.loops[words]
        slack = sum(
            self._joining(new, new, count) for count in diagonal
        ) - _x_log_x_delta(self.pairs[new, new], sum(diagonal))
        for pair, added, removed in (
            ((old, new), old_left, new_right),
            ((new, old), old_right, new_left),
        ):
            current = self.pairs[pair]
            slack += (
                _x_log_x_delta(current, added)
                + _x_log_x_delta(current, -removed)
                - _x_log_x_delta(current, added - removed)
            )
        return slack

    def best(self, initial: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's best class and gain, trying classes by descending bound until none can improve on it."""
        words = np.arange(len(initial))
        best_classes = self.own.copy()
        gains = 1e-6 * self.totals
        prior = math.log(len(self.pairs)) * (
            np.eye(len(self.pairs))[initial] - (initial == self.own)[:, None]
        )
        bounds = self.at_most() + prior
        bounds[words, self.own] = -np.inf
        while len(words := words[bounds[words].max(axis=1) > gains[words]]):
            targets = bounds[words].argmax(axis=1)
            exact, bounds[words, targets] = (
                bounds[words, targets] - self.excess(words, targets),
                -np.inf,
            )
            improved = exact > gains[words]
            best_classes[words[improved]], gains[words[improved]] = (
                targets[improved],
                exact[improved],
            )
        return best_classes, gains


def _move_batches(
    batches: Iterable[pa.RecordBatch], start: UnitClasses, pairs: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block in _Contexts.read(batches, len(start)):
        initial = start.of(block.words)
        is_context = block.keys % block.width < block.width - 1
        own = initial + block.shifts()
        counts = block.counts[is_context]
        word_ids, cells = np.divmod(block.keys[is_context], block.width)
        for offset in range(0, len(own), _WORDS_PER_CHUNK):
            chunk = slice(offset, offset + _WORDS_PER_CHUNK)
            entries = slice(*word_ids.searchsorted([chunk.start, chunk.stop]))
            new, gains = _MoveGains(
                pairs,
                own[chunk],
                word_ids[entries] - offset,
                cells[entries],
                counts[entries],
            ).best(initial[chunk])
            moves = pa.record_batch(
                {
                    "word": block.words[chunk],
                    "old": own[chunk],
                    "new": new,
                    "gain": gains,
                }
            )
            yield moves.filter(new != own[chunk])


def _reassigned_word_batches(
    batches: Iterable[pa.RecordBatch], start: UnitClasses
) -> Iterator[pa.RecordBatch]:
    for block in _Contexts.read(batches, len(start)):
        shifts = block.shifts()
        counts = block.cell_sums(0, len(start))
        words = pa.record_batch(
            {
                "word": block.words,
                "count": counts,
                "moved_to": start.of(block.words) + shifts,
            }
        )
        yield words.filter(shifts != 0)


def _sum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = [
        np.reshape(batch["totals"].flatten(), (len(batch), -1)).sum(axis=0)
        for batch in filter(len, batches)
    ]
    if sums:
        yield pa.record_batch({"totals": [np.sum(sums, axis=0)]})


def _sum_block_totals(contexts: DataFrame, blocks: int) -> np.ndarray:
    """Sum the blocks' ``totals`` arrays with a two-level tree aggregation, so few arrays reach the driver."""
    totals = contexts.select("totals")
    partial_sums = totals.mapInArrow(_sum_batches, totals.schema).repartition(
        math.isqrt(blocks)
    )
    (total,) = _sum_batches(
        partial_sums.mapInArrow(_sum_batches, totals.schema).toArrow().to_batches()
    )
    return total["totals"].flatten().to_numpy()


@dataclass(frozen=True)
class _Assignment:
    """Clustering state: materialized ``contexts``, class bigram counts (``pairs``) and reassigned word count (``away``)."""

    contexts: DataFrame
    pairs: np.ndarray
    away: int

    @classmethod
    def summing(
        cls, partial_contexts: DataFrame, start: UnitClasses, blocks: int
    ) -> "_Assignment":
        classes = len(start)

        def aggregate_block(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            buffer, n_pending = [], 0
            for part in _Contexts.read(batches, classes):
                buffer.append(part)
                if (n_pending := n_pending + len(part.keys)) > _TOKENS_PER_BLOCK:
                    buffer, n_pending = [_Contexts.summed(buffer)], 0
            block = _Contexts.summed(buffer)
            (word_ids, cells), shifts = (
                np.divmod(block.keys, block.width),
                block.shifts(),
            )
            pair_ids = cells * classes + (start.of(block.words) + shifts)[word_ids]
            totals = [
                *np.bincount(pair_ids, block.counts, classes**2)[: classes**2],
                float(np.count_nonzero(shifts)),
            ]
            yield pa.RecordBatch.from_pylist(
                [block.row(key[0].as_py()) | {"totals": totals}]
            )

        by_block = partial_contexts.repartitionById(blocks, "block").groupBy("block")
        contexts = scratch_table(
            by_block.applyInArrow(
                aggregate_block, f"{_CONTEXT_SCHEMA}, totals array<double>"
            )
        )
        *pairs, n_reassigned = _sum_block_totals(contexts, blocks)
        return cls(contexts, np.reshape(pairs, (classes, classes)), int(n_reassigned))

    def log_likelihood(self) -> float:
        """Return the log likelihood up to an additive constant, minus the penalty for reassigned words."""
        unpenalized = (
            x_log_x(self.pairs).sum() - 2 * x_log_x(self.pairs.sum(axis=1)).sum()
        )
        return unpenalized - self.away * math.log(len(self.pairs))


def _compute_context_corrections(
    moves: DataFrame, slices: DataFrame, classes: int, blocks: int
) -> DataFrame:
    """Compute context deltas, sending all moves to each task if they fit a broadcast and using a salted join otherwise."""
    correction_fn = partial(_correction_batches, classes=classes, blocks=blocks)
    if moves.agg(fits_broadcast()).first()[0]:
        return slices.mapInArrow(
            partial(correction_fn, all_moves=moves.toArrow()), _CONTEXT_SCHEMA
        )
    words = slices.select(
        "slice", F.posexplode(F.split("words", "\n")).alias("at", "word")
    )
    move_list = F.collect_list(F.struct("at", "old", "new")).alias("moves")
    moves_by_slice = salted_join(words, moves, ["word"]).groupBy("slice").agg(move_list)
    return slices.join(moves_by_slice.hint("merge"), "slice").mapInArrow(
        correction_fn, _CONTEXT_SCHEMA
    )


def _apply_moves(
    current: _Assignment,
    moves: DataFrame,
    slices: DataFrame,
    start: UnitClasses,
    blocks: int,
) -> _Assignment:
    corrections = _compute_context_corrections(moves, slices, len(start), blocks)
    shifts = moves.mapInArrow(
        partial(_shift_batches, classes=len(start), blocks=blocks), _CONTEXT_SCHEMA
    )
    return _Assignment.summing(
        current.contexts.drop("totals").union(corrections).union(shifts), start, blocks
    )


def exchange_words(
    slices: DataFrame, start: UnitClasses, tolerance: float
) -> tuple[DataFrame, np.ndarray]:
    """Return each reassigned ``word`` with its ``count`` and ``moved_to`` class, and the class bigram counts.

    Iteration stops when a round changes the likelihood by at most ``tolerance`` nats per token and no single
    move was predicted to gain more. Parallel moves can cancel each other out. When they do, a smaller
    hash-sampled fraction of the moves is applied, down to the single best one. A round that does not improve
    the likelihood is rolled back, so the likelihood never decreases.
    """
    spark = slices.sparkSession
    n_tokens = start.pairs.sum()
    schema = "word string, count long, moved_to long"
    if not n_tokens:
        return spark.createDataFrame([], schema), start.pairs
    blocks = max(task_count(spark), math.ceil(n_tokens / _TOKENS_PER_BLOCK))
    fraction = 1.0
    partial_contexts = slices.mapInArrow(
        partial(_initial_context_batches, start=start, blocks=blocks), _CONTEXT_SCHEMA
    )
    current = _Assignment.summing(partial_contexts, start, blocks)
    proposals = None
    for iteration in itertools.count(1):
        if proposals is None:
            propose = partial(_move_batches, start=start, pairs=current.pairs)
            proposals = scratch_table(
                current.contexts.mapInArrow(propose, _MOVE_SCHEMA)
            )
            count, predicted_gain, best = proposals.agg(
                F.count("*"), F.sum("gain"), F.max(F.struct("gain", "word"))
            ).first()
        if not count:
            break
        is_sampled = F.pmod(F.xxhash64("word", F.lit(iteration)), F.lit(count)) < int(
            fraction * count
        )
        moves = proposals.where(is_sampled | (F.col("word") == best.word)).drop("gain")
        candidate = _apply_moves(current, moves, slices, start, blocks)
        gain = candidate.log_likelihood() - current.log_likelihood()
        log.info(
            "Round %d moved %g of %d words and gained %.4f nats per token",
            iteration,
            fraction,
            count,
            gain / n_tokens,
        )
        if gain > 0:
            drop_scratch_tables(current.contexts, proposals)
            current, proposals = candidate, None
        else:
            drop_scratch_tables(candidate.contexts)
        # Applying only the best move can fail to improve only if its predicted gain was rounding error.
        if max(abs(gain), best.gain) <= tolerance * n_tokens or (
            gain <= 0 and fraction * count < 1
        ):
            break
        fraction = (
            min(1.0, 2 * fraction)
            if gain > fraction * predicted_gain / 2
            else fraction / 2
        )
    return (
        scratch_table(
            current.contexts.mapInArrow(
                partial(_reassigned_word_batches, start=start), schema
            )
        ),
        current.pairs,
    )
