"""Find and collapse periodic runs (tandem repeats) of words in a text.

A *run* is a span of at least two periods that cannot be extended in either direction. Its start and the
position one period later form a *maximal pair*: two equal substrings whose preceding words differ and
whose following words differ. Conversely, every overlapping or adjacent maximal pair spans a run.
Runs can therefore be derived directly from maximal pairs, without extending any matches.

The pairs come from a bottom-up traversal of the suffix array's LCP interval tree (Abouelhoda,
Kurtz and Ohlebusch 2004). Positions from different children of an interval are right-maximal, and
positions with different preceding (left) words are left-maximal.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.batches import lengths_to_offsets, split_batch
from panelspark.llm.documents import nest_row, text_or_empty, unnest_row
from panelspark.llm.suffix_arrays import lcp_array, suffix_array
from panelspark.runtime import repartition_small_scan

_SLICE_BYTES = 1 << 19
_RESULT_SCHEMA = "n_words long, runs array<struct<start long, length long, period long>>, collapsed string"


class _PositionBuckets:
    """The positions of an LCP interval, bucketed by text block and left word.

    The block width is roughly the interval's LCP length, so an overlapping or adjacent pair must lie in the same
    or neighbouring blocks. Each block has few buckets, since overlapping occurrences share a left word.
    """

    __slots__ = ("blocks", "size", "width")

    def __init__(self, position: int, left_word: int, width: int) -> None:
        self.blocks = {position // width: {left_word: [position]}}
        self.size = 1
        self.width = width

    def __iter__(self) -> Iterator[tuple[int, int]]:
        for buckets in self.blocks.values():
            for left_word, positions in buckets.items():
                for position in positions:
                    yield position, left_word

    def add(self, entries: list[tuple[int, int]]) -> None:
        for position, left_word in entries:
            self.blocks.setdefault(position // self.width, {}).setdefault(
                left_word, []
            ).append(position)
        self.size += len(entries)

    def narrow(self, length: int) -> None:
        """Rebucket for a shorter LCP length. Only runs when the width would at least halve, so rebuilds are rare."""
        if 2 * length <= self.width:
            entries = list(self)
            self.blocks, self.size, self.width = {}, 0, length
            self.add(entries)

    def partners(self, position: int, left_word: int) -> Iterator[int]:
        """Yield positions in the same or neighbouring blocks that have a different left word."""
        block = position // self.width
        for nearby_block in (block - 1, block, block + 1):
            for other_word, positions in self.blocks.get(nearby_block, {}).items():
                if other_word != left_word:
                    yield from positions


def _find_adjacent_maximal_pairs(
    positions: list[int], left_words: list[int], lcps: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, distance and length of each maximal pair whose distance is at most its length.

    ``positions`` are in suffix array order, and ``lcps`` holds each suffix's LCP length with the next one.
    """
    open_intervals: list[tuple[int, _PositionBuckets]] = []
    previous_lcp = 0
    for position, left_word, lcp in zip(positions, left_words, lcps):
        child = _PositionBuckets(position, left_word, max(previous_lcp, lcp))
        previous_lcp = lcp
        while open_intervals and open_intervals[-1][0] >= lcp:
            length, siblings = open_intervals.pop()
            smaller, child = (
                (child, siblings) if child.size <= siblings.size else (siblings, child)
            )
            child.narrow(length)
            entries = list(smaller)
            for entry_position, entry_word in entries:
                for other_position in child.partners(entry_position, entry_word):
                    if abs(entry_position - other_position) <= length:
                        yield min(entry_position, other_position), abs(
                            entry_position - other_position
                        ), length
            child.add(entries)
        if lcp:
            open_intervals.append((lcp, child))


def find_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return (start, length, smallest period) rows, sorted by start and then period. The last symbol must be unique.

    A run's maximal pair is at least half as long as the run, so the traversal prunes shallower intervals.
    It also prunes subtrees with a single left word, which contain no maximal pairs.
    """
    suffixes = suffix_array(symbols)
    lcps = lcp_array(symbols, suffixes)
    left_words = symbols[suffixes - 1]
    lcps[2 * lcps < min_length] = 0
    subtree_ids = np.cumsum(lcps == 0)
    is_left_diverse = np.zeros(subtree_ids[-1] + 1, bool)
    is_left_diverse[
        subtree_ids[(lcps > 0) & (left_words != np.roll(left_words, 1))]
    ] = True
    leaf_indexes = np.flatnonzero(is_left_diverse[subtree_ids])
    leaves = [
        values[leaf_indexes].tolist()
        for values in (suffixes, left_words, np.roll(lcps, -1))
    ]
    periods = {}
    for start, distance, length in _find_adjacent_maximal_pairs(*leaves):
        if distance + length >= min_length:
            # Multiples of the period produce the same span, so keep the smallest.
            span = start, distance + length
            periods[span] = min(distance, periods.get(span, distance))
    runs = np.array(
        [(*span, period) for span, period in periods.items()], np.int64
    ).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offset into it."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def _find_runs_in_texts(texts: pa.Array, min_length: int) -> pa.StructArray:
    """Find runs in a batch of texts by concatenating them, each with a disjoint alphabet and a unique sentinel."""
    words, offsets = _split_words(texts.cast(pa.string()))
    sentinels = np.arange(len(texts)) * (len(words) + 1)
    symbols = (
        np.repeat(sentinels + 1, np.diff(offsets))
        + words.dictionary_encode().indices.to_numpy()
    )
    starts, lengths, periods = find_runs(
        np.insert(symbols, offsets[1:], sentinels), min_length
    ).T
    run_offsets = starts.searchsorted(offsets + np.arange(len(offsets)))
    text_indexes = np.repeat(np.arange(len(texts)), np.diff(run_offsets))
    starts = starts - text_indexes

    start_counts, end_counts = (
        np.bincount(starts + shift, minlength=len(words) + 1)
        for shift in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    collapsed_words = pa.ListArray.from_arrays(
        np.int32(lengths_to_offsets(keep_mask)[offsets]), words.filter(keep_mask)
    )
    runs = pa.StructArray.from_arrays(
        [starts - offsets[text_indexes], lengths, periods],
        ["start", "length", "period"],
    )
    fields = [
        np.diff(offsets),
        pa.ListArray.from_arrays(np.int32(run_offsets), runs),
        pc.binary_join(collapsed_words, " "),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "runs", "collapsed"])


def find_periodic_runs(
    docs: DataFrame, *, text_column: str = "text", min_length: int = 12
) -> DataFrame:
    """Add ``n_words``, the periodic ``runs`` of at least ``min_length`` words, and the ``collapsed`` text to each row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a ``start``,
    a ``length`` and its smallest ``period``. Runs are sorted by start and then period, and may overlap
    or nest. ``collapsed`` drops every word after a run's first period and joins the rest with single
    spaces. Each text is searched in full, whatever its length, using memory linear in its word count.

    A null, empty or blank text has no runs and collapses to an empty string. Rows are processed
    independently, so duplicates are preserved. Other columns are passed through unless an output column
    of the same name replaces them. Empty input produces no rows.
    """
    if min_length < 2:
        raise ValueError(f"A run has at least 2 words, not {min_length}.")

    @F.arrow_udf(_RESULT_SCHEMA)
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        chunks = split_batch(texts, pc.binary_length(texts).to_numpy(), _SLICE_BYTES)
        return pa.concat_arrays(
            [_find_runs_in_texts(chunk, min_length) for chunk in chunks]
        )

    # The UDF is deterministic, but marking it nondeterministic stops filter pushdown from evaluating it twice.
    result = find_runs_udf.asNondeterministic()(
        F.make_valid_utf8(text_or_empty(text_column))
    )
    rows = nest_row(repartition_small_scan(docs), found=result)
    return unnest_row(
        rows, {name: F.col("found")[name] for name in ("n_words", "runs", "collapsed")}
    )
