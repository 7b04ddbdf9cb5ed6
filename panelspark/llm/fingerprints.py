"""Text fingerprints based on locally consistent parsing (Mehlhorn, Sundar and Uhrig 1997).

A text is split into short phrases, whose hashes are grouped into longer phrases, and so on until a single
root hash remains. Deterministic coin tossing (Cole and Vishkin 1986) chooses each boundary from a few
neighbouring hashes, never from its offset. A passage is therefore split and hashed the same way at any
position in any text, except for a few phrases at either end of each level. A phrase's ``name`` is a 64-bit
hash of its children's hashes, so all tasks agree on it without a shared dictionary.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import column
from panelspark.llm.batches import (
    texts_to_bytes,
    lengths_to_offsets,
    split_batch,
    split_text_batches,
)
from panelspark.llm.documents import get_id_type, text_or_empty
from panelspark.llm.vocabulary import select_texts

_SLICE_BYTES = 1 << 18
# Each round shrinks the alphabet: from 64 bits to 128 labels, then 14, 8 and 6.
_COIN_TOSS_ROUNDS = 4
# Between two local maxima, 6 labels can only fall 5 times and rise 5 times. Either end of a text may add a child.
MAX_CHILDREN = 12
# Top signature bits, indexed by phrase length (capped at 8). Long phrases rarely match by chance, so they sort first.
_TIERS = np.array([3, 3, 2, 2, 1, 1, 1, 1, 0], np.uint64) << 30


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, using its published constants."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


# One odd multiplier per position in a phrase, plus a final one for the run length.
_HASH_MULTIPLIERS = (
    _splitmix64(np.arange(MAX_CHILDREN + 1, dtype=np.uint64) + (1 << 32)) | 1
)


class _Level(NamedTuple):
    """Phrases in text order: their hashes (``names``), ``lengths`` in code points and text indexes (``texts``)."""

    names: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray

    def edges(self) -> np.ndarray:
        """Return a mask of text boundaries, with one entry before each phrase and one after the last."""
        return np.concatenate([[True], self.texts[1:] != self.texts[:-1], [True]])

    def where(self, mask: np.ndarray) -> "_Level":
        return self if mask.all() else _Level(*[values[mask] for values in self])

    def merged(self, starts: np.ndarray, hashes: np.ndarray) -> "_Level":
        return _Level(hashes, _segment_sums(self.lengths, starts), self.texts[starts])


def _segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum ``values`` over the consecutive segments that begin at ``starts``."""
    cumulative = np.cumsum(values, dtype=values.dtype)
    return np.diff(cumulative[starts] - values[starts], append=cumulative[-1])


def _collapse_runs(level: _Level) -> tuple[_Level, np.ndarray]:
    """Collapse and flag each run of equal hashes, since coin tossing requires adjacent values to differ."""
    starts = np.flatnonzero(
        level.edges()[:-1] | (level.names != np.roll(level.names, 1))
    )
    hashes = level.names[starts]
    run_lengths = np.diff(starts, append=len(level.names)).view(np.uint64)
    is_run = run_lengths > 1
    hashes[is_run] = _splitmix64(
        hashes[is_run] + run_lengths[is_run] * _HASH_MULTIPLIERS[-1]
    )
    return level.merged(starts, hashes), is_run


def _deterministic_coin_toss(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Reduce labels to values below 6 while keeping adjacent labels distinct.

    Each round replaces a label with the index and value of the lowest bit that differs from its left neighbour.
    """
    for _ in range(_COIN_TOSS_ROUNDS):
        differences = labels ^ np.roll(labels, 1)
        differences[text_starts] = 1
        lowest_bit = differences & -differences
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit > 0)
    return labels


def _build_next_level(level: _Level) -> _Level:
    """Build the parent level, starting a phrase at each local maximum of the labels.

    Every text must have at least two phrases. Every resulting phrase has at least two children.
    """
    edges = level.edges()
    labels = _deterministic_coin_toss(level.names, np.flatnonzero(edges[:-1]))
    is_start = edges[:-1].copy()
    is_start[1:-1] |= (
        (labels[1:-1] > labels[:-2])
        & (labels[1:-1] > labels[2:])
        & ~edges[:-3]
        & ~edges[2:-1]
    )
    starts = np.flatnonzero(is_start)
    positions = np.arange(len(labels)) - np.repeat(
        starts, np.diff(starts, append=len(labels))
    )
    return level.merged(
        starts,
        _splitmix64(_segment_sums(level.names * _HASH_MULTIPLIERS[positions], starts)),
    )


def _parse_levels(texts: pa.Array) -> Iterator[tuple[int, _Level, np.ndarray]]:
    """Parse bottom-up from code points, yielding the height, the unfinished texts' phrases and a mask of new ones."""
    code_points = np.frombuffer(
        texts_to_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    text_indexes = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.utf8_length(texts).to_numpy()
    )
    level = _Level(
        _splitmix64(code_points), np.ones(len(text_indexes), np.int32), text_indexes
    )
    height = 0
    while len(level.names):
        yield height, level, np.ones(len(level.names), bool)
        level, is_run = _collapse_runs(level)
        yield height, level, is_run
        edges = level.edges()
        level = level.where(~(edges[:-1] & edges[1:]))
        if len(level.names):
            level = _build_next_level(level)
            height = height + 1


def _compute_signatures(
    levels: Iterable[_Level], num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct phrase signatures, sorted by text and then by value, and each text's offset into them."""
    keys = [
        np.uint64(text) << 32 | _TIERS.take(length, mode="clip") | name >> 34
        for name, length, text in levels
    ]
    keys = np.sort(np.concatenate([np.empty(0, np.uint64), *keys]))
    keys = np.append(keys[:1], keys[1:][keys[1:] != keys[:-1]])
    return keys, keys.searchsorted(np.arange(num_texts + 1, dtype=np.uint64) << 32)


def _compute_fingerprints(texts: pa.Array, size: int) -> Iterator[str]:
    roots = np.zeros(len(texts), np.uint64)
    levels = []
    for _, level, is_new in _parse_levels(texts):
        text_starts = np.flatnonzero(level.edges()[:-1])
        roots[level.texts[text_starts]] = level.names[text_starts]
        levels.append(level.where(is_new))
    # Most phrases are short, and short phrases are only needed for texts with too few long ones.
    is_long = [level.lengths >= len(_TIERS) - 1 for level in levels]
    needs_short = (
        np.diff(_compute_signatures(map(_Level.where, levels, is_long), len(texts))[1])
        < size
    )
    candidates = [
        level.where(mask | needs_short[level.texts])
        for level, mask in zip(levels, is_long)
    ]
    keys, offsets = _compute_signatures(candidates, len(texts))
    for root, start, stop in zip(roots.tolist(), offsets, offsets[1:]):
        yield f"{root:016x}:{keys[start:stop][:size].astype('>u4').tobytes().hex('.', 4)}"


def fingerprint(text: Column, size: int = 64) -> Column:
    """Compute the fingerprint of a full text, such as ``9c0e...:01f3a2b4.0207c1de...``. Null is treated as empty.

    The part before the colon is the root hash, which distinguishes unequal texts. The part after it is a
    bottom-k sketch: the ``size`` smallest signatures of the distinct phrases across all levels. Phrases under
    8 code points are included only if there are too few longer ones. An empty text has hash 0 and no signatures.
    """
    if size < 1:
        raise ValueError(f"A fingerprint needs at least one signature, not {size}.")

    @F.arrow_udf("string")
    def parse_and_sketch(texts: pa.Array) -> pa.Array:
        chunks = split_batch(texts, pc.binary_length(texts).to_numpy(), _SLICE_BYTES)
        return pa.array(
            [value for chunk in chunks for value in _compute_fingerprints(chunk, size)],
            pa.string(),
        )

    return parse_and_sketch(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrases from fingerprints of the same size.

    The estimate uses the smallest signatures of their union (Broder 1997). Returns 1 for equal
    fingerprints, including those of empty texts, and null if either fingerprint is null.
    """
    left_sketch, right_sketch = (
        F.split(F.substring_index(value, ":", -1), r"\.") for value in (left, right)
    )
    size = F.greatest(F.array_size(left_sketch), F.array_size(right_sketch))
    sample = F.slice(F.sort_array(F.array_union(left_sketch, right_sketch)), 1, size)
    return (
        F.array_size(
            F.array_intersect(sample, F.array_intersect(left_sketch, right_sketch))
        )
        / size
    )


def fingerprint_documents(
    docs: DataFrame,
    *,
    text_column: str = "text",
    output_column: str = "fingerprint",
    size: int = 64,
) -> DataFrame:
    """Add the ``fingerprint`` of each row's text. It depends only on the text, so no shuffle is needed.

    Null is treated as empty. Texts are never truncated, and memory use is linear in the text length.
    Duplicate rows and other columns are preserved, except that an existing ``output_column`` is replaced.
    Empty input returns no rows.
    """
    return docs.withColumn(output_column, fingerprint(text_or_empty(text_column), size))


def _extract_phrase_batches(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        for height, level, is_new in _parse_levels(batch["text"]):
            offsets = lengths_to_offsets(level.lengths)[:-1]
            starts = offsets - np.maximum.accumulate(offsets * level.edges()[:-1])
            mask = is_new & (level.lengths >= min_length)
            hashes, lengths, text_indexes = level.where(mask)
            spans = {
                "level": np.full(len(hashes), height),
                "start": starts[mask],
                "length": lengths.astype(np.int64),
            }
            yield pa.record_batch(
                {
                    "id": batch["id"].take(text_indexes),
                    **spans,
                    "name": hashes.view(np.int64),
                }
            )


def extract_phrases(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_length: int = 32,
) -> DataFrame:
    """Return one row per phrase of at least ``min_length`` code points.

    The output has the document id, ``level``, ``start``, ``length`` and ``name`` (the phrase hash). Phrases
    with the same hash have the same text, so grouping by ``name`` finds passages shared between documents.
    Null texts, empty texts and empty input produce no phrases. Each row is processed independently, even if
    its id is null or duplicated. Other columns are ignored.
    """
    texts_df = select_texts(docs, text_column, column(id_column))
    schema = f"id {get_id_type(texts_df, 'id')}, level long, start long, length long, name long"
    phrases_df = texts_df.mapInArrow(
        partial(_extract_phrase_batches, min_length=min_length), schema
    )
    return phrases_df.withColumnRenamed("id", id_column)
