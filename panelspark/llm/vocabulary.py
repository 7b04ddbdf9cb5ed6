"""Word tokenization and vocabulary counts for language models.

Texts are split on ASCII whitespace, and only A-Z are lowercased.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.batches import split_text_batches
from panelspark.llm.documents import text_or_empty
from panelspark.llm.integer_frames import compress, decompress
from panelspark.runtime import scratch_table, repartition_small_scan

# End-of-text token, also used as the context of a text's first word. Words never contain a space.
END = " "
_SLICE_BYTES = 8 << 20
_MAX_BUFFERED_WORDS = 1 << 20


class Tokens(NamedTuple):
    """Dictionary-encoded ``rows``: flat ``indexes`` into the ``distinct`` tokens, with text boundaries at ``offsets``."""

    rows: pa.RecordBatch
    distinct: pa.Array
    indexes: np.ndarray
    offsets: np.ndarray


def select_texts(docs: DataFrame, text_column: str, id_column: Column) -> DataFrame:
    """Select ``id`` and ``text`` columns, replacing null texts with empty strings."""
    return repartition_small_scan(
        docs.select(
            id_column.alias("id"),
            F.make_valid_utf8(text_or_empty(text_column)).alias("text"),
        )
    )


def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Tokens]:
    """Tokenize a partition's texts, yielding one size-bounded slice at a time."""
    for rows in split_text_batches(batches, _SLICE_BYTES):
        words = pc.ascii_split_whitespace(pc.ascii_lower(rows["text"]))
        encoded = words.values.dictionary_encode()
        distinct = encoded.dictionary
        end_index = len(encoded.dictionary)
        indexes = np.insert(
            encoded.indices.to_numpy(), words.offsets.to_numpy()[1:], end_index
        )
        indexes = indexes[indexes != distinct.index("").as_py()]
        offsets = np.append(0, np.flatnonzero(indexes == end_index) + 1)
        yield Tokens(
            rows,
            pa.concat_arrays([distinct, pa.array([END], distinct.type)]),
            indexes,
            offsets,
        )


def joined(words: pa.Array) -> str:
    """Join tokens into one newline-delimited string. Tokens never contain a newline."""
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), "\n"
    )[0].as_py()


def split_words(words: pa.Scalar) -> pa.Array:
    return pc.split_pattern(words, "\n").values


def _encode_slice_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for tokens in tokenize_batches(batches):
        yield pa.record_batch(
            {"words": [joined(tokens.distinct)], "indexes": [compress(tokens.indexes)]}
        )


def build_token_slices(texts: DataFrame) -> DataFrame:
    """Tokenize and materialize texts for reuse. Each row has a ``slice`` ID, its distinct ``words`` and ``indexes``."""
    encoded_df = texts.mapInArrow(_encode_slice_batches, "words string, indexes binary")
    return scratch_table(
        encoded_df.withColumn("slice", F.monotonically_increasing_id())
    )


def decode_token_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for words, indexes in zip(batch["words"], batch["indexes"]):
            yield split_words(words), decompress(indexes.as_py())


def lookup_word_indexes(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(buffer)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns(["word", "count"]).to_batches()

    buffer = []
    for words, indexes in decode_token_slices(batches):
        counts = np.bincount(indexes)
        buffer.append(
            pa.record_batch({"word": words, "count": counts}).filter(counts > 0)
        )
        if sum(map(len, buffer)) >= _MAX_BUFFERED_WORDS:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def count_words(slices: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in the output of ``build_token_slices``, including the end token."""
    partial_counts = slices.mapInArrow(_count_batches, "word string, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def collect_top_words(words: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect the top ``limit`` rows by ``count``, breaking ties in code point order.

    A log2 histogram of the counts gives a threshold that filters out most rows before the final sort.
    """
    histogram = sorted(
        words.groupBy(F.length(F.bin("count")) - 1).count().collect(), reverse=True
    )
    cumulative = zip(histogram, accumulate(n_rows for _, n_rows in histogram))
    min_count = next(
        (1 << exponent for (exponent, _), n_rows in cumulative if n_rows >= limit), 0
    )
    table = (
        words.where(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )
