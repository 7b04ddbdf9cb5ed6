"""Align two tokenizers over a corpus, to transfer embeddings, logits or labels between their vocabularies.

Both tokenizers encode the text with a leading space. Their shared token boundaries (byte offsets) split
the text into *groups*, and every A token in a group is *linked* to every B token in it. The count of an
ID pair is the number of documents in which it is linked, computed by ``spill_counting``.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import column
from panelspark.llm import spill_counting
from panelspark.llm.batches import (
    encode_binary_arrays,
    texts_to_bytes,
    concatenated_ranges,
    lengths_to_offsets,
    split_text_batches,
)
from panelspark.llm.documents import get_id_type
from panelspark.llm.spill_counting import (
    FAN_IN,
    ID_BITS,
    RUN_SCHEMA,
    RUN_ARROW_TYPE,
    SpillBuffer,
)
from panelspark.llm.token_sides import MultiTokenizerEncoder, TokenizerFile
from panelspark.llm.vocabulary import select_texts
from panelspark.runtime import scratch_table

MAX_SPILL_RECORDS = 1 << spill_counting.ROW_BITS - 1
_SLICE_BYTES = 1 << 20
_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")


class _TokenizedSlice(NamedTuple):
    """One tokenizer's ``ids`` for a slice of texts. ``texts`` and ``groups`` hold offsets into ``ids``."""

    ids: np.ndarray
    texts: np.ndarray
    groups: np.ndarray

    def tallies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token ID and occurrence count for each distinct ID in each group."""
        group_indexes = np.repeat(np.arange(len(self.groups) - 1), np.diff(self.groups))
        keys, counts = np.unique(
            group_indexes << ID_BITS | self.ids, return_counts=True
        )
        return keys >> ID_BITS, keys & (1 << ID_BITS) - 1, counts


class _AlignedSlice(NamedTuple):
    """Both tokenizers' output for a slice of texts. ``texts`` holds each text's offset into the groups."""

    a: _TokenizedSlice
    b: _TokenizedSlice
    texts: np.ndarray

    def sizes(self) -> list[np.ndarray]:
        link_offsets = lengths_to_offsets(
            np.diff(self.a.groups) * np.diff(self.b.groups)
        )
        return [
            np.diff(offsets)
            for offsets in (
                self.a.texts,
                self.b.texts,
                self.texts,
                link_offsets[self.texts],
            )
        ]

    def links(
        self, row_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the A ID, B ID, row ID and link count for each distinct pair in each group.

        IDs are deduplicated before pairing. In a long run of one character the tokenizers may share no
        boundary, so the number of links grows quadratically; they are counted rather than materialized.
        """
        (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
            self.a.tallies(),
            self.b.tallies(),
        )
        b_sizes = np.bincount(b_groups)
        a_indexes = np.repeat(np.arange(len(a_ids)), b_sizes[a_groups])
        b_indexes = concatenated_ranges(
            lengths_to_offsets(b_sizes)[a_groups], b_sizes[a_groups]
        )
        a_row_ids = np.repeat(row_ids, np.diff(self.texts))[a_groups]
        return (
            a_ids[a_indexes],
            b_ids[b_indexes],
            a_row_ids[a_indexes],
            a_counts[a_indexes] * b_counts[b_indexes],
        )


def _concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the bytes of ``parts`` between each pair of consecutive offsets."""
    data, starts = texts_to_bytes(parts)
    return encode_binary_arrays(data, starts[offsets])


class _Aligner:
    def __init__(self, a: TokenizerFile, b: TokenizerFile) -> None:
        self.encoder = MultiTokenizerEncoder(a, b)
        self.spellings = [tokenizer.spellings for tokenizer in self.encoder.sides]
        if (vocab_size := max(map(len, self.spellings))) > 1 << ID_BITS:
            raise ValueError(
                f"A tokenizer may have {1 << ID_BITS} ids, not {vocab_size}."
            )
        self.numerals = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in range(vocab_size)
                for separator in ",|;"
            ]
        )

    def _encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each tokenizer's IDs and text offsets. A text gets no IDs unless it round-trips through both."""
        encoded = [
            (ids.values.to_numpy(), ids.offsets.to_numpy())
            for ids in self.encoder.encode(texts)
        ]
        is_valid = pc.binary_length(texts).to_numpy() > 1
        for (ids, offsets), token_bytes in zip(encoded, self.spellings):
            is_valid &= np.asarray(
                pc.equal(
                    _concat_by_offsets(token_bytes.take(ids), offsets),
                    texts.cast(pa.binary()),
                )
            )
        return [
            (
                ids[np.repeat(is_valid, np.diff(text_offsets))],
                lengths_to_offsets(np.diff(text_offsets) * is_valid),
            )
            for ids, text_offsets in encoded
        ]

    def align(self, texts: pa.Array) -> _AlignedSlice:
        encoded = self._encode(texts)
        token_lengths = [
            pc.binary_length(token_bytes).to_numpy() for token_bytes in self.spellings
        ]
        boundaries = [
            lengths_to_offsets(lengths[ids])
            for (ids, _), lengths in zip(encoded, token_lengths)
        ]
        boundary_counts = np.zeros(boundaries[0][-1] + 1, np.uint8)
        for byte_offsets in boundaries:
            boundary_counts[byte_offsets] += 1
        a, b = (
            _TokenizedSlice(
                *encoding, np.flatnonzero(boundary_counts[byte_offsets] == 2)
            )
            for encoding, byte_offsets in zip(encoded, boundaries)
        )
        return _AlignedSlice(a, b, a.groups.searchsorted(a.texts))

    def written(self, aligned: _AlignedSlice) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        a, b, _ = aligned
        string_indexes = np.empty(len(a.ids) + len(b.ids), np.uint32)
        for separator_index, tokens, other_offsets in (
            (1, a, b.groups[:-1]),
            (2, b, a.groups[1:]),
        ):
            entries = tokens.ids * 3
            entries[tokens.groups[1:] - 1] += separator_index
            string_indexes[
                np.arange(len(entries))
                + np.repeat(other_offsets, np.diff(tokens.groups))
            ] = entries
        return pc.ascii_rtrim(
            _concat_by_offsets(
                self.numerals.take(string_indexes), a.texts + b.texts
            ).view(pa.string()),
            ";",
        )


def _spill_batches(
    batches: Iterable[pa.RecordBatch],
    files: tuple[TokenizerFile, TokenizerFile],
    keep: Callable,
    spill_records: int,
) -> Iterator[pa.RecordBatch]:
    """Yield batches whose rows hold either a ``document`` with its row ID or a spilled ``run`` of link records."""

    def build_spill_batch() -> pa.RecordBatch:
        runs = buffer.runs()
        return pa.record_batch(
            {"document": pa.nulls(len(runs), documents.type), "run": runs}
        )

    next_row_id = TaskContext.get().partitionId() << 33
    aligner, buffer = None, SpillBuffer(next_row_id)
    for batch in split_text_batches(batches, _SLICE_BYTES):
        aligner = aligner or _Aligner(*files)
        aligned = aligner.align(batch["text"])
        row_ids = next_row_id + np.arange(len(batch))
        fields = [
            row_ids,
            batch["id"],
            *aligned.sizes(),
            keep(aligner.written(aligned)),
        ]
        documents = pa.StructArray.from_arrays(
            fields, ["row", "id", *_SIZE_COLUMNS, "groups"]
        )
        yield pa.record_batch(
            {"document": documents, "run": pa.nulls(len(batch), RUN_ARROW_TYPE)}
        )
        buffer.add(*aligned.links(row_ids))
        next_row_id += len(batch)
        if max(buffer.size, next_row_id - buffer.first_row) >= spill_records:
            yield build_spill_batch()
            buffer = SpillBuffer(next_row_id)
    if buffer.size:
        yield build_spill_batch()


@dataclass(frozen=True)
class Alignment:
    """A materialized alignment of two tokenizers over a corpus. Its methods query it without re-tokenizing."""

    stored: DataFrame
    id_column: str
    fan_in: int

    def _rows(self, struct_column: str, required_field: str) -> DataFrame:
        return self.stored.select(f"{struct_column}.*").where(
            F.col(required_field).isNotNull()
        )

    def documents(self) -> DataFrame:
        """Return each input row's ID, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups``.

        ``n_best`` is the number of links whose pair has the highest count for its A ID, including
        ties, and ``count_sum`` is the sum of the pair counts over all links. ``groups`` lists the token
        IDs in text order, as in ``a1,a2|b1;a3|b2,b3``.
        """
        totals = spill_counting.compute_row_totals(
            self._rows("run", "radix"), self.fan_in
        )
        joined_df = self._rows("document", "row").join(
            totals.hint("shuffle_hash"), "row", "left"
        )
        total_columns = [
            F.zeroifnull(name).alias(name) for name in ("n_best", "count_sum")
        ]
        return joined_df.select(
            F.col("id").alias(self.id_column), *_SIZE_COLUMNS, *total_columns, "groups"
        )

    def pairs(self) -> DataFrame:
        """Return each linked ``a_id`` and ``b_id`` with ``n_documents``. ``is_best`` marks the top B ID for each A ID."""
        counts = spill_counting.count_token_pairs(
            self._rows("run", "radix"), self.fan_in
        )
        return counts.toDF("a_id", "b_id", "n_documents", "is_best")


def align_tokenizers(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_of_groups: Callable[[pa.Array], pa.Array] = lambda groups: groups,
    spill_records: int = MAX_SPILL_RECORDS,
    fan_in: int = FAN_IN,
) -> Alignment:
    """Encode and align each full text with two tokenizers, each a byte-level ``.json`` or a SentencePiece ``.model``.

    No special tokens are added, and special token strings in the input are treated as plain text. Serialized
    groups are four times the size of the texts, so ``keep_of_groups`` can map each batch of them to other
    strings before they are stored. A task spills after ``spill_records`` records, and each merge combines
    about ``fan_in`` runs; neither setting affects the results.

    A text that is null, empty or altered by either tokenizer has no tokens: all its metrics are 0 and its
    groups are empty. Invalid UTF-8 is first replaced with U+FFFD. Each row is a separate document, even
    if its ID is null or it is a duplicate. Other columns are ignored. Empty input returns no rows.
    """
    if not 1 <= spill_records <= MAX_SPILL_RECORDS or fan_in < 2:
        raise ValueError(
            f"spill_records must be from 1 to {MAX_SPILL_RECORDS}, and fan_in at least 2."
        )
    files = TokenizerFile.read(a_file), TokenizerFile.read(b_file)
    texts = select_texts(docs, text_column, column(id_column)).withColumn(
        "text", F.concat(F.lit(" "), "text")
    )
    size_fields = ", ".join(f"{name} long" for name in _SIZE_COLUMNS)
    schema = f"document struct<row long, id {get_id_type(texts, 'id')}, {size_fields}, groups string>, run struct<{RUN_SCHEMA}>"
    align_partition = partial(
        _spill_batches, files=files, keep=keep_of_groups, spill_records=spill_records
    )
    return Alignment(
        scratch_table(texts.mapInArrow(align_partition, schema)), id_column, fan_in
    )
