"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenizes each partition and materializes every document with its partition-local
offset. Prefix sums of the partition totals then give global offsets, and the second pass splits the
documents at sequence boundaries. No tokens are shuffled, and only the last sequence can be incomplete.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns
from panelspark.llm.batches import (
    encode_binary_arrays,
    concatenated_ranges,
    lengths_to_offsets,
    split_text_batches,
    decode_binary_arrays,
)
from panelspark.llm.documents import get_id_type, text_or_empty
from panelspark.llm.tokenizing import (
    Encoder,
    WordEncoder,
    supports_word_encoding,
    read_vocabulary,
)
from panelspark.runtime import scratch_table, repartition_small_scan

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 8 << 20


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    encoder_type: type[Encoder],
    vocabulary: str,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder, batch_offset = None, 0
    for batch in split_text_batches(batches, _SLICE_BYTES):
        encoder = encoder or encoder_type(vocabulary)
        token_ids, offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "id": batch["id"],
                "partition": np.full(len(batch), TaskContext.get().partitionId()),
                "end": batch_offset + offsets[1:],
                "ids": encode_binary_arrays(token_ids, offsets),
            }
        )
        batch_offset += offsets[-1]


def _compute_partition_offsets(tokenized: DataFrame) -> np.ndarray:
    """Return the global token offset of each partition. Collects one total per partition to the driver."""
    totals = dict(tokenized.groupBy("partition").agg(F.max("end")).collect())
    return lengths_to_offsets(
        [totals.get(partition, 0) for partition in range(max(totals, default=0))]
    )


def _split_at_sequence_boundaries(
    batches: Iterable[pa.RecordBatch], bases: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_ids, offsets = decode_binary_arrays(batch["ids"], TOKEN_ID_DTYPE)
        token_counts = np.diff(offsets)
        doc_ends = bases[batch["partition"].to_numpy()] + batch["end"].to_numpy()
        doc_starts = doc_ends - token_counts
        piece_counts = (doc_ends - 1) // length - doc_starts // length + 1
        doc_indexes = np.repeat(np.arange(len(batch)), piece_counts)
        sequence_ids = concatenated_ranges(doc_starts // length, piece_counts)
        piece_starts = np.maximum(doc_starts[doc_indexes], sequence_ids * length)
        piece_lengths = (
            np.minimum(doc_ends[doc_indexes], (sequence_ids + 1) * length)
            - piece_starts
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(doc_indexes),
                "start": piece_starts - doc_starts[doc_indexes],
                "length": piece_lengths,
                "ids": encode_binary_arrays(
                    token_ids, lengths_to_offsets(piece_lengths)
                ),
                "doc_tokens": token_counts[doc_indexes],
                "sequence_id": sequence_ids,
                "offset": piece_starts - sequence_ids * length,
                "doc_offset": doc_starts[doc_indexes],
            }
        )


def pack_documents(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_length: int = 2048,
    end_id: int = 1,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece (the part of a document within one sequence).

    Each document is encoded as its token ids followed by ``end_id``. A piece has the document id, ``start``
    (its token offset in the document), ``length``, the token ``ids`` as little-endian unsigned 32-bit
    integers, ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and ``doc_offset`` (the
    document's global token offset, which distinguishes rows with the same id). Documents are packed in
    partition order. ``tokenizer_file`` is read on the driver.

    A null or empty text encodes to just ``end_id``, long texts span multiple sequences, and invalid UTF-8
    is replaced with U+FFFD. Every row is packed, even if its id is null or duplicated. Other columns are
    ignored, and empty input produces no rows.
    """
    if sequence_length < 1 or not 0 <= end_id < 2**32:
        raise ValueError(
            "sequence_length must be positive, and end_id an unsigned 32-bit integer."
        )
    vocabulary = read_vocabulary(tokenizer_file)
    id_field_ddl = f"id {get_id_type(docs, id_column)}"
    encoder_type = WordEncoder if supports_word_encoding(vocabulary) else Encoder
    texts = repartition_small_scan(
        docs.select(
            *alias_columns(
                id=column(id_column), text=F.make_valid_utf8(text_or_empty(text_column))
            )
        )
    )
    tokenize = partial(
        _tokenize_batches,
        encoder_type=encoder_type,
        vocabulary=vocabulary,
        end_id=end_id,
    )
    # Materialize so the offsets stay valid even if a retried task would read its rows in a different order.
    tokenized = scratch_table(
        texts.mapInArrow(
            tokenize, f"{id_field_ddl}, partition long, end long, ids binary"
        )
    )
    pieces = tokenized.mapInArrow(
        partial(
            _split_at_sequence_boundaries,
            bases=_compute_partition_offsets(tokenized),
            length=sequence_length,
        ),
        f"""{id_field_ddl}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long,
        doc_offset long""",
    )
    return pieces.withColumnRenamed("id", id_column)


def assemble_sequences(
    pieces: DataFrame,
    *,
    id_column: str = "doc_id",
    sequence_length: int = 2048,
    pad_id: int = 0,
) -> DataFrame:
    """Aggregate ``pack_documents`` output to one row per sequence: ``sequence_id``, ``ids``, ``tokens`` and ``boundaries``.

    ``tokens`` is the token count before padding. A sequence is padded to ``sequence_length`` with ``pad_id``
    unless that count is a power of two. ``boundaries`` lists its pieces in order, for building attention masks.
    """
    boundary = F.struct("offset", "length", column(id_column), "start")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(boundary.alias("boundary"), "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("tokens"),
    )
    pad_length = (
        F.when(F.bit_count("tokens") > 1, sequence_length - F.col("tokens"))
        .otherwise(0)
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences.select(
        "sequence_id",
        F.concat(token_ids, padding).alias("ids"),
        "tokens",
        F.col("pieces.boundary").alias("boundaries"),
    )
