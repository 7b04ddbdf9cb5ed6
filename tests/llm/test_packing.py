import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelspark.llm import jobs
from panelspark.llm.packing import assemble_sequences, pack_documents
from panelspark.llm.tokenizing import (
    WordEncoder,
    supports_word_encoding,
    read_vocabulary,
)
from tests.llm.support import (
    documents,
    random_text,
    collect_dicts,
    with_clashing_columns,
)
from tests.support.frames import physical_plan

FRAGMENTS = [
    *"   \n\t\r\x00\x1c\x85\xa0\u2003\u3000aé1.!'«日😀",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_encoder():
    assert supports_word_encoding(read_vocabulary())
    return WordEncoder(read_vocabulary())


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_word_encoder_matches_full_text_tokenization(encode, word_encoder, texts):
    ids, offsets = word_encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(encode, texts))


def test_job_packs_every_token_exactly_once_without_gaps(
    spark, corpus_dir, corpus, encode
):
    expected = {row["doc_id"]: [*encode(row["text"]), 1] for row in corpus}
    pieces_df = jobs.packed_pieces(spark, corpus_dir)
    position = 0
    packed_token_counts = defaultdict(int)
    for piece in sorted(
        collect_dicts(pieces_df),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    ):
        ids, start, length = expected[piece["doc_id"]], piece["start"], piece["length"]
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 2048)
        assert 0 < length <= 2048 - piece["offset"]
        assert start == packed_token_counts[piece["doc_id"]] and piece[
            "doc_tokens"
        ] == len(ids)
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(ids[start : start + length], "<u4").tobytes()
        )
        position += length
        packed_token_counts[piece["doc_id"]] += length
    assert packed_token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert "Exchange" not in physical_plan(pieces_df)


def test_edge_case_rows_round_trip_through_sequences(spark, encode):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, random_text(1, 30_000)),
    ]
    pieces_df = pack_documents(
        with_clashing_columns(documents(spark, rows), "ids"),
        sequence_length=1000,
        end_id=60_000,
    )
    sequences = collect_dicts(
        assemble_sequences(pieces_df, sequence_length=1000, pad_id=70_000)
    )
    token_stream = [
        token
        for sequence in sequences
        for token in decode_token_ids(sequence["ids"])[: sequence["tokens"]]
    ]
    doc_spans = {
        (piece["doc_offset"], piece["doc_tokens"]) for piece in collect_dicts(pieces_df)
    }
    assert sorted(
        token_stream[offset : offset + length] for offset, length in doc_spans
    ) == sorted([*encode(text), 60_000] for _, text in rows)
    assert all(
        sum(segment["length"] for segment in sequence["boundaries"]) == 1000
        for sequence in sequences[:-1]
    )
    assert pack_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("empty_texts", "last"), [(11, [1, 1, 1, 9, 9, 9, 9, 9]), (12, [1, 1, 1, 1])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, empty_texts, last
):
    pieces_df = pack_documents(
        documents(spark, enumerate([""] * empty_texts)), sequence_length=8
    )
    sequences = collect_dicts(
        assemble_sequences(pieces_df, sequence_length=8, pad_id=9)
    )
    assert [decode_token_ids(sequence["ids"]) for sequence in sequences] == [
        [1] * 8,
        last,
    ]


def test_falls_back_to_full_text_tokenization_when_word_encoding_is_unsupported(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    text = "Some  WORDS, in two\nlines"
    assert not supports_word_encoding(read_vocabulary(path))
    [piece] = collect_dicts(
        pack_documents(documents(spark, [(1, text)]), tokenizer_file=path)
    )
    assert decode_token_ids(piece["ids"]) == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        1,
    ]
