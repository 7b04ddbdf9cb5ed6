"""Encode batches of texts as token IDs using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelspark.llm.batches import texts_to_bytes, lengths_to_offsets, split_batch

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_WORD_CACHE_SIZE = 1 << 20
_WORDS_PER_TEXT = 256
_BYTES_PER_CALL = 1 << 16
# Bytes that can start UTF-8 whitespace: ASCII control characters, space, and the lead bytes of Unicode spaces.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level BPE file in ``TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


def supports_word_encoding(vocabulary: str) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, whose tokens never cross a word boundary."""
    config = json.loads(vocabulary)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    has_plain_added_tokens = all(
        token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    is_plain_bpe = model.get("type") == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    return is_byte_level and is_plain_bpe and has_plain_added_tokens and not alters_text


def _split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = np.append(starts, len(data))
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the spaces that are followed by non-whitespace in the same text."""
    is_non_whitespace = np.ones(256, bool)
    is_non_whitespace[list(_WHITESPACE_LEAD_BYTES)] = False
    is_word_start = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start[space_positions] = is_non_whitespace[data[space_positions + 1]]
    is_word_start[offsets[1:] - 1] = False
    return is_word_start


class Encoder:
    """Encodes full texts without adding special tokens, truncating or padding."""

    def __init__(self, vocabulary: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        ids = []
        for chunk in split_batch(
            texts, pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            encodings = self.tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            ids += [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class WordEncoder(Encoder):
    """Encodes each distinct word once. Produces the same IDs as ``Encoder`` if ``supports_word_encoding`` is true."""

    def __init__(self, vocabulary: str) -> None:
        super().__init__(vocabulary)
        token_to_id = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
        self.token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self.words = pa.array([], pa.large_string())
        self.word_ids = pa.array([], pa.large_list(pa.uint32()))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the IDs by word using the tokens' byte lengths."""
        data, offsets = texts_to_bytes(words)
        can_append = _word_starts(data, offsets)[offsets[:-1]]
        can_append[::_WORDS_PER_TEXT] = False
        ids, _ = super().encode(_split_at_offsets(data, offsets[:-1][~can_append]))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets), ids
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        indexes = (
            pc.index_in(distinct_words, self.words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = distinct_words.filter(indexes < 0)
        indexes[indexes < 0] = len(self.words) + np.arange(len(uncached_words))
        word_ids = pa.concat_arrays([self.word_ids, self._encode_words(uncached_words)])
        if len(self.words) < _WORD_CACHE_SIZE:
            self.words, self.word_ids = (
                pa.concat_arrays([self.words, uncached_words]),
                word_ids,
            )
        return word_ids.take(indexes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = texts_to_bytes(texts)
        is_word_start = _word_starts(data, offsets)
        is_word_start[offsets] = True
        starts = np.flatnonzero(is_word_start[:-1])
        words = _split_at_offsets(data, starts).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(starts, offsets)],
        )
