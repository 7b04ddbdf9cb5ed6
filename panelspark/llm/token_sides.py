"""Tokenizer wrappers for alignment: encode batches of texts and map each token ID to its bytes.

Every input text must start with a space.
"""

import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from panelspark.llm.batches import encode_binary_arrays, texts_to_bytes
from panelspark.llm.tokenizing import WordEncoder, supports_word_encoding
from panelspark.llm.vocabulary import lookup_word_indexes

_ID_LIST_TYPE = pa.large_list(pa.uint32())
_WORD_CACHE_SIZE = 1 << 19
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def _build_char_to_byte_map() -> dict[int, int]:
    """Invert the byte-level BPE mapping, which encodes space and non-printable bytes as code points from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return dict(enumerate(remapped_bytes, start=0x100))


class ByteLevelTokenizer(WordEncoder):
    """A byte-level BPE tokenizer that treats special token strings as plain text."""

    def __init__(self, content: bytes) -> None:
        if not supports_word_encoding(content.decode()):
            raise ValueError(
                "A .json tokenizer must be plain byte-level BPE, or its tokens do not spell the text."
            )
        super().__init__(content.decode())
        self.tokenizer.encode_special_tokens = True
        tokens = map(self.tokenizer.id_to_token, range(len(self.token_bytes)))
        char_to_byte = _build_char_to_byte_map()
        self.spellings = pa.array(
            [
                (token or "").translate(char_to_byte).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        return self._encode_words(words)


class SentencePieceTokenizer:
    """A SentencePiece tokenizer. If the model adds a dummy prefix space, it replaces the text's leading space."""

    def __init__(self, content: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=content)
        decoded_pieces = [
            self._spelling(token_id) for token_id in range(self.model.get_piece_size())
        ]
        if any(re.search(rb"[^ ] ", piece) for piece in decoded_pieces):
            raise ValueError(
                "The pieces of a .model tokenizer must not reach across the space before a word."
            )
        self.spellings = pa.array(decoded_pieces)
        self.added_spaces = "".join(self.model.encode("a", out_type=str)).count(
            _SPACE_MARK
        )

    def _spelling(self, token_id: int) -> bytes:
        piece = self.model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if self.model.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        stripped_words = [word[self.added_spaces :] for word in words.to_pylist()]
        return pa.array(self.model.encode(stripped_words, num_threads=1), _ID_LIST_TYPE)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file. It is serialized with each task, so executors need no access to the file."""

    kind: type[ByteLevelTokenizer] | type[SentencePieceTokenizer]
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        classes_by_suffix = {
            ".json": ByteLevelTokenizer,
            ".model": SentencePieceTokenizer,
        }
        if Path(path).suffix not in classes_by_suffix:
            raise ValueError(
                f"{path} is neither a .json file of tokenizers nor a .model file of SentencePiece."
            )
        return cls(classes_by_suffix[Path(path).suffix], Path(path).read_bytes())

    def open(self) -> ByteLevelTokenizer | SentencePieceTokenizer:
        return self.kind(self.content)


def _word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where every tokenizer splits: text boundaries and single spaces between visible characters.

    Bytes that could be part of other whitespace or the space marker count as invisible, which only makes words longer.
    """
    may_precede = np.arange(256) > ord(" ")
    may_follow = np.arange(256) > ord(" ")
    may_precede[_SPACE_MARK.encode()[-1]] = False
    may_follow[[space.encode()[0] for space in "\u00a0\u1680\u2000\u3000"]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_positions] = (
        may_precede[data[space_positions - 1]] & may_follow[data[space_positions + 1]]
    )
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class MultiTokenizerEncoder:
    """Encodes full texts with several tokenizers, using a bounded cache to avoid re-encoding repeated words."""

    def __init__(self, *files: TokenizerFile) -> None:
        self.sides = [file.open() for file in files]
        self.words = pa.array([], pa.string())
        self.word_ids = [pa.array([], _ID_LIST_TYPE) for _ in files]

    def _look_up(self, distinct_words: pa.Array) -> list[pa.Array]:
        indexes = lookup_word_indexes(distinct_words, self.words).copy()
        uncached_words = distinct_words.filter(indexes < 0)
        indexes[indexes < 0] = len(self.words) + np.arange(len(uncached_words))
        word_ids = [
            pa.concat_arrays([cached_ids, tokenizer.encode_words(uncached_words)])
            for cached_ids, tokenizer in zip(self.word_ids, self.sides)
        ]
        if len(self.words) < _WORD_CACHE_SIZE:
            self.words, self.word_ids = (
                pa.concat_arrays([self.words, uncached_words]),
                word_ids,
            )
        return [ids.take(indexes) for ids in word_ids]

    def encode(self, texts: pa.Array) -> list[pa.LargeListArray]:
        """Return one array per tokenizer, holding the token IDs of each text."""
        data, offsets = texts_to_bytes(texts)
        word_offsets = _word_offsets(data, offsets)
        words = (
            encode_binary_arrays(data, word_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        ids_by_word = [
            ids.take(words.indices) for ids in self._look_up(words.dictionary)
        ]
        first_word_indexes = word_offsets.searchsorted(offsets)
        return [
            pa.LargeListArray.from_arrays(
                ids.offsets.take(first_word_indexes), ids.values
            )
            for ids in ids_by_word
        ]
