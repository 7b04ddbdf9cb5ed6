"""A class-based bigram language model (Brown et al. 1992), with words clustered by the exchange algorithm.

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

All counts are exact and computed over the whole corpus. Word counts and classes grow with the corpus,
so they stay in distributed tables. Only the most frequent entries are shipped with the tasks, which
keeps hot keys out of every shuffle. The remaining words are looked up with joins.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns
from panelspark.llm.batches import (
    encode_binary_arrays,
    lengths_to_offsets,
    split_batch,
    decode_binary_arrays,
)
from panelspark.llm.documents import get_id_type
from panelspark.llm.vocabulary import (
    count_words,
    collect_top_words,
    lookup_word_indexes,
    build_token_slices,
    select_texts,
    tokenize_batches,
)
from panelspark.llm.word_classes import UnitClasses, Units, cluster_units, witten_bell
from panelspark.llm.word_exchange import exchange_words
from panelspark.operators.skew import lookup_join
from panelspark.runtime import drop_scratch_tables, scratch_table

# Maximum number of rows and columns in the matrix used to compute the initial classes.
MAX_UNITS = 16_384
_TOKENS_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class Lexicon:
    """Lookup data shipped with every task.

    ``frequent`` holds the most frequent words with their ``count`` and ``word_class``, and ``start``
    gives the initial class of any other word.
    """

    start: UnitClasses
    frequent: pa.RecordBatch
    smoothing: float

    def _read_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, words, indexes, offsets in tokenize_batches(batches):
            positions = lookup_word_indexes(words, self.frequent["word"])
            counts, classes = (
                np.append(self.frequent[name], 0)[positions]
                for name in ("count", "word_class")
            )
            codes = np.where(
                positions < 0, 2 * self.start.of(words) + 1, 2 * classes
            ).astype(self.start.code_type)
            sum_per_text = partial(np.add.reduceat, indices=offsets[:-1])
            is_rare = (positions < 0)[indexes]
            n_rare = sum_per_text(is_rare, dtype=np.int64)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": np.diff(offsets) - n_rare,
                    "base_score": sum_per_text(np.log10(counts + 1.0)[indexes]),
                    "score": sum_per_text(np.log10(counts + self.smoothing)[indexes]),
                    "codes": encode_binary_arrays(codes[indexes], offsets),
                    "rare": pa.ListArray.from_arrays(
                        np.int32(lengths_to_offsets(n_rare)),
                        words.take(indexes[is_rare]),
                    ),
                }
            )

    def read(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Tokenize and encode ``texts``, returning one DataFrame of encoded texts and one of their rare words.

        Each text has a unique ``row`` id, sums of log counts, and token ``codes``. Each rare ``word`` has
        its ``row`` and its ``ordinal`` among that row's rare words.

        The sums treat rare words as unknown. A token's code is twice its class, plus one if the token
        is rare and therefore still has the initial class of its suffix.
        """
        schema = f"""id {get_id_type(texts, "id")}, n_tokens long, n_known long, base_score double, score double,
            codes binary, rare array<string>"""
        encoded = texts.mapInArrow(self._read_batches, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
        encoded = scratch_table(encoded)
        return encoded.drop("rare"), encoded.select(
            "row", F.posexplode("rare").alias("ordinal", "word")
        )


def _attach_class_moves(
    encoded: DataFrame, rare_words: DataFrame, moves: DataFrame
) -> DataFrame:
    """Add a ``moves`` column listing the class reassignments of each row's rare words."""
    moved_words = lookup_join(rare_words, moves.drop("count"), ["word"])
    moves_per_row = moved_words.groupBy("row").agg(
        F.collect_list(F.struct("ordinal", "moved_to")).alias("moves")
    )
    return encoded.join(moves_per_row, "row", "left")


def _iter_token_classes(
    codes: pa.Array, moves: pa.Array, code_type: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token classes and the offsets that delimit each text, in chunks of bounded size."""
    texts = pa.record_batch({"codes": codes, "moves": moves})
    for chunk in split_batch(
        texts, np.diff(decode_binary_arrays(codes, code_type)[1]), _TOKENS_PER_CHUNK
    ):
        values, offsets = decode_binary_arrays(chunk["codes"], code_type)
        classes = (values >> 1).astype(np.int64)
        rare_indexes = np.flatnonzero(values & 1)
        row_starts = np.repeat(
            np.searchsorted(rare_indexes, offsets[:-1]),
            chunk["moves"].value_lengths().fill_null(0),
        )
        ordinals, new_classes = (
            field.to_numpy() for field in chunk["moves"].flatten().flatten()
        )
        classes[rare_indexes[row_starts + ordinals]] = new_classes
        yield classes, offsets


def _with_word_class(
    vocabulary: DataFrame, start: UnitClasses, moves: DataFrame
) -> DataFrame:
    @F.arrow_udf("long")
    def initial_class(words: pa.Array) -> pa.Array:
        return pa.array(start.of(words), pa.int64())

    words = lookup_join(vocabulary, moves.drop("count"), ["word"], "left")
    return words.select(
        "word",
        "count",
        F.coalesce("moved_to", initial_class("word")).cast("int").alias("word_class"),
    )


@dataclass(frozen=True)
class ClassBigramModel:
    """A class bigram model trained on ``tokens`` tokens, of which ``types`` are distinct.

    ``vocabulary`` holds each ``word`` with its ``count``, and ``moves`` holds the words reassigned from
    the initial class of their suffix. A class's mass is the total smoothed count of its words.
    """

    vocabulary: DataFrame
    moves: DataFrame
    lexicon: Lexicon
    transitions: np.ndarray
    class_masses: np.ndarray
    tokens: int
    types: int

    def word_classes(self) -> DataFrame:
        """Return the vocabulary with each word's ``word_class``."""
        return _with_word_class(self.vocabulary, self.lexicon.start, self.moves)

    def _with_rare_counts(self, encoded: DataFrame, rare_words: DataFrame) -> DataFrame:
        """Adjust each row's sums for the rare words that are in the vocabulary."""
        deltas = {
            "n_known": F.count("*"),
            "base_score": F.sum(F.log10(F.col("count") + 1)),
            "score": F.sum(F.log10(F.col("count") / self.lexicon.smoothing + 1)),
        }
        # Frequent words never reach this join. AQE handles skew from words that are common only in the scored texts.
        known = rare_words.join(self.vocabulary.hint("shuffle_hash"), "word")
        encoded = encoded.join(
            known.groupBy("row").agg(F.struct(*alias_columns(**deltas)).alias("gain")),
            "row",
            "left",
        )
        return encoded.withColumns(
            {
                name: F.col(name) + F.coalesce(F.col("gain")[name], F.lit(0))
                for name in deltas
            }
        )

    def score(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the id, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` of each input row.

        ``score`` is the log10 probability of the untruncated text, including the end token. ``base_score``
        is the same quantity under an add-one unigram baseline. Both are always finite.
        A null, empty or blank text consists of only the end token. Rows are scored independently, even if
        ids are null or duplicated. Other columns are ignored, and an empty input returns no rows.
        """
        # A class whose words were all reassigned has zero mass, but no token ever transitions into it.
        with np.errstate(invalid="ignore"):
            log_weights = np.log10(self.transitions / self.class_masses)
            code_type = self.lexicon.start.code_type

        @F.arrow_udf("double")
        def class_score(codes: pa.Array, moves: pa.Array) -> pa.Array:
            chunks = _iter_token_classes(codes, moves, code_type)
            sums = [
                np.add.reduceat(log_weights[np.roll(classes, 1), classes], offsets[:-1])
                for classes, offsets in chunks
            ]
            return pa.array(np.concatenate(sums))

        encoded, rare_words = self.lexicon.read(
            select_texts(docs, text_column, column(id_column))
        )
        encoded = self._with_rare_counts(
            _attach_class_moves(encoded, rare_words, self.moves), rare_words
        )
        base_score = F.col("base_score") - F.col("n_tokens") * math.log10(
            self.tokens + self.types + 1
        )
        score_columns = alias_columns(
            base_score=base_score, score=F.col("score") + class_score("codes", "moves")
        )
        scored = encoded.select(
            F.col("id").alias(id_column), "n_tokens", "n_known", *score_columns
        )
        return scored.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )


def _get_frequent_word_classes(
    words: pa.Array, start: UnitClasses, moves: DataFrame
) -> np.ndarray:
    """Return the classes of the most frequent ``words``. Only the top ``len(words)`` moves can apply to them."""
    top_moves = collect_top_words(moves, len(words))
    positions = lookup_word_indexes(words, top_moves["word"])
    return np.where(
        positions < 0, start.of(words), np.append(top_moves["moved_to"], 0)[positions]
    )


def train_class_bigrams(
    docs: DataFrame,
    *,
    text_column: str = "text",
    classes: int = 64,
    single_words: int = 1024,
    ending_groups: int = 2048,
    tolerance: float = 0.01,
    smoothing: float = 0.5,
    frequent_words: int = 200_000,
) -> ClassBigramModel:
    """Train a class bigram model on ``docs``, clustering the words into at most ``classes`` classes.

    The initial clustering treats the ``single_words`` most frequent words individually (ties broken in code
    point order) and buckets the rest into ``ending_groups`` suffix groups. The exchange algorithm then
    iterates over all words, regardless of frequency, until an iteration gains at most ``tolerance`` nats
    per token. ``smoothing`` is added to each word's count, and each group has one unknown word with that
    count, so probabilities sum to 1. The top ``frequent_words`` words are shipped with the tasks and the
    rest are joined; this setting affects performance but not the result.

    Null is treated as an empty text, duplicate rows are all counted, and texts are never truncated.
    Other columns are ignored. An empty input produces a model in which every token is unknown.
    """
    if (
        min(classes, single_words, ending_groups, smoothing) <= 0
        or single_words + ending_groups > MAX_UNITS
    ):
        raise ValueError(
            f"The sizes and smoothing must be positive, with at most {MAX_UNITS} single words and groups."
        )
    corpus = build_token_slices(select_texts(docs, text_column, F.lit(0)))
    vocabulary = scratch_table(count_words(corpus))
    frequent = collect_top_words(vocabulary, max(frequent_words, single_words))
    top_words = frequent["word"].take(np.arange(min(single_words, len(frequent))))
    start = cluster_units(corpus, Units(top_words, ending_groups), classes)
    moves, bigram_counts = exchange_words(corpus, start, tolerance)
    drop_scratch_tables(corpus)

    frequent = frequent.append_column(
        "word_class",
        pa.array(_get_frequent_word_classes(frequent["word"], start, moves)),
    )
    lexicon = Lexicon(start, frequent, smoothing)
    class_sizes = dict(
        _with_word_class(vocabulary, start, moves)
        .groupBy("word_class")
        .count()
        .collect()
    )
    n_unknown = np.bincount(start.assigned[len(top_words) :], minlength=len(start))
    masses = bigram_counts.sum(axis=1) + smoothing * (
        n_unknown + [class_sizes.get(i, 0) for i in range(len(start))]
    )
    transitions = witten_bell(bigram_counts, masses / masses.sum())
    return ClassBigramModel(
        vocabulary,
        moves,
        lexicon,
        transitions,
        masses,
        int(bigram_counts.sum()),
        sum(class_sizes.values()),
    )
