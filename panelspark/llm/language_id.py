"""Language identification using a linear softmax over averaged embeddings of hashed subwords (Joulin et al. 2017).

The classifier is trained by stochastic gradient descent on a bounded sample of passages. Its
probabilities and its unknown-language threshold are calibrated by cross-fitting: every labelled
document is scored by a model that was trained in the same way without that document's fold.
Predictions always use the full text.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns
from panelspark.llm.documents import nest_row, text_or_empty, unnest_row
from panelspark.llm.vocabulary import lookup_word_indexes
from panelspark.runtime import repartition_small_scan

UNDETERMINED = "und"
# The output layer has one column per language. Training raises an error if there are more labels than this.
MAX_LANGUAGES = 5_000
LONGEST_SUBWORD = 4
BUCKET_BITS = 16
DIMENSIONS = 16
PASSAGE_BYTES = 192
_NUM_FOLDS = 2
_CHARACTERS_AT_ONCE = 1 << 16
_FAMILIARITY_BINS = 200
_RESULT_COLUMNS = ("lang_pred", "score", "familiarity", "rejected")
# Logits are scaled by (subwords / 100) ** power / temperature. Calibration runs a grid search over these pairs.
_POWERS, _TEMPERATURES = map(
    np.ravel, np.meshgrid([0.0, 0.25, 0.5], np.geomspace(0.5, 32, 25))
)


def _normalize_code_points(text: bytes) -> np.ndarray:
    """Return the code points of the lowercased words, with a single 0 before, between and after the words."""
    characters = np.frombuffer(
        f" {text.decode(errors='ignore').lower()} ".encode("utf-32-le"), "<U1"
    )
    is_letter = np.strings.isalpha(characters)
    return (characters.view("<u4") * is_letter)[
        is_letter | np.append(True, is_letter[:-1])
    ]


def hash_subwords(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each word's character n-grams, including word boundaries, in bounded chunks."""
    code_points = _normalize_code_points(text)
    for start in range(0, len(code_points) - 1, _CHARACTERS_AT_ONCE):
        chunk = code_points[start : start + _CHARACTERS_AT_ONCE + LONGEST_SUBWORD - 1]
        is_letter = chunk > 0
        hashes = np.ones(len(chunk), np.uint32)
        buckets = []
        for offset in range(LONGEST_SUBWORD):
            shifted = chunk[offset : offset + _CHARACTERS_AT_ONCE]
            count = len(shifted)
            hashes = (hashes[:count] ^ shifted) * np.uint32(0x9E3779B1)
            if offset < 2:
                within_word = is_letter[:count] | (offset == 1)
            else:
                within_word = (
                    within_word[:count] & is_letter[offset - 1 : offset - 1 + count]
                )
            buckets.append(hashes[within_word])
        yield (np.concatenate(buckets) >> 32 - BUCKET_BITS).astype(np.intp)


def _bag_of_subwords(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's subword buckets and their counts. Long texts are aggregated by bucket to bound the size."""
    if len(text) < _CHARACTERS_AT_ONCE:
        ids = np.concatenate([np.empty(0, np.intp), *hash_subwords(text)])
        return ids, np.ones(len(ids), np.float32)
    bucket_counts = np.zeros(1 << BUCKET_BITS)
    for ids in hash_subwords(text):
        bucket_counts += np.bincount(ids, minlength=len(bucket_counts))
    return np.flatnonzero(bucket_counts), bucket_counts[bucket_counts > 0]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _scale_logits(
    logits: np.ndarray, counts: np.ndarray, power: float, temperature: float
) -> np.ndarray:
    """Scale logits by temperature and subword count, since averaging discards how much evidence a text contains."""
    return logits * (counts[:, None] / 100) ** power / temperature


@dataclass(frozen=True)
class Classifier:
    """Model parameters shipped to every task.

    ``seen`` flags the buckets observed for each language during training. ``calibrated_on`` is the
    number of documents used to fit the logit scaling and the familiarity threshold.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    power: float = 0.0
    temperature: float = 1.0
    min_familiarity: float = 0.0
    calibrated_on: int = 0

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, subword count and familiarity (fraction of subwords seen in the top language)."""
        logits = np.zeros((len(texts), len(self.languages)))
        counts = np.zeros(len(texts))
        seen_counts = np.zeros(len(texts))
        for row, text in enumerate(texts):
            ids, frequencies = _bag_of_subwords(text.as_py())
            if len(ids):
                counts[row] = frequencies.sum()
                logits[row] = (
                    frequencies
                    @ self.embeddings.take(ids, axis=0)
                    @ self.weights
                    / counts[row]
                )
                seen_counts[row] = frequencies @ self.seen[logits[row].argmax()].take(
                    ids
                )
        return logits, counts, seen_counts / np.maximum(counts, 1)

    def verdicts(self, texts: pa.Array, min_score: float) -> pa.Array:
        logits, counts, familiarity = self.evidence(texts)
        scores = np.exp(
            _log_softmax(
                _scale_logits(logits, counts, self.power, self.temperature)
            ).max(axis=1)
        )
        is_scorable = (counts > 0) & self.seen.any()
        rejected = (
            ~is_scorable | (scores < min_score) | (familiarity < self.min_familiarity)
        )
        predictions = np.where(
            is_scorable, np.array(self.languages)[logits.argmax(axis=1)], UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [predictions, scores * is_scorable, familiarity, rejected], _RESULT_COLUMNS
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model returned by ``train_language_identifier``. Its size does not depend on the corpus size."""

    classifier: Classifier

    @property
    def knows_a_language(self) -> bool:
        return bool(self.classifier.seen.any())

    def _judged(self, docs: DataFrame, text_column: str, min_score: float) -> DataFrame:
        classifier = self.classifier

        @F.arrow_udf(
            "lang_pred string, score double, familiarity double, rejected boolean"
        )
        def identify(texts: pa.Array) -> pa.Array:
            return classifier.verdicts(texts, min_score)

        nested_df = nest_row(
            repartition_small_scan(docs), text=text_or_empty(text_column).cast("binary")
        )
        # The UDF is deterministic. Marking it nondeterministic stops filter pushdown from evaluating it twice.
        return nested_df.withColumn("verdict", identify.asNondeterministic()("text"))

    def predict(
        self, docs: DataFrame, *, text_column: str = "text", min_score: float = 0.65
    ) -> DataFrame:
        """Add ``lang_pred``, its calibrated probability ``score``, ``familiarity`` and ``rejected`` to ``docs``.

        A text is rejected if its score is below ``min_score``, or if too few of its subwords were seen
        in training for it to be in a known language. Rejected texts still get the most likely language.
        A text that is null or has no letters is labelled ``und``, with score 0, and rejected.

        Only the text column is used, without truncation. Ties go to the first language in code point order.
        Each row is scored independently, including duplicates, and the four output columns replace
        existing columns of the same names. Empty input returns no rows.
        """
        return unnest_row(
            self._judged(docs, text_column, min_score),
            {name: F.col("verdict")[name] for name in _RESULT_COLUMNS},
        )

    def accepted(
        self, docs: DataFrame, *, text_column: str = "text", min_score: float = 0.65
    ) -> DataFrame:
        """Return the rows that ``predict`` does not reject, with only their original columns."""
        return unnest_row(
            self._judged(docs, text_column, min_score).where("NOT verdict.rejected"), {}
        )


def _sample_passages(
    labelled_df: DataFrame, sizes: dict[str, int], limit: int, seed: int
) -> list[Row]:
    """Sample up to ``limit`` passages from anywhere in the texts, balanced across languages where possible."""
    bytes_per_language = limit * PASSAGE_BYTES / len(sizes)
    rates = F.map_from_arrays(
        F.lit(list(sizes)),
        F.lit([bytes_per_language / size for size in sizes.values()]),
    )
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(PASSAGE_BYTES))

    def sample_key(start):
        return (F.xxhash64(F.lit(seed), "digest", start) / 2.0**64 + 0.5) / rates[
            F.col("language")
        ]

    sampled_df = labelled_df.select(
        "*",
        F.explode(F.filter(starts, lambda start: sample_key(start) < 1)).alias("start"),
    )
    passage = F.substring("text", F.col("start"), F.lit(PASSAGE_BYTES))
    passages = sampled_df.select(
        sample_key(F.col("start")).alias("draw"),
        "language",
        passage.alias("passage"),
        "fold",
    )
    return passages.orderBy(*passages.columns).limit(limit).collect()


def _descend(
    passages: Sequence[tuple[str, bytes]], steps: int, learning_rate: float, seed: int
) -> Classifier:
    """Train with SGD on cross-entropy loss, one passage per step, decaying the learning rate linearly to zero."""
    examples = [
        (lang, *np.unique(ids, return_counts=True))
        for lang, text in passages
        for ids in hash_subwords(text)
    ]
    languages = tuple(sorted({lang for lang, _, _ in examples})) or (UNDETERMINED,)
    examples = [
        (languages.index(lang), ids, np.float32(counts / counts.sum()))
        for lang, ids, counts in examples
    ]
    rng = np.random.default_rng(seed)
    # Initialize embeddings to zero so that subwords unseen in training do not favour any language.
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.standard_normal((DIMENSIONS, len(languages)), np.float32)
    seen = np.zeros((len(languages), len(embeddings)), bool)
    for label, ids, _ in examples:
        seen[label, ids] = True
    for step, example_index in enumerate(
        rng.integers(len(examples), size=steps) if examples else ()
    ):
        label, ids, frequencies = examples[example_index]
        vectors = embeddings.take(ids, axis=0)
        hidden = frequencies @ vectors
        error = np.exp(_log_softmax(hidden @ weights))
        error[label] -= 1
        error *= learning_rate * (1 - step / steps)
        embeddings[ids] = vectors - frequencies[:, None] * (weights @ error)
        weights -= hidden[:, None] * error
    return Classifier(languages, embeddings, weights, seen)


def _compute_calibration_stats(model: Classifier, rows: pa.RecordBatch) -> np.ndarray:
    """Return two loss sums per candidate scaling and a familiarity histogram, for rows in the model's languages."""
    labels = lookup_word_indexes(rows["language"], pa.array(model.languages))
    logits, counts, familiarity = model.evidence(rows["text"])
    is_scorable = (counts > 0) & (labels >= 0) & model.seen.any()
    logits, labels, familiarity, counts = (
        values[is_scorable] for values in (logits, labels, familiarity, counts)
    )
    losses = (
        -_log_softmax(_scale_logits(logits, counts, *candidate))
        for candidate in zip(_POWERS, _TEMPERATURES)
    )
    sums = np.array(
        [
            (loss[np.arange(len(labels)), labels].sum(), loss.mean(axis=1).sum())
            for loss in losses
        ]
    )
    return np.concatenate(
        [*sums.T, np.histogram(familiarity, _FAMILIARITY_BINS, (0, 1))[0]]
    )


def _compute_calibration_batches(
    batches: Iterable[pa.RecordBatch], models: Sequence[Classifier]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folds = batch["fold"].to_numpy()
        values = sum(
            _compute_calibration_stats(model, batch.filter(folds == fold))
            for fold, model in enumerate(models)
        )
        yield pa.record_batch({"cell": np.arange(len(values)), "value": values})


def _calibrate(
    model: Classifier, fold_models: Sequence[Classifier], labelled_df: DataFrame
) -> Classifier:
    """Select the scaling that minimizes loss against smoothed labels (Platt 1999) and set the familiarity threshold.

    The threshold is half the 1st percentile of document familiarity, to allow for other topics and spellings.
    """
    input_df = repartition_small_scan(labelled_df.select("language", "fold", "text"))
    stats_df = input_df.mapInArrow(
        partial(_compute_calibration_batches, models=fold_models),
        "cell long, value double",
    )
    totals = np.array(
        [value for _, value in sorted(stats_df.groupBy("cell").sum("value").collect())]
    )
    true_loss, mean_loss, histogram = np.split(totals, [len(_POWERS), 2 * len(_POWERS)])
    if not (num_docs := histogram.sum()):
        return model
    best_index = np.argmin((num_docs + 1) * true_loss + mean_loss)
    first_percentile = (
        np.searchsorted(histogram.cumsum(), 0.01 * num_docs, side="right")
        / _FAMILIARITY_BINS
    )
    scaled_model = replace(
        model, power=_POWERS[best_index], temperature=_TEMPERATURES[best_index]
    )
    return replace(
        scaled_model,
        min_familiarity=float(first_percentile / 2),
        calibrated_on=int(num_docs),
    )


def train_language_identifier(
    docs: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    sample_passages: int = 8_000,
    steps: int = 24_000,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a language identifier using only the texts and labels of ``docs``.

    SGD runs for ``steps`` steps on at most ``sample_passages`` passages of ``PASSAGE_BYTES`` bytes;
    increase both as the number of languages grows. The model depends on the rows and the seed, not on
    row order. Rows with no label or no letters provide no training examples, duplicate rows count once per
    occurrence, and identical texts share a fold. Without usable training data, the model predicts ``und`` for
    every text. If no language has a text in both folds, the model is uncalibrated and ``calibrated_on`` is 0.
    """
    if sample_passages < 1 or steps < 1 or learning_rate <= 0:
        raise ValueError("sample_passages, steps and learning_rate must be positive.")
    inputs = alias_columns(
        language=column(language_column).cast("string"),
        text=text_or_empty(text_column).cast("binary"),
    )
    labelled_df = docs.select(*inputs).where(
        F.col("language").isNotNull() & (F.length("text") > 0)
    )
    # Wrapping the digest in a generator makes Spark compute it once per text instead of once per passage.
    labelled_df = labelled_df.select(
        "*", F.explode(F.array(F.xxhash64("text"))).alias("digest")
    )
    labelled_df = labelled_df.withColumn("fold", F.pmod("digest", F.lit(_NUM_FOLDS)))
    sizes = dict(
        labelled_df.groupBy("language")
        .agg(F.sum(F.length("text")))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} has over {MAX_LANGUAGES} values, which cannot all be languages."
        )
    sample = (
        _sample_passages(labelled_df, sizes, sample_passages, seed) if sizes else []
    )

    def train(held_out_fold: int | None) -> Classifier:
        passages = [
            (row.language, bytes(row.passage))
            for row in sample
            if row.fold != held_out_fold
        ]
        return _descend(passages, steps, learning_rate, seed)

    return LanguageIdentifier(
        _calibrate(train(None), list(map(train, range(_NUM_FOLDS))), labelled_df)
    )
