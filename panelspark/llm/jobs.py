"""Jobs that run the corpus operators on the ``documents``, ``embeddings`` and ``pages`` tables of a data directory."""

import hashlib
import os
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import (
    class_lm,
    exact_dedup,
    fingerprints,
    language_id,
    line_dedup,
    mixing,
    neighbours,
    packing,
    periodic_runs,
    simhash,
    surrogates,
    token_alignment,
    url_filter,
)
from panelspark.llm.documents import read_corpus
from panelspark.llm.url_filter import ALLOW, BLOCK, Rule
from panelspark.runtime import repartition_small_scan

SOURCE_WEIGHTS = (5, 2, 1)
SITE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_SECRET_CONF_KEY = "spark.panelspark.surrogate.secret"
# DuckDB SQL equivalent of ``exact_duplicates``.
EXACT_DUPLICATES_SQL = (
    Path(__file__).parent / "sql" / "exact_duplicates.sql"
).read_text(encoding="utf-8")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the document id hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Mapping[str, float] | Sequence[float] = SOURCE_WEIGHTS,
    share: float = 1.0,
    max_passes: float = 3.0,
) -> DataFrame:
    """Mix the sources to target weights and report the number of words used from each document."""
    return mixing.mix_sources(
        read_corpus(spark, data_dir), weights, share=share, max_passes=max_passes
    ).usage()


def mixture_layout(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Mapping[str, float] | Sequence[float] = SOURCE_WEIGHTS,
    share: float = 1.0,
    max_passes: float = 3.0,
) -> DataFrame:
    """List the document spans assigned to each shard and slot of the mixture, for use by a data loader."""
    return mixing.mix_sources(
        read_corpus(spark, data_dir), weights, share=share, max_passes=max_passes
    ).pieces()


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in every document with consistent surrogates.

    The key is read from ``spark.panelspark.surrogate.secret``. If unset, it defaults to a digest of all
    original texts: reruns are still reproducible, but any change to the corpus changes all surrogates.
    """
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    digest = [
        F.sum(F.xxhash64(F.lit(seed), "text").cast("decimal(20,0)"))
        for seed in range(2)
    ]
    key = spark.conf.get(SURROGATE_SECRET_CONF_KEY, None) or " ".join(
        map(str, docs.agg(*digest).first())
    )
    return surrogates.replace_entities(docs, key)


def language_predictions(
    spark: SparkSession, data_dir: str, *, min_score: float = 0.65
) -> DataFrame:
    """Predict the language of every document, holding out one third of the corpus from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_in_fold(1, 3)
    model = language_id.train_language_identifier(docs.where(~held_out))
    predictions = model.predict(
        docs.select("doc_id", held_out.alias("held_out"), "text"), min_score=min_score
    )
    return predictions.drop("text")


def simhash_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Compute the SimHash fingerprint and near-duplicate group of every document."""
    docs = read_corpus(spark, data_dir)
    groups = simhash.find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, *, window_lines: int = 3
) -> DataFrame:
    """Remove runs of lines that occurred earlier in the corpus from every document."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, window_lines=window_lines)


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    sequence_length: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences and list the pieces with a checksum of their token ids."""
    docs = read_corpus(spark, data_dir)
    pieces = packing.pack_documents(
        docs, sequence_length=sequence_length, tokenizer_file=tokenizer_file
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    sequence_length: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack all documents and return one row per training sequence, with its token ids and document boundaries."""
    docs = read_corpus(spark, data_dir)
    pieces = packing.pack_documents(
        docs, sequence_length=sequence_length, tokenizer_file=tokenizer_file
    )
    return packing.assemble_sequences(pieces, sequence_length=sequence_length)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is a multiple of ``query_every``."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % query_every == 0), k
    )


def neighbour_recall(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Measure the recall of the nearest-neighbour search against a brute-force search."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % query_every == 0)
    return neighbours.recall(
        neighbours.find_nearest_neighbours(vectors, queries, k), vectors, queries, k
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Rule] = SITE_RULES,
    soft_hits: int = 2,
) -> DataFrame:
    """Allow or block every page based on the site rules, falling back to the terms in its URL."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(
        pages, rules, url_filter.build_term_weights(soft_hits=soft_hits)
    ).drop("url")


def class_bigram_scores(
    spark: SparkSession, data_dir: str, *, classes: int = 64
) -> DataFrame:
    """Score every document with a class-based bigram model, holding out one seventh of the corpus from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_in_fold(2, 7)
    model = class_lm.train_class_bigrams(docs.where(~held_out), classes=classes)
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace and identify the one to keep from each group."""
    return exact_dedup.find_duplicate_groups(read_corpus(spark, data_dir))


def _resolve_tokenizer_paths(
    directory: str | None, filenames: Sequence[str]
) -> list[str]:
    return [
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
        for filename in filenames
    ]


def _sha256_unless_empty(texts: pa.Array) -> pa.Array:
    contents = texts.cast(pa.binary()).to_pylist()
    return pa.array(
        [
            hashlib.sha256(content).hexdigest() if content else ""
            for content in contents
        ],
        pa.string(),
    )


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    tokenizers: Sequence[str] = ALIGNED_TOKENIZERS,
) -> DataFrame:
    """Align two tokenizers on every document and report how common its token links are, with a digest of its groups."""
    docs = read_corpus(spark, data_dir)
    paths = _resolve_tokenizer_paths(tokenizer_dir, tokenizers)
    alignment = token_alignment.align_tokenizers(
        docs, *paths, keep_of_groups=_sha256_unless_empty
    )
    return alignment.documents().withColumnRenamed("groups", "groups_sha256")


def token_translations(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    tokenizers: Sequence[str] = ALIGNED_TOKENIZERS,
) -> DataFrame:
    """Count documents per aligned pair of token ids from two tokenizers and flag each id's most frequent matches."""
    docs = read_corpus(spark, data_dir)
    paths = _resolve_tokenizer_paths(tokenizer_dir, tokenizers)
    return token_alignment.align_tokenizers(
        docs, *paths, keep_of_groups=_sha256_unless_empty
    ).pairs()


def collapsed_repetitions(
    spark: SparkSession, data_dir: str, *, min_length: int = 12
) -> DataFrame:
    """List the periodic word runs in every document and return its text with each run collapsed to one period."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return periodic_runs.find_periodic_runs(docs, min_length=min_length).drop("text")


def document_fingerprints(
    spark: SparkSession, data_dir: str, *, size: int = 64
) -> DataFrame:
    """Compute a fingerprint of every document for exact matching and similarity estimation."""
    docs = repartition_small_scan(read_corpus(spark, data_dir).select("doc_id", "text"))
    return fingerprints.fingerprint_documents(docs, size=size).drop("text")
