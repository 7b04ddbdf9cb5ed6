"""Pipeline from raw documents to training sequences: language filtering, exact and near deduplication, mixing, packing.

Each stage takes the Spark session, the output of the previous stage, and the data directory. All
but the last preserve the input schema, including extra columns. Any column may be null, texts are
never truncated for processing, and an empty input produces an empty output.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import exact_dedup, language_id, mixing, packing, simhash
from panelspark.llm.documents import read_corpus
from panelspark.llm.jobs import SOURCE_WEIGHTS
from panelspark.sources.outputs import OutputFolder
from panelspark.sources.tables import table_path

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and filter out the documents it rejects.

    Texts with no letters, including null and empty ones, are dropped. Unlabelled documents are classified
    like any other, and duplicate rows get the same result. If there is no usable training data, the
    stage logs a warning and keeps every text that contains a letter.
    """
    model = language_id.train_language_identifier(docs)
    if model.knows_a_language:
        return model.accepted(docs)
    log.warning(
        "No document has both a letter and a label in lang, so none is rejected for its language."
    )
    return docs.where(F.col("text").rlike(r"\p{L}"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null, empty and blank texts form one group, null ids sort last, and duplicate rows collapse to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster of SimHash fingerprints.

    Texts with no words have fingerprint 0, null ids sort last, and duplicate rows collapse to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to match the target source weights, preserving the total word count.

    A document appears zero to three times under its original id and may be cut at a block boundary, so
    ``n_chars`` is recomputed from the text. Documents with no words are never sampled, duplicate rows
    count as one document, and null is treated as a separate source.
    """
    mixed_df = mixing.mix_sources(docs, SOURCE_WEIGHTS).passages()
    length_columns = {
        name: F.length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return mixed_df.withColumns(length_columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences and return the segments with their ids."""
    return packing.pack_documents(docs, sequence_length=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed segments.

    Each stage is checkpointed as Parquet under ``output_dir`` and read back for the next. A rerun with
    the same directory resumes after the last fully written stage, and fails if the ``documents`` files
    have changed in the meantime.
    """
    docs = read_corpus(spark, sf_dir)
    output = OutputFolder.resumable(
        spark, output_dir, [table_path(sf_dir, "documents")]
    )
    for name, stage in STAGES:
        docs = output.write_missing(**{name: partial(stage, spark, docs, sf_dir)})[name]
    return docs
