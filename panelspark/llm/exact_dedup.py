"""Exact deduplication by deterministic block labeling (Karp, Miller and Rosenberg 1972).

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer
label. Adjacent labels are then paired and relabeled repeatedly until each text has a single label.
Bytes and integers are compared rather than hashes, so two texts share a content id only if they are equal.
"""

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial, reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.names import alias_columns
from panelspark.llm.batches import split_text_batches
from panelspark.llm.documents import (
    document_key,
    get_id_type,
    filter_documents,
    text_or_empty,
)
from panelspark.llm.groups import with_group_aggregates
from panelspark.runtime import scratch_table

WHITESPACE_CHARS = " \t\n\v\f\r"
# A task emits a block only once while it is in the LRU cache, so a large duplicate group cannot skew the sort.
_REMEMBERED_BYTES = 32 << 20
_SLICE_BYTES = 4 << 20
_NULL_LABEL = -1


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, ignored: bytes
) -> Iterator[pa.RecordBatch]:
    """Split texts into blocks and assign each block an integer alias that is unique across tasks.

    Each output row lists the ``aliases`` of all its blocks and the ``new_blocks`` that were not already
    cached. ``row`` ids are spaced so that ``row`` plus a block's position is unique for every block.
    """
    next_row_id = TaskContext.get().partitionId() << 36
    alias_counter = itertools.count(next_row_id)
    new_blocks = []

    @lru_cache(_REMEMBERED_BYTES // max(block_bytes, 256))
    def assign_alias(block: bytes) -> int:
        new_blocks[-1].append((alias := next(alias_counter), block))
        return alias

    block_type = pa.struct({"alias": pa.int64(), "bytes": pa.binary()})
    for batch in split_text_batches(batches, _SLICE_BYTES):
        row_ids, digests, aliases = [], [], []
        new_blocks.clear()
        for raw_text in batch["text"].to_pylist():
            text = raw_text.translate(None, ignored)
            new_blocks.append([])
            aliases.append(
                [
                    assign_alias(text[i : i + block_bytes])
                    for i in range(0, len(text) or 1, block_bytes)
                ]
            )
            digests.append(hashlib.sha256(text).hexdigest())
            row_ids.append(next_row_id)
            next_row_id += len(aliases[-1])
        passthrough = {name: batch[name] for name in ("document", "characters")}
        block_columns = {
            "aliases": aliases,
            "new_blocks": pa.array(new_blocks, pa.list_(block_type)),
        }
        yield pa.record_batch(
            passthrough | {"row": row_ids, "text_sha256": digests} | block_columns
        )


def _label_blocks(split_docs: DataFrame) -> DataFrame:
    """Return each block's ``row``, ``position`` and label (``name``), with its row's block count (``width``)."""
    blocks = split_docs.select(F.inline("new_blocks"))
    labels = blocks.select(
        "alias", F.min("alias").over(Window.partitionBy("bytes")).alias("name")
    )
    positions = split_docs.select(
        "row",
        F.size("aliases").alias("width"),
        F.posexplode("aliases").alias("position", "alias"),
    )
    return positions.join(labels, "alias").drop("alias")


def _label_pairs(labels: DataFrame) -> DataFrame:
    """Merge adjacent labels into pairs, halving each row. A pair's label is the smallest global position it occurs at."""
    is_left = F.col("position") % 2 == 0
    pair_keys = alias_columns(
        width=F.shiftright(F.col("width") + 1, 1), pair=F.shiftright("position", 1)
    )
    pairs = labels.groupBy("row", *pair_keys).agg(
        F.max(F.when(is_left, F.col("name"))).alias("left"),
        F.max(F.when(is_left, _NULL_LABEL).otherwise(F.col("name"))).alias("right"),
    )
    indexed_pairs = pairs.withColumn("place", F.col("row") + F.col("pair"))
    relabeled = with_group_aggregates(
        indexed_pairs, ["left", "right"], "place", name=(F.min("place"), F.min)
    )
    return relabeled.select("row", "width", F.col("pair").alias("position"), "name")


def _compute_content_ids(split_docs: DataFrame) -> DataFrame:
    """Return the content id of each ``row``: its final label (``name``) and the ``level`` at which it was assigned."""
    levels = [scratch_table(_label_blocks(split_docs))]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(scratch_table(_label_pairs(levels[-1].where("width > 1"))))
    final_labels = (
        labels.where("width = 1").select("row", F.lit(level).alias("level"), "name")
        for level, labels in enumerate(levels)
    )
    return reduce(DataFrame.union, final_labels)


def _group_duplicates(
    docs: DataFrame, id_column: str, text_column: str, ignored: str, block_bytes: int
) -> DataFrame:
    if block_bytes < 1 or not ignored.isascii():
        raise ValueError(
            "block_bytes must be positive, and only ASCII characters can be ignored."
        )
    key = document_key(id_column, text_column)
    text = text_or_empty(text_column)
    texts = docs.select(
        *alias_columns(
            document=key, characters=F.length(text), text=text.cast("binary")
        )
    )
    schema = f"""document struct<id: {get_id_type(docs, id_column)}, content: long>, characters int, row long,
        text_sha256 string, aliases array<long>, new_blocks array<struct<alias: long, bytes: binary>>"""
    # Aliases depend on the row order within a task, so materialize them before any downstream use.
    split_docs = texts.mapInArrow(
        partial(_split_into_blocks, block_bytes=block_bytes, ignored=ignored.encode()),
        schema,
    )
    split_docs = scratch_table(split_docs)
    labeled = split_docs.select("row", "document", "characters", "text_sha256").join(
        _compute_content_ids(split_docs), "row"
    )
    sort_key = F.struct(
        -F.col("characters"), F.col("document.id").isNull(), "document", "row"
    )
    grouped = with_group_aggregates(
        labeled,
        ["level", "name"],
        "row",
        best=(F.min(sort_key), F.min),
        group_size=(F.count("*"), F.sum),
    )
    return grouped.withColumns(
        {
            "keep_id": F.col("best.document.id"),
            "kept": F.col("row") == F.col("best.row"),
        }
    )


def find_duplicate_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignored: str = WHITESPACE_CHARS,
    block_bytes: int = 4096,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of each input row.

    Texts are duplicates if they are identical after removing the ``ignored`` characters. Each group keeps
    the longest original text, with ties broken by the smallest id. The hash of the normalized text is
    provided for downstream systems and is not used for matching. ``block_bytes`` affects performance
    but not the result.

    Null is treated as empty, so null, empty and blank texts form one group. Texts are compared in full,
    regardless of length. Null ids sort last in ties. Duplicate rows are all counted, and exactly one row
    per group is ``kept``. Other columns are ignored, and an empty input returns no rows.
    """
    groups = _group_duplicates(docs, id_column, text_column, ignored, block_bytes)
    return groups.select(
        F.col("document.id").alias(id_column),
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignored: str = WHITESPACE_CHARS,
    block_bytes: int = 4096,
) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` marks as ``kept``, with all columns unchanged."""
    groups = _group_duplicates(docs, id_column, text_column, ignored, block_bytes)
    return filter_documents(
        docs, document_key(id_column, text_column), groups.select("document", "kept")
    )
