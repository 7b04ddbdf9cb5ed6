"""Near-duplicate detection using 64-bit SimHash fingerprints and covering LSH (Pagh 2016).

For a Hamming distance r, each bit position is assigned a nonzero vector of r + 1 bits, and there is one
hash table per nonzero vector v. The table's mask selects the positions whose vector has an odd dot product
with v. For any r vectors, some v has an even dot product with all of them, so two fingerprints that differ
in at most r bits match on every bit of that mask. The search therefore has no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import alias_columns
from panelspark.llm.batches import split_batch
from panelspark.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from panelspark.llm.documents import document_key, filter_documents, text_or_empty
from panelspark.llm.groups import salted_join, with_group_aggregates
from panelspark.operators.skew import lookup_join
from panelspark.runtime import scratch_table, repartition_small_scan

HASH_SEED = 42
_SHINGLES_PER_CHUNK = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text as a signed integer. Each bit is a majority vote of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def build_covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Build signed masks extending ``base_mask``, such that for any ``max_distance`` other bits, some mask excludes them all."""
    vectors = sorted(range(1, 2 << max_distance), key=int.bit_count)
    free_bits = [
        1 << bit if bit < 63 else -1 << bit
        for bit in range(64)
        if not base_mask >> bit & 1
    ]
    return [
        base_mask
        + sum(
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & table_vector).bit_count() % 2
        )
        for table_vector in vectors
    ]


def _link_batches(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find pairs within ``max_distance`` in each bucket and emit only the edges needed to keep them connected."""
    for batch in batches:
        for chunk in split_batch(
            batch, batch["members"].value_lengths().to_numpy(), 8192
        ):
            members = chunk["members"].flatten().to_numpy()
            bucket_ids = chunk["members"].value_parent_indices().to_numpy()
            indices = np.arange(len(members))
            offset = 0
            edges = []
            while len(indices):
                offset += 1
                indices = indices[indices + offset < len(members)]
                indices = indices[bucket_ids[indices] == bucket_ids[indices + offset]]
                matches = indices[
                    np.bitwise_count(
                        (members[indices] ^ members[indices + offset]).view(np.uint64)
                    )
                    <= max_distance
                ]
                edges.append([members[matches], members[matches + offset]])
            yield to_star_edges(*np.concatenate(edges, axis=1))


def _link_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    buckets = entries.repartition("mask", "bucket").groupBy("mask", "bucket")
    members = buckets.agg(F.collect_list("fingerprint").alias("members")).where(
        F.size("members") > 1
    )
    return members.select("members").mapInArrow(
        partial(_link_batches, max_distance=max_distance), EDGE_SCHEMA
    )


def _refine_buckets(
    entries: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Assign each fingerprint to a bucket in every hash table covering the bits outside its current mask."""
    map_entries = (
        f"{mask}L, array({'L, '.join(map(str, build_covering_masks(max_distance, mask)))}L)"
        for mask in masks
    )
    refined = entries.select(
        "fingerprint",
        F.explode(F.expr(f"map({', '.join(map_entries)})[mask]")).alias("mask"),
    )
    return refined.withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, bucket_limit: int = 1024
) -> DataFrame:
    """Build edges with the same connected components as linking all ``fingerprint`` pairs within ``max_distance`` bits.

    A bucket with more than ``bucket_limit`` distinct fingerprints is never collected. Its members already
    match on its mask, so they are re-bucketed on the remaining bits until every bucket is within the limit.
    The limit affects performance only, not the result.
    """
    if not 0 <= max_distance <= 10 or bucket_limit < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 10, and bucket_limit at least 2 to that power."
        )
    entries = _refine_buckets(
        fingerprints.select("fingerprint").distinct().withColumn("mask", F.lit(0)),
        [0],
        max_distance,
    )
    edge_dfs = []
    while True:
        bucket_sizes = entries.groupBy("mask", "bucket").agg(
            F.count("*").alias("crowd")
        )
        oversized_buckets = scratch_table(
            bucket_sizes.where(F.col("crowd") > bucket_limit)
        )
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if not masks:
            return reduce(
                DataFrame.union, edge_dfs, _link_buckets(entries, max_distance)
            )
        flagged_entries = lookup_join(
            entries, oversized_buckets, ["mask", "bucket"], "left"
        )
        edge_dfs.append(
            _link_buckets(flagged_entries.where("crowd IS NULL"), max_distance)
        )
        entries = scratch_table(
            _refine_buckets(
                flagged_entries.where("crowd IS NOT NULL"), masks, max_distance
            ).distinct()
        )


def _group_near_duplicates(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
    bucket_limit: int,
) -> DataFrame:
    """Return each row's ``document`` key, its ``fingerprint`` and the key of the ``first`` document in its group."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive.")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    texts = docs.select(
        *alias_columns(
            document=document_key(id_column, text_column),
            text=text_or_empty(text_column).cast("binary"),
        )
    )
    fingerprints = scratch_table(
        repartition_small_scan(texts).select(
            "document", simhash("text").alias("fingerprint")
        )
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance, bucket_limit)
    ).toDF("fingerprint", "root")
    labeled_docs = salted_join(fingerprints, components, ["fingerprint"], "document")
    labeled_docs = scratch_table(
        labeled_docs.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    sort_key = F.struct(F.col("document.id").isNull(), "document")
    grouped = with_group_aggregates(
        labeled_docs,
        ["root"],
        "document",
        first=(F.min(sort_key), F.min),
        group_size=(F.count("*"), F.sum),
    )
    return grouped.withColumn("first", F.col("first.document"))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Return the id, ``fingerprint``, ``component_id`` and ``group_size`` of every input row.

    Text is split into words on ASCII whitespace, and A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Fingerprints that differ in at most ``max_distance``
    bits are linked, and ``component_id`` is the smallest id in the resulting connected component.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Tied bits are set to 0.
    Texts are never truncated. Duplicate rows belong to the same group, but sharing an id does not link
    rows. ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    Empty input produces an empty result.
    """
    groups = _group_near_duplicates(
        docs, id_column, text_column, shingle_words, max_distance, bucket_limit
    )
    return groups.select(
        F.col("document.id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id per group and preserving all columns.

    See ``find_near_duplicate_groups`` for how groups are formed.
    """
    groups = _group_near_duplicates(
        docs, id_column, text_column, shingle_words, max_distance, bucket_limit
    )
    keep_flags = groups.select(
        "document", (F.col("document") == F.col("first")).alias("kept")
    )
    return filter_documents(docs, document_key(id_column, text_column), keep_flags)
