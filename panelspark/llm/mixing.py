"""Mix the sources of a corpus to target weights by sampling fixed-size blocks of words.

The documents of each source are concatenated in a seeded order and split into blocks. Each output
shard samples how many of its slots go to each source. A source's n-th slot takes the n-th block of a
pseudorandom permutation of its blocks. Each pass over the source uses a new permutation, so blocks
are sampled without replacement within a pass. Planning shuffles only sizes and indexes, never text.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns, quote_identifier
from panelspark.llm.batches import concatenated_ranges, lengths_to_offsets
from panelspark.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    nest_row,
    text_or_empty,
    unnest_row,
    join_document_results,
)
from panelspark.runtime import scratch_table, repartition_small_scan, task_count

# The source table is broadcast and every shard samples from all sources, so exceeding this limit raises an error.
MAX_SOURCES = 100_000
# Number of shards that sample from a shared pool of blocks. Each group matches the target mix exactly.
SHARDS_PER_GROUP = 32
_RANGE_KEYS = ["source_number", "range"]


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_passes: float
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_passes`` times its size and redistributing the excess."""
    targets = [Fraction(0)] * len(sizes)
    positive_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    remaining_words = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining_words * positive_weights[source] / remaining_weight,
            Fraction(max_passes) * sizes[source],
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materializing the permutation.

    A Feistel network permutes the enclosing power of four and is reapplied to out-of-range values (cycle walking).
    """
    values, sizes, keys = (array.astype(np.uint64) for array in (indexes, sizes, keys))
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(6):
            left, right = (
                right,
                left
                ^ _splitmix64(right + _splitmix64(keys[pending] + round_index)) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, capacities: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to ``capacities``, resampling any draws that exceed a capacity."""
    counts = np.zeros_like(capacities)
    while unfilled_slots := num_slots - counts.sum():
        remaining = capacities - counts
        counts += np.minimum(
            rng.multinomial(unfilled_slots, remaining / remaining.sum()), remaining
        )
    return counts


def compute_shard_draws(
    shard: int, shards: int, quotas: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, how many blocks of its quota earlier shards drew and how many this shard draws."""
    group_start = shard - shard % SHARDS_PER_GROUP
    group_end = min(group_start + SHARDS_PER_GROUP, shards)
    prior_counts = quotas * group_start // shards
    counts = 0
    rng = np.random.default_rng([seed, 0, group_start])
    for current_shard in range(group_start, shard + 1):
        prior_counts = prior_counts + counts
        available_blocks = quotas * group_end // shards - prior_counts
        counts = _sample_capped_multinomial(
            rng, available_blocks.sum() // (group_end - current_shard), available_blocks
        )
    return prior_counts, counts


def _compute_block_quotas(
    sizes: np.ndarray, words: np.ndarray, block_words: int
) -> np.ndarray:
    """Return the number of blocks each source needs to supply ``words``: full passes plus one partial pass."""
    full_passes, remainder = np.divmod(words, np.maximum(sizes, 1))
    return full_passes * -(-sizes // block_words) + -(-remainder // block_words)


def _fill_shard_slots(
    batches: Iterable[pa.RecordBatch],
    sizes: np.ndarray,
    words: np.ndarray,
    block_words: int,
    shards: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Assign a block to every shard slot. A source's short final block ends each pass, and its last slot may be partial."""
    quotas = _compute_block_quotas(sizes, words, block_words)
    for shard in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        prior_counts, counts = compute_shard_draws(shard, shards, quotas, seed)
        source = np.repeat(np.arange(len(sizes)), counts)
        size = sizes[source]
        pass_number, index_in_pass = np.divmod(
            concatenated_ranges(prior_counts, counts), -(-size // block_words)
        )
        keys = _splitmix64(
            _splitmix64(source.astype(np.uint64) + (seed << 32))
            + pass_number.astype(np.uint64)
        )
        block = index_in_pass.copy()
        is_full = index_in_pass < size // block_words
        block[is_full] = permute_indexes(
            index_in_pass[is_full], size[is_full] // block_words, keys[is_full]
        )
        yield pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([seed, 1, shard]).permutation(
                    len(source)
                ),
                "source_number": source,
                "pass_number": pass_number,
                "block": block,
                "wanted": np.minimum(
                    words[source] - pass_number * size - index_in_pass * block_words,
                    block_words,
                ),
            }
        )


def _build_source_table(
    doc_sizes: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float,
    max_passes: float,
) -> pa.Table:
    totals = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources; group them into fewer before mixing."
        )
    names = sorted(totals, key=lambda name: (name is None, name))
    weight_by_name = (
        weights if isinstance(weights, Mapping) else dict(zip(names, cycle(weights)))
    )
    sizes = [totals[name] for name in names]
    targets = allocate_capped_targets(
        sizes,
        [weight_by_name.get(name, 0) for name in names],
        Fraction(share) * sum(sizes),
        max_passes,
    )
    columns = {
        "source": pa.array(names, pa.string()),
        "source_number": pa.array(range(len(names)), pa.int64()),
        "source_size": pa.array(sizes, pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
    }
    return pa.table(columns)


def _compute_range_offsets(with_ranges: DataFrame) -> DataFrame:
    """Compute each range's ``base`` offset: the word count of the preceding ranges of the same source.

    There is at most one range per source plus four per task, so the totals are small enough to collect and broadcast.
    """
    totals = (
        with_ranges.groupBy(*_RANGE_KEYS).agg(F.sum("size").alias("size")).toArrow()
    )
    totals = totals.sort_by([(name, "ascending") for name in _RANGE_KEYS])
    sources = totals["source_number"].to_numpy()
    offsets = lengths_to_offsets(totals["size"].to_numpy())[:-1]
    base_offsets = totals.select(_RANGE_KEYS).append_column(
        "base", [offsets - offsets[np.searchsorted(sources, sources)]]
    )
    return F.broadcast(with_ranges.sparkSession.createDataFrame(base_offsets))


def _assign_word_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``offset``: the number of words that precede it in its source's seeded order.

    Each source is range-partitioned on that order in proportion to its size, so the running total of a
    large source is spread over many tasks. The number of ranges does not affect the result.
    """
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "document"), 32)
    with_ranges = documents.withColumns(
        {"order": sort_key, "range": F.shiftright(sort_key * F.col("ranges"), 32)}
    )
    running_window = (
        Window.partitionBy(*_RANGE_KEYS)
        .orderBy("order", "document")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("base") + F.sum("size").over(running_window) - F.col("size")
    with_base_offsets = with_ranges.join(
        _compute_range_offsets(with_ranges), _RANGE_KEYS
    )
    return with_base_offsets.withColumn("offset", offset).drop(
        "order", "range", "ranges", "base"
    )


def _pieces(documents: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """Split documents at block boundaries and join each block to the slots that sampled it."""
    blocks = F.expr(
        f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
    )
    sampled = (
        documents.where("size > 0")
        .withColumn("block", F.explode(blocks))
        .join(slots, ["source_number", "block"])
    )
    block_start = F.col("block") * block_words
    start = F.greatest("offset", block_start)
    stop = F.least(F.col("offset") + F.col("size"), block_start + F.col("wanted"))
    span_columns = alias_columns(
        start=start - F.col("offset"), length=stop - start, position=start - block_start
    )
    return sampled.select(
        "document", "source", "pass_number", "shard", "slot", *span_columns
    ).where("length > 0")


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for ``docs``, returned by ``mix_sources``."""

    docs: DataFrame
    id_column: str
    text_column: str
    _key: Column
    _documents: DataFrame
    _pieces: DataFrame

    def pieces(self) -> DataFrame:
        """Return the document spans that fill each slot.

        A span covers ``length`` words from word ``start`` of a document and is placed at ``position`` in the
        block identified by ``shard`` and ``slot``. ``pass_number`` is the zero-based pass over its ``source``.
        """
        return self._pieces.select(
            F.col("document.id").alias(self.id_column), *self._pieces.columns[1:]
        )

    def usage(self) -> DataFrame:
        """Return each document's id, ``size``, ``source_size``, source ``target``, words ``taken`` and ``source``."""
        sampled_words = self._pieces.groupBy("document").agg(
            F.sum("length").alias("taken")
        )
        usage_df = self._documents.join(sampled_words, "document", "left").fillna(
            {"taken": 0}
        )
        doc_id = F.col("document.id").alias(self.id_column)
        return usage_df.select(
            doc_id, "size", "source_size", "target", "taken", "source"
        )

    def passages(self) -> DataFrame:
        """Return the mixture with the columns of ``docs``, partitioned by shard and sorted by slot.

        Each contiguous run of words sampled from a document in one pass becomes a row, placed at the
        slot of its first word. Rows keep the document's id, so ids can repeat. A document sampled in
        full is unchanged; any other row contains only the text of its run.
        """
        pass_window = Window.partitionBy("document", "pass_number").orderBy("start")
        skipped_words = (
            F.col("start") + F.col("length") - F.sum("length").over(pass_window)
        )
        pieces = self._pieces.repartition("document").withColumn(
            "skipped", skipped_words
        )
        runs = pieces.groupBy("document", "pass_number", "skipped").agg(
            F.min(F.struct("start", "shard", "slot", "position")).alias("first"),
            F.sum("length").alias("length"),
        )
        runs_by_doc = runs.groupBy("document").agg(
            F.collect_list(F.struct("first.*", "length")).alias("runs")
        )
        runs_by_doc = runs_by_doc.join(
            self._documents.select("document", "size"), "document"
        )

        text = F.col("row").getField(self.text_column)
        has_partial_run = F.array_min("runs.length") < F.col("size")
        words = F.when(
            has_partial_run,
            F.regexp_extract_all(
                text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            ),
        )
        rows = join_document_results(
            nest_row(self.docs, document=self._key), runs_by_doc, "inner"
        ).withColumn("words", words)
        run_words = F.slice(
            "words", (F.col("start") + 1).cast("int"), F.col("length").cast("int")
        )
        passage = F.when(
            F.col("length") < F.col("size"), F.array_join(run_words, "")
        ).otherwise(text)
        passages_df = rows.select("row", "size", "words", F.inline("runs")).select(
            "shard",
            "slot",
            "position",
            F.col("row")
            .withField(quote_identifier(self.text_column), passage)
            .alias("row"),
        )
        # This window both sorts each shard and deduplicates input rows that are the same document.
        row_number = F.row_number().over(
            Window.partitionBy("shard", "slot", "position").orderBy("position")
        )
        return unnest_row(
            passages_df.repartition("shard")
            .withColumn("copy", row_number)
            .where("copy = 1"),
            {},
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    share: float = 1.0,
    max_passes: float = 3.0,
    block_words: int = 2048,
    blocks_per_shard: int = 256,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``share`` times the total word count of ``docs``, allocated to sources by weight.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence cycled
    over the sources in code point order. Null is a regular source and sorts last. Each source's target
    is capped at ``max_passes`` times its size, and the excess is redistributed by weight. Targets are
    met to the nearest word, and no word is sampled more than ``ceil(max_passes)`` times. The result
    depends on the rows and the seed, not on row order or partitioning.

    Null, empty and blank texts have size 0 and are never sampled. Long texts span multiple blocks. Rows
    with the same id, text and source are deduplicated; ids may otherwise be null or repeated. Other
    columns are passed through, and empty input produces an empty mixture.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        0 <= value < math.inf for value in (*weight_values, share, max_passes)
    ):
        raise ValueError(
            "Give at least one weight. Weights, share and max_passes must be finite and not negative."
        )
    if block_words < 1 or blocks_per_shard < 1 or not 0 <= seed < 2**31:
        raise ValueError(
            "block_words and blocks_per_shard must be positive, and seed from 0 to 2**31 - 1."
        )
    spark = docs.sparkSession
    key = document_key(id_column, text_column, source_column)
    texts = docs.select(
        *alias_columns(
            document=key,
            source=column(source_column).cast("string"),
            text=text_or_empty(text_column),
        )
    )
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = scratch_table(
        repartition_small_scan(texts)
        .select("document", "source", word_count.alias("size"))
        .distinct()
    )

    sources = _build_source_table(doc_sizes, weights, share, max_passes)
    num_tasks = task_count(spark)
    sizes = sources["source_size"].to_numpy()
    target_words = np.rint(sources["target"].to_numpy()).astype(np.int64)
    range_counts = 1 + (4 * num_tasks * (sizes / max(sizes.sum(), 1))).astype(np.int64)
    lookup = spark.createDataFrame(
        sources.append_column("ranges", [range_counts])
    ).withColumnRenamed("source", "name")
    with_sources = doc_sizes.join(
        F.broadcast(lookup), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")
    with_offsets = _assign_word_offsets(with_sources.where("size > 0"), seed)

    num_shards = math.ceil(
        _compute_block_quotas(sizes, target_words, block_words).sum() / blocks_per_shard
    )
    slots = spark.range(
        num_shards, numPartitions=max(1, min(num_tasks, num_shards // SHARDS_PER_GROUP))
    ).mapInArrow(
        partial(
            _fill_shard_slots,
            sizes=sizes,
            words=target_words,
            block_words=block_words,
            shards=num_shards,
            seed=seed,
        ),
        "shard long, slot long, source_number long, pass_number long, block long, wanted long",
    )
    return Mixture(
        docs,
        id_column,
        text_column,
        key,
        with_sources,
        _pieces(with_offsets, slots, block_words),
    )
