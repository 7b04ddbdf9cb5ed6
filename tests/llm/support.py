"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random
import re
import string
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally. Inputs must be able to use them without collisions.
INTERNAL_COLUMN_NAMES = (
    "row document part id kept size start spans verdict words _salt a.b".split()
)
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string()}
        | dict.fromkeys(extra_columns, pa.string())
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_clashing_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)
        ]
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, sorted by all columns with nulls first."""
    rows = df.toArrow().to_pylist()
    return sorted(
        rows,
        key=lambda row: [
            (x is not None, str(x) if isinstance(x, list) else x) for x in row.values()
        ],
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


def random_text(
    seed: int, words: int, syllables: str = "ka lo mi ren tu sa vel ni"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(words)
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for left, right in edges:
        low, high = sorted([find(left), find(right)])
        parent[high] = low
    return {node: find(node) for node in parent}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_runs(words: Sequence, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of each run, using brute force over all periods."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for span in np.column_stack([starts, lengths])[
            lengths >= max(min_length, 2 * period)
        ].tolist():
            periods.setdefault(tuple(span), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(
    words: Sequence[str], runs: Iterable[tuple[int, int, int]]
) -> str:
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return " ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )
