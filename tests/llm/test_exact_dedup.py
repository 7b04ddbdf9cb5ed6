import hashlib
import itertools
import random
from collections import Counter

import duckdb
import pytest

from panelspark.llm import exact_dedup, jobs
from panelspark.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from tests.llm.support import (
    documents,
    random_text,
    collect_dicts,
    collect_tuples,
    with_clashing_columns,
)


def test_job_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = (
            connection.sql(jobs.EXACT_DUPLICATES_SQL)
            .order("doc_id")
            .to_arrow_table()
            .to_pylist()
        )
    assert collect_dicts(jobs.exact_duplicates(spark, corpus_dir)) == expected
    assert not all(row["kept"] for row in expected)


def test_distinguishes_all_permutations_of_the_same_blocks(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_REMEMBERED_BYTES", 512)
    distinct_texts = [
        "".join(letters)
        for length in range(10)
        for letters in itertools.product("ab", repeat=length)
    ]
    texts = distinct_texts + random.Random(1).choices(distinct_texts, k=300)
    groups_df = find_duplicate_groups(documents(spark, enumerate(texts)), block_bytes=2)
    group_sizes = Counter(texts)
    expected = [
        (doc_id, texts.index(text), group_sizes[text])
        for doc_id, text in enumerate(texts)
    ]
    assert collect_tuples(groups_df, "doc_id", "keep_id", "group_size") == expected


def test_keeps_longest_original_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "é b"),
        (2, "é\t\vb"),
        (3, "é\r\nb"),
        (None, " éb "),
        (4, "é\xa0b"),
        (5, None),
        (6, ""),
        (7, " \f"),
    ]
    groups_df = find_duplicate_groups(documents(spark, rows))
    assert collect_tuples(groups_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 7, 3, False),
        (6, 7, 3, False),
        (7, 7, 3, True),
    ]
    assert (
        groups_df.where("doc_id = 1").first().text_sha256
        == hashlib.sha256("éb".encode()).hexdigest()
    )


def test_drop_duplicates_handles_long_texts_duplicate_rows_and_clashing_columns(spark):
    long_text = random_text(1, 60_000)
    rows = [
        (1, long_text + "x"),
        (2, long_text + "y"),
        (3, long_text + "x"),
        (4, "a"),
        (4, "a"),
        (4, "b"),
        (None, "c"),
        (None, "c"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "keep_id")
    deduplicated_df = drop_exact_duplicates(docs, block_bytes=65_536)
    assert deduplicated_df.columns == docs.columns
    assert [
        (row["doc_id"], row["text"][-1], row["kept"])
        for row in collect_dicts(deduplicated_df)
    ] == [
        (None, "c", "mine"),
        (1, "x", "mine"),
        (2, "y", "mine"),
        (4, "a", "mine"),
        (4, "b", "mine"),
    ]


def test_handles_empty_input_and_rejects_invalid_options(spark):
    assert find_duplicate_groups(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_duplicate_groups(documents(spark, []), ignored="\xa0")
