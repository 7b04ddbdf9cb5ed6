import random

import pytest

from panelspark.llm import jobs
from panelspark.llm.line_dedup import remove_repeated_lines
from panelspark.operators import skew
from tests.llm.support import (
    documents,
    collect_dicts,
    collect_tuples,
    with_clashing_columns,
)


def reference_line_dedup(
    rows: list[tuple[int, str | None]], window: int = 3
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in rows:
        lines, removed_line_numbers = (text or "").split("\n"), set()
        non_blank_lines = [
            (line_number, line.strip(" \t\v\f\r"))
            for line_number, line in enumerate(lines)
            if line.strip(" \t\v\f\r")
        ]
        for start in range(len(non_blank_lines) - window + 1):
            line_numbers, contents = zip(*non_blank_lines[start : start + window])
            if contents in seen:
                removed_line_numbers.update(
                    range(line_numbers[0], line_numbers[-1] + 1)
                )
            seen.add(contents)
        remaining_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in removed_line_numbers
        )
        results.append((doc_id, text and remaining_text, len(removed_line_numbers)))
    return results


def test_job_matches_sequential_reference(spark, corpus_dir, corpus):
    expected = reference_line_dedup([(row["doc_id"], row["text"]) for row in corpus])
    assert (
        collect_tuples(
            jobs.deduplicated_lines(spark, corpus_dir),
            "doc_id",
            "text",
            "lines_removed",
        )
        == expected
    )
    assert any(lines_removed for _, _, lines_removed in expected)


@pytest.mark.parametrize("window", [1, 3])
def test_heavy_duplication_matches_reference_with_shuffle_join(
    spark, monkeypatch, window
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    rng = random.Random(1)
    lines = ["a", "b", " b\r", "c", "d", "e", ""]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(150)]
    deduplicated_df = remove_repeated_lines(documents(spark, rows), window_lines=window)
    assert collect_tuples(
        deduplicated_df, "doc_id", "text", "lines_removed"
    ) == reference_line_dedup(rows, window)


def test_overlapping_windows_merge_into_spans(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\n\nb\nc\nd\ny\nb\nc\nd"),
        (3, "ab\nc\nd"),
        (4, "a\nb\nz\nc\nd"),
    ]
    actual = collect_dicts(remove_repeated_lines(documents(spark, rows)))
    assert [row["text"] for row in actual] == [
        "a\nb\nc\nd",
        "x\ny",
        "ab\nc\nd",
        "a\nb\nz\nc\nd",
    ]
    assert actual[1]["removed_spans"] == [
        {"start": 1, "stop": 6},
        {"start": 7, "stop": 10},
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"p\nq\nr\n{i}" for i in range(20_000))
    rows = [
        (None, "a\nb\nc"),
        (1, None),
        (2, ""),
        (3, "a\nb\nc"),
        (3, "a\nb\nc"),
        (4, "\n\n\n\n\n\n"),
        (5, long_text),
    ]
    docs = with_clashing_columns(documents(spark, rows), "lines_removed")
    deduplicated_df = remove_repeated_lines(docs)
    assert deduplicated_df.columns == [*docs.columns, "removed_spans"]
    unchanged_rows = [(doc_id, text, 0) for doc_id, text in rows[1:6]]
    assert collect_tuples(deduplicated_df, "doc_id", "text", "lines_removed") == [
        (None, "", 3),
        *unchanged_rows,
        *reference_line_dedup(rows[6:]),
    ]
    assert remove_repeated_lines(documents(spark, [])).count() == 0
