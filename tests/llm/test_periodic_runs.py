import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm import jobs
from panelspark.llm.periodic_runs import find_periodic_runs, find_runs
from panelspark.llm.suffix_arrays import lcp_array, suffix_array
from tests.llm.support import (
    documents,
    reference_collapse,
    reference_runs,
    random_text,
    collect_dicts,
    with_clashing_columns,
    words_of,
)

sequences = st.lists(
    st.tuples(st.lists(st.integers(1, 3), max_size=5), st.integers(1, 6)), max_size=8
).map(lambda parts: [symbol for unit, repeats in parts for symbol in unit * repeats])


def fibonacci_words(length: int) -> list[str]:
    previous, current = ["a"], ["a", "b"]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def extract_run_results(rows: list[dict]) -> list[tuple]:
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"]) for row in rows
    ]


def reference_run_results(texts: list[str | None]) -> list[tuple]:
    words_and_runs = [(words, reference_runs(words)) for words in map(words_of, texts)]
    return [(runs, reference_collapse(words, runs)) for words, runs in words_and_runs]


@given(sequences)
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    symbols = [*symbols, 0]
    order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp_lengths = [
        [a == b for a, b in zip(symbols[i:], symbols[j:])].index(False)
        for i, j in zip(order, order[1:])
    ]
    assert suffix_array(np.array(symbols)).tolist() == order
    assert lcp_array(np.array(symbols), np.array(order)).tolist() == [0, *lcp_lengths]


@given(sequences, st.integers(2, 14))
@settings(max_examples=400, deadline=None)
def test_find_runs_matches_reference(symbols, min_length):
    assert list(
        map(tuple, find_runs(np.array([*symbols, 0]), min_length).tolist())
    ) == reference_runs(symbols, min_length)


def test_collapses_repeated_phrase(spark):
    text = "Intro: " + "buy now\tand\n" * 4 + "buy later"
    assert extract_run_results(
        collect_dicts(find_periodic_runs(documents(spark, [(1, text)])))
    ) == [([(1, 13, 3)], "Intro: buy now and later")]


def test_edge_cases_match_reference_and_runs_do_not_span_documents(spark):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \n",
        "x " * 11,
        "x " * 11,
        "x " * 12,
        "x X " * 6,
        "é\xa0é " * 12,
        ("a " * 13 + "b ") * 3,
    ]
    texts += [" ".join(fibonacci_words(700)), " ".join([random_text(1, 6)] * 2)]
    texts += [
        " ".join(rng.choices("ab", [5, 1], k=rng.randint(0, 120))) for _ in range(150)
    ]
    assert extract_run_results(
        collect_dicts(find_periodic_runs(documents(spark, enumerate(texts))))
    ) == reference_run_results(texts)


def test_job_matches_reference_on_sample_corpus(spark, corpus_dir, corpus):
    actual = extract_run_results(
        collect_dicts(jobs.collapsed_repetitions(spark, corpus_dir))
    )
    assert actual == reference_run_results([row["text"] for row in corpus])


def test_scales_to_very_long_texts(spark):
    log_lines = " ".join(
        f"{number} could not open the file for reading" for number in range(40_000)
    )
    half = " ".join(map(str, range(100_000)))
    docs = documents(spark, enumerate(["x " * 300_000, log_lines, f"{half} {half}"]))
    expected = [
        ([(0, 300_000, 1)], "x"),
        ([], log_lines),
        ([(0, 200_000, 100_000)], half),
    ]
    assert extract_run_results(collect_dicts(find_periodic_runs(docs))) == expected


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    docs = with_clashing_columns(
        documents(spark, [(None, "a " * 12), (1, "b"), (1, "b")]), "found", "runs"
    )
    rows = collect_dicts(find_periodic_runs(docs))
    assert extract_run_results(rows) == [([(0, 12, 1)], "a"), ([], "b"), ([], "b")]
    assert {(row["found"], row["row"], row["a.b"]) for row in rows} == {("mine",) * 3}


def test_handles_empty_input_and_rejects_invalid_min_length(spark):
    assert find_periodic_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_periodic_runs(documents(spark, []), min_length=1)
