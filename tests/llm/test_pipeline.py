from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from panelspark.llm.tokenizing import read_vocabulary
from tests.llm.support import (
    documents,
    random_text,
    collect_dicts,
    collect_tuples,
    with_clashing_columns,
    words_of,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def run_pipeline_stages(spark, docs, base_dir) -> list[list[dict]]:
    """Run the pipeline on ``docs`` and return the rows written by each stage."""
    docs.write.parquet(f"{base_dir}/documents.parquet")
    corpus_pipeline.run(spark, str(base_dir), f"{base_dir}/out")
    return [pq.read_table(f"{base_dir}/out/{name}").to_pylist() for name in STAGE_NAMES]


def test_stages_consume_upstream_output_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    syllables = {"ka": "ka lo mi ren tu sa", "zu": "zu bor gwe ash ul"}
    clean_rows = [
        (n, random_text(n, 200, syllables[name]), name, f"s{n % 3}")
        for n, name in enumerate([*syllables] * 60)
    ]
    long_text = random_text(500, 30_000, syllables["ka"])
    edge_case_rows = [
        (200, long_text, None, None),
        (None, random_text(501, 200, syllables["zu"]), "zu", "s1"),
    ]
    rejected_rows = [
        (300, None, "ka", "s0"),
        (301, "", "ka", "s0"),
        (302, "12 34", None, None),
    ]
    rejected_rows.append((303, "при вет", None, "s1"))
    duplicates = [clean_rows[0], (400, clean_rows[1][1].replace(" ", "\n"), "zu", "s2")]
    near_duplicate = (401, long_text + " ka", "ka", "s0")
    rows = [*clean_rows, *edge_case_rows, near_duplicate, *duplicates, *rejected_rows]
    docs = with_clashing_columns(
        documents(spark, rows, "lang", "source"), "score", "fingerprint"
    )
    lang_filtered, exact_deduped, near_deduped, mixed, pieces = run_pipeline_stages(
        spark, docs, tmp_path
    )

    for stage_rows, count in (
        (lang_filtered, len(rows) - 4),
        (exact_deduped, len(rows) - 6),
        (near_deduped, len(rows) - 7),
    ):
        assert Counter(tuple(row.values())[:4] for row in stage_rows) == Counter(
            rows[:count]
        )
    assert all(
        list(stage[0]) == docs.columns and stage[0]["score"] == "mine"
        for stage in (lang_filtered, exact_deduped, near_deduped, mixed)
    )
    words_by_source = Counter()
    total_words = sum(len(words_of(row["text"])) for row in near_deduped)
    for row in mixed:
        words_by_source[row["source"]] += len(words_of(row["text"]))
    assert words_by_source == {
        name: round(total_words * weight / 13)
        for name, weight in {"s0": 5, "s1": 2, "s2": 1, None: 5}.items()
    }
    tokenizer = Tokenizer.from_str(read_vocabulary())
    encodings = tokenizer.encode_batch(
        [row["text"] for row in mixed], add_special_tokens=False
    )
    assert sum(piece["length"] for piece in pieces) == sum(
        len(encoding.ids) + 1 for encoding in encodings
    )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, lambda *_: pytest.fail("ran again")) for name in STAGE_NAMES],
    )
    assert len(
        collect_dicts(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"))
    ) == len(pieces)
    docs.write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="changed"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")


def test_downstream_stages_handle_rows_normally_filtered_upstream(spark):
    short_text = random_text(1, 30)
    long_text = random_text(2, 40_000)
    rows = [
        (1, None, None),
        (2, "", "a"),
        (3, short_text, "a"),
        (3, short_text, "a"),
        (None, short_text, "a"),
        (5, long_text, "a"),
    ]
    docs = with_clashing_columns(
        documents(spark, rows, "source"), "fingerprint", "offset"
    )
    exact_deduped, near_deduped, mixed, pieces = (
        stage(spark, docs, "unused") for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert (
        exact_deduped.columns == near_deduped.columns == mixed.columns == docs.columns
    )
    stage_rows = [
        collect_tuples(stage, "doc_id", "text", "source")
        for stage in (exact_deduped, near_deduped, mixed)
    ]
    assert stage_rows == [
        [rows[index] for index in indices]
        for indices in ((0, 2, 5), (0, 2, 5), (4, 2, 5))
    ]
    first_pieces = collect_tuples(pieces.where("start = 0"), "doc_id", "doc_tokens")
    assert [doc_id for doc_id, _ in first_pieces] == [
        None,
        1,
        2,
        3,
        3,
        5,
    ] and first_pieces[1:3] == [(1, 1), (2, 1)]


def test_mixing_updates_n_chars_to_passage_length(spark):
    docs = documents(
        spark, [(n, random_text(n, 3000), f"s{n % 3}") for n in range(6)], "source"
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "unused")
    rows = collect_dicts(mixed)
    assert mixed.dtypes == docs.dtypes and any(
        len(words_of(row["text"])) < 3000 for row in rows
    )
    assert all(row["n_chars"] == len(row["text"]) for row in rows)


def test_language_filter_warns_and_keeps_texts_of_unlabeled_corpus(spark, caplog):
    docs = documents(
        spark,
        [(1, random_text(1, 50), None), (2, None, None), (3, "12 34", "ka")],
        "lang",
    )
    assert collect_tuples(
        corpus_pipeline.keep_known_languages(spark, docs, "unused"), "doc_id"
    ) == [(1,)]
    assert "none is rejected for its language" in caplog.text


def test_handles_empty_input(spark, tmp_path):
    assert (
        run_pipeline_stages(spark, documents(spark, [], "lang", "source"), tmp_path)
        == [[]] * 5
    )
