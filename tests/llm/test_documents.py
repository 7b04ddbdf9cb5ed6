"""Tests for joining results back to their documents when the results are too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from panelspark.llm.documents import document_key, nest_row, join_document_results
from panelspark.operators import skew
from panelspark.runtime import computed_once
from tests.llm.support import documents, collect_tuples
from tests.support.frames import physical_plan


@pytest.mark.parametrize("repeats", [0, 40])
def test_skew_detection_scans_text_only_when_an_id_is_a_hot_key(
    spark, tmp_path, monkeypatch, repeats
):
    rows = [(0, "text 0")] * repeats + [(n, f"text {n}") for n in range(30)]
    documents(spark, rows).write.parquet(f"{tmp_path}/docs")
    join_key = document_key("doc_id", "text")
    plans = []
    results_df = documents(spark, rows[repeats::2]).select(
        join_key.alias("document"), F.lit("even").alias("finding")
    )
    for name, threshold in {
        "BROADCAST_BYTES": 0,
        "SMALL_INPUT_BYTES": 0,
        "TASK_ROWS": 10,
    }.items():
        monkeypatch.setattr(skew, name, threshold)
    monkeypatch.setattr(
        skew,
        "computed_once",
        lambda df: plans.append(physical_plan(df)) or computed_once(df),
    )

    joined_df = join_document_results(
        nest_row(spark.read.parquet(f"{tmp_path}/docs"), document=join_key), results_df
    )

    read_schemas = set(re.findall("ReadSchema: struct<(.*)>", "\n".join(plans)))
    assert read_schemas == (
        {"doc_id:bigint", "doc_id:bigint,text:string"} if repeats else {"doc_id:bigint"}
    )
    assert ("_salt" in physical_plan(joined_df)) == bool(repeats)
    assert collect_tuples(joined_df, "row.*", "finding") == [
        (*row, None if row[0] % 2 else "even") for row in rows
    ]
