"""Incremental tables reach the same final state regardless of input batching or job interruptions."""

import json
import shutil
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from panelspark.plans.refresh import refresh_dataset_upsert
from panelspark.sources.keyed_table import KeyedTable
from panelspark.sources.outputs import OutputFolder
from panelspark.streaming import jobs, live_tables
from panelspark.streaming.feeds import read_table_stream
from tests.support.frames import assert_same_rows, to_pandas
from tests.support.odd_tables import line, response
from tests.support.xlsx import workbook

KEY_VALUE_SCHEMA = StructType().add("key", "integer").add("value", "string")


@pytest.fixture
def stop_after_write(monkeypatch):
    """Simulate a process crash by raising after the first successful write of the given batch."""

    def inject_failure(failing_batch_id: int) -> None:
        original_write = KeyedTable._write

        def write_then_fail(table, rows, retained, batch_id):
            original_write(table, rows, retained, batch_id)
            if batch_id == failing_batch_id:
                monkeypatch.setattr(KeyedTable, "_write", original_write)
                raise RuntimeError("stopped")

        monkeypatch.setattr(KeyedTable, "_write", write_then_fail)

    return inject_failure


@pytest.fixture
def deliver(spark, tables_of, tmp_path):
    """Append rows to a source table as a new Parquet file, run a streaming job, and return the output table."""

    def append_and_run(job, table_name: str, rows: list[dict]) -> pd.DataFrame:
        table_dir = tmp_path / "in" / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        shutil.copy(
            Path(tables_of(**{table_name: rows})) / f"{table_name}.parquet",
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
        return to_pandas(job(spark, str(tmp_path / "in"), str(tmp_path / "out")))

    return append_and_run


def test_keyed_table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA, buckets=1, max_pieces=2
    )

    def read_rows(**options) -> list[tuple]:
        return sorted(map(tuple, table.read(**options).collect()))

    assert read_rows() == [] and table.last_batch() is None
    table.upsert(
        spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], KEY_VALUE_SCHEMA), 0
    )
    table.upsert(spark.createDataFrame([(1, "d")], KEY_VALUE_SCHEMA), 1)
    table.upsert(spark.createDataFrame([(1, "ignored")], KEY_VALUE_SCHEMA), 1)
    shutil.copytree(
        tmp_path / "batch-000000000",
        tmp_path / "batch-000000002",
        ignore=lambda *_: ["_APPLIED"],
    )
    assert read_rows() == [(1, "d"), (2, "c")] and not table.has_applied(2)
    table.upsert(spark.createDataFrame([(3, "e")], KEY_VALUE_SCHEMA), 2)
    assert read_rows() == [(1, "d"), (2, "c"), (3, "e")] and read_rows(before=1) == [
        (1, "a"),
        (1, "b"),
        (2, "c"),
    ]
    assert all("batch-000000002" in path for path in table.read().inputFiles())


def test_single_key_batch_reads_and_compacts_only_its_bucket(spark, tmp_path):
    initial_df = spark.createDataFrame(
        [(key, "old") for key in range(100)], KEY_VALUE_SCHEMA
    )
    KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA, buckets=8).upsert(
        initial_df, 0
    )
    table = KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA, max_pieces=2)
    update_df = spark.createDataFrame([(7, "new")], KEY_VALUE_SCHEMA)
    for batch_id in (1, 2):
        assert (
            len(
                {
                    Path(path).parent.name
                    for path in table.read(matching=update_df).inputFiles()
                }
            )
            == 1
        )
        table.upsert(update_df, batch_id)
    batch_dirs = sorted(
        Path(path).parent.parent.name for path in table.read().inputFiles()
    )
    assert batch_dirs == ["batch-000000000"] * 7 + ["batch-000000002"]
    assert_same_rows(table.read(), initial_df.where("key != 7").union(update_df))
    assert_same_rows(table.read(matching=update_df), update_df)


@pytest.mark.parametrize("year", [2023, 2025])
def test_refresh_ingests_rows_appended_to_latest_batch(
    spark, tables_of, tmp_path, stop_after_write, year
):
    drivers = [
        {"row_id": 1, "fund_id": 1, "year": 2020, "received_at": datetime(2021, 1, 1)}
    ]
    arrivals = {
        7: datetime(2021, 1, 1),
        100: datetime(year, 2, 1),
        50: datetime(year, 9, 1),
        1: datetime(2026, 1, 1),
    }
    lines = [
        line(1, 2020, amount, received_at=received_at)
        for amount, received_at in arrivals.items()
    ]

    def refresh(n_lines: int):
        input_dir = tables_of(ledger_lines=lines[:n_lines], coverage_rows=drivers)
        return refresh_dataset_upsert(spark, input_dir, str(tmp_path))

    assert_same_rows(refresh(2), [{"spend_total": 107, "n_lines": 2}])
    stop_after_write(year * 1_000_000 + 1)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh(3)
    assert_same_rows(
        refresh(4), [{"spend_total": 158, "n_lines": 4, "last_batch": 2026}]
    )


def test_stream_rejects_modified_single_file_source(spark, tables_of, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    input_dir = tables_of(ledger_lines=[line(1, 2020, 5)])
    read_table_stream(spark, input_dir, "ledger_lines", output, 1)
    shutil.copy(
        f"{tables_of(ledger_lines=[line(1, 2020, 5), line(1, 2021, 6)])}/ledger_lines.parquet",
        input_dir,
    )
    with pytest.raises(ValueError, match="changed"):
        read_table_stream(spark, input_dir, "ledger_lines", output, 1)


def test_detects_duplicates_across_batches(deliver):
    lines = [line(1, 2020, 5), line(1, 2020, 5), line(1, None, None, note="")]
    deliver(jobs.stream_arrival_quality, "ledger_lines", lines)
    counts = deliver(
        jobs.stream_arrival_quality,
        "ledger_lines",
        [*lines[1:], line(1, None, None), line(1, 2023, 5)],
    )
    expected = {
        "arrival_month": "2024-03",
        "n_lines": 7,
        "n_no_year": 3,
        "n_no_amount": 3,
        "n_late": 3,
        "n_repeats": 3,
    }
    assert_same_rows(counts, [expected])


def test_refresh_resumes_after_failure_and_is_idempotent(
    spark, data_dir, result, tmp_path, stop_after_write
):
    initial_df = refresh_dataset_upsert(
        spark, data_dir, str(tmp_path), through_batch=2023
    )
    assert set(to_pandas(initial_df).last_batch) == {2023}
    stop_after_write(2025_000_000)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh_dataset_upsert(spark, data_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            refresh_dataset_upsert(spark, data_dir, str(tmp_path)),
            result("refresh_dataset_upsert"),
        )


@pytest.mark.parametrize(
    "name", [name for name in dir(jobs) if name.startswith("stream_")]
)
def test_stream_recovers_from_failure_between_write_and_commit(
    spark, data_dir, result, tmp_path, stop_after_write, name
):
    expected = result(name)
    stop_after_write(0)
    with pytest.raises(StreamingQueryException, match="stopped"):
        getattr(jobs, name)(spark, data_dir, str(tmp_path), batches=2)
    assert not spark.streams.active
    assert_same_rows(
        getattr(jobs, name)(spark, data_dir, str(tmp_path), batches=2), expected
    )


def test_aggregates_late_lines_and_quarantines_incomplete_lines(
    spark, deliver, tmp_path
):
    deliver(
        jobs.stream_category_totals,
        "ledger_lines",
        [line(1, 2020, 5), line(1, None, 1)],
    )
    totals = deliver(
        jobs.stream_category_totals,
        "ledger_lines",
        [line(1, 2020, 5, " sdo"), line(1, 2020, None)],
    )
    assert_same_rows(
        totals, [{"year": 2020, "category": "sdo", "amount": 10, "n_lines": 2}]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "rejected_lines")),
        {"reason": ["no_amount", "no_year"]},
    )


def test_totals_are_fully_replaced_only_by_newer_readable_workbook(deliver, tmp_path):
    def ingest_workbook(day: int, years: list[int] | None) -> list[int]:
        content = (
            None
            if years is None
            else workbook(
                {"SDO": [["ANO", "Despesas"], *[[year, 1] for year in years]]}
            )
        )
        row = {
            "workbook_id": day,
            "fund_id": 1,
            "received_at": datetime(2024, 1, day),
            "file_name": "a",
            "content": content,
        }
        return sorted(deliver(jobs.stream_latest_workbook, "workbooks", [row]).year)

    assert ingest_workbook(2, [2019, 2020]) == [2019, 2020]
    assert ingest_workbook(9, None) == [2019, 2020]
    assert ingest_workbook(3, [2020, 2021]) == [2020, 2021]
    assert ingest_workbook(5, []) == []
    assert ingest_workbook(4, [2022]) == []
    assert_same_rows(
        pd.read_parquet(tmp_path / "out" / "rejected_workbooks"),
        [{"workbook_id": 9, "reason": "unreadable"}],
    )


def test_out_of_order_response_inserts_new_years_without_overwriting(deliver):
    def make_batch(response_id: int, day: int, values: dict) -> list[dict]:
        rows = [{"date": str(year), "value": value} for year, value in values.items()]
        return [
            response(
                response_id, json.dumps([{}, rows]), fetched_at=datetime(2024, 1, day)
            )
        ]

    deliver(
        jobs.stream_indicator_upsert,
        "indicator_responses",
        make_batch(1, 5, {2020: 1.5, 2021: None}),
    )
    values = deliver(
        jobs.stream_indicator_upsert,
        "indicator_responses",
        make_batch(2, 4, {2019: 7, 2020: 8, 2021: 9}),
    )
    assert_same_rows(
        values,
        {"year": [2019, 2020, 2021], "value": [7, 1.5, None], "response_id": [2, 1, 1]},
    )


def test_live_table_runs_with_processing_time_trigger(spark, tables_of, tmp_path):
    payload = '[{}, [{"date": "2020", "value": 1.5}]]'
    input_dir = tables_of(
        indicator_responses=[
            response(1, payload),
            response(2, payload, http_status=503),
        ]
    )
    output = OutputFolder(spark, str(tmp_path))
    table = live_tables.indicator_values(
        read_table_stream(spark, input_dir, "indicator_responses", output, 1), output
    )
    for query in table.start("1 second"):
        query.processAllAvailable()
        query.stop()
    assert_same_rows(table.read(), [{"year": 2020, "value": 1.5, "response_id": 1}])
    assert_same_rows(
        spark.read.parquet(output.path("rejected_responses")),
        [{"response_id": 2, "reason": "http_error"}],
    )
