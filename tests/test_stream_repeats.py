"""Streaming counts of duplicate periods match batch counts over the full table."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelspark import PanelIndex
from panelspark.sources.keyed_table import KeyedTable
from panelspark.sources.outputs import OutputFolder
from panelspark.streaming.jobs import stream_duplicate_years
from panelspark.streaming.repeats import repeated_periods
from tests.support.frames import assert_same_rows, to_pandas

COLUMNS = {
    "region": pa.string(),
    "quarter": pa.int64(),
    "net.sales": pa.float64(),
    "units": pa.int64(),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Append a batch of rows, restart the stream, and return its duplicate metrics by region."""

    def process_batch(rows: list[tuple]) -> dict:
        (input_dir := tmp_path / "in").mkdir(exist_ok=True)
        batch = pa.Table.from_pylist(
            [dict(zip(COLUMNS, row)) for row in rows], pa.schema(COLUMNS)
        )
        pq.write_table(batch, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
        reader = spark.readStream.schema(
            "region string, quarter long, `net.sales` double, units long"
        )
        index = PanelIndex(keys=("region",), period="quarter")
        output = OutputFolder(spark, str(tmp_path / "out"))
        stream = repeated_periods(
            reader.parquet(str(input_dir)), index, ["net.sales", "units"], output
        )
        return {
            region: tuple(metrics) for region, *metrics in stream.catch_up().collect()
        }

    return process_batch


def test_distinguishes_exact_duplicates_from_revisions_across_batches(deliver):
    assert deliver([]) == {}
    first_batch = [
        ("a", 1, 0.0, 1),
        ("a", 2, 5.0, None),
        ("a", None, 1.0, 1),
        (None, 1, 0.0, 1),
        ("b", 2**40, 1.0, 1),
    ]
    assert deliver(first_batch)["a"] == (3, 0, [], 0, 0, [])
    second_batch = [
        ("a", 1, -0.0, 1),
        ("a", 2, None, 5),
        ("a", 2, None, 5),
        ("a", None, 2.0, 1),
        ("a", 0, 1.0, 1),
    ]
    assert deliver([*second_batch, (None, 1, 0.0, 1), ("b", 2**41, 1.0, 1)]) == {
        "a": (8, 4, [1, 2], 2, 2, [2]),
        None: (2, 1, [1], 1, 0, []),
        "b": (2, 0, [], 0, 0, []),
    }


def test_hot_key_is_split_across_tasks_and_state_reads_prune_other_periods(
    deliver, tmp_path, monkeypatch
):
    scanned_batches = set()
    original_read = KeyedTable.read

    def recording_read(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        scanned_batches.update(
            path.split("/")[-3] for path in df.inputFiles() if "seen_versions" in path
        )
        return df

    monkeypatch.setattr(KeyedTable, "read", recording_read)
    for batch_id, quarter in enumerate((7, 8)):
        deliver([("a", quarter, 1.0, units) for units in range(20_000)])
        state_files = (
            tmp_path / "out" / "seen_versions" / f"batch-{batch_id:09d}"
        ).glob("*/*.parquet")
        assert (
            not scanned_batches
            and max(pq.read_metadata(path).num_rows for path in state_files) < 8_000
        )
    metrics = deliver([("a", 7, 1.0, units) for units in range(19_000, 21_000)])
    assert metrics == {"a": (42_000, 41_998, [7, 8], 1_000, 40_998, [7, 8])}
    assert scanned_batches == {"batch-000000000"}


def test_non_finite_values_are_treated_as_null(spark, tables_of):
    rows = [
        {
            "row_id": row_id,
            "fund_id": 1,
            "year": 2020,
            "inflation": value,
            "received_at": datetime(2021, 1, row_id),
        }
        for row_id, value in enumerate([None, math.nan, math.inf, 0.5], 1)
    ]
    actual = to_pandas(
        stream_duplicate_years(spark, tables_of(coverage_rows=rows), batches=1)
    )
    assert_same_rows(
        actual,
        [
            {
                "n_duplicates": 3,
                "n_resent": 2,
                "n_revisions": 1,
                "revised_years": (2020,),
            }
        ],
    )
