"""Check that the cost of processing a batch depends on the batch, not on the size or age of the stored table."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.sources.keyed_table import KeyedTable
from panelspark.streaming import jobs
from tests.support.frames import assert_same_rows
from tests.support.odd_tables import line

KEY_VALUE_SCHEMA = StructType().add("key", "long").add("value", "long")


def make_key_value_df(spark, start: int, stop: int, value: int):
    return spark.range(start, stop).select(
        F.col("id").alias("key"), F.lit(value).alias("value")
    )


def parquet_row_counts(files) -> list[int]:
    return [
        pq.read_metadata(str(path).removeprefix("file://")).num_rows for path in files
    ]


def test_rows_scanned_per_batch_stay_bounded_as_table_grows_tenfold(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA, buckets=2, bucket_rows=1000
    )
    batch_df = make_key_value_df(spark, 0, 6, 0)
    table.upsert(make_key_value_df(spark, 0, 6_000, 0), 0)
    baseline_rows_scanned = sum(
        parquet_row_counts(table.read(matching=batch_df).inputFiles())
    )
    for batch_id, (start, stop) in enumerate([(6_000, 20_000), (20_000, 60_000)], 1):
        table.upsert(make_key_value_df(spark, start, stop, batch_id), batch_id)
    assert (
        sum(parquet_row_counts(table.read(matching=batch_df).inputFiles()))
        < 1.5 * baseline_rows_scanned
    )
    row_counts = parquet_row_counts(table.read().inputFiles())
    assert sum(row_counts) == 60_000 and max(row_counts) <= 1000
    assert_same_rows(table.read(matching=batch_df), batch_df)


@pytest.mark.parametrize("ordered", [False, True], ids=["by hash", "by key"])
def test_random_upserts_match_reference_dict(spark, tmp_path, ordered):
    position, rng, expected = F.col("key") if ordered else None, random.Random(4), {}
    for batch_id in range(7):
        table = KeyedTable(
            spark,
            str(tmp_path),
            ["key"],
            KEY_VALUE_SCHEMA,
            2,
            max_pieces=3,
            bucket_rows=60,
            position=position,
        )
        start, previous_state = rng.randrange(-100, 150), dict(expected)
        updates = {
            rng.randrange(start, start + 120): batch_id
            for _ in range(rng.choice([0, 20, 90]))
        }
        table.upsert(
            spark.createDataFrame(list(updates.items()), "key int, value int"), batch_id
        )
        expected |= updates
    assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert sorted(map(tuple, table.read(before=6).collect())) == sorted(
        previous_state.items()
    )
    matched = dict(table.read(matching=make_key_value_df(spark, 0, 40, 0)).collect())
    assert matched == {key: value for key, value in expected.items() if 0 <= key < 40}


def test_upsert_keeps_all_rows_of_key_exceeding_bucket_size(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA, buckets=1, bucket_rows=10
    )
    for batch_id in range(2):
        table.upsert(
            make_key_value_df(spark, 0, 50 + batch_id, batch_id).withColumn(
                "key", F.lit(7)
            ),
            batch_id,
        )
    assert [tuple(row) for row in table.read().collect()] == [(7, 1)] * 51


def test_writer_deletes_only_its_own_superseded_files_after_retention(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA, buckets=1).upsert(
        make_key_value_df(spark, 0, 9, 0), 0
    )
    table = KeyedTable(
        spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA, max_pieces=1, keep_versions=2
    )
    for batch_id in range(1, 5):
        table.upsert(make_key_value_df(spark, 0, 1, batch_id), batch_id)
    assert sorted(
        int(path.parent.name[6:]) for path in tmp_path.glob("batch-*/_bucket=*")
    ) == [0, 3, 4]
    assert [int(Path(path).parent.name[6:]) for path in table.unused_folders()] == [
        0,
        3,
    ]
    assert table.read().count() == 9 and dict(table.read(before=4).collect())[0] == 3


def test_orphan_files_from_interrupted_write_are_retained_and_listed_but_not_read(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA, buckets=1)
    make_key_value_df(spark, 0, 5, -1).write.parquet(
        str(tmp_path / "batch-000000000" / "_bucket=0")
    )
    table.upsert(make_key_value_df(spark, 0, 2, 0), 0)
    assert_same_rows(table.read(), make_key_value_df(spark, 0, 2, 0))
    (orphan_dir,) = table.unused_folders()
    assert sum(parquet_row_counts(Path(orphan_dir).glob("*/*.parquet"))) == 5


def test_daily_batch_is_written_in_parallel_and_prunes_other_days(
    spark, tables_of, tmp_path, monkeypatch
):
    scanned_files, original_read = [], KeyedTable.read

    def recording_read(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        scanned_files.extend(
            path.removeprefix("file://")
            for path in df.inputFiles()
            if "seen_lines" in path
        )
        return df

    def ingest_batch(name: str, day: int, amounts: range):
        timestamps = [
            datetime(2024, 3, day) + timedelta(seconds=amount % 60)
            for amount in amounts
        ]
        source_dir = tables_of(
            ledger_lines=[
                line(1, 2024, amount, received_at=ts)
                for amount, ts in zip(amounts, timestamps)
            ]
        )
        (input_dir := tmp_path / "in" / "ledger_lines.parquet").mkdir(
            parents=True, exist_ok=True
        )
        pq.write_table(
            pq.read_table(f"{source_dir}/ledger_lines.parquet"),
            input_dir / f"{name}.parquet",
        )
        scanned_files.clear()
        return jobs.stream_arrival_quality(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    monkeypatch.setattr(KeyedTable, "read", recording_read)
    for batch_id, day in enumerate((1, 2)):
        ingest_batch(f"day-{day}", day, range(20_000))
        row_counts = parquet_row_counts(
            (tmp_path / "out" / "seen_lines" / f"batch-{batch_id:09d}").glob(
                "*/*.parquet"
            )
        )
        assert (
            not scanned_files and sum(row_counts) == 20_000 and max(row_counts) < 8_000
        )
    counts_df = ingest_batch("again", 1, range(19_000, 21_000))
    scanned_days = {
        day.day
        for path in scanned_files
        for day in pq.ParquetFile(path).read(["arrival_date"])[0].unique().to_pylist()
    }
    assert scanned_days == {1}
    assert_same_rows(counts_df, [{"n_lines": 42_000, "n_repeats": 1_000}])


@pytest.mark.parametrize("broadcast", [0, 1000], ids=["large batches", "small batches"])
def test_add_deduplicates_rows_across_bucket_splits_and_replays(
    spark, tmp_path, monkeypatch, broadcast
):
    monkeypatch.setattr(
        "panelspark.sources.keyed_table.MAX_BROADCAST_POSITIONS", broadcast
    )
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA.names,
        KEY_VALUE_SCHEMA,
        2,
        max_pieces=2,
        bucket_rows=60,
    )
    rng, seen = random.Random(1), set()
    for batch_id, batch_size in enumerate([90, 15, 0, 120]):
        rows = [(rng.randrange(80), rng.choice([None, 1])) for _ in range(batch_size)]
        for _ in range(2):
            added = list(
                map(
                    tuple,
                    table.add(
                        spark.createDataFrame(rows, KEY_VALUE_SCHEMA).coalesce(1),
                        batch_id,
                    ).collect(),
                )
            )
            assert len(added) == len(set(added)) and set(added) == set(rows) - seen
        seen.update(rows)
    assert set(map(tuple, table.read().collect())) == seen and sum(
        parquet_row_counts(table.read().inputFiles())
    ) == len(seen)
