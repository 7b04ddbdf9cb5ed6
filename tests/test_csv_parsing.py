"""Check that CSV parsing optimizations do not change results. All inputs, including malformed ones, are synthetic."""

import csv
import io
import itertools
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelspark.functions import text
from panelspark.plans.imports import csv_to_ledger_lines
from panelspark.runtime import finely_split
from panelspark.sources import csv_ledgers

SHORT_TEXTS = [
    "".join(chars)
    for length in range(7)
    for chars in itertools.product('é",\r\n', repeat=length)
]
MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
COMMON_CASES = {
    text.parse_id: {"0": 0, "007": 7, "9" * 18: 10**18 - 1, None: None},
    text.parse_whole_number: {"03": 3, "2020": 2020, "9" * 9: 10**9 - 1, None: None},
    text.parse_money: {
        "-0.00": 0,
        "7": 7,
        "-12.5": Decimal("-12.5"),
        f"{'9' * 16}.99": 10**16 - Decimal("0.01"),
    },
    text.parse_time: {
        "2021-02-03 04:05:06.000007": datetime(2021, 2, 3, 4, 5, 6, 7),
        "2021-02-30": None,
    },
}
EDGE_CASES = {
    text.parse_id: {
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "\xa0-7 ": -7,
        "7.0": None,
        "": None,
    },
    text.parse_whole_number: {
        str(2**31 - 1): 2**31 - 1,
        str(2**31): None,
        "2e3": 2000,
        "7\n": 7,
        "7.5": None,
    },
    text.parse_money: {
        "1.230": Decimal("1.23"),
        "1.235": None,
        str(10**16): None,
        "+.5": Decimal("0.5"),
        "-": None,
    },
    text.parse_time: {
        "\xa02021-02-03T04:05 ": datetime(2021, 2, 3, 4, 5),
        "2021": None,
    },
}


def reference_csv_records(content: str) -> list[list[str]]:
    return list(filter(None, csv.reader(io.StringIO(content, newline=""))))


@pytest.mark.parametrize("parse", COMMON_CASES)
def test_common_values_use_fast_path_and_edge_cases_still_parse(
    spark, monkeypatch, parse
):
    def parse_all(values) -> dict:
        df = spark.createDataFrame(pa.table({"text": list(values)}))
        return dict(df.select("text", parse(F.col("text"))).collect())

    assert parse_all(EDGE_CASES[parse]) == EDGE_CASES[parse]
    monkeypatch.setattr(text, "_if_spelled_as", lambda *_: F.lit(None).cast("string"))
    assert parse_all(COMMON_CASES[parse]) == COMMON_CASES[parse]


def test_ledger_validation_uses_multiple_partitions_per_core(
    spark, tmp_path, monkeypatch
):
    original_validate = csv_ledgers.judged_records
    partition_counts = []
    session = spark.newSession()

    def record_partition_count(parsed_df):
        partition_counts.append(
            parsed_df.select(F.spark_partition_id()).distinct().count()
        )
        return original_validate(parsed_df)

    monkeypatch.setattr(csv_ledgers, "judged_records", record_partition_count)
    for i in range(30):
        (tmp_path / f"{i}.csv").write_text(f"ano,tipo,valor\n2020,SDO,{i}\n")
    assert csv_to_ledger_lines(session, str(tmp_path)).count() == 30
    assert (
        partition_counts[0] > 4 * spark.sparkContext.defaultParallelism
        and session.conf.get(MIN_PARTITIONS_KEY, None) is None
    )


def test_explicit_min_partitions_setting_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(MIN_PARTITIONS_KEY, "3")
    with finely_split(session):
        assert session.conf.get(MIN_PARTITIONS_KEY) == "3"
    assert session.conf.get(MIN_PARTITIONS_KEY) == "3"
