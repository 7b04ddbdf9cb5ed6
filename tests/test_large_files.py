"""Reading a CSV file in chunks gives the same result as reading it whole. All test files are synthetic."""

import codecs
import csv
import io
import random

import pandas as pd
import pytest
from panelspark.plans import csv_intake, workbook_intake
from panelspark.runtime import checkpoint
from panelspark.sources.files import list_files
from tests.support.frames import assert_same_rows, to_pandas
from tests.support.odd_tables import make_edge_case_tables


def write_files(directory, contents) -> str:
    directory.mkdir()
    for i, text in enumerate(contents):
        (directory / f"{i} a+%.csv").write_bytes(text.encode())
    return str(directory)


def test_list_files_includes_empty_files_with_consistent_path_format(spark, tmp_path):
    for name, content in {
        "a b+%é/x.bin": b"12",
        "a b+%é/y.bin": b"",
        "z.bin": b"",
        "other.txt": b"",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    paths = [f"file:{tmp_path}/{name}.bin" for name in ("a b+%é/x", "a b+%é/y", "z")]
    assert_same_rows(
        list_files(spark, str(tmp_path), "*.bin"), {"path": paths, "length": [2, 0, 0]}
    )


def test_empty_files_are_rejected(spark, data_dir, tmp_path):
    (partition := tmp_path / "in" / "fund_id=7").mkdir(parents=True)
    for name in ("sent.csv", "sent.xlsx"):
        (partition / name).touch()
    csv_intake.load_dataset_files(
        spark, data_dir, str(tmp_path / "a"), csv_dir=str(partition.parent)
    )
    workbook_intake.workbooks_to_dataset(
        spark, data_dir, str(tmp_path / "b"), workbook_dir=str(partition.parent)
    )
    assert_same_rows(
        pd.read_parquet(tmp_path / "a" / "rejected_files"),
        [{"fund_id": 7, "reason": "empty"}],
    )
    assert_same_rows(
        pd.read_parquet(tmp_path / "b" / "rejected_workbooks"),
        [{"fund_id": 7, "reason": "unreadable"}],
    )
