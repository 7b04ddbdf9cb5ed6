"""Every CSV ledger record is either imported or rejected. All test files, including their errors, are synthetic."""

import csv
import io
import os
import random
from datetime import datetime, timezone
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest

from panelspark.plans.datasets import yearly_totals
from panelspark.plans.imports import csv_to_ledger_lines
from tests.support.frames import assert_same_rows, to_pandas

HEADER = ["fund_id", "year", "month", "category", "amount", "received_at", "note"]
VALID_RECORD = dict(
    zip(
        HEADER,
        [
            "9007199254740993",
            "2020",
            "3",
            "SDO",
            "12.5",
            "2021-02-03 04:05:06.000007",
            "",
        ],
    )
)
INVALID_FIELDS_BY_REASON = {
    "bad_fund_id": [{"fund_id": "7.5"}, {"fund_id": "9" * 20}],
    "bad_year": [{"year": "2020.5"}, {"year": "MMXX"}],
    "bad_month": [{"month": "0"}, {"month": "13"}, {"month": "May"}],
    "bad_amount": [
        {"amount": text}
        for text in ("1.234,56", "0.001", "NaN", "1e16", "1e-999999999", "7d")
    ],
    "bad_received_at": [
        {"received_at": "2021-02-30"},
        {"received_at": "2021"},
        {"received_at": "2021-02-03 04:05Z"},
    ],
    "no_category": [{"category": ""}, {"category": " \t"}],
}


def as_csv(records, **dialect) -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue().encode()


@pytest.fixture
def load(spark, tmp_path):
    """Import the given files and return the ledger lines, rejected records and per-file audit table."""

    def run_import(
        files: dict[str, bytes], session=spark, **options
    ) -> list[pd.DataFrame]:
        (tmp_path / "in").mkdir(exist_ok=True)
        for name, content in files.items():
            (path := tmp_path / "in" / name).parent.mkdir(exist_ok=True)
            path.write_bytes(content)
            os.utime(path, (0, datetime(2024, 3, 1, tzinfo=timezone.utc).timestamp()))
        lines = to_pandas(
            csv_to_ledger_lines(
                session, str(tmp_path / "in"), str(tmp_path / "out"), **options
            )
        )
        rejects, audit = (
            pd.read_parquet(tmp_path / "out" / name)
            for name in ("rejected_records", "files")
        )
        names = {
            file_id: path.rpartition("/")[2]
            for file_id, path in zip(audit.file_id, audit.file_name)
        }
        originals = [
            names.get(file_id)
            for file_id in pq.read_table(tmp_path / "out" / "files")[
                "copy_of"
            ].to_pylist()
        ]
        return [
            lines,
            rejects,
            audit.assign(name=list(names.values()), original=originals),
        ]

    return run_import


def test_import_parses_headers_per_file_and_feeds_yearly_totals(spark, load, tmp_path):
    lines, rejects, audit = load(
        {
            "fund_id=4/a.csv": "﻿ Total ,VALOR,Tipo,Ano\r\n99,1.10, sdo,2020.0\r\n\r\n99,-2E1,CMS,2020\r\n".encode(),
            "b.csv": as_csv(
                [
                    HEADER,
                    VALID_RECORD.values(),
                    ["5", "", " ", "CMS", "", "", 'a "b",\nc'],
                ]
            ),
            "no_amount.csv": b"ano,tipo\n2020,SDO\n",
            "header_only.csv": b"ano,tipo,valor\n",
            "zero.csv": b"",
        }
    )
    modified_at = datetime(2024, 3, 1)
    received_at = datetime(2021, 2, 3, 4, 5, 6, 7)
    expected = [
        (4, 2020, None, " sdo", Decimal("1.10"), modified_at, None, 1),
        (4, 2020, None, "CMS", Decimal("-20.00"), modified_at, None, 2),
        (2**53 + 1, 2020, 3, "SDO", Decimal("12.50"), received_at, None, 1),
        (5, None, None, "CMS", None, modified_at, 'a "b",\nc', 2),
    ]
    assert_same_rows(
        lines,
        pd.DataFrame(expected, columns=[*HEADER, "record_number"]),
        ["fund_id", "record_number"],
    )
    expected_audit = [
        ("a.csv", None, 2, Decimal("-18.90")),
        ("b.csv", None, 2, Decimal("12.50")),
        ("no_amount.csv", "no_amount_column", 0, None),
        ("header_only.csv", None, 0, None),
        ("zero.csv", "empty", 0, None),
    ]
    assert_same_rows(
        audit,
        pd.DataFrame(expected_audit, columns=["name", "reason", "n_lines", "amount"]),
        ["name"],
    )
    assert rejects.empty
    totals = yearly_totals(spark, str(tmp_path / "out"))
    assert_same_rows(
        totals,
        {
            "fund_id": [4, 2**53 + 1],
            "spend_total": [Decimal("-18.90"), Decimal("12.50")],
        },
    )


def test_file_deduplication_keeps_earliest_file(load, tmp_path):
    content = as_csv([HEADER, VALID_RECORD.values()])
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "z.csv").write_bytes(content)
    os.utime(
        tmp_path / "in" / "z.csv",
        (0, datetime(2023, 3, 1, tzinfo=timezone.utc).timestamp()),
    )
    lines, _, audit = load({"a.csv": content, "b.csv": content}, skip_copies=True)
    assert_same_rows(
        audit,
        {"name": ["a.csv", "b.csv", "z.csv"], "original": ["z.csv", "z.csv", None]},
        ["name"],
    )
    assert len(lines) == 1


@pytest.mark.parametrize("skip_copies", [False, True])
def test_empty_directory_produces_empty_tables(load, skip_copies):
    lines, rejects, audit = load({}, skip_copies=skip_copies)
    assert list(lines.columns) == [*HEADER, "file_id", "record_number"]
    assert lines.empty and rejects.empty and audit.empty
