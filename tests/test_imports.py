"""Datasets survive an export/import round trip unchanged and can then be analysed."""

from datetime import datetime

import pandas as pd

from panelspark.domain import (
    CATEGORIES,
    CATEGORY_COLUMNS,
    DRIVER_HEADERS,
    DRIVER_SHEET,
    DRIVERS,
)
from panelspark.plans import imports, overview
from tests.support.frames import assert_same_rows
from tests.support.odd_tables import make_valid_rows
from tests.support.xlsx import workbook

DATASET = pd.DataFrame(make_valid_rows(7, range(2010, 2020))).drop(columns="row_id")


def test_csv_round_trip_needs_no_other_table(spark, tmp_path):
    (tmp_path / "fund_id=7").mkdir()
    csv_df = DATASET.rename(columns=DRIVER_HEADERS).rename(
        columns=lambda name: name.replace("spend_", "despesa_")
    )
    csv_df.to_csv(tmp_path / "fund_id=7" / "dataset.csv", index=False)
    imported = imports.csv_to_fund_years(
        spark, str(tmp_path), str(tmp_path / "out"), csv_dir=str(tmp_path)
    )
    assert_same_rows(imported, DATASET, rtol=0, atol=0)
    assert_same_rows(
        overview.last_complete_row(spark, str(tmp_path / "out")),
        [{"fund_id": 7, "complete_year": 2019}],
    )


def test_imports_latest_valid_workbook(spark, tables_of, tmp_path):
    def build_workbook(dataset: pd.DataFrame) -> bytes:
        sheets = {
            DRIVER_SHEET: [
                [None, *DRIVER_HEADERS.values()],
                *dataset[["year", *DRIVERS]].values.tolist(),
            ]
        }
        for name, column in zip(CATEGORIES, CATEGORY_COLUMNS):
            sheets[name] = [
                ["ANO", "Despesas"],
                *dataset[["year", column]].values.tolist(),
            ]
        return workbook(sheets)

    versions = [
        {
            "workbook_id": 10 - day,
            "fund_id": 7,
            "received_at": datetime(2024, 1, day),
            "file_name": "a",
            "content": content,
        }
        for day, content in enumerate(
            [build_workbook(DATASET * 2), build_workbook(DATASET), b""], 1
        )
    ]
    imported = imports.workbooks_to_fund_years(
        spark, tables_of(workbooks=versions), str(tmp_path)
    )
    assert_same_rows(imported, DATASET)
    assert_same_rows(
        pd.read_parquet(tmp_path / "imported_files"), [{"fund_id": 7, "workbook_id": 8}]
    )
    assert imported.select("row_id").distinct().count() == len(DATASET)


def test_csv_import_uses_latest_loaded_file_per_fund(result, table):
    loaded = result("load_dataset_files").merge(
        table("dataset_files").drop("content").to_pandas()
    )
    latest_file_ids = (
        loaded.sort_values(["received_at", "file_id"]).groupby("fund_id").file_id.last()
    )
    expected = loaded[loaded.file_id.isin(latest_file_ids)][
        ["fund_id", "year", "spend_total", "employed", "inflation"]
    ]
    assert_same_rows(result("csv_to_fund_years"), expected)


def test_csv_import_assigns_unique_ordered_row_ids_and_reports_unused_columns(
    spark, tables_of, tmp_path
):
    files = [
        {
            "file_id": file_id,
            "fund_id": fund_id,
            "received_at": datetime(2024, 1, 1),
            "content": "ano,x\n2020\n2021",
        }
        for fund_id, file_id in enumerate([-(2**63), 5, 5 + 2**43, 2**63 - 1])
    ]
    imported = imports.csv_to_fund_years(
        spark, tables_of(dataset_files=files), str(tmp_path)
    ).toPandas()
    row_ids = imported.sort_values(["fund_id", "year"]).row_id
    assert len(row_ids) == 8 and row_ids.is_unique and row_ids.is_monotonic_increasing
    assert_same_rows(
        pd.read_parquet(tmp_path / "unused_columns"),
        {"position": [2] * 4, "header": "x"},
    )
