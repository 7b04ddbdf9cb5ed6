"""Synthetic funds and files covering the edge cases and data quality defects that the jobs must handle."""

import itertools
import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from panelspark.domain import CATEGORIES, CATEGORY_COLUMNS, DRIVER_SHEET, GDP_INDICATOR
from panelspark.sources.tables import SCHEMAS
from tests.support.xlsx import RawCell, workbook

FIRST_ID = 9_000_000
NOON = datetime(2024, 3, 1, 12)


def write_tables(
    output_dir: Path,
    rows_by_table: dict[str, list[dict]],
    sample_dir: Path,
    keep_sample: bool,
) -> str:
    for name in SCHEMAS:
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        synthetic = pa.Table.from_pylist(rows_by_table.get(name, []), sample.schema)
        pq.write_table(
            pa.concat_tables([sample, synthetic]) if keep_sample else synthetic,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_valid_rows(fund_id: int, years) -> list[dict]:
    """Build valid wide-format rows. Row IDs decrease over time, since chronological IDs are not guaranteed."""
    rng, rows = np.random.default_rng(fund_id), []
    for i, year in enumerate(years):

        def sample_trend(base: float, growth: float = 1.03**i) -> float:
            return round(base * growth * rng.uniform(0.95, 1.05), 2)

        row = {
            name: sample_trend(1e6)
            for name in ("population", "labour_force", "employed", "gdp_nominal")
        }
        row |= {
            name: int(sample_trend(5e4))
            for name in ("insured", "pensioners_fund", "pensioners_state", "mean_wage")
        }
        row |= {
            name: rng.uniform(-0.05, 0.1)
            for name in ("cover_employed", "cover_resident", "gdp_growth", "inflation")
        }
        row |= {name: sample_trend(1e7) for name in CATEGORY_COLUMNS}
        row |= {
            "beneficiaries": int(sample_trend(9e4)),
            "pensioners_total": row["pensioners_fund"] + row["pensioners_state"],
        }
        total = round(sum(row[name] for name in CATEGORY_COLUMNS), 2)
        rows.append(
            {
                "row_id": fund_id * 1000 - i,
                "fund_id": fund_id,
                "year": year,
                **row,
                "spend_total": total,
            }
        )
    return rows


def _fund_years() -> list[dict]:
    fund_ids = itertools.count(FIRST_ID)
    default_years = range(2003, 2024)
    histories = [range(2024 - n, 2024) for n in (1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 13, 14)]
    histories += [
        [None, None],
        [2020] * 9,
        [1900, 2001, 2001, None, *range(2005, 2020, 2)],
        sorted([*default_years] * 5),
    ]
    rows = [
        row for years in histories for row in make_valid_rows(next(fund_ids), years)
    ]
    defects = [
        lambda i, row: {"spend_total": 123456789.1},
        lambda i, row: {"spend_total": 0.0},
        lambda i, row: {"spend_total": None},
        lambda i, row: {"spend_total": -row["spend_total"]},
        lambda i, row: {"spend_total": 5e7 + 1e6 * i},
        lambda i, row: {"spend_total": 1e6 + 2048.0 * row["insured"]},
        lambda i, row: {"spend_total": 7e7 if i < 18 else 9.1e7},
        lambda i, row: {
            "spend_total": [row["spend_total"], math.nan, math.inf, 0.0, 9e9][
                i % 8 if i % 8 < 5 else 0
            ]
        },
        lambda i, row: {"insured": None},
        lambda i, row: {
            "insured": 0 if i in (7, 20) else row["insured"],
            "spend_amed": 0.0,
        },
        lambda i, row: {
            "employed": None if i in (0, 5, 20) else row["employed"],
            "inflation": -math.inf,
        },
        lambda i, row: {
            "population": 4.0 * row["insured"],
            "employed": 2.0 * row["insured"] + 100,
        },
        lambda i, row: {
            "population": 500000.1,
            "labour_force": 250000.3,
            "inflation": 0.1,
            "mean_wage": 700 + 5 * i,
        },
        lambda i, row: {
            "population": 0.3,
            "gdp_growth": 0.1,
            "inflation": 0.1,
            "insured": 7,
        },
        lambda i, row: {"inflation": {3: -1.0, 9: -2.5}.get(i, row["inflation"])},
    ]
    for defect in defects:
        rows += [
            row | defect(i, row)
            for i, row in enumerate(make_valid_rows(next(fund_ids), default_years))
        ]
    return rows


def line(
    fund_id: int, year: int | None, amount, category: str = "SDO", **overrides
) -> dict:
    amount = None if amount is None else round(Decimal(str(amount)), 2)
    return {
        "fund_id": fund_id,
        "year": year,
        "category": category,
        "amount": amount,
        "received_at": NOON,
        **overrides,
    }


def _ledger_lines() -> list[dict]:
    rng = np.random.default_rng(7)
    series = [
        ["5.00"],
        [0, 5],
        [1, 2, 4],
        ["400000000.10"] * 12,
        [0] * 9,
        [10] * 5 + [13] * 3,
        [1, 2, 3, 4, 5, 6, 7, 100],
        ["0.10", "0.20", "0.30", "0.40", "0.50", "0.60", "0.70", "1.15"],
        [10**9 + 125_000 * i for i in range(15)],
        [10**6 + 1000 * i * i for i in range(14)],
        -rng.uniform(1e5, 2e5, 11),
        rng.normal(0, 1e4, 30),
        rng.uniform(1e6, 2e6, 6),
        rng.uniform(1e6, 2e6, 20).cumsum(),
    ]
    rows = [
        line(FIRST_ID + i, 2024 - len(s) + t, v)
        for i, s in enumerate(series)
        for t, v in enumerate(s)
    ]
    fund_id = FIRST_ID + len(series)
    rows += [
        line(fund_id, None, 1),
        line(fund_id, 2020, None),
        line(fund_id + 1, 2020, 5),
        line(fund_id + 1, 2020, -5, " Cms "),
    ]
    rows += [
        line(fund_id + 1, 1900, 1, category)
        for category in ("PRÓTESE", "protese", "\tsdo", "")
    ]
    rows += [
        line(fund_id + 1, 2001, 1, note=note)
        for note in (None, None, "", "x" * 5000, "x" * 4999 + "y")
    ]
    rows += [
        line(fund_id + 1, 2001, 1, received_at=NOON.replace(microsecond=1), month=month)
        for month in (None, 0, 13)
    ]
    months = [(2015 + t // 12, t % 12 + 1) for t in range(72)]
    for t, (year, month) in enumerate(months):
        rows.append(line(fund_id + 2, year, 1000 + 10 * t + 50 * month, month=month))
        rows.append(line(fund_id + 3, year, "77.70", month=month))
        rows += [line(fund_id + 4, year, rng.normal(0, 100) + month, month=month)] * (
            t % 7 > 0
        )
        rows += [line(fund_id + 5, year, t, month=month)] * (month != 8)
    return rows


def _coverage_rows() -> list[dict]:
    rows = []
    for fund_offset in (0, 3, 8, 11, 13, 50):
        for row in make_valid_rows(
            FIRST_ID + fund_offset, [None, *range(2008, 2026), 2020, 2020, 2021]
        ):
            revision = (
                {"employed": math.nan, "received_at": datetime(2026, 1, 1)}
                if row["row_id"] % 10 == 9
                else {}
            )
            rows.append(
                row | {"received_at": datetime(2023, 12, 31, 23, 59, 59)} | revision
            )
    return rows


def _workbooks() -> list[dict]:
    drivers = [
        [None, " Segurados\N{NO-BREAK SPACE}", "População empregada"],
        [2020, 5, "6.5"],
        [2020.5, 1],
        [2021],
        [2021],
    ]
    template = {DRIVER_SHEET: drivers} | {
        name: [["ANO", "Despesas"], [2020, 1.5], [2020, 2]] for name in CATEGORIES
    }
    cells = [
        RawCell("b", "<v>1</v>"),
        RawCell("e", "<v>#N/A</v>"),
        RawCell("n", "<f>1+1</f><v>2</v>"),
        RawCell("str", "<v>3</v>"),
    ]
    cells += [RawCell("inlineStr", "<is><r><t>4</t></r><r><t>.5</t></r></is>")]
    cells += ["7d", "1e999", " 1.2E+07\n", "NaN", "", None]
    intact = workbook(template)
    contents = [
        intact,
        intact[:-30],
        intact.replace(b"Segurados", b"Segurad0s"),
        workbook(template | {"CMS": [["ANO ", "Despesas"], [2020, 1]]}),
        workbook(
            template
            | {
                DRIVER_SHEET: [
                    ["PIB", " Ano", "PIB", 2020],
                    [1, "2020", 2, 3],
                    [],
                    [4, 3e9],
                ]
            }
        ),
        workbook(template | {DRIVER_SHEET: []}),
        workbook(
            {
                "taxa_cobertura": drivers,
                "Cells": [
                    ["Ano", "TOTAL", "Valor"],
                    *[[2020, cell, 1] for cell in cells],
                ],
            }
        ),
        workbook(
            {
                "One": [["ANO"], [2020]],
                "Last": [["x", "Ano"], [5, 2020]],
                "Wide": [[], [2020, 1, 2], [2021, 1]],
            }
        ),
    ]
    return [
        {
            "workbook_id": FIRST_ID + i,
            "fund_id": FIRST_ID + i // 3,
            "received_at": NOON,
            "file_name": "a",
            "content": c,
        }
        for i, c in enumerate(contents)
    ]


def _dataset_files() -> list[dict]:
    bom = "\N{BYTE ORDER MARK}"
    long_note = 'a ""b"",\n' * 20_000
    contents = [
        bom,
        "\r\n\n",
        f'{bom}\n"Year", Ano ,a b,a_b,,"x ""y"", z",despesa_a\r\n'
        '1,2011.0,,,,,+.5\r\n\r\n2,2011.5\r\n3,"2012",,,,,1e999',
        f'ano,Segurados,segurados,Segurados,nota\n2020,1.,2,3,"{long_note}"\n \n""\n2021,7d\n3000000000,1\n',
        "ano,despesa_total\n2020,1\n2021,2,\n",
        "ano;despesa_total\n2020;1\n",
        'YEAR,\N{NO-BREAK SPACE}PIB\t,gdp,Despesa_x,despesa_\n2020,\N{EM SPACE}-3,5" pipe,1,\n',
        "ano,despesa_sdo",
    ]
    return [
        {
            "file_id": FIRST_ID + i,
            "fund_id": FIRST_ID + i // 2,
            "received_at": NOON,
            "content": content,
        }
        for i, content in enumerate(contents)
    ]


def response(response_id: int, payload: str | None, **overrides) -> dict:
    request = {
        "country": "ZZZ",
        "indicator": GDP_INDICATOR,
        "start_year": 2019,
        "end_year": 2022,
    }
    return {
        "response_id": response_id,
        **request,
        "fetched_at": NOON,
        "http_status": 200,
        "payload": payload,
        **overrides,
    }


def _indicator_responses() -> list[dict]:
    payloads = [
        '[{}, [{"date": "2020", "value": 1}, {"date": "2019", "value": 9}]]',
        ' [null, [{"value": 1}, {"date": 2020, "value": "2"}, {"date": "2021", "value": 1},'
        ' {"date": 2021, "value": 3e2},'
        ' {"date": "7", "value": true, "country": {"value": 5}}, {"date": "2022", "value": [1]}], "more"] ',
        '[{}, [{"date": "2020"}]] trailing',
        "[{}, []], [{}, []]",
        '[{}, "[]"]',
        "[{}, [null]]",
        "[{}, [[]]]",
        "[{}, {}]",
        "null",
        "",
        "[{}, [{'date': '2020'}]]",
        '[{}, [{"date": "20201"}]]',
        '[{}, [{"date": "2020\\n"}]]',
        '[{}, [{"date": -1}]]',
        '[{}, [{"date": "null"}]]',
    ]
    rows = [response(FIRST_ID + i, payload) for i, payload in enumerate(payloads)]
    rows += [
        response(FIRST_ID + 100 + i, payloads[0], country=name)
        for i, name in enumerate(EDGE_CASE_COUNTRIES)
    ]
    return [
        *rows,
        rows[1],
        response(FIRST_ID + 99, payloads[0], http_status=400, start_year=2030),
    ]


EDGE_CASE_COUNTRIES = ("", " ZZZ ", 'a,"b"\nc\\')


def make_edge_case_tables() -> dict[str, list[dict]]:
    countries = zip((0, 3, 8, 11, 13), ("ZZZ", None, *EDGE_CASE_COUNTRIES))
    return {
        "funds": [
            {"fund_id": FIRST_ID + i, "country": country} for i, country in countries
        ],
        "fund_years": _fund_years(),
        "ledger_lines": _ledger_lines(),
        "coverage_rows": _coverage_rows(),
        "workbooks": _workbooks(),
        "dataset_files": _dataset_files(),
        "indicator_responses": _indicator_responses(),
    }
