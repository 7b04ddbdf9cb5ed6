"""Publishing is atomic: readers never see partial results if a writer crashes. All failures here are simulated."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from panelspark.plans.publishing import publish_yearly_releases
from panelspark.sources import files, outputs, releases
from panelspark.sources.outputs import Csv, OutputFolder, load_table
from panelspark.sources.releases import Releases
from tests.support.frames import assert_same_rows, to_pandas
from tests.support.odd_tables import line


class SimulatedCrash(BaseException):
    """Simulates abrupt process termination, with no opportunity for cleanup."""


@pytest.fixture
def stop_at(monkeypatch):
    """Patch a function to raise SimulatedCrash on its nth call (zero-based)."""

    def inject_crash(module, name: str, call_index: int) -> None:
        original = getattr(module, name)
        call_counter = iter(range(10**6))

        def crashing_wrapper(*args):
            if next(call_counter) == call_index:
                raise SimulatedCrash
            return original(*args)

        monkeypatch.setattr(module, name, crashing_wrapper)

    return inject_crash


def write_version(spark, output_dir: Path, size: int) -> None:
    df = spark.range(size)
    OutputFolder(spark, str(output_dir)).write_all(
        report=df, export=Csv(df, {"id": "Número"})
    )


def published_row_counts(spark, output_dir: Path) -> list[int]:
    return [
        OutputFolder(spark, str(output_dir)).read(name).agg(F.count("id")).first()[0]
        for name in ("report", "export")
    ]


@pytest.mark.parametrize(
    ("module", "function", "call", "size"),
    [
        (outputs, "save_table", 1, 1),
        *[(outputs, "touch", call, 1) for call in range(3)],
        *[(files, "move", call, 2) for call in range(4)],
    ],
)
def test_multi_table_overwrite_is_atomic(
    spark, tmp_path, stop_at, module, function, call, size
):
    write_version(spark, tmp_path, 1)
    stop_at(module, function, call)
    with pytest.raises(SimulatedCrash):
        write_version(spark, tmp_path, 2)
    assert published_row_counts(spark, tmp_path) == [size, size]
    write_version(spark, tmp_path, 3)
    assert (
        published_row_counts(spark, tmp_path) == [3, 3]
        and len(pd.read_parquet(tmp_path / "report")) == 3
    )
    previous_counts = [
        load_table(spark, path).count()
        for path in OutputFolder(spark, str(tmp_path)).replaced("export")
    ]
    assert previous_counts == list(range(size, 0, -1))


def test_interrupted_first_write_publishes_no_tables(spark, tmp_path, stop_at):
    stop_at(outputs, "save_table", 1)
    with pytest.raises(SimulatedCrash):
        write_version(spark, tmp_path, 1)
    for name in ("report", "export"):
        with pytest.raises(FileNotFoundError):
            OutputFolder(spark, str(tmp_path)).read(name)
    write_version(spark, tmp_path, 2)
    with pytest.raises(FileNotFoundError, match="no complete version"):
        OutputFolder(spark, str(tmp_path)).roll_back()
    assert published_row_counts(spark, tmp_path) == [2, 2]


@pytest.mark.parametrize(
    ("module", "function", "call", "size"),
    [(outputs, "touch", 0, 2), (files, "move", 2, 1)],
)
def test_rollback_is_atomic_and_reversible(
    spark, tmp_path, stop_at, module, function, call, size
):
    for version in (1, 2):
        write_version(spark, tmp_path, version)
    stop_at(module, function, call)
    with pytest.raises(SimulatedCrash):
        OutputFolder(spark, str(tmp_path)).roll_back()
    assert published_row_counts(spark, tmp_path) == [size, size]
    assert OutputFolder(spark, str(tmp_path)).roll_back() == ["export", "report"]
    assert published_row_counts(spark, tmp_path) == [3 - size, 3 - size]


def test_table_can_be_overwritten_by_query_that_reads_it(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.read("numbers")
    assert (
        output.write(
            "numbers", output.write("numbers", spark.range(5)).where("id > 2")
        ).count()
        == 2
    )


def sent(fund_id: int, year: int, amount, received_year: int) -> dict:
    return line(
        fund_id, year, amount, received_at=datetime(received_year, 12, 31, 23, 59, 59)
    )


LINES = [
    *[
        sent(1, 2020, 10, 2021),
        sent(1, 2020, 10, 2021),
        sent(1, 2021, 5, 2023),
        sent(1, None, 9, 2025),
    ],
    *[
        sent(1, 2020, "-0.50", 2024),
        sent(1, 2021, 3, 2024),
        sent(1, 2021, -3, 2024),
        sent(1, 2022, 7, 2024),
    ],
    sent(2, 2019, 1, 2026),
]
EXPECTED_RELEASES = {
    "release_year": [2023, 2024, 2026, 2026],
    "fund_id": [1, 1, 1, 2],
    "n_years": [2, 3, 3, 1],
    "spend_total": list(map(Decimal, ["25", "31.5", "31.5", "1"])),
    "n_new": [2, 1, 0, 1],
    "n_revised": [0, 1, 0, 0],
    "revision": list(map(Decimal, ["0", "-0.5", "0", "0"])),
    "is_current": [False, False, True, True],
}


@pytest.mark.parametrize(
    ("module", "function", "call"), [(outputs, "save_table", 4), (releases, "touch", 1)]
)
def test_interrupted_release_is_not_visible_until_retried(
    spark, tables_of, tmp_path, stop_at, module, function, call
):
    input_dir = tables_of(ledger_lines=LINES)
    release_store = Releases(spark, str(tmp_path))
    stop_at(module, function, call)
    with pytest.raises(SimulatedCrash):
        publish_yearly_releases(spark, input_dir, str(tmp_path))
    first_release = release_store.read()
    assert release_store.numbers() == [2023] and set(first_release) == {
        "totals",
        "reports",
        "revisions",
    }

    assert_same_rows(
        publish_yearly_releases(spark, input_dir, str(tmp_path)), EXPECTED_RELEASES
    )
    assert len(list((tmp_path / "releases").glob("*.published"))) == 3
    assert_same_rows(
        first_release["totals"], {"year": [2020, 2021], "spend_total": [20, 5]}
    )
    revision = {
        "fund_id": 1,
        "year": 2020,
        "old_total": 20,
        "new_total": Decimal("19.5"),
        "change": Decimal("-0.5"),
    }
    assert_same_rows(release_store.table("revisions", 2024), [revision])
    csv_text = "".join(
        path.read_text(encoding="utf-8")
        for path in Path(release_store.folder(), "totals").glob("*.csv")
    )
    assert "fund_id,year,spend_total\n" in csv_text and "1,2020,19.50\n" in csv_text


def test_published_release_is_immutable_and_late_data_revises_next_release(
    spark, tables_of, tmp_path
):
    initial_dir = tables_of(ledger_lines=LINES)
    updated_dir = tables_of(ledger_lines=[*LINES, sent(1, 2021, 100, 2022)])
    first_release = to_pandas(
        publish_yearly_releases(spark, initial_dir, str(tmp_path), through_release=2023)
    )
    all_releases = to_pandas(
        publish_yearly_releases(spark, updated_dir, str(tmp_path), through_release=2024)
    )
    assert_same_rows(
        all_releases.query("release_year == 2023"),
        first_release.assign(is_current=False),
    )
    assert_same_rows(
        all_releases.query("is_current"),
        [{"release_year": 2024, "n_revised": 2, "revision": Decimal("99.5")}],
    )
    assert all_releases.report.str.contains("## Outliers").all()
    release_store = Releases(spark, str(tmp_path))
    with pytest.raises(ValueError, match="cannot follow"):
        release_store.publish(2024, totals=spark.range(1))
    with pytest.raises(LookupError):
        release_store.read(2025)


def test_empty_ledger_publishes_empty_first_release(spark, tables_of, tmp_path):
    assert publish_yearly_releases(spark, tables_of(), str(tmp_path)).isEmpty()
    assert Releases(spark, str(tmp_path)).numbers() == [2023]
