"""Tests for the side outputs that jobs write in addition to the DataFrame they return."""

import pandas as pd
import pytest

from panelspark.plans import exploration, indicator_intake
from panelspark.sources.outputs import OutputFolder
from tests.support.frames import assert_same_rows
from tests.support.odd_tables import make_valid_rows, response


def test_profile_writes_all_outputs_and_preserves_unrelated_files(
    spark, tables_of, tmp_path
):
    input_dir = tables_of(
        fund_years=[
            row | {"inflation": None} for row in make_valid_rows(1, range(2010, 2020))
        ]
    )
    (tmp_path / "notes.txt").write_text("keep")
    exploration.exploratory_profile(spark, input_dir, str(tmp_path))
    assert_same_rows(
        pd.read_parquet(tmp_path / "histograms"),
        exploration.measure_histograms(spark, input_dir),
    )
    assert_same_rows(
        pd.read_parquet(tmp_path / "correlations"),
        exploration.correlation_matrix(spark, input_dir),
    )
    column_profile = pd.read_parquet(tmp_path / "columns").query(
        "column_name in ['inflation', 'insured']"
    )
    expected = {
        "column_name": ["inflation", "insured"],
        "data_type": ["double", "bigint"],
        "n_filled": [0, 10],
    }
    assert_same_rows(column_profile, expected)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "dataset").mkdir()
    (tmp_path / "dataset" / "raw.csv").write_text("keep")
    with pytest.raises(FileExistsError):
        OutputFolder(spark, str(tmp_path)).write("dataset", spark.range(1))
    assert (tmp_path / "dataset" / "raw.csv").read_text() == "keep"


def test_every_invalid_response_is_quarantined_once(spark, data_dir, result, tmp_path):
    indicator_intake.ingest_indicator_responses(spark, data_dir, str(tmp_path))
    invalid = (
        result("indicator_response_audit")
        .query("status != 'ok'")
        .rename(columns={"status": "reason"})
    )
    assert_same_rows(
        pd.read_parquet(tmp_path / "rejected_responses"),
        invalid[["response_id", "reason"]],
    )


def test_republishing_with_different_indicator_and_range_overwrites_series(
    spark, tables_of, tmp_path
):
    payload = '[{}, [{"date": "2020", "value": 1.5}, {"date": "1999", "value": 2.5}]]'
    input_dir = tables_of(
        indicator_responses=[
            response(1, payload),
            response(2, payload, indicator="OTHER"),
        ]
    )
    indicator_intake.publish_gdp_series(spark, input_dir, str(tmp_path))
    indicator_intake.publish_gdp_series(
        spark,
        input_dir,
        str(tmp_path),
        indicator="OTHER",
        first_year=1990,
        last_year=1999,
    )
    csv_text = "".join(
        path.read_text() for path in (tmp_path / "gdp_series").glob("*.csv")
    )
    assert csv_text == "country,year,gdp_usd,response_id\nZZZ,1999,2.5,2\n"
    with pytest.raises(ValueError, match="range"):
        indicator_intake.publish_gdp_series(spark, input_dir, first_year=2030)


def test_resume_requires_unchanged_input_files_and_options(spark, tmp_path):
    def resume(output="out", steps=6):
        return OutputFolder.resumable(
            spark, str(tmp_path / output), [str(tmp_path / "raw")], steps=steps
        )

    (tmp_path / "raw" / "2024").mkdir(parents=True)
    (tmp_path / "raw" / "2024" / "first.csv").write_text("1")
    resume().write_missing(numbers=lambda: spark.range(3))
    assert (
        resume()
        .write_missing(numbers=lambda: pytest.fail("built again"))["numbers"]
        .count()
        == 3
    )
    with pytest.raises(ValueError, match="changed"):
        resume(steps=7)
    (tmp_path / "raw" / "2024" / "second.csv").write_text("2")
    with pytest.raises(ValueError, match="changed"):
        resume()
    resume("other")
    (tmp_path / "raw" / "2024" / "second.csv").write_text("23")
    with pytest.raises(ValueError, match="changed"):
        resume("other")
