"""Every job with a reference SQL statement matches the result of running that statement in DuckDB."""

import duckdb
import pytest

from panelspark.plans.projections import arimax_forecast
from panelspark.sources.tables import SCHEMAS
from panelspark.sql_statements import partial_statement, sql_statements
from tests.support.frames import assert_same_rows, to_pandas

STATEMENTS = sql_statements()


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(job, result, database):
    expected = to_pandas(database.sql(STATEMENTS[job]).to_arrow_table())
    assert len(expected) > 0
    assert list(result(job).columns) == list(expected.columns)
    assert_same_rows(result(job), expected, rtol=1e-9)


def test_release_metrics_match_reference_sql(result, database):
    expected = to_pandas(
        database.sql(partial_statement("yearly_release_figures")).to_arrow_table()
    )
    assert expected.n_revised.sum() > 0 and expected.release_year.nunique() > 1
    assert list(result("publish_yearly_releases").columns.drop("report")) == list(
        expected.columns
    )
    assert_same_rows(result("publish_yearly_releases"), expected)


def assert_matches_sql(actual, database, statement_name: str, keys: list[str]) -> None:
    expected = to_pandas(
        database.sql(partial_statement(statement_name)).to_arrow_table()
    )
    assert len(expected) > 0 and list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, keys)


def test_calibrated_intervals_match_reference_sql(result, database):
    intervals = result("calibrated_forecast_intervals")
    database.register("scaled_forecasts", intervals.loc[:, :"scale"])
    assert_matches_sql(
        intervals, database, "calibrated_intervals", ["fund_id", "kind", "step"]
    )


def test_outlook_years_and_totals_match_reference_sql(
    spark, data_dir, result, database
):
    database.register(
        "step_forecasts", arimax_forecast(spark, data_dir, steps=20).toArrow()
    )
    assert_matches_sql(
        result("spending_outlook"),
        database,
        "outlook_to_target_year",
        ["fund_id", "year"],
    )


def test_consolidation_of_funds_without_files_matches_reference_sql(
    result, table, database
):
    consolidated = result("consolidate_reporting_routes")
    funds_with_files = [
        fund_id
        for name in ("dataset_files", "workbooks")
        for fund_id in table(name)["fund_id"].to_pylist()
    ]
    assert_matches_sql(
        consolidated[~consolidated.fund_id.isin(funds_with_files)],
        database,
        "preferred_table_routes",
        ["fund_id", "year"],
    )
