"""Test jobs on synthetic tables small enough to calculate every expected value by hand."""

import math
from datetime import datetime

import pytest

from panelspark.catalog import get_all_jobs
from panelspark.domain import MEASURES, TOTAL
from tests.support import odd_tables
from tests.support.frames import assert_same_rows
from tests.support.odd_tables import line, response

# Fund 1 grows 50% per year, fund 2 ends with a negative total, and fund 3 drifts, stabilizes and drifts again.
VOLATILE_SERIES = [10] * 7 + [40, 10, 10, 10, 10, 10, 25, 100]
LINES = [
    *[
        line(1, year, amount)
        for year, amount in ((2020, 30), (2020, 30), (2021, 90), (2022, 225), (None, 5))
    ],
    *[
        line(1, year, amount, " cms ")
        for year, amount in ((2020, 40), (2021, 60), (2022, None))
    ],
    *[
        line(2, 2022, amount, category)
        for category, amount in (("a", -30), ("b", 10), ("c", -30))
    ],
    *[line(3, 2000 + t, amount) for t, amount in enumerate(VOLATILE_SERIES)],
]
COVERAGE = [
    {
        "row_id": row_id,
        "fund_id": 1,
        "year": year,
        "insured": insured,
        "received_at": datetime(2024, 1, day),
    }
    for row_id, year, insured, day in (
        (1, 2020, 7, 2),
        (2, 2020, 6, 1),
        (3, 2023, 8, 1),
    )
]
DATASET = [
    dict.fromkeys(MEASURES, 1)
    | {
        "row_id": 9 - t,
        "fund_id": 1,
        "year": 2020 + t,
        "insured": 10 * 2**t,
        TOTAL: total,
    }
    for t, total in enumerate([12.0, 14.0, math.nan, 12.5, 20.0, 30.0])
]


@pytest.fixture(scope="module")
def run(spark, sample_dir, tmp_path_factory):
    rows_by_table = {
        "ledger_lines": LINES,
        "coverage_rows": COVERAGE,
        "fund_years": DATASET,
    }
    rows_by_table["funds"] = [{"fund_id": 1, "country": "AAA"}]
    input_dir = odd_tables.write_tables(
        tmp_path_factory.mktemp("worked"), rows_by_table, sample_dir, keep_sample=False
    )
    return lambda job, **options: get_all_jobs()[job](spark, input_dir, **options)


def test_sensitivity_ranking_omits_measure_ending_at_zero_and_leaves_rank_gap(
    spark, tables_of
):
    series = {
        TOTAL: [1, 2, 3],
        "employed": [2, 4, 6],
        "inflation": [2, 1, 0],
        "insured": [1, 3, 2],
    }
    rows = [
        DATASET[t] | {name: values[t] for name, values in series.items()}
        for t in range(3)
    ]
    expected = {
        "rank": [1, 3],
        "measure": ["employed", "insured"],
        "correlation": [1, 0.5],
        "impact_pct": [5, 2.5],
    }
    assert_same_rows(
        get_all_jobs()["sensitivity_ranking"](spark, tables_of(fund_years=rows)),
        expected,
    )


def test_indicators_are_ranked_by_absolute_correlation(spark, tables_of):
    # Spending changes by +100%, 0 and +50%. The indicators change by -50%, +50%, 0, and by +100%, +50%, 0.
    series = {"against": [8, 4, 6, 6], "partly": [2, 4, 6, 6], "flat": [1, 1, 1, 1]}
    responses = []
    for response_id, (name, values) in enumerate(series.items()):
        observations = ", ".join(
            f'{{"date": {2020 + t}, "value": {value}}}'
            for t, value in enumerate(values)
        )
        responses.append(
            response(response_id, f"[{{}}, [{observations}]]", indicator=name)
        )
    lines = [line(1, 2020 + t, amount) for t, amount in enumerate([10, 20, 20, 30])]
    input_dir = tables_of(
        ledger_lines=lines,
        indicator_responses=responses,
        funds=[{"fund_id": 1, "country": "ZZZ"}],
    )
    expected = {
        "rank": [1, 2],
        "indicator": ["against", "partly"],
        "correlation": [-1, 0.5],
    }
    assert_same_rows(
        get_all_jobs()["indicator_elasticity_ranking"](spark, input_dir), expected
    )


def test_duplicate_json_keys_are_accepted_in_new_session(spark, tables_of):
    payload = '[{"page": 1, "page": 1}, [{"date": "2020", "value": 9, "value": 1.5}]]'
    input_dir = tables_of(indicator_responses=[response(1, payload)])
    actual = get_all_jobs()["ingest_indicator_responses"](spark.newSession(), input_dir)
    assert_same_rows(actual, [{"year": 2020, "value": 1.5}])


def test_forecast_models_are_configurable(run):
    assert_same_rows(
        run("arima_forecast", order=(0, 1, 0), steps=1),
        [{"year": 2015, "forecast": 100.0}],
    )
    assert_same_rows(
        run("arima_forecast", order=(0, 0, 0), steps=1),
        [{"constant": 19.0, "forecast": 19.0}],
    )
    assert {"phi", "phi2", "theta"} < set(
        run("arima_forecast", order=(2, 1, 1)).columns
    )
    assert run("holt_forecast", show_convergence=True).first().converged
    assert (
        run("holt_forecast", trend="none")
        .select("forecast", "trend0")
        .distinct()
        .count()
        == 1
    )


def test_forecast_supports_multiplicative_seasonality(spark, tables_of):
    lines = [
        line(1, 2020 + t // 12, (100 + t) * (1 + t % 12), month=t % 12 + 1)
        for t in range(48)
    ]
    forecast = get_all_jobs()["seasonal_forecast"](
        spark, tables_of(ledger_lines=lines), season="multiplicative", steps=2
    )
    assert_same_rows(forecast, {"month": [1, 2], "forecast": [148.0, 298.0]}, rtol=1e-3)
