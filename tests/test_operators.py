"""Operator tests with hand-computed expected values, mostly on small single-series DataFrames."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark import PanelIndex, summarize
from panelspark.functions.distributions import normal_cdf, normal_quantile
from panelspark.functions.text import parse_number, parse_whole_number
from panelspark.kernels.special import f_survival, t_critical
from panelspark.operators import columns, growth, profiling, quality, ranking
from panelspark.plans import overview
from tests.support import brute_force
from tests.support.frames import assert_same_rows, series_frame
from tests.support.odd_tables import make_valid_rows

SERIES_INDEX = PanelIndex()


@pytest.mark.parametrize(
    ("values", "cagr", "mean_growth"),
    [
        ([100, 110, 121], 0.1, 0.1),
        ([100, None, 121], 0.21, 0.21),
        ([0, 10, 20], None, 1.0),
        ([5], None, None),
    ],
)
def test_growth_rates(spark, values, cagr, mean_growth):
    rates = summarize(
        series_frame(spark, values), SERIES_INDEX, growth.growth_rates("value")
    ).first()
    assert tuple(rates) == pytest.approx((cagr, mean_growth))


def test_constant_series_has_exactly_zero_growth_drift_and_std(spark):
    constant_df = series_frame(spark, [123456789.1] * 11).repartition(5)
    metrics = summarize(
        constant_df, SERIES_INDEX, growth.growth_rates("value"), quality.drift("value")
    ).first()
    stats = profiling.describe(constant_df, SERIES_INDEX, ["value"]).first()
    assert (*metrics, stats.std, stats.mean) == (0, 0, 0, 0, False, 0, 123456789.1)


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1, None, 2], [3, 4.5]), ([5], [5, 5]), ([1, 2, None], [None, None])],
)
def test_projection(spark, values, expected):
    projections = growth.project_measures(
        series_frame(spark, values), SERIES_INDEX, ["value"], 2
    )
    assert [row.projected for row in projections.orderBy("step").collect()] == expected


def test_shares_can_include_total(spark):
    df = spark.createDataFrame(
        [(2020, 30.0, None, 120.0)], "year int, a double, b double, total double"
    )
    shares = ranking.top_column_shares(
        df, SERIES_INDEX, ["a", "b"], "total", include_total=True
    )
    assert_same_rows(
        shares,
        {"rank": [1, 2, 3], "category": ["total", "a", "b"], "share": [1, 0.25, 0]},
    )


def test_summary_uses_selected_years_and_reference_year(spark, tables_of, tmp_path):
    rows = [
        row | {"spend_total": 2.0**i, "spend_sdu": 1e9 * (i == 1)}
        for i, row in enumerate(make_valid_rows(1, range(8)))
    ]
    summary = overview.publish_spending_summary(
        spark,
        tables_of(fund_years=rows),
        str(tmp_path),
        years=[2, 4, 6],
        reference_year=1,
    )
    expected = {
        "n_rows": 3,
        "first_year": 2,
        "reference_year": 1,
        "cagr": 3.0,
        "top_category": "spend_sdu",
    }
    assert_same_rows(summary, [expected])
    row_counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in tmp_path.glob("[!.]*")
    }
    assert row_counts == {
        "summary": 1,
        "trend_series": 3 * 15,
        "category_shares": 10,
        "elasticities": 0,
    }


def test_only_plain_finite_numbers_are_parsed(spark):
    texts = ["-3", " 2.50\t", "1.2E+07", "+.5", "2011.0", "5.", "3e9"]
    texts += ["NaN", "inf", "7d", "0x1", "12 500", "1e999", "", None]
    parsed = spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text",
        parse_number(F.col("text")).alias("number"),
        parse_whole_number(F.col("text")).alias("whole"),
    )
    expected = [
        {
            "text": text,
            "number": brute_force.number(text),
            "whole": brute_force.whole(text),
        }
        for text in texts
    ]
    assert_same_rows(parsed, expected)


def test_normal_distribution(spark):
    z = np.linspace(-9, 6, 301)
    p = [brute_force.normal_cdf(value) for value in z]
    actual = spark.createDataFrame(
        list(zip(z.tolist(), p)), "z double, p double"
    ).select(normal_cdf("z"), normal_quantile("p"))
    np.testing.assert_allclose(
        actual.collect(), np.column_stack([p, z]), rtol=2e-8, atol=1e-30
    )


def test_t_and_f_distributions_match_reference_tables():
    dof = np.array([1, 2, 10, 30, 1e12])
    np.testing.assert_allclose(
        t_critical(dof, 0.95),
        [12.706205, 4.302653, 2.228139, 2.042272, 1.959964],
        rtol=1e-6,
    )
    np.testing.assert_allclose(
        f_survival(np.array([3.708265, 6.552313]), 3, np.array([10, 10])),
        [0.05, 0.01],
        rtol=1e-6,
    )
