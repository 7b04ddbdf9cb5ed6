"""Skew-handling code paths, triggered by lowering the size thresholds, return the same results as the default paths."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark.catalog import get_all_jobs
from panelspark.operators import quantiles, skew, stationarity
from panelspark.operators.columns import null_non_finite
from panelspark.operators.index import LONG_SERIES_SETTING, BlockedIndex, PanelIndex
from panelspark.plans import inputs
from tests.support.frames import assert_same_rows, physical_plan, to_pandas


@pytest.fixture
def tiny_limits(monkeypatch):
    def lower_thresholds(
        task_rows: int = 30, broadcast_bytes: int = skew.BROADCAST_BYTES
    ) -> None:
        monkeypatch.setattr(skew, "TASK_ROWS", task_rows)
        monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 0)
        monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)

    return lower_thresholds


@pytest.mark.parametrize(
    "job",
    [
        "yearly_change",
        "measure_histograms",
        "publish_spending_summary",
        "conditional_log",
    ],
)
def test_long_series_are_split_without_changing_results(
    spark, data_dir, result, tiny_limits, job
):
    expected = result(job)
    tiny_limits()
    assert isinstance(inputs.fund_panel(spark, data_dir)[1], BlockedIndex)
    assert_same_rows(get_all_jobs()[job](spark, data_dir), expected)


@pytest.mark.parametrize("job", ["describe_ledger_amounts", "publish_dataset_with_gdp"])
def test_lookups_too_large_to_broadcast_give_the_same_results(
    spark, data_dir, result, tiny_limits, job
):
    expected = result(job)
    tiny_limits(task_rows=3, broadcast_bytes=0)
    assert_same_rows(get_all_jobs()[job](spark, data_dir), expected)


def test_segmented_stationarity_matches_unsegmented(spark, tiny_limits):
    rng = np.random.default_rng(2)
    series = {
        "noise": rng.normal(size=300),
        "walk": 1e9 + np.convolve(rng.normal(size=200), [1, 0.8, 0.5], "same").cumsum(),
        "constant": np.full(40, 0.1),
        "line": 5e7 + 0.1 * np.arange(40),
        "sparse": [1.0, 3.0, *[np.nan] * 30],
        "absent": np.full(30, np.nan),
        "short": rng.normal(size=6),
    }
    panel_pdf = pd.concat(
        pd.DataFrame({"name": name, "year": range(len(y)), "y": y})
        for name, y in series.items()
    )
    panel_df = null_non_finite(spark.createDataFrame(panel_pdf))
    expected = to_pandas(
        stationarity.classify_stationarity(panel_df, PanelIndex(("name",)), "y")
    )
    tiny_limits(task_rows=7)
    assert_same_rows(
        stationarity.classify_stationarity(panel_df, BlockedIndex(("name",)), "y"),
        expected,
        ["name"],
        rtol=1e-6,
    )


@pytest.mark.parametrize(
    ("stated", "index_type"), [("true", BlockedIndex), ("false", PanelIndex)]
)
def test_session_config_overrides_long_series_detection(
    spark, data_dir, monkeypatch, stated, index_type
):
    monkeypatch.setattr(skew, "hot_keys", lambda *_: pytest.fail("counted again"))
    session = spark.newSession()
    session.conf.set(LONG_SERIES_SETTING, stated)
    assert type(inputs.fund_panel(session, data_dir)[1]) is index_type


def test_lookup_join_broadcasts_small_tables_and_salts_large_ones(spark, tiny_limits):
    skewed_df = spark.range(0, 9000, 1, 8).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 300).otherwise(0).alias("key")
    )
    lookup_df = spark.range(1000).select(
        F.col("id").alias("key"), (2 * F.col("id")).alias("double")
    )
    assert "BroadcastHashJoin" in physical_plan(
        skew.lookup_join(skewed_df, lookup_df, ["key"])
    )
    tiny_limits(task_rows=500, broadcast_bytes=1000)
    salted_df = skew.lookup_join(skewed_df, lookup_df, ["key"])
    assert "_salt" in physical_plan(salted_df)
    assert_same_rows(salted_df, skewed_df.withColumn("double", 2 * F.col("key")))


@pytest.mark.parametrize("kind", ["double", "decimal(18,2)"])
def test_quantiles_are_exact_for_edge_case_distributions(spark, tiny_limits, kind):
    rng = np.random.default_rng(0)
    cents = {
        "single": [5],
        "constant": [1010] * 500,
        "mostly_tied": [0] * 400 + list(range(-50, 53)),
        "crowded": 10**13 + rng.integers(10**6, size=1001),
        "nested_clusters": [
            10**13 + 10**power + i for power in (2, 6, 10) for i in range(100)
        ],
        "both_signs": rng.integers(-(10**12), 10**12, size=998),
    }
    rows = [(name, None) for name in cents] + [
        (name, Decimal(int(c)) / 100) for name in cents for c in cents[name]
    ]
    df = spark.createDataFrame(rows, "name string, value decimal(18,2)").withColumn(
        "value", F.col("value").cast(kind)
    )
    tiny_limits(task_rows=10)
    summary = to_pandas(quantiles.describe_large_groups(df, ["name"], "value"))
    for row in summary.itertuples():
        amounts = pd.Series(cents[row.name]) / 100
        actual = [row.min_value, row.q1, row.median, row.q3, row.max_value]
        np.testing.assert_allclose(
            np.array(actual, float),
            amounts.quantile([0, 0.25, 0.5, 0.75, 1]),
            rtol=1e-15,
        )
        np.testing.assert_allclose(
            [row.n, row.mean, row.std],
            [len(amounts), amounts.mean(), amounts.std()],
            atol=1e-12,
        )
    assert len(summary) == len(cents)
