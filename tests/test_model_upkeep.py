import pandas as pd
import pytest

from panelspark.domain import MODEL_FEATURES, TOTAL
from panelspark.plans.model_upkeep import revalidate_and_retrain
from tests.support import brute_force
from tests.support.frames import assert_same_rows, to_pandas
from tests.support.odd_tables import NOON, line, make_valid_rows


def reference_backtest(rows: pd.DataFrame, totals: pd.Series):
    """Yield walk-forward predictions for one fund, retraining the model when drift persists."""
    streaks, streak = {}, 0
    for n_years, year in enumerate(totals.index, 1):
        streaks[year] = streak = (
            streak + 1
            if brute_force.quality_metrics(totals.iloc[:n_years])["drift"]
            else 0
        )
    years = sorted(set(rows.year))
    train_cutoffs = years[7:8]
    for year in years[8:]:
        train = rows[rows.year <= train_cutoffs[-1]]
        test = rows[rows.year == year]
        yield test[["row_id", "fund_id", "year"]].assign(
            version=len(train_cutoffs),
            trained_through=train_cutoffs[-1],
            n_train=len(train),
            actual=test[TOTAL],
            predicted=brute_force.linear_predictions(
                train, test, MODEL_FEATURES, TOTAL, ridge=1.0
            ),
            streak=streaks[year],
            retrained=streaks[year] >= 2,
        )
        train_cutoffs += [year] * (streaks[year] >= 2)


def test_model_versions_match_reference_backtest(result, table):
    drivers = brute_force.clean_rows(table("coverage_rows"), MODEL_FEATURES)
    expected = []
    for keys, totals in brute_force.ledger_series(
        brute_force.valid_ledger_lines(table("ledger_lines")), ["fund_id"]
    ):
        totals = totals.astype(float).rename(TOTAL)
        expected += reference_backtest(
            drivers[drivers.fund_id == keys["fund_id"]].merge(totals.reset_index()),
            totals,
        )
    assert_same_rows(result("revalidate_and_retrain"), pd.concat(expected), ["row_id"])


def test_persistent_spending_drift_triggers_retraining(spark, tables_of, tmp_path):
    input_dir = tables_of(
        ledger_lines=[
            *[line(1, 2000 + t, 100 if t < 9 else 200) for t in range(13)],
            line(2, 2000, 1),
        ],
        coverage_rows=[
            row | {"received_at": NOON} for row in make_valid_rows(1, range(2000, 2013))
        ],
    )
    predictions = to_pandas(
        revalidate_and_retrain(spark, input_dir, str(tmp_path), persistent_streak=3)
    )
    expected = {
        "year": range(2008, 2013),
        "streak": range(5),
        "version": [1, 1, 1, 1, 2],
    }
    assert_same_rows(
        predictions, expected | {"retrained": [False, False, False, True, True]}
    )
    saved_models = pd.read_parquet(tmp_path / "models")
    assert_same_rows(
        saved_models,
        {"trained_through": [2007, 2011, 2012], "is_current": [False, False, True]},
    )
    assert set(saved_models.terms[0]["insured"]) == {"mean", "scale", "coefficient"}
    errors = pd.read_parquet(tmp_path / "version_errors").query("version == 1")
    assert_same_rows(errors, [{"n_test": 4, "mae": 75.0, "rmse": 7500**0.5}])
    assert_same_rows(
        pd.read_parquet(tmp_path / "refused_funds"), [{"fund_id": 2, "n_years": 0}]
    )
    with pytest.raises(ValueError, match="persistent_streak"):
        revalidate_and_retrain(spark, input_dir, persistent_streak=0)
