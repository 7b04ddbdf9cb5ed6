import numpy as np
import pandas as pd
import pytest
from panelspark.domain import MODEL_FEATURES, TOTAL
from panelspark.kernels.regression import fit_penalized_slopes
from panelspark.plans import pooled_models
from tests.support import brute_force
from tests.support.frames import assert_same_rows, to_pandas
from tests.support.odd_tables import make_valid_rows

FEATURES = list(MODEL_FEATURES)
PENALTIES = {"linear": {}, "ridge": {"ridge": 1.0}, "lasso": {"lasso": 0.05}}
MODEL_NAMES = {
    "lasso": "Lasso",
    "linear": "LinearRegression",
    "forest": "RandomForest",
    "ridge": "Ridge",
}


def predict(train, test, **penalty):
    return brute_force.linear_predictions(train, test, FEATURES, TOTAL, **penalty)


def reference_scores(train, test, prefix: str) -> dict[str, float]:
    return brute_force.regression_metrics(
        test[TOTAL], predict(train, test, **PENALTIES[prefix])
    )


def has_unique_lasso(train: pd.DataFrame) -> bool:
    x = train[FEATURES].to_numpy(float)
    return len(train) >= 6 and brute_force.independent(x[:, np.ptp(x, axis=0) > 0])


def best_model_by(scores: pd.DataFrame, metric: str) -> pd.Series:
    return pd.DataFrame(
        {name: scores[f"{prefix}_{metric}"] for prefix, name in MODEL_NAMES.items()}
    ).idxmin(axis=1)


@pytest.fixture(scope="module")
def rows(table):
    return brute_force.clean_rows(table("fund_years"), [TOTAL, *FEATURES])


@pytest.fixture(scope="module")
def holdouts(rows):
    splits = {
        fund_id: brute_force.holdout_split(fund_rows)
        for fund_id, fund_rows in rows.groupby("fund_id")
    }
    return {
        fund_id: (train, test)
        for fund_id, (train, test) in splits.items()
        if len(train)
    }


def as_predictions(test: pd.DataFrame, **columns) -> pd.DataFrame:
    return test[["row_id", "fund_id", "year"]].assign(actual=test[TOTAL], **columns)


@pytest.mark.parametrize("prefix", ["linear", "ridge"])
def test_least_squares_and_ridge(result, holdouts, prefix):
    expected = [
        as_predictions(test, predicted=predict(train, test, **PENALTIES[prefix]))
        for train, test in holdouts.values()
    ]
    assert_same_rows(result(f"{prefix}_predict"), pd.concat(expected), ["row_id"])


@pytest.mark.parametrize("n", [2, 3, 5, 40])
@pytest.mark.parametrize("alpha", [0.05, 1e4, 1e7])
def test_lasso_is_optimal_even_with_fewer_rows_than_features(n, alpha):
    rng = np.random.default_rng(n)
    x = rng.normal(size=(200, n, 1)) + 0.01 * rng.normal(size=(200, n, 6))
    z = (x - x.mean(1, keepdims=True)) / x.std(1, keepdims=True)
    panel = np.concatenate([z, 1e7 * rng.normal(size=(200, n, 1))], 2)
    cov = np.array([np.cov(series.T, bias=True) for series in panel])
    with np.errstate(all="ignore"):
        slopes = fit_penalized_slopes(cov, np.full(200, n), penalties=[(0.0, alpha)])[
            "slopes"
        ][:, 0]
    neg_gradient = cov[:, :-1, -1] - np.einsum("sij,sj->si", cov[:, :-1, :-1], slopes)
    assert np.abs(neg_gradient).max() <= alpha + 1e-4
    np.testing.assert_allclose(
        neg_gradient[slopes != 0], alpha * np.sign(slopes[slopes != 0]), atol=1e-4
    )


def test_pooled_forest_halves_mean_baseline_error(result, rows):
    train, test = brute_force.holdout_split(rows)
    forest = result("pooled_forest_predict")
    assert_same_rows(forest, as_predictions(test), ["row_id"])
    assert forest.predicted.between(train[TOTAL].min(), train[TOTAL].max()).all()
    assert (forest.predicted - forest.actual).abs().median() <= (
        train[TOTAL].mean() - forest.actual
    ).abs().median() / 2
    assert (
        forest.merge(test, on="row_id").groupby(FEATURES).predicted.nunique() == 1
    ).all()


def test_pooled_comparison(result, rows):
    train, test = brute_force.holdout_split(rows)
    forest = result("pooled_forest_predict")
    expected = [
        {"model": MODEL_NAMES[prefix]} | reference_scores(train, test, prefix)
        for prefix in PENALTIES
    ]
    expected.append(
        {"model": "RandomForest"}
        | brute_force.regression_metrics(forest.actual, forest.predicted)
    )
    expected = pd.DataFrame(expected).sort_values("rmse")
    expected = expected.assign(rank=[1, 2, 3, 4], n_train=len(train), n_test=len(test))
    assert_same_rows(result("pooled_model_comparison"), expected, ["model"])


def test_pooled_cross_validation(result, rows):
    expected = [
        {
            "fold": fold,
            "n_train": len(train),
            "n_test": len(test),
            "first_test_year": test.year.min(),
        }
        | {
            f"{prefix}_rmse": reference_scores(train, test, prefix)["rmse"]
            for prefix in PENALTIES
        }
        for fold, (train, test) in enumerate(brute_force.time_series_folds(rows))
    ]
    cv_scores = result("pooled_time_series_cv").sort_values("fold")
    assert_same_rows(cv_scores, expected, ["fold"])
    reference_rmses = []
    for train, test in brute_force.time_series_folds(rows):
        tree_predictions = brute_force.forest_tree_predictions(
            train[FEATURES].values,
            train[TOTAL].values,
            test[FEATURES].values,
            100,
            depth=6,
        )
        reference_rmses.append(
            brute_force.regression_metrics(test[TOTAL], tree_predictions.mean(0))[
                "rmse"
            ]
        )
    # A single outlier dominates a fold's RMSE for any forest, so compare the mean across folds.
    assert cv_scores.forest_rmse.mean(skipna=False) == pytest.approx(
        np.mean(reference_rmses), rel=0.15
    )


@pytest.mark.parametrize(
    "job", ["pooled_forest_predict", "pooled_model_comparison", "pooled_time_series_cv"]
)
def test_pooled_models_return_empty_result_with_too_few_rows(spark, tables_of, job):
    assert getattr(pooled_models, job)(
        spark, tables_of(fund_years=make_valid_rows(1, [2020, 2021, 2022]))
    ).isEmpty()
