"""Jobs that train predictive models on data pooled across all funds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import MODEL_FEATURES, TOTAL
from panelspark.operators import evaluation, forests, splits
from panelspark.operators.columns import complete_cases
from panelspark.plans import inputs
from panelspark.plans.inputs import FUND_ROWS
from panelspark.plans.models import MODEL_PREFIXES, VARIABLES
from panelspark.runtime import computed_once


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return computed_once(
        complete_cases(inputs.load_dated_rows(spark, data_dir, VARIABLES), VARIABLES)
    )


def pooled_forest_predict(
    spark: SparkSession, data_dir: str, *, test_years: int = 3
) -> DataFrame:
    """Predict every fund's latest years with a single random forest trained on all funds' earlier years."""
    rows = splits.pooled_holdout(_load_examples(spark, data_dir), FUND_ROWS, test_years)
    predictions = forests.pooled_forest_predictions(rows, MODEL_FEATURES, TOTAL)
    return predictions.select("row_id", "fund_id", "year", "actual", "predicted")


def pooled_model_comparison(
    spark: SparkSession, data_dir: str, *, test_years: int = 3
) -> DataFrame:
    """Rank the four pooled models by their holdout error on the latest years."""
    rows = splits.pooled_holdout(_load_examples(spark, data_dir), FUND_ROWS, test_years)
    return evaluation.leaderboard(
        evaluation.pooled_predictions(rows, FUND_ROWS, MODEL_FEATURES, TOTAL), keys=()
    )


def pooled_time_series_cv(
    spark: SparkSession, data_dir: str, *, folds: int = 4
) -> DataFrame:
    """Compute each pooled model's RMSE per fold using expanding-window cross-validation."""
    fold_rows = splits.pooled_folds(_load_examples(spark, data_dir), FUND_ROWS, folds)
    predictions = evaluation.pooled_predictions(
        fold_rows, FUND_ROWS, MODEL_FEATURES, TOTAL, folds
    )
    scores = evaluation.score(
        predictions, ["fold"], F.min("year").alias("first_test_year")
    )
    rmse_aggs = [
        evaluation.of_model(model, "rmse").alias(f"{prefix}_rmse")
        for prefix, model in MODEL_PREFIXES.items()
    ]
    return scores.groupBy("fold", "n_train", "n_test", "first_test_year").agg(
        *rmse_aggs
    )
