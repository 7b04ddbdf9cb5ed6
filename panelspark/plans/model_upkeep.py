"""Job that revalidates each fund's spending model on new years and retrains it on persistent drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import MODEL_FEATURES, TOTAL
from panelspark.functions.metrics import error_metrics
from panelspark.functions.names import alias_columns
from panelspark.operators import quality, retraining
from panelspark.operators.columns import complete_cases
from panelspark.operators.linear_models import RIDGE
from panelspark.plans import inputs
from panelspark.plans.inputs import FUND_ROWS, FUND_SERIES
from panelspark.runtime import cached
from panelspark.sources.outputs import OutputFolder

# Minimum years of data required to train a fund's first model.
MIN_YEARS = 8


def _build_schedule(
    drivers: DataFrame, totals: DataFrame, persistent_streak: int
) -> DataFrame:
    join_keys = list(FUND_SERIES.columns)
    streaks = quality.drift_history(totals, FUND_SERIES, TOTAL).select(
        *join_keys, "streak"
    )
    years = (
        totals.select(*join_keys)
        .join(drivers.select(*join_keys).distinct(), join_keys)
        .join(streaks, join_keys, "left")
        .fillna({"streak": 0})
    )
    return retraining.build_training_schedule(
        years, FUND_SERIES, MIN_YEARS, F.col("streak") >= persistent_streak
    )


def _rejected_funds(fund_ids: DataFrame, schedule: DataFrame) -> DataFrame:
    years = fund_ids.unionByName(
        schedule.select(*FUND_SERIES.columns), allowMissingColumns=True
    )
    counts = years.groupBy("fund_id").agg(F.count("year").alias("n_years"))
    return counts.where(F.col("n_years") < MIN_YEARS).withColumn(
        "reason", F.lit("too_short")
    )


def revalidate_and_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    persistent_streak: int = 2,
) -> DataFrame:
    """Evaluate each fund's saved ridge model on every new year, retraining only on persistent spending drift.

    The first version is trained on a fund's first eight years with spending and complete features. A later
    year triggers retraining if it ends a streak of ``persistent_streak`` consecutive years with drift. Each row
    is scored by the latest version trained before its year, so later data never changes the prediction.
    Writes ``models``, ``revalidation``, ``version_errors`` and ``refused_funds``.
    """
    if persistent_streak < 1:
        raise ValueError(
            f"persistent_streak must be at least 1, not {persistent_streak}."
        )
    output = OutputFolder(spark, output_dir)
    coverage = inputs.coverage(spark, data_dir)
    drivers = complete_cases(coverage, MODEL_FEATURES).select(
        *FUND_ROWS.columns, *MODEL_FEATURES
    )
    index = FUND_ROWS.suited_to(drivers)
    with (
        cached(inputs.fund_totals(spark, data_dir).drop("n_lines")) as totals,
        cached(_build_schedule(drivers, totals, persistent_streak)) as schedule,
    ):
        rows = index.by("year").attach(drivers, totals)
        written = output.write_all(
            models=retraining.train_versions(
                rows, schedule, index, MODEL_FEATURES, TOTAL, RIDGE
            ),
            refused_funds=_rejected_funds(
                coverage.select("fund_id").union(totals.select("fund_id")), schedule
            ),
        )
        predictions = retraining.predict_with_versions(
            rows, schedule, written["models"], index
        )
        predictions = predictions.withColumnsRenamed(
            {TOTAL: "actual", "trains": "retrained"}
        )
        result_columns = (
            "version",
            "trained_through",
            "n_train",
            "actual",
            "predicted",
            "streak",
            "retrained",
        )
        revalidation = output.write(
            "revalidation",
            predictions.select("row_id", "fund_id", "year", *result_columns),
        )
    test_period_aggs = alias_columns(
        first_year=F.min("year"), last_year=F.max("year"), n_test=F.count("*")
    )
    error_aggs = error_metrics(F.col("actual"), F.col("predicted"))
    output.write(
        "version_errors",
        revalidation.groupBy("fund_id", "version").agg(*test_period_aggs, *error_aggs),
    )
    return revalidation
