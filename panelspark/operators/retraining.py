"""Versioned linear models per series: retraining schedules, training, and prediction from saved versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns
from panelspark.functions.numeric import sum_columns
from panelspark.operators.index import PanelIndex
from panelspark.operators.linear_models import LinearModel, fit_linear_models
from panelspark.operators.splits import TRAIN
from panelspark.operators.summary import summarize


def build_training_schedule(
    periods_df: DataFrame,
    index: PanelIndex,
    warmup_periods: int,
    should_retrain: Column,
) -> DataFrame:
    """Add a ``trains`` flag and the serving model ``version``, given one row per series and period.

    Version 1 is trained in period number ``warmup_periods``, and a new version in each later period where
    ``should_retrain`` is true. A period is served by the last version trained before it, or 0 if there is none.
    """
    period_number = F.row_number().over(index.window)
    preceding_window = index.window.rowsBetween(Window.unboundedPreceding, -1)
    flagged_df = periods_df.withColumn(
        "trains",
        (period_number == warmup_periods)
        | ((period_number > warmup_periods) & should_retrain),
    )
    return flagged_df.withColumn(
        "version", F.count_if("trains").over(preceding_window).cast("int")
    )


def train_versions(
    df: DataFrame,
    schedule_df: DataFrame,
    index: PanelIndex,
    features: Sequence[str],
    target: str,
    model: LinearModel,
) -> DataFrame:
    """Fit each scheduled version on its series' complete rows up to and including ``trained_through``.

    Each version has an ``intercept`` and, per feature, a ``coefficient`` and the ``mean`` and ``scale`` used
    for standardization. The version is an additional grouping key, so all versions are fitted in one stage.
    """
    version = F.struct(
        *alias_columns(
            version=F.col("version") + 1, trained_through=F.col(index.period)
        )
    )
    scheduled_versions_df = summarize(
        schedule_df.where("trains"), index, F.collect_list(version).alias("_versions")
    )
    train_df = index.attach(df, scheduled_versions_df).select(
        "*", F.inline("_versions")
    )
    train_df = train_df.where(
        F.col(index.period) <= F.col("trained_through")
    ).withColumns(
        {"split": F.lit(TRAIN), "is_current": F.col("version") == F.size("_versions")}
    )
    version_index = index.by("version", "trained_through", "is_current")
    means = F.col("means")
    scales = F.col("scales")
    slopes = F.col("slopes")[0]
    terms = [
        F.struct(
            *alias_columns(
                mean=means[i], scale=scales[i], coefficient=slopes[i] * scales[i]
            )
        ).alias(name)
        for i, name in enumerate(features)
    ]
    fits_df = fit_linear_models(train_df, version_index, features, target, [model])
    return fits_df.select(
        *version_index.keys,
        "n_train",
        *alias_columns(intercept=means[len(features)], terms=F.struct(*terms))
    )


def predict_with_versions(
    df: DataFrame, schedule_df: DataFrame, versions_df: DataFrame, index: PanelIndex
) -> DataFrame:
    """Join each row to its period's schedule and serving version, and add ``predicted``. Rows with no version are dropped."""
    serving_df = schedule_df.join(versions_df, [*index.keys, "version"])
    terms = {
        name: F.col("terms").getField(name)
        for name in versions_df.schema["terms"].dataType.names
    }
    contributions = (
        term["coefficient"] * (column(name) - term["mean"]) / term["scale"]
        for name, term in terms.items()
    )
    joined_df = index.by(index.period).attach(df, serving_df)
    return joined_df.withColumn(
        "predicted", F.col("intercept") + sum_columns(contributions)
    ).drop("intercept", "terms")
