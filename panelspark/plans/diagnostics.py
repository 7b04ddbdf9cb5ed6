"""Jobs that test regression assumptions: normality and stationarity."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import CANDIDATE_DRIVERS, TOTAL
from panelspark.operators import normality, stationarity
from panelspark.operators.index import PanelIndex
from panelspark.operators.panel import melt
from panelspark.plans import inputs
from panelspark.plans.inputs import CATEGORY_SERIES, FUND_SERIES
from panelspark.runtime import cached
from panelspark.sources.outputs import OutputFolder

VARIABLES = (TOTAL, *CANDIDATE_DRIVERS)


def _unpivot_candidates(rows: DataFrame, index: PanelIndex) -> DataFrame:
    return melt(rows, CANDIDATE_DRIVERS, index.columns, "variable")


def _choose_log_transforms(
    rows: DataFrame, index: PanelIndex, always_log: Collection[str]
) -> DataFrame:
    """Test each candidate regressor for normality, and flag those that need a log transform as ``logged``."""
    results = normality.shapiro_wilk(
        _unpivot_candidates(rows, index), index.by("variable"), "value"
    )
    return results.withColumn(
        "logged", normality.needs_log_transform("variable", always_log)
    )


def stationarity_verdicts(
    rows: DataFrame, index: PanelIndex, transforms: DataFrame | None = None
) -> DataFrame:
    """Run the ADF and KPSS tests on each variable, using complete rows only.

    ``transforms`` specifies which variables to log-transform. By default, a normality test determines this.
    """
    transforms = (
        _choose_log_transforms(rows, index, always_log=())
        if transforms is None
        else transforms
    )
    values = normality.apply_log_transforms(
        rows, index, VARIABLES, transforms.where(F.col("n") >= 3)
    )
    values = values.withColumn("value", F.when(F.col("row_complete"), F.col("value")))
    return stationarity.classify_stationarity(
        values, index.by("variable", "logged"), "value"
    )


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk test on each candidate regressor of each fund."""
    return _choose_log_transforms(
        *inputs.complete_panel(spark, data_dir, VARIABLES), always_log=()
    ).drop("logged")


def conditional_log(
    spark: SparkSession, data_dir: str, *, always_log: Collection[str] = ()
) -> DataFrame:
    """Log-transform the non-normal candidate regressors, prefixing their ``feature`` name with ``log_``."""
    rows, index = inputs.complete_panel(spark, data_dir, VARIABLES)
    values = normality.apply_log_transforms(
        rows, index, CANDIDATE_DRIVERS, _choose_log_transforms(rows, index, always_log)
    )
    feature = F.concat(F.when(F.col("logged"), "log_").otherwise(""), "variable").alias(
        "feature"
    )
    return values.select("row_id", "variable", "fund_id", "year", feature, "value")


def adf_test(
    spark: SparkSession, data_dir: str, *, lags: int | None = None
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each fund's yearly totals."""
    return stationarity.dickey_fuller(
        inputs.fund_totals(spark, data_dir), FUND_SERIES, TOTAL, lags
    )


def kpss_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPSS test on each fund's yearly totals."""
    return stationarity.kpss(inputs.fund_totals(spark, data_dir), FUND_SERIES, TOTAL)


def integration_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the differences needed to make each fund's spending in each category stationary."""
    totals = CATEGORY_SERIES.colocate(inputs.category_totals(spark, data_dir))
    return stationarity.integration_order(totals, CATEGORY_SERIES, "amount")


def stationarity_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    always_log: Collection[str] = ()
) -> DataFrame:
    """Classify each fund's total and candidate regressors as I(0), I(1) or ambiguous.

    Non-normal regressors are log-transformed first. All variables of a fund are tested on the same rows:
    those for which every selected log transform is defined.
    Writes ``normality`` and ``stationarity``.
    """
    output = OutputFolder(spark, output_dir)
    rows, index = inputs.complete_panel(spark, data_dir, VARIABLES)
    with cached(rows):
        transforms = output.write(
            "normality", _choose_log_transforms(rows, index, always_log)
        )
        written = output.write(
            "stationarity", stationarity_verdicts(rows, index, transforms)
        )
    return written.select(
        "fund_id", "variable", "logged", "n", "adf_p", "kpss_p", "verdict"
    )
