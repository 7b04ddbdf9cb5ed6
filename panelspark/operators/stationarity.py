"""Unit-root and stationarity tests, and estimation of the order of integration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.distributions import normal_cdf, evaluate_polynomial
from panelspark.functions.names import column, alias_columns
from panelspark.functions.numeric import interpolate, safe_divide
from panelspark.functions.series import (
    demean,
    differenced,
    lagged_product_sum,
    sum_squared_rolling_sums,
    sum_squared_cumsums,
    total,
)
from panelspark.kernels import unit_root
from panelspark.kernels.batching import apply_kernel
from panelspark.operators.index import PanelIndex
from panelspark.operators.long_series import split_into_segments
from panelspark.operators.panel import ranked
from panelspark.operators.summary import collect_in_time_order, summarize
from panelspark.runtime import computed_once

SIGNIFICANCE = 0.05

# MacKinnon's (1994) z-score polynomials for the Dickey-Fuller statistic with a constant, lowest power first,
# followed by the breakpoint between the two polynomials and the range in which they are valid.
_ADF_LEFT = (2.1659, 1.4412, 0.038269)
_ADF_RIGHT = (1.7339, 0.93202, -0.12745, -0.010368)
_ADF_JOIN = -1.61
_ADF_MIN = -18.83
_ADF_MAX = 2.74

# Critical values of the KPSS level test and their significance levels (Kwiatkowski et al. 1992).
_KPSS_TABLE = ((0.347, 0.10), (0.463, 0.05), (0.574, 0.025), (0.739, 0.01))


def _series(df: DataFrame, index: PanelIndex, value: str) -> DataFrame:
    """Return one row per series, with its ``n`` non-null ``values`` in time order."""
    x = column(value)
    return summarize(
        df,
        index,
        *alias_columns(
            n=F.count(x), values=collect_in_time_order(index, x, x.isNotNull())
        ),
    )


def _max_adf_lags(n: Column) -> Column:
    return F.least(F.ceil(12 * F.pow(n / 100, 0.25)), F.floor(n / 2) - 2)


def _with_adf_results(fitted: DataFrame) -> DataFrame:
    """Derive the ADF result columns from the kernel's ``_fit`` struct."""
    statistic = F.col("adf_statistic")
    z_score = F.when(
        statistic <= _ADF_JOIN, evaluate_polynomial("adf_statistic", _ADF_LEFT)
    )
    p_value = (
        F.when(statistic < _ADF_MIN, 0.0)
        .when(statistic > _ADF_MAX, 1.0)
        .otherwise(normal_cdf("_score"))
    )
    return (
        fitted.withColumn(
            "adf_lags", F.when(F.col("_fit.statistic").isNotNull(), F.col("_fit.lags"))
        )
        .withColumn("adf_statistic", F.col("_fit.statistic"))
        .withColumn(
            "_score",
            z_score.otherwise(evaluate_polynomial("adf_statistic", _ADF_RIGHT)),
        )
        .withColumn("adf_p", p_value)
        .withColumn("adf_stationary", F.col("adf_p") < SIGNIFICANCE)
        .drop("_fit", "_score")
    )


def _with_adf(series: DataFrame, lags: int | None = None) -> DataFrame:
    max_lags = _max_adf_lags(F.size("values")) if lags is None else F.lit(lags)
    values = F.col("values").cast("array<double>")
    fit = apply_kernel(
        unit_root.dickey_fuller,
        unit_root.ADF_SCHEMA,
        values,
        max_lags,
        choose_lags=lags is None,
    )
    return _with_adf_results(series.withColumn("_fit", fit))


def _pilot_lags(n: Column) -> Column:
    return F.floor(F.pow(n, 2 / 9)).cast("int")


def _kpss_bandwidth(n: Column, lagged_products: Column) -> Column:
    """Select the lag count as in Hobijn, Franses and Ooms (2004), from the lagged products up to ``_pilot_lags``."""
    s0 = 2 * total(lagged_products) - lagged_products[0]
    s1 = 2 * total(F.transform(lagged_products, lambda product, lag: lag * product))
    bandwidth = F.least(
        n - 1, F.floor(1.1447 * F.cbrt(n * safe_divide(s1, s0) ** 2))
    ).cast("int")
    return F.when(F.abs(s0) > 1e-12 * lagged_products[0], bandwidth)


def _with_kpss_results(
    series: DataFrame, n: Column, cumsum_squares: Column, rolling_squares: Column
) -> DataFrame:
    """Add the KPSS result columns.

    The Bartlett-weighted long-run variance is a mean of squared rolling sums, so any lag count takes one pass.
    """
    return (
        series.withColumn(
            "kpss_statistic",
            safe_divide((F.col("kpss_lags") + 1) * cumsum_squares, n * rolling_squares),
        )
        .withColumn("kpss_p", interpolate(F.col("kpss_statistic"), _KPSS_TABLE))
        .withColumn("kpss_stationary", F.col("kpss_p") > SIGNIFICANCE)
    )


def _with_kpss(series: DataFrame) -> DataFrame:
    n, residuals = F.size("values"), F.col("_errors")
    is_testable = (n >= 3) & (F.array_min("values") < F.array_max("values"))
    lagged_products = F.transform(
        F.sequence(F.lit(0), _pilot_lags(n)),
        lambda lag: lagged_product_sum(residuals, lag),
    )
    prepared = (
        series.withColumn("_errors", F.when(is_testable, demean(F.col("values"))))
        .withColumn("_pilot", lagged_products)
        .withColumn("kpss_lags", _kpss_bandwidth(n, F.col("_pilot")))
    )
    sums_of_squares = sum_squared_cumsums(residuals), sum_squared_rolling_sums(
        residuals, F.col("kpss_lags") + 1
    )
    return _with_kpss_results(prepared, n, *sums_of_squares).drop("_errors", "_pilot")


def _long_series_tests(df: DataFrame, index: PanelIndex, value: str) -> DataFrame:
    """Compute the same columns as ``_with_kpss`` and ``_with_adf`` from per-segment partial sums."""
    n = F.col("n")
    series_index = PanelIndex(index.keys)
    segments = split_into_segments(
        df, index, value, F.greatest(_max_adf_lags(n) + 1, _pilot_lags(n))
    )
    pilot_lags = F.when((n >= 3) & F.col("varies"), _pilot_lags(n))
    series = segments.series.withColumns(
        {"_pilot_lags": pilot_lags, "_lags": _max_adf_lags(n)}
    )
    series = series_index.attach(
        series, segments.lagged_products(series, "_pilot_lags"), "left"
    )
    series = series.withColumn(
        "kpss_lags", _kpss_bandwidth(n, F.col("lagged_products"))
    )
    # Select the lag order on the rows usable at the maximum lag, then refit on all rows usable at the selected lag.
    for choose_lags in (True, False):
        input_cols = ("products", "_lags", "peak")
        fit = apply_kernel(
            unit_root.fit_products,
            unit_root.ADF_SCHEMA,
            *input_cols,
            choose_lags=choose_lags,
        )
        with_products = series_index.attach(
            series, segments.regression_products(series, "_lags"), "left"
        )
        selected_lags = F.when(
            F.col("_fit.statistic").isNotNull(), F.col("_fit.lags")
        ).otherwise(-1)
        series = computed_once(
            with_products.withColumn("_fit", fit)
            .withColumn("_lags", selected_lags)
            .drop("products")
        )
    series = series_index.attach(
        series, segments.squared_sums(series, "kpss_lags"), "left"
    )
    return _with_adf_results(
        _with_kpss_results(series, n, F.col("running"), F.col("moving"))
    )


def _select_test_results(
    results: DataFrame, index: PanelIndex, prefix: str
) -> DataFrame:
    aliases = {
        "lags": "lags",
        "statistic": "statistic",
        "p": "p_value",
        "stationary": "stationary",
    }
    return results.select(
        *index.keys,
        "n",
        *[F.col(f"{prefix}_{suffix}").alias(name) for suffix, name in aliases.items()],
    )


def dickey_fuller(
    df: DataFrame, index: PanelIndex, value: str, lags: int | None = None
) -> DataFrame:
    """Run the augmented Dickey-Fuller test with a constant. A small p-value is evidence against a unit root.

    The number of lagged differences is selected by AIC unless ``lags`` is given. The results are null
    if no regression can be fitted.
    """
    return _select_test_results(
        _with_adf(_series(df, index, value), lags), index, "adf"
    )


def kpss(df: DataFrame, index: PanelIndex, value: str) -> DataFrame:
    """Run the KPSS test. A small p-value is evidence against level stationarity.

    The results are null for constant or short series.
    """
    return _select_test_results(_with_kpss(_series(df, index, value)), index, "kpss")


def classify_stationarity(df: DataFrame, index: PanelIndex, value: str) -> DataFrame:
    """Run ADF and KPSS and add a ``verdict``: I(0) if both indicate stationarity, I(1) if neither, else ambiguous.

    A series too long for a single task is processed in segments, with the same results.
    """
    regular_df, oversized_df = index.set_apart_oversized(df)
    results = _with_adf(_with_kpss(_series(regular_df, index, value))).drop("values")
    if oversized_df is not None:
        results = results.unionByName(
            _long_series_tests(oversized_df, index, value).select(*results.columns)
        )
    adf_passed = F.col("adf_stationary")
    kpss_passed = F.col("kpss_stationary")
    verdict = (
        F.when(adf_passed != kpss_passed, "ambiguous")
        .when(adf_passed & kpss_passed, "I(0)")
        .when(~adf_passed & ~kpss_passed, "I(1)")
    )
    return results.withColumn("verdict", verdict)


def integration_order(
    df: DataFrame,
    index: PanelIndex,
    value: str,
    max_differences: int = 2,
    min_values: int = 8,
) -> DataFrame:
    """Find the fewest ``differences`` that make each series constant, or stationary by both tests.

    The result is null if ``max_differences`` is not enough. The p-values are those of the selected order,
    or of the highest order tested if none qualifies.
    """
    diffs = [F.col("values")]
    for _ in range(max_differences):
        diffs.append(differenced(diffs[-1]))
    series = _series(df, index, value).where(F.col("n") >= min_values)
    # Cast to double only after differencing: exact decimal arithmetic keeps a linear trend's differences constant.
    as_doubles = F.array(*[diff.cast("array<double>") for diff in diffs])
    candidates = series.select(
        *index.keys, "n", F.posexplode(as_doubles).alias("stage", "values")
    )
    is_stationary = (F.array_min("values") == F.array_max("values")) | (
        F.col("adf_stationary") & F.col("kpss_stationary")
    )
    results = _with_adf(_with_kpss(candidates)).withColumn(
        "differences", F.when(is_stationary, F.col("stage"))
    )
    selected = ranked(
        results, index.keys, [F.asc_nulls_last("differences"), F.desc("stage")], top=1
    )
    return selected.select(*index.keys, "n", "differences", "adf_p", "kpss_p")
