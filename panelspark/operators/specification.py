"""Per-series regression specification: difference non-stationary variables and prune collinear regressors."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import column, alias_columns
from panelspark.functions.numeric import finite_or_null
from panelspark.kernels import regression
from panelspark.kernels.batching import apply_kernel
from panelspark.kernels.linalg import COLLINEARITY_TOLERANCE
from panelspark.operators.columns import complete_cases
from panelspark.operators.growth import difference_name
from panelspark.operators.index import PanelIndex
from panelspark.operators.moments import element_for_term, moment_table, explode_terms
from panelspark.operators.panel import ranked
from panelspark.operators.regression import OlsModels

MIN_OBSERVATIONS = 12
_SPECIFICATION_COLUMNS = ("differenced", "removed_in", "factors")


def form_name(variable: Column) -> Column:
    """Return the variable's name, with the difference prefix if it is in the series' ``differenced`` array."""
    prefix = F.when(
        F.array_contains("differenced", variable), difference_name("")
    ).otherwise("")
    return F.concat(prefix, variable)


def difference_nonstationary(
    df: DataFrame,
    index: PanelIndex,
    variables: Sequence[str],
    stationarity_df: DataFrame,
) -> DataFrame:
    """Replace each variable with its first difference, unless the series' ``verdict`` for that ``variable`` is I(0).

    Columns keep their names, and ``differenced`` lists those replaced. Incomplete rows are dropped first,
    followed by the first row of each series, whether or not anything is differenced.
    """
    stationary_vars = F.collect_list(
        F.when(F.col("verdict") == "I(0)", F.col("variable"))
    )
    stationary_vars_df = stationarity_df.groupBy(*index.keys).agg(
        stationary_vars.alias("_in_levels")
    )
    lag_cols = {f"_previous_{i}": name for i, name in enumerate(variables)}
    lagged_df = index.with_previous(complete_cases(df, variables), lag_cols).where(
        F.col("_previous_0").isNotNull()
    )
    differenced_vars = F.array_except(
        F.lit(list(variables)), F.coalesce("_in_levels", F.array())
    )
    lagged_df = index.attach(lagged_df, stationary_vars_df, "left").withColumn(
        "differenced", differenced_vars
    )

    def difference_if_needed(lag_col: str, name: str) -> Column:
        value = column(name).cast("double")
        return (
            F.when(
                F.array_contains("differenced", name),
                finite_or_null(value - F.col(lag_col)),
            )
            .otherwise(value)
            .alias(name)
        )

    return lagged_df.select(
        *index.columns,
        "differenced",
        *[difference_if_needed(lag_col, name) for lag_col, name in lag_cols.items()],
    )


@dataclass(frozen=True)
class SpecifiedModels:
    """One regression per series on its retained regressors. Differenced terms are named with the difference prefix."""

    models: OlsModels
    rows: DataFrame

    def _usable(self) -> OlsModels:
        """Return the fits that were not skipped, with the specification columns as extra keys so every view keeps them."""
        fits_df = self.models.fits.where(F.col("skipped").isNull())
        return replace(
            self.models,
            index=self.models.index.by(*_SPECIFICATION_COLUMNS),
            fits=fits_df,
        )

    def _of_term(self, array_col: str) -> Column:
        """Return the element of a per-regressor array for the row's ``term``, or null for the intercept."""
        position = F.array_position(F.lit(list(self.models.regressors)), F.col("term"))
        return F.get(array_col, position.cast("int") - 1)

    def _with_response(self, df: DataFrame) -> DataFrame:
        return df.withColumn("response", form_name(F.lit(self.models.response))).drop(
            *_SPECIFICATION_COLUMNS
        )

    def _kept_terms(self, df: DataFrame) -> DataFrame:
        retained_df = df.where(F.zeroifnull(self._of_term("removed_in")) == 0)
        return self._with_response(
            retained_df.withColumn("term", form_name(F.col("term")))
        )

    def coefficients(self) -> DataFrame:
        """Return the estimates with t-tests and confidence intervals, and each regressor's final ``vif``."""
        terms_df = self._usable().coefficients().drop("identified", "r2")
        return self._kept_terms(terms_df.withColumn("vif", self._of_term("factors")))

    def standardized_coefficients(self) -> DataFrame:
        coefficients_df = self._kept_terms(
            self._usable().standardized_coefficients().drop("rank")
        )
        return ranked(
            coefficients_df,
            self.models.index.keys,
            [F.abs("coefficient").desc(), "term"],
        )

    def fit_statistics(self) -> DataFrame:
        """Return goodness-of-fit statistics and residual diagnostics."""
        valid_models = self._usable()
        index = self.models.index
        diagnostics_df = (
            replace(valid_models, index=index).residual_diagnostics(self.rows).drop("n")
        )
        return index.attach(
            self._with_response(valid_models.fit_statistics()).drop("condition_number"),
            diagnostics_df,
        )

    def removals(self) -> DataFrame:
        """Return each regressor as ``variable``, with its 1-based pruning round in ``removed_in``, or null if retained."""
        removal_cols = alias_columns(
            variable=F.col("term"),
            removed_in=F.nullifzero(element_for_term("removed_in")),
        )
        return explode_terms(self.models.fits, self.models.regressors).select(
            *self.models.index.keys, *removal_cols
        )

    def outcomes(self) -> DataFrame:
        """Return each series with enough observations, its count ``n`` and, if it has no model, the ``skipped`` reason."""
        return self.models.fits.select(*self.models.index.keys, "n", "skipped")


def fit_pruned_regressions(
    df: DataFrame,
    index: PanelIndex,
    regressors: Sequence[str],
    response: str,
    max_vif: float = 10.0,
    confidence_level: float = 0.95,
    min_rows: int = MIN_OBSERVATIONS,
) -> SpecifiedModels:
    """Prune regressors as ``prune_collinear`` does, then fit OLS on the rest.

    ``df`` is the output of ``difference_nonstationary``. Both steps work on one row of moments per series,
    so series with different models share a single pass. Series with a constant response or a perfect fit
    are skipped.
    """
    if max_vif <= 1 or not 0 < confidence_level < 1:
        raise ValueError(
            "The limit must be above 1, and the confidence level between 0 and 1."
        )
    variables = [*regressors, response]
    moments_df = moment_table(
        complete_cases(df, variables), index.keys, variables
    ).where(F.col("n") >= min_rows)
    differenced_vars_df = df.groupBy(*index.keys).agg(
        F.first("differenced").alias("differenced")
    )
    term_names = F.transform(F.lit(list(regressors)), form_name)
    priority = F.transform(
        term_names, lambda name: F.array_position(F.sort_array(term_names), name)
    )
    inputs = ("mean", "cov", "n", priority)
    schema = regression.PRUNED_OLS_SCHEMA
    fit = apply_kernel(
        regression.pruned_least_squares,
        schema,
        *inputs,
        limit=max_vif,
        level=confidence_level,
    )
    fits_df = (
        index.attach(moments_df, differenced_vars_df)
        .withColumn("_fit", fit)
        .select(*moments_df.columns, "differenced", "_fit.*")
    )
    unexplained = F.col("unexplained")
    skip_reason = F.when(unexplained.isNull(), "constant_response").when(
        unexplained < COLLINEARITY_TOLERANCE, "perfect_fit"
    )
    fits_df = fits_df.withColumns(
        {"factors": F.slice("vif", 2, len(regressors)), "skipped": skip_reason}
    )
    return SpecifiedModels(OlsModels(index, tuple(regressors), response, fits_df), df)
