import math

import numpy as np
import pandas as pd
import pytest

from panelspark import PanelIndex
from panelspark.domain import TOTAL
from panelspark.operators import specification
from tests.support import brute_force
from tests.support.frames import assert_same_rows, to_pandas


def reference_vif_pruning(x: pd.DataFrame) -> tuple[pd.Series, list[str]]:
    """Return the variance inflation factors (VIFs) of retained regressors and the dropped names in removal order."""
    dropped = []
    while True:
        unexplained_ratios = brute_force.unexplained_variance_ratios(x.to_numpy())
        vifs = pd.Series(
            [1 / ratio if ratio >= 1e-9 else math.inf for ratio in unexplained_ratios],
            x.columns,
            float,
        )
        if not vifs.max() > 10:
            return vifs, dropped
        dropped.append(max(vifs.index[vifs >= vifs.max() * (1 - 1e-9)]))
        x = x.drop(columns=dropped[-1])


def test_vif_pruning_breaks_ties_by_term_name_and_allows_intercept_only_model(spark):
    noise, walk = np.random.default_rng(1).integers(50, size=(2, 20)).astype(float)
    series = {
        "b_in_levels": {"a": walk.cumsum(), "b": walk, TOTAL: noise},
        "same_form": {"a": walk, "b": walk, TOTAL: noise},
        "constants": {"a": 1.0, "b": 2.0, TOTAL: noise},
        "perfect": {"a": walk, "b": noise, TOTAL: 3 * walk},
    }
    panel_pdf = pd.concat(
        pd.DataFrame({"name": name, "year": range(20), **values})
        for name, values in series.items()
    )
    stationarity_df = spark.createDataFrame(
        [("b_in_levels", "b", "I(0)")], "name string, variable string, verdict string"
    )
    index = PanelIndex(("name",))
    differenced = specification.difference_nonstationary(
        spark.createDataFrame(panel_pdf), index, ["a", "b", TOTAL], stationarity_df
    )
    fitted = specification.fit_pruned_regressions(differenced, index, ["a", "b"], TOTAL)
    coefficients = to_pandas(fitted.coefficients())
    expected_terms = {
        "b_in_levels": {"const", "b"},
        "same_form": {"const", "d_a"},
        "constants": {"const"},
    }
    assert coefficients.groupby("name").term.agg(set).to_dict() == expected_terms
    assert coefficients.query("name == 'constants'").estimate.item() == pytest.approx(
        np.diff(noise).mean()
    )
    assert_same_rows(
        fitted.outcomes().dropna(), [{"name": "perfect", "skipped": "perfect_fit"}]
    )
