"""DataFrame test helpers for comparing results regardless of row order."""

import io
import itertools
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def to_pandas(table: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to pandas, preserving exact decimals and converting arrays to tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    pdf = table.to_pandas()
    for field in table.schema:
        if pa.types.is_list(field.type):
            values = [
                None if value is None else tuple(value)
                for value in table[field.name].to_pylist()
            ]
            pdf[field.name] = pd.Series(values, dtype=object)
    return pdf


def _mismatch_mask(
    actual: pd.Series, expected: pd.Series, rtol: float, atol: float
) -> np.ndarray:
    if "f" in (actual.dtype.kind, expected.dtype.kind):
        return ~np.isclose(
            actual.astype(float),
            expected.astype(float),
            rtol=rtol,
            atol=atol,
            equal_nan=True,
        )
    return ~((actual == expected) | (actual.isna() & expected.isna())).to_numpy()


def assert_same_rows(
    actual, expected, keys: Sequence[str] | None = None, rtol=1e-7, atol=1e-9
) -> None:
    """Assert that rows match on the columns of ``expected``, sorted by ``keys`` (default: all columns, floats last)."""
    actual = to_pandas(actual) if isinstance(actual, DataFrame) else actual
    expected = (
        to_pandas(expected)
        if isinstance(expected, DataFrame)
        else pd.DataFrame(expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    keys = list(
        keys
        or sorted(expected.columns, key=lambda name: actual[name].dtype.kind == "f")
    )
    actual, expected = (
        pdf.sort_values(keys).reset_index(drop=True) for pdf in (actual, expected)
    )
    for name in expected.columns:
        mismatched = _mismatch_mask(actual[name], expected[name], rtol, atol)
        report = expected.loc[mismatched, keys[:3]].assign(
            expected=expected[name][mismatched], actual=actual[name][mismatched]
        )
        assert (
            not mismatched.any()
        ), f"{name} differs in {mismatched.sum()} rows:\n{report.head(8).to_string(float_format=repr)}"


def series_frame(
    spark: SparkSession, values: Iterable, years: Iterable[int] | None = None
) -> DataFrame:
    """Create a single-series DataFrame with columns ``year`` (starting at 2000 by default) and ``value``."""
    rows = zip(
        years or itertools.count(2000),
        [None if value is None else float(value) for value in values],
    )
    return spark.createDataFrame(list(rows), "year int, value double")


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
