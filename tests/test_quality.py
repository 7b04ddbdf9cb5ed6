import math
import re

import numpy as np
import pandas as pd
import pytest
from tests.support import brute_force
from tests.support.frames import to_pandas


@pytest.fixture(scope="module")
def lines(table):
    return brute_force.valid_ledger_lines(table("ledger_lines"))


def within_rank_error(value, sorted_amounts: list, p: float) -> bool:
    n = len(sorted_amounts)
    min_rank = max(math.floor((p - 0.001) * n), 1)
    max_rank = min(math.ceil((p + 0.001) * n) + 1, n)
    return sorted_amounts[min_rank - 1] <= value <= sorted_amounts[max_rank - 1]


def test_approx_quartiles_are_within_rank_error(result, lines):
    groups = lines.groupby(["category", "year"]).amount.agg(sorted)
    assert len(result("approx_amount_quartiles")) == len(groups)
    for row in result("approx_amount_quartiles").itertuples():
        amounts = groups[row.category, row.year]
        assert (row.n, row.min_value, row.max_value) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert all(
            within_rank_error(q, amounts, p)
            for q, p in [(row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)]
        )


def test_approx_distinct_counts_are_within_tolerance(result, lines):
    lines_by_year = dict(list(lines.groupby("year")))
    assert len(result("approx_reporting_funds")) == len(lines_by_year)
    for row in result("approx_reporting_funds").itertuples():
        year_lines = lines_by_year[row.year]
        assert row.n_lines == len(year_lines)
        assert row.n_funds == pytest.approx(year_lines.fund_id.nunique(), rel=0.03)
        assert row.n_series == pytest.approx(
            len(year_lines.drop_duplicates(["fund_id", "category"])), rel=0.03
        )
