"""A fund's results depend only on its own rows, regardless of row order, file layout or other funds."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from panelspark.catalog import get_all_jobs
from tests.support.frames import assert_same_rows
from tests.support.odd_tables import FIRST_ID


@pytest.fixture(scope="module")
def odd_funds_shuffled(table, tmp_path_factory) -> str:
    shuffled_dir = tmp_path_factory.mktemp("shuffled")
    for name in ("fund_years", "ledger_lines"):
        rows = table(name).filter(pc.field("fund_id") >= FIRST_ID)
        (shuffled_dir / f"{name}.parquet").mkdir()
        for i, row_indices in enumerate(
            np.array_split(np.random.default_rng(0).permutation(len(rows)), 5)
        ):
            pq.write_table(
                rows.take(row_indices),
                shuffled_dir / f"{name}.parquet" / f"{i}.parquet",
            )
    return str(shuffled_dir)


@pytest.mark.parametrize(
    "job",
    ["elasticity_ranking", "arima_forecast", "arimax_forecast"],
)
def test_results_are_independent_of_row_order_file_layout_and_other_funds(
    spark, result, odd_funds_shuffled, job
):
    expected = result(job).query("fund_id >= @FIRST_ID")
    assert_same_rows(
        get_all_jobs()[job](spark, odd_funds_shuffled), expected, rtol=1e-5
    )
