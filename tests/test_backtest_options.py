from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from panelspark.operators.splits import TOO_SHORT
from panelspark.plans.forecasts import UNSUITABLE_REASON, forecast_backtest


def test_backtest_applies_model_options_and_reports_rejected_funds(
    spark, tables_of, tmp_path
):
    totals = {
        1: [100 * 2**n for n in range(9)],
        2: [5, -1, 7, 8, 6, 9, 9, 10, 11],
        3: [1, 2, 3],
    }
    lines = [
        dict(
            fund_id=fund_id,
            year=2000 + n,
            category="SDO",
            amount=Decimal(total),
            received_at=datetime(2020, 1, 1),
        )
        for fund_id, series in totals.items()
        for n, total in enumerate(series)
    ]
    options = {"order": (0, 1, 0), "trend": "multiplicative", "show_convergence": True}
    rows = (
        forecast_backtest(
            spark, tables_of(ledger_lines=lines), str(tmp_path), **options
        )
        .sort("step")
        .collect()
    )

    forecasts = {
        model: [row.forecast for row in rows if row.model == model]
        for model in ("ARIMA", "ETS")
    }
    assert forecasts["ARIMA"] == pytest.approx([3200] * 3)
    assert forecasts["ETS"] == pytest.approx([6400, 12800, 25600], rel=1e-3)
    assert {(row.fund_id, row.converged) for row in rows} == {(1, True)}
    rejected = {
        tuple(row.values())
        for row in pq.read_table(tmp_path / "refused_funds").to_pylist()
    }
    assert rejected == {(2, UNSUITABLE_REASON, 9), (3, TOO_SHORT, 3)}
