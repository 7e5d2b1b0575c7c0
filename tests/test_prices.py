"""Jobs over past prices and past advice, against SQL and against single-day runs."""

from math import isclose

import pytest
from pyspark.sql import functions as F

from tests.compare import canonical, duckdb_rows
from tickerlens.plans import prices, prices_sql, stages, stored


@pytest.mark.parametrize("name", ["signal_outcome_backtest", "account_value_history"])
def test_price_jobs_match_sql(spark, tables, name):
    result = getattr(prices, name)(spark, tables)
    columns, expected = duckdb_rows(tables, getattr(prices_sql, name.upper() + "_SQL"))
    assert result.columns == columns
    rows, expected = (sorted(map(tuple, r), key=lambda row: row[:2]) for r in (result.collect(), expected))
    assert len(rows) == len(expected)
    # Sums of floating-point numbers depend a little on their order.
    cells = [pair for a, b in zip(rows, expected) for pair in zip(a, b, strict=True)]
    assert [(a, b) for a, b in cells if a != b and not (isinstance(a, float) and isclose(a, b, rel_tol=1e-9, abs_tol=1e-6))] == []


def test_advice_of_a_past_day_is_that_days_advice(spark, sf0001):
    first = stored.portfolio_signals_history(spark, sf0001, "2025-06-01", "2025-06-03")
    assert {str(r[0]) for r in first.select("Snapshot_Date").distinct().collect()} <= {"2025-06-01", "2025-06-02", "2025-06-03"}
    day = stored.portfolio_signals_history(spark, sf0001, "2025-06-02", "2025-06-02")
    expected = stages.portfolio_signals(spark, sf0001, as_of="2025-06-02 23:59:59", days=7)
    shared = [c for c in day.columns if c in expected.columns]
    assert canonical(day.select(shared).collect()) == canonical(expected.select(shared).collect()) != []
    # The run for one day leaves the others stored.
    assert first.where(F.col("Snapshot_Date") != "2025-06-02").count() > 0
