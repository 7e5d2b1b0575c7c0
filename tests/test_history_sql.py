"""History jobs against DuckDB statements of the same results."""

import pytest

from tests.compare import assert_same_rows
from tickerlens.plans import history, history_sql

NAMES = [
    "ticker_daily_sentiment",
    "ticker_sentiment_trend",
    "sentiment_momentum",
    "news_volume_spikes",
    "signal_backfill_daily",
    "signal_changes",
]
CASES = [(n, getattr(history, n), getattr(history_sql, n.upper() + "_SQL")) for n in NAMES]


@pytest.mark.parametrize("name,job,sql", CASES, ids=NAMES)
def test_history_matches_sql(spark, tables, name, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)
