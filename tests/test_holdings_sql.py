"""Holdings and reply jobs against DuckDB statements of the same results."""

import pytest

from tests.compare import assert_same_rows
from tickerlens.plans import holdings, holdings_sql, responses, responses_sql

CASES = [
    (n, getattr(holdings, n), getattr(holdings_sql, n.upper() + "_SQL"))
    for n in [
        "latest_quotes",
        "positions_with_quotes",
        "portfolio_revaluation",
        "holdings_without_news",
        "position_lot_conflicts",
        "portfolio_signals_by_account",
        "portfolio_exposure_by_signal",
    ]
] + [
    (n, getattr(responses, n), getattr(responses_sql, n.upper() + "_SQL"))
    for n in ["response_status_summary", "failed_fetch_retry_list", "news_responses_decode", "response_quarantine", "news_raw_from_replies"]
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)
