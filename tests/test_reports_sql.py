"""Report jobs against DuckDB statements of the same results."""

import pytest

from tests.compare import assert_same_rows
from tickerlens.plans import reports, reports_sql

NAMES = [
    "sentiment_distribution",
    "sentiment_overall_means",
    "sentiment_label_summary",
    "ticker_sentiment_summary",
    "score_sentiment_guarded",
    "ticker_assistant_rules",
    "personalized_action",
    "ownership_counts",
    "intelligence_leaderboard",
    "portfolio_report",
    "assistant_response_text",
    "ticker_snapshot",
    "ticker_drillthrough",
    "selected_value_measures",
    "sentiment_label_agreement",
    "stage_row_counts",
    "sector_sentiment_rollup",
    "source_sentiment_summary",
    "topic_sentiment_summary",
    "publication_hour_profile",
]
CASES = [(n, getattr(reports, n), getattr(reports_sql, n.upper() + "_SQL")) for n in NAMES]


@pytest.mark.parametrize("name,job,sql", CASES, ids=NAMES)
def test_report_matches_sql(spark, tables, name, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)
