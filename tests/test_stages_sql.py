"""Stage jobs against DuckDB statements of the same results on the sf0.01 tables."""

import pytest

from tests.compare import assert_same_rows
from tickerlens.plans import reports, stages, stages_sql

CASES = [
    ("news_raw", stages.news_raw, stages_sql.NEWS_RAW_SQL),
    ("news_raw_per_ticker", stages.news_raw_per_ticker, stages_sql.NEWS_RAW_PER_TICKER_SQL),
    ("news_clean", stages.news_clean, stages_sql.NEWS_CLEAN_SQL),
    ("news_sentiment", stages.news_sentiment, stages_sql.NEWS_SENTIMENT_SQL),
    ("ticker_metrics", reports.ticker_metrics, stages_sql.TICKER_METRICS_SQL),
    ("ticker_headline_digest", reports.ticker_headline_digest, stages_sql.TICKER_HEADLINE_DIGEST_SQL),
    ("ticker_topics", reports.ticker_topics, stages_sql.TICKER_TOPICS_SQL),
    ("ticker_intelligence", stages.ticker_intelligence, stages_sql.TICKER_INTELLIGENCE_SQL),
    ("positions_load", stages.positions_load, stages_sql.POSITIONS_LOAD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stage_matches_sql(spark, tables, name, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


def test_signals_match_sql(spark, tables):
    assert_same_rows(stages.portfolio_signals(spark, tables), tables, stages_sql.PORTFOLIO_SIGNALS_SQL)


def test_refresh_returns_signals(spark, sf001, tmp_dir):
    out = stages.daily_signal_refresh(spark, sf001, store_dir=tmp_dir)
    assert_same_rows(out, sf001, stages_sql.DAILY_SIGNAL_REFRESH_SQL)
