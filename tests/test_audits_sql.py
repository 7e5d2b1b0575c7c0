"""Audit jobs against DuckDB statements of the same results on the sf0.01 tables."""

import pytest

from tests.compare import assert_same_rows
from tickerlens.plans import audits, audits_sql

CASES = [
    (name, getattr(audits, name), getattr(audits_sql, name.upper() + "_SQL"))
    for name in [
        "dedup_report",
        "ticker_coverage",
        "distinct_tickers",
        "duplicate_audit",
        "column_profile",
        "clean_profile",
        "missing_value_audit",
        "ticker_article_share",
        "cross_ticker_articles",
        "duplicate_story_clusters",
        "url_reuse_audit",
        "late_arrival_profile",
        "watchlist_news_coverage",
        "table_preview",
        "related_ticker_pairs",
    ]
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_audit_matches_sql(spark, tables, name, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


WINDOW = "WHERE datetime IS NULL OR (datetime >= 1766534400 AND datetime < 1767225600)"


@pytest.mark.parametrize("name", ["duplicate_story_clusters", "url_reuse_audit"])
def test_whole_history_audits_match_sql(spark, sf001, name):
    job = getattr(audits, name)
    sql = getattr(audits_sql, name.upper() + "_SQL").replace(WINDOW, "")
    df = job(spark, sf001, days=None)
    assert df.count() > 0
    assert_same_rows(df, sf001, sql)
