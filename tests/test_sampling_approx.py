"""Approximate and sampling jobs checked against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from tickerlens.functions.text import normalize_ticker
from tickerlens.plans import audits, reports, stages
from tickerlens.sources.tables import read_table


def test_distinct_articles_within_bounds(spark, tables):
    est = {r.Ticker: r.Est_Articles for r in audits.distinct_articles_approx(spark, tables).collect()}
    feed = read_table(spark, tables, "news_feed").select(normalize_ticker("Ticker").alias("Ticker"), "id")
    exact = {
        r.Ticker: r.n
        for r in feed.where(F.col("Ticker").isNotNull() & F.col("id").isNotNull())
        .groupBy("Ticker")
        .agg(F.count_distinct("id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for t, n in exact.items():
        assert abs(est[t] - n) <= (2 if n < 40 else 0.05 * n), (t, n, est[t])


def test_quantiles_within_rank_tolerance(spark, tables):
    got = {r.Ticker: r for r in reports.sentiment_score_quantiles_approx(spark, tables).collect()}
    scores = stages.news_sentiment(spark, tables, days=None).where(F.col("Sentiment_Score").isNotNull())
    per = {}
    for r in scores.select("Ticker", "Sentiment_Score").collect():
        per.setdefault(r.Ticker, []).append(r.Sentiment_Score)
    assert set(got) == set(per)
    for t, values in per.items():
        values.sort()
        n = len(values)
        assert got[t].Articles == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.1, got[t].P10), (0.5, got[t].P50), (0.9, got[t].P90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (t, q, v)


def test_article_sample_is_repeatable_and_exact(spark, tables):
    a = audits.article_sample(spark, tables, seed=1).collect()
    b = audits.article_sample(spark, tables, seed=1).collect()
    c = audits.article_sample(spark, tables, seed=2).collect()
    raw = stages.news_raw(spark, tables)
    n = raw.count()
    assert len(a) == min(10, n) and a == b
    assert len({r.id for r in a}) == len(a)
    if n > 10:
        assert {r.id for r in a} != {r.id for r in c}
    ids = {r.id for r in raw.collect()}
    assert {r.id for r in a} <= ids
