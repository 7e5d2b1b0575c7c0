"""Weekly price forecasts: what each quote's row holds, no look into the future, and less error than the last price."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickerlens.plans import forecast, stages
from tickerlens.plans.stored import table_folder
from tickerlens.sources.tables import read_table

WEEK = dt.timedelta(days=7)


def test_rows_hold_the_price_and_news_of_a_week_before(spark, tables):
    found = {r.quote_id: r for r in forecast.price_forecast_weekly(spark, tables).collect()}
    quotes, news = {}, {}
    for r in read_table(spark, tables, "price_quotes").collect():
        if r.Ticker is not None and (r.Quote_Price or 0) > 0:
            quotes.setdefault(r.Ticker.upper().strip(" "), []).append(r)
    for r in stages.news_sentiment(spark, tables, days=None).collect():
        news.setdefault(r.Ticker, []).append(r)
    expected = {}
    for ticker, own in quotes.items():
        for q in own:
            older = [(x.quoted_at, x.received_at, x.quote_id, x.Quote_Price) for x in own if x.quoted_at <= q.quoted_at - WEEK]
            if q.quoted_at.date() > dt.date(2025, 10, 31) and older:
                read = [a.Sentiment_Score for a in news.get(ticker, []) if q.quoted_at - 2 * WEEK <= a.Published_At < q.quoted_at - WEEK]
                expected[q.quote_id] = (ticker, q.Quote_Price, max(older)[3], sum(read) / len(read) if read else None)
    assert found.keys() == expected.keys()
    for i, (ticker, price, last, score) in expected.items():
        r = found[i]
        assert (r.Ticker, r.Quote_Price, r.Last_Price) == (ticker, price, last) and r.Forecast_Price > 0
        assert r.News_Score == (None if score is None else pytest.approx(score, abs=1e-9))


def test_forecasts_beat_the_last_price(spark, sf001):
    forecast.price_forecast_weekly(spark, sf001)
    report = spark.read.parquet(table_folder(spark, sf001, "price_forecast_report", forecast.DEFAULT_CUTOFF)).first()
    assert report.Quotes >= 200 and report.Forecast_Price_Error < report.Last_Price_Error


def test_later_quotes_and_articles_change_only_forecasts_a_week_on(spark, sf0001, tmp_dir):
    before = {r.quote_id: r for r in forecast.price_forecast_weekly(spark, sf0001).collect()}
    changed_from = dt.datetime(2025, 11, 20)
    late = F.col("quoted_at") >= F.lit(changed_from)
    quotes = read_table(spark, sf0001, "price_quotes").withColumn("Quote_Price", F.when(late, 9.99).otherwise(F.col("Quote_Price")))
    feed = read_table(spark, sf0001, "news_feed")
    headline = F.when(F.timestamp_seconds("datetime") >= F.lit(changed_from), "Profit growth beats record").otherwise(F.col("headline"))
    quotes.repartition(3).write.parquet(os.path.join(tmp_dir, "price_quotes.parquet"))
    feed.withColumn("headline", headline).repartition(5).write.parquet(os.path.join(tmp_dir, "news_feed.parquet"))
    read_table(spark, sf0001, "sentiment_lexicon").write.parquet(os.path.join(tmp_dir, "sentiment_lexicon.parquet"))
    after = {r.quote_id: r for r in forecast.price_forecast_weekly(spark, tmp_dir).collect()}
    early = [i for i, r in before.items() if r.quoted_at < changed_from + WEEK]
    assert early and all(before[i].Forecast_Price == after[i].Forecast_Price for i in early)
    assert any(before[i].Forecast_Price != after[i].Forecast_Price for i in before)


def test_no_quotes_give_no_forecasts(spark, sf0001, tmp_dir):
    for name in ("price_quotes", "news_feed", "sentiment_lexicon"):
        read_table(spark, sf0001, name).limit(0).write.parquet(os.path.join(tmp_dir, f"{name}.parquet"))
    assert forecast.price_forecast_weekly(spark, tmp_dir).count() == 0
