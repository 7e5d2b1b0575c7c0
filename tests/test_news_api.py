"""The news API source with in-process transports: success, error status and empty replies."""

import json

from pyspark.sql import functions as F

from tickerlens.sources import news_api
from tickerlens.sources.responses import decode_replies


def fake_transport(ticker, date_from, date_to, options):
    # Made-up replies for the test: one ticker fails, one has no news.
    if ticker == "BAD":
        return 429, json.dumps({"error": "made-up rate limit"})
    if ticker == "NONE":
        return 200, "[]"
    body = [{"id": 1 if ticker == "AAA" else 2, "datetime": 1766600000, "headline": f"{ticker} up", "related": ticker}]
    return 200, json.dumps(body)


def test_fetch_one_request_per_ticker(spark):
    watch = spark.createDataFrame([("AAA", 1), ("BAD", 2), ("NONE", 3), ("BBB", 4)], "Ticker string, Watch_Pos bigint")
    replies = news_api.fetch_company_news(spark, watch, as_of="2025-12-31 23:59:59", transport=fake_transport, max_partitions=2)
    rows = {r.Ticker: r for r in replies.collect()}
    assert set(rows) == {"AAA", "BAD", "NONE", "BBB"}
    assert rows["BAD"].status == 429
    assert str(rows["AAA"].date_from) == "2025-12-24" and str(rows["AAA"].date_to) == "2025-12-31"
    decoded, quarantine = decode_replies(replies)
    assert sorted(r.id for r in decoded.collect()) == [1, 2]
    assert [r.status for r in quarantine.collect()] == [429]
    assert replies.rdd.getNumPartitions() == 2


def test_call_ids_repeat_for_a_rerun(spark):
    watch = spark.createDataFrame([("AAA", 1), ("BBB", 4)], "Ticker string, Watch_Pos bigint")
    a = news_api.fetch_company_news(spark, watch, as_of="2025-12-31", transport=fake_transport).select("call_id", "Ticker")
    b = news_api.fetch_company_news(spark, watch, as_of="2025-12-31", transport=fake_transport).select("call_id", "Ticker")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.where(F.col("call_id").isNull()).count() == 0


def test_replies_become_feed_rows_for_stage_one(spark):
    from tickerlens.operators.articles import build_raw
    from tickerlens.sources.responses import replies_to_feed

    day = "2025-12-31"
    # Made-up landed replies: the same article id is returned for two tickers; one reply is truncated.
    replies = spark.createDataFrame(
        [
            (1, "BBB", day, day, "2025-12-31 06:00:00", 200, '[{"id": 7, "datetime": 1767100000, "headline": "x"}]'),
            (2, "AAA", day, day, "2025-12-31 06:00:01", 200, '[{"id": 8, "datetime": 1767100000, "headline": "y"}, {"id": 7, "datetime": 1767100000, "headline": "x"}]'),
            (3, "CCC", day, day, "2025-12-31 06:00:02", 200, '[{"id": 9, "headl'),
        ],
        "call_id bigint, Ticker string, date_from string, date_to string, requested_at string, status int, body string",
    ).selectExpr(
        "call_id", "Ticker", "cast(date_from as date) date_from", "cast(date_to as date) date_to",
        "cast(requested_at as timestamp) requested_at", "status", "body",
    )
    watch = spark.createDataFrame([("BBB", 1), ("AAA", 2), ("CCC", 3)], "Ticker string, Watch_Pos bigint")
    raw = {r.id: r.Ticker for r in build_raw(replies_to_feed(replies, watch), as_of="2025-12-31 23:59:59").collect()}
    assert raw == {7: "BBB", 8: "AAA"}
