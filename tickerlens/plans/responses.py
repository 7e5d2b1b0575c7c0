"""Jobs over landed news API replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.config import DEFAULT_DAYS
from tickerlens.operators.articles import build_raw
from tickerlens.sources.responses import body_checks, decode_replies, replies_to_feed
from tickerlens.sources.tables import read_table


def news_responses_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article feed rows decoded from every usable landed reply (ids not deduplicated)."""
    rows, _ = decode_replies(read_table(spark, data_dir, "news_responses"))
    return rows


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies set aside by decoding, with the reason."""
    _, quarantine = decode_replies(read_table(spark, data_dir, "news_responses"))
    return quarantine


def response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status: calls, tickers, null, empty and unreadable bodies, and articles received."""
    r = read_table(spark, data_dir, "news_responses")
    c = body_checks()
    body = F.col("body")
    return r.groupBy("status").agg(
        F.count(F.lit(1)).alias("Calls"),
        F.count_distinct("Ticker").alias("Tickers"),
        F.count_if(body.isNull()).alias("Null_Bodies"),
        F.count_if(c["objects"] & (c["length"] == 0)).alias("Empty_Replies"),
        F.count_if(body.isNotNull() & ~F.coalesce(c["objects"], F.lit(False))).alias("Unparseable"),
        F.coalesce(F.sum(F.when(c["objects"], c["length"])), F.lit(0)).cast("bigint").alias("Articles"),
    )


def failed_fetch_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Ticker, date range) requests whose latest reply is unusable, to be fetched again."""
    r = read_table(spark, data_dir, "news_responses")
    usable = (F.col("status") == 200) & F.coalesce(body_checks()["is_array"], F.lit(False))
    latest = F.max_by(F.struct("status", "call_id", usable.alias("usable")), F.struct("requested_at", "call_id"))
    return (
        r.groupBy("Ticker", "date_from", "date_to")
        .agg(latest.alias("_last"), F.count(F.lit(1)).alias("Attempts"))
        .where(~F.col("_last.usable"))
        .select(
            "Ticker",
            "date_from",
            "date_to",
            F.col("_last.status").alias("Last_Status"),
            F.col("_last.call_id").alias("Last_Call_Id"),
            "Attempts",
        )
    )


def news_raw_from_replies(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Stage 1 straight from landed replies: decode, tag with watch positions, keep the first fetched per id."""
    feed = replies_to_feed(read_table(spark, data_dir, "news_responses"), read_table(spark, data_dir, "watchlist"))
    return build_raw(feed, as_of, days)
