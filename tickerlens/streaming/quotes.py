"""Latest price quote per ticker, kept current from the landed quote stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.functions.text import normalize_ticker
from tickerlens.operators.merge import read_if_exists
from tickerlens.streaming.common import keyed_sink, landed_stream, locations, run_available

QUOTES = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("Ticker", T.StringType()),
        T.StructField("quoted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("Quote_Price", T.DoubleType()),
        T.StructField("Previous_Close", T.DoubleType()),
    ]
)
OUTPUT = ["Ticker", "Quote_Price", "Previous_Close", "quoted_at", "quote_id"]
QUOTE_BUCKETS = 4


def quotes_stream_latest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, files_per_trigger: int = 16
) -> DataFrame:
    """Latest quote per normalised ticker by quote time, late arrivals included.

    The streaming state keeps, per ticker, the quote with the greatest
    (quoted_at, received_at, quote_id); a late quote replaces it only when it is
    greater in that order. Each micro-batch merges the changed tickers.
    """
    checkpoint, table = locations(spark, "quotes_stream_latest", data_dir, store_dir)
    quotes = landed_stream(spark, data_dir, "price_quotes", QUOTES, files_per_trigger)
    rows = quotes.select(
        normalize_ticker("Ticker").alias("Ticker"), "Quote_Price", "Previous_Close", "quoted_at", "received_at", "quote_id"
    ).where(F.col("Ticker").isNotNull() & F.col("Quote_Price").isNotNull())
    pick = F.max_by(F.struct("Quote_Price", "Previous_Close", "quoted_at", "quote_id"), F.struct("quoted_at", "received_at", "quote_id"))
    latest = rows.groupBy("Ticker").agg(pick.alias("q")).select("Ticker", *[F.col(f"q.{c}").alias(c) for c in OUTPUT[1:]])

    def prepare(batch: DataFrame, _batch_id: int):
        return batch.select(*OUTPUT), None

    run_available(latest, keyed_sink(table, ["Ticker"], QUOTE_BUCKETS, prepare), checkpoint, "quotes_latest")
    stored = read_if_exists(spark, table)
    if stored is None:
        return spark.createDataFrame([], "Ticker string, Quote_Price double, Previous_Close double, quoted_at timestamp, quote_id bigint")
    return stored.select(*OUTPUT)
