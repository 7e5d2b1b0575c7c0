"""Jobs over past prices: what followed each signal, and what each account was worth.

Quotes are first reduced to one row per ticker and day. Windows run over those rows only,
so a ticker that is quoted very often takes no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.config import parse_date
from tickerlens.functions.text import normalize_ticker
from tickerlens.operators.dedup import first_per_key, last_per_key, with_total_marker
from tickerlens.operators.portfolio import normalize_positions
from tickerlens.plans.history import DEFAULT_BACKFILL_END, DEFAULT_BACKFILL_START, signal_backfill_daily
from tickerlens.sources.tables import read_table

HOLDING_DAYS = 7


def priced_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with a ticker, a time and a price above 0, with their UTC day."""
    quotes = read_table(spark, data_dir, "price_quotes").withColumn("Ticker", normalize_ticker("Ticker"))
    return quotes.where("Ticker IS NOT NULL AND quoted_at IS NOT NULL AND Quote_Price > 0").select(
        "Ticker",
        F.to_date("quoted_at").alias("day"),
        "quoted_at",
        "received_at",
        "quote_id",
        F.col("Quote_Price").alias("price"),
        F.col("Previous_Close").alias("close"),
    )


def _next_day_quote(rows: DataFrame, firsts: DataFrame, name: str) -> DataFrame:
    """``rows`` (Ticker, day, ...) with the ticker's first quote after that day as the struct ``name``."""
    quotes = firsts.select("Ticker", "day", F.struct("quoted_at", "price").alias("_quote"))
    both = rows.withColumn("_row", F.lit(True)).unionByName(quotes, allowMissingColumns=True)
    later = Window.partitionBy("Ticker").orderBy(-F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn(name, F.last("_quote", ignorenulls=True).over(later))
    return found.where("_row").select(*rows.columns, name)


def signal_outcome_backtest(
    spark: SparkSession, data_dir: str, start=DEFAULT_BACKFILL_START, end=DEFAULT_BACKFILL_END
) -> DataFrame:
    """Per kind of signal, and over all: the price return from the next day's first quote to the first one a week later."""
    quotes = last_per_key(priced_quotes(spark, data_dir), ["Ticker", "quoted_at"], ["received_at", "quote_id"], keep=["day", "price"])
    firsts = first_per_key(quotes, ["Ticker", "day"], ["quoted_at"], keep=["quoted_at", "price"])
    # An exit lies on the seventh day after the entry, at the entry's time or later, or else on a day after that.
    entries = firsts.select("Ticker", F.date_add("day", HOLDING_DAYS).alias("day"), F.struct("quoted_at", "price").alias("entry"))
    due = F.col("entry.quoted_at") + F.expr(f"INTERVAL {24 * HOLDING_DAYS} HOURS")
    same_day = quotes.join(entries, ["Ticker", "day"]).where(F.col("quoted_at") >= due)
    same_day = same_day.groupBy("Ticker", "day").agg(F.min(F.struct("quoted_at", "price")).alias("same_day"))
    exits = _next_day_quote(entries, firsts, "later").join(same_day, ["Ticker", "day"], "left")
    exits = exits.select("Ticker", "entry", F.coalesce("same_day", "later").alias("exit"))

    signals = signal_backfill_daily(spark, data_dir, start, end).select("Ticker", F.col("Snapshot_Date").alias("day"), "AI_Signal")
    snapshots = _next_day_quote(signals, firsts, "entry").join(exits, ["Ticker", "entry"], "left")
    gain = F.col("exit.price") / F.col("entry.price") - 1
    held = (F.unix_micros("exit.quoted_at") - F.unix_micros("entry.quoted_at")) / 86_400_000_000
    rows = with_total_marker(snapshots.select("AI_Signal", gain.alias("gain"), held.alias("held")))
    totals = rows.rollup("AI_Signal").agg(
        F.grouping("AI_Signal").alias("total"),
        F.count("is_row").alias("Snapshots"),
        F.count("gain").alias("Priced_Snapshots"),
        F.avg("gain").alias("Mean_Return"),
        F.avg((F.col("gain") > 0).cast("int")).alias("Rising_Share"),
        F.avg("held").alias("Mean_Holding_Days"),
    )
    name = F.when(F.col("total") == 1, "All").otherwise(F.col("AI_Signal")).alias("AI_Signal")
    return totals.where("total = 1 OR Snapshots > 0").select(name, *totals.columns[2:])


def price_spans(quotes: DataFrame, tickers: DataFrame, start, end) -> DataFrame:
    """(Ticker, day, until, price): the days from start to end in spans of one price, the latest so far; null before the first."""
    day = F.greatest("day", F.lit(start)).alias("day")
    known = quotes.where(F.col("day") <= F.lit(end)).select("Ticker", day, "quoted_at", "received_at", "quote_id", "price")
    known = known.unionByName(tickers.select("Ticker", F.lit(start).alias("day")), allowMissingColumns=True)
    known = last_per_key(known, ["Ticker", "day"], ["quoted_at", "received_at", "quote_id"], keep=["price"])
    until = F.lead(F.date_sub("day", 1), 1, end).over(Window.partitionBy("Ticker").orderBy("day"))
    return known.select("Ticker", "day", until.alias("until"), "price")


def account_value_history(
    spark: SparkSession, data_dir: str, start=DEFAULT_BACKFILL_START, end=DEFAULT_BACKFILL_END
) -> DataFrame:
    """Every account's value and unrealised profit on each day, for the lots it holds now at that day's prices.

    An account's lots of one ticker are added up before they meet the prices. Accounts are
    dealt out before their days are listed, so a task adds up the days of its own accounts only.
    """
    lots = normalize_positions(read_table(spark, data_dir, "positions")).where("Ticker IS NOT NULL AND Current_Shares > 0")
    costed = F.when(F.isnotnull("Average_Cost"), F.col("Current_Shares"))
    held = lots.groupBy("account_id", "Ticker").agg(
        F.count("*").alias("lots"),
        F.sum("Current_Shares").alias("shares"),
        F.sum(costed).alias("costed"),
        F.sum(costed * F.col("Average_Cost")).alias("cost"),
    )
    spans = price_spans(priced_quotes(spark, data_dir), held.select("Ticker").distinct(), parse_date(start), parse_date(end))
    # A given number keeps small partitions apart, which grow by the number of days afterwards.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    valued = held.join(spans, "Ticker").drop("Ticker").repartition(parts, "account_id")
    valued = valued.withColumn("Valuation_Date", F.explode(F.sequence("day", "until")))
    has_price = F.isnotnull("price")
    return valued.groupBy("account_id", "Valuation_Date").agg(
        F.sum(F.when(has_price, F.col("lots")).otherwise(0)).alias("Priced_Lots"),
        F.sum(F.when(has_price, 0).otherwise(F.col("lots"))).alias("Unpriced_Lots"),
        F.sum(F.col("shares") * F.col("price")).alias("Market_Value"),
        F.sum(F.col("costed") * F.col("price") - F.col("cost")).alias("Unrealized_Profit"),
    )
