"""Groups of tickers that the news names together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators.communities import communities
from tickerlens.plans.audits import related_ticker_pairs


def ticker_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker that an article names beside another one, with its community and the number of tickers in it."""
    pairs = related_ticker_pairs(spark, data_dir)
    links = pairs.select(F.col("Ticker_A").alias("a"), F.col("Ticker_B").alias("b"), F.col("Articles").alias("weight"))
    found = communities(links).select(F.col("node").alias("Ticker"), F.col("community").alias("Community_ID"))
    sizes = found.groupBy("Community_ID").agg(F.count("*").alias("Members"))
    return found.join(sizes, "Community_ID").select("Ticker", "Community_ID", "Members")
