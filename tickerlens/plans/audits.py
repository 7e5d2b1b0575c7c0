"""Data-quality audits of the feed and of the raw and clean article tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.config import DEFAULT_DAYS, FETCH_ORDER
from tickerlens.functions.text import headline_key, normalize_ticker
from tickerlens.operators.articles import dedup_counts
from tickerlens.operators.dedup import first_per_key
from tickerlens.plans.stages import news_clean, news_raw
from tickerlens.sources.tables import read_table


def dedup_report(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Feed rows in the lookback kept and removed by first-seen deduplication (null ids count once)."""
    return dedup_counts(read_table(spark, data_dir, "news_feed"), as_of, days)


def ticker_coverage(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Per ticker value exactly as landed: article count and publication range, largest first."""
    raw = news_raw(spark, data_dir, as_of, days, payload=("datetime", "Ticker"))
    return (
        raw.groupBy("Ticker")
        .agg(
            F.count(F.lit(1)).alias("Article_Count"),
            F.min("datetime").alias("Oldest_Article"),
            F.max("datetime").alias("Latest_Article"),
        )
        .orderBy(F.col("Article_Count").desc(), F.col("Ticker").asc_nulls_last())
    )


def distinct_tickers(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Number of distinct non-null ticker values in the raw table, as landed."""
    raw = news_raw(spark, data_dir, as_of, days, payload=("Ticker",))
    return raw.agg(F.count_distinct("Ticker").alias("Ticker_Count"))


def duplicate_audit(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Rows, distinct non-null ids and their difference in the raw table (a null id counts as a duplicate)."""
    raw = news_raw(spark, data_dir, as_of, days, payload=())
    return raw.agg(
        F.count(F.lit(1)).alias("Total_Rows"), F.count_distinct("id").alias("Unique_Article_IDs")
    ).select("Total_Rows", "Unique_Article_IDs", (F.col("Total_Rows") - F.col("Unique_Article_IDs")).alias("Duplicate_Rows"))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column in stored order: name, 1-based position, type name and non-null count.

    All counts come from a single aggregation pass over the table.
    """
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    entries = [
        F.struct(
            F.lit(f.name).alias("Column_Name"),
            F.lit(i + 1).alias("Position"),
            F.lit(f.dataType.simpleString()).alias("Data_Type"),
            F.col(f"c{i}").alias("Non_Null_Count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*entries)))


def column_profile(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Column types and non-null counts of the raw article table."""
    return profile_columns(news_raw(spark, data_dir, as_of, days))


def clean_profile(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Rows, distinct articles and tickers, and time range of the clean table."""
    clean = news_clean(spark, data_dir, as_of, days, with_summary=False)
    return clean.agg(
        F.count(F.lit(1)).alias("Total_Rows"),
        F.count_distinct("Article_ID").alias("Unique_Articles"),
        F.count_distinct("Ticker").alias("Tickers"),
        F.min("Published_At").alias("Oldest_Article"),
        F.max("Published_At").alias("Latest_Article"),
    )


def missing_value_audit(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Clean rows missing an essential field; blank ticker and headline count as missing."""
    clean = news_clean(spark, data_dir, as_of, days, with_summary=False)

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    def blank(c):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    return clean.agg(
        flag(F.col("Article_ID").isNull()).alias("Missing_ID"),
        flag(blank("Ticker")).alias("Missing_Ticker"),
        flag(blank("Headline")).alias("Missing_Headline"),
        flag(F.col("Published_At").isNull()).alias("Missing_Date"),
    )


def ticker_article_share(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Clean articles per ticker and their share of all clean articles, largest first.

    The total is a window over the already aggregated rows (one per ticker), so
    only that small table moves to a single partition.
    """
    per = news_clean(spark, data_dir, as_of, days, with_summary=False).groupBy("Ticker").agg(F.count(F.lit(1)).alias("Article_Count"))
    total = F.sum("Article_Count").over(Window.partitionBy())
    return per.select(
        "Ticker",
        "Article_Count",
        F.round(F.col("Article_Count") * 100.0 / total, 2).cast("double").alias("Percentage_Of_All_Articles"),
    ).orderBy(F.col("Article_Count").desc(), F.col("Ticker"))


def cross_ticker_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles returned for two or more requested tickers, and the ticker that keeps them."""
    feed = read_table(spark, data_dir, "news_feed").where(F.col("id").isNotNull())
    kept = F.min_by(F.struct("Watch_Pos", "Ticker"), F.struct(*FETCH_ORDER))
    return (
        feed.groupBy("id")
        .agg(F.array_sort(F.collect_set("Watch_Pos")).alias("Watch_Positions"), kept.alias("_kept"))
        .where(F.size("Watch_Positions") >= 2)
        .select(
            "id",
            F.size("Watch_Positions").cast("bigint").alias("Requested_Tickers"),
            "Watch_Positions",
            F.col("_kept.Watch_Pos").alias("Kept_Watch_Pos"),
            F.col("_kept.Ticker").alias("Kept_Ticker"),
        )
    )


def duplicate_story_clusters(
    spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS
) -> DataFrame:
    """The same story under several article ids, grouped on the normalised headline."""
    clean = news_clean(spark, data_dir, as_of, days, with_summary=False).withColumn("Headline_Key", headline_key("Headline"))
    return (
        clean.where(F.col("Headline_Key") != "")
        .groupBy("Headline_Key")
        .agg(
            F.count_distinct("Article_ID").alias("Articles"),
            F.count_distinct("Ticker").alias("Tickers"),
            F.min("Published_At").alias("First_Published"),
            F.max("Published_At").alias("Last_Published"),
        )
        .where(F.col("Articles") >= 2)
    )


def url_reuse_audit(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Article links shared by several article ids."""
    clean = news_clean(spark, data_dir, as_of, days, with_summary=False)
    return (
        clean.where(F.col("Article_URL").isNotNull() & (F.col("Article_URL") != ""))
        .groupBy("Article_URL")
        .agg(
            F.count_distinct("Article_ID").alias("Articles"),
            F.min("Article_ID").alias("First_Article_ID"),
            F.max("Article_ID").alias("Last_Article_ID"),
            F.count_distinct("Ticker").alias("Tickers"),
        )
        .where(F.col("Articles") >= 2)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: lag from publication to first landing, and late and early arrivals."""
    feed = read_table(spark, data_dir, "news_feed").where(F.col("id").isNotNull() & F.col("datetime").isNotNull())
    per_id = feed.groupBy("id").agg(
        F.min("fetched_at").alias("first_landing"),
        F.min_by(F.struct("datetime", "source"), F.struct(*FETCH_ORDER)).alias("_first"),
    )
    lag_us = F.unix_micros("first_landing") - F.col("_first.datetime") * 1_000_000
    rows = per_id.select(F.trim(F.col("_first.source")).alias("Source"), lag_us.alias("lag_us"))
    hours = 3_600_000_000.0
    return rows.groupBy("Source").agg(
        F.count(F.lit(1)).alias("Articles"),
        (F.sum(F.col("lag_us").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1)) / hours).alias(
            "Mean_Lag_Hours"
        ),
        (F.max("lag_us") / hours).alias("Max_Lag_Hours"),
        F.count_if(F.col("lag_us") > 48 * 3_600_000_000).alias("Late_Articles"),
        F.count_if(F.col("lag_us") < 0).alias("Early_Articles"),
    )


def watchlist_news_coverage(
    spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS
) -> DataFrame:
    """Every watchlist ticker with its clean article count and newest article; flags tickers without news."""
    per = (
        news_clean(spark, data_dir, as_of, days, with_summary=False)
        .groupBy("Ticker")
        .agg(F.count(F.lit(1)).alias("n"), F.max("Published_At").alias("Latest_Article_At"))
    )
    watch = read_table(spark, data_dir, "watchlist").select("Ticker", "Watch_Pos")
    joined = watch.join(per, "Ticker", "left")
    articles = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select(
        "Ticker", "Watch_Pos", articles.alias("Articles"), "Latest_Article_At", (articles == 0).alias("No_News")
    )


def distinct_articles_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct article ids per normalised ticker over the whole feed (HyperLogLog++)."""
    feed = read_table(spark, data_dir, "news_feed").select(normalize_ticker("Ticker").alias("Ticker"), "id")
    return (
        feed.where(F.col("Ticker").isNotNull() & F.col("id").isNotNull())
        .groupBy("Ticker")
        .agg(F.approx_count_distinct("id", rsd).cast("double").alias("Est_Articles"))
    )


def table_preview(
    spark: SparkSession, data_dir: str, n: int = 10, as_of=None, days: int | None = DEFAULT_DAYS
) -> DataFrame:
    """The ``n`` raw rows with the smallest id (a null id first)."""
    if n not in (5, 10, 20):
        raise ValueError("n must be 5, 10 or 20")
    return news_raw(spark, data_dir, as_of, days).orderBy(F.col("id").asc_nulls_first()).limit(n)


def article_sample(
    spark: SparkSession, data_dir: str, n: int = 10, seed: int = 17, as_of=None, days: int | None = DEFAULT_DAYS
) -> DataFrame:
    """A repeatable pseudo-random sample of exactly ``n`` raw rows (all rows if fewer).

    Rows are ranked by a seeded hash of their id, so the same seed and input give
    the same rows, every row can be chosen, and only the top ``n`` per partition
    travel to the final sort.
    """
    raw = news_raw(spark, data_dir, as_of, days)
    key = F.xxhash64(F.lit(seed), F.col("id"))
    return raw.orderBy(key, F.col("id").asc_nulls_first()).limit(n)


def related_ticker_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of tickers named together in an article's related list, with article counts.

    Each id's list comes from its first row in fetch order. Pairs are formed inside
    one article's own list, then counted with a partially aggregated group-by.
    """
    feed = read_table(spark, data_dir, "news_feed").where(F.col("id").isNotNull())
    first = first_per_key(feed, ["id"], list(FETCH_ORDER), keep=["related"])
    parts = F.transform(F.split(F.coalesce(F.col("related"), F.lit("")), ","), lambda x: normalize_ticker(x))
    names = F.array_sort(F.array_distinct(F.filter(parts, lambda x: x != "")))
    with_names = first.select("id", names.alias("t"))
    firsts = with_names.select("t", F.posexplode("t").alias("i", "a"))
    exploded = firsts.select("a", F.explode(F.slice("t", F.col("i") + 2, F.size("t"))).alias("b"))
    return exploded.groupBy(F.col("a").alias("Ticker_A"), F.col("b").alias("Ticker_B")).agg(
        F.count(F.lit(1)).alias("Articles")
    )
