"""Time series over the whole news history: daily sentiment, rolling trends, backfilled signals.

Rolling windows are computed by letting each daily row contribute to the dates
whose window contains it (a bounded explode of at most ``window`` copies)
followed by an ordinary partially aggregated group-by. No window function has
to hold a ticker's whole history in one task, and a hot ticker splits across
map tasks like any other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.config import FETCH_ORDER, parse_as_of, parse_date, window_bounds
from tickerlens.functions.numeric import exact_mean, fixed_point, mean_from_fixed, share_pct
from tickerlens.functions.rules import assistant_risk, assistant_signal, evidence_strength, ticker_risk, ticker_signal
from tickerlens.functions.text import normalize_text, normalize_ticker, sentiment_text
from tickerlens.operators.dedup import first_per_key
from tickerlens.operators.portfolio import load_positions, with_actions
from tickerlens.operators.scoring import apply_scores
from tickerlens.plans.stages import news_clean, news_sentiment, sentiment_scorer
from tickerlens.sources.tables import read_table


def ticker_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and UTC publication date: label counts and unrounded mean score and confidence."""
    s = news_sentiment(spark, data_dir, days=None)
    lab = F.col("Sentiment")
    return s.groupBy("Ticker", "Published_Date").agg(
        F.count(F.lit(1)).alias("Articles"),
        F.count_if(lab == "positive").alias("Positive_Articles"),
        F.count_if(lab == "negative").alias("Negative_Articles"),
        F.count_if(lab == "neutral").alias("Neutral_Articles"),
        exact_mean("Sentiment_Score").alias("Mean_Score"),
        exact_mean("Confidence").alias("Mean_Confidence"),
    )


def daily_scores(sentiment: DataFrame) -> DataFrame:
    """Per ticker and date: article count, scored count and fixed-point score sum."""
    return sentiment.groupBy("Ticker", F.col("Published_Date").alias("d")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("Sentiment_Score").alias("scored"),
        F.sum(fixed_point("Sentiment_Score")).alias("fsum"),
    )


def ticker_sentiment_trend(spark: SparkSession, data_dir: str, window_days: int = 7) -> DataFrame:
    """Rolling 7-day article count and mean score per ticker, for every date of its history."""
    daily = daily_scores(news_sentiment(spark, data_dir, days=None))
    spread = daily.select(
        "Ticker", "d", F.explode(F.sequence(F.col("d"), F.date_add("d", window_days - 1))).alias("date"), "n", "scored", "fsum"
    )
    rolling = spread.groupBy("Ticker", "date").agg(
        F.sum(F.when(F.col("d") == F.col("date"), F.col("n")).otherwise(0)).alias("day"),
        F.sum("n").alias("rolling"),
        mean_from_fixed(F.sum("fsum"), F.sum("scored")).alias("mean"),
    )
    # A ticker has one row for each date here. Dates that no window covers are filled in
    # between a row and the next one; what follows its last day with articles is left out.
    ticker = Window.partitionBy("Ticker")
    until = F.date_sub(F.lead("date").over(ticker.orderBy("date")), 1)
    last = F.max(F.when(F.col("day") > 0, F.col("date"))).over(ticker)
    dated = rolling.select("*", F.coalesce(until, "date").alias("until"), last.alias("last")).where("date <= last")
    filled = dated.withColumn("Trend_Date", F.explode(F.sequence("date", "until")))
    covered = F.col("Trend_Date") == F.col("date")
    return filled.select(
        "Ticker",
        "Trend_Date",
        F.when(covered, F.col("day")).otherwise(0).alias("Day_Articles"),
        F.when(covered, F.col("rolling")).otherwise(0).alias("Rolling_Articles"),
        F.when(covered, F.col("mean")).alias("Rolling_Mean_Score"),
    )


def sentiment_momentum(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Mean score of the latest week against the week before, per ticker, most improved first."""
    d = parse_as_of(as_of).date()
    s = news_sentiment(spark, data_dir, as_of, days=None)
    pub = F.col("Published_Date")
    recent = pub.between(F.lit(d - _dt.timedelta(days=6)), F.lit(d))
    prior = pub.between(F.lit(d - _dt.timedelta(days=13)), F.lit(d - _dt.timedelta(days=7)))
    score = F.col("Sentiment_Score")
    agg = (
        s.where(pub.between(F.lit(d - _dt.timedelta(days=13)), F.lit(d)))
        .groupBy("Ticker")
        .agg(
            F.count_if(recent).alias("Recent_Articles"),
            F.count_if(prior).alias("Prior_Articles"),
            exact_mean(F.when(recent, score)).alias("Recent_Mean"),
            exact_mean(F.when(prior, score)).alias("Prior_Mean"),
        )
        .where((F.col("Recent_Articles") > 0) & (F.col("Prior_Articles") > 0))
    )
    return agg.select("*", (F.col("Recent_Mean") - F.col("Prior_Mean")).alias("Momentum")).orderBy(
        F.col("Momentum").desc(), "Ticker"
    )


def news_volume_spikes(
    spark: SparkSession, data_dir: str, baseline_days: int = 28, min_articles: int = 5, z: float = 3.0
) -> DataFrame:
    """Days whose article count exceeds the prior 28 days' mean by three population deviations.

    Baseline sums use integers (counts and squared counts), so the mean and
    deviation are exact up to the final square root.
    """
    clean = news_clean(spark, data_dir, days=None, with_summary=False)
    daily = clean.groupBy("Ticker", F.col("Published_Date").alias("d")).agg(F.count(F.lit(1)).alias("c"))
    spread = daily.select(
        "Ticker", F.explode(F.sequence(F.date_add("d", 1), F.date_add("d", baseline_days))).alias("d"), "c"
    )
    base = spread.groupBy("Ticker", "d").agg(F.sum("c").alias("s1"), F.sum(F.col("c") * F.col("c")).alias("s2"))
    joined = daily.join(base, ["Ticker", "d"], "left")
    s1 = F.coalesce(F.col("s1"), F.lit(0)).cast("double")
    s2 = F.coalesce(F.col("s2"), F.lit(0)).cast("double")
    nd = float(baseline_days)
    mean = s1 / nd
    var = F.greatest((s2 * nd - s1 * s1) / (nd * nd), F.lit(0.0))
    out = joined.select(
        "Ticker",
        F.col("d").alias("Published_Date"),
        F.col("c").alias("Articles"),
        mean.alias("Baseline_Mean"),
        F.sqrt(var).alias("Baseline_Std"),
    )
    return out.where(
        (F.col("Articles") >= min_articles) & (F.col("Articles") > F.col("Baseline_Mean") + z * F.col("Baseline_Std"))
    )


DEFAULT_BACKFILL_START = "2025-01-08"
DEFAULT_BACKFILL_END = "2025-12-31"


def signal_history(
    feed: DataFrame, scorer, start: _dt.date, end: _dt.date, days: int = 7
) -> DataFrame:
    """Per snapshot date D in [start, end] and ticker: the stage-4 metrics, signal and risk.

    Equivalent to running the raw, clean, sentiment and intelligence stages for
    ``as_of = D 23:59:59`` with a ``days`` lookback, for every D, in one job:

    * copies of an article with the same publication day fall in the same snapshots, so
      only the first of them in fetch order is normalised and scored;
    * a dated row is copied to the ``days + 1`` snapshots whose window holds it;
    * per (D, id) the first row in fetch order wins, as in stage 1;
    * an id's best undated row (a null time passes every window) beats the dated
      winner when it comes earlier in fetch order, which drops the article for that
      snapshot exactly as stage 2 would.
    """
    rows = feed.where(F.col("id").isNotNull()).select(
        "id",
        "datetime",
        "Ticker",
        "headline",
        "summary",
        F.struct(*FETCH_ORDER).alias("ord"),
    )
    undated = rows.where(F.col("datetime").isNull()).groupBy("id").agg(F.min("ord").alias("undated_ord"))
    lo, hi = window_bounds(parse_as_of(end), (end - start).days + days)
    dated = rows.where((F.col("datetime") >= lo) & (F.col("datetime") < hi))
    dated = dated.withColumn("day", F.date_from_unix_date(F.floor(F.col("datetime") / 86400).cast("int")))
    dated = first_per_key(dated, ["id", "day"], ["ord"], keep=["ord", "Ticker", "headline", "summary"]).select(
        "id",
        "day",
        "ord",
        normalize_ticker("Ticker").alias("Ticker"),
        normalize_text("headline").alias("Headline"),
        normalize_text("summary").alias("Summary"),
    )
    text = sentiment_text("Headline", "Summary")
    scored = apply_scores(scorer.score_frame(dated.withColumn("_text", text), "_text").drop("_text"))
    snapshots = F.sequence(F.greatest("day", F.lit(start)), F.least(F.date_add("day", days), F.lit(end)))
    spread = scored.select(
        F.explode(snapshots).alias("Snapshot_Date"),
        "id",
        "ord",
        "Ticker",
        F.isnotnull("Headline").alias("has_headline"),
        "Sentiment",
        "Sentiment_Score",
    )
    winners = first_per_key(spread, ["Snapshot_Date", "id"], ["ord"], keep=["ord", "Ticker", "has_headline", "Sentiment", "Sentiment_Score"])
    kept = (
        winners.join(undated, "id", "left")
        .where(F.col("undated_ord").isNull() | (F.col("ord") < F.col("undated_ord")))
        .where(F.col("Ticker").isNotNull() & F.col("has_headline"))
    )
    metrics = kept.groupBy("Snapshot_Date", "Ticker").agg(
        F.count(F.lit(1)).alias("Articles_Analyzed"),
        F.count_if(F.col("Sentiment") == "positive").alias("_pos"),
        F.count_if(F.col("Sentiment") == "negative").alias("_neg"),
        exact_mean("Sentiment_Score").alias("Average_Sentiment_Score"),
    )
    pos = share_pct("_pos", "Articles_Analyzed")
    neg = share_pct("_neg", "Articles_Analyzed")
    with_shares = metrics.select(
        "Snapshot_Date", "Ticker", "Articles_Analyzed", "Average_Sentiment_Score",
        pos.alias("Positive_Percentage"), neg.alias("Negative_Percentage"),
    )
    s, p, n = F.col("Average_Sentiment_Score"), F.col("Positive_Percentage"), F.col("Negative_Percentage")
    return with_shares.select("*", ticker_signal(s, p).alias("AI_Signal"), ticker_risk(n).alias("Risk_Level"))


def signal_backfill_daily(
    spark: SparkSession, data_dir: str, start=DEFAULT_BACKFILL_START, end=DEFAULT_BACKFILL_END, days: int = 7
) -> DataFrame:
    """Daily history of ticker signals and risk as each day's 7-day snapshot showed them."""
    feed = read_table(spark, data_dir, "news_feed")
    return signal_history(feed, sentiment_scorer(spark, data_dir), parse_date(start), parse_date(end), days)


def portfolio_signals_history(
    spark: SparkSession, data_dir: str, start=DEFAULT_BACKFILL_START, end=DEFAULT_BACKFILL_END
) -> DataFrame:
    """The assistant's signal and advice per ticker as they would have read each day, for the positions as exported."""
    days = signal_backfill_daily(spark, data_dir, start, end)
    n, s = F.col("Articles_Analyzed"), F.col("Average_Sentiment_Score")
    pos, neg = F.col("Positive_Percentage"), F.col("Negative_Percentage")
    rules = days.select(
        "Snapshot_Date",
        "Ticker",
        "Articles_Analyzed",
        "Average_Sentiment_Score",
        assistant_signal(s, pos, neg, n).alias("Assistant_Signal"),
        assistant_risk(s, neg).alias("Assistant_Risk_Level"),
        evidence_strength(n).alias("Evidence_Strength"),
    )
    positions = load_positions(read_table(spark, data_dir, "positions")).select("Ticker", "Current_Shares", "Unrealized_Profit")
    return with_actions(rules.join(positions, "Ticker", "left").select(*rules.columns, "Current_Shares", "Unrealized_Profit"))


def signal_changes(
    spark: SparkSession, data_dir: str, start=DEFAULT_BACKFILL_START, end=DEFAULT_BACKFILL_END
) -> DataFrame:
    """Each snapshot where a ticker's signal or risk differs from its previous snapshot.

    The window per ticker holds one row per snapshot date, so its size is bounded
    by the number of dates, not by article volume.
    """
    hist = signal_backfill_daily(spark, data_dir, start, end).select("Ticker", "Snapshot_Date", "AI_Signal", "Risk_Level")
    w = Window.partitionBy("Ticker").orderBy("Snapshot_Date")
    prev = hist.select(
        "*",
        F.lag("Snapshot_Date").over(w).alias("Previous_Date"),
        F.lag("AI_Signal").over(w).alias("Previous_Signal"),
        F.lag("Risk_Level").over(w).alias("Previous_Risk"),
    )
    changed = F.col("Previous_Date").isNotNull() & (
        ~F.col("AI_Signal").eqNullSafe(F.col("Previous_Signal")) | ~F.col("Risk_Level").eqNullSafe(F.col("Previous_Risk"))
    )
    return prev.where(changed).select(
        "Ticker", "Snapshot_Date", "Previous_Date", "Previous_Signal", "AI_Signal", "Previous_Risk", "Risk_Level"
    )
