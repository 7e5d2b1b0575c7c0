"""Stage 4: per-ticker sentiment metrics, topics, signal, risk and reason line."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.config import parse_as_of
from tickerlens.functions.narrative import signal_reason
from tickerlens.functions.numeric import exact_mean, share_pct
from tickerlens.functions.rules import ticker_risk, ticker_signal
from tickerlens.operators.topics import KeywordTopicScorer, headline_digest, ticker_topics


def label_counts(prefix: str = "") -> list:
    s = F.col("Sentiment")
    return [
        F.count_if(s == "positive").alias(f"Positive_{prefix}Articles"),
        F.count_if(s == "neutral").alias(f"Neutral_{prefix}Articles"),
        F.count_if(s == "negative").alias(f"Negative_{prefix}Articles"),
    ]


def ticker_metrics(sentiment: DataFrame) -> DataFrame:
    """Unrounded per-ticker metrics: counts (unscored rows included in the total), means, newest time."""
    return sentiment.groupBy("Ticker").agg(
        F.count(F.lit(1)).alias("Articles_Analyzed"),
        *label_counts(),
        exact_mean("Sentiment_Score").alias("Average_Sentiment_Score"),
        exact_mean("Confidence").alias("Average_Sentiment_Confidence"),
        F.max("Published_At").alias("Latest_Article_At"),
    )


def with_shares(df: DataFrame, neutral: bool = False) -> DataFrame:
    n = F.col("Articles_Analyzed")
    cols = [
        share_pct("Positive_Articles", n).alias("Positive_Percentage"),
        share_pct("Negative_Articles", n).alias("Negative_Percentage"),
    ]
    if neutral:
        cols.append(share_pct("Neutral_Articles", n).alias("Neutral_Percentage"))
    return df.select("*", *cols)


def build_intelligence(
    sentiment: DataFrame, topic_scorer: KeywordTopicScorer, as_of: str | _dt.datetime | None = None
) -> DataFrame:
    """One row per ticker: metrics joined to the two leading digest topics, then the rules.

    Both branches aggregate on Ticker and yield one row per ticker, so the join
    is between two small keyed tables and adaptive execution can broadcast it.
    """
    metrics = ticker_metrics(sentiment)
    topics = ticker_topics(headline_digest(sentiment), topic_scorer)
    joined = with_shares(metrics.join(topics, "Ticker", "left"))
    s, pos, neg = F.col("Average_Sentiment_Score"), F.col("Positive_Percentage"), F.col("Negative_Percentage")
    return joined.select(
        "Ticker",
        "Articles_Analyzed",
        "Positive_Articles",
        "Neutral_Articles",
        "Negative_Articles",
        "Average_Sentiment_Score",
        "Average_Sentiment_Confidence",
        "Latest_Article_At",
        "Primary_Topic",
        "Primary_Topic_Confidence",
        "Secondary_Topic",
        "Secondary_Topic_Confidence",
        "Positive_Percentage",
        "Negative_Percentage",
        ticker_signal(s, pos).alias("AI_Signal"),
        ticker_risk(neg).alias("Risk_Level"),
        signal_reason(s, pos, F.col("Primary_Topic")).alias("Signal_Reason"),
        F.lit(parse_as_of(as_of)).alias("Generated_At"),
    )
