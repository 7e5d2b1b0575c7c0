"""Reports over the sentiment, intelligence and signal tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.config import DEFAULT_DAYS, GUARDED_TEXT_CHARS
from tickerlens.functions.numeric import exact_mean, fixed_point, mean_from_fixed, share_pct
from tickerlens.functions.text import normalize_ticker, sentiment_text
from tickerlens.operators.articles import build_clean, build_raw
from tickerlens.operators.dedup import with_total_marker
from tickerlens.operators.intelligence import ticker_metrics as metrics_of
from tickerlens.operators.portfolio import assistant_rules, with_actions
from tickerlens.operators.scoring import apply_scores, score_articles
from tickerlens.operators.topics import headline_digest, ticker_topics as topics_of
from tickerlens.operators.word_weights import sentiment_model
from tickerlens.plans.stages import (
    news_clean,
    news_raw,
    news_sentiment,
    portfolio_signals,
    positions_load,
    sentiment_scorer,
    ticker_intelligence,
    topic_scorer,
)
from tickerlens.sources.tables import read_table


def sentiment_distribution(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Scored articles per sentiment label, most frequent first."""
    s = news_sentiment(spark, data_dir, as_of, days)
    return (
        s.where(F.col("Sentiment").isNotNull())
        .groupBy("Sentiment")
        .agg(F.count(F.lit(1)).alias("Article_Count"))
        .orderBy(F.col("Article_Count").desc(), "Sentiment")
    )


def sentiment_overall_means(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Overall mean confidence and score, rounded half to even to 4 places."""
    s = news_sentiment(spark, data_dir, as_of, days)
    return s.agg(
        F.count("Sentiment").alias("Scored_Articles"),
        F.bround(exact_mean("Confidence"), 4).alias("Mean_Confidence"),
        F.bround(exact_mean("Sentiment_Score"), 4).alias("Mean_Sentiment_Score"),
    )


def sentiment_label_summary(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Per label and stance: count and means rounded half up to 4 places, largest first."""
    s = news_sentiment(spark, data_dir, as_of, days)
    return (
        s.groupBy("Sentiment", "Bullish_Bearish")
        .agg(
            F.count(F.lit(1)).alias("Article_Count"),
            F.round(exact_mean("Confidence"), 4).alias("Average_Confidence"),
            F.round(exact_mean("Sentiment_Score"), 4).alias("Average_Sentiment_Score"),
        )
        .orderBy(F.col("Article_Count").desc(), "Sentiment", "Bullish_Bearish")
    )


def ticker_sentiment_summary(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Per ticker: totals, label counts and rounded means, best score first."""
    m = metrics_of(news_sentiment(spark, data_dir, as_of, days))
    return m.select(
        "Ticker",
        "Articles_Analyzed",
        "Positive_Articles",
        "Neutral_Articles",
        "Negative_Articles",
        F.round("Average_Sentiment_Score", 4).alias("Average_Sentiment_Score"),
        F.round("Average_Sentiment_Confidence", 4).alias("Average_Confidence"),
    ).orderBy(F.col("Average_Sentiment_Score").desc(), "Ticker")


def ticker_metrics(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Unrounded per-ticker metrics that feed the signal rules."""
    return metrics_of(news_sentiment(spark, data_dir, as_of, days))


def ticker_headline_digest(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Each ticker's 20 newest headlines, newest first, joined by ' | ' (not cut)."""
    return headline_digest(news_clean(spark, data_dir, as_of, days, with_summary=False))


def ticker_topics(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Two leading keyword topics of each ticker's headline digest."""
    digest = headline_digest(news_clean(spark, data_dir, as_of, days, with_summary=False))
    return topics_of(digest, topic_scorer(spark, data_dir))


def score_sentiment_guarded(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Spot-check scores: blank text gives ('neutral', 0.0, 0.0); other text is cut to 2,000 characters."""
    clean = news_clean(spark, data_dir, as_of, days)
    scorer = sentiment_scorer(spark, data_dir)
    text = clean.select("Article_ID", sentiment_text("Headline", "Summary").alias("_text"))
    blank = F.col("_text").rlike("^[\\s\\p{Z}\\x1C-\\x1F\\x85]*$")
    cut = text.withColumn("_cut", F.substring("_text", 1, GUARDED_TEXT_CHARS))
    framed = scorer.score_frame(cut, "_cut")
    scored = apply_scores(framed)
    return scored.select(
        "Article_ID",
        F.when(blank, F.lit("neutral")).otherwise(F.col("Sentiment")).alias("Sentiment"),
        F.when(blank, F.lit(0.0)).otherwise(F.col("Confidence")).alias("Confidence"),
        F.when(blank, F.lit(0.0)).otherwise(F.col("Sentiment_Score")).alias("Sentiment_Score"),
    )


def ticker_assistant_rules(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Per ticker: the three shares, sentiment band, assistant risk and signal, evidence and reason."""
    rules = assistant_rules(ticker_intelligence(spark, data_dir, as_of, days))
    return rules.select(
        "Ticker",
        "Positive_Percentage",
        "Neutral_Percentage",
        "Negative_Percentage",
        "Overall_Sentiment",
        "Assistant_Risk_Level",
        "Assistant_Signal",
        "Evidence_Strength",
        "Assistant_Reason",
    )


def personalized_action(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Per ticker with news: ownership, position status and the advice decision."""
    rules = assistant_rules(ticker_intelligence(spark, data_dir, as_of, days))
    joined = with_actions(rules.join(positions_load(spark, data_dir), "Ticker", "left"))
    return joined.select("Ticker", "Currently_Owned", "Position_Status", "Assistant_Signal", "Action_Code")


def ownership_counts(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Signal rows and how many of them are owned."""
    s = portfolio_signals(spark, data_dir, as_of, days)
    return s.agg(
        F.count(F.lit(1)).alias("Signal_Rows"), F.count_if(F.col("Currently_Owned") == "Yes").alias("Owned_Rows")
    )


def intelligence_leaderboard(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Ten intelligence columns, most favourable mean sentiment first."""
    i = ticker_intelligence(spark, data_dir, as_of, days)
    return i.select(
        "Ticker",
        "Articles_Analyzed",
        "Positive_Percentage",
        "Negative_Percentage",
        "Average_Sentiment_Score",
        "Primary_Topic",
        "Secondary_Topic",
        "Risk_Level",
        "AI_Signal",
        "Signal_Reason",
    ).orderBy(F.col("Average_Sentiment_Score").desc_nulls_last(), F.col("Ticker"))


def portfolio_report(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Fifteen signal columns ordered by mean sentiment score, which the report does not show."""
    s = portfolio_signals(spark, data_dir, as_of, days)
    cols = [
        "Ticker",
        "Currently_Owned",
        "Current_Shares",
        "Average_Cost",
        "Current_Price",
        "Market_Value",
        "Unrealized_Profit",
        "Unrealized_Return_Pct",
        "Formatted_Unrealized_Profit",
        "Formatted_Unrealized_Return",
        "Overall_Sentiment",
        "Assistant_Signal",
        "Assistant_Risk_Level",
        "Average_Sentiment_Confidence",
        "Assistant_Response",
    ]
    return s.orderBy(F.col("Average_Sentiment_Score").desc_nulls_last(), F.col("Ticker")).select(*cols)


def assistant_response_text(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """The plain-language explanation per ticker."""
    return portfolio_signals(spark, data_dir, as_of, days).select("Ticker", "Currently_Owned", "Assistant_Response")


def selection_frame(spark: SparkSession, data_dir: str, tickers: Iterable[str] | DataFrame | None) -> DataFrame:
    """Selected tickers as a one-column frame of distinct normalised values.

    None selects every watchlist ticker; a DataFrame's first column is used as is,
    so a selection of any size stays distributed.
    """
    if tickers is None:
        frame = read_table(spark, data_dir, "watchlist").select(F.col("Ticker"))
    elif isinstance(tickers, DataFrame):
        frame = tickers.select(F.col(tickers.columns[0]).alias("Ticker"))
    else:
        frame = spark.createDataFrame([(t,) for t in tickers], "Ticker string")
    return frame.select(normalize_ticker("Ticker").alias("Ticker")).where(F.col("Ticker").isNotNull()).distinct()


def ticker_snapshot(
    spark: SparkSession, data_dir: str, tickers=None, as_of=None, days: int | None = DEFAULT_DAYS
) -> DataFrame:
    """Dashboard fields of the selected tickers' signals."""
    s = portfolio_signals(spark, data_dir, as_of, days)
    chosen = s.join(selection_frame(spark, data_dir, tickers), "Ticker", "left_semi")
    return chosen.select(
        "Ticker",
        "Assistant_Signal",
        "Assistant_Risk_Level",
        "Overall_Sentiment",
        "Average_Sentiment_Confidence",
        "Assistant_Response",
        "Positive_Percentage",
        "Negative_Percentage",
        "Primary_Topic",
    )


def ticker_drillthrough(
    spark: SparkSession, data_dir: str, tickers=None, as_of=None, days: int | None = DEFAULT_DAYS
) -> DataFrame:
    """Scored articles behind the selected tickers' signals."""
    signals = portfolio_signals(spark, data_dir, as_of, days).select("Ticker", "Assistant_Signal")
    selected = signals.join(selection_frame(spark, data_dir, tickers), "Ticker", "left_semi")
    articles = news_sentiment(spark, data_dir, as_of, days)
    return articles.join(selected, "Ticker", "inner").select(
        "Article_ID",
        "Ticker",
        "Published_At",
        "Headline",
        "Source",
        "Sentiment",
        "Sentiment_Score",
        "Confidence",
        "Assistant_Signal",
    )


def single_value(c: str):
    """The column's value when every row holds the same non-null value, else null."""
    col = F.col(c)
    return F.when((F.count(col) == F.count(F.lit(1))) & (F.min(col) == F.max(col)), F.min(col))


def selected_value_measures(
    spark: SparkSession, data_dir: str, tickers=None, as_of=None, days: int | None = DEFAULT_DAYS
) -> DataFrame:
    """Six position measures, each shown only when the selection holds exactly one value."""
    s = portfolio_signals(spark, data_dir, as_of, days)
    chosen = s.join(selection_frame(spark, data_dir, tickers), "Ticker", "left_semi")
    return chosen.agg(
        single_value("Current_Shares").alias("Shares"),
        single_value("Average_Cost").alias("Average_Cost"),
        single_value("Current_Price").alias("Current_Price"),
        single_value("Market_Value").alias("Market_Value"),
        single_value("Unrealized_Profit").alias("Unrealized_Profit"),
        single_value("Unrealized_Return_Pct").alias("Unrealized_Return"),
    )


def sentiment_score_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of article score per ticker, whole history."""
    # Null scores don't count. A filter on the score itself would count the lexicon's words in every text ten times more.
    s = news_sentiment(spark, data_dir, days=None).groupBy("Ticker")
    q = F.percentile_approx("Sentiment_Score", [0.1, 0.5, 0.9], accuracy)
    return s.agg(F.count("Sentiment_Score").alias("Articles"), q.alias("_q")).where("Articles > 0").select(
        "Ticker", "Articles", F.col("_q")[0].alias("P10"), F.col("_q")[1].alias("P50"), F.col("_q")[2].alias("P90")
    )


def human_labels(labels: DataFrame) -> DataFrame:
    """(id, Human_Label) of the articles on whose label most annotators agree, each by their latest label."""
    labels = labels.select("id", "annotator_id", "label_id", "labeled_at", F.lower(F.trim("sentiment")).alias("label"))
    latest = (
        labels.groupBy("id", "annotator_id")
        .agg(F.max_by("label", F.struct("labeled_at", "label_id")).alias("label"))
        .where(F.col("label").isin("positive", "negative", "neutral"))
    )
    votes = latest.groupBy("id", "label").agg(F.count(F.lit(1)).alias("votes"))
    ranked = votes.groupBy("id").agg(
        F.max_by("label", "votes").alias("Human_Label"),
        F.max("votes").alias("top"),
        F.collect_list("votes").alias("_all"),
    )
    unique_top = F.size(F.filter("_all", lambda v: v == F.col("top"))) == 1
    return ranked.where(unique_top).select("id", "Human_Label")


def labelled_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, Human_Label, _text) of the clean articles that have a human label."""
    labels = read_table(spark, data_dir, "article_labels")
    # All rows of an article are labelled or none, so the others can go before deduplication.
    feed = read_table(spark, data_dir, "news_feed").join(labels.select("id"), "id", "left_semi")
    articles = build_clean(build_raw(feed, days=None)).withColumnRenamed("Article_ID", "id").join(human_labels(labels), "id")
    return articles.select("id", "Human_Label", sentiment_text("Headline", "Summary").alias("_text"))


def scorer_agreement(spark: SparkSession, data_dir: str, scorers: dict) -> DataFrame:
    """Human labels against the labels of each of the named ``scorers``: articles per pair, and each scorer's accuracy."""
    articles = labelled_articles(spark, data_dir).drop("id")

    def counted(name: str, scorer) -> DataFrame:
        scored = apply_scores(scorer.score_frame(articles, "_text"))
        pairs = scored.groupBy("Human_Label", F.col("Sentiment").alias("Scorer_Label")).agg(F.count(F.lit(1)).alias("Articles"))
        return pairs.select(F.lit(name).alias("Scorer"), "*")

    pairs = reduce(DataFrame.unionByName, [counted(name, scorer) for name, scorer in scorers.items()])
    own = Window.partitionBy("Scorer")
    agree = F.sum(F.when(F.col("Human_Label") == F.col("Scorer_Label"), F.col("Articles")).otherwise(0)).over(own)
    return pairs.select("*", (agree / F.sum("Articles").over(own)).alias("Accuracy"))


def sentiment_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human labels against the lexicon scorer's labels: articles per pair and overall accuracy."""
    return scorer_agreement(spark, data_dir, {"lexicon": sentiment_scorer(spark, data_dir)}).drop("Scorer")


def sentiment_model_agreement(spark: SparkSession, data_dir: str, more_scorers: dict | None = None) -> DataFrame:
    """How well the lexicon scorer, the word-weight model and any ``more_scorers`` agree with the human labels."""
    model = sentiment_model(read_table(spark, data_dir, "scorer_weights"))
    scorers = {"lexicon": sentiment_scorer(spark, data_dir), "model": model}
    return scorer_agreement(spark, data_dir, scorers | (more_scorers or {}))


def stage_row_counts(
    spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS, store_dir: str | None = None
) -> DataFrame:
    """Row count of every stage table after a refresh, plus the owned signal rows, for the run log.

    The refresh stores each stage and counts its rows while writing it, so no
    stage is computed twice; loaded positions are counted from their own plan.
    """
    from tickerlens.plans.stages import run_refresh

    counts = run_refresh(spark, data_dir, as_of, days, store_dir)
    counts["positions_load"] = positions_load(spark, data_dir).count()
    order = ["news_raw", "news_clean", "news_sentiment", "ticker_intelligence", "positions_load", "portfolio_signals", "owned_signals"]
    return spark.createDataFrame([(name, int(counts[name])) for name in order], "Stage string, Row_Count bigint")


def sector_sentiment_rollup(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Sentiment per watchlist sector, plus an all-sector total row (one grouping-sets pass)."""
    s = news_sentiment(spark, data_dir, as_of, days)
    watch = read_table(spark, data_dir, "watchlist").select("Ticker", "sector")
    joined = s.join(watch, "Ticker", "inner").select("sector", "Ticker", "Sentiment", "Sentiment_Score")
    agg = with_total_marker(joined).rollup("sector").agg(
        F.grouping_id().alias("_g"),
        F.count("is_row").alias("Articles"),
        F.count_distinct("Ticker").alias("Tickers"),
        exact_mean("Sentiment_Score").alias("Mean_Score"),
        F.count_if(F.col("Sentiment") == "positive").alias("_pos"),
        F.count_if(F.col("Sentiment") == "negative").alias("_neg"),
    )
    return agg.where("_g <> 0 OR Articles > 0").select(
        F.when(F.col("_g") == 0, "sector").otherwise("all").alias("Level"),
        "sector",
        "Articles",
        "Tickers",
        "Mean_Score",
        share_pct("_pos", "Articles").alias("Positive_Share"),
        share_pct("_neg", "Articles").alias("Negative_Share"),
    )


def source_sentiment_summary(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Per news outlet: articles, tickers, mean score and label shares, busiest first."""
    s = news_sentiment(spark, data_dir, as_of, days)
    agg = s.groupBy("Source").agg(
        F.count(F.lit(1)).alias("Articles"),
        F.count_distinct("Ticker").alias("Tickers"),
        exact_mean("Sentiment_Score").alias("Mean_Score"),
        F.count_if(F.col("Sentiment") == "positive").alias("_pos"),
        F.count_if(F.col("Sentiment") == "negative").alias("_neg"),
    )
    return agg.select(
        "Source",
        "Articles",
        "Tickers",
        "Mean_Score",
        share_pct("_pos", "Articles").alias("Positive_Share"),
        share_pct("_neg", "Articles").alias("Negative_Share"),
    ).orderBy(F.col("Articles").desc(), F.col("Source"))


def topic_sentiment_summary(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Per primary topic: tickers, their article volume, article-level mean score and mean topic confidence."""
    s = news_sentiment(spark, data_dir, as_of, days)
    sums = s.groupBy("Ticker").agg(
        F.count(F.lit(1)).alias("n"), F.count("Sentiment_Score").alias("scored"), F.sum(fixed_point("Sentiment_Score")).alias("total")
    )
    topics = topics_of(headline_digest(s), topic_scorer(spark, data_dir))
    return sums.join(topics, "Ticker", "left").groupBy("Primary_Topic").agg(
        F.count(F.lit(1)).alias("Tickers"),
        F.sum("n").alias("Articles"),
        mean_from_fixed(F.sum("total"), F.sum("scored")).alias("Mean_Score"),
        exact_mean("Primary_Topic_Confidence").alias("Mean_Topic_Confidence"),
    )


def publication_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles, mean score and share by UTC weekday (Monday 1) and hour, whole history."""
    s = news_sentiment(spark, data_dir, days=None)
    weekday = ((F.dayofweek("Published_Date") + 5) % 7 + 1).cast("int")
    agg = s.groupBy(weekday.alias("Weekday"), "Published_Hour").agg(
        F.count(F.lit(1)).alias("Articles"), exact_mean("Sentiment_Score").alias("Mean_Score")
    )
    return agg.select("*", (F.col("Articles") * 100 / F.sum("Articles").over(Window.partitionBy())).alias("Share"))
