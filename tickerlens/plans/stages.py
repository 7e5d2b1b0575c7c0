"""The five pipeline stages over a folder of input tables, and the daily refresh that stores them.

Each stage function builds one lazy plan from the input tables; callers pick which
results to store. ``daily_signal_refresh`` stores every stage and makes each stage
read the stored table of the one before, which cuts lineage between stages: a lost
executor only recomputes work since the last stored table.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.config import DEFAULT_DAYS, parse_as_of
from tickerlens.operators.articles import build_clean, build_raw, dedup_counts
from tickerlens.operators.intelligence import build_intelligence
from tickerlens.operators.portfolio import build_signals, load_positions
from tickerlens.operators.scoring import LexiconScorer, score_articles
from tickerlens.operators.topics import KeywordTopicScorer
from tickerlens.session import store_root
from tickerlens.operators.word_weights import sentiment_model, topic_model
from tickerlens.sources.tables import overwrite_table, read_table

log = logging.getLogger(__name__)


def sentiment_scorer(spark: SparkSession, data_dir: str) -> LexiconScorer:
    return LexiconScorer.from_table(read_table(spark, data_dir, "sentiment_lexicon"))


def topic_scorer(spark: SparkSession, data_dir: str) -> KeywordTopicScorer:
    return KeywordTopicScorer.from_table(read_table(spark, data_dir, "topic_keywords"))


def news_raw(
    spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS, payload: tuple[str, ...] | None = None
) -> DataFrame:
    """Stage 1: one row per article id within the lookback, the first fetched.

    ``payload`` restricts the carried landed columns (others read null) for
    reports that do not need them all.
    """
    feed = read_table(spark, data_dir, "news_feed")
    return build_raw(feed, as_of, days) if payload is None else build_raw(feed, as_of, days, payload=payload)


def news_raw_per_ticker(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Stage 1 keyed by (id, Watch_Pos): an article counts for every ticker it was returned for."""
    return build_raw(read_table(spark, data_dir, "news_feed"), as_of, days, keys=("id", "Watch_Pos"))


# Landed columns every clean row needs: the required fields and the clean columns without the summary.
CLEAN_WITHOUT_SUMMARY = ("datetime", "Ticker", "headline", "source", "url", "image", "category")


def news_clean(
    spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS, with_summary: bool = True
) -> DataFrame:
    """Stage 2: normalised, filtered and renamed raw articles.

    ``with_summary=False`` leaves Summary null and keeps the summary column out of
    the scan, for reports that never read it.
    """
    payload = None if with_summary else CLEAN_WITHOUT_SUMMARY
    return build_clean(news_raw(spark, data_dir, as_of, days, payload), as_of)


def news_sentiment(
    spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS, scorer=None
) -> DataFrame:
    """Stage 3: every clean article scored (lexicon scorer unless another is given)."""
    scorer = scorer or sentiment_scorer(spark, data_dir)
    return score_articles(news_clean(spark, data_dir, as_of, days), scorer, as_of)


def ticker_intelligence(
    spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS, scorer=None, topics=None
) -> DataFrame:
    """Stage 4: per-ticker roll-up with topics, signal, risk and reason."""
    topics = topics or topic_scorer(spark, data_dir)
    return build_intelligence(news_sentiment(spark, data_dir, as_of, days, scorer), topics, as_of)


def positions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker positions: one per normalised ticker, values read as numbers."""
    return load_positions(read_table(spark, data_dir, "positions"))


def portfolio_signals(
    spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS, scorer=None, topics=None
) -> DataFrame:
    """Stage 5: assistant signals, advice and explanations per ticker with news."""
    intelligence = ticker_intelligence(spark, data_dir, as_of, days, scorer, topics)
    return build_signals(intelligence, positions_load(spark, data_dir), as_of)


STAGE_TABLES = ("news_raw", "news_clean", "news_sentiment", "ticker_intelligence", "portfolio_signals")


def refresh_location(spark: SparkSession, data_dir: str, as_of: _dt.datetime, days: int | None) -> str:
    """Folder of one refresh's stored tables, stable for the same inputs and parameters."""
    key = hashlib.sha1(f"{data_dir}|{as_of.isoformat()}|{days}".encode()).hexdigest()[:16]
    return f"{store_root(spark)}/refresh/{key}"


def run_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    days: int | None = DEFAULT_DAYS,
    store_dir: str | None = None,
    scorer=None,
    topics=None,
    fmt: str = "parquet",
    database: str | None = None,
) -> dict[str, int]:
    """Run all five stages for one ``as_of``, storing each table by full replacement.

    Every stage reads the stored output of the previous one. No stage reads the
    clock, so re-running - also after a stop part-way through - rewrites the same
    tables. A failing stage leaves earlier stage tables complete. Returns the row
    count of each stage and of owned signal rows, as the run log.

    ``scorer`` and ``topics`` replace the word-list scorers, for example by models.
    Tables are stored in the format ``fmt`` in folders below ``store_dir``. With
    ``database`` they also are the catalog tables ``<database>.<stage>``.
    """
    as_of = parse_as_of(as_of)
    base = (store_dir or refresh_location(spark, data_dir, as_of, days)).rstrip("/")
    counts: dict[str, int] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        """Store one stage, count its rows while they are written, and return the stored table."""
        seen = Observation(f"rows_{name}")
        schema = schemas.STAGE_SCHEMAS[name] if name != "portfolio_signals" else None
        table = f"{database}.{name}" if database else None
        overwrite_table(
            df.observe(seen, F.count(F.lit(1)).alias("rows")), f"{base}/{name}", schema=schema, name=name, fmt=fmt, table=table
        )
        counts[name] = int(seen.get["rows"])
        log.info("stage %s: %d rows", name, counts[name])
        return spark.table(table) if table else spark.read.format(fmt).load(f"{base}/{name}")

    feed = read_table(spark, data_dir, "news_feed")
    log.info("dedup report: %s", dedup_counts(feed, as_of, days).first().asDict())
    raw = store("news_raw", build_raw(feed, as_of, days))
    clean = store("news_clean", build_clean(raw, as_of))
    sentiment = store("news_sentiment", score_articles(clean, scorer or sentiment_scorer(spark, data_dir), as_of))
    intelligence = store("ticker_intelligence", build_intelligence(sentiment, topics or topic_scorer(spark, data_dir), as_of))
    signals = store("portfolio_signals", build_signals(intelligence, positions_load(spark, data_dir), as_of))
    counts["owned_signals"] = signals.where(F.col("Currently_Owned") == "Yes").count()
    log.info("refresh %s: %s", database or base, counts)
    return counts


def daily_signal_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    days: int | None = DEFAULT_DAYS,
    store_dir: str | None = None,
) -> DataFrame:
    """Run and store all five stages, then return the stored portfolio signals."""
    as_of = parse_as_of(as_of)
    base = (store_dir or refresh_location(spark, data_dir, as_of, days)).rstrip("/")
    run_refresh(spark, data_dir, as_of, days, base)
    return spark.read.schema(schemas.SIGNALS).parquet(f"{base}/portfolio_signals")


def model_signal_refresh(
    spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS, database: str = "model_signals"
) -> DataFrame:
    """Run all five stages with the word-weight models, keep each as a table of ``database``, and return the signals."""
    weights = read_table(spark, data_dir, "scorer_weights")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    store_dir = f"{refresh_location(spark, data_dir, parse_as_of(as_of), days)}-{database}"
    run_refresh(spark, data_dir, as_of, days, store_dir, sentiment_model(weights), topic_model(weights), database=database)
    return spark.read.schema(schemas.SIGNALS).parquet(f"{store_dir}/portfolio_signals")
