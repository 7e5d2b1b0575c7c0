"""Jobs that store their result as a table and return the stored table.

The tables lie in the session's store folder, in a folder for each input folder and set of
parameters. A run replaces its table as a whole; the daily histories replace dates. The functions of the same names in ``stages``,
``history`` and ``responses`` give the results without storing them.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.config import DEFAULT_DAYS, parse_as_of, parse_date
from tickerlens.operators.articles import dedup_counts
from tickerlens.operators.scoring import scorer_version
from tickerlens.plans import history, stages
from tickerlens.session import store_root
from tickerlens.sources.responses import land_decoded
from tickerlens.sources.tables import overwrite_table, read_table

log = logging.getLogger(__name__)


def table_folder(spark: SparkSession, data_dir: str, name: str, *parameters) -> str:
    """Where the table ``name`` that a run with ``parameters`` made from the tables in ``data_dir`` is stored."""
    key = hashlib.sha1("|".join([data_dir, *map(str, parameters)]).encode()).hexdigest()[:16]
    return f"{store_root(spark)}/tables/{key}/{name}"


def _stored(df: DataFrame, data_dir: str, name: str, *parameters) -> DataFrame:
    spark = df.sparkSession
    path = table_folder(spark, data_dir, name, *parameters)
    overwrite_table(df, path, name=name)
    return spark.read.schema(df.schema).parquet(path)


def _window(as_of, days: int | None, *scorers) -> tuple:
    """A run's parameters as they go into the name of its folder."""
    return parse_as_of(as_of).isoformat(), days, *[scorer_version(s) for s in scorers if s]


def news_raw(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Stores the raw articles, one row per article id, and logs the row counts before and after deduplication."""
    feed = read_table(spark, data_dir, "news_feed")
    log.info("dedup report: %s", dedup_counts(feed, as_of, days).first().asDict())
    return _stored(stages.news_raw(spark, data_dir, as_of, days), data_dir, "news_raw", *_window(as_of, days))


def news_raw_per_ticker(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Stores the raw articles with one row for each ticker that an article was returned for."""
    return _stored(stages.news_raw_per_ticker(spark, data_dir, as_of, days), data_dir, "news_raw_per_ticker", *_window(as_of, days))


def news_clean(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Stores the normalised articles that have all required fields."""
    return _stored(stages.news_clean(spark, data_dir, as_of, days), data_dir, "news_clean", *_window(as_of, days))


def news_sentiment(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS, scorer=None) -> DataFrame:
    """Stores every clean article with its sentiment scores."""
    return _stored(stages.news_sentiment(spark, data_dir, as_of, days, scorer), data_dir, "news_sentiment", *_window(as_of, days, scorer))


def ticker_intelligence(
    spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS, scorer=None, topics=None
) -> DataFrame:
    """Stores each ticker's sentiment, topics, signal and risk."""
    result = stages.ticker_intelligence(spark, data_dir, as_of, days, scorer, topics)
    return _stored(result, data_dir, "ticker_intelligence", *_window(as_of, days, scorer, topics))


def portfolio_signals(
    spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS, scorer=None, topics=None
) -> DataFrame:
    """Stores the assistant's signals and advice for each ticker with news."""
    result = stages.portfolio_signals(spark, data_dir, as_of, days, scorer, topics)
    return _stored(result, data_dir, "portfolio_signals", *_window(as_of, days, scorer, topics))


def store_days(days: DataFrame, path: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Replace the dates from start to end in the history at ``path``, and return these dates from there.

    Files lie in a folder for each run and Snapshot_Date. The newest run of a date counts,
    and a run leaves a mark for every date, so dates that no longer have rows become empty.
    Files of earlier runs stay, so results that still read them can be read on.
    """
    spark, columns = days.sparkSession, days.columns
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("Snapshot_Date"))
    rows = days.withColumn("Is_Row", F.lit(True)).unionByName(dates, allowMissingColumns=True)
    rows = rows.withColumn("Run", F.lit(time.time_ns() // 1000)).repartition("Snapshot_Date")
    rows.write.mode("append").partitionBy("Run", "Snapshot_Date").parquet(path)
    table = spark.read.schema(rows.schema).parquet(path).where(F.col("Snapshot_Date").between(F.lit(start), F.lit(end)))
    newest = table.groupBy("Snapshot_Date").agg(F.max("Run").alias("Run"))  # one row for each date
    return table.join(F.broadcast(newest), ["Snapshot_Date", "Run"]).where("Is_Row").select(*columns)


def signal_backfill_daily(
    spark: SparkSession, data_dir: str, start=history.DEFAULT_BACKFILL_START, end=history.DEFAULT_BACKFILL_END
) -> DataFrame:
    """Stores the daily history of signals and risk by snapshot date; only the dates from start to end are replaced."""
    days = history.signal_backfill_daily(spark, data_dir, start, end)
    return store_days(days, table_folder(spark, data_dir, "signal_history"), parse_date(start), parse_date(end))


def portfolio_signals_history(
    spark: SparkSession, data_dir: str, start=history.DEFAULT_BACKFILL_START, end=history.DEFAULT_BACKFILL_END
) -> DataFrame:
    """Stores the daily history of the assistant's advice by snapshot date; only the dates from start to end are replaced."""
    days = history.portfolio_signals_history(spark, data_dir, start, end)
    return store_days(days, table_folder(spark, data_dir, "portfolio_signals_history"), parse_date(start), parse_date(end))


def news_responses_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the articles of usable replies and the replies set aside, and logs their number by status."""
    feed, aside = (table_folder(spark, data_dir, name) for name in ("decoded_feed", "reply_quarantine"))
    land_decoded(read_table(spark, data_dir, "news_responses"), feed, aside)
    return spark.read.parquet(feed)
