"""Incremental maintenance of the raw, sentiment and intelligence tables.

Each job keeps a stored table current with small merges instead of rebuilding it:

* ``raw_incremental_merge``        - merges the landed feed one run date at a time.
* ``sentiment_incremental_upsert`` - scores only new or changed clean articles.
* ``intelligence_incremental_refresh`` - recomputes only tickers whose articles changed.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens import schemas
from tickerlens.config import DEFAULT_DAYS, FETCH_ORDER
from tickerlens.operators.articles import RAW_PAYLOAD, raw_columns
from tickerlens.operators.dedup import first_per_key
from tickerlens.operators.intelligence import build_intelligence
from tickerlens.operators.merge import merge_partitions, read_if_exists
from tickerlens.operators.scoring import score_articles, scorer_version
from tickerlens.plans.stages import news_clean, news_sentiment, sentiment_scorer, topic_scorer
from tickerlens.session import store_root
from tickerlens.sources.tables import read_table

log = logging.getLogger(__name__)


def _default_store(spark: SparkSession, kind: str, data_dir: str) -> str:
    key = hashlib.sha1(data_dir.encode()).hexdigest()[:16]
    return f"{store_root(spark)}/{kind}/{key}"


# Raw table kept by run-date merges -------------------------------------------------

RAW_STORE_ORDER = ("ord_run_date", "ord_watch_pos", "ord_item_pos", "ord_fetch_id")


def _raw_rows(feed: DataFrame) -> DataFrame:
    """Feed rows as stored raw rows: raw columns, fetch-order columns and the winner's run date."""
    first = first_per_key(
        feed.select("id", *RAW_PAYLOAD, *FETCH_ORDER), ["id"], list(FETCH_ORDER), keep=[*RAW_PAYLOAD, *FETCH_ORDER]
    )
    return raw_columns(first, FETCH_ORDER).select(
        *schemas.names(schemas.RAW),
        *[F.col(src).alias(dst) for src, dst in zip(FETCH_ORDER, RAW_STORE_ORDER)],
        F.col("run_date"),
    )


def merge_run_date(
    spark: SparkSession, feed: DataFrame, path: str, run_date: _dt.date, latest_merged: _dt.date | None = None
) -> dict[str, int]:
    """Merge one run date's landed rows into the raw store at ``path``.

    A new id is inserted; a stored id is replaced only by a row earlier in fetch
    order. The store is partitioned by the winning row's run date. When no later
    date has been merged yet, a stored row can never lose to this date's rows, so
    the merge is a single job that replaces partition ``run_date`` with the day's
    winners whose id is not stored under another date - idempotent, and safe to
    repeat after a stop. Otherwise the general keyed merge runs.
    """
    batch = _raw_rows(feed.where(F.col("run_date") == F.lit(run_date)))
    stored = read_if_exists(spark, path)
    if stored is None or latest_merged is None or latest_merged <= run_date:
        if stored is not None:
            others = stored.where(F.col("run_date") != F.lit(run_date)).select("id")
            batch = batch.join(others, batch["id"].eqNullSafe(others["id"]), "left_anti")
        target = f"{path.rstrip('/')}/run_date={run_date.isoformat()}"
        batch.drop("run_date").write.mode("overwrite").parquet(target)
        return {"partitions": 1}
    order = F.struct(*[F.col(c) for c in RAW_STORE_ORDER])
    current = stored.select("id", order.alias("stored_ord"))
    cand = batch.withColumn("new_ord", order)
    joined = cand.join(current, cand["id"].eqNullSafe(current["id"]), "left").drop(current["id"])
    winners = joined.where(F.col("stored_ord").isNull() | (F.col("new_ord") < F.col("stored_ord"))).drop(
        "stored_ord", "new_ord"
    )
    return merge_partitions(spark, path, winners, ["id"], "run_date")


def _merged_log(path: str) -> str:
    return f"{path.rstrip('/')}_merged_run_dates"


def merged_run_dates(spark: SparkSession, path: str) -> set[_dt.date]:
    done = read_if_exists(spark, _merged_log(path))
    return {r[0] for r in done.collect()} if done is not None else set()


def merge_backlog(spark: SparkSession, feed: DataFrame, path: str, run_dates: list[_dt.date]) -> dict[str, int]:
    """Merge several run dates, all later than every merged date, in one job.

    None of these dates can replace a stored row, so each date's partition holds
    the rows whose id first appears on that date, minus ids already stored -
    exactly what merging the dates one at a time in ascending order writes, but
    computed with one shuffle and written with one dynamic partition overwrite.
    """
    days = sorted(run_dates)
    batch = _raw_rows(feed.where(F.col("run_date").isin(days)))
    stored = read_if_exists(spark, path)
    if stored is not None:
        others = stored.where(~F.col("run_date").isin(days)).select("id")
        batch = batch.join(others, batch["id"].eqNullSafe(others["id"]), "left_anti")
    (
        batch.hint("rebalance", "run_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(path)
    )
    return {"dates": len(days)}


def raw_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_dates: list | None = None,
    one_job_per_date: bool = False,
) -> DataFrame:
    """Merge every landed run date not yet merged, ascending, and return the raw table.

    After all dates the table equals the raw stage with no lookback limit. Dates
    later than every merged date form a backlog merged in one job (see
    ``merge_backlog``) unless ``one_job_per_date``; an earlier date goes through
    the keyed merge on its own. Merged dates are recorded after their merge, so a
    restart skips finished dates and re-merging a date changes nothing.
    """
    path = store_dir or _default_store(spark, "raw_incremental", data_dir)
    feed = read_table(spark, data_dir, "news_feed")
    if run_dates is None:
        run_dates = [r[0] for r in feed.select("run_date").distinct().orderBy("run_date").collect()]
    done = merged_run_dates(spark, path)
    latest = max(done) if done else None
    pending = sorted(d for d in run_dates if d not in done)
    backlog = [d for d in pending if latest is None or d > latest]
    late = [d for d in pending if latest is not None and d <= latest]
    record = spark.createDataFrame
    for day in late:
        stats = merge_run_date(spark, feed, path, day, latest)
        record([(day,)], "run_date date").write.mode("append").parquet(_merged_log(path))
        log.info("merged late run date %s: %s", day, stats)
    if backlog and not one_job_per_date:
        stats = merge_backlog(spark, feed, path, backlog)
        record([(d,) for d in backlog], "run_date date").write.mode("append").parquet(_merged_log(path))
        log.info("merged %d run dates: %s", len(backlog), stats)
    elif backlog:
        for day in backlog:
            stats = merge_run_date(spark, feed, path, day, latest)
            record([(day,)], "run_date date").write.mode("append").parquet(_merged_log(path))
            latest = day if latest is None else max(latest, day)
    stored = read_if_exists(spark, path)
    if stored is None:
        return spark.createDataFrame([], schemas.RAW)
    return stored.select(*schemas.names(schemas.RAW))


# Sentiment table kept by upserts ----------------------------------------------------

_COMPARED = [c for c in schemas.names(schemas.CLEAN) if c != "Processed_At"]


def upsert_sentiment(
    spark: SparkSession, clean: DataFrame, scorer, path: str, as_of=None
) -> dict[str, int]:
    """Score new or changed clean articles and upsert them; delete stored articles no longer clean.

    A row counts as changed when any clean column other than Processed_At
    differs, or when another scorer or word list scored it. The table is partitioned by
    Published_Date, so a daily run rewrites only the dates it touches.
    """
    version = F.lit(scorer_version(scorer))
    stored = read_if_exists(spark, path)
    if stored is None:
        changed = clean
        deleted = None
    else:
        old = stored.select("Scorer_Version", *[F.col(c).alias(f"_old_{c}") for c in _COMPARED])
        j = clean.join(old, clean["Article_ID"] == old["_old_Article_ID"], "left")
        same = F.col("Scorer_Version") == version
        for c in _COMPARED:
            same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        changed = j.where(F.col("_old_Article_ID").isNull() | ~same).select(*clean.columns)
        deleted = stored.select("Article_ID").join(clean.select("Article_ID"), "Article_ID", "left_anti")
    scored = score_articles(changed, scorer, as_of).withColumn("Scorer_Version", version)
    return merge_partitions(spark, path, scored, ["Article_ID"], "Published_Date", deleted)


def sentiment_incremental_upsert(
    spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS, store_dir: str | None = None
) -> DataFrame:
    """Upsert the current clean articles' scores into the stored sentiment table and return it."""
    path = store_dir or _default_store(spark, "sentiment_by_scorer", data_dir)
    stats = upsert_sentiment(spark, news_clean(spark, data_dir, as_of, days), sentiment_scorer(spark, data_dir), path, as_of)
    log.info("sentiment upsert: %s", stats)
    return spark.read.parquet(path).select(*schemas.names(schemas.SENTIMENT))


# Intelligence table kept by per-ticker refresh ---------------------------------------

_FINGERPRINT = T.StructType(
    [T.StructField("Ticker", T.StringType()), T.StructField("n", T.LongType()), T.StructField("fp", T.LongType())]
)


def article_fingerprints(sentiment: DataFrame, version: str) -> DataFrame:
    """Per ticker: article count and an order-independent hash of its articles' stage-4 inputs.

    ``version`` is that of the topic scorer: when it changes, so do all hashes.
    """
    h = F.xxhash64(F.lit(version), "Article_ID", "Published_At", "Headline", "Sentiment", "Sentiment_Score", "Confidence")
    return sentiment.groupBy("Ticker").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(h).alias("fp"))


def refresh_intelligence(
    spark: SparkSession, sentiment: DataFrame, topics, path: str, as_of=None
) -> dict[str, int]:
    """Recompute only touched tickers and merge them into the intelligence table at ``path``.

    A ticker is touched when its article fingerprint differs from the one stored
    with the last run, as all do when the topic keywords change. The table holds one row per ticker, so it is rewritten
    whole (after a checkpoint); the fingerprints are written after it, so a stop
    in between only makes the next run recompute those tickers again.
    """
    fp_path = f"{path.rstrip('/')}_fingerprints"
    now = article_fingerprints(sentiment, scorer_version(topics)).checkpoint()
    before = read_if_exists(spark, fp_path)
    stored = read_if_exists(spark, path)
    if before is None or stored is None:
        touched = now.select("Ticker")
    else:
        j = now.join(before.withColumnsRenamed({"n": "n0", "fp": "fp0"}), "Ticker", "full")
        touched = j.where(~F.col("n").eqNullSafe(F.col("n0")) | ~F.col("fp").eqNullSafe(F.col("fp0"))).select("Ticker")
    touched = touched.checkpoint()
    fresh = build_intelligence(sentiment.join(touched, "Ticker", "left_semi"), topics, as_of)
    if stored is None:
        result = fresh
    else:
        keep = stored.join(touched, "Ticker", "left_anti").join(now.select("Ticker"), "Ticker", "left_semi")
        result = keep.select(*schemas.names(schemas.INTELLIGENCE)).unionByName(fresh)
    result = result.checkpoint()
    result.write.mode("overwrite").parquet(path)
    now.write.mode("overwrite").parquet(fp_path)
    return {"touched": touched.count(), "rows": result.count()}


def intelligence_incremental_refresh(
    spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS, store_dir: str | None = None
) -> DataFrame:
    """Refresh the stored intelligence table for tickers whose articles changed, and return it."""
    path = store_dir or _default_store(spark, "intelligence_incremental", data_dir)
    sentiment = news_sentiment(spark, data_dir, as_of, days)
    stats = refresh_intelligence(spark, sentiment, topic_scorer(spark, data_dir), path, as_of)
    log.info("intelligence refresh: %s", stats)
    return spark.read.parquet(path).select(*schemas.names(schemas.INTELLIGENCE))
