"""Laws of the incremental and streaming jobs: order independence, idempotence, restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import canonical
from tickerlens import schemas
from tickerlens.operators.articles import build_clean, build_raw
from tickerlens.operators.intelligence import build_intelligence
from tickerlens.operators.scoring import LexiconScorer, score_articles
from tickerlens.operators.topics import KeywordTopicScorer
from tickerlens.plans import incremental

FEED_DDL = (
    "id bigint, datetime bigint, headline string, summary string, source string, url string, image string, "
    "category string, related string, Ticker string, Watch_Pos bigint, Item_Pos bigint, fetch_id bigint, "
    "run_date date, fetched_at timestamp"
)


def made_up_feed():
    # Made-up feed rows: id 1 is re-fetched with an edited headline, id 2 first lands late on a
    # later day but for an earlier watch position, id 3 has a null headline on its first fetch,
    # and two rows have null ids.
    at = dt.datetime(2025, 12, 31, 6, tzinfo=dt.timezone.utc)
    d1, d2, d3 = dt.date(2025, 12, 29), dt.date(2025, 12, 30), dt.date(2025, 12, 31)
    t = 1766900000
    rows = [
        (1, t, "Alpha posts strong growth", "s", "x", "u1", "", "c", "A", "A", 2, 0, 10, d1, at),
        (1, t, "Alpha posts strong growth (Updated)", "s", "x", "u1", "", "c", "A", "A", 2, 0, 20, d2, at),
        (2, t + 5, "Beta warns", "s", "x", "u2", "", "c", "B", "B", 3, 1, 21, d2, at),
        (2, t + 5, "Beta warns again", "s", "x", "u2", "", "c", "C", "C", 1, 4, 30, d3, at),
        (3, t + 9, None, "s", "x", "u3", "", "c", "A", "A", 2, 2, 11, d1, at),
        (3, t + 9, "Gamma weak", "s", "x", "u3", "", "c", "A", "A", 2, 1, 31, d3, at),
        (None, t, "n1", "s", "x", "u", "", "c", "A", "A", 2, 3, 12, d1, at),
        (None, t, "n2", "s", "x", "u", "", "c", "A", "A", 1, 3, 32, d3, at),
    ]
    return rows


def test_raw_merge_any_order_equals_rebuild(spark, tmp_dir):
    feed_df = spark.createDataFrame(made_up_feed(), FEED_DDL)
    data = os.path.join(tmp_dir, "data")
    feed_df.write.parquet(os.path.join(data, "news_feed.parquet"))
    expected = canonical(build_raw(feed_df, days=None).collect())
    dates = [dt.date(2025, 12, 29), dt.date(2025, 12, 30), dt.date(2025, 12, 31)]
    for i, order in enumerate([dates, dates[::-1], [dates[1], dates[2], dates[0]]]):
        store = os.path.join(tmp_dir, f"store{i}")
        for day in order:
            out = incremental.raw_incremental_merge(spark, data, store_dir=store, run_dates=[day])
        assert canonical(out.collect()) == expected
        again = incremental.raw_incremental_merge(spark, data, store_dir=store, run_dates=dates)
        assert canonical(again.collect()) == expected
    all_at_once = incremental.raw_incremental_merge(spark, data, store_dir=os.path.join(tmp_dir, "one"))
    assert canonical(all_at_once.collect()) == expected


def test_sentiment_upsert_rerun_and_deletes(spark, tmp_dir):
    feed_df = spark.createDataFrame(made_up_feed(), FEED_DDL)
    lex = LexiconScorer(("strong", "growth"), ("warns", "weak"))
    store = os.path.join(tmp_dir, "sent")
    first = build_clean(build_raw(feed_df.where(F.col("run_date") <= "2025-12-29"), days=None), "2025-12-29 23:59:59")
    incremental.upsert_sentiment(spark, first, lex, store, "2025-12-30 23:59:59")
    full = build_clean(build_raw(feed_df, days=None), "2025-12-31 23:59:59")
    stats = incremental.upsert_sentiment(spark, full, lex, store, "2025-12-31 23:59:59")
    got = spark.read.parquet(store).select(*schemas.names(schemas.SENTIMENT))
    want = score_articles(full, lex, "2025-12-31 23:59:59")
    keep = [c for c in schemas.names(schemas.SENTIMENT) if c not in ("Processed_At", "Scored_At")]
    assert canonical(got.select(keep).collect()) == canonical(want.select(keep).collect())
    assert stats["upserted"] >= 1
    again = incremental.upsert_sentiment(spark, full, lex, store, "2026-01-01 23:59:59")
    assert again["upserted"] == 0 and again["deleted"] == 0
    other = LexiconScorer(("strong",), ("warns", "weak", "growth"))
    assert incremental.upsert_sentiment(spark, full, other, store, "2026-01-01 23:59:59")["upserted"] == full.count()
    rescored, rebuilt = spark.read.parquet(store), score_articles(full, other)
    assert canonical(rescored.select(keep).collect()) == canonical(rebuilt.select(keep).collect())
    shrink = full.where(F.col("Article_ID") != 1)
    incremental.upsert_sentiment(spark, shrink, lex, store, "2026-01-02 23:59:59")
    assert sorted(r.Article_ID for r in spark.read.parquet(store).collect()) == sorted(
        r.Article_ID for r in shrink.collect()
    )


def test_intelligence_refresh_is_path_independent(spark, tmp_dir):
    feed_df = spark.createDataFrame(made_up_feed(), FEED_DDL)
    lex = LexiconScorer(("strong", "growth"), ("warns", "weak"))
    kw = KeywordTopicScorer(((1, "growth talk", ("growth",)), (2, "warnings", ("warns",))))
    s1 = score_articles(build_clean(build_raw(feed_df.where(F.col("run_date") <= "2025-12-29"), days=None)), lex)
    s2 = score_articles(build_clean(build_raw(feed_df, days=None)), lex)
    path = os.path.join(tmp_dir, "intel")
    incremental.refresh_intelligence(spark, s1, kw, path, "2025-12-29 23:59:59")
    incremental.refresh_intelligence(spark, s2, kw, path, "2025-12-31 23:59:59")
    got = spark.read.parquet(path).drop("Generated_At")
    want = build_intelligence(s2, kw).drop("Generated_At")
    assert canonical(got.collect()) == canonical(want.select(got.columns).collect())
    changed = KeywordTopicScorer(((1, "strength", ("strong", "growth")), (2, "warnings", ("warns",))))
    incremental.refresh_intelligence(spark, s2, changed, path, "2025-12-31 23:59:59")
    want = build_intelligence(s2, changed).drop("Generated_At")
    assert canonical(spark.read.parquet(path).select(want.columns).collect()) == canonical(want.collect())


def test_stopped_merge_is_finished_later(spark, tmp_dir, monkeypatch):
    from tickerlens.operators import merge

    path = f"{tmp_dir}/table"
    old = spark.range(100).selectExpr("id", "id % 4 AS bucket", "'old' AS v")
    merge.merge_partitions(spark, path, old, ["id"], "bucket")
    new = spark.range(90, 110).selectExpr("id", "id % 4 AS bucket", "'new' AS v")
    with monkeypatch.context() as patch:
        real = merge.prepare_partitions

        def stop(*args):
            real(*args)
            # The old files of a partition are gone and the new ones not there yet.
            spark.createDataFrame([], "id long, v string").write.mode("overwrite").parquet(f"{path}/bucket=1")
            raise KeyboardInterrupt

        patch.setattr(merge, "prepare_partitions", stop)
        try:
            merge.merge_partitions(spark, path, new, ["id"], "bucket")
        except KeyboardInterrupt:
            pass
    stored = merge.read_if_exists(spark, path)
    assert stored.count() == 110 and stored.where("v = 'new'").count() == 20


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_dir):
    from tickerlens.streaming.quotes import quotes_stream_latest

    spark.read.parquet(f"{sf0001}/price_quotes.parquet").repartition(3).write.parquet(f"{tmp_dir}/in/price_quotes.parquet")
    split = quotes_stream_latest(spark, f"{tmp_dir}/in", store_dir=f"{tmp_dir}/a")
    whole = quotes_stream_latest(spark, sf0001, store_dir=f"{tmp_dir}/b")
    assert split.count() > 0 and sorted(split.collect()) == sorted(whole.collect())
