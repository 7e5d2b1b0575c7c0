"""Stored outputs: the partitioned signal history and the landed decoded feed."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import canonical
from tickerlens.operators import merge
from tickerlens.plans import history
from tickerlens.plans.stored import store_days
from tickerlens.sources.responses import land_decoded
from tickerlens.sources.tables import read_table


def test_history_rerun_replaces_only_its_dates(spark, sf0001, tmp_dir):
    path, first, last, day = os.path.join(tmp_dir, "history"), dt.date(2025, 6, 1), dt.date(2025, 6, 30), dt.date(2025, 6, 15)
    full = history.signal_backfill_daily(spark, sf0001, first, last)
    stored = store_days(full, path, first, last)
    before = canonical(stored.collect())
    assert before == canonical(full.collect())
    # Re-running one date with made-up changed values must leave every other date untouched.
    changed = history.signal_backfill_daily(spark, sf0001, day, day).withColumn("AI_Signal", F.lit("Hold"))
    again = store_days(changed, path, day, day)
    assert canonical(again.collect()) == canonical(changed.collect()) != []
    assert canonical(stored.collect()) == before  # the first run's result can still be read
    outside = full.where(F.lit(False))
    both = store_days(outside, path, dt.date(2025, 7, 1), dt.date(2025, 7, 1))
    assert both.count() == 0
    # A date that has lost its rows becomes empty; the others stay.
    assert store_days(outside, path, day, day).count() == 0
    rest = spark.read.parquet(path).where("Is_Row").select("Snapshot_Date").distinct().count()
    assert rest == full.select("Snapshot_Date").distinct().count()


def test_land_decoded_writes_feed_and_quarantine(spark, sf0001, tmp_dir):
    replies = read_table(spark, sf0001, "news_responses")
    counts = land_decoded(replies, os.path.join(tmp_dir, "feed"), os.path.join(tmp_dir, "quarantine"))
    landed = spark.read.parquet(os.path.join(tmp_dir, "feed"))
    quarantine = spark.read.parquet(os.path.join(tmp_dir, "quarantine"))
    assert sum(counts.values()) == quarantine.count()
    usable = replies.count() - quarantine.count()
    assert landed.select("call_id").distinct().count() <= usable
    assert set(landed.columns) >= {"call_id", "Ticker", "Item_Pos", "id", "datetime", "headline"}


def test_a_first_merge_stores_its_rows_only_once_before_the_table(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(merge.Steps, "keep", lambda *_: pytest.fail("the rows were stored once more"))
    rows = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "id long, part int")
    assert merge.merge_partitions(spark, f"{tmp_dir}/table", rows, ["id"], "part", rows.select("id")) == {"upserted": 3, "deleted": 0, "partitions": 2}
    assert sorted(map(tuple, merge.read_if_exists(spark, f"{tmp_dir}/table").collect())) == [(1, 0), (2, 1), (3, 1)]
