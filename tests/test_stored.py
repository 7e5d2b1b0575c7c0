"""Jobs that store their tables, and totals over no rows."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import canonical
from tickerlens.operators.scoring import ModelScorer
from tickerlens.plans import history, holdings, reports, responses, stages, stored
from tickerlens.sources.tables import read_table


@pytest.mark.parametrize(
    "plain", [stages.news_raw_per_ticker, stages.portfolio_signals, history.signal_backfill_daily, responses.news_responses_decode]
)
def test_jobs_store_what_they_return(spark, sf0001, plain):
    expected = plain(spark, sf0001)
    result = getattr(stored, plain.__name__)(spark, sf0001)
    assert result.columns == expected.columns
    assert canonical(result.collect()) == canonical(expected.collect())
    assert result.inputFiles() and all("/tables/" in path for path in result.inputFiles())


def test_results_of_runs_with_other_parameters_stay_readable(spark, sf0001, caplog):
    with caplog.at_level("INFO", "tickerlens.plans.stored"):
        first = stored.news_raw(spark, sf0001, "2025-06-30", 7)
    assert "Rows_Before" in caplog.text and "Rows_Removed" in caplog.text
    expected = canonical(first.collect())
    second = stored.news_raw(spark, sf0001, "2025-09-30", 7)
    assert canonical(first.collect()) == expected != canonical(second.collect())
    year = stored.signal_backfill_daily(spark, sf0001)
    rows = year.count()
    day = stored.signal_backfill_daily(spark, sf0001, "2025-03-03", "2025-03-03")
    assert year.count() == rows == stored.signal_backfill_daily(spark, sf0001).count()
    assert [r[0].isoformat() for r in day.select("Snapshot_Date").distinct().collect()] == ["2025-03-03"]


def test_refresh_with_a_model_into_catalog_tables(spark, sf0001):
    def load():
        # Made up: a "model" that is sure of every text.
        return lambda texts: [[{"label": "Positive", "score": 0.75}, {"label": "negative", "score": 0.25}] for _ in texts]

    spark.sql("CREATE DATABASE IF NOT EXISTS refreshed")
    for _ in range(2):
        counts = stages.run_refresh(spark, sf0001, scorer=ModelScorer(load, "sure"), fmt="orc", database="refreshed")
    assert {name: spark.table(f"refreshed.{name}").count() for name in stages.STAGE_TABLES}.items() <= counts.items()
    scored = spark.table("refreshed.news_sentiment").select("Sentiment_Model", "Sentiment", "Sentiment_Score").distinct()
    assert [tuple(r) for r in scored.collect()] == [("sure", "positive", 0.5)]


def test_totals_exist_without_rows(spark, sf0001, tmp_dir):
    for name in ("news_feed", "watchlist", "positions", "sentiment_lexicon", "topic_keywords"):
        table = read_table(spark, sf0001, name)
        kept = table if name in ("sentiment_lexicon", "topic_keywords") else table.where(F.lit(False))
        kept.write.parquet(os.path.join(tmp_dir, f"{name}.parquet"))
    sectors = reports.sector_sentiment_rollup(spark, tmp_dir).collect()
    assert [tuple(r) for r in sectors] == [("all", None, 0, 0, None, None, None)]
    exposure = holdings.portfolio_exposure_by_signal(spark, tmp_dir).collect()
    assert [tuple(r) for r in exposure] == [(None, None, 0, None, None, None)]
