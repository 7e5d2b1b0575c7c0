"""Stage 1-3 behaviour on small made-up rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.operators.articles import build_clean, build_raw, dedup_counts
from tickerlens.operators.scoring import LexiconScorer, score_articles
from tickerlens.operators.topics import KeywordTopicScorer, headline_digest, ticker_topics
from tickerlens.functions.text import normalize_text

FEED_DDL = (
    "id bigint, datetime bigint, headline string, summary string, source string, url string, image string, "
    "category string, related string, Ticker string, Watch_Pos bigint, Item_Pos bigint, fetch_id bigint, "
    "run_date date, fetched_at timestamp"
)
RUN = dt.date(2025, 12, 31)
AT = dt.datetime(2025, 12, 31, 6, 0, tzinfo=dt.timezone.utc)


def feed_row(id_, t, headline, ticker, pos, item, fetch, run=RUN, summary="s"):
    return (id_, t, headline, summary, " src ", "u", "", "company", ticker, ticker, pos, item, fetch, run, AT)


def test_first_seen_follows_watchlist_order(spark):
    rows = [feed_row(1, 1766600000, "h", "AAA", 2, 0, 20), feed_row(1, 1766600000, "h", "BBB", 1, 5, 10)]
    raw = build_raw(spark.createDataFrame(rows, FEED_DDL)).collect()
    assert len(raw) == 1 and raw[0].Ticker == "BBB"


def test_null_ids_form_one_group_and_counts(spark):
    rows = [
        feed_row(None, 1766600000, "a", "AAA", 1, 0, 1),
        feed_row(None, 1766600000, "b", "AAA", 1, 1, 1),
        feed_row(5, None, "c", "AAA", 1, 2, 1),
        feed_row(6, 1700000000, "old", "AAA", 1, 3, 1),
    ]
    feed = spark.createDataFrame(rows, FEED_DDL)
    raw = build_raw(feed, as_of="2025-12-31 23:59:59", days=7)
    assert raw.where(F.col("id").isNull()).count() == 1
    assert raw.count() == 2
    counts = dedup_counts(feed, as_of="2025-12-31 23:59:59", days=7).first()
    assert (counts.Rows_Before, counts.Rows_After, counts.Rows_Removed) == (3, 2, 1)
    clean = build_clean(raw, "2025-12-31 23:59:59")
    assert clean.count() == 0


def test_window_is_inclusive_of_both_end_dates(spark):
    start = int(dt.datetime(2025, 12, 24, tzinfo=dt.timezone.utc).timestamp())
    end = int(dt.datetime(2025, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp())
    rows = [feed_row(1, start - 1, "x", "A", 1, 0, 1), feed_row(2, start, "x", "A", 1, 1, 1),
            feed_row(3, end, "x", "A", 1, 2, 1), feed_row(4, end + 1, "x", "A", 1, 3, 1)]
    ids = {r.id for r in build_raw(spark.createDataFrame(rows, FEED_DDL), "2025-12-31 12:00:00", 7).collect()}
    assert ids == {2, 3}


def test_utc_date_parts_and_normalisation(spark):
    rows = [feed_row(1, 1704067199, " a \t b\n", " aaa ", 1, 0, 1, summary=" x\x0b\x0cy  z ")]
    raw = build_raw(spark.createDataFrame(rows, FEED_DDL), days=None)
    clean = build_clean(raw, "2025-12-31 23:59:59").first()
    assert (clean.Published_Date, clean.Published_Year, clean.Published_Month, clean.Published_Hour) == (
        dt.date(2023, 12, 31), 2023, 12, 23
    )
    assert clean.Ticker == "AAA" and clean.Headline == "a b" and clean.Source == "src"
    assert clean.Summary == "x y  z"
    assert list(build_clean(raw).columns) == schemas.names(schemas.CLEAN)


def test_normalisation_is_idempotent(spark):
    df = spark.createDataFrame([(" a\t\tb \r\n c ",), (" x  y",), ("",), (None,)], "t string")
    once = df.select(normalize_text("t").alias("t"))
    twice = once.select(normalize_text("t").alias("t"))
    assert once.collect() == twice.collect()


def test_blank_headline_is_kept(spark):
    rows = [feed_row(1, 1766600000, "   ", "AAA", 1, 0, 1)]
    clean = build_clean(build_raw(spark.createDataFrame(rows, FEED_DDL)))
    assert [r.Headline for r in clean.collect()] == [""]


LEX = LexiconScorer(("growth", "strong"), ("warns", "weak"))


def test_lexicon_scores(spark):
    texts = [("posts strong growth",), ("warns of weak demand",), ("issues update",), ("strong but weak",),
             ("strongly growth_x",), ("STRONG. Growth!",)]
    df = spark.createDataFrame(texts, "t string")
    got = [tuple(r) for r in df.select(LEX.class_scores(F.col("t")).alias("s")).select("s.*").collect()]
    assert got[0] == (9 / 12, 1 / 12, 2 / 12)
    assert got[1] == (1 / 12, 9 / 12, 2 / 12)
    assert got[2] == (1 / 4, 1 / 4, 2 / 4)
    assert got[3] == (5 / 16, 5 / 16, 6 / 16)
    assert got[4] == (1 / 4, 1 / 4, 2 / 4)
    assert got[5] == (9 / 12, 1 / 12, 2 / 12)


def test_model_input_and_probabilities_sum_to_one(spark, sf001):
    from tickerlens.plans import stages

    s = stages.news_sentiment(spark, sf001, days=None)
    bad = s.where(F.abs(F.col("Positive_Score") + F.col("Negative_Score") + F.col("Neutral_Score") - 1) > 1e-12)
    assert bad.count() == 0
    assert s.where(F.col("Sentiment").isNull()).count() == 0


def test_digest_keeps_twenty_newest(spark):
    rows = [(i, "AAA", dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=i), f"h{i}") for i in range(21)]
    df = spark.createDataFrame(rows, "Article_ID bigint, Ticker string, Published_At timestamp, Headline string")
    d = headline_digest(df).first()
    assert d.Headlines_Used == 20
    assert d.Ticker_News_Text.split(" | ") == [f"h{i}" for i in range(20, 0, -1)]


def test_topics_ties_zero_and_blank(spark):
    scorer = KeywordTopicScorer(((1, "first", ("alpha",)), (2, "second", ("beta",)), (3, "third", ("gamma",))))
    df = spark.createDataFrame([("T1", "beta alpha"), ("T2", "   "), ("T3", "gamma gamma beta")],
                               "Ticker string, Ticker_News_Text string")
    got = {r.Ticker: r for r in ticker_topics(df, scorer).collect()}
    assert (got["T1"].Primary_Topic, got["T1"].Secondary_Topic) == ("first", "second")
    assert (got["T2"].Primary_Topic, got["T2"].Primary_Topic_Confidence) == ("unclassified", 0.0)
    assert (got["T2"].Secondary_Topic, got["T2"].Secondary_Topic_Confidence) == ("unclassified", 0.0)
    assert (got["T3"].Primary_Topic, got["T3"].Primary_Topic_Confidence) == ("third", 2 / 3)


def test_unscored_article_counts_only_in_total(spark):
    from tickerlens.operators.intelligence import ticker_metrics

    df = spark.createDataFrame(
        [("AAA", "positive", 0.5, 0.6, None), ("AAA", None, None, None, None)],
        "Ticker string, Sentiment string, Sentiment_Score double, Confidence double, Published_At timestamp",
    )
    m = ticker_metrics(df).first()
    assert (m.Articles_Analyzed, m.Positive_Articles, m.Average_Sentiment_Score) == (2, 1, 0.5)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from tickerlens.operators.intelligence import build_intelligence
    from tickerlens.plans import stages

    clean = stages.news_clean(spark, sf001, days=None)
    lex, kw = stages.sentiment_scorer(spark, sf001), stages.topic_scorer(spark, sf001)
    a = build_intelligence(score_articles(clean, lex), kw).collect()
    b = build_intelligence(score_articles(clean.repartition(13), lex), kw).collect()
    key = lambda r: r.Ticker
    assert sorted(a, key=key) == sorted(b, key=key)
