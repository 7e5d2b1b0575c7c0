"""The models kept as word weights, and their comparison with the lexicon."""

import math

import pytest

from tests.compare import canonical
from tickerlens.operators.word_weights import sentiment_model, topic_model
from tickerlens.plans import reports, stages


@pytest.fixture(scope="module")
def weights(spark):
    # Made-up weights.
    rows = [
        ("sentiment", 1, "positive", "", 0.5),
        ("sentiment", 1, "positive", "gain", 2.0),
        ("sentiment", 2, "negative", "loss", 1.0),
        ("sentiment", 2, "negative", "loss", 0.5),
        ("sentiment", 3, "neutral", None, 9.0),
        ("topics", 1, "earnings", "profit", 1.0),
        ("topics", 2, "lawsuits", "court", -800.0),
        ("topics", 3, "mergers", "", 0.0),
    ]
    return spark.createDataFrame(rows, "model string, label_pos long, label string, token string, weight double")


def test_sentiment_is_a_softmax_over_word_weights(spark, weights):
    texts = spark.createDataFrame([("Gain, GAIN and loss",), ("",), (None,), ("word " * 512 + "gain",)], "text string")
    scored = [r._scores for r in sentiment_model(weights).score_frame(texts, "text").collect()]
    for scores, sums in zip(scored, [(4.5, 1.5, 0), (0.5, 0, 0), (0.5, 0, 0), (0.5, 0, 0)]):
        total = sum(map(math.exp, sums))
        assert tuple(scores) == pytest.approx([math.exp(z) / total for z in sums])


def test_topics_are_scored_one_by_one(spark, weights):
    texts = spark.createDataFrame([(1, "profit"), (2, "none"), (3, " "), (4, None)], "id int, text string")
    found = {r.id: tuple(r)[2:] for r in topic_model(weights).top_two(texts, "text").collect()}
    assert found[1] == ("earnings", pytest.approx(1 / (1 + math.exp(-1))), "lawsuits", 0.5)
    assert found[2] == ("earnings", 0.5, "lawsuits", 0.5)
    assert found[3] == found[4] == ("unclassified", 0.0, "unclassified", 0.0)


def test_scorers_are_compared_on_the_same_articles(spark, tables):
    both = reports.sentiment_model_agreement(spark, tables)
    lexicon = both.where("Scorer = 'lexicon'").drop("Scorer")
    assert canonical(lexicon.collect()) == canonical(reports.sentiment_label_agreement(spark, tables).collect())
    articles = {tuple(r) for r in both.groupBy("Human_Label", "Scorer").sum("Articles").drop("Scorer").collect()}
    assert len(articles) == both.select("Human_Label").distinct().count()


def test_model_refresh_keeps_named_tables(spark, sf0001):
    signals = stages.model_signal_refresh(spark, sf0001, database="weighted")
    assert signals.count() == spark.table("weighted.ticker_intelligence").count() > 0
    names = spark.table("weighted.news_sentiment").select("Sentiment_Model").distinct().collect()
    assert len(names) == 1 and names[0][0].startswith("word-weights-sentiment-")
