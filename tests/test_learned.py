"""The sentiment model learnt from human labels: what its scores promise, and how it agrees with labels it has not seen."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tickerlens.operators.word_weights import learn_sentiment_weights, sentiment_model
from tickerlens.plans import learned, stages
from tickerlens.plans.stored import table_folder
from tickerlens.sources.tables import read_table


def with_labels(spark, data_dir, folder, labels):
    """A copy of the tables that the job reads, with other labels."""
    os.makedirs(folder)
    os.symlink(os.path.join(data_dir, "news_feed.parquet"), os.path.join(folder, "news_feed.parquet"))
    labels.write.parquet(os.path.join(folder, "article_labels.parquet"))
    return folder


def scores(df):
    return {r.Article_ID: tuple(r)[1:6] for r in df.collect()}


def test_scores_keep_their_promises(spark, tables, tmp_dir):
    found = learned.learned_sentiment_scores(spark, tables).collect()
    clean = {r.Article_ID: (r.Headline, r.Summary) for r in stages.news_clean(spark, tables, days=None).collect()}
    assert sorted(r.Article_ID for r in found) == sorted(clean)
    by_text = {}
    for r in found:
        classes = {"positive": r.Positive_Score, "negative": r.Negative_Score, "neutral": r.Neutral_Score}
        assert all(0 <= s <= 1 for s in classes.values()) and abs(sum(classes.values()) - 1) < 1e-9
        assert r.Confidence == classes[r.Sentiment] == max(classes.values())
        assert by_text.setdefault(clean[r.Article_ID], tuple(classes.values())) == tuple(classes.values())
        assert not r.Held_Out or r.Article_ID % 5 == 0

    # Made-up labels for held-out articles change no score.
    labels = read_table(spark, tables, "article_labels")
    other = labels.withColumn("sentiment", F.when(F.col("id") % 5 == 0, "negative").otherwise(F.col("sentiment")))
    changed = learned.learned_sentiment_scores(spark, with_labels(spark, tables, os.path.join(tmp_dir, "changed"), other))
    assert scores(changed) == {r.Article_ID: tuple(r)[1:6] for r in found}


def test_held_out_articles_get_their_human_label(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    learned.learned_sentiment_scores(spark, folder)
    report = spark.read.parquet(table_folder(spark, folder, "learned_sentiment_report")).first()
    assert report.Held_Out_Articles >= 100 and report.Accuracy >= 0.75
    # The stored model scores later articles without being trained again.
    model = sentiment_model(spark.read.parquet(learned.model_folder(spark, folder)))
    new = spark.createDataFrame([("Profits beat expectations",)], "text string")
    assert model.score_frame(new, "text").first()["_scores"] is not None


def test_no_labels_give_equal_scores(spark, sf0001, tmp_dir):
    none = read_table(spark, sf0001, "article_labels").limit(0)
    found = scores(learned.learned_sentiment_scores(spark, with_labels(spark, sf0001, os.path.join(tmp_dir, "none"), none)))
    assert found and all(row[2:] == pytest.approx((1 / 3,) * 3) for row in found.values())


def test_weights_are_log_shares_of_words(spark):
    texts = [("Up up UP", "positive"), ("down up", "negative"), ("down, down", "negative"), ("rare", "neutral"), (None, "neutral")]
    table = learn_sentiment_weights(spark.createDataFrame(texts, "text string, label string"))
    found = {(r.token, r.label): r.weight for r in table.collect()}
    # "up" has 3 uses in positive and 1 in negative texts, "down" 3 in negative ones; "rare" is used too little.
    shares = {("up", "positive"): 4 / 5, ("down", "positive"): 1 / 5, ("up", "negative"): 2 / 6, ("down", "negative"): 4 / 6}
    shares |= {("up", "neutral"): 1 / 2, ("down", "neutral"): 1 / 2, ("", "positive"): 2 / 8, ("", "negative"): 3 / 8, ("", "neutral"): 3 / 8}
    assert found == pytest.approx({key: math.log(x) for key, x in shares.items()})
