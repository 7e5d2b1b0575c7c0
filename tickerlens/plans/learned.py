"""A sentiment model learnt from the human labels, and every article's scores by it.

The model is a table of word weights, so it can replace the word lists in any stage:
``sentiment_model(spark.read.parquet(model_folder(spark, data_dir)))`` is a scorer.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators.scoring import score_articles
from tickerlens.operators.word_weights import best_softness, learn_sentiment_weights, sentiment_model
from tickerlens.plans.reports import human_labels, labelled_articles
from tickerlens.plans.stages import news_clean
from tickerlens.plans.stored import table_folder
from tickerlens.sources.tables import overwrite_table, read_table

log = logging.getLogger(__name__)

#: One labelled article in so many is held out.
FOLDS = 5


def model_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the word weights learnt from the tables in ``data_dir`` are stored."""
    return table_folder(spark, data_dir, "learned_sentiment_weights")


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learns word weights from the labelled articles that aren't held out, stores them and returns the stored table.

    How far the weights are to be trusted is found on a fifth of these articles, with
    weights learnt from the others.
    """
    labelled = labelled_articles(spark, data_dir).where(F.col("id") % FOLDS != 0)
    labelled = labelled.select("id", F.col("Human_Label").alias("label"), F.col("_text").alias("text")).persist()
    check = F.col("id") % FOLDS == 1
    trial = sentiment_model(learn_sentiment_weights(labelled.where(~check)), most_words=None)
    softness = best_softness(trial.score_frame(labelled.where(check), "text"))
    weights = learn_sentiment_weights(labelled).withColumn("weight", F.col("weight") * softness)
    overwrite_table(weights, model_folder(spark, data_dir), name="learned_sentiment_weights")
    labelled.unpersist()
    return spark.read.schema(weights.schema).parquet(model_folder(spark, data_dir))


def learned_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean article's sentiment by a model trained on the human labels.

    Labelled articles whose id is divisible by 5 are held out. The model, the scores and
    a report of how often the held-out articles get their human label are stored.
    """
    model = sentiment_model(train_sentiment_model(spark, data_dir), most_words=None)
    scored = score_articles(news_clean(spark, data_dir, days=None), model)
    held_out = human_labels(read_table(spark, data_dir, "article_labels")).where(F.col("id") % FOLDS == 0)
    scores = scored.join(held_out, scored["Article_ID"] == held_out["id"], "left").select(
        "Article_ID",
        "Sentiment",
        "Confidence",
        "Positive_Score",
        "Negative_Score",
        "Neutral_Score",
        F.isnotnull("Human_Label").alias("Held_Out"),
        "Human_Label",
    )
    folder = table_folder(spark, data_dir, "learned_sentiment_scores")
    overwrite_table(scores, folder, name="learned_sentiment_scores")
    stored = spark.read.schema(scores.schema).parquet(folder)
    agreed = F.avg((F.col("Sentiment") == F.col("Human_Label")).cast("int"))
    report = stored.where("Held_Out").agg(F.count("*").alias("Held_Out_Articles"), agreed.alias("Accuracy"))
    overwrite_table(report, table_folder(spark, data_dir, "learned_sentiment_report"), name="learned_sentiment_report")
    log.info("held-out agreement: %s", spark.read.parquet(table_folder(spark, data_dir, "learned_sentiment_report")).first().asDict())
    return stored.drop("Human_Label")
