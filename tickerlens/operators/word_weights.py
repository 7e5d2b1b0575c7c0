"""Small linear text models kept as a table of word weights.

A label's score starts from its constant (the weight of the empty token) and adds the
weight of every word of the text. Both scorers run as models on the executors.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.numeric import exact_mean
from tickerlens.operators.scoring import LABELS, ModelScorer
from tickerlens.operators.topics import ModelTopicScorer

#: The sentiment model reads so many words of a text.
SENTIMENT_WORDS = 512


def _weights(table: DataFrame, model: str) -> tuple[dict[str, dict[str, float]], list[tuple[int, str]], str]:
    """A model's weights by token and label, its labels in order, and a name that changes with the weights.

    The table is small and fixed, so it is read on the driver. Rows of the same token and label add up.
    """
    rows = table.where(table["model"] == model).where("label IS NOT NULL AND token IS NOT NULL AND weight IS NOT NULL")
    rows = sorted(tuple(r) for r in rows.select("label_pos", "label", "token", "weight").collect())
    by_token: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for _, label, token, weight in rows:
        by_token[token][label] += weight
    version = hashlib.sha256(repr(rows).encode()).hexdigest()[:8]
    return {t: dict(w) for t, w in by_token.items()}, sorted({r[:2] for r in rows}), f"word-weights-{model}-{version}"


def label_sums(weights: dict[str, dict[str, float]], labels: list[str], text: str, most_words: int | None = None) -> list[float]:
    """Each label's constant and word weights, added up exactly."""
    found = [weights.get(w, {}) for w in ["", *re.findall(r"\w+", text.lower())[:most_words]]]
    return [math.fsum(w[label] for w in found if label in w) for label in labels]


def sentiment_model(table: DataFrame, most_words: int | None = SENTIMENT_WORDS) -> ModelScorer:
    """Scores positive, negative and neutral by a softmax over their sums, from the first ``most_words`` of a text."""
    weights, _, name = _weights(table, "sentiment")

    def classify(texts: list[str]) -> list[list[dict]]:
        out = []
        for text in texts:
            sums = label_sums(weights, list(LABELS), text, most_words)
            parts = [math.exp(z - max(sums)) for z in sums]
            out.append([{"label": label, "score": p / sum(parts)} for label, p in zip(LABELS, parts)])
        return out

    return ModelScorer(lambda: classify, name)


def topic_model(table: DataFrame) -> ModelTopicScorer:
    """Scores every topic by itself with a logistic function; a blank text has no topic."""
    weights, labels, name = _weights(table, "topics")

    def logistic(z: float) -> float:
        return 1 / (1 + math.exp(-z)) if z >= 0 else math.exp(z) / (1 + math.exp(z))

    def classify(texts: list[str], names: list[str]) -> list[list[float]]:
        return [[logistic(z) if t.strip() else 0.0 for z in label_sums(weights, names, t)] for t in texts]

    return ModelTopicScorer(lambda: classify, tuple(labels), name)


def learn_sentiment_weights(labelled: DataFrame, most_words: int = 50_000, least_uses: int = 3) -> DataFrame:
    """A table of word weights for ``sentiment_model``, learnt from texts (text, label).

    A word weighs the logarithm of its share among the words of a label's texts, with one
    use added for each word, and a label's constant is the logarithm of its share of the
    texts. Only words used ``least_uses`` times or more get weights, and of these the
    ``most_words`` most used, which bounds the model. The weights come from whole numbers,
    so equal texts and labels always give equal weights.
    """
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}_]+)"), 1)
    of_label = [F.count_if(F.col("label") == label).alias(label) for label in LABELS]
    words = labelled.select("label", F.explode(tokens).alias("token")).groupBy("token").agg(*of_label, F.count("*").alias("uses"))
    words = words.where(F.col("uses") >= least_uses).orderBy(F.desc("uses"), "token").limit(most_words)
    totals = words.agg(F.count("*").alias("words"), *[F.coalesce(F.sum(label), F.lit(0)).alias(label) for label in LABELS]).first()
    texts = labelled.agg(*of_label)
    counts = words.select("token", *LABELS).unionByName(texts.select(F.lit("").alias("token"), *LABELS))

    def weight(label: str) -> Column:
        constant = F.ln((F.col(label) + 1) / (sum(F.col(other) for other in LABELS) + len(LABELS)))
        return F.when(F.col("token") == "", constant).otherwise(F.ln((F.col(label) + 1) / F.lit(max(1, totals[label] + totals["words"]))))

    rows = [F.struct(F.lit(i).cast("long").alias("label_pos"), F.lit(label).alias("label"), weight(label).alias("weight")) for i, label in enumerate(LABELS, 1)]
    weights = counts.select("token", F.explode(F.array(*rows)).alias("w"))
    return weights.select(F.lit("sentiment").alias("model"), "w.label_pos", "w.label", "token", "w.weight")


def best_softness(scored: DataFrame, softnesses: tuple[float, ...] = (1.0, 0.7, 0.5, 0.35, 0.25, 0.18, 0.12, 0.08, 0.05)) -> float:
    """The factor for all weights under which the true labels of ``scored`` are likeliest.

    ``scored`` holds texts that the model has not learnt from, with their ``label`` and the
    struct ``_scores``. Words of a text depend on one another, so a model that adds up
    their weights is surer than it should be; smaller weights put that right.
    """

    def loss(factor: float) -> Column:
        powers = {label: F.pow(F.greatest(F.col(f"_scores.{label}"), F.lit(1e-300)), F.lit(factor)) for label in LABELS}
        own = F.coalesce(*[F.when(F.col("label") == label, p) for label, p in powers.items()])
        return exact_mean(F.least(-F.ln(own / sum(powers.values())), F.lit(1000.0)))

    losses = scored.agg(*[loss(s).alias(str(i)) for i, s in enumerate(softnesses)]).first()
    return min(zip(losses, softnesses))[1] if losses[0] is not None else 1.0
