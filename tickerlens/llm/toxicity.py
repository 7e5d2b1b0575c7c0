"""Toxicity by a classifier chain: one linear model for each category, in a fixed order.

Each model sees the words of a document and the probabilities that the models before
it gave. While training, those probabilities come from models that have not seen the
document (out-of-fold), as they will when scoring.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.common import slices, texts_of

#: Labelled documents to learn from, at most.
TRAINING_DOCUMENTS = 6000
TERMS = 256
FOLDS = 4
LEAST_PROBABILITY = 0.3
#: A word counts as a whole and by its first bytes, for endings vary.
BEGINNINGS = (4, 5, 6)
SIGNS_TO_SPACE = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def terms(text: str) -> set[bytes]:
    """A text's distinct words and, marked with a star, their beginnings."""
    words = set(text.lower().encode().translate(SIGNS_TO_SPACE).split())
    return words.union(*({w[:n] + b"*" for w in words} for n in BEGINNINGS))


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -50, 50)))


def fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 8, decay: float = 0.3) -> np.ndarray:
    """Logistic regression weights by Newton steps; the last column of x is the constant."""
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], decay)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = logistic(x @ weights)
        bend = x.T @ (x * (p * (1 - p))[:, None]) + np.diag(penalty)
        weights = weights + np.linalg.solve(bend, x.T @ (y - p) - penalty * weights)
    return weights


@dataclass
class ToxicityChain:
    """``weights[i]`` belongs to category i: a weight for each term, each earlier category, and a constant."""

    categories: list[str]
    index: dict[bytes, int]
    weights: list[np.ndarray]

    def matrix(self, texts: list[str]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.index)))
        for row, text in enumerate(texts):
            x[row, [self.index[t] for t in self.index.keys() & terms(text)]] = 1
        return x

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """A column for each category, in the chain's order."""
        x, given = self.matrix(texts), np.zeros((len(texts), 0))
        for weights in self.weights:
            p = logistic(np.hstack([x, given, np.ones((len(texts), 1))]) @ weights)
            given = np.hstack([given, p[:, None]])
        return given


def fit_chain(categories: list[str], index: dict[bytes, int], x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> ToxicityChain:
    """Trains category after category; ``fold`` says which part of the rows each one belongs to."""
    given, weights = np.zeros((len(x), 0)), []
    for i in range(len(categories)):
        inputs = np.hstack([x, given, np.ones((len(x), 1))])
        weights.append(fit_linear(inputs, y[:, i]))
        unseen = np.zeros(len(x))
        for part in range(FOLDS):
            out = fold == part
            unseen[out] = logistic(inputs[out] @ fit_linear(inputs[~out], y[~out, i]))
        given = np.hstack([given, unseen[:, None]])
    return ToxicityChain(categories, index, weights)


def _picked(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.join(F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)), "doc_id")


def telling_terms(rows: DataFrame, most: int = TERMS) -> list[bytes]:
    """The terms that most set toxic documents apart, by a smoothed log ratio times their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            toxic, found = batch.column("toxic").to_pylist(), [sorted(terms(t)) for t in texts_of(batch)]
            labels = np.repeat(np.array(toxic, np.int64), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array([t for f in found for t in f], pa.binary()), pa.array(labels)], ["term", "toxic"])

    totals = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("n")).first()
    counts = rows.select("toxic", "text").mapInArrow(count, "term binary, toxic long").groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).where("toxic >= 3")
    clean = totals["n"] - totals["toxic"]
    ratio = F.log((F.col("toxic") + 0.5) / (totals["toxic"] + 1) / ((F.col("n") - F.col("toxic") + 0.5) / (clean + 1)))
    best = counts.withColumn("ratio", ratio).where("ratio > 1.5").orderBy(F.desc(F.col("ratio") * F.col("toxic")), "term").limit(most)
    return [bytes(r["term"]) for r in best.select("term").collect()]


def train(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], most: int = TRAINING_DOCUMENTS) -> ToxicityChain:
    """Learns the categories from at most ``most`` labelled documents, picked by a hash of their doc_id.

    ``categories`` gives, in the chain's order, what makes a labelled document belong to
    each; the conditions may use the columns of ``docs`` and ``toxic``. Only the terms
    that the picked documents have of TERMS telling ones come to the driver.
    """
    rows = _picked(docs, labels, most)
    wanted = F.array(*[F.coalesce(c.cast("int"), F.lit(0)) for c in categories.values()])
    rows = rows.select("toxic", "text", wanted.alias("wanted"), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)).alias("fold"))
    index = {term: i for i, term in enumerate(telling_terms(rows))}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[index[t] for t in index.keys() & terms(text)] for text in texts_of(batch)]
            columns = [batch.column("wanted"), batch.column("fold"), pa.array(found, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["wanted", "fold", "found"])

    taken = rows.mapInArrow(find, "wanted array<int>, fold long, found array<int>").collect()
    x = np.zeros((len(taken), len(index)))
    for i, row in enumerate(taken):
        x[i, row["found"]] = 1
    y = np.array([r["wanted"] for r in taken], float).reshape(-1, len(categories))
    return fit_chain(list(categories), index, x, y, np.array([r["fold"] for r in taken]))


def score(docs: DataFrame, model: ToxicityChain) -> DataFrame:
    """doc_id and the probability of each category, for every whole text; a null text is empty."""
    names = ["doc_id", *model.categories]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = model.probabilities(texts_of(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(np.ascontiguousarray(c)) for c in found.T)], names)

    schema = ", ".join(["doc_id long", *(f"`{c}` double" for c in model.categories)])
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(rate, schema)


def drop_toxic(docs: DataFrame, model: ToxicityChain, least: float = LEAST_PROBABILITY) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose last category is less likely than ``least``."""
    at = docs.columns.index("text")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = model.probabilities([t or "" for t in batch.column(at).to_pylist()])[:, -1]
            yield batch.filter(pa.array(found < least))

    return docs.mapInArrow(choose, docs.schema)
