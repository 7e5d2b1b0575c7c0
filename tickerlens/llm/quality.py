"""Document quality from line labels: a linear-chain conditional random field over a document's lines.

Every line is labelled good or bad by its own and its neighbours' features. The
probabilities of the labels (forward-backward marginals), weighted by the lines'
lengths, make the document's score. Training takes a document's label for all its lines.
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
TRAINING_DOCUMENTS = 3000
TRAINING_STEPS = 100
CELLS_AT_ONCE = 200_000
LEAST_SCORE = 0.3

NOT_UPPER = bytes(b for b in range(256) if chr(b) not in string.ascii_uppercase)
NOT_DIGIT = bytes(b for b in range(256) if chr(b) not in string.digits)
NOT_SIGN = bytes(b for b in range(256) if chr(b) not in string.punctuation.replace(".", "").replace(",", ""))
OWN_FEATURES = 9


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line, one row each, and the lines' lengths."""
    rows, sizes, seen = [], [], set()
    for line in text.encode().split(b"\n"):
        words, size = line.split(), len(line)
        count, distinct = len(words), len(set(words))
        bytes_ = max(size, 1)
        rows.append(
            (
                np.log1p(size),
                np.log1p(count),
                size / max(count, 1) / 10,
                distinct / max(count, 1),
                len(line.translate(None, NOT_UPPER)) / bytes_,
                len(line.translate(None, NOT_DIGIT)) / bytes_,
                len(line.translate(None, NOT_SIGN)) / bytes_,
                float(size > 0 and line in seen),
                float(size == 0),
            )
        )
        seen.add(line)
        sizes.append(size + 1)
    return np.array(rows), np.array(sizes, float)


def with_neighbours(own: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after it, and a constant."""
    edge = np.zeros((1, OWN_FEATURES))
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), np.ones((len(own), 1))])


def marginals(good: list[np.ndarray], stay: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Probability that each line is good, and the expected label pairs of all chains, each divided by its length.

    ``good`` has the log potential of the label good for every line of every chain (bad: 0)
    and ``stay[a, b]`` that of label b after a. Chains of similar length run side by side,
    few at a time where they are long.
    """
    lengths = np.array([len(g) for g in good])
    order, out, pairs = np.argsort(-lengths, kind="stable"), [np.empty(0)] * len(good), np.zeros((2, 2))
    while len(order):
        some = order[: max(1, CELLS_AT_ONCE // lengths[order[0]])]
        order = order[len(some) :]
        both, own = _side_by_side([good[i] for i in some], lengths[some], np.exp(stay - stay.max()))
        pairs += own
        for column, i in enumerate(some):
            out[i] = both[: lengths[i], column]
    return out, pairs


def _side_by_side(good: list[np.ndarray], lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward-backward recursion over chains in descending order of length."""
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # chains longer than t
    score = np.zeros((lengths[0], len(good)))
    for column, g in enumerate(good):
        score[: len(g), column] = g
    p = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
    emit, pairs = np.stack([1 - p + 1e-22, p], 2), np.zeros((2, 2))
    forward, back = np.zeros(emit.shape), np.ones(emit.shape)
    for t, n in enumerate(running):
        forward[t, :n] = emit[t, :n] * (forward[t - 1, :n] @ moves if t else 1.0)
        forward[t, :n] /= forward[t, :n].sum(1, keepdims=True)
    for t in range(len(running) - 2, -1, -1):
        n = running[t + 1]
        ahead = emit[t + 1, :n] * back[t + 1, :n]
        back[t, :n] = ahead @ moves.T
        weight = 1 / (lengths[:n] * (forward[t, :n] * back[t, :n]).sum(1))
        pairs += moves * ((forward[t, :n] * weight[:, None]).T @ ahead)
        back[t, :n] /= back[t, :n].sum(1, keepdims=True)
    both = forward * back
    return both[:, :, 1] / np.maximum(both.sum(2), 1e-300), pairs


@dataclass
class LineField:
    """Trained weights: features are standardised by ``mean`` and ``scale`` before ``weights`` apply."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    stay: np.ndarray

    def line_scores(self, features: list[np.ndarray]) -> list[np.ndarray]:
        stacked = ((np.vstack(features) - self.mean) / self.scale) @ self.weights
        return np.split(stacked, np.cumsum([len(f) for f in features])[:-1])

    def document_scores(self, texts: list[str]) -> list[float]:
        """Mean probability of good over a document's lines, weighted by their lengths."""
        if not texts:
            return []
        features, sizes = zip(*map(line_features, texts))
        good, _ = marginals(self.line_scores([with_neighbours(f) for f in features]), self.stay)
        return [float(np.clip(g @ s / s.sum(), 0, 1)) for g, s in zip(good, sizes)]


def fit(features: list[np.ndarray], labels: np.ndarray, steps: int = TRAINING_STEPS, decay: float = 1e-4) -> LineField:
    """Maximises the likelihood of the labels, each document weighing the same, by gradient steps (Adam)."""
    width = 3 * OWN_FEATURES + 1
    if not features:
        return LineField(np.zeros(width), np.ones(width), np.zeros(width), np.zeros((2, 2)))
    lengths = np.array([len(f) for f in features])
    stacked = np.vstack(features)
    mean, scale = stacked.mean(0), stacked.std(0) + 1e-3
    mean[-1], scale[-1] = 0, 1
    stacked = (stacked - mean) / scale
    wanted, weight = np.repeat(labels, lengths), np.repeat(1 / lengths, lengths)
    moves = np.zeros((2, 2))
    for label in (0, 1):
        moves[label, label] = ((lengths - 1) / lengths)[labels == label].sum()
    parameters, first, second = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, steps + 1):
        weights, stay = parameters[:width], parameters[width:].reshape(2, 2)
        good, pairs = marginals(np.split(stacked @ weights, np.cumsum(lengths)[:-1]), stay)
        slope = np.concatenate([((wanted - np.concatenate(good)) * weight) @ stacked, (moves - pairs).ravel()])
        slope = slope / len(labels) - decay * parameters
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        parameters = parameters + 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LineField(mean, scale, parameters[:width], parameters[width:].reshape(2, 2))


def held_out(doc_id: Column, remainder: int, parts: int = 5) -> Column:
    """Whether a document belongs to the part of all documents that models don't learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == remainder, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, most: int = TRAINING_DOCUMENTS) -> LineField:
    """Learns ``quality`` from at most ``most`` labelled documents, picked by a hash of their doc_id.

    The features are computed where the documents are; only those of the picked
    documents come to the driver.
    """
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    if learn_from is not None:
        known = known.where(learn_from)
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [line_features(t)[0].astype("<f4").tobytes() for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.int32()), pa.array(found, pa.binary())], ["quality", "features"])

    taken = rows.mapInArrow(features, "quality int, features binary").collect()
    own = [np.frombuffer(r["features"], "<f4").reshape(-1, OWN_FEATURES).astype(float) for r in taken]
    return fit([with_neighbours(f) for f in own], np.array([r["quality"] for r in taken]))


def score(docs: DataFrame, model: LineField) -> DataFrame:
    """(doc_id, score) of every whole text; a null text counts as one empty line."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array(model.document_scores(texts_of(batch)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "score"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(rate, "doc_id long, score double")


def keep_good(docs: DataFrame, model: LineField, least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``least``."""
    at = docs.columns.index("text")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.document_scores([t or "" for t in batch.column(at).to_pylist()])
            yield batch.filter(pa.array([s >= least for s in scores], pa.bool_()))

    return docs.mapInArrow(choose, docs.schema)
