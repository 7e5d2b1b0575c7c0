"""A hidden Markov language model: Baum-Welch training over partitions, exact likelihoods of whole texts.

Latent states emit word classes. Each of the most frequent words is a class of its own;
all others fall into hashed classes, in which a word has its share of the class's
counts. The number of hashed classes grows with the square root of the vocabulary, so that
states go on telling rare words apart while the model stays small. The counts of rare
words are joined to the texts instead of being sent to every task.

Every training step adds up, over all partitions, how often states follow each other
and emit each class. The first steps read one part of the training texts each, the
last ones read all. The forward recursion, scaled at every token, sums over all paths
of states and so gives a text's exact probability.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import isqrt, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.common import keep, slices, texts_of

STATES = 8
#: Words whose counts every task knows; the first OWN_CLASSES of them are classes of their own.
KNOWN_WORDS = 60_000
OWN_CLASSES = 12_000
#: So many times the square root of the number of distinct words is the number of hashed classes, LEAST_HASHED at least.
#: A billion words thus need some 250,000 classes, which the driver and every task can hold.
CLASSES_PER_ROOT = 8
LEAST_HASHED = 4_000
PARTS = 8
FULL_STEPS = 2
#: The token that ends every text; no word is empty.
END = b""
CELLS_AT_ONCE = 400_000
WORDS_AT_ONCE = 200_000


def tokens(text: str) -> list[bytes]:
    """Words, with A-Z in lower case, and the end."""
    return [*text.encode().lower().split(), END]


def count_tokens(docs: DataFrame) -> DataFrame:
    """(word, n) over all rows of ``docs``; tasks add up what they read before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in slices(batches):
            for text in texts_of(batch):
                found.update(tokens(text))
            if len(found) > WORDS_AT_ONCE:
                yield _counted(found)
                found.clear()
        yield _counted(found)

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(found: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])


def hashed_class(word: bytes, hashed: int) -> int:
    """The class of a word without one of its own, among ``hashed`` such classes."""
    return OWN_CLASSES + zlib.crc32(word) % hashed


@dataclass
class Vocabulary:
    """``counts`` holds the most frequent words in descending order; ``total`` and ``distinct`` cover all words."""

    counts: dict[bytes, int]
    total: int
    distinct: int
    class_counts: np.ndarray
    class_words: np.ndarray

    @property
    def hashed(self) -> int:
        return len(self.class_counts) - OWN_CLASSES

    def base(self, count: int) -> float:
        """log10 probability of a word by its count alone."""
        return log10((count + 0.5) / (self.total + 0.5 * (self.distinct + 1)))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Reads the totals, the known words and the hashed classes' sizes from a stored table (word, n)."""
    top = {bytes(r["word"]): r["n"] for r in counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).collect()}
    hashed = max(LEAST_HASHED, CLASSES_PER_ROOT * isqrt(counts.count()))
    sums = counts.groupBy((F.crc32("word") % hashed).alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    n, words = np.zeros(OWN_CLASSES + hashed), np.zeros(OWN_CLASSES + hashed)
    for row in sums:
        n[OWN_CLASSES + row["c"]], words[OWN_CLASSES + row["c"]] = row["n"], row["words"]
    total, distinct = int(n.sum()), int(words.sum())
    for i, (word, count) in enumerate(top.items()):
        if i < OWN_CLASSES:  # such a word leaves its hashed class
            n[hashed_class(word, hashed)] -= count
            words[hashed_class(word, hashed)] -= 1
            n[i], words[i] = count, 1
    return Vocabulary(top, total, distinct, n, words)


@dataclass
class HiddenMarkov:
    """Probabilities of the first state, of a state after another, and of each class in a state (classes first)."""

    first: np.ndarray
    moves: np.ndarray
    emit: np.ndarray

    def log10_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each sequence of classes, by the scaled forward recursion."""
        out = np.zeros(len(texts))
        for some, table, running in _side_by_side(texts):
            state = np.empty((len(some), len(self.first)))
            for t, n in enumerate(running):
                state = (state[:n] @ self.moves if t else self.first) * self.emit[table[t, :n]]
                scale = state.sum(1)
                state /= scale[:, None]
                out[some[:n]] += np.log10(scale)
        return out

    def expected(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected numbers of first states, of moves between states, and of classes emitted in each state."""
        states = len(self.first)
        first, moves, emitted = np.zeros(states), np.zeros((states, states)), np.zeros((len(self.emit), states))
        for some, table, running in _side_by_side(texts):
            emit = self.emit.astype(np.float32)
            forward, now = np.zeros((*table.shape, states), np.float32), self.moves.astype(np.float32)
            for t, n in enumerate(running):
                state = (forward[t - 1, :n] @ now if t else self.first.astype(np.float32)) * emit[table[t, :n]]
                forward[t, :n] = state / state.sum(1, keepdims=True)
            back = np.ones((len(some), states), np.float32)
            for t in range(len(running) - 1, 0, -1):
                n = running[t]
                ahead = emit[table[t, :n]] * back[:n]
                before = forward[t - 1, :n].copy()
                forward[t, :n] *= back[:n]
                back[:n] = ahead @ now.T
                weight = (before * back[:n]).sum(1, keepdims=True)
                moves += now * ((before / weight).T @ ahead)
                back[:n] /= weight
            forward[0] *= back
            used = np.arange(len(some)) < running[:, None]
            share, classes = forward[used], table[used]
            share /= share.sum(1, keepdims=True)
            first += (forward[0] / forward[0].sum(1, keepdims=True)).sum(0)
            for k in range(states):
                emitted[:, k] += np.bincount(classes, share[:, k], len(self.emit))
        return first, moves, emitted


def _side_by_side(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of texts of similar length: their numbers, a table (token, text) of classes, and how many texts have a token t."""
    lengths = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    while len(order):
        some = order[: max(1, CELLS_AT_ONCE // lengths[order[0]])]
        order = order[len(some) :]
        table = np.zeros((lengths[some[0]], len(some)), np.int32)
        for column, i in enumerate(some):
            table[: lengths[i], column] = texts[i]
        yield some, table, np.searchsorted(-lengths[some], -np.arange(len(table)), "left")


def beginning(words: Vocabulary, states: int = STATES, seed: int = 7) -> HiddenMarkov:
    """States that tend to last and that differ by chance in what they emit."""
    chance = np.random.default_rng(seed).uniform(0.5, 1.5, (len(words.class_counts), states))
    emit = (words.class_counts + 0.5)[:, None] * chance
    moves = np.full((states, states), 0.02 / max(states - 1, 1))
    np.fill_diagonal(moves, 0.98)
    return HiddenMarkov(np.full(states, 1 / states), moves / moves.sum(1, keepdims=True), emit / emit.sum(0))


def _improved(model: HiddenMarkov, sequences: DataFrame, words: Vocabulary) -> HiddenMarkov:
    """One Baum-Welch step. Counts are added up by Spark; the driver gets one row for each class."""
    states = len(model.first)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in slices(batches, 2048):
            found = model.expected([np.frombuffer(c, "<u4") for c in batch.column(0).to_pylist()])
            rows = np.vstack([found[0][None], found[1], found[2]])
            total = rows if total is None else total + rows
        if total is not None:
            seen = np.flatnonzero(total.sum(1))
            columns = [pa.array(seen), *(pa.array(total[seen, k]) for k in range(states))]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["row", *(f"s{k}" for k in range(states))]
    schema = ", ".join(["row long", *(f"{s} double" for s in names[1:])])
    sums = sequences.select("classes").mapInArrow(count, schema).groupBy("row").agg(*[F.sum(s).alias(s) for s in names[1:]])
    total = np.zeros((1 + states + len(words.class_counts), states))
    for row in sums.collect():
        total[row["row"]] = row[1:]
    share = (words.class_counts + 0.5) / (words.class_counts + 0.5).sum()
    first, moves, emit = total[0] + 1, total[1 : 1 + states] + 1, total[1 + states :] + 100 * share[:, None]
    return replace(model, first=first / first.sum(), moves=moves / moves.sum(1, keepdims=True), emit=emit / emit.sum(0))


def _encoded(docs: DataFrame, learn: Column, words: Vocabulary) -> DataFrame:
    """Every text as classes, with its sums over known words and the counts of its other words."""
    numbers = {w: i for i, w in enumerate(words.counts)}
    known, hashed = list(words.counts.items()), words.hashed
    classes = np.array([i if i < OWN_CLASSES else hashed_class(w, hashed) for i, (w, _) in enumerate(known)], np.int64)
    base = np.array([words.base(n) for _, n in known])
    inside = np.array([_share(words, c, n) for c, (_, n) in zip(classes, known)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in texts_of(batch):
                found = tokens(text)
                at = np.array([numbers.get(w, -1) for w in found])
                rare = [found[i] for i in np.flatnonzero(at < 0)]
                ids = np.empty(len(at), "<u4")
                ids[at >= 0], ids[at < 0] = classes[at[at >= 0]], [hashed_class(w, hashed) for w in rare]
                at = at[at >= 0]
                rows.append((ids.tobytes(), len(found), len(at), base[at].sum(), inside[at].sum(), rare))
            types = [pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), *columns], names)

    names = ["row", "doc_id", "part", "classes", "n_tokens", "n_known", "base", "inside", "rare"]
    schema = "row long, doc_id long, part int, classes binary, n_tokens long, n_known long, base double, inside double, rare array<binary>"
    part = F.when(learn, F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")).otherwise(F.lit(-1))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), part.alias("part"), "text")
    return rows.mapInArrow(encode, schema)


def _share(words: Vocabulary, class_: int, count: int) -> float:
    """log10 probability of a word within its class; a class keeps room for one unseen word."""
    if class_ < OWN_CLASSES:
        return 0.0
    return log10((count + 0.5) / (words.class_counts[class_] + 0.5 * (words.class_words[class_] + 1)))


def train(sequences: DataFrame, words: Vocabulary, states: int = STATES) -> HiddenMarkov:
    """Baum-Welch steps over each part of the training texts, then over all of them."""
    model = beginning(words, states)
    for part in [*range(PARTS), *[None] * FULL_STEPS]:
        rows = sequences.where("part >= 0") if part is None else sequences.where(F.col("part") == part)
        model = _improved(model, rows, words)
    return model


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Trains on the rows for which ``learn`` holds and scores every row.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (log10 probability by smoothed word counts) and score (by the hidden Markov model). A
    null text is empty and has the end as its only token. Repeated rows count each time.
    """
    docs = docs.select("doc_id", "text")
    counts = keep(count_tokens(docs.where(learn)), "word-counts")
    words = vocabulary(counts)
    sequences = keep(_encoded(docs, learn, words), "word-classes", "part")
    model = train(sequences, words)

    class_ = (F.crc32("word") % words.hashed).alias("class")
    sizes = [(i, float(words.class_counts[OWN_CLASSES + i] + 0.5 * (words.class_words[OWN_CLASSES + i] + 1))) for i in range(words.hashed)]
    sizes = F.broadcast(docs.sparkSession.createDataFrame(sizes, "class long, size double"))
    rare = sequences.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    count = F.coalesce("n", F.lit(0)) + 0.5
    all_ = words.total + 0.5 * (words.distinct + 1)
    rare = rare.select("row", F.col("n").isNotNull().cast("long").alias("known"), count.alias("count"), class_).join(sizes, "class")
    rare = rare.groupBy("row").agg(
        F.sum("known").alias("rare_known"),
        F.sum(F.log10(F.col("count") / all_)).alias("rare_base"),
        F.sum(F.log10(F.col("count") / F.col("size"))).alias("rare_inside"),
    )

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            found = model.log10_likelihoods([np.frombuffer(c, "<u4") for c in batch.column("classes").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found)], [*batch.schema.names[1:], "path"])

    plain = sequences.select("classes", "row", "doc_id", "n_tokens", "n_known", "base", "inside")
    scored = plain.mapInArrow(likelihood, "row long, doc_id long, n_tokens long, n_known long, base double, inside double, path double")
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("path") + F.col("inside") + F.coalesce("rare_inside", F.lit(0.0))).alias("score"),
    )
