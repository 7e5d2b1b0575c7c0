"""Quality rules: a text stays if it is whole by simple counts and reads more like trusted texts than like the corpus.

Words and pairs of neighbouring words are hashed into a fixed number of buckets. Two
multinomials over the buckets are counted, one over the trusted documents and one over
the whole corpus. A document's score is the mean logarithm of the ratio of the two over
all its words and pairs, so long and short texts compare. All of it runs in Spark's own
expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words and pairs are counted in so many buckets. The driver reads one row for each.
BUCKETS = 1 << 14
#: Added to every bucket's count in the trusted documents, so that none is impossible.
SMOOTHING = 10.0
#: Documents with a lower score go.
LEAST_SCORE = -0.075
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
#: Ids of trusted documents go to every task up to so many; more are joined by shuffling.
BROADCAST_IDS = 4_000_000

SPACE = r"[\x20\x09-\x0D]"


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more, given the hashes of all windows in order.

    Equal windows are neighbours once sorted, and the words they cover are counted from left to right.
    """
    placed = F.sort_array(F.transform(windows, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
    # A column of its own would be sorted for every document; here only texts with a repeat get so far.
    pairs = F.zip_with(placed, F.slice(F.concat(placed, F.array(F.lit(None))), 2, F.size(windows)), lambda x, y: F.when(x["key"] == y["key"], F.array(x["at"], y["at"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    none = F.struct(F.lit(0).alias("until"), F.lit(0).alias("covered"))

    def cover(seen: Column, at: Column) -> Column:
        until = at + WINDOW_WORDS
        return F.struct(until.alias("until"), (seen["covered"] + until - F.greatest(at, seen["until"])).alias("covered"))

    covered = F.aggregate(starts, none, cover, lambda seen: seen["covered"])
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the words of each text and the counts that the rules read."""
    text, word = F.coalesce("text", F.lit("")), F.col("words")
    windows = F.transform(F.sequence(F.lit(1), F.size(word) - WINDOW_WORDS + 1), lambda i: F.xxhash64(F.slice(word, i, WINDOW_WORDS)))
    no_windows = F.array().cast("array<bigint>")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumn("words", words(F.col("text"))).select(
        "*", F.when(F.size(word) >= WINDOW_WORDS, windows).otherwise(no_windows).alias("windows"), lines.alias("lines")
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("windows")),
    }
    return counted.select("*", *[c.cast("long").alias(name) for name, c in counts.items()]).drop("windows", "lines")


def _buckets(word: Column) -> Column:
    """The bucket of every word and of every word with the next one."""
    pairs = F.zip_with(word, F.slice(word, F.lit(2), F.size(word)), lambda w, after: F.xxhash64(w, F.coalesce(after, F.lit(""))))
    return F.transform(F.concat(F.transform(word, lambda w: F.xxhash64(w)), pairs), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket, the logarithm of its share in trusted documents over its share in all ``docs``.

    ``trusted`` (doc_id) names the trusted documents. Without any, all ratios are 0.
    """
    ids = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().withColumn("trusted", F.lit(1))
    ids = F.broadcast(ids) if trusted.count() <= BROADCAST_IDS else ids.hint("shuffle_hash")
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(ids, "doc_id", "left")
    found = known.select("trusted", F.explode(_buckets(words(F.col("text")))).alias("bucket"))
    counts = found.groupBy("bucket").agg(F.count("trusted").alias("target"), F.count("*").alias("raw")).collect()
    target, raw = ({r["bucket"]: r[name] for r in counts} for name in ("target", "raw"))
    if not sum(target.values()):
        return [0.0] * BUCKETS
    times = sum(raw.values()) / sum(target.values())  # smoothing has the same share in both multinomials
    ratios = ((target.get(b, 0) + SMOOTHING) * times / (raw.get(b, 0) + SMOOTHING * times) for b in range(BUCKETS))
    return [round(math.log(ratio), 9) for ratio in ratios]


def likeness(word: Column, ratios: list[float]) -> Column:
    """The mean log ratio over a text's words and pairs; 0 without words."""
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")  # made once, as it is constant
    total = F.aggregate(_buckets(word), F.lit(0.0), lambda sum_, b: sum_ + F.get(table, b))
    return F.when(F.size(word) > 0, total / (2 * F.size(word))).otherwise(0.0)


def judge(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Every document's counts, its ``score``, and whether it is ``kept``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    score and kept, one row per row of ``docs``. Texts of fewer than LEAST_WORDS words and
    texts with over MOST_REPEATED_PERCENT of their words in repeated windows fail before
    their score counts; a null text has no words. Every document is held against the same
    ``least_score``. Repeated rows of ``docs`` each count in the corpus. Other columns aren't read.
    """
    ratios = log_ratios(docs, trusted)
    counted = with_counts(docs.select(docs["doc_id"], docs["text"]))
    repeats = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    scored = counted.select("*", ((F.col("n_words") < LEAST_WORDS) | repeats).alias("base_failed"), likeness(F.col("words"), ratios).alias("score"))
    return scored.drop("text", "words").withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
