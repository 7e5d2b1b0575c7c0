"""Pluggable article sentiment scorers.

A scorer turns a text Column into a struct of three class probabilities
``(positive, negative, neutral)``. Two backends exist:

* ``LexiconScorer`` - counts whole-word lexicon hits with built-in
  expressions, so scoring stays inside the JVM and whole-stage code generation.
* ``ModelScorer``   - wraps a user-supplied model loader in an iterator pandas UDF;
  the model is loaded once per Python worker and fed Arrow batches.

``apply_scores`` derives the stored columns (label, confidence, score, stance)
from either backend's probabilities in the same way.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.config import LEXICON_SCORER_NAME, parse_as_of
from tickerlens.functions.rules import market_stance
from tickerlens.functions.text import count_whole_words, sentiment_text, words_of

CLASS_SCORES = T.StructType(
    [
        T.StructField("positive", T.DoubleType()),
        T.StructField("negative", T.DoubleType()),
        T.StructField("neutral", T.DoubleType()),
    ]
)
LABELS = ("positive", "negative", "neutral")


@dataclass(frozen=True)
class LexiconScorer:
    """Whole-word lexicon scorer.

    With ``p`` positive and ``n`` negative hits in the lower-cased text, the class
    weights are ``1 + 4p``, ``1 + 4n`` and ``2 + 4 * min(p, n)``, each divided by
    their sum. A term listed under both polarities counts for both.

    The lexicon is a small fixed table and becomes part of the expressions.
    """

    positive: tuple[str, ...]
    negative: tuple[str, ...]
    name: str = LEXICON_SCORER_NAME

    @classmethod
    def from_table(cls, lexicon: DataFrame, name: str = LEXICON_SCORER_NAME):
        """Build from a (term, polarity) table; terms are lower-cased and trimmed, repeats once."""
        terms = lexicon.select(F.lower(F.trim("term")).alias("term"), F.lower(F.trim("polarity")).alias("polarity"))
        rows = terms.where(F.col("term") != "").collect()
        return cls(*(tuple(sorted({r.term for r in rows if r.polarity == p})) for p in ("positive", "negative")), name)

    def hit_counts(self, text: Column, words: Column | None = None) -> tuple[Column, Column]:
        lowered = F.lower(text)
        return count_whole_words(lowered, self.positive, words), count_whole_words(lowered, self.negative, words)

    def class_scores(self, text: Column) -> Column:
        p, n = self.hit_counts(text)
        return weights_to_scores(p, n)

    def score_frame(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a ``_scores`` struct column; words are cut and hits are counted once per row."""
        p, n = self.hit_counts(F.col(text_col), F.col("_words"))
        counted = df.withColumn("_words", words_of(F.lower(text_col))).withColumns({"_p": p, "_n": n})
        return counted.withColumn("_scores", weights_to_scores(F.col("_p"), F.col("_n"))).drop("_words", "_p", "_n")


def weights_to_scores(p: Column, n: Column) -> Column:
    pw = F.lit(1.0) + F.lit(4.0) * p
    nw = F.lit(1.0) + F.lit(4.0) * n
    uw = F.lit(2.0) + F.lit(4.0) * F.least(p, n)
    total = pw + nw + uw
    return F.struct((pw / total).alias("positive"), (nw / total).alias("negative"), (uw / total).alias("neutral"))


def predictions_to_scores(prediction: Iterable[dict]) -> dict:
    """Class probabilities from a model's ``[{label, score}, ...]`` output.

    Labels are lower-cased; a class the model does not report scores 0.
    """
    scores = {label: 0.0 for label in LABELS}
    for item in prediction:
        label = str(item["label"]).lower()
        if label in scores:
            scores[label] = float(item["score"])
    return scores


def scorer_version(scorer) -> str:
    """A hash of a scorer's settings, such as its word lists; a model counts by its name."""
    settings = [(f.name, getattr(scorer, f.name)) for f in fields(scorer)]
    return hashlib.sha256(repr([s for s in settings if not callable(s[1])]).encode()).hexdigest()


_MODEL_CACHE: dict[str, Callable] = {}


@dataclass(frozen=True)
class ModelScorer:
    """Scores text with a model loaded on each Python worker.

    ``loader`` returns a callable taking a list of texts and returning, per text,
    a list of ``{"label", "score"}`` records (the shape of text-classification
    pipelines called with ``top_k=None``). It is called once per worker process
    and cached under ``name``. Texts are sent in batches of ``batch_size``; the
    callable is expected to truncate to the model's input length.
    """

    loader: Callable[[], Callable[[list[str]], list[list[dict]]]]
    name: str
    batch_size: int = 16

    def class_scores(self, text: Column) -> Column:
        loader, name, batch_size = self.loader, self.name, self.batch_size

        @F.pandas_udf(CLASS_SCORES)
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = _MODEL_CACHE.get(name)
            if model is None:
                model = _MODEL_CACHE[name] = loader()
            for texts in batches:
                values = texts.fillna("").tolist()
                out = []
                for start in range(0, len(values), batch_size):
                    out.extend(predictions_to_scores(p) for p in model(values[start : start + batch_size]))
                yield pd.DataFrame(out, columns=list(LABELS))

        return score(text)

    def score_frame(self, df: DataFrame, text_col: str) -> DataFrame:
        return df.withColumn("_scores", self.class_scores(F.col(text_col)))


def apply_scores(df: DataFrame, scores_col: str = "_scores") -> DataFrame:
    """Derive label, confidence, the three scores and net score from a scores struct.

    The label is the arg-max; on a tie the earlier of positive, negative, neutral wins.
    A null struct (an unscored row) leaves every derived column null.
    """
    s = F.col(scores_col)
    pos, neg, neu = s["positive"], s["negative"], s["neutral"]
    best = F.greatest(pos, neg, neu)
    label = F.when(s.isNull(), F.lit(None)).when(pos == best, "positive").when(neg == best, "negative").otherwise(
        "neutral"
    )
    return df.select(
        *[c for c in df.columns if c != scores_col],
        label.alias("Sentiment"),
        best.alias("Confidence"),
        pos.alias("Positive_Score"),
        neg.alias("Negative_Score"),
        neu.alias("Neutral_Score"),
        (pos - neg).alias("Sentiment_Score"),
    )


def score_articles(clean: DataFrame, scorer, as_of: str | _dt.datetime | None = None) -> DataFrame:
    """Stage 3: the clean columns plus scores, stance, scorer name and scoring time."""
    text = "_text"
    with_text = clean.withColumn(text, sentiment_text("Headline", "Summary"))
    framed = scorer.score_frame(with_text, text)
    scored = apply_scores(framed.drop(text))
    return scored.select(
        *clean.columns,
        "Sentiment",
        "Confidence",
        "Positive_Score",
        "Negative_Score",
        "Neutral_Score",
        "Sentiment_Score",
        market_stance(F.col("Sentiment")).alias("Bullish_Bearish"),
        F.lit(scorer.name).alias("Sentiment_Model"),
        F.lit(parse_as_of(as_of)).alias("Scored_At"),
    )


def attach_precomputed_scores(
    clean: DataFrame, scores: DataFrame, model_name: str, as_of: str | _dt.datetime | None = None
) -> DataFrame:
    """Stage 3 from scores computed elsewhere: a left join on Article_ID, unscored articles kept with nulls.

    ``scores`` holds Article_ID and a positive, negative and neutral probability
    (one row per article). Labels and stance are derived exactly as for inline
    scoring; an unscored article has null scores and a Neutral stance.
    """
    probs = scores.select(
        "Article_ID", F.struct(F.col("positive"), F.col("negative"), F.col("neutral")).alias("_scores")
    )
    scored = apply_scores(clean.join(probs, "Article_ID", "left"))
    return scored.select(
        *clean.columns,
        "Sentiment",
        "Confidence",
        "Positive_Score",
        "Negative_Score",
        "Neutral_Score",
        "Sentiment_Score",
        market_stance(F.col("Sentiment")).alias("Bullish_Bearish"),
        F.lit(model_name).alias("Sentiment_Model"),
        F.lit(parse_as_of(as_of)).alias("Scored_At"),
    )
