"""Headline digests per ticker and the keyword topic scorer."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.config import (
    DIGEST_HEADLINES,
    DIGEST_SEPARATOR,
    TOPIC_TEXT_CHARS,
    UNCLASSIFIED,
)
from tickerlens.functions.text import count_whole_words


def headline_digest(articles: DataFrame, n: int = DIGEST_HEADLINES) -> DataFrame:
    """Per ticker: its ``n`` newest non-null headlines joined newest first by ' | '.

    Ranking is by Published_At, then Article_ID, both descending. The rank filter
    is a literal below Spark's window-group-limit threshold, so each map task
    keeps at most ``n`` rows per ticker before the shuffle and a hot ticker costs
    no more than any other. The following aggregation reuses the window's
    partitioning, so the digest needs a single shuffle.
    """
    w = Window.partitionBy("Ticker").orderBy(
        F.col("Headline").isNull(), F.col("Published_At").desc(), F.col("Article_ID").desc()
    )
    ranked = articles.select("Ticker", "Published_At", "Article_ID", "Headline").withColumn(
        "_rank", F.row_number().over(w)
    )
    top = ranked.where(F.col("_rank") <= n)
    kept = F.sort_array(F.collect_list(F.struct("_rank", "Headline")))
    return top.groupBy("Ticker").agg(
        F.array_join(F.transform(kept, lambda x: x["Headline"]), DIGEST_SEPARATOR).alias("Ticker_News_Text"),
        F.count("Headline").alias("Headlines_Used"),
        F.max("Published_At").alias("Latest_Article_At"),
    )


@dataclass(frozen=True)
class KeywordTopicScorer:
    """Keyword topic scorer: with ``h`` whole-word keyword hits a label scores h / (h + 1).

    ``labels`` holds ``(label_pos, label, keywords)`` in label order. The keywords are a
    small fixed table and are compiled into regular expressions.
    """

    labels: tuple[tuple[int, str, tuple[str, ...]], ...]
    text_chars: int = TOPIC_TEXT_CHARS

    @classmethod
    def from_table(cls, keywords: DataFrame) -> "KeywordTopicScorer":
        """Build from a (label_pos, label, keyword) table; keywords lower-cased, trimmed, repeats once."""
        by_label: dict[tuple[int, str], set[str]] = {}
        for r in keywords.select("label_pos", "label", F.lower(F.trim("keyword")).alias("keyword")).collect():
            by_label.setdefault((r.label_pos, r.label), set()).update({r.keyword} - {None, ""})
        return cls(tuple((pos, label, tuple(sorted(kw))) for (pos, label), kw in sorted(by_label.items())))

    def ranked(self, text: Column) -> Column:
        """array<struct<score, neg_pos, label>> sorted best first; ties to the lower label_pos."""
        lowered = F.lower(F.substring(F.coalesce(text, F.lit("")), 1, self.text_chars))
        entries = []
        for pos, label, kws in self.labels:
            h = count_whole_words(lowered, kws).cast("double")
            entries.append(
                F.struct((h / (h + F.lit(1.0))).alias("score"), F.lit(-pos).alias("neg_pos"), F.lit(label).alias("label"))
            )
        if not entries:
            return F.array().cast("array<struct<score:double,neg_pos:int,label:string>>")
        return F.sort_array(F.array(*entries), asc=False)

    def top_two(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add Primary/Secondary topic and confidence; a zero score reads 'unclassified', 0.0."""
        return top_two_from_ranked(df, self.ranked(F.col(text_col)))



def top_two_from_ranked(df: DataFrame, ranked: Column) -> DataFrame:
    """Primary/Secondary topic and confidence from a best-first array of (score, -label_pos, label)."""
    tmp = df.withColumn("_topics", ranked)

    def slot(i: int) -> tuple[Column, Column]:
        e = F.get(F.col("_topics"), i)
        hit = F.coalesce(e["score"] > 0, F.lit(False))
        return (
            F.when(hit, e["label"]).otherwise(F.lit(UNCLASSIFIED)),
            F.when(hit, e["score"]).otherwise(F.lit(0.0)),
        )

    (t1, c1), (t2, c2) = slot(0), slot(1)
    return tmp.select(
        *df.columns,
        t1.alias("Primary_Topic"),
        c1.alias("Primary_Topic_Confidence"),
        t2.alias("Secondary_Topic"),
        c2.alias("Secondary_Topic_Confidence"),
    )


def ticker_topics(digest: DataFrame, scorer: KeywordTopicScorer) -> DataFrame:
    return scorer.top_two(digest.select("Ticker", "Ticker_News_Text"), "Ticker_News_Text").drop("Ticker_News_Text")


_TOPIC_MODEL_CACHE: dict = {}


@dataclass(frozen=True)
class ModelTopicScorer:
    """Scores digests against the topic labels with a model loaded once per Python worker.

    ``loader`` returns a callable taking a list of texts and the label list and
    returning, per text, one score per label in label order (independent scores,
    as a multi-label zero-shot entailment classifier gives). Texts are cut to
    ``text_chars`` characters on the JVM side before they are sent.
    """

    loader: object
    labels: tuple[tuple[int, str], ...]
    name: str
    text_chars: int = TOPIC_TEXT_CHARS
    batch_size: int = 8

    def ranked(self, text: Column) -> Column:
        loader, name, batch_size = self.loader, self.name, self.batch_size
        label_names = [label for _, label in self.labels]

        @F.pandas_udf("array<double>")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = _TOPIC_MODEL_CACHE.get(name)
            if model is None:
                model = _TOPIC_MODEL_CACHE[name] = loader()
            for texts in batches:
                values = texts.fillna("").tolist()
                out = []
                for start in range(0, len(values), batch_size):
                    out.extend(list(map(float, s)) for s in model(values[start : start + batch_size], label_names))
                yield pd.Series(out)

        scores = score(F.substring(F.coalesce(text, F.lit("")), 1, self.text_chars))
        entries = [
            F.struct(
                F.get(scores, i).alias("score"), F.lit(-pos).alias("neg_pos"), F.lit(label).alias("label")
            )
            for i, (pos, label) in enumerate(self.labels)
        ]
        return F.sort_array(F.array(*entries), asc=False)

    def top_two(self, df: DataFrame, text_col: str, key: str = "Ticker") -> DataFrame:
        return top_two_from_ranked(df, self.ranked(F.col(text_col)))
