"""Dates on which the tone of a ticker's news changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tickerlens.config import MEAN_SCALE
from tickerlens.plans.history import daily_scores
from tickerlens.plans.stages import news_sentiment

LEAST_DATES = 5
#: Totals that differ by less count as equal.
TIE = 1e-9
SEGMENTS = "Ticker string, Segment_Start date, Segment_End date, Articles bigint, Mean_Score double, Score_Change double"


def cut(articles: np.ndarray, scores: np.ndarray) -> list[int]:
    """Where the segments of a history start: the cut with the least spread within segments, at a price for each segment.

    ``articles`` and ``scores`` hold each date's number of articles and mean score. From the
    last date back, the best cut of the rest of the history is found for every start.
    """
    n = len(articles)
    if n < 2 * LEAST_DATES:
        return [0]
    centred = scores - np.average(scores, weights=articles)  # keeps the sums of squares small
    sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (articles, articles * centred, articles * centred**2)]

    def costs(start: int, ends: np.ndarray) -> np.ndarray:
        weight, first, second = (s[ends] - s[start] for s in sums)
        return np.maximum(second - first**2 / weight, 0.0)

    price = 2 * np.log(n) * costs(0, np.array([n]))[0] / n
    total, segments, after = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    total[n] = 0.0
    for start in range(n - LEAST_DATES, -1, -1):
        ends = np.arange(start + LEAST_DATES, n + 1)
        totals = costs(start, ends) + price + total[ends]
        ties = ends[totals < totals.min() + TIE]
        best = ties[np.lexsort((ties, segments[ties]))[0]]
        total[start], segments[start], after[start] = totals[best - ends[0]], segments[best] + 1, best
    starts = [0]
    while after[starts[-1]] < n:
        starts.append(int(after[starts[-1]]))
    return starts


def _segments(days: pd.DataFrame) -> pd.DataFrame:
    """The segments of one ticker, from one row for each date."""
    days = days.sort_values("d")
    articles, sums = days["n"].to_numpy(), [int(x) for x in days["fsum"]]
    starts = cut(articles.astype(float), np.array([round(s / n / MEAN_SCALE, 12) for s, n in zip(sums, articles)]))
    rows, before = [], None
    for start, end in zip(starts, [*starts[1:], len(days)]):
        n = int(articles[start:end].sum())
        mean = round(sum(sums[start:end]) / n / MEAN_SCALE, 12)
        rows.append((days["Ticker"].iloc[0], days["d"].iloc[start], days["d"].iloc[end - 1], n, mean, None if before is None else mean - before))
        before = mean
    return pd.DataFrame(rows, columns=[column.split()[0] for column in SEGMENTS.split(", ")])


def sentiment_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's history cut into periods of steady sentiment, with the change from one to the next.

    A task reads one row for each date of a ticker, however many articles it has.
    """
    daily = daily_scores(news_sentiment(spark, data_dir, days=None))
    return daily.select("Ticker", "d", "n", "fsum").groupBy("Ticker").applyInPandas(_segments, SEGMENTS)
