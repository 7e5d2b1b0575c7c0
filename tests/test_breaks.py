"""Cuts of sentiment histories against all possible cuts, and the segments of whole tables."""

import itertools
import math
import random

import numpy as np
import pytest

from tickerlens.plans import breaks, history


def total(articles, scores, starts, price):
    out = 0.0
    for a, b in zip(starts, [*starts[1:], len(scores)]):
        mean = sum(n * s for n, s in zip(articles[a:b], scores[a:b])) / sum(articles[a:b])
        out += price + sum(n * (s - mean) ** 2 for n, s in zip(articles[a:b], scores[a:b]))
    return out


@pytest.mark.parametrize("seed", range(12))
def test_cut_is_the_best_of_all(seed):
    pick = random.Random(seed)
    n = pick.randint(8, 22)
    articles = [pick.randint(1, 5) for _ in range(n)]
    level = [0.0, 0.7, -0.5, 0.0]
    scores = [level[i * 4 // n] * (seed % 4) + pick.gauss(0, 0.1) for i in range(n)] if seed else [0.25] * n
    cuts = [[0]]
    if n >= 10:
        for k in (1, 2, 3):
            cuts += [[0, *c] for c in itertools.combinations(range(5, n - 4), k) if all(b - a >= 5 for a, b in zip((0, *c), c))]
    price = 2 * math.log(n) * total(articles, scores, [0], 0.0) / n
    totals = [(total(articles, scores, c, price), c) for c in cuts]
    best = min(t for t, _ in totals)
    expected = min((len(c), c) for t, c in totals if t < best + 1e-9)[1]
    assert breaks.cut(np.array(articles, float), np.array(scores)) == expected


def test_segments_cover_each_history(spark, sf001):
    days = {}
    for r in history.ticker_daily_sentiment(spark, sf001).collect():
        days.setdefault(r.Ticker, []).append((r.Published_Date, r.Articles, r.Mean_Score))
    found = {}
    for r in sorted(breaks.sentiment_breaks(spark, sf001).collect(), key=lambda r: (r.Ticker, r.Segment_Start)):
        found.setdefault(r.Ticker, []).append(r)
    assert found.keys() == days.keys() and any(len(rows) > 1 for rows in found.values())
    for ticker, rows in found.items():
        own, before = sorted(days[ticker]), None
        for r in rows:
            part = [d for d in own if r.Segment_Start <= d[0] <= r.Segment_End]
            assert r.Articles == sum(n for _, n, _ in part) and (len(part) >= 5 or len(rows) == 1)
            assert r.Mean_Score == pytest.approx(sum(n * s for _, n, s in part) / r.Articles, abs=1e-9)
            assert r.Score_Change == (None if before is None else pytest.approx(r.Mean_Score - before))
            before = r.Mean_Score
        assert sum(r.Articles for r in rows) == sum(n for _, n, _ in own)
