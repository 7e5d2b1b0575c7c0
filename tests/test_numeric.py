"""Means at a class's threshold, and strict reply bodies."""

import pytest

from tickerlens.functions.numeric import exact_mean
from tickerlens.sources.responses import decode_replies


@pytest.mark.parametrize("values, mean", [([1 / 3] * 3 + [0.0] * 2, 0.2), ([-5 / 6] * 6 + [0.0] * 19, -0.2)])
def test_mean_at_threshold_is_exact(spark, values, mean):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    assert df.agg(exact_mean("x")).first()[0] == mean


@pytest.mark.parametrize("tail, usable", [("", 1), ("  ", 1), (" trailing", 0), ("] x", 0), ("} x", 0), (",[]", 0)])
def test_text_after_the_array_is_refused(spark, tail, usable):
    rows = [(1, "ABC", 200, '[{"id": 1}]' + tail)]
    articles, quarantine = decode_replies(spark.createDataFrame(rows, "call_id long, Ticker string, status int, body string"))
    assert (articles.count(), quarantine.count()) == (usable, 1 - usable)
