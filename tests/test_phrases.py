"""Counting whole words and phrases with lists of any length."""

import re

from pyspark.sql import functions as F

from tickerlens.functions.text import count_whole_words

TEXT = "record profit growth on record profit, no-growth; record profit growth forecast cut"
TERMS = ["record profit", "record profit growth", "profit growth", "growth", "no-growth", "cut", "profit growth on record", "a b a"]


def counted(spark, text, terms):
    return spark.range(1).select(count_whole_words(F.lit(text), terms)).first()[0]


def test_long_lists_count_like_the_terms_that_occur(spark):
    expected = sum(len(re.findall(rf"(?<!\w)(?={re.escape(t)}(?!\w))", TEXT)) for t in TERMS)
    assert counted(spark, TEXT, TERMS) == expected == 3 + 2 + 2 + 3 + 1 + 1 + 1
    others = [f"phrase {i} of {i % 7}" for i in range(3000)]
    assert counted(spark, TEXT, TERMS + others) == expected
    assert counted(spark, "a b a b a", TERMS + others) == 2
