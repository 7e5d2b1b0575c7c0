"""Hand-derived boundary cases for every signal, risk, band and position rule."""

import pytest
from pyspark.sql import functions as F

from tickerlens.functions import narrative, rules
from tickerlens.functions.numeric import parse_number, share_pct

# articles, positive, negative, mean score -> stage-4 signal, stage-4 risk, band, assistant risk,
# assistant signal, evidence
BOUNDARIES = [
    (100, 45, 10, 0.20, "Positive", "Low", "Strongly Positive", "Low", "Positive Watch", "Strong"),
    (9, 6, 1, 0.40, "Positive", "Low", "Strongly Positive", "Low", "Constructive", "Limited"),
    (10, 5, 3, 0.20, "Positive", "Medium", "Strongly Positive", "Medium", "Positive Watch", "Limited"),
    (50, 25, 23, 0.05, "Hold", "High", "Positive", "High", "Constructive", "Moderate"),
    (30, 6, 6, 0.05, "Hold", "Low", "Positive", "Low", "Hold / Monitor", "Moderate"),
    (29, 5, 5, 0.00, "Hold", "Low", "Neutral", "Low", "Hold / Monitor", "Limited"),
    (99, 10, 20, -0.05, "Hold", "Low", "Negative", "Low", "Hold / Monitor", "Moderate"),
    (40, 4, 8, -0.06, "Hold", "Low", "Negative", "Medium", "Watch Risk", "Moderate"),
    (40, 0, 10, -0.20, "Caution", "Low", "Strongly Negative", "High", "Caution", "Moderate"),
    (20, 9, 9, 0.00, "Hold", "High", "Neutral", "High", "Caution", "Limited"),
    (5, 0, 0, None, "Hold", "Low", "Strongly Negative", "Low", "Hold / Monitor", "Limited"),
]


def test_rule_boundaries(spark):
    df = spark.createDataFrame(
        [b[:4] for b in BOUNDARIES], "n bigint, p bigint, k bigint, s double"
    ).select("*", share_pct("p", "n").alias("pos"), share_pct("k", "n").alias("neg"))
    s, pos, neg, n = F.col("s"), F.col("pos"), F.col("neg"), F.col("n")
    got = df.select(
        rules.ticker_signal(s, pos),
        rules.ticker_risk(neg),
        rules.overall_sentiment(s),
        rules.assistant_risk(s, neg),
        rules.assistant_signal(s, pos, neg, n),
        rules.evidence_strength(n),
    ).collect()
    assert [tuple(r) for r in got] == [b[4:] for b in BOUNDARIES]


def test_shares_divide_before_multiplying(spark):
    row = spark.createDataFrame([(23, 160)], "k bigint, n bigint").select(share_pct("k", "n").alias("x")).first()
    assert row.x == 14.37


POSITIONS = [
    # shares, profit, return, owned, status, profit text, return text
    (12.5, 1234.5, 0.125, "Yes", "Unrealized Gain", "$1,234.50", "12.50%"),
    (3.0, -42.1, -0.05, "Yes", "Unrealized Loss", "-$42.10", "-5.00%"),
    (1.0, 0.0, 0.0, "Yes", "Break Even", "$0.00", "0.00%"),
    (1.0, None, None, "Yes", "Break Even", "$0.00", None),
    (-5.0, 10.0, 0.1, "No", "Not Owned", "$10.00", "10.00%"),
    (None, None, None, "No", "Not Owned", "$0.00", None),
]


def test_position_rules_and_formats(spark):
    df = spark.createDataFrame([p[:3] for p in POSITIONS], "sh double, pr double, rt double")
    owned = rules.ownership_flag(F.col("sh"))
    got = df.select(
        owned.alias("o"),
        rules.position_status(owned, F.col("pr")),
        narrative.format_profit(F.col("pr")),
        narrative.format_return(F.col("rt")),
    ).collect()
    assert [tuple(r) for r in got] == [p[3:] for p in POSITIONS]


ACTIONS = [
    ("No", "Constructive", 5.0, "RESEARCH_ENTRY"),
    ("No", "Positive Watch", None, "RESEARCH_ENTRY"),
    ("No", "Hold / Monitor", -1.0, "WATCHLIST"),
    ("No", "Caution", 1.0, "AVOID_ENTRY"),
    ("No", "Watch Risk", 1.0, "AVOID_ENTRY"),
    ("Yes", "Caution", -1.0, "HOLD_NO_AVERAGING"),
    ("Yes", "Caution", 0.0, "PROTECT_GAIN"),
    ("Yes", "Caution", None, "PROTECT_GAIN"),
    ("Yes", "Watch Risk", -0.5, "MONITOR_LOSS"),
    ("Yes", "Watch Risk", 2.0, "MONITOR_GAIN"),
    ("Yes", "Hold / Monitor", -3.0, "HOLD"),
    ("Yes", "Constructive", -3.0, "HOLD_MAY_AVERAGE"),
    ("Yes", "Positive Watch", 3.0, "HOLD_MAY_ADD"),
    ("Yes", "Something Else", 3.0, "MONITOR"),
]


def test_action_codes_and_texts(spark):
    df = spark.createDataFrame([a[:3] for a in ACTIONS], "o string, sig string, pr double")
    code = rules.action_code(F.col("o"), F.col("sig"), F.col("pr"))
    got = df.select(code.alias("c"), rules.action_text(code).alias("t")).collect()
    assert [r.c for r in got] == [a[3] for a in ACTIONS]
    assert all(r.t for r in got)


@pytest.mark.parametrize(
    "text,expected",
    [
        (" 2.0000 ", 2.0),
        ("1e3", 1000.0),
        ("-0.5", -0.5),
        (".5", 0.5),
        ("\t7\n", 7.0),
        ("N/A", None),
        ("", None),
        ("--", None),
        ("#VALUE!", None),
        ("1,234.50", None),
        ("NaN", None),
        ("Infinity", None),
        (None, None),
    ],
)
def test_parse_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_number("t").alias("x")).first().x
    assert got == expected


def test_response_is_null_when_an_owned_value_is_missing(spark):
    from tickerlens.operators.portfolio import build_signals

    intel = spark.createDataFrame(
        [("AAA", 10, 6, 2, 2, 0.25, 0.8, "topic x"), ("BBB", 10, 6, 2, 2, 0.25, 0.8, None)],
        "Ticker string, Articles_Analyzed bigint, Positive_Articles bigint, Neutral_Articles bigint, "
        "Negative_Articles bigint, Average_Sentiment_Score double, Average_Sentiment_Confidence double, "
        "Primary_Topic string",
    ).select(
        "*",
        F.lit(None).cast("timestamp").alias("Latest_Article_At"),
        F.lit(0.5).alias("Primary_Topic_Confidence"),
        F.lit("unclassified").alias("Secondary_Topic"),
        F.lit(0.0).alias("Secondary_Topic_Confidence"),
        share_pct("Positive_Articles", "Articles_Analyzed").alias("Positive_Percentage"),
        share_pct("Negative_Articles", "Articles_Analyzed").alias("Negative_Percentage"),
        F.lit("Positive").alias("AI_Signal"),
        F.lit("Low").alias("Risk_Level"),
        F.lit("r").alias("Signal_Reason"),
        F.lit(None).cast("timestamp").alias("Generated_At"),
    )
    positions = spark.createDataFrame(
        [("AAA", 1.0, None, 10.0, 10.0, 9.0, 1.0, 0.1)],
        "Ticker string, Current_Shares double, Average_Cost double, Current_Price double, Market_Value double, "
        "Remaining_Cost_Basis double, Unrealized_Profit double, Unrealized_Return_Pct double",
    )
    rows = {r.Ticker: r for r in build_signals(intel, positions).collect()}
    assert rows["AAA"].Currently_Owned == "Yes" and rows["AAA"].Assistant_Response is None
    assert rows["BBB"].Currently_Owned == "No"
    assert "unclassified" in rows["BBB"].Assistant_Response
