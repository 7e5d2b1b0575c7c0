"""Classification rules as ``when`` chains: the first true branch wins, a null test is false.

``s`` is the unrounded mean sentiment score, ``pos``/``neu``/``neg`` the label shares
after rounding to two places, ``n`` the number of articles analysed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score and share thresholds of the signal rules.
STRONG_SCORE = 0.20
MILD_SCORE = 0.05
MAJORITY_SHARE = 45.0
ELEVATED_SHARE = 30.0
MIN_ARTICLES_FOR_WATCH = 10
STRONG_EVIDENCE = 100
MODERATE_EVIDENCE = 30

POSITIVE_SIGNALS = ("Constructive", "Positive Watch")


def market_stance(sentiment: Column) -> Column:
    """Article stance: positive is Bullish, negative Bearish, anything else Neutral."""
    return (
        F.when(sentiment == "positive", "Bullish")
        .when(sentiment == "negative", "Bearish")
        .otherwise("Neutral")
    )


def ticker_signal(s: Column, pos: Column) -> Column:
    """Stage-4 AI_Signal."""
    return (
        F.when((s >= STRONG_SCORE) & (pos >= MAJORITY_SHARE), "Positive")
        .when(s <= -STRONG_SCORE, "Caution")
        .otherwise("Hold")
    )


def ticker_risk(neg: Column) -> Column:
    """Stage-4 Risk_Level."""
    return F.when(neg >= MAJORITY_SHARE, "High").when(neg >= ELEVATED_SHARE, "Medium").otherwise("Low")


def overall_sentiment(s: Column) -> Column:
    """Five-band Overall_Sentiment; a null score falls through to Strongly Negative."""
    return (
        F.when(s >= STRONG_SCORE, "Strongly Positive")
        .when(s >= MILD_SCORE, "Positive")
        .when(s > -MILD_SCORE, "Neutral")
        .when(s > -STRONG_SCORE, "Negative")
        .otherwise("Strongly Negative")
    )


def assistant_risk(s: Column, neg: Column) -> Column:
    """Assistant_Risk_Level from score and negative share."""
    return (
        F.when((neg >= MAJORITY_SHARE) | (s <= -STRONG_SCORE), "High")
        .when((neg >= ELEVATED_SHARE) | (s < -MILD_SCORE), "Medium")
        .otherwise("Low")
    )


def assistant_signal(s: Column, pos: Column, neg: Column, n: Column) -> Column:
    """Assistant_Signal; Constructive is tested before Caution on purpose."""
    return (
        F.when((s >= STRONG_SCORE) & (pos >= MAJORITY_SHARE) & (n >= MIN_ARTICLES_FOR_WATCH), "Positive Watch")
        .when((s >= MILD_SCORE) & (pos > neg), "Constructive")
        .when((s <= -STRONG_SCORE) | (neg >= MAJORITY_SHARE), "Caution")
        .when(s < -MILD_SCORE, "Watch Risk")
        .otherwise("Hold / Monitor")
    )


def evidence_strength(n: Column) -> Column:
    """Evidence_Strength from article volume."""
    return F.when(n >= STRONG_EVIDENCE, "Strong").when(n >= MODERATE_EVIDENCE, "Moderate").otherwise("Limited")


def ownership_flag(shares: Column) -> Column:
    """Currently_Owned: Yes for a long position; short, zero or missing is No."""
    return F.when(F.coalesce(shares, F.lit(0.0)) > 0, "Yes").otherwise("No")


def position_status(owned: Column, profit: Column) -> Column:
    """Position_Status; a null or zero profit on an owned position is Break Even."""
    return (
        F.when(owned != "Yes", "Not Owned")
        .when(profit > 0, "Unrealized Gain")
        .when(profit < 0, "Unrealized Loss")
        .otherwise("Break Even")
    )


def action_code(owned: Column, signal: Column, profit: Column) -> Column:
    """Advice decision from holding, signal and profit; a null profit is not a loss."""
    loss = F.coalesce(profit < 0, F.lit(False))
    positive = signal.isin(*POSITIVE_SIGNALS)
    not_owned = (
        F.when(positive, "RESEARCH_ENTRY").when(signal == "Hold / Monitor", "WATCHLIST").otherwise("AVOID_ENTRY")
    )
    owned_code = (
        F.when(signal == "Caution", F.when(loss, "HOLD_NO_AVERAGING").otherwise("PROTECT_GAIN"))
        .when(signal == "Watch Risk", F.when(loss, "MONITOR_LOSS").otherwise("MONITOR_GAIN"))
        .when(signal == "Hold / Monitor", "HOLD")
        .when(positive, F.when(loss, "HOLD_MAY_AVERAGE").otherwise("HOLD_MAY_ADD"))
        .otherwise("MONITOR")
    )
    return F.when(owned == "Yes", owned_code).otherwise(not_owned)


# Advice text for each action code, in our own words.
ACTION_TEXT = {
    "RESEARCH_ENTRY": (
        "News flow is favourable. Before opening a position, check the valuation and how it "
        "would fit the diversification of the portfolio."
    ),
    "WATCHLIST": "News flow is neutral. Keep the ticker on the watchlist; there is no reason to act yet.",
    "AVOID_ENTRY": "News flow is unfavourable. Stay out until the coverage improves.",
    "HOLD_NO_AVERAGING": (
        "Keep the position under review and avoid buying more to average down while the news stays negative."
    ),
    "PROTECT_GAIN": (
        "Avoid adding to the position; consider whether to secure part of any gain while the news is negative."
    ),
    "MONITOR_LOSS": "Follow the position closely and avoid buying more to average down while risk builds.",
    "MONITOR_GAIN": "Risk in the news is building; avoid adding to the position for now.",
    "HOLD": "Nothing in the news calls for action; keep holding and review as usual.",
    "HOLD_MAY_AVERAGE": (
        "Keep holding; if adding to average down, do so gradually and within the portfolio's risk limits."
    ),
    "HOLD_MAY_ADD": "Keep holding; adding is reasonable as long as the position stays within its planned allocation.",
    "MONITOR": "Keep monitoring the position.",
}


def action_text(code: Column) -> Column:
    """The advice sentence for an action code."""
    pairs = []
    for key, text in ACTION_TEXT.items():
        pairs.extend([F.lit(key), F.lit(text)])
    return F.create_map(*pairs)[code]
