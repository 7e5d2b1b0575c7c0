"""Positions, quotes and stage 5: intelligence joined to holdings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.config import parse_as_of
from tickerlens.functions.narrative import assistant_reason, assistant_response, format_profit, format_return
from tickerlens.functions.numeric import parse_number, share_pct
from tickerlens.functions.rules import (
    action_code,
    action_text,
    assistant_risk,
    assistant_signal,
    evidence_strength,
    overall_sentiment,
    ownership_flag,
    position_status,
)
from tickerlens.functions.text import normalize_ticker
from tickerlens.operators.dedup import last_per_key

VALUE_COLUMNS = schemas.POSITION_VALUES


def normalize_positions(positions: DataFrame) -> DataFrame:
    """Ticker normalised and the seven value columns read as doubles, with line and account."""
    return positions.select(
        "line_id",
        "account_id",
        normalize_ticker("Ticker").alias("Ticker"),
        *[parse_number(c).alias(c) for c in VALUE_COLUMNS],
    )


def keep_largest_lot(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``: the most shares (null lowest), ties to the smaller line_id."""
    order = [F.col("Current_Shares"), F.negative(F.col("line_id"))]
    keep = ["line_id", *VALUE_COLUMNS]
    return last_per_key(df, keys, order, keep=keep)


def load_positions(positions: DataFrame) -> DataFrame:
    """One position per normalised ticker across every account; lots are not summed."""
    kept = keep_largest_lot(normalize_positions(positions), ["Ticker"])
    return kept.select(*schemas.names(schemas.POSITIONS))


def assistant_rules(intelligence: DataFrame) -> DataFrame:
    """Add neutral share and the four assistant rules plus the reason line, in one projection."""
    n = F.col("Articles_Analyzed")
    s, pos, neg = F.col("Average_Sentiment_Score"), F.col("Positive_Percentage"), F.col("Negative_Percentage")
    neu = share_pct("Neutral_Articles", n)
    return intelligence.select(
        "*",
        neu.alias("Neutral_Percentage"),
        overall_sentiment(s).alias("Overall_Sentiment"),
        assistant_risk(s, neg).alias("Assistant_Risk_Level"),
        assistant_signal(s, pos, neg, n).alias("Assistant_Signal"),
        evidence_strength(n).alias("Evidence_Strength"),
        assistant_reason(n, pos, neu, neg, s, F.col("Primary_Topic")).alias("Assistant_Reason"),
    )


def with_actions(df: DataFrame) -> DataFrame:
    """Add ownership flag, position status and action code from shares, profit and signal, in one projection."""
    owned = ownership_flag(F.col("Current_Shares"))
    profit = F.col("Unrealized_Profit")
    return df.select(
        "*",
        owned.alias("Currently_Owned"),
        position_status(owned, profit).alias("Position_Status"),
        action_code(owned, F.col("Assistant_Signal"), profit).alias("Action_Code"),
    )


def build_signals(
    intelligence: DataFrame, positions: DataFrame, as_of: str | _dt.datetime | None = None
) -> DataFrame:
    """Stage 5: one row per intelligence ticker with its position, advice and explanation.

    Holdings without news are absent (left join from intelligence). Both sides are
    keyed by Ticker, one row each.
    """
    rules = assistant_rules(intelligence)
    joined = with_actions(rules.join(positions, "Ticker", "left"))
    profit_text = format_profit(F.col("Unrealized_Profit"))
    return_text = format_return(F.col("Unrealized_Return_Pct"))
    response = assistant_response(
        owned=F.col("Currently_Owned"),
        ticker=F.col("Ticker"),
        shares=F.col("Current_Shares"),
        cost=F.col("Average_Cost"),
        price=F.col("Current_Price"),
        value=F.col("Market_Value"),
        profit_text=profit_text,
        return_text=return_text,
        overall=F.col("Overall_Sentiment"),
        s=F.col("Average_Sentiment_Score"),
        n=F.col("Articles_Analyzed"),
        pos=F.col("Positive_Percentage"),
        neg=F.col("Negative_Percentage"),
        topic=F.col("Primary_Topic"),
        signal=F.col("Assistant_Signal"),
        risk=F.col("Assistant_Risk_Level"),
        code=F.col("Action_Code"),
        confidence=F.col("Average_Sentiment_Confidence"),
    )
    extra = {
        "Personalized_Action": action_text(F.col("Action_Code")),
        "Formatted_Unrealized_Profit": profit_text,
        "Formatted_Unrealized_Return": return_text,
        "Assistant_Response": response,
        "Assistant_Generated_At": F.lit(parse_as_of(as_of)),
    }
    return joined.select(*[extra[c].alias(c) if c in extra else F.col(c) for c in schemas.names(schemas.SIGNALS)])


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Latest quote per normalised ticker by quoted_at, then received_at, then quote_id."""
    rows = quotes.select(
        normalize_ticker("Ticker").alias("Ticker"),
        "Quote_Price",
        "Previous_Close",
        "quoted_at",
        "received_at",
        "quote_id",
    ).where(F.col("Ticker").isNotNull() & F.col("Quote_Price").isNotNull())
    latest = last_per_key(
        rows, ["Ticker"], ["quoted_at", "received_at", "quote_id"], keep=["Quote_Price", "Previous_Close", "quoted_at", "quote_id"]
    )
    change = F.col("Quote_Price") - F.col("Previous_Close")
    prev = F.col("Previous_Close")
    return latest.select(
        "Ticker",
        "Quote_Price",
        "Previous_Close",
        "quoted_at",
        "quote_id",
        change.alias("Day_Change"),
        F.when(prev != 0, F.try_divide(change, prev) * 100).alias("Day_Change_Pct"),
    )
