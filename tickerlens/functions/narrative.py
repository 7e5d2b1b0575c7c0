"""Formatted figures and generated explanations (concat: any null part makes the text null)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlens.config import UNCLASSIFIED
from tickerlens.functions.rules import action_text

NOT_ADVICE = (
    "This summary is generated from news sentiment and position data for information only "
    "and is not financial advice."
)


def _s(c: Column) -> Column:
    """Plain string cast: 50.0 prints as '50.0'."""
    return c.cast("string")


def format_profit(profit: Column) -> Column:
    """'-$1,234.50' for a loss, else '$1,234.50'; a null profit reads '$0.00'. Half to even."""
    return F.when(profit < 0, F.concat(F.lit("-$"), F.format_number(F.abs(profit), 2))).otherwise(
        F.concat(F.lit("$"), F.format_number(F.coalesce(profit, F.lit(0.0)), 2))
    )


def format_return(fraction: Column) -> Column:
    """A fraction as a percentage with 2 decimals: 0.125 gives '12.50%'; null stays null."""
    return F.concat(F.format_number(fraction * 100, 2), F.lit("%"))


def signal_reason(s: Column, pos: Column, topic: Column) -> Column:
    """One-line reason behind the stage-4 signal."""
    return F.concat(
        F.lit("Average sentiment score: "),
        _s(F.round(s, 3)),
        F.lit("; Positive news: "),
        _s(pos),
        F.lit("%; Main topic: "),
        F.coalesce(topic, F.lit(UNCLASSIFIED)),
    )


def assistant_reason(n: Column, pos: Column, neu: Column, neg: Column, s: Column, topic: Column) -> Column:
    """One-line reason behind the assistant signal; null when the score is null."""
    return F.concat(
        F.lit("Analyzed "),
        _s(n),
        F.lit(" articles. Positive: "),
        _s(pos),
        F.lit("%, neutral: "),
        _s(neu),
        F.lit("%, negative: "),
        _s(neg),
        F.lit("%. Average sentiment score: "),
        _s(F.round(s, 3)),
        F.lit(". Main news topic: "),
        F.coalesce(topic, F.lit(UNCLASSIFIED)),
        F.lit("."),
    )


def assistant_response(
    *,
    owned: Column,
    ticker: Column,
    shares: Column,
    cost: Column,
    price: Column,
    value: Column,
    profit_text: Column,
    return_text: Column,
    overall: Column,
    s: Column,
    n: Column,
    pos: Column,
    neg: Column,
    topic: Column,
    signal: Column,
    risk: Column,
    code: Column,
    confidence: Column,
) -> Column:
    """The full plain-language explanation, in an owned and a not-owned form.

    Values appear in a fixed order. Any null value (the topic aside, which reads
    'unclassified') makes the whole response null.
    """
    holding = F.concat(
        F.lit("Your position: "),
        F.format_number(shares, 4),
        F.lit(" of "),
        ticker,
        F.lit(", bought at $"),
        F.format_number(cost, 2),
        F.lit(" each, now trading at $"),
        F.format_number(price, 2),
        F.lit(". Total worth: $"),
        F.format_number(value, 2),
        F.lit("; gain or loss so far: "),
        profit_text,
        F.lit(" / "),
        return_text,
        F.lit(". "),
    )
    no_holding = F.concat(ticker, F.lit(" - not in your portfolio. "))
    body = F.concat(
        F.lit("News tone: "),
        F.lower(overall),
        F.lit(" ("),
        F.format_number(s * 100, 2),
        F.lit(" points of 100, from "),
        _s(n),
        F.lit(" stories, "),
        F.format_number(pos, 2),
        F.lit("% favourable, "),
        F.format_number(neg, 2),
        F.lit("% unfavourable). Most covered: "),
        F.coalesce(topic, F.lit(UNCLASSIFIED)),
        F.lit(". Reading: "),
        signal,
        F.lit("; risk level: "),
        F.lower(risk),
        F.lit(". What to do: "),
        action_text(code),
        F.lit(" The scorer was "),
        F.format_number(confidence * 100, 0),
        F.lit("% sure on average. "),
        F.lit(NOT_ADVICE),
    )
    return F.concat(F.when(owned == "Yes", holding).otherwise(no_holding), body)
