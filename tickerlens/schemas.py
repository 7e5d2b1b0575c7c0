"""Declared schemas of the stage tables, in stored column order."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _schema(spec: str) -> T.StructType:
    """Build a StructType from ``"name type, name type, ..."`` (all nullable)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


RAW = _schema(
    "datetime timestamp, Ticker string, headline string, summary string, source string, "
    "url string, image string, category string, id bigint"
)

CLEAN = _schema(
    "Article_ID bigint, Ticker string, Published_At timestamp, Published_Date date, "
    "Published_Year int, Published_Month int, Published_Hour int, Source string, "
    "Headline string, Summary string, Article_URL string, Image_URL string, "
    "Category string, Processed_At timestamp"
)

SCORES = _schema(
    "Sentiment string, Confidence double, Positive_Score double, Negative_Score double, "
    "Neutral_Score double, Sentiment_Score double, Bullish_Bearish string, "
    "Sentiment_Model string, Scored_At timestamp"
)

SENTIMENT = T.StructType(CLEAN.fields + SCORES.fields)

TICKER_METRICS = _schema(
    "Ticker string, Articles_Analyzed bigint, Positive_Articles bigint, Neutral_Articles bigint, "
    "Negative_Articles bigint, Average_Sentiment_Score double, "
    "Average_Sentiment_Confidence double, Latest_Article_At timestamp"
)

TOPICS = _schema(
    "Ticker string, Primary_Topic string, Primary_Topic_Confidence double, "
    "Secondary_Topic string, Secondary_Topic_Confidence double"
)

INTELLIGENCE = _schema(
    "Ticker string, Articles_Analyzed bigint, Positive_Articles bigint, Neutral_Articles bigint, "
    "Negative_Articles bigint, Average_Sentiment_Score double, "
    "Average_Sentiment_Confidence double, Latest_Article_At timestamp, Primary_Topic string, "
    "Primary_Topic_Confidence double, Secondary_Topic string, Secondary_Topic_Confidence double, "
    "Positive_Percentage double, Negative_Percentage double, AI_Signal string, "
    "Risk_Level string, Signal_Reason string, Generated_At timestamp"
)

POSITIONS = _schema(
    "Ticker string, Current_Shares double, Average_Cost double, Current_Price double, "
    "Market_Value double, Remaining_Cost_Basis double, Unrealized_Profit double, "
    "Unrealized_Return_Pct double"
)

POSITION_VALUES = tuple(f.name for f in POSITIONS.fields[1:])

SIGNALS = T.StructType(
    INTELLIGENCE.fields
    + _schema(
        "Neutral_Percentage double, Overall_Sentiment string, Assistant_Risk_Level string, "
        "Assistant_Signal string, Evidence_Strength string"
    ).fields
    + POSITIONS.fields[1:]
    + _schema(
        "Currently_Owned string, Position_Status string, Personalized_Action string, "
        "Assistant_Reason string, Formatted_Unrealized_Profit string, "
        "Formatted_Unrealized_Return string, Assistant_Response string, "
        "Assistant_Generated_At timestamp"
    ).fields
)

# Landed per-ticker feed, one row per article per requested ticker per fetch.
FEED = _schema(
    "id bigint, datetime bigint, headline string, summary string, source string, url string, "
    "image string, category string, related string, Ticker string, Watch_Pos bigint, "
    "Item_Pos bigint, fetch_id bigint, run_date date, fetched_at timestamp"
)

# One article object inside a news API reply body.
API_ARTICLE = _schema(
    "id bigint, datetime bigint, headline string, summary string, source string, url string, "
    "image string, category string, related string"
)

STAGE_SCHEMAS = {
    "news_raw": RAW,
    "news_clean": CLEAN,
    "news_sentiment": SENTIMENT,
    "ticker_intelligence": INTELLIGENCE,
    "positions_load": POSITIONS,
    "portfolio_signals": SIGNALS,
}


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]

# Input tables, as landed or exported. Reading with these skips footer-based schema
# inference and fixes the types every job relies on.
INPUTS = {
    "watchlist": _schema(
        "Ticker string, Watch_Pos bigint, company_name string, sector string, exchange string, added_on date"
    ),
    "news_feed": FEED,
    "news_responses": _schema(
        "call_id bigint, Ticker string, date_from date, date_to date, requested_at timestamp, status int, body string"
    ),
    "positions": _schema(
        "line_id bigint, account_id bigint, Ticker string, Current_Shares string, Average_Cost string, "
        "Current_Price string, Market_Value string, Remaining_Cost_Basis string, Unrealized_Profit string, "
        "Unrealized_Return_Pct string, as_of_date date"
    ),
    "price_quotes": _schema(
        "quote_id bigint, Ticker string, quoted_at timestamp, received_at timestamp, Quote_Price double, "
        "Previous_Close double"
    ),
    "sentiment_lexicon": _schema("term string, polarity string, added_on date"),
    "topic_keywords": _schema("label_pos int, label string, keyword string"),
    "scorer_weights": _schema("model string, label_pos bigint, label string, token string, weight double"),
    "article_labels": _schema(
        "label_id bigint, id bigint, annotator_id bigint, sentiment string, labeled_at timestamp"
    ),
}
