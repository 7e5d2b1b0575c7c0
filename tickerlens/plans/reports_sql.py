"""DuckDB SQL stating the report results for the default run, used to test the report jobs."""

from __future__ import annotations

from tickerlens.plans.stages_sql import (
    CLEAN_CTE,
    LEXICON_CTE,
    SIGNALS_CHAIN,
    intelligence_chain,
    mean_sql,
    raw_cte,
    round_sql,
    scored_ctes,
    sentiment_chain,
    share_sql,
)

_SENT = f"WITH {sentiment_chain()}\n"
_SENT_ALL = f"WITH {sentiment_chain(windowed=False)}\n"
_SIG = f"WITH {SIGNALS_CHAIN}\n"


def _round_even(expr: str, places: int) -> str:
    return f"CAST(round_even(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), {places}) AS DOUBLE)"


SENTIMENT_DISTRIBUTION_SQL = (
    _SENT
    + """SELECT Sentiment, count(*) AS Article_Count FROM sentiment WHERE Sentiment IS NOT NULL
GROUP BY Sentiment ORDER BY Article_Count DESC, Sentiment"""
)

SENTIMENT_OVERALL_MEANS_SQL = (
    _SENT
    + f"""SELECT count(Sentiment) AS Scored_Articles, {_round_even(mean_sql('Confidence'), 4)} AS Mean_Confidence,
       {_round_even(mean_sql('Sentiment_Score'), 4)} AS Mean_Sentiment_Score
FROM sentiment"""
)

SENTIMENT_LABEL_SUMMARY_SQL = (
    _SENT
    + f"""SELECT Sentiment, Bullish_Bearish, count(*) AS Article_Count,
       {round_sql(mean_sql('Confidence'), 4)} AS Average_Confidence,
       {round_sql(mean_sql('Sentiment_Score'), 4)} AS Average_Sentiment_Score
FROM sentiment GROUP BY Sentiment, Bullish_Bearish
ORDER BY Article_Count DESC, Sentiment, Bullish_Bearish"""
)

TICKER_SENTIMENT_SUMMARY_SQL = (
    _SENT
    + f"""SELECT Ticker, count(*) AS Articles_Analyzed,
       count(*) FILTER (WHERE Sentiment = 'positive') AS Positive_Articles,
       count(*) FILTER (WHERE Sentiment = 'neutral') AS Neutral_Articles,
       count(*) FILTER (WHERE Sentiment = 'negative') AS Negative_Articles,
       {round_sql(mean_sql('Sentiment_Score'), 4)} AS Average_Sentiment_Score,
       {round_sql(mean_sql('Confidence'), 4)} AS Average_Confidence
FROM sentiment GROUP BY Ticker ORDER BY Average_Sentiment_Score DESC, Ticker"""
)

_GUARD_TEXT = "trim(concat_ws('. ', coalesce(Headline, ''), coalesce(Summary, '')), ' ')"

SCORE_SENTIMENT_GUARDED_SQL = f"""WITH {raw_cte()},
{CLEAN_CTE},
{LEXICON_CTE},
texts AS (SELECT Article_ID, {_GUARD_TEXT} AS full_text, substring({_GUARD_TEXT}, 1, 2000) AS cut FROM clean),
{scored_ctes('texts', 'cut')}
SELECT Article_ID,
       CASE WHEN regexp_full_match(full_text, '[\\s\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{1C}}-\\x{{1F}}\\x{{85}}\\v]*') THEN 'neutral'
            WHEN Positive_Score = greatest(Positive_Score, Negative_Score, Neutral_Score) THEN 'positive'
            WHEN Negative_Score = greatest(Positive_Score, Negative_Score, Neutral_Score) THEN 'negative'
            ELSE 'neutral' END AS Sentiment,
       CASE WHEN regexp_full_match(full_text, '[\\s\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{1C}}-\\x{{1F}}\\x{{85}}\\v]*') THEN CAST(0 AS DOUBLE)
            ELSE greatest(Positive_Score, Negative_Score, Neutral_Score) END AS Confidence,
       CASE WHEN regexp_full_match(full_text, '[\\s\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{1C}}-\\x{{1F}}\\x{{85}}\\v]*') THEN CAST(0 AS DOUBLE)
            ELSE Positive_Score - Negative_Score END AS Sentiment_Score
FROM probs"""

TICKER_ASSISTANT_RULES_SQL = (
    _SIG
    + """SELECT Ticker, Positive_Percentage, Neutral_Percentage, Negative_Percentage, Overall_Sentiment,
       Assistant_Risk_Level, Assistant_Signal, Evidence_Strength, Assistant_Reason
FROM signals"""
)

PERSONALIZED_ACTION_SQL = (
    _SIG + "SELECT Ticker, Currently_Owned, Position_Status, Assistant_Signal, Action_Code FROM acted"
)

OWNERSHIP_COUNTS_SQL = (
    _SIG
    + "SELECT count(*) AS Signal_Rows, count(*) FILTER (WHERE Currently_Owned = 'Yes') AS Owned_Rows FROM signals"
)

INTELLIGENCE_LEADERBOARD_SQL = (
    f"WITH {intelligence_chain()}\n"
    + """SELECT Ticker, Articles_Analyzed, Positive_Percentage, Negative_Percentage, Average_Sentiment_Score,
       Primary_Topic, Secondary_Topic, Risk_Level, AI_Signal, Signal_Reason
FROM intelligence ORDER BY Average_Sentiment_Score DESC NULLS LAST, Ticker"""
)

PORTFOLIO_REPORT_SQL = (
    _SIG
    + """SELECT Ticker, Currently_Owned, Current_Shares, Average_Cost, Current_Price, Market_Value, Unrealized_Profit,
       Unrealized_Return_Pct, Formatted_Unrealized_Profit, Formatted_Unrealized_Return, Overall_Sentiment,
       Assistant_Signal, Assistant_Risk_Level, Average_Sentiment_Confidence, Assistant_Response
FROM signals ORDER BY Average_Sentiment_Score DESC NULLS LAST, Ticker"""
)

ASSISTANT_RESPONSE_TEXT_SQL = _SIG + "SELECT Ticker, Currently_Owned, Assistant_Response FROM signals"

_SELECTED = "selected AS (SELECT DISTINCT trim(upper(Ticker), ' ') AS Ticker FROM watchlist WHERE Ticker IS NOT NULL)"

TICKER_SNAPSHOT_SQL = (
    f"WITH {SIGNALS_CHAIN},\n{_SELECTED}\n"
    + """SELECT Ticker, Assistant_Signal, Assistant_Risk_Level, Overall_Sentiment, Average_Sentiment_Confidence,
       Assistant_Response, Positive_Percentage, Negative_Percentage, Primary_Topic
FROM signals WHERE Ticker IN (SELECT Ticker FROM selected)"""
)

TICKER_DRILLTHROUGH_SQL = (
    f"WITH {SIGNALS_CHAIN},\n{_SELECTED}\n"
    + """SELECT a.Article_ID, a.Ticker, a.Published_At, a.Headline, a.Source, a.Sentiment, a.Sentiment_Score,
       a.Confidence, s.Assistant_Signal
FROM sentiment a JOIN signals s ON a.Ticker = s.Ticker
WHERE s.Ticker IN (SELECT Ticker FROM selected)"""
)


def _single(c: str, alias: str) -> str:
    return f"CASE WHEN count({c}) = count(*) AND min({c}) = max({c}) THEN min({c}) END AS {alias}"


SELECTED_VALUE_MEASURES_SQL = (
    f"WITH {SIGNALS_CHAIN},\n{_SELECTED}\nSELECT "
    + ", ".join(
        _single(c, a)
        for c, a in [
            ("Current_Shares", "Shares"),
            ("Average_Cost", "Average_Cost"),
            ("Current_Price", "Current_Price"),
            ("Market_Value", "Market_Value"),
            ("Unrealized_Profit", "Unrealized_Profit"),
            ("Unrealized_Return_Pct", "Unrealized_Return"),
        ]
    )
    + "\nFROM signals WHERE Ticker IN (SELECT Ticker FROM selected)"
)

SENTIMENT_LABEL_AGREEMENT_SQL = (
    _SENT_ALL
    + """, lab AS (
  SELECT id, annotator_id, lower(trim(sentiment, ' ')) AS label FROM article_labels
  QUALIFY row_number() OVER (PARTITION BY id, annotator_id ORDER BY labeled_at DESC, label_id DESC) = 1
), valid AS (SELECT * FROM lab WHERE label IN ('positive', 'negative', 'neutral')),
votes AS (SELECT id, label, count(*) AS v FROM valid GROUP BY id, label),
best AS (
  SELECT id, label AS Human_Label FROM votes
  QUALIFY count(*) OVER (PARTITION BY id, v) = 1 AND v = max(v) OVER (PARTITION BY id)
), pairs AS (
  SELECT b.Human_Label, s.Sentiment AS Scorer_Label, count(*) AS Articles
  FROM best b JOIN sentiment s ON s.Article_ID = b.id GROUP BY b.Human_Label, s.Sentiment
)
SELECT *, CAST(sum(CASE WHEN Human_Label = Scorer_Label THEN Articles ELSE 0 END) OVER () AS DOUBLE)
            / sum(Articles) OVER () AS Accuracy
FROM pairs"""
)

STAGE_ROW_COUNTS_SQL = (
    _SIG
    + """SELECT 'news_raw' AS Stage, (SELECT count(*) FROM raw) AS Row_Count
UNION ALL SELECT 'news_clean', (SELECT count(*) FROM clean)
UNION ALL SELECT 'news_sentiment', (SELECT count(*) FROM sentiment)
UNION ALL SELECT 'ticker_intelligence', (SELECT count(*) FROM intelligence)
UNION ALL SELECT 'positions_load', (SELECT count(*) FROM positions_load)
UNION ALL SELECT 'portfolio_signals', (SELECT count(*) FROM signals)
UNION ALL SELECT 'owned_signals', (SELECT count(*) FROM signals WHERE Currently_Owned = 'Yes')"""
)


def _shares(n: str = "Articles") -> str:
    return (
        f"{share_sql(chr(40) + 'count(*) FILTER (WHERE Sentiment = ' + chr(39) + 'positive' + chr(39) + ')' + chr(41), n)}"
        f" AS Positive_Share, "
        f"{share_sql(chr(40) + 'count(*) FILTER (WHERE Sentiment = ' + chr(39) + 'negative' + chr(39) + ')' + chr(41), n)}"
        f" AS Negative_Share"
    )


SECTOR_SENTIMENT_ROLLUP_SQL = (
    _SENT
    + f""", joined AS (SELECT s.*, w.sector FROM sentiment s JOIN watchlist w ON s.Ticker = w.Ticker)
SELECT CASE WHEN grouping(sector) = 0 THEN 'sector' ELSE 'all' END AS Level, sector, count(*) AS Articles,
       count(DISTINCT Ticker) AS Tickers, {mean_sql('Sentiment_Score')} AS Mean_Score,
       {_shares('count(*)')}
FROM joined GROUP BY ROLLUP (sector)"""
)

SOURCE_SENTIMENT_SUMMARY_SQL = (
    _SENT
    + f"""SELECT Source, count(*) AS Articles, count(DISTINCT Ticker) AS Tickers, {mean_sql('Sentiment_Score')} AS Mean_Score,
       {_shares('count(*)')}
FROM sentiment GROUP BY Source ORDER BY Articles DESC, Source"""
)

TOPIC_SENTIMENT_SUMMARY_SQL = (
    f"WITH {intelligence_chain()}\n"
    + f""", per_topic AS (
  SELECT Primary_Topic, count(*) AS Tickers, sum(Articles_Analyzed) AS Articles,
         {mean_sql('Primary_Topic_Confidence')} AS Mean_Topic_Confidence
  FROM intelligence GROUP BY Primary_Topic
), scores AS (
  SELECT i.Primary_Topic, {mean_sql('s.Sentiment_Score')} AS Mean_Score
  FROM sentiment s JOIN intelligence i ON s.Ticker = i.Ticker GROUP BY i.Primary_Topic
)
SELECT p.Primary_Topic, p.Tickers, CAST(p.Articles AS BIGINT) AS Articles, s.Mean_Score, p.Mean_Topic_Confidence
FROM per_topic p LEFT JOIN scores s ON p.Primary_Topic = s.Primary_Topic"""
)

PUBLICATION_HOUR_PROFILE_SQL = (
    _SENT_ALL
    + f""", agg AS (
  SELECT CAST(isodow(Published_Date) AS INTEGER) AS Weekday, Published_Hour, count(*) AS Articles,
         {mean_sql('Sentiment_Score')} AS Mean_Score
  FROM sentiment GROUP BY 1, 2
)
SELECT *, CAST(Articles * 100 AS DOUBLE) / sum(Articles) OVER () AS Share FROM agg"""
)

SENTIMENT_SCORE_QUANTILES_SOURCE_SQL = _SENT_ALL + "SELECT Ticker, Sentiment_Score FROM sentiment"

