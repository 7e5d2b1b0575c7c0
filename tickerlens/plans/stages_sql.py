"""DuckDB SQL stating the stage tables for the default run, used to test the stage jobs.

The SQL reads the input tables as views named after them. Whole-word counting is
stated by splitting the lower-cased text on characters that are not letters,
digits or underscores and counting tokens found in the term list, which equals
the expression scorer's count for single-word terms (every shipped term is one).
Rounding goes through the shortest decimal text of the double, as Spark's round does.
"""

from __future__ import annotations

AS_OF_SQL = "TIMESTAMP '2025-12-31 23:59:59'"
# Epoch seconds of 2025-12-24 00:00 and 2026-01-01 00:00 UTC: the default 7-day lookback.
WINDOW_LO, WINDOW_HI = 1766534400, 1767225600

WS_CLASS = "[ \\t\\n\\v\\f\\r]"
NON_WORD_SPLIT = "[^\\p{L}\\p{N}_]+"


def round_sql(expr: str, places: int) -> str:
    """Half-up rounding of a double through its shortest decimal text."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), {places}) AS DOUBLE)"


def share_sql(part: str, whole: str) -> str:
    return round_sql(f"(CAST({part} AS DOUBLE) / CAST({whole} AS DOUBLE) * 100)", 2)


def mean_sql(expr: str) -> str:
    """Mean by compensated summation, to 12 places."""
    return f"round(fsum({expr}) / count({expr}), 12)"


def fmt_sql(expr: str, places: int) -> str:
    """Thousands commas and ``places`` decimals, half to even."""
    return f"format('{{:,.{places}f}}', {expr})"


def normalize_sql(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '{WS_CLASS}+', ' ', 'g'), ' ')"


def raw_cte(windowed: bool = True) -> str:
    where = f"WHERE datetime IS NULL OR (datetime >= {WINDOW_LO} AND datetime < {WINDOW_HI})" if windowed else ""
    return f"""raw AS (
  SELECT make_timestamp(datetime * 1000000) AS datetime, Ticker, headline, summary, source, url, image,
         category, id
  FROM news_feed
  {where}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date, Watch_Pos, Item_Pos, fetch_id) = 1
)"""


CLEAN_CTE = f"""clean AS (
  SELECT id AS Article_ID, trim(upper(Ticker), ' ') AS Ticker, datetime AS Published_At,
         CAST(datetime AS DATE) AS Published_Date, CAST(year(datetime) AS INTEGER) AS Published_Year,
         CAST(month(datetime) AS INTEGER) AS Published_Month, CAST(hour(datetime) AS INTEGER) AS Published_Hour,
         trim(source, ' ') AS Source, {normalize_sql('headline')} AS Headline,
         {normalize_sql('summary')} AS Summary, url AS Article_URL, image AS Image_URL,
         category AS Category, {AS_OF_SQL} AS Processed_At
  FROM raw
  WHERE id IS NOT NULL AND Ticker IS NOT NULL AND headline IS NOT NULL AND datetime IS NOT NULL
)"""

LEXICON_CTE = """lex AS (
  SELECT coalesce(list(DISTINCT t) FILTER (WHERE p = 'positive'), []) AS pos_terms,
         coalesce(list(DISTINCT t) FILTER (WHERE p = 'negative'), []) AS neg_terms
  FROM (SELECT lower(trim(term, ' ')) AS t, lower(trim(polarity, ' ')) AS p FROM sentiment_lexicon)
  WHERE t <> ''
)"""


def scored_ctes(source: str = "clean", text: str | None = None) -> str:
    """CTEs ``tok``, ``counted`` and ``probs`` adding class probabilities to ``source`` rows."""
    text = text or "trim(concat_ws('. ', coalesce(Headline, ''), coalesce(Summary, '')), ' ')"
    return f"""tok AS (
  SELECT s.*, regexp_split_to_array(lower({text}), '{NON_WORD_SPLIT}') AS toks FROM {source} s
), counted AS (
  SELECT tok.* EXCLUDE (toks),
         CAST(len(list_filter(toks, lambda x: list_contains(lex.pos_terms, x))) AS DOUBLE) AS p,
         CAST(len(list_filter(toks, lambda x: list_contains(lex.neg_terms, x))) AS DOUBLE) AS n
  FROM tok, lex
), weighted AS (
  SELECT counted.*, CAST(1 AS DOUBLE) + CAST(4 AS DOUBLE) * p AS pw, CAST(1 AS DOUBLE) + CAST(4 AS DOUBLE) * n AS nw,
         CAST(2 AS DOUBLE) + CAST(4 AS DOUBLE) * least(p, n) AS uw
  FROM counted
), probs AS (
  SELECT weighted.* EXCLUDE (p, n, pw, nw, uw), pw / (pw + nw + uw) AS Positive_Score,
         nw / (pw + nw + uw) AS Negative_Score, uw / (pw + nw + uw) AS Neutral_Score
  FROM weighted
)"""


LABEL_SQL = """CASE WHEN Positive_Score = greatest(Positive_Score, Negative_Score, Neutral_Score) THEN 'positive'
            WHEN Negative_Score = greatest(Positive_Score, Negative_Score, Neutral_Score) THEN 'negative'
            ELSE 'neutral' END"""

SENTIMENT_CTE = f"""sentiment AS (
  SELECT Article_ID, Ticker, Published_At, Published_Date, Published_Year, Published_Month, Published_Hour,
         Source, Headline, Summary, Article_URL, Image_URL, Category, Processed_At,
         {LABEL_SQL} AS Sentiment,
         greatest(Positive_Score, Negative_Score, Neutral_Score) AS Confidence,
         Positive_Score, Negative_Score, Neutral_Score, Positive_Score - Negative_Score AS Sentiment_Score,
         CASE {LABEL_SQL} WHEN 'positive' THEN 'Bullish' WHEN 'negative' THEN 'Bearish' ELSE 'Neutral' END
           AS Bullish_Bearish,
         'lexicon-wordcount-v1' AS Sentiment_Model, {AS_OF_SQL} AS Scored_At
  FROM probs
)"""


def sentiment_chain(windowed: bool = True) -> str:
    """CTEs raw, clean, lex, scoring steps and sentiment."""
    return ",\n".join([raw_cte(windowed), CLEAN_CTE, LEXICON_CTE, scored_ctes(), SENTIMENT_CTE])


METRICS_CTE = f"""metrics AS (
  SELECT Ticker, count(*) AS Articles_Analyzed,
         count(*) FILTER (WHERE Sentiment = 'positive') AS Positive_Articles,
         count(*) FILTER (WHERE Sentiment = 'neutral') AS Neutral_Articles,
         count(*) FILTER (WHERE Sentiment = 'negative') AS Negative_Articles,
         {mean_sql('Sentiment_Score')} AS Average_Sentiment_Score,
         {mean_sql('Confidence')} AS Average_Sentiment_Confidence,
         max(Published_At) AS Latest_Article_At
  FROM sentiment GROUP BY Ticker
)"""

DIGEST_CTE = """ranked AS (
  SELECT Ticker, Headline, Published_At,
         row_number() OVER (PARTITION BY Ticker ORDER BY Headline IS NULL, Published_At DESC, Article_ID DESC) AS rk
  FROM clean
), digest AS (
  SELECT Ticker, coalesce(string_agg(Headline, ' | ' ORDER BY rk), '') AS Ticker_News_Text,
         count(Headline) AS Headlines_Used, max(Published_At) AS Latest_Article_At
  FROM ranked WHERE rk <= 20 GROUP BY Ticker
)"""

TOPICS_CTE = f"""kw AS (
  SELECT label_pos, label, list(DISTINCT k) FILTER (WHERE k <> '') AS kws
  FROM (SELECT label_pos, label, lower(trim(keyword, ' ')) AS k FROM topic_keywords)
  GROUP BY label_pos, label
), dtok AS (
  SELECT Ticker, regexp_split_to_array(lower(substring(Ticker_News_Text, 1, 3000)), '{NON_WORD_SPLIT}') AS toks
  FROM digest
), lscore AS (
  SELECT d.Ticker, k.label_pos, k.label,
         CAST(len(list_filter(d.toks, lambda x: list_contains(coalesce(k.kws, []), x))) AS DOUBLE) AS h
  FROM dtok d CROSS JOIN kw k
), lrank AS (
  SELECT *, h / (h + 1) AS score,
         row_number() OVER (PARTITION BY Ticker ORDER BY h / (h + 1) DESC, label_pos) AS rk
  FROM lscore
), topics AS (
  SELECT Ticker,
         coalesce(max(CASE WHEN rk = 1 AND score > 0 THEN label END), 'unclassified') AS Primary_Topic,
         coalesce(max(CASE WHEN rk = 1 AND score > 0 THEN score END), CAST(0 AS DOUBLE)) AS Primary_Topic_Confidence,
         coalesce(max(CASE WHEN rk = 2 AND score > 0 THEN label END), 'unclassified') AS Secondary_Topic,
         coalesce(max(CASE WHEN rk = 2 AND score > 0 THEN score END), CAST(0 AS DOUBLE)) AS Secondary_Topic_Confidence
  FROM lrank GROUP BY Ticker
)"""

INTEL_CTE = f"""intel AS (
  SELECT m.Ticker, Articles_Analyzed, Positive_Articles, Neutral_Articles, Negative_Articles,
         Average_Sentiment_Score, Average_Sentiment_Confidence, m.Latest_Article_At,
         Primary_Topic, Primary_Topic_Confidence, Secondary_Topic, Secondary_Topic_Confidence,
         {share_sql('Positive_Articles', 'Articles_Analyzed')} AS Positive_Percentage,
         {share_sql('Negative_Articles', 'Articles_Analyzed')} AS Negative_Percentage
  FROM metrics m LEFT JOIN topics t ON m.Ticker = t.Ticker
), intelligence AS (
  SELECT *,
         CASE WHEN Average_Sentiment_Score >= 0.20 AND Positive_Percentage >= 45 THEN 'Positive'
              WHEN Average_Sentiment_Score <= -0.20 THEN 'Caution' ELSE 'Hold' END AS AI_Signal,
         CASE WHEN Negative_Percentage >= 45 THEN 'High' WHEN Negative_Percentage >= 30 THEN 'Medium'
              ELSE 'Low' END AS Risk_Level,
         'Average sentiment score: ' || CAST({round_sql('Average_Sentiment_Score', 3)} AS VARCHAR)
           || '; Positive news: ' || CAST(Positive_Percentage AS VARCHAR) || '%; Main topic: '
           || coalesce(Primary_Topic, 'unclassified') AS Signal_Reason,
         {AS_OF_SQL} AS Generated_At
  FROM intel
)"""


def intelligence_chain(windowed: bool = True) -> str:
    return ",\n".join([sentiment_chain(windowed), METRICS_CTE, DIGEST_CTE, TOPICS_CTE, INTEL_CTE])


def number_sql(c: str) -> str:
    trimmed = f"regexp_replace({c}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"
    pattern = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS DOUBLE) END"


POSITION_VALUES = (
    "Current_Shares",
    "Average_Cost",
    "Current_Price",
    "Market_Value",
    "Remaining_Cost_Basis",
    "Unrealized_Profit",
    "Unrealized_Return_Pct",
)

POSITIONS_NORM_CTE = "pos_norm AS (\n  SELECT line_id, account_id, trim(upper(Ticker), ' ') AS Ticker, " + ", ".join(
    f"{number_sql(c)} AS {c}" for c in POSITION_VALUES
) + "\n  FROM positions\n)"

POSITIONS_CTE = (
    POSITIONS_NORM_CTE
    + """,
positions_load AS (
  SELECT Ticker, """
    + ", ".join(POSITION_VALUES)
    + """
  FROM pos_norm
  QUALIFY row_number() OVER (PARTITION BY Ticker ORDER BY Current_Shares DESC NULLS LAST, line_id) = 1
)"""
)

NEWS_RAW_SQL = f"WITH {raw_cte()}\nSELECT * FROM raw"

NEWS_RAW_PER_TICKER_SQL = f"""SELECT make_timestamp(datetime * 1000000) AS datetime, Ticker, headline, summary, source, url,
       image, category, id, Watch_Pos
FROM news_feed
WHERE datetime IS NULL OR (datetime >= {WINDOW_LO} AND datetime < {WINDOW_HI})
QUALIFY row_number() OVER (PARTITION BY id, Watch_Pos ORDER BY run_date, Item_Pos, fetch_id) = 1"""

NEWS_CLEAN_SQL = f"WITH {raw_cte()},\n{CLEAN_CTE}\nSELECT * FROM clean"

NEWS_SENTIMENT_SQL = f"WITH {sentiment_chain()}\nSELECT * FROM sentiment"

TICKER_METRICS_SQL = f"WITH {sentiment_chain()},\n{METRICS_CTE}\nSELECT * FROM metrics"

TICKER_HEADLINE_DIGEST_SQL = f"WITH {raw_cte()},\n{CLEAN_CTE},\n{DIGEST_CTE}\nSELECT * FROM digest"

TICKER_TOPICS_SQL = (
    f"WITH {raw_cte()},\n{CLEAN_CTE},\n{DIGEST_CTE},\n{TOPICS_CTE}\n"
    "SELECT Ticker, Primary_Topic, Primary_Topic_Confidence, Secondary_Topic, Secondary_Topic_Confidence FROM topics"
)

TICKER_INTELLIGENCE_SQL = f"WITH {intelligence_chain()}\nSELECT * FROM intelligence"

POSITIONS_LOAD_SQL = f"WITH {POSITIONS_CTE}\nSELECT * FROM positions_load"


def quote_sql(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def _action_text_sql(code: str) -> str:
    from tickerlens.functions.rules import ACTION_TEXT

    arms = " ".join(f"WHEN {quote_sql(k)} THEN {quote_sql(v)}" for k, v in ACTION_TEXT.items())
    return f"CASE {code} {arms} END"


def _signals_cte() -> str:
    from tickerlens.functions.narrative import NOT_ADVICE

    s = "Average_Sentiment_Score"
    owned_open = (
        "'Your position: ' || " + fmt_sql("Current_Shares", 4) + " || ' of ' || Ticker || ', bought at $' || "
        + fmt_sql("Average_Cost", 2) + " || ' each, now trading at $' || " + fmt_sql("Current_Price", 2)
        + " || '. Total worth: $' || " + fmt_sql("Market_Value", 2)
        + " || '; gain or loss so far: ' || Formatted_Unrealized_Profit || ' / ' || Formatted_Unrealized_Return || '. '"
    )
    not_owned_open = "Ticker || ' - not in your portfolio. '"
    body = (
        "'News tone: ' || lower(Overall_Sentiment) || ' (' || "
        + fmt_sql(f"({s} * 100)", 2)
        + " || ' points of 100, from ' || CAST(Articles_Analyzed AS VARCHAR) || ' stories, ' || "
        + fmt_sql("Positive_Percentage", 2) + " || '% favourable, ' || " + fmt_sql("Negative_Percentage", 2)
        + " || '% unfavourable). Most covered: ' || coalesce(Primary_Topic, 'unclassified') || "
        "'. Reading: ' || Assistant_Signal || '; risk level: ' || lower(Assistant_Risk_Level) || '. What to do: ' || "
        + _action_text_sql("Action_Code") + " || ' The scorer was ' || "
        + fmt_sql("(Average_Sentiment_Confidence * 100)", 0) + f" || '% sure on average. ' || {quote_sql(NOT_ADVICE)}"
    )
    return f"""rules AS (
  SELECT i.*, {share_sql('Neutral_Articles', 'Articles_Analyzed')} AS Neutral_Percentage
  FROM intelligence i
), rules2 AS (
  SELECT *,
    CASE WHEN {s} >= 0.20 THEN 'Strongly Positive' WHEN {s} >= 0.05 THEN 'Positive'
         WHEN {s} > -0.05 THEN 'Neutral' WHEN {s} > -0.20 THEN 'Negative' ELSE 'Strongly Negative' END
      AS Overall_Sentiment,
    CASE WHEN Negative_Percentage >= 45 OR {s} <= -0.20 THEN 'High'
         WHEN Negative_Percentage >= 30 OR {s} < -0.05 THEN 'Medium' ELSE 'Low' END AS Assistant_Risk_Level,
    CASE WHEN {s} >= 0.20 AND Positive_Percentage >= 45 AND Articles_Analyzed >= 10 THEN 'Positive Watch'
         WHEN {s} >= 0.05 AND Positive_Percentage > Negative_Percentage THEN 'Constructive'
         WHEN {s} <= -0.20 OR Negative_Percentage >= 45 THEN 'Caution'
         WHEN {s} < -0.05 THEN 'Watch Risk' ELSE 'Hold / Monitor' END AS Assistant_Signal,
    CASE WHEN Articles_Analyzed >= 100 THEN 'Strong' WHEN Articles_Analyzed >= 30 THEN 'Moderate'
         ELSE 'Limited' END AS Evidence_Strength,
    'Analyzed ' || CAST(Articles_Analyzed AS VARCHAR) || ' articles. Positive: ' || CAST(Positive_Percentage AS VARCHAR)
      || '%, neutral: ' || CAST(Neutral_Percentage AS VARCHAR) || '%, negative: '
      || CAST(Negative_Percentage AS VARCHAR) || '%. Average sentiment score: '
      || CAST({round_sql(s, 3)} AS VARCHAR) || '. Main news topic: ' || coalesce(Primary_Topic, 'unclassified')
      || '.' AS Assistant_Reason
  FROM rules
), joined AS (
  SELECT r.*, {', '.join('p.' + c for c in POSITION_VALUES)},
    CASE WHEN coalesce(p.Current_Shares, 0) > 0 THEN 'Yes' ELSE 'No' END AS Currently_Owned
  FROM rules2 r LEFT JOIN positions_load p ON r.Ticker = p.Ticker
), acted AS (
  SELECT *,
    CASE WHEN Currently_Owned <> 'Yes' THEN 'Not Owned' WHEN Unrealized_Profit > 0 THEN 'Unrealized Gain'
         WHEN Unrealized_Profit < 0 THEN 'Unrealized Loss' ELSE 'Break Even' END AS Position_Status,
    CASE WHEN Currently_Owned = 'Yes' THEN
           CASE WHEN Assistant_Signal = 'Caution' THEN
                  CASE WHEN coalesce(Unrealized_Profit < 0, false) THEN 'HOLD_NO_AVERAGING' ELSE 'PROTECT_GAIN' END
                WHEN Assistant_Signal = 'Watch Risk' THEN
                  CASE WHEN coalesce(Unrealized_Profit < 0, false) THEN 'MONITOR_LOSS' ELSE 'MONITOR_GAIN' END
                WHEN Assistant_Signal = 'Hold / Monitor' THEN 'HOLD'
                WHEN Assistant_Signal IN ('Constructive', 'Positive Watch') THEN
                  CASE WHEN coalesce(Unrealized_Profit < 0, false) THEN 'HOLD_MAY_AVERAGE' ELSE 'HOLD_MAY_ADD' END
                ELSE 'MONITOR' END
         ELSE CASE WHEN Assistant_Signal IN ('Constructive', 'Positive Watch') THEN 'RESEARCH_ENTRY'
                   WHEN Assistant_Signal = 'Hold / Monitor' THEN 'WATCHLIST' ELSE 'AVOID_ENTRY' END
    END AS Action_Code,
    CASE WHEN Unrealized_Profit < 0 THEN '-$' || {fmt_sql('abs(Unrealized_Profit)', 2)}
         ELSE '$' || {fmt_sql('coalesce(Unrealized_Profit, CAST(0 AS DOUBLE))', 2)} END AS Formatted_Unrealized_Profit,
    {fmt_sql('(Unrealized_Return_Pct * 100)', 2)} || '%' AS Formatted_Unrealized_Return
  FROM joined
), signals AS (
  SELECT Ticker, Articles_Analyzed, Positive_Articles, Neutral_Articles, Negative_Articles, Average_Sentiment_Score,
    Average_Sentiment_Confidence, Latest_Article_At, Primary_Topic, Primary_Topic_Confidence, Secondary_Topic,
    Secondary_Topic_Confidence, Positive_Percentage, Negative_Percentage, AI_Signal, Risk_Level, Signal_Reason,
    Generated_At, Neutral_Percentage, Overall_Sentiment, Assistant_Risk_Level, Assistant_Signal, Evidence_Strength,
    {', '.join(POSITION_VALUES)}, Currently_Owned, Position_Status,
    {_action_text_sql('Action_Code')} AS Personalized_Action, Assistant_Reason, Formatted_Unrealized_Profit,
    Formatted_Unrealized_Return,
    (CASE WHEN Currently_Owned = 'Yes' THEN {owned_open} ELSE {not_owned_open} END) || {body} AS Assistant_Response,
    {AS_OF_SQL} AS Assistant_Generated_At
  FROM acted
)"""


SIGNALS_CHAIN = ",\n".join([intelligence_chain(), POSITIONS_CTE, _signals_cte()])

PORTFOLIO_SIGNALS_SQL = f"WITH {SIGNALS_CHAIN}\nSELECT * FROM signals"

DAILY_SIGNAL_REFRESH_SQL = PORTFOLIO_SIGNALS_SQL
