"""DuckDB SQL stating the history results, used to test the history jobs.

The backfill statement is deliberately literal: it joins every feed row to every
snapshot date whose window holds it and runs the stage rules per date, so it
checks the single-pass job against the per-day definition.
"""

from __future__ import annotations

from tickerlens.plans.stages_sql import (
    LEXICON_CTE,
    mean_sql,
    normalize_sql,
    raw_cte,
    CLEAN_CTE,
    scored_ctes,
    sentiment_chain,
    share_sql,
)

_SENT_ALL = f"WITH {sentiment_chain(windowed=False)}\n"

TICKER_DAILY_SENTIMENT_SQL = (
    _SENT_ALL
    + f"""SELECT Ticker, Published_Date, count(*) AS Articles,
       count(*) FILTER (WHERE Sentiment = 'positive') AS Positive_Articles,
       count(*) FILTER (WHERE Sentiment = 'negative') AS Negative_Articles,
       count(*) FILTER (WHERE Sentiment = 'neutral') AS Neutral_Articles,
       {mean_sql('Sentiment_Score')} AS Mean_Score, {mean_sql('Confidence')} AS Mean_Confidence
FROM sentiment GROUP BY Ticker, Published_Date"""
)

TICKER_SENTIMENT_TREND_SQL = (
    _SENT_ALL
    + f""", span AS (SELECT Ticker, min(Published_Date) AS f, max(Published_Date) AS l FROM sentiment GROUP BY Ticker),
cal AS (
  SELECT Ticker, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS Trend_Date FROM span
)
SELECT c.Ticker, c.Trend_Date,
       count(*) FILTER (WHERE s.Published_Date = c.Trend_Date) AS Day_Articles,
       count(s.Article_ID) AS Rolling_Articles,
       {mean_sql('s.Sentiment_Score')} AS Rolling_Mean_Score
FROM cal c LEFT JOIN sentiment s
  ON s.Ticker = c.Ticker AND s.Published_Date BETWEEN c.Trend_Date - 6 AND c.Trend_Date
GROUP BY c.Ticker, c.Trend_Date"""
)

SENTIMENT_MOMENTUM_SQL = (
    _SENT_ALL
    + f""", agg AS (
  SELECT Ticker,
    count(*) FILTER (WHERE Published_Date BETWEEN DATE '2025-12-25' AND DATE '2025-12-31') AS Recent_Articles,
    count(*) FILTER (WHERE Published_Date BETWEEN DATE '2025-12-18' AND DATE '2025-12-24') AS Prior_Articles,
    {mean_sql("CASE WHEN Published_Date BETWEEN DATE '2025-12-25' AND DATE '2025-12-31' THEN Sentiment_Score END")}
      AS Recent_Mean,
    {mean_sql("CASE WHEN Published_Date BETWEEN DATE '2025-12-18' AND DATE '2025-12-24' THEN Sentiment_Score END")}
      AS Prior_Mean
  FROM sentiment GROUP BY Ticker
)
SELECT *, Recent_Mean - Prior_Mean AS Momentum FROM agg
WHERE Recent_Articles > 0 AND Prior_Articles > 0 ORDER BY Momentum DESC, Ticker"""
)

NEWS_VOLUME_SPIKES_SQL = f"""WITH {raw_cte(windowed=False)},
{CLEAN_CTE},
daily AS (SELECT Ticker, Published_Date AS d, count(*) AS c FROM clean GROUP BY 1, 2),
base AS (
  SELECT a.Ticker, a.d, a.c, coalesce(sum(b.c), 0) AS s1, coalesce(sum(b.c * b.c), 0) AS s2
  FROM daily a LEFT JOIN daily b ON a.Ticker = b.Ticker AND b.d BETWEEN a.d - 28 AND a.d - 1
  GROUP BY a.Ticker, a.d, a.c
), stats AS (
  SELECT Ticker, d AS Published_Date, c AS Articles, CAST(s1 AS DOUBLE) / 28 AS Baseline_Mean,
         sqrt(greatest((CAST(s2 AS DOUBLE) * 28 - CAST(s1 AS DOUBLE) * CAST(s1 AS DOUBLE)) / (28.0 * 28.0), 0))
           AS Baseline_Std
  FROM base
)
SELECT * FROM stats WHERE Articles >= 5 AND Articles > Baseline_Mean + 3 * Baseline_Std"""

_BACKFILL_CTES = f"""WITH dates AS (
  SELECT CAST(unnest(generate_series(DATE '2025-01-08', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS D
), win AS (
  SELECT d.D, f.* FROM news_feed f JOIN dates d
    ON f.datetime IS NULL
    OR (f.datetime >= epoch(CAST(d.D - 7 AS TIMESTAMP)) AND f.datetime < epoch(CAST(d.D + 1 AS TIMESTAMP)))
), firsts AS (
  SELECT * FROM win
  QUALIFY row_number() OVER (PARTITION BY D, id ORDER BY run_date, Watch_Pos, Item_Pos, fetch_id) = 1
), cleaned AS (
  SELECT D AS Snapshot_Date, id AS Article_ID, trim(upper(Ticker), ' ') AS Ticker,
         {normalize_sql('headline')} AS Headline, {normalize_sql('summary')} AS Summary
  FROM firsts WHERE id IS NOT NULL AND Ticker IS NOT NULL AND headline IS NOT NULL AND datetime IS NOT NULL
),
{LEXICON_CTE},
{scored_ctes('cleaned')}, labelled AS (
  SELECT *, Positive_Score - Negative_Score AS Sentiment_Score,
    CASE WHEN Positive_Score = greatest(Positive_Score, Negative_Score, Neutral_Score) THEN 'positive'
         WHEN Negative_Score = greatest(Positive_Score, Negative_Score, Neutral_Score) THEN 'negative'
         ELSE 'neutral' END AS Sentiment
  FROM probs
), per AS (
  SELECT Snapshot_Date, Ticker, count(*) AS Articles_Analyzed, {mean_sql('Sentiment_Score')} AS Average_Sentiment_Score,
         {share_sql("count(*) FILTER (WHERE Sentiment = 'positive')", 'count(*)')} AS Positive_Percentage,
         {share_sql("count(*) FILTER (WHERE Sentiment = 'negative')", 'count(*)')} AS Negative_Percentage
  FROM labelled GROUP BY Snapshot_Date, Ticker
), backfill AS (
  SELECT *,
    CASE WHEN Average_Sentiment_Score >= 0.20 AND Positive_Percentage >= 45 THEN 'Positive'
         WHEN Average_Sentiment_Score <= -0.20 THEN 'Caution' ELSE 'Hold' END AS AI_Signal,
    CASE WHEN Negative_Percentage >= 45 THEN 'High' WHEN Negative_Percentage >= 30 THEN 'Medium' ELSE 'Low' END
      AS Risk_Level
  FROM per
)"""

SIGNAL_BACKFILL_DAILY_SQL = _BACKFILL_CTES + "\nSELECT * FROM backfill"

SIGNAL_CHANGES_SQL = (
    _BACKFILL_CTES
    + """, prev AS (
  SELECT Ticker, Snapshot_Date, AI_Signal, Risk_Level,
         lag(Snapshot_Date) OVER (PARTITION BY Ticker ORDER BY Snapshot_Date) AS Previous_Date,
         lag(AI_Signal) OVER (PARTITION BY Ticker ORDER BY Snapshot_Date) AS Previous_Signal,
         lag(Risk_Level) OVER (PARTITION BY Ticker ORDER BY Snapshot_Date) AS Previous_Risk
  FROM backfill
)
SELECT Ticker, Snapshot_Date, Previous_Date, Previous_Signal, AI_Signal, Previous_Risk, Risk_Level FROM prev
WHERE Previous_Date IS NOT NULL
  AND (AI_Signal IS DISTINCT FROM Previous_Signal OR Risk_Level IS DISTINCT FROM Previous_Risk)"""
)
