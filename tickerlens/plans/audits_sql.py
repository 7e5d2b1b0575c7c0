"""DuckDB SQL stating the audit results for the default run, used to test the audit jobs."""

from __future__ import annotations

from tickerlens.plans.stages_sql import CLEAN_CTE, WINDOW_HI, WINDOW_LO, WS_CLASS, raw_cte, round_sql

_RAW = f"WITH {raw_cte()}\n"
_CLEAN = f"WITH {raw_cte()},\n{CLEAN_CTE}\n"
_FIRST = """first_rows AS (
  SELECT * FROM news_feed WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date, Watch_Pos, Item_Pos, fetch_id) = 1
)"""

DEDUP_REPORT_SQL = f"""WITH w AS (
  SELECT id FROM news_feed WHERE datetime IS NULL OR (datetime >= {WINDOW_LO} AND datetime < {WINDOW_HI})
), groups AS (SELECT id, count(*) AS n FROM w GROUP BY id)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS Rows_Before, count(*) AS Rows_After,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS Rows_Removed
FROM groups"""

TICKER_COVERAGE_SQL = (
    _RAW
    + """SELECT Ticker, count(*) AS Article_Count, min(datetime) AS Oldest_Article, max(datetime) AS Latest_Article
FROM raw GROUP BY Ticker ORDER BY Article_Count DESC, Ticker ASC NULLS LAST"""
)

DISTINCT_TICKERS_SQL = _RAW + "SELECT count(DISTINCT Ticker) AS Ticker_Count FROM raw"

DUPLICATE_AUDIT_SQL = (
    _RAW
    + """SELECT count(*) AS Total_Rows, count(DISTINCT id) AS Unique_Article_IDs,
       count(*) - count(DISTINCT id) AS Duplicate_Rows
FROM raw"""
)

_RAW_TYPES = [
    ("datetime", "timestamp"),
    ("Ticker", "string"),
    ("headline", "string"),
    ("summary", "string"),
    ("source", "string"),
    ("url", "string"),
    ("image", "string"),
    ("category", "string"),
    ("id", "bigint"),
]

COLUMN_PROFILE_SQL = _RAW + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS Column_Name, {i + 1} AS Position, '{t}' AS Data_Type, count({name}) AS Non_Null_Count FROM raw"
    for i, (name, t) in enumerate(_RAW_TYPES)
)

CLEAN_PROFILE_SQL = (
    _CLEAN
    + """SELECT count(*) AS Total_Rows, count(DISTINCT Article_ID) AS Unique_Articles, count(DISTINCT Ticker) AS Tickers,
       min(Published_At) AS Oldest_Article, max(Published_At) AS Latest_Article
FROM clean"""
)

MISSING_VALUE_AUDIT_SQL = (
    _CLEAN
    + """SELECT CAST(sum(CASE WHEN Article_ID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS Missing_ID,
       CAST(sum(CASE WHEN Ticker IS NULL OR trim(Ticker, ' ') = '' THEN 1 ELSE 0 END) AS BIGINT) AS Missing_Ticker,
       CAST(sum(CASE WHEN Headline IS NULL OR trim(Headline, ' ') = '' THEN 1 ELSE 0 END) AS BIGINT) AS Missing_Headline,
       CAST(sum(CASE WHEN Published_At IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS Missing_Date
FROM clean"""
)

TICKER_ARTICLE_SHARE_SQL = (
    _CLEAN
    + f""", per AS (SELECT Ticker, count(*) AS Article_Count FROM clean GROUP BY Ticker)
SELECT Ticker, Article_Count,
       {round_sql('CAST(Article_Count AS DOUBLE) * 100 / (SELECT sum(Article_Count) FROM per)', 2)}
         AS Percentage_Of_All_Articles
FROM per ORDER BY Article_Count DESC, Ticker"""
)

CROSS_TICKER_ARTICLES_SQL = f"""WITH {_FIRST}, agg AS (
  SELECT id, count(DISTINCT Watch_Pos) AS Requested_Tickers, list_sort(list(DISTINCT Watch_Pos)) AS Watch_Positions
  FROM news_feed WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT Watch_Pos) >= 2
)
SELECT a.id, a.Requested_Tickers, a.Watch_Positions, f.Watch_Pos AS Kept_Watch_Pos, f.Ticker AS Kept_Ticker
FROM agg a JOIN first_rows f ON a.id = f.id"""

DUPLICATE_STORY_CLUSTERS_SQL = (
    _CLEAN
    + f""", keyed AS (
  SELECT *, trim(regexp_replace(lower(Headline), '{WS_CLASS}+', ' ', 'g'), ' ') AS Headline_Key FROM clean
)
SELECT Headline_Key, count(DISTINCT Article_ID) AS Articles, count(DISTINCT Ticker) AS Tickers,
       min(Published_At) AS First_Published, max(Published_At) AS Last_Published
FROM keyed WHERE Headline_Key <> '' GROUP BY Headline_Key HAVING count(DISTINCT Article_ID) >= 2"""
)

URL_REUSE_AUDIT_SQL = (
    _CLEAN
    + """SELECT Article_URL, count(DISTINCT Article_ID) AS Articles, min(Article_ID) AS First_Article_ID,
       max(Article_ID) AS Last_Article_ID, count(DISTINCT Ticker) AS Tickers
FROM clean WHERE Article_URL IS NOT NULL AND Article_URL <> ''
GROUP BY Article_URL HAVING count(DISTINCT Article_ID) >= 2"""
)

LATE_ARRIVAL_PROFILE_SQL = """WITH rows AS (
  SELECT * FROM news_feed WHERE id IS NOT NULL AND datetime IS NOT NULL
), firsts AS (
  SELECT id, datetime, source FROM rows
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date, Watch_Pos, Item_Pos, fetch_id) = 1
), landing AS (SELECT id, min(fetched_at) AS first_landing FROM rows GROUP BY id),
lags AS (
  SELECT trim(f.source, ' ') AS Source, epoch_us(l.first_landing) - f.datetime * 1000000 AS lag_us
  FROM firsts f JOIN landing l ON f.id = l.id
)
SELECT Source, count(*) AS Articles,
       CAST(sum(lag_us) AS DOUBLE) / count(*) / CAST(3600000000 AS DOUBLE) AS Mean_Lag_Hours,
       max(lag_us) / CAST(3600000000 AS DOUBLE) AS Max_Lag_Hours,
       count(*) FILTER (WHERE lag_us > 48 * CAST(3600000000 AS BIGINT)) AS Late_Articles,
       count(*) FILTER (WHERE lag_us < 0) AS Early_Articles
FROM lags GROUP BY Source"""

WATCHLIST_NEWS_COVERAGE_SQL = (
    _CLEAN
    + """, per AS (SELECT Ticker, count(*) AS n, max(Published_At) AS Latest_Article_At FROM clean GROUP BY Ticker)
SELECT w.Ticker, w.Watch_Pos, CAST(coalesce(p.n, 0) AS BIGINT) AS Articles, p.Latest_Article_At,
       coalesce(p.n, 0) = 0 AS No_News
FROM watchlist w LEFT JOIN per p ON w.Ticker = p.Ticker"""
)

TABLE_PREVIEW_SQL = _RAW + "SELECT * FROM raw ORDER BY id ASC NULLS FIRST LIMIT 10"

RELATED_TICKER_PAIRS_SQL = f"""WITH {_FIRST}, parts AS (
  SELECT DISTINCT id, trim(upper(x), ' ') AS tk
  FROM (SELECT id, unnest(string_split(coalesce(related, ''), ',')) AS x FROM first_rows)
  WHERE trim(upper(x), ' ') <> ''
)
SELECT a.tk AS Ticker_A, b.tk AS Ticker_B, count(*) AS Articles
FROM parts a JOIN parts b ON a.id = b.id AND a.tk < b.tk
GROUP BY a.tk, b.tk"""
