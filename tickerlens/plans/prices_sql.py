"""DuckDB SQL stating the results of the jobs over past prices, used to test them.

Both statements look prices up by their definition, for each snapshot or lot and day.
"""

from __future__ import annotations

from tickerlens.plans.history_sql import SIGNAL_BACKFILL_DAILY_SQL
from tickerlens.plans.stages_sql import POSITIONS_NORM_CTE

_PRICED = """priced AS (
  SELECT trim(upper(Ticker), ' ') AS Ticker, quoted_at::TIMESTAMP AS t, Quote_Price AS price, received_at, quote_id
  FROM price_quotes WHERE Ticker IS NOT NULL AND Quote_Price > 0 AND quoted_at IS NOT NULL
), quotes AS (
  SELECT Ticker, t, price FROM priced
  QUALIFY row_number() OVER (PARTITION BY Ticker, t ORDER BY received_at DESC NULLS LAST, quote_id DESC) = 1
)"""

SIGNAL_OUTCOME_BACKTEST_SQL = f"""WITH history AS ({SIGNAL_BACKFILL_DAILY_SQL}), {_PRICED}, entries AS (
  SELECT h.AI_Signal, h.Ticker, q.t, q.price
  FROM history h ASOF LEFT JOIN quotes q ON h.Ticker = q.Ticker AND (h.Snapshot_Date + 1)::TIMESTAMP <= q.t
), exits AS (
  SELECT e.AI_Signal, x.price / e.price - 1 AS gain, epoch_us(x.t) - epoch_us(e.t) AS held
  FROM entries e ASOF LEFT JOIN quotes x ON e.Ticker = x.Ticker AND e.t + INTERVAL 168 HOURS <= x.t
)
SELECT CASE WHEN grouping(AI_Signal) = 1 THEN 'All' ELSE AI_Signal END AS AI_Signal, count(*) AS Snapshots,
  count(gain) AS Priced_Snapshots, avg(gain) AS Mean_Return,
  avg(CASE WHEN gain > 0 THEN 1 WHEN gain IS NOT NULL THEN 0 END) AS Rising_Share, avg(held / 86400000000) AS Mean_Holding_Days
FROM exits GROUP BY GROUPING SETS ((AI_Signal), ())"""

ACCOUNT_VALUE_HISTORY_SQL = f"""WITH {POSITIONS_NORM_CTE}, {_PRICED}, days AS (
  SELECT unnest(generate_series(DATE '2025-01-08', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day
), lots AS (
  SELECT * FROM pos_norm, days WHERE Ticker IS NOT NULL AND Current_Shares > 0
), valued AS (
  SELECT l.*, q.price FROM lots l ASOF LEFT JOIN quotes q ON l.Ticker = q.Ticker AND (l.day + 1)::TIMESTAMP > q.t
)
SELECT account_id, day AS Valuation_Date, count(price) AS Priced_Lots, count(*) - count(price) AS Unpriced_Lots,
  sum(Current_Shares * price) AS Market_Value, sum(Current_Shares * (price - Average_Cost)) AS Unrealized_Profit
FROM valued GROUP BY ALL"""
