"""DuckDB SQL stating the holdings results for the default run, used to test the holdings jobs."""

from __future__ import annotations

from tickerlens.plans.stages_sql import POSITIONS_CTE, POSITIONS_NORM_CTE, SIGNALS_CHAIN

_QUOTES_CTE = """latest AS (
  SELECT trim(upper(Ticker), ' ') AS Ticker, Quote_Price, Previous_Close, CAST(quoted_at AS TIMESTAMP) AS quoted_at,
         quote_id
  FROM price_quotes
  WHERE trim(upper(Ticker), ' ') IS NOT NULL AND Quote_Price IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY trim(upper(Ticker), ' ') ORDER BY quoted_at DESC, received_at DESC, quote_id DESC) = 1
)"""

LATEST_QUOTES_SQL = f"""WITH {_QUOTES_CTE}
SELECT Ticker, Quote_Price, Previous_Close, quoted_at, quote_id, Quote_Price - Previous_Close AS Day_Change,
       CASE WHEN Previous_Close <> 0 THEN (Quote_Price - Previous_Close) / Previous_Close * 100 END AS Day_Change_Pct
FROM latest"""

_PWQ = f"""{POSITIONS_CTE}, {_QUOTES_CTE}, pwq AS (
  SELECT p.Ticker, p.Current_Shares, p.Average_Cost, p.Current_Price, q.Quote_Price, q.Previous_Close, q.quoted_at
  FROM positions_load p LEFT JOIN latest q ON p.Ticker = q.Ticker
  WHERE p.Ticker IS NOT NULL
)"""

POSITIONS_WITH_QUOTES_SQL = f"WITH {_PWQ}\nSELECT * FROM pwq"

PORTFOLIO_REVALUATION_SQL = f"""WITH {_PWQ}
SELECT Ticker, Current_Shares, Current_Shares * Quote_Price AS Market_Value,
       Current_Shares * (Quote_Price - Average_Cost) AS Unrealized_Profit,
       CASE WHEN Average_Cost <> 0 THEN (Quote_Price - Average_Cost) / Average_Cost END AS Unrealized_Return,
       Current_Shares * (Quote_Price - Previous_Close) AS Day_Change_Value, quoted_at IS NOT NULL AS Has_Quote
FROM pwq WHERE Current_Shares > 0"""

HOLDINGS_WITHOUT_NEWS_SQL = f"""WITH {SIGNALS_CHAIN}
SELECT Ticker, Current_Shares, Market_Value FROM positions_load
WHERE Ticker IS NOT NULL AND Current_Shares > 0 AND Ticker NOT IN (SELECT Ticker FROM intelligence)"""

POSITION_LOT_CONFLICTS_SQL = f"""WITH {POSITIONS_NORM_CTE}, kept AS (
  SELECT Ticker, Current_Shares AS Kept_Shares, line_id AS Kept_Line_Id FROM pos_norm WHERE Ticker IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Ticker ORDER BY Current_Shares DESC NULLS LAST, line_id) = 1
), agg AS (
  SELECT Ticker, count(*) AS Lot_Rows, count(DISTINCT account_id) AS Accounts, sum(Current_Shares) AS Total_Shares
  FROM pos_norm WHERE Ticker IS NOT NULL GROUP BY Ticker HAVING count(*) >= 2
)
SELECT a.Ticker, a.Lot_Rows, a.Accounts, a.Total_Shares, k.Kept_Shares, k.Kept_Line_Id
FROM agg a JOIN kept k ON a.Ticker = k.Ticker"""

PORTFOLIO_SIGNALS_BY_ACCOUNT_SQL = f"""WITH {SIGNALS_CHAIN}, acct AS (
  SELECT * FROM pos_norm
  QUALIFY row_number() OVER (PARTITION BY account_id, Ticker ORDER BY Current_Shares DESC NULLS LAST, line_id) = 1
), j AS (
  SELECT a.account_id, a.Ticker, a.Market_Value, a.Unrealized_Profit, r.Assistant_Signal, r.Assistant_Risk_Level,
         CASE WHEN coalesce(a.Current_Shares, 0) > 0 THEN 'Yes' ELSE 'No' END AS Currently_Owned
  FROM acct a JOIN rules2 r ON a.Ticker = r.Ticker
)
SELECT account_id, Ticker, Currently_Owned,
  CASE WHEN Currently_Owned <> 'Yes' THEN 'Not Owned' WHEN Unrealized_Profit > 0 THEN 'Unrealized Gain'
       WHEN Unrealized_Profit < 0 THEN 'Unrealized Loss' ELSE 'Break Even' END AS Position_Status,
  Assistant_Signal, Assistant_Risk_Level,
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
  Market_Value, Unrealized_Profit
FROM j"""

PORTFOLIO_EXPOSURE_BY_SIGNAL_SQL = f"""WITH {SIGNALS_CHAIN}, agg AS (
  SELECT Assistant_Signal, Assistant_Risk_Level, grouping(Assistant_Signal, Assistant_Risk_Level) AS g,
         count(*) AS Positions, sum(Market_Value) AS Market_Value, sum(Unrealized_Profit) AS Unrealized_Profit
  FROM signals WHERE Currently_Owned = 'Yes'
  GROUP BY GROUPING SETS ((Assistant_Signal, Assistant_Risk_Level), ())
)
SELECT Assistant_Signal, Assistant_Risk_Level, Positions, Market_Value, Unrealized_Profit,
       CASE WHEN max(CASE WHEN g <> 0 THEN Market_Value END) OVER () <> 0
            THEN Market_Value / max(CASE WHEN g <> 0 THEN Market_Value END) OVER () * 100 END AS Value_Share
FROM agg"""
