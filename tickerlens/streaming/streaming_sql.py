"""DuckDB SQL stating the tables the streaming jobs hold once every landed row is read."""

from __future__ import annotations

from tickerlens.plans.stages_sql import raw_cte

NEWS_FEED_STREAM_INGEST_SQL = f"WITH {raw_cte(windowed=False)}\nSELECT * FROM raw"

QUOTES_STREAM_LATEST_SQL = """SELECT trim(upper(Ticker), ' ') AS Ticker, Quote_Price, Previous_Close,
       CAST(quoted_at AS TIMESTAMP) AS quoted_at, quote_id
FROM price_quotes
WHERE trim(upper(Ticker), ' ') IS NOT NULL AND Quote_Price IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY trim(upper(Ticker), ' ') ORDER BY quoted_at DESC, received_at DESC, quote_id DESC) = 1"""
