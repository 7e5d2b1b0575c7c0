"""DuckDB SQL stating the final tables of the incremental jobs for the default run.

Once every run date is merged, the raw store equals stage 1 with no lookback.
Starting from an empty store, the sentiment upsert and the intelligence refresh
equal stages 3 and 4 with every stamp at the run's as_of.
"""

from __future__ import annotations

from tickerlens.plans.stages_sql import NEWS_SENTIMENT_SQL, TICKER_INTELLIGENCE_SQL, raw_cte

RAW_INCREMENTAL_MERGE_SQL = f"WITH {raw_cte(windowed=False)}\nSELECT * FROM raw"

SENTIMENT_INCREMENTAL_UPSERT_SQL = NEWS_SENTIMENT_SQL

INTELLIGENCE_INCREMENTAL_REFRESH_SQL = TICKER_INTELLIGENCE_SQL
