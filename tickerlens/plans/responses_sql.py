"""DuckDB SQL stating the reply-decoding results, used to test the reply jobs."""

from __future__ import annotations

_CLASSIFY = """checked AS (
  SELECT *,
    CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY' THEN body END AS arr
  FROM news_responses
), classified AS (
  SELECT *, arr IS NOT NULL AS is_array,
    coalesce(list_bool_and(list_transform(CAST(arr AS JSON[]), lambda e: json_type(e) = 'OBJECT')),
             arr IS NOT NULL) AS objects,
    json_array_length(arr) AS n_elems
  FROM checked
)"""

RESPONSE_STATUS_SUMMARY_SQL = f"""WITH {_CLASSIFY}
SELECT status, count(*) AS Calls, count(DISTINCT Ticker) AS Tickers,
       count(*) FILTER (WHERE body IS NULL) AS Null_Bodies,
       count(*) FILTER (WHERE objects AND n_elems = 0) AS Empty_Replies,
       count(*) FILTER (WHERE body IS NOT NULL AND NOT objects) AS Unparseable,
       CAST(coalesce(sum(CASE WHEN objects THEN n_elems END), 0) AS BIGINT) AS Articles
FROM classified GROUP BY status"""

FAILED_FETCH_RETRY_LIST_SQL = f"""WITH {_CLASSIFY}, ranked AS (
  SELECT *, count(*) OVER (PARTITION BY Ticker, date_from, date_to) AS Attempts,
         row_number() OVER (PARTITION BY Ticker, date_from, date_to ORDER BY requested_at DESC, call_id DESC) AS rk
  FROM classified
)
SELECT Ticker, date_from, date_to, status AS Last_Status, call_id AS Last_Call_Id, Attempts
FROM ranked WHERE rk = 1 AND NOT (status = 200 AND is_array)"""


def _field(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "bigint":
        return (
            f"CASE WHEN json_type(e, {path}) IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, {path}) AS BIGINT) END"
            f" AS {name}"
        )
    return f"CASE WHEN json_type(e, {path}) = 'VARCHAR' THEN json_extract_string(e, {path}) END AS {name}"


_FIELDS = [
    ("id", "bigint"),
    ("datetime", "bigint"),
    ("headline", "string"),
    ("summary", "string"),
    ("source", "string"),
    ("url", "string"),
    ("image", "string"),
    ("category", "string"),
    ("related", "string"),
]

NEWS_RESPONSES_DECODE_SQL = (
    f"""WITH {_CLASSIFY}, elements AS (
  SELECT call_id, Ticker, CAST(generate_subscripts(CAST(arr AS JSON[]), 1) - 1 AS BIGINT) AS Item_Pos,
         unnest(CAST(arr AS JSON[])) AS e
  FROM classified WHERE status = 200 AND objects
)
SELECT call_id, Ticker, Item_Pos, """
    + ", ".join(_field(n, k) for n, k in _FIELDS)
    + "\nFROM elements"
)

RESPONSE_QUARANTINE_SQL = f"""WITH {_CLASSIFY}
SELECT call_id, status,
       CASE WHEN status <> 200 THEN 'status ' || CAST(status AS VARCHAR)
            WHEN body IS NULL THEN 'null body'
            ELSE 'body is not a JSON array of objects' END AS reason
FROM classified WHERE status <> 200 OR body IS NULL OR NOT objects"""

NEWS_RAW_FROM_REPLIES_SQL = (
    f"""WITH {_CLASSIFY}, elements AS (
  SELECT call_id, Ticker, CAST(generate_subscripts(CAST(arr AS JSON[]), 1) - 1 AS BIGINT) AS Item_Pos,
         unnest(CAST(arr AS JSON[])) AS e
  FROM classified WHERE status = 200 AND objects
), decoded AS (
  SELECT call_id, Ticker, Item_Pos, """
    + ", ".join(_field(n, k) for n, k in _FIELDS)
    + """
  FROM elements
), feed AS (
  SELECT d.*, r.date_to AS run_date, coalesce(w.Watch_Pos, CAST(4611686018427387904 AS BIGINT)) AS Watch_Pos
  FROM decoded d JOIN news_responses r ON d.call_id = r.call_id LEFT JOIN watchlist w ON d.Ticker = w.Ticker
)
SELECT make_timestamp(datetime * 1000000) AS datetime, Ticker, headline, summary, source, url, image, category, id
FROM feed
WHERE datetime IS NULL OR (datetime >= 1766534400 AND datetime < 1767225600)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date, Watch_Pos, Item_Pos, call_id) = 1"""
)
