"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "watchlist",
    "news_feed",
    "news_responses",
    "positions",
    "price_quotes",
    "sentiment_lexicon",
    "topic_keywords",
    "article_labels",
    "scorer_weights",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}") if v != 0 else 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def canonical(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _differ(x: tuple, y: tuple, near: float) -> bool:
    floats = near and all(isinstance(v, float) or v == w for v, w in zip(x, y))
    return x != y and not (floats and all(v == w or math.isclose(v, w, rel_tol=near, abs_tol=1e-6) for v, w in zip(x, y)))


def assert_same_rows(df, data_dir: str, sql: str, ordered_by: list[str] | None = None, near: float = 0.0) -> None:
    """The Spark frame and the SQL give the same columns and the same multiset of rows.

    With ``near``, floating-point sums may differ by that share, as they depend on their order.
    """
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = df.collect()
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    a, b = canonical(got), canonical(expected)
    diffs = [(x, y) for x, y in zip(a, b) if _differ(x, y, near)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[0]}"
