"""Stages 1 and 2: landed feed to the raw article table, raw to the clean table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.config import DEFAULT_DAYS, FETCH_ORDER, parse_as_of, window_bounds
from tickerlens.functions.text import normalize_text, normalize_ticker
from tickerlens.operators.dedup import first_per_key

RAW_PAYLOAD = ("datetime", "Ticker", "headline", "summary", "source", "url", "image", "category")


def lookback(feed: DataFrame, as_of: str | _dt.datetime | None = None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Keep feed rows published on the UTC dates date(as_of)-days .. date(as_of).

    A null ``datetime`` passes (cleaning drops it later). ``days=None`` keeps every
    row. The test is a range on the raw epoch column, so it reaches the Parquet scan.
    """
    if days is None:
        return feed
    lo, hi = window_bounds(parse_as_of(as_of), days)
    dt = F.col("datetime")
    return feed.where(dt.isNull() | ((dt >= F.lit(lo)) & (dt < F.lit(hi))))


def raw_columns(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The nine raw columns: publication time as a UTC timestamp, the rest as landed.

    A payload column the frame does not carry (see ``build_raw``'s ``payload``)
    becomes a typed null, so downstream code keeps one shape.
    """

    def col(c: str):
        return F.col(c) if c in df.columns else F.lit(None).cast("string")

    return df.select(
        F.timestamp_seconds(F.col("datetime")).alias("datetime"),
        *[col(c).alias(c) for c in RAW_PAYLOAD[1:]],
        F.col("id"),
        *[F.col(c) for c in extra],
    )


def build_raw(
    feed: DataFrame,
    as_of: str | _dt.datetime | None = None,
    days: int | None = DEFAULT_DAYS,
    keys: tuple[str, ...] = ("id",),
    payload: tuple[str, ...] = RAW_PAYLOAD,
) -> DataFrame:
    """Raw article table: one row per ``keys`` within the lookback, first in fetch order.

    With the default key an article returned for several tickers counts only for
    the ticker fetched first (lowest watch-list position on the earliest run).
    ``payload`` limits the carried columns for reports that need only some of
    them: the winner depends on the fetch order alone, and Spark cannot prune
    fields inside the aggregated struct, so leaving out the long summary here is
    what keeps it out of the scan.
    """
    payload = tuple(c for c in RAW_PAYLOAD if c in payload or c == "datetime")
    rows = lookback(feed.select("id", *payload, *FETCH_ORDER), as_of, days)
    order = [c for c in FETCH_ORDER if c not in keys]
    first = first_per_key(rows, list(keys), order, keep=list(payload))
    extra = tuple(c for c in keys if c != "id")
    return raw_columns(first, extra)


def dedup_counts(feed: DataFrame, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Rows inside the lookback before and after first-seen deduplication."""
    rows = lookback(feed.select("id", "datetime"), as_of, days)
    per_id = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("Rows_Before"),
        F.count(F.lit(1)).cast("bigint").alias("Rows_After"),
    ).select("Rows_Before", "Rows_After", (F.col("Rows_Before") - F.col("Rows_After")).alias("Rows_Removed"))


def utc_date_parts(ts_col: str = "Published_At") -> list:
    """UTC date, year, month and hour of a timestamp, independent of the session time zone."""
    secs = F.unix_seconds(F.col(ts_col))
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    return [
        day.alias("Published_Date"),
        F.year(day).alias("Published_Year"),
        F.month(day).alias("Published_Month"),
        F.pmod(F.floor(secs / 3600), F.lit(24)).cast("int").alias("Published_Hour"),
    ]


def build_clean(raw: DataFrame, as_of: str | _dt.datetime | None = None, dedupe: bool = False) -> DataFrame:
    """Clean article table: normalised text, required fields present, renamed columns.

    Raw rows are already unique per id; ``dedupe=True`` re-checks that with a
    deterministic order (time, ticker, then the other columns) for inputs that
    come from elsewhere, at the cost of one shuffle.
    """
    stamp = F.lit(parse_as_of(as_of))
    normalised = raw.select(
        F.col("id").alias("Article_ID"),
        normalize_ticker("Ticker").alias("Ticker"),
        F.col("datetime").alias("Published_At"),
        F.trim(F.col("source")).alias("Source"),
        normalize_text("headline").alias("Headline"),
        normalize_text("summary").alias("Summary"),
        F.col("url").alias("Article_URL"),
        F.col("image").alias("Image_URL"),
        F.col("category").alias("Category"),
    ).where(
        F.col("Article_ID").isNotNull()
        & F.col("Ticker").isNotNull()
        & F.col("Headline").isNotNull()
        & F.col("Published_At").isNotNull()
    )
    if dedupe:
        order = ["Published_At", "Ticker", "Headline", "Summary", "Source", "Article_URL", "Image_URL", "Category"]
        normalised = first_per_key(normalised, ["Article_ID"], order)
    return normalised.select(
        "Article_ID",
        "Ticker",
        "Published_At",
        *utc_date_parts("Published_At"),
        "Source",
        "Headline",
        "Summary",
        "Article_URL",
        "Image_URL",
        "Category",
        stamp.alias("Processed_At"),
    )
