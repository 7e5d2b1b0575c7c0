"""Defaults and fixed limits shared by every stage."""

from __future__ import annotations

import datetime as _dt

# The run instant used when a caller gives none: the last second of 2025, UTC.
DEFAULT_AS_OF = "2025-12-31 23:59:59"
# Length of the news lookback window in calendar days before the run date.
DEFAULT_DAYS = 7

# Fetch order of landed feed rows: the first row in this order wins deduplication.
FETCH_ORDER = ("run_date", "Watch_Pos", "Item_Pos", "fetch_id")

# Headline digest read by the topic scorer.
DIGEST_HEADLINES = 20
DIGEST_SEPARATOR = " | "
TOPIC_TEXT_CHARS = 3000
UNCLASSIFIED = "unclassified"

# Spot-check scorer: texts are cut to this many characters.
GUARDED_TEXT_CHARS = 2000

# Name stored in Sentiment_Model for the built-in lexicon scorer.
LEXICON_SCORER_NAME = "lexicon-wordcount-v1"

# Scale of the fixed-point sums behind every mean (see functions.numeric.exact_mean).
MEAN_SCALE = 1_000_000_000_000_000


def parse_as_of(as_of: str | _dt.datetime | _dt.date | None) -> _dt.datetime:
    """Return ``as_of`` as an aware UTC datetime; strings are read as UTC."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        value = _dt.datetime.fromisoformat(as_of.strip().replace("Z", "+00:00"))
    elif isinstance(as_of, _dt.datetime):
        value = as_of
    elif isinstance(as_of, _dt.date):
        value = _dt.datetime(as_of.year, as_of.month, as_of.day, 23, 59, 59)
    else:
        raise TypeError(f"as_of must be a string, date or datetime, not {type(as_of)!r}")
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def parse_date(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value.strip())


def window_bounds(as_of: _dt.datetime, days: int) -> tuple[int, int]:
    """Epoch-second bounds ``[lo, hi)`` of the UTC dates date(as_of)-days .. date(as_of)."""
    day = as_of.date()
    start = _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc) - _dt.timedelta(days=days)
    end = _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc) + _dt.timedelta(days=1)
    return int(start.timestamp()), int(end.timestamp())
