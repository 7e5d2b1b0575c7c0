"""Number parsing, exact means and rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlens.config import MEAN_SCALE

# A plain decimal or exponent number, optionally signed: 12, -0.5, .5, 1e3, 2.5E-4.
PLAIN_NUMBER = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"

_EDGE_WHITESPACE = "^\\s+|\\s+$"


def parse_number(c: Column | str) -> Column:
    """Read text as a double: surrounding white space ignored, anything else null.

    'N/A', '', '--', '#VALUE!' and '1,234.50' all give null.
    """
    text = F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def exact_mean(c: Column | str) -> Column:
    """Mean of a bounded double column that does not depend on row order.

    Each value is rounded to a fixed-point integer (1e-15 units) and the integers
    are summed exactly, so the result is the same whatever the partitioning or
    the order rows arrive in. It is rounded to 12 places, which removes what is left of
    the values' own rounding, so a mean at a threshold falls on it. The sum is a
    38-digit decimal, so even a ticker with tens of billions of articles cannot
    overflow it. Null values are ignored; no values give null.
    """
    x = _col(c)
    return mean_from_fixed(F.sum(fixed_point(x)), F.count(x))


def fixed_point(c: Column | str) -> Column:
    """The fixed-point integer exact_mean sums (as decimal(38,0)), for re-aggregating partial sums."""
    return F.floor(_col(c) * F.lit(float(MEAN_SCALE)) + F.lit(0.5)).cast("decimal(38,0)")


def mean_from_fixed(total: Column, count: Column) -> Column:
    """Mean from a summed fixed_point column and a count; null when count is 0."""
    return F.round(F.try_divide(total.cast("double"), count) / F.lit(float(MEAN_SCALE)), 12)


def share_pct(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """round(part / whole * 100, places), half up, dividing first; null when whole is 0."""
    return F.round(F.try_divide(_col(part), _col(whole)) * F.lit(100), places)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
