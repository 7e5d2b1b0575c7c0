"""Keep one row per key, chosen by an explicit order.

Both helpers are aggregates (``min_by`` / ``max_by`` over a struct of the kept
columns), not windows. Spark therefore combines rows on the map side before the
shuffle, so a hot key - for example every row with a null id - reaches the final
aggregation as one partial row per input partition instead of as one huge group
in a single task. All null keys form one group, as in SQL GROUP BY.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "__picked"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (ascending).

    ``keep`` lists the carried columns (default: every non-key column). Rows that
    tie on the whole order are interchangeable for the caller.
    """
    keep = [c for c in (keep or df.columns) if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in keep]), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(picked.alias(_PICK)).select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in keep])


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row that sorts last by ``order`` (ascending)."""
    keep = [c for c in (keep or df.columns) if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(picked.alias(_PICK)).select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in keep])


def with_total_marker(df: DataFrame) -> DataFrame:
    """``df`` and one more row of nulls, so that a total over all groups exists without rows too.

    ``is_row`` is true for the rows of ``df`` and null for the added one; count it
    instead of rows, and leave out groups where it is 0.
    """
    marker = df.sparkSession.range(1).select(F.lit(None).cast("boolean").alias("is_row"))
    return df.withColumn("is_row", F.lit(True)).unionByName(marker, allowMissingColumns=True)
