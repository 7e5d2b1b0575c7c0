"""Keyed merges into partitioned Parquet tables by rewriting only the affected partitions.

A merge takes rows to upsert and keys to delete. The partitions touched are those
the new rows fall in and those holding a stored row for any merged key. Only
those partitions are rewritten (dynamic partition overwrite); the rest of the
table is not read beyond its key and partition columns.

Replacing a partition deletes its old files before the new ones are in place. So the
new partitions are first written in full to a folder beside the table, and then the
list of them, which marks them as complete. The next merge or read of a table finds
that list after a stop and replaces the partitions once more; no stored row is lost. Key comparison is null-safe: all null keys are one key.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickerlens.operators.steps import Steps
from tickerlens.session import state_root

log = logging.getLogger(__name__)


PENDING = "_pending"


def _pending(path: str) -> tuple[str, str]:
    """Folders of a table's prepared partitions and of the list that says that they are complete."""
    return f"{path.rstrip('/')}{PENDING}/rows", f"{path.rstrip('/')}{PENDING}/partitions"


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def prepare_partitions(path: str, rows: DataFrame, values: list | None, partition_col: str) -> dict[str, int]:
    """Write the new contents of the partitions ``values``, by default of those that ``rows`` fall in.

    A stop before the end leaves the table as it was. Returns the numbers of written rows and partitions.
    """
    prepared, complete = _pending(path)
    rows.write.mode("overwrite").parquet(prepared)
    counts = dict(rows.sparkSession.read.schema(rows.schema).parquet(prepared).groupBy(partition_col).count().collect())
    values = list(counts) if values is None else values
    kind = rows.schema[partition_col].dataType.simpleString()
    rows.sparkSession.createDataFrame([(v,) for v in values], f"`{partition_col}` {kind}").write.mode("overwrite").parquet(complete)
    return {"rows": sum(counts.values()), "partitions": len(values)}


def replace_prepared(spark: SparkSession, path: str) -> None:
    """Put prepared partitions into the table, if there are complete ones."""
    prepared, complete = _pending(path)
    listed = _stored(spark, complete)
    if listed is None or not (values := [r[0] for r in listed.collect()]):
        return
    partition_col, rows = listed.columns[0], spark.read.parquet(prepared)
    present = {r[0] for r in rows.select(partition_col).distinct().collect()}
    writer = rows.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)
    for value in values:
        if value not in present:
            # Every row of this partition was deleted: replace its contents with an empty file.
            rows.limit(0).drop(partition_col).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={value}")
    spark.createDataFrame([], listed.schema).write.mode("overwrite").parquet(complete)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, after finishing a merge that was stopped; None if there is no table."""
    replace_prepared(spark, path)
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def merge_partitions(
    spark: SparkSession,
    path: str,
    upserts: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    deletes: DataFrame | None = None,
) -> dict[str, int]:
    """Upsert ``upserts`` and delete ``deletes`` (key columns only) in the table at ``path``.

    ``upserts`` carries every column of the table, partition column included,
    and holds at most one row per key. Returns the numbers of upserted rows,
    deleted keys and rewritten partitions.
    """
    state_root(spark)
    if read_if_exists(spark, path) is None:
        # Nothing is stored that the rows have to meet, so they are written only once before they go into the table.
        written = prepare_partitions(path, upserts, None, partition_col)
        replace_prepared(spark, path)
        return {"upserted": written["rows"], "deleted": 0, "partitions": written["partitions"]}

    upserts = Steps(spark, "merges").keep(upserts)  # compressed, unlike a checkpoint
    n_up = upserts.count()
    gone = deletes.select(*keys).distinct().checkpoint() if deletes is not None else None
    n_del = gone.count() if gone is not None else 0
    stored = read_if_exists(spark, path)

    merged_keys = upserts.select(*keys)
    if gone is not None:
        merged_keys = merged_keys.unionByName(gone)
    index = stored.select(*keys, partition_col)
    hit = index.join(merged_keys, _null_safe(index, merged_keys, keys), "left_semi").select(partition_col)
    affected = hit.unionByName(upserts.select(partition_col)).distinct()
    values = [r[0] for r in affected.collect()]
    if not values:
        return {"upserted": n_up, "deleted": n_del, "partitions": 0}

    old = stored.where(F.col(partition_col).isin(values))
    kept = old.join(merged_keys, _null_safe(old, merged_keys, keys), "left_anti")
    prepare_partitions(path, kept.unionByName(upserts.select(*stored.columns)), values, partition_col)
    replace_prepared(spark, path)
    log.info("merge into %s: %d upserted, %d deleted, %d partitions", path, n_up, n_del, len(values))
    return {"upserted": n_up, "deleted": n_del, "partitions": len(values)}


def bucket_of(keys: Sequence[str], buckets: int):
    """Hash bucket of a key, the partition column of id-keyed stores."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
