"""Stream sources over landed Parquet files, and the shared run-to-completion helper."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.config import FETCH_ORDER
from tickerlens.operators.dedup import first_per_key
from tickerlens.operators.merge import bucket_of, merge_partitions, read_if_exists
from tickerlens.session import state_root, store_root

log = logging.getLogger(__name__)

BUCKET = "_bucket"


def landed_stream(
    spark: SparkSession, folder: str, table: str, schema: T.StructType, files_per_trigger: int = 16
) -> DataFrame:
    """Stream the Parquet files of ``table`` landed in ``folder``, oldest first, with a declared schema.

    A table may be a file ``<table>.parquet``, a folder of that name, or files and folders
    ``<table>-*.parquet``; what lands later in any of them is picked up.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{folder.rstrip('/')}/{table}*.parquet")
    )


def locations(spark: SparkSession, name: str, folder: str, store_dir: str | None) -> tuple[str, str]:
    """(checkpoint folder, table folder) of one streaming job over one input folder."""
    key = hashlib.sha1(f"{folder}|{store_dir}".encode()).hexdigest()[:16]
    checkpoint = f"{state_root(spark)}/streams/{name}/{key}"
    table = store_dir or f"{store_root(spark)}/streams/{name}/{key}"
    return checkpoint, table


def keyed_sink(
    table: str, keys: list[str], buckets: int, prepare: Callable[[DataFrame, int], tuple[DataFrame, DataFrame | None]]
):
    """A foreachBatch function merging each micro-batch's updated keys into ``table``.

    ``prepare(batch, batch_id)`` returns the rows to upsert and the keys to
    delete. Rows are bucketed by a hash of the key; a replayed batch rewrites the
    same buckets with the same rows, so a restart never doubles rows.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        upserts, deletes = prepare(batch, batch_id)
        upserts = upserts.withColumn(BUCKET, bucket_of(keys, buckets))
        stats = merge_partitions(batch.sparkSession, table, upserts, keys, BUCKET, deletes)
        log.info("batch %d into %s: %s", batch_id, table, stats)

    return sink


def run_available(stream: DataFrame, sink, checkpoint: str, name: str) -> None:
    """Process everything landed so far (update mode), then stop; progress lives in ``checkpoint``."""
    query = (
        stream.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def merge_first_seen(
    stream: DataFrame, table: str, key: str, buckets: int, build: Callable[[DataFrame], DataFrame], checkpoint: str, name: str
) -> None:
    """Bring ``table`` up to date with all feed rows landed so far, by one merge on ``key``.

    Micro-batches only store their rows, each in a folder of its own beside the checkpoint,
    which a repeated batch writes again. So the work doesn't grow with the number of
    batches, and no state is held in memory. Then every id with new rows gets its first row
    in fetch order, late rows included. ``build`` turns these rows into those of the table;
    an id that it leaves out is deleted there. After a stop, the next run merges the same
    ids once more, which changes nothing.
    """
    spark, landed, merged = stream.sparkSession, f"{checkpoint}_rows", f"{checkpoint}_merged"

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landed}/batch={batch_id}")

    run_available(stream, store, checkpoint, name)
    rows, done = read_if_exists(spark, landed), read_if_exists(spark, merged)
    last = done.agg(F.max("batch")).first()[0] if done is not None else None
    newest = rows.agg(F.max("batch")).first()[0] if rows is not None else None
    if newest is None or newest == last:
        return
    ids = rows.where(F.col("batch") > (-1 if last is None else last)).select(F.col("id").alias(key)).distinct()
    if last is not None:
        rows = rows.join(ids, rows["id"].eqNullSafe(ids[key]), "left_semi")
    firsts = first_per_key(rows.drop("batch"), ["id"], FETCH_ORDER)
    upserts = build(firsts).withColumn(BUCKET, bucket_of([key], buckets))
    log.info("batches up to %d into %s: %s", newest, table, merge_partitions(spark, table, upserts, [key], BUCKET, ids))
    spark.createDataFrame([(newest,)], "batch long").write.mode("overwrite").parquet(merged)
