"""Input tables by name, and stage-table writes by full replacement."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as Parquet under ``data_dir``, with its declared schema."""
    from tickerlens.schemas import INPUTS

    reader = spark.read
    if name in INPUTS:
        reader = reader.schema(INPUTS[name])
    return reader.parquet(table_path(data_dir, name))


class SchemaMismatch(ValueError):
    """A stage table does not have its declared schema."""


def check_schema(df: DataFrame, schema: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless ``df`` has exactly the declared column names and types."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: expected columns {want}, got {got}")


def overwrite_table(
    df: DataFrame,
    path: str,
    *,
    schema: T.StructType | None = None,
    name: str = "table",
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    table: str | None = None,
) -> None:
    """Replace the rows of the table stored at ``path``, which the catalog lists as ``table`` if that is given.

    With ``schema`` the frame is checked against the declared schema first and the
    write is refused on a mismatch, so a replacement cannot silently change the
    table's shape. Without it the schema is replaced along with the rows.
    """
    if schema is not None:
        check_schema(df, schema, name)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if table:
        writer.option("path", path).saveAsTable(table)
    else:
        writer.save(path)
    log.info("wrote %s to %s", name, table or path)
