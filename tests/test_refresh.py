"""The stored refresh: stamps equal as_of, and a re-run (also after a stop) rewrites identical tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import canonical
from tickerlens.plans import stages


def stored(spark, base):
    return {name: canonical(spark.read.parquet(os.path.join(base, name)).collect()) for name in stages.STAGE_TABLES}


def test_rerun_gives_identical_tables(spark, sf0001, tmp_dir):
    as_of = "2025-12-31 23:59:59"
    counts = stages.run_refresh(spark, sf0001, as_of, store_dir=tmp_dir)
    first = stored(spark, tmp_dir)
    assert counts["portfolio_signals"] == len(first["portfolio_signals"])
    stamp = dt.datetime(2025, 12, 31, 23, 59, 59)
    signals = spark.read.parquet(os.path.join(tmp_dir, "portfolio_signals"))
    assert signals.where(F.col("Assistant_Generated_At") != F.lit(stamp)).count() == 0
    assert signals.where(F.col("Generated_At") != F.lit(stamp)).count() == 0
    # A stop after stage 2: only the first two tables were rewritten before the next full run.
    stages.news_raw(spark, sf0001, as_of).write.mode("overwrite").parquet(os.path.join(tmp_dir, "news_raw"))
    stages.run_refresh(spark, sf0001, as_of, store_dir=tmp_dir)
    assert stored(spark, tmp_dir) == first
