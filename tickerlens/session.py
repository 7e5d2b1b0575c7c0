"""Session settings the jobs rely on, and the shared state folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tickerlens", master: str | None = None, **conf: str) -> SparkSession:
    """A session with UTC time, adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


class SharedFolderMissing(RuntimeError):
    """The session runs on a cluster and names no shared folder for job state."""


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Uses the cluster's ``spark.checkpoint.dir``. A session on one machine may leave that
    unset: then it is a folder in the session's warehouse directory, which also becomes
    the checkpoint directory. On a cluster, where that folder may be local to each
    machine, the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise SharedFolderMissing("set spark.checkpoint.dir to a folder that all machines share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_tickerlens_state"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Default location of stored stage tables: ``spark.tickerlens.store.dir``, else the warehouse."""
    root = spark.conf.get("spark.tickerlens.store.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tickerlens"
    return root.rstrip("/")
