"""Lineage cuts for iterative jobs.

Checkpoints go to the shared folder named by the session's
``spark.checkpoint.dir``.  Only when the session names none, a folder below
the session's warehouse directory is used, which is shared storage on a
cluster as well.

Nothing reads the shuffle files behind a checkpoint again.  Spark would keep
them until the driver collects its garbage, so that those of all steps add up on
the executors' disks; here they go as soon as their checkpoint is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_RELEASE_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting one below the warehouse if unset."""
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured:
        root = configured
    else:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return _releasing_shuffles(df).checkpoint(eager=True)


def _releasing_shuffles(df: DataFrame) -> DataFrame:
    """``df`` as a query of its own that drops its shuffle files when it ends.  A query takes the
    setting over when it is made, so the session has it for that moment only."""
    conf = df.sparkSession.conf
    before = conf.get(_RELEASE_SETTING, None)
    conf.set(_RELEASE_SETTING, "true")
    try:
        return df.select("*")
    finally:
        conf.unset(_RELEASE_SETTING) if before is None else conf.set(_RELEASE_SETTING, before)
