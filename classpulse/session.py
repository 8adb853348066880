"""Session helpers: a shared working folder for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile

from pyspark import StorageLevel
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session with no
    such setting (a test or a laptop) gets a fresh private folder, which is
    then recorded in the session so later calls agree.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for its tables"
        )
    value = tempfile.mkdtemp(prefix="classpulse-")
    spark.conf.set(CHECKPOINT_CONF, value)
    spark.sparkContext.setCheckpointDir(os.path.join(value, "rdd-checkpoints"))
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints go to the shared folder; returns the folder."""
    jsc = spark.sparkContext._jsc.sc()
    current = jsc.getCheckpointDir()
    if current.isDefined():
        return current.get()
    folder = os.path.join(shared_dir(spark), "rdd-checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage,
    for a result that several later steps read (survives losing executors)."""
    ensure_checkpoint_dir(df.sparkSession)
    # Persisting first lets the checkpoint write reuse the computed partitions
    # instead of running the plan a second time.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def local_session(app_name: str = "classpulse", partitions: int = 8) -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master("local[*]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
