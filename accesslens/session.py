"""Session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared, fault-tolerant file
system on a cluster), or under the checkpoint folder the application has set.
Only a local session without either gets a fresh local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "accesslens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (UI off, UTC, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Read from ``spark.checkpoint.dir``, else the folder set with
    ``setCheckpointDir``. Without either, a local session gets a fresh folder
    for as long as it lasts; on a cluster that is an error, because each
    machine would write to its own disk.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="accesslens-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    What follows reads the stored rows, so a lost executor costs a file read
    instead of the whole upstream plan, and the planner knows the true size.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small result once and cut its lineage (a reliable checkpoint).

    Used for reports that a plan reads twice, e.g. as a join key filter and as
    the rows to annotate, which Spark would otherwise compute twice.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
