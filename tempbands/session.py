"""Session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC day boundaries, adaptive execution with skew
# handling, and an explicit broadcast threshold so only small sides broadcast.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tempbands",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    a local-mode session without one gets a fresh temporary folder, as in
    tests; on a cluster an unset folder is an error, because a machine-local
    path would not be visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tempbands-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def durable(df: DataFrame) -> DataFrame:
    """Store ``df`` in the cluster's shared checkpoint folder and read it from there.

    Later steps then see fixed rows, also after an executor is lost, and the
    work above is not repeated.
    """
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def stored(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` as compressed Parquet in the shared checkpoint folder and read it from there.

    Unlike a checkpoint, the stored table can be read in part and takes less room.  Writers and
    readers hold up to ``rows_at_once`` rows in memory, which matters where a row is large.
    """
    folder = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    writer = df.write.option("compression", "zstd")
    if rows_at_once:
        writer = writer.option("parquet.block.row.count.limit", rows_at_once)
    writer.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for one run's output."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "tempbands-work", f"{name}-{uuid.uuid4().hex[:12]}")
