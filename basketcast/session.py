"""Session helpers: where jobs may write, and a session for local runs.

Jobs that store tables (daily counts, training tables, predictions, stream
checkpoints) write below the shared checkpoint folder that the cluster names
in ``spark.checkpoint.dir``.  That folder is read from the session; a local
session without one gets a fresh folder under the system temp directory.  On a
cluster a machine-local folder would be lost with its executor, so an unset
setting is an error there.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context).
    Only a local-mode session without either gets a new temp folder, which is
    registered on the context (the setting itself is fixed at startup).
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; jobs need a shared folder to "
                "store tables and checkpoints on a cluster"
            )
        root = tempfile.mkdtemp(prefix="basketcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path below the checkpoint root for one run."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}basketcast/{name}-{uuid.uuid4().hex[:12]}"


def tables_root(spark: SparkSession) -> str:
    """The folder of tables that keep their path from run to run."""
    return f"{checkpoint_root(spark).rstrip('/')}/basketcast/tables"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system ``path`` names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "basketcast") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("BASKETCAST_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
