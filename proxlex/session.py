"""Spark session defaults and the shared work folder.

Jobs that must cut lineage or keep state (streams, incremental tables) write
under the folder named by ``spark.checkpoint.dir``.  On a cluster that
setting names shared storage; it is read from the session and only filled in
with a fresh local folder when the session runs in local mode without one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "proxlex",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution, UTC time and Arrow transfer on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one gets a new folder under the system
    temporary directory; any other session without one is an error, since a
    machine-local folder would not be shared by executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="proxlex-checkpoints-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    sub = f"proxlex/{purpose}/{uuid.uuid4().hex}"
    if "://" in root:
        return f"{root}/{sub}"
    path = os.path.join(root[len("file:"):] if root.startswith("file:") else root, sub)
    os.makedirs(path, exist_ok=True)
    return path
