"""Spark session defaults and the per-run workspace for published tables.

Published tables, checkpoints and stream progress live under the folder the
cluster names in ``spark.checkpoint.dir``. Each application run gets its own
sub-folder (named by the Spark application id), so a run only ever replaces
files that it wrote itself.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(app_name: str = "emberline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; the session time zone is UTC so that timestamp casts used by the
    streaming jobs are stable.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The value comes from ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder, which is then
    registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    app = sc.applicationId
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="emberline-ckpt-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[app])
    return _LOCAL_FALLBACK[app]


def persistent_state(spark: SparkSession, *parts: str) -> str:
    """Path of a table that later runs go on with, whichever application they belong to."""
    return os.path.join(checkpoint_root(spark), "emberline", "state", *parts)


def workspace(spark: SparkSession, *parts: str) -> str:
    """Path of a table or state folder that belongs to this application run."""
    app = spark.sparkContext.applicationId
    return os.path.join(checkpoint_root(spark), "emberline", app, *parts)
