"""Session helpers: building a session and locating shared working folders.

Jobs that cut lineage (distributed ranking) or keep state (streaming) need a
folder every executor can reach. The cluster names it in
``spark.checkpoint.dir``; only a local-mode session without that setting gets
a private temporary folder, which is never used on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "patronscope") -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder and register it with the context.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context).
    In local mode without either, a private temporary folder is created once
    per process. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # the context appends a random child folder; its parent is the shared root
        return os.path.dirname(current.rstrip("/"))
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = _LOCAL_FALLBACK.get("root")
    if root is None:
        root = tempfile.mkdtemp(prefix="patronscope-ckpt-")
        _LOCAL_FALLBACK["root"] = root
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for one output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
