"""Where jobs keep their own output when the caller names no location.

Scratch output goes under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder, so
that a lost executor or a restarted driver still finds it. The setting is
read from the session; callers (tests, local runs) set it where it is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    On a cluster it must be configured (``spark.checkpoint.dir``); a session
    in local mode without one gets a fresh folder of its own, since there the
    local disk is the whole cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write need a shared folder")
        root = tempfile.mkdtemp(prefix="tilescope-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the configured checkpoint folder with the SparkContext so that
    ``DataFrame.checkpoint()`` writes there; returns it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tilescope/{job}/{uuid.uuid4().hex}"
