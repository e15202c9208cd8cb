"""Shared storage locations taken from the Spark session.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach. In
local mode with no such setting (tests, a laptop), a fresh local folder is
created and registered as the checkpoint folder; on a cluster an unset
setting is an error, since a machine-local folder would not survive the loss
of that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="quill-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
