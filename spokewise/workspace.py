"""Where jobs write their tables: a fresh folder under the session's checkpoint dir.

The cluster names a shared folder in ``spark.checkpoint.dir``; every job run
writes under its own new sub-folder there, so runs never collide. Only a
local-mode session without that setting gets a scratch folder of its own; a
cluster session without it is an error rather than a write to one machine's
disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/spokewise/{job}-{uuid.uuid4().hex[:12]}"
