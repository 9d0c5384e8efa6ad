"""Where jobs write their tables, models and streaming checkpoints.

Jobs that must leave written results put them under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a real cluster).
Intermediate tables, models and streams take a fresh sub-folder per run; the
results of a job over a snapshot have one folder that stays the same.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root or not sc.getCheckpointDir():
        if not root and sc.master.startswith("local"):
            # A single-machine session has no shared file system to name, so
            # its own scratch folder is the shared folder.
            root = tempfile.mkdtemp(prefix="coursepulse-")
        if not root:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared checkpoint folder."""
    run = run_id or uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/coursepulse/{job}/{run}"


def result_dir(spark: SparkSession, job: str, snapshot: str) -> str:
    """The folder of the results of ``job`` over the folder ``snapshot``, the same for every run."""
    return f"{checkpoint_root(spark)}/coursepulse/{job}/results-{hashlib.sha1(snapshot.encode()).hexdigest()[:16]}"
