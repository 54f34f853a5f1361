"""Where jobs keep what they write: a folder under the cluster's shared checkpoint directory.

The base is the session's ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory).  Only when neither is set in a local session
does gapwatch create a scratch folder and register it as the checkpoint
directory; on a cluster that is an error, since each machine would write to
its own disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_base(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="gapwatch-")
        spark.sparkContext.setCheckpointDir(base)
    return base


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared base (never reused)."""
    return os.path.join(shared_base(spark), "gapwatch", job, uuid.uuid4().hex)
