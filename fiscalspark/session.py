"""Session helpers: shared work folders taken from the session's settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system; without it the job
    stops here rather than write to a folder only one machine can see. Only a
    local session (``local[...]`` master, as in tests) gets a fresh folder of
    its own when the setting is absent.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        d = sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set: it must name a folder on a shared file system")
        import tempfile

        d = tempfile.mkdtemp(prefix="fiscalspark-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for the outputs of jobs."""
    return os.path.join(checkpoint_root(spark), "fiscalspark", *parts)


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unique folder under the shared work root."""
    return work_dir(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")
