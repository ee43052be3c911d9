"""Where jobs keep their intermediate and output files.

Jobs write prepared tables, warehouse databases, stream progress and reports
below one shared folder.  On a cluster that is the folder named by
``spark.checkpoint.dir`` (every executor can reach it, and it outlives lost
executors).  Only a local session without that setting gets a folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder, from ``spark.checkpoint.dir``.

    When it is unset, a local session gets a fresh temporary folder (registered as
    its checkpoint folder); any other session raises, because a machine-local
    folder is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="starmart-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the shared root for one job run."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    return f"{shared_root(spark)}/starmart/{safe}-{uuid.uuid4().hex[:12]}"


def new_database_name(label: str) -> str:
    """A unique catalog database name, so concurrent runs never share tables."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label).lower()
    return f"{safe}_{uuid.uuid4().hex[:10]}"
