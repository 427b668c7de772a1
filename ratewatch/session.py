"""Where jobs put the tables they write.

Jobs that write (changelogs, snapshots, stream checkpoints) need a folder
every executor can reach. That is the cluster's ``spark.checkpoint.dir``.
Only a local-mode session without one gets a private temporary folder, so
tests and laptops work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Falls back to ``SparkContext.getCheckpointDir()``. A local-mode session
    with neither gets a new temporary folder, which is also set as its
    checkpoint folder. On a cluster a missing setting is an error: a
    machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; ratewatch needs a folder shared "
            "by all executors for the tables and checkpoints it writes")
    root = tempfile.mkdtemp(prefix="ratewatch-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/ratewatch/{name}-{uuid.uuid4().hex[:12]}"


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, so that code outside Spark opens the same file system.

    A path without one lies on the cluster's default file system.
    """
    if urlsplit(path).scheme:
        return path
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    default = hadoop.FileSystem.getDefaultUri(spark.sparkContext._jsc.hadoopConfiguration())
    return hadoop.Path(path).makeQualified(default, hadoop.Path("/")).toString()


def table_path(data_dir: str, table: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")
