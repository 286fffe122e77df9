"""Where jobs keep their staging data, checkpoints and written tables.

On a cluster this is the shared folder named by ``spark.checkpoint.dir`` (an
object store or distributed file system that every executor can reach). A
machine-local temporary folder is only chosen when that setting is unset and
Spark runs in local mode, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs if missing."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "staging, checkpoints and tables"
        )
    local = tempfile.mkdtemp(prefix="vitrine-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run, under the shared folder; never reused."""
    return f"{shared_dir(spark)}/vitrine/{purpose}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark can reach."""
    jvm, hadoop = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(hadoop).exists(folder)
