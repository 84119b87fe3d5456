"""Sinks: where jobs write, and how they write without ever replacing data.

Result tables are written once, into a folder the job run owns: a write never
replaces or deletes what is already at its target, and Spark refuses to write
where a table already is. A job that is run again after a stop writes into a
new run folder (:func:`run_folder`). Output files are committed by Spark's
output committer, so a task or executor lost mid-write leaves nothing visible
and its retry writes the files again.

Tables that grow (the product table, stream outputs) are written by
Structured Streaming file sinks instead: their commit log records each batch
once, so a restarted job adds every input row exactly once, again without
deleting anything (see :mod:`catalink.streaming`).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and stream checkpoints.

    It is the session's checkpoint directory (``spark.checkpoint.dir``, or one
    set with ``SparkContext.setCheckpointDir``), which a cluster places on
    storage every executor can reach. Only a local-mode session without one
    gets a fresh folder of its own, since there every task runs on this machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None:
        root = sc.getCheckpointDir() or root
        if not root and sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="catalink-"))
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint directory is set: configure spark.checkpoint.dir "
            "or call SparkContext.setCheckpointDir with a shared folder"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new Parquet table at ``path``; fails if a table is already there."""
    df.write.mode("errorifexists").parquet(path)


def read_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A table written by a job or a file sink, in the given columns.

    A file sink's folder is read through its commit log, so files of batches
    that never committed are ignored.
    """
    return spark.read.schema(schema).parquet(path)
