"""Where jobs put the tables they write for themselves.

Jobs that publish tables without an explicit output folder write under the
session's checkpoint folder (`spark.checkpoint.dir`), the shared folder a
cluster names for durable intermediate data. Only a local-mode session
without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    folder = tempfile.mkdtemp(prefix="tally-work-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder name under the work folder for one run of a job."""
    stamp = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    return f"{work_dir(spark).rstrip('/')}/tally-runs/{name}-{stamp}"


def saved(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder, so lost executors cannot lose it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint()
