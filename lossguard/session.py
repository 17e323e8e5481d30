"""Session settings every job relies on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
ROWS_PER_TASK = 250_000  # input rows that one task sorts in memory


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Check times, cutoffs, calendar days and message times are all defined in
    UTC, so every job sets this before it builds a plan.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and the tables a job writes for itself.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh private folder, which is then recorded
    in the setting so the rest of the session uses the same place.
    """
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(_CHECKPOINT_CONF, None)
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_CONF} to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="lossguard-")
        spark.conf.set(_CHECKPOINT_CONF, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    path = f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df):
    """Compute ``df`` once for all the branches of a plan that read it.

    Used on small intermediate results (checks, decisions) that several
    branches read: the plan then reads the stored copy instead of
    re-deriving it from the raw tables in every branch. The copy is written
    to the shared checkpoint folder, so it survives the loss of an executor
    and the returned DataFrame stays valid however late it is used.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tasks_for(df) -> int:
    """Number of tasks in which ``df`` is sorted, so that a task's memory doesn't grow with the table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
