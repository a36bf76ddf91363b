"""Session conventions shared by all jobs.

Event times are UTC.  Jobs that write (sinks, streaming checkpoints,
quarantine tables) place their output under the shared folder that the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Interpret and display timestamps in UTC for this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and Spark runs in local mode, a fresh folder is made
    and set as the context's checkpoint folder so later calls agree; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    # The setting itself cannot change in a running session; the context's
    # checkpoint folder can, and later calls find it there.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
