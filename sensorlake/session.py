"""Session settings and the shared work folder.

All timestamps are interpreted in UTC.  Output that a job writes on its own
(stream checkpoints, zone folders of a self-contained run) goes below the
shared folder the cluster names in ``spark.checkpoint.dir``; a machine-local
temporary folder would not survive the loss of an executor or the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from sensorlake.errors import SensorLakeError

# Session settings every job relies on: UTC for all date parts and formats;
# JSON objects with a repeated key keep the key's last value (as JSON readers
# such as Python's do) instead of being rejected; and Parquet timestamps as
# INT64 microseconds, which carry min/max statistics so time filters can skip
# row groups (INT96 has none).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every sensorlake job depends on; returns the session."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise SensorLakeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the shared folder named by ``spark.checkpoint.dir``.

    The folder is handed to the SparkContext if it has none yet, so a session
    that names the folder only in its settings checkpoints there too.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/sensorlake/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_run_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder like ``new_run_folder``'s that is deleted when the block ends."""
    folder = new_run_folder(spark, job)
    try:
        yield folder
    finally:
        made_here = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        made_here.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made_here, True)
