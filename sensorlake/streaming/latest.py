"""Live latest reading per sensor type, kept up to date as the log streams in.

A streaming aggregation keeps, per sensor type, the candidate with the
greatest payload timestamp (ties: greater partition, then offset) in Spark's
state store, so it survives restarts through the checkpoint.  Candidates are
chosen as the tail lookup chooses them: no validation, the payload's sensor
field decides, unparseable payloads are skipped.

In update mode a micro-batch reports every sensor type it touched.  The sink
compares those rows with the previous version of the latest table and records
a change only where a later reading replaced the current one.  Each batch
writes its own version folder, overwriting it on a replay, so a restart neither
loses nor repeats a change.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import log_scans
from sensorlake.sources.paths import path_exists

LATEST_SCHEMA = (
    "sensor_type string, event_json string, event_timestamp_ms bigint, "
    "topic string, partition int, offset bigint, key string"
)
_VERSION = re.compile(r"^batch_id=(\d+)$")


def latest_readings_stream(log_stream: DataFrame, sensor_types: tuple[str, ...]) -> DataFrame:
    """Streaming aggregation: the latest candidate per listed sensor type."""
    return log_scans.latest_readings(log_stream, sensor_types)


@dataclass
class LatestReadingsSink:
    """``foreachBatch`` sink keeping ``latest/batch_id=N`` versions and ``changes/batch_id=N``.

    Completed versions are listed once, when the sink first runs, and then
    tracked in memory, so a long-running stream does not list a growing
    folder on every micro-batch.
    """

    root: str
    _known: list[int] | None = None

    def versions(self, spark: SparkSession) -> list[int]:
        if self._known is None:
            self._known = self._list_versions(spark)
        return list(self._known)

    def _list_versions(self, spark: SparkSession) -> list[int]:
        path = f"{self.root}/latest"
        if not path_exists(spark, path):
            return []
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = []
        for status in fs.listStatus(hpath):
            match = _VERSION.match(status.getPath().getName())
            if match and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(match.group(1)))
        return sorted(found)

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest table as of the last completed batch before ``before``."""
        versions = [v for v in self.versions(spark) if before is None or v < before]
        if not versions:
            return spark.createDataFrame([], LATEST_SCHEMA)
        return spark.read.schema(LATEST_SCHEMA).parquet(f"{self.root}/latest/batch_id={versions[-1]}")

    def changes(self, spark: SparkSession) -> DataFrame:
        path = f"{self.root}/changes"
        if not path_exists(spark, path):
            return spark.createDataFrame([], LATEST_SCHEMA + ", batch_id bigint")
        return spark.read.parquet(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = self.current(spark, before=batch_id)
        identity = ["sensor_type", "partition", "offset"]
        changed = batch.join(F.broadcast(previous.select(*identity)), identity, "left_anti")
        changed.write.mode("overwrite").parquet(f"{self.root}/changes/batch_id={batch_id}")
        touched = changed.select("sensor_type")
        latest = previous.join(F.broadcast(touched), "sensor_type", "left_anti").unionByName(
            spark.read.parquet(f"{self.root}/changes/batch_id={batch_id}")
        )
        latest.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/latest/batch_id={batch_id}")
        self._known = sorted(set(self.versions(spark)) | {batch_id})


def start_latest_readings(
    log_stream: DataFrame,
    sensor_types: tuple[str, ...],
    root: str,
    *,
    checkpoint: str | None = None,
    trigger: str | None = "20 seconds",
    available_now: bool = False,
) -> tuple[StreamingQuery, LatestReadingsSink]:
    """Start the live latest-reading query; returns it with its sink for reading results."""
    sink = LatestReadingsSink(root)
    writer = (
        latest_readings_stream(log_stream, sensor_types)
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint or f"{root}/_checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start(), sink
