"""Window statistics and counts that later messages still correct.

Each micro-batch adds partial results.  Readers merge the parts of a window or day into one
row, so a late reading corrects a window that was complete before.  From time to time all
parts so far are merged into one, which keeps reads short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.functions.time import duration_micros
from sensorlake.streaming.versions import Versions

WINDOW_PARTS = (
    StructType()
    .add("window_start", "timestamp")
    .add("window_end", "timestamp")
    .add("sensor_type", "string")
    .add("total", "double")
    .add("min_value", "double")
    .add("max_value", "double")
    .add("observation_count", "long")
    .add("anomaly_count", "long")
    .add("newest", "timestamp")
)
REJECT_PARTS = StructType().add("reason", "string").add("ingestion_day", "date").add("messages", "long")
# So many versions are merged into one.
MERGE_EVERY = 50


def window_parts(curated: DataFrame, window: str) -> DataFrame:
    """What one micro-batch adds to each window."""
    return curated.groupBy(F.window("event_time", window).alias("w"), "sensor_type").agg(
        F.sum("value").alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("observation_count"),
        F.count_if("is_anomaly").alias("anomaly_count"),
        F.max("event_time").alias("newest"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *WINDOW_PARTS.names[2:])


def merged_windows(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start", "window_end", "sensor_type").agg(
        F.sum("total").alias("total"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("observation_count").alias("observation_count"),
        F.sum("anomaly_count").alias("anomaly_count"),
        F.max("newest").alias("newest"),
    )


def reject_parts(rejected: DataFrame) -> DataFrame:
    """What one micro-batch adds to the rejected messages of each reason and ingestion day."""
    return rejected.groupBy("reason", F.to_date("ingestion_time").alias("ingestion_day")).agg(F.count(F.lit(1)).alias("messages"))


def merged_rejects(parts: DataFrame) -> DataFrame:
    return parts.groupBy("reason", "ingestion_day").agg(F.sum("messages").alias("messages"))


class MergedParts:
    """A versioned table of parts, merged by ``merge``."""

    def __init__(self, versions: Versions, name: str, schema: StructType, merge):
        self.versions, self.name, self.schema, self.merge = versions, name, schema, merge

    def add(self, parts: DataFrame, version: int) -> None:
        self.versions.write(parts.coalesce(1), self.name, version)
        if version % MERGE_EVERY == MERGE_EVERY - 1:
            # The new part isn't published yet, but it is complete.
            self.versions.write(self._read(version - 1).unionByName(self._part(version)), f"{self.name}_merged", version)

    def _part(self, version: int) -> DataFrame:
        return self.versions.read(self.name, self.schema, since=version, to=version)

    def _read(self, last: int) -> DataFrame:
        merged = (last + 1) // MERGE_EVERY * MERGE_EVERY - 1
        parts = self.versions.read(self.name, self.schema, since=merged + 1, to=last)
        if merged >= 0:
            parts = parts.unionByName(self.versions.read(f"{self.name}_merged", self.schema, since=merged, to=merged))
        return self.merge(parts).select(*self.schema.names)

    def read(self) -> DataFrame:
        """One row per group, as of the newest published version."""
        return self._read(self.versions.newest())


def closed_windows(windows: DataFrame, watermark: str) -> DataFrame:
    """The merged windows that the newest reading has left behind by ``watermark``, one row each."""
    reached = windows.agg((F.unix_micros(F.max("newest")) - duration_micros(watermark)).alias("reached"))
    return windows.crossJoin(F.broadcast(reached)).where(F.unix_micros("window_end") <= F.col("reached")).select(
        "sensor_type",
        "window_start",
        "window_end",
        (F.col("total") / F.col("observation_count")).alias("mean_value"),
        "min_value",
        "max_value",
        "observation_count",
        "anomaly_count",
    )
