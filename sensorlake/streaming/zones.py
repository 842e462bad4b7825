"""Streaming definitions of the lake zones.

Each zone is an independent query over the log with its own checkpoint, so
one zone's recovery never waits on another's.  All sinks append partitioned
Parquet; the file sink's commit log together with the checkpointed source
offsets makes every zone exactly-once across restarts.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sensorlake.functions.rules import SensorRules
from sensorlake.functions.time import duration_micros
from sensorlake.operators import ingest
from sensorlake.schemas import (
    CONSUMPTION_PARTITIONS,
    CONSUMPTION_SCHEMA,
    CURATED_PARTITIONS,
    QUARANTINE_PARTITIONS,
    RAW_PARTITIONS,
    column_names,
)

CONSUMPTION_USE_CASE = "sensor_averages"
DEFAULT_WATERMARK = "2 minutes"
DEFAULT_WINDOW = "5 minutes"
DEFAULT_TRIGGER = "20 seconds"


def raw_stream(log_stream: DataFrame) -> DataFrame:
    return ingest.raw_rows(log_stream)


def curated_stream(log_stream: DataFrame, rules: SensorRules) -> DataFrame:
    return ingest.curate(log_stream, rules)


def quarantine_stream(log_stream: DataFrame, rules: SensorRules) -> DataFrame:
    return ingest.quarantine_rows(log_stream, rules)


# Microseconds from 0001-01-01T00:00:00Z to the Unix epoch (719,162 whole days).
EPOCH_SHIFT_MICROS = 62_135_596_800 * 1_000_000

def watermark_shift_micros(window: str) -> int:
    """The smallest whole number of windows covering year 1 to the Unix epoch."""
    length = duration_micros(window)
    return -(-EPOCH_SHIFT_MICROS // length) * length


def window_statistics_stream(
    curated: DataFrame, watermark: str = DEFAULT_WATERMARK, window: str = DEFAULT_WINDOW
) -> DataFrame:
    """Tumbling-window statistics per sensor type, emitted once when the watermark closes a window.

    The watermark follows only curated readings, since it is declared after
    validation; rejected messages cannot move it.  Readings for a window that
    has already closed are dropped here but still reach the raw and curated zones.

    A stream's first watermark is the Unix epoch, which would drop every
    reading dated before 1970 in the first micro-batch.  Windows and the
    watermark are therefore tracked on event time shifted by a whole number of
    windows so that year 1 maps past the epoch; the shift keeps window
    alignment and the order in which windows close, and is undone on output.
    """
    shift = watermark_shift_micros(window)
    shifted = curated.withColumn(
        "_shifted_time", F.timestamp_micros(F.unix_micros("event_time") + F.lit(shift))
    )
    agg = (
        shifted.withWatermark("_shifted_time", watermark)
        .groupBy(F.window("_shifted_time", window).alias("w"), "sensor_type")
        .agg(
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count(F.lit(1)).alias("observation_count"),
            F.count_if(F.col("is_anomaly")).alias("anomaly_count"),
        )
    )
    start = F.timestamp_micros(F.unix_micros(F.col("w.start")) - F.lit(shift))
    end = F.timestamp_micros(F.unix_micros(F.col("w.end")) - F.lit(shift))
    return agg.select(
        "mean_value",
        "min_value",
        "max_value",
        "observation_count",
        "anomaly_count",
        start.alias("window_start"),
        end.alias("window_end"),
        F.lit(CONSUMPTION_USE_CASE).alias("use_case"),
        "sensor_type",
        F.year(start).alias("year"),
        F.month(start).alias("month"),
    ).select(*column_names(CONSUMPTION_SCHEMA))


def consumption_stream(
    log_stream: DataFrame,
    rules: SensorRules,
    watermark: str = DEFAULT_WATERMARK,
    window: str = DEFAULT_WINDOW,
) -> DataFrame:
    return window_statistics_stream(ingest.curate(log_stream, rules), watermark, window)


@dataclass(frozen=True)
class ZoneSink:
    """Where a zone's stream writes and checkpoints."""

    name: str
    path: str
    checkpoint: str
    partitions: tuple[str, ...]


ZONE_PARTITIONS = {
    "raw": RAW_PARTITIONS,
    "curated": CURATED_PARTITIONS,
    "consumption": CONSUMPTION_PARTITIONS,
    "quarantine": QUARANTINE_PARTITIONS,
}


def parquet_sink(
    stream: DataFrame,
    sink: ZoneSink,
    *,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> DataStreamWriter:
    """An append-only, partitioned Snappy Parquet sink with its own checkpoint.

    Each task writes the rows it read.  A log is ordered by time for the most part, so a task
    touches few folders, and a busy folder is written by as many tasks as read its rows.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink.path)
        .option("checkpointLocation", sink.checkpoint)
        .option("compression", "snappy")
        .partitionBy(*sink.partitions)
        .queryName(f"sensorlake_{sink.name}_{uuid.uuid4().hex[:8]}")
    )
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer
