"""What single devices went through: runs of anomalous readings, and silences.

One busy device may send a large share of all readings.  Both operators therefore
summarise short spans of time first, and only the summaries of a device meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import duration_micros

DEVICE = ("sensor_source", "sensor_type")


def anomaly_incidents(curated: DataFrame) -> DataFrame:
    """Unbroken runs of anomalous readings per device and sensor type, one row each.

    Readings count in the order of their event time, then topic, partition and offset.
    ``resolved_at`` is the time of the normal reading that follows, null while there is
    none; ``topic, partition, offset`` are those of the run's first reading.

    Runs are found within each minute.  A minute's first and last run may go on in
    other minutes, so these are joined; all runs between them are complete.
    """
    order = ["event_timestamp_ms", "topic", "partition", "offset"]
    readings = curated.select(
        *DEVICE, *order, "event_time", "value", "is_anomaly", F.floor(F.col("event_timestamp_ms") / 60_000).alias("minute")
    )
    in_minute = Window.partitionBy(*DEVICE, "minute").orderBy(*order)
    turned = F.coalesce(F.col("is_anomaly") != F.lag("is_anomaly").over(in_minute), F.lit(False)).cast("int")
    runs = (
        readings.withColumn("turned", turned)
        .withColumn("run", F.sum("turned").over(in_minute))
        .groupBy(*DEVICE, "minute", "run", "is_anomaly")
        .agg(
            F.min(F.struct(*order, "event_time")).alias("first"),
            F.max("event_time").alias("last_at"),
            F.count(F.lit(1)).alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .withColumn("next_at", F.lead("first.event_time").over(Window.partitionBy(*DEVICE, "minute").orderBy("run")))
    )
    at_edge = (F.col("run") == 0) | F.col("next_at").isNull()
    over_minutes = Window.partitionBy(*DEVICE).orderBy("minute", "run")
    goes_on = (F.col("run") == 0) & (F.col("is_anomaly") == F.lag("is_anomaly").over(over_minutes))
    joined = (
        runs.where(at_edge)
        .withColumn("begins", F.when(goes_on, 0).otherwise(1))
        .withColumn("incident", F.sum("begins").over(over_minutes))
        .groupBy(*DEVICE, "incident", "is_anomaly")
        .agg(
            F.min("first").alias("first"),
            F.max("last_at").alias("last_at"),
            F.sum("readings").alias("readings"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.max_by("next_at", F.struct("minute", "run")).alias("next_at"),
        )
        .withColumn(
            "next_at",
            F.coalesce("next_at", F.lead("first.event_time").over(Window.partitionBy(*DEVICE).orderBy("incident"))),
        )
    )
    columns = [*DEVICE, "is_anomaly", "first", "last_at", "next_at", "readings", "min_value", "max_value"]
    return (
        runs.where(~at_edge).select(*columns).unionByName(joined.select(*columns))
        .where("is_anomaly")
        .select(
            "first.topic",
            "first.partition",
            "first.offset",
            *DEVICE,
            F.col("first.event_time").alias("started_at"),
            F.col("last_at").alias("last_anomaly_at"),
            F.col("next_at").alias("resolved_at"),
            "readings",
            "min_value",
            "max_value",
        )
    )


def device_outages(curated: DataFrame, log: DataFrame, min_silence: str = "24 hours") -> DataFrame:
    """Periods longer than ``min_silence`` in which no valid reading of a device arrived.

    A silence lasts until the next arrival, or up to the newest message of the ``log``
    with ``silent_until`` null.  Spans as long as ``min_silence`` hold no silence within,
    so each is reduced to its first and last arrival before they are compared.
    """
    least = duration_micros(min_silence)
    arrivals = curated.select("sensor_source", F.unix_micros("ingestion_time").alias("at"))
    spans = arrivals.groupBy("sensor_source", F.floor(F.col("at") / F.lit(least)).alias("span")).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    next_arrival = F.lead("first").over(Window.partitionBy("sensor_source").orderBy("span"))
    newest = log.agg(F.unix_micros(F.max("timestamp")).alias("log_end"))
    silence = F.coalesce("until", "log_end") - F.col("last")
    return (
        spans.withColumn("until", next_arrival)
        .crossJoin(F.broadcast(newest))
        .where(silence > least)
        .select(
            "sensor_source",
            F.timestamp_micros("last").alias("silent_from"),
            F.timestamp_micros("until").alias("silent_until"),
            (silence / F.lit(1_000_000.0)).alias("silent_seconds"),
        )
    )
