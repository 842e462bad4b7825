"""Readings as values that last: what a device measured before, and how long a value held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import duration_micros
from sensorlake.operators.running import span_start

HOUR = 3_600_000_000


def paired_readings(curated: DataFrame, max_age: str = "10 minutes") -> DataFrame:
    """Each temperature reading with the latest humidity that the same device measured before it.

    The humidity may be as old as ``max_age`` and as new as the temperature; of equal times
    the greatest topic, partition and offset counts.  Without one, ``humidity`` and
    ``humidity_age_seconds`` are null.

    Time is cut into spans as long as ``max_age``, so a partner lies in the reading's own
    span or in the one before.  Each humidity reading therefore goes to two spans, and a
    device's spans are spread over many tasks.
    """
    length = duration_micros(max_age) // 1000
    at, asks = F.col("event_timestamp_ms"), F.col("sensor_type") == "temperature"
    own = span_start(at, length)
    readings = curated.where(F.col("sensor_type").isin("temperature", "humidity")).select(
        "topic", "partition", "offset", "sensor_source", "event_time", "event_timestamp_ms", "value",
        asks.alias("asks"),
        F.when(~asks, F.struct(at.alias("at"), "value")).alias("humidity"),
        F.explode(F.when(asks, F.array(own)).otherwise(F.array(own, own + length))).alias("span"),
    )
    # Humidity of the same instant comes before the temperature that asks for it.
    so_far = (
        Window.partitionBy("sensor_source", "span")
        .orderBy("event_timestamp_ms", "asks", "topic", "partition", "offset")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    age = at - F.col("partner.at")
    near = age <= length
    return readings.withColumn("partner", F.last("humidity", ignorenulls=True).over(so_far)).where("asks").select(
        "topic", "partition", "offset", "sensor_source", "event_time",
        F.col("value").alias("temperature"),
        F.when(near, F.col("partner.value")).alias("humidity"),
        F.when(near, age / 1000).alias("humidity_age_seconds"),
    )


def time_weighted_means(curated: DataFrame, log: DataFrame, max_hold: str = "24 hours") -> DataFrame:
    """Hourly means per sensor type that weigh each value by the time it held.

    A value holds until the device's next reading of that sensor type, for ``max_hold`` at
    most and never past the newest message of the ``log``.  Readings count in the order of
    their event time, then topic, partition and offset.

    All values but the last of a device's hour end within that hour, so each hour is summed
    up first.  Only its last value needs the device's next hour, and is split at hour ends.
    """
    device, order = ("sensor_source", "sensor_type"), ["start", "topic", "partition", "offset"]
    in_hour = Window.partitionBy(*device, "hour").orderBy(*order)
    over_hours = Window.partitionBy(*device).orderBy("hour")
    start = F.col("event_timestamp_ms") * 1000
    newest = log.agg(F.unix_micros(F.max("timestamp")).alias("log_end"))
    latest_end = F.least(F.col("start") + duration_micros(max_hold), "log_end")
    held = F.greatest(F.least(F.lead("start").over(in_hour), latest_end) - F.col("start"), F.lit(0))
    hours = (
        curated.select(*device, "topic", "partition", "offset", "value", start.alias("start"), span_start(start, HOUR).alias("hour"))
        .crossJoin(F.broadcast(newest))
        .withColumn("last", F.lead("start").over(in_hour).isNull())
        .withColumn("held", F.when(~F.col("last"), held).otherwise(0))
        .groupBy(*device, "hour")
        .agg(
            F.sum("held").alias("held"),
            F.sum(F.col("held") * F.col("value")).alias("weighted"),
            F.min("start").alias("first"),
            F.max(F.when(F.col("last"), F.struct("start", "value", latest_end.alias("latest_end")))).alias("last"),
        )
        .withColumn("end", F.least(F.lead("first").over(over_hours), "last.latest_end"))
    )
    last_hour = span_start(F.greatest(F.col("end") - 1, F.col("last.start")), HOUR)
    within = F.least("end", F.col("at") + HOUR) - F.greatest("last.start", "at")
    here = F.greatest(within, F.lit(0))
    own = F.col("at") == F.col("hour")
    by_device = (
        hours.withColumn("at", F.explode(F.sequence("hour", last_hour, F.lit(HOUR))))
        .groupBy("sensor_type", "at", "sensor_source")
        .agg(
            F.sum(here + F.when(own, F.col("held")).otherwise(0)).alias("held"),
            F.sum(here * F.col("last.value") + F.when(own, F.col("weighted")).otherwise(0)).alias("weighted"),
        )
        .where("held > 0")
    )
    return by_device.groupBy("sensor_type", F.timestamp_micros("at").alias("hour_start")).agg(
        (F.sum("weighted") / F.sum("held")).alias("mean_value"),
        (F.sum("held") / 1_000_000).alias("device_seconds"),
        F.count(F.lit(1)).alias("devices"),
    )
