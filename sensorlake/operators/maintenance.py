"""Where a technician is needed: whole sites that fell silent, and single devices with a problem."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.devices import anomaly_incidents, device_outages
from sensorlake.operators.levels import level_shifts
from sensorlake.operators.running import running_totals, span_start
from sensorlake.session import reliable_checkpoint

DAY = 86_400_000_000


def site_outage_groups(curated: DataFrame, log: DataFrame, min_silence: str = "24 hours", share: float = 0.5) -> DataFrame:
    """Periods in which at least two devices of a site, and ``share`` of those known then, were silent.

    A site is a device's name before the second ``-``.  A device is known from its first
    arrival on, and silent during its outages.  ``ended_at`` is null where the period lasts
    to the end of the log.

    Every change of the two counts is one row, and running totals give the counts after it.
    No outage is compared with another, however long it lasts.
    """
    arrivals = reliable_checkpoint(curated.select("sensor_source", "ingestion_time"))
    outages = reliable_checkpoint(device_outages(arrivals, log, min_silence))
    changes = (
        arrivals.groupBy("sensor_source").agg(F.min("ingestion_time").alias("at")).withColumns({"silent": F.lit(0), "known": F.lit(1)})
        .union(outages.select("sensor_source", "silent_from", F.lit(1), F.lit(0)))
        .union(outages.where("silent_until is not null").select("sensor_source", "silent_until", F.lit(-1), F.lit(0)))
    )
    instants = reliable_checkpoint(
        changes.groupBy(F.substring_index("sensor_source", "-", 2).alias("site"), F.unix_micros("at").alias("at"))
        .agg(F.sum("silent").alias("more_silent"), F.sum("known").alias("more_known"))
        .withColumn("day", span_start(F.col("at"), DAY))
    )
    counted = running_totals(
        instants, ["site"], "day", ["at"], {"silent": F.col("more_silent"), "known": F.col("more_known")}
    )

    def out(silent, known):
        return (silent >= 2) & (silent >= share * known)

    now = out(F.col("silent"), F.col("known"))
    before = out(F.col("silent") - F.col("more_silent"), F.col("known") - F.col("more_known"))
    judged = reliable_checkpoint(
        counted.select("site", "day", "at", "silent", now.alias("out"), (now & ~before).cast("int").alias("begins"))
    )
    # Instants from one period's start up to the next one's share a number.
    numbered = running_totals(judged, ["site"], "day", ["at"], {"period": F.col("begins")}).where("period > 0")
    return numbered.groupBy("site", "period").agg(
        F.timestamp_micros(F.min("at")).alias("started_at"),
        F.timestamp_micros(F.min(F.when(~F.col("out"), F.col("at")))).alias("ended_at"),
        F.max(F.when(F.col("out"), F.col("silent"))).alias("silent_devices"),
    ).drop("period")


def maintenance_worklist(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Devices that are silent, stay anomalous, moved to another level or send nothing usable.

    ``messages`` are classified log messages with ``is_anomaly``.  Every device named in a
    payload counts, also where all its messages are rejected.
    """
    named = reliable_checkpoint(
        messages.where("sensor_source is not null").select(
            "sensor_source", "sensor_type", "topic", "partition", "offset", "event_timestamp_ms", "event_time",
            "ingestion_time", "value", "is_anomaly", "reason",
        )
    )
    curated = named.where("reason is null")
    silent = device_outages(curated, log).where("silent_until is null").select("sensor_source", F.col("silent_from").alias("silent_since"))
    stuck = anomaly_incidents(curated).where("resolved_at is null").groupBy("sensor_source").agg(F.count("*").alias("open_incidents"))
    shifted = level_shifts(curated).groupBy("sensor_source").agg(F.count("*").alias("shifted_sensors"))
    devices = named.groupBy("sensor_source").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted_messages"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_messages"),
    )
    for problem in (silent, stuck, shifted):
        devices = devices.join(problem, "sensor_source", "left")
    return devices.where(
        "silent_since is not null or open_incidents is not null or shifted_sensors is not null or accepted_messages = 0"
    ).select(
        "sensor_source",
        "silent_since",
        F.coalesce("open_incidents", F.lit(0)).alias("open_incidents"),
        F.coalesce("shifted_sensors", F.lit(0)).alias("shifted_sensors"),
        "accepted_messages",
        "rejected_messages",
    )
