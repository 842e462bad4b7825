"""Batch jobs over a data folder: curated-reading analytics, log checks and lookups.

Each function takes ``(spark, data_dir)`` plus optional parameters and returns
a DataFrame without collecting it.  Curated readings are derived from the log
inside the job, exactly as the curated zone stores them; the same operators
also run on a zone read back with :func:`sensorlake.sources.lake.read_curated`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import aggregates, devices, ingest, lateness, levels, log_scans, lookups, maintenance, timelines
from sensorlake.plans.inputs import Inputs
from sensorlake.schemas import RULES_SCHEMA


# -- the log, parsed and classified ---------------------------------------------

def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log message with its six parsed reading fields and event time."""
    return ingest.parse_readings(Inputs(spark, data_dir).log())


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log message with its first rejection reason (null when curated)."""
    inp = Inputs(spark, data_dir)
    return ingest.reject_reasons(inp.log(), inp.rules())


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per rejection reason plus ``accepted``; the counts sum to the log size."""
    inp = Inputs(spark, data_dir)
    classified = ingest.classify(inp.log(), inp.rules())
    return classified.groupBy(F.coalesce(F.col("reason"), F.lit("accepted")).alias("reason")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def zone_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: raw, curated and rejected message counts (raw = curated + rejected)."""
    inp = Inputs(spark, data_dir)
    classified = ingest.classify(inp.log(), inp.rules())
    return classified.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(F.col("reason").isNull()).alias("curated_count"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_count"),
    )


def key_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose key does not name the sensor type in their payload."""
    return log_scans.key_payload_mismatch(Inputs(spark, data_dir).log())


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-equal key and payload delivered more than once."""
    return log_scans.duplicate_payloads(Inputs(spark, data_dir).log())


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and producer-flagged anomalies per payload sensor, plus a total row."""
    return log_scans.ingest_summary(Inputs(spark, data_dir).log())


def log_tail_scan(spark: SparkSession, data_dir: str, n: int = log_scans.DEFAULT_TAIL) -> DataFrame:
    """The last ``n`` offsets of every log partition."""
    return log_scans.log_tail_scan(Inputs(spark, data_dir).log(), n)


def log_bounded_scan(
    spark: SparkSession, data_dir: str, n: int = log_scans.DEFAULT_SCAN, start_from: str = "end"
) -> DataFrame:
    """The first ``n`` messages from the start of the log, or from its current end."""
    return log_scans.log_bounded_scan(Inputs(spark, data_dir).log(), n, start_from)


def latest_reading(
    spark: SparkSession, data_dir: str, sensor_type: str = "temperature", n: int = log_scans.DEFAULT_TAIL
) -> DataFrame:
    """The latest reading of one configured sensor type in the tail of the log."""
    inp = Inputs(spark, data_dir)
    inp.rules().require(sensor_type)
    return log_scans.latest_reading(inp.log(), sensor_type, n)


def raw_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per raw-zone partition folder."""
    return aggregates.raw_partition_counts(ingest.raw_rows(Inputs(spark, data_dir).log()))


def sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured sensor types with unit, plausible range and thresholds."""
    return Inputs(spark, data_dir).rules_table().select(*RULES_SCHEMA.fieldNames())


# -- analytics over curated readings --------------------------------------------

def window_statistics(spark: SparkSession, data_dir: str, window: str = aggregates.DEFAULT_WINDOW) -> DataFrame:
    return aggregates.window_statistics(Inputs(spark, data_dir).curated(), window)


def hourly_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.hourly_anomaly_counts(Inputs(spark, data_dir).curated())


def top_anomaly_hours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return aggregates.top_anomaly_hours(aggregates.hourly_anomaly_counts(Inputs(spark, data_dir).curated()), k)


def sensor_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.sensor_statistics(Inputs(spark, data_dir).curated())


def temperature_daily_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.temperature_daily_evolution(Inputs(spark, data_dir).curated())


def daily_stats_all_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.daily_statistics(Inputs(spark, data_dir).curated())


def source_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.source_statistics(Inputs(spark, data_dir).curated())


def flag_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.flag_disagreement(Inputs(spark, data_dir).curated())


def curated_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.curated_partition_counts(Inputs(spark, data_dir).curated())


def watermark_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.watermark_late_rows(Inputs(spark, data_dir).curated())


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-delay percentiles per sensor type, for choosing the stream's watermark."""
    return lateness.arrival_delay_profile(Inputs(spark, data_dir).curated())


def device_daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, anomalies and value statistics per device, sensor type and UTC day."""
    return aggregates.device_daily_statistics(Inputs(spark, data_dir).curated())


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of anomalous readings per device, to tell broken sensors from single spikes."""
    return devices.anomaly_incidents(Inputs(spark, data_dir).curated())


def device_outages(spark: SparkSession, data_dir: str, min_silence: str = "24 hours") -> DataFrame:
    """Periods in which a device delivered no valid reading, those that still last included."""
    inp = Inputs(spark, data_dir)
    return devices.device_outages(inp.curated(), inp.log(), min_silence)


def site_outage_groups(
    spark: SparkSession, data_dir: str, min_silence: str = "24 hours", share: float = 0.5
) -> DataFrame:
    """Periods in which much of a site was silent at once, as after a failed gateway."""
    inp = Inputs(spark, data_dir)
    return maintenance.site_outage_groups(inp.curated(), inp.log(), min_silence, share)


def maintenance_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that need a technician, with the reasons."""
    inp = Inputs(spark, data_dir)
    rules = inp.rules()
    flag = rules.is_anomalous(F.col("sensor_type"), F.col("value"))
    return maintenance.maintenance_worklist(ingest.classify(inp.log(), rules).withColumn("is_anomaly", flag), inp.log())


def paired_readings(spark: SparkSession, data_dir: str, max_age: str = "10 minutes") -> DataFrame:
    """Each temperature reading with the humidity that its device measured last."""
    return timelines.paired_readings(Inputs(spark, data_dir).curated(), max_age)


def time_weighted_means(spark: SparkSession, data_dir: str, max_hold: str = "24 hours") -> DataFrame:
    """Hourly means per sensor type that do not favour devices which report often."""
    inp = Inputs(spark, data_dir)
    return timelines.time_weighted_means(inp.curated(), inp.log(), max_hold)


def level_shifts(spark: SparkSession, data_dir: str, threshold: float = levels.DEFAULT_THRESHOLD) -> DataFrame:
    """Devices whose readings moved to a lastingly different level, as after drift or a bad repair."""
    return levels.level_shifts(Inputs(spark, data_dir).curated(), threshold)


def device_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that are unusual for their own device."""
    return levels.device_baselines(Inputs(spark, data_dir).curated())


# -- lookups ---------------------------------------------------------------------
# They read the stored curated zone at ``zone`` when given, else the log.

def daily_stats(
    spark: SparkSession,
    data_dir: str,
    sensor_type: str = "temperature",
    days: int = lookups.DEFAULT_DAYS,
    as_of: dt.datetime | str | None = None,
    zone: str | None = None,
    *,
    missing_ok: bool = False,
) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return lookups.daily_stats(inp.curated(zone, missing_ok=missing_ok), inp.rules(), sensor_type, days, as_of)


def anomaly_filter(spark: SparkSession, data_dir: str, sensor_type: str | None = None, zone: str | None = None, *, missing_ok: bool = False) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return lookups.anomaly_filter(inp.curated(zone, missing_ok=missing_ok), inp.rules(), sensor_type)


def recent_anomalies(
    spark: SparkSession,
    data_dir: str,
    sensor_type: str | None = None,
    limit: int = lookups.DEFAULT_LIMIT,
    zone: str | None = None,
    *,
    missing_ok: bool = False,
) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return lookups.recent_anomalies(inp.curated(zone, missing_ok=missing_ok), inp.rules(), sensor_type, limit)


def anomaly_records_json(
    spark: SparkSession,
    data_dir: str,
    sensor_type: str | None = None,
    limit: int = lookups.DEFAULT_LIMIT,
    zone: str | None = None,
    *,
    missing_ok: bool = False,
) -> DataFrame:
    return lookups.anomaly_records_json(recent_anomalies(spark, data_dir, sensor_type, limit, zone, missing_ok=missing_ok))
