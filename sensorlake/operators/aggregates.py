"""Aggregations over curated readings (and over raw rows for layout checks).

All of them are single-pass hash aggregations: Spark combines partial
aggregates on the map side before the shuffle, so a sensor type or device that
holds a large share of the readings costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.time import HOUR_TEXT_PATTERN
from sensorlake.schemas import CURATED_PARTITIONS, RAW_PARTITIONS

DEFAULT_WINDOW = "5 minutes"


def _value_stats(value: str = "value") -> list[Column]:
    return [
        F.avg(value).alias("mean_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def _counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("observation_count"),
        F.count_if(F.col("is_anomaly")).alias("anomaly_count"),
    ]


def window_statistics(curated: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Per epoch-aligned tumbling window of ``event_time`` and sensor type: mean,
    extremes, readings and anomalies.  Only windows holding a reading appear."""
    agg = curated.groupBy(F.window("event_time", window).alias("w"), "sensor_type").agg(
        *_value_stats(), *_counts()
    )
    return agg.select(
        "sensor_type",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "mean_value",
        "min_value",
        "max_value",
        "observation_count",
        "anomaly_count",
    )


def hourly_anomaly_counts(curated: DataFrame) -> DataFrame:
    """Readings and anomalies per UTC hour, across sensor types.

    Groups on the truncated timestamp and formats the hour text after
    aggregating, so formatting runs once per hour rather than once per row.
    """
    agg = curated.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count_if(F.col("is_anomaly")).alias("anomaly_count"),
        F.count(F.lit(1)).alias("observation_count"),
    )
    return agg.select(
        F.date_format("hour", HOUR_TEXT_PATTERN).alias("hour_utc"),
        "anomaly_count",
        "observation_count",
    )


def top_anomaly_hours(hourly: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hours with most anomalies; ties by readings, then the earlier hour."""
    return hourly.orderBy(
        F.col("anomaly_count").desc(), F.col("observation_count").desc(), F.col("hour_utc").asc()
    ).limit(k)


def sensor_statistics(curated: DataFrame) -> DataFrame:
    """Per sensor type: mean, extremes, sample standard deviation, anomaly rate, readings."""
    agg = curated.groupBy("sensor_type").agg(
        F.avg("value").alias("global_mean"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("stddev_value"),
        F.count_if(F.col("is_anomaly")).alias("_anomalies"),
        F.count(F.lit(1)).alias("observation_count"),
    )
    return agg.select(
        "sensor_type",
        "global_mean",
        "min_value",
        "max_value",
        "stddev_value",
        (F.lit(100.0) * F.col("_anomalies") / F.col("observation_count")).alias("anomaly_rate_percent"),
        "observation_count",
    ).orderBy("sensor_type")


def temperature_daily_evolution(curated: DataFrame, sensor_type: str = "temperature") -> DataFrame:
    """Daily mean, anomalies and readings of one sensor type, by UTC date."""
    agg = (
        curated.where(F.col("sensor_type") == sensor_type)
        .groupBy(F.to_date("event_time").alias("day_utc"))
        .agg(
            F.avg("value").alias("mean_temperature"),
            F.count_if(F.col("is_anomaly")).alias("anomaly_count"),
            F.count(F.lit(1)).alias("observation_count"),
        )
    )
    return agg.orderBy("day_utc")


def daily_statistics(curated: DataFrame) -> DataFrame:
    """Per sensor type and UTC date: mean, extremes, readings and anomalies."""
    agg = curated.groupBy("sensor_type", F.to_date("event_time").alias("day")).agg(
        *_value_stats(), *_counts()
    )
    return agg.orderBy("sensor_type", "day")


def source_statistics(curated: DataFrame) -> DataFrame:
    """Per device (``sensor_source`` as stored) and sensor type: counts, anomaly rate, value stats."""
    agg = curated.groupBy("sensor_source", "sensor_type").agg(*_counts(), *_value_stats())
    return agg.select(
        "sensor_source",
        "sensor_type",
        "observation_count",
        "anomaly_count",
        "mean_value",
        "min_value",
        "max_value",
        (F.lit(100.0) * F.col("anomaly_count") / F.col("observation_count")).alias("anomaly_rate_percent"),
    )


def flag_disagreement(curated: DataFrame) -> DataFrame:
    """Readings per (sensor type, producer flag, rule flag) combination that occurs."""
    return curated.groupBy("sensor_type", "producer_anomaly", "is_anomaly").agg(
        F.count(F.lit(1)).alias("observation_count")
    )


def curated_partition_counts(curated: DataFrame) -> DataFrame:
    """Readings per curated-zone partition folder (domain, sensor type, year, month, day)."""
    return curated.groupBy(*CURATED_PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))


def raw_partition_counts(raw: DataFrame) -> DataFrame:
    """Messages per raw-zone partition folder (source, topic, year, month, day, hour)."""
    return raw.groupBy(*RAW_PARTITIONS).agg(F.count(F.lit(1)).alias("messages"))


def device_daily_statistics(curated: DataFrame) -> DataFrame:
    """Per device (``sensor_source`` as stored), sensor type and UTC day: readings,
    anomalies and value statistics, to spot devices that fail or drift."""
    agg = curated.groupBy("sensor_source", "sensor_type", F.to_date("event_time").alias("day")).agg(
        *_counts(), *_value_stats()
    )
    return agg.select(
        "sensor_source",
        "sensor_type",
        "day",
        "observation_count",
        "anomaly_count",
        "mean_value",
        "min_value",
        "max_value",
    )
