"""Batch writes and reads of the lake zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.rules import SensorRules
from sensorlake.operators import aggregates, ingest
from sensorlake.schemas import (
    CONSUMPTION_PARTITIONS,
    CONSUMPTION_SCHEMA,
    CURATED_PARTITIONS,
    QUARANTINE_PARTITIONS,
    RAW_PARTITIONS,
    column_names,
)
from sensorlake.sources import lake
from sensorlake.sources.sinks import write_partitioned
from sensorlake.streaming.zones import CONSUMPTION_USE_CASE

_READERS = {
    "raw": lake.read_raw,
    "curated": lake.read_curated,
    "consumption": lake.read_consumption,
    "quarantine": lake.read_quarantine,
}


def read_zone_by_name(spark: SparkSession, path: str, zone: str, *, missing_ok: bool = False) -> DataFrame:
    return _READERS[zone](spark, path, missing_ok=missing_ok)


def consumption_rows(curated: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Every tumbling window of curated readings, closed or not, in the consumption layout."""
    stats = aggregates.window_statistics(curated, window)
    return stats.select(
        "mean_value",
        "min_value",
        "max_value",
        "observation_count",
        "anomaly_count",
        "window_start",
        "window_end",
        F.lit(CONSUMPTION_USE_CASE).alias("use_case"),
        "sensor_type",
        F.year("window_start").alias("year"),
        F.month("window_start").alias("month"),
    ).select(*column_names(CONSUMPTION_SCHEMA))


def write_curated_zone(log: DataFrame, rules: SensorRules, path: str) -> int:
    return write_partitioned(ingest.curate(log, rules), path, CURATED_PARTITIONS)


def write_raw_zone(log: DataFrame, path: str) -> int:
    return write_partitioned(ingest.raw_rows(log), path, RAW_PARTITIONS)


def write_quarantine_zone(log: DataFrame, rules: SensorRules, path: str) -> int:
    return write_partitioned(ingest.quarantine_rows(log, rules), path, QUARANTINE_PARTITIONS)


def backfill_zones(
    spark: SparkSession, log: DataFrame, rules: SensorRules, root: str, window: str = "5 minutes"
) -> DataFrame:
    """Rebuild raw, curated and consumption zones below ``root`` in one batch run.

    Folders are replaced, not appended to, so a rerun gives the same zones.
    The consumption zone is computed from the curated zone just written, so
    payloads are parsed once, and it holds every window (no watermark applies).
    Returns ``zone, rows``, the rows each write produced (counted while writing).
    """
    written = {
        "raw": write_raw_zone(log, f"{root}/raw"),
        "curated": write_curated_zone(log, rules, f"{root}/curated"),
    }
    curated = lake.read_curated(spark, f"{root}/curated")
    written["consumption"] = write_partitioned(
        consumption_rows(curated, window), f"{root}/consumption", CONSUMPTION_PARTITIONS
    )
    return spark.createDataFrame(list(written.items()), "zone string, rows bigint")


def zone_identity_report(spark: SparkSession, root: str) -> DataFrame:
    """``zone, rows, duplicates`` for the raw, curated and consumption zones below ``root``.

    An identity is (topic, partition, offset) in raw and curated and
    (window_start, sensor_type) in consumption; ``duplicates`` counts
    identities that occur more than once.
    """
    keys = {
        "raw": ["topic", "partition", "offset"],
        "curated": ["topic", "partition", "offset"],
        "consumption": ["window_start", "sensor_type"],
    }
    frames = []
    for zone, cols in keys.items():
        per_identity = read_zone_by_name(spark, f"{root}/{zone}", zone, missing_ok=True).groupBy(*cols).agg(
            F.count(F.lit(1)).alias("_n")
        )
        frames.append(
            per_identity.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                F.count_if(F.col("_n") > 1).alias("duplicates"),
            ).select(F.lit(zone).alias("zone"), "rows", "duplicates")
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])
