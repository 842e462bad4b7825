"""sensorlake: sensor-telemetry ingestion and analytics on Apache Spark.

Readings arrive as keyed JSON messages on a log (Kafka, or Parquet files with
Kafka's six columns).  The library validates them against configurable
per-sensor rules, flags anomalies, keeps a partitioned Parquet lake with raw,
curated, consumption and quarantine zones, and answers analytical and lookup
questions over the curated readings.  Every transform is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
same code runs on batch and streaming inputs.
"""

from sensorlake.errors import InvalidParameterError, SensorLakeError, ZoneNotFoundError

__all__ = ["SensorLakeError", "InvalidParameterError", "ZoneNotFoundError"]
