"""Explicit schemas of the log, the lake zones and the rule table."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The six columns a log source hands over (Kafka's record layout).
LOG_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

RULES_SCHEMA = StructType(
    [
        StructField("sensor_type", StringType()),
        StructField("unit", StringType()),
        StructField("plausible_min", DoubleType()),
        StructField("plausible_max", DoubleType()),
        StructField("anomaly_below", DoubleType()),
        StructField("anomaly_above", DoubleType()),
    ]
)

# The six reading fields of a payload, in publishing order.
READING_FIELDS = ("sensor", "value", "unit", "timestamp", "source", "anomaly")

RAW_PARTITIONS = ("source", "topic", "year", "month", "day", "hour")
RAW_SCHEMA = StructType(
    [
        StructField("message_key", StringType()),
        StructField("raw_json", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("ingestion_time", TimestampType()),
        StructField("source", StringType()),
        StructField("topic", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("hour", IntegerType()),
    ]
)

CURATED_PARTITIONS = ("domain", "sensor_type", "year", "month", "day")
CURATED_SCHEMA = StructType(
    [
        StructField("value", DoubleType()),
        StructField("unit", StringType()),
        StructField("event_timestamp_ms", LongType()),
        StructField("sensor_source", StringType()),
        StructField("producer_anomaly", BooleanType()),
        StructField("raw_json", StringType()),
        StructField("message_key", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("ingestion_time", TimestampType()),
        StructField("event_time", TimestampType()),
        StructField("is_anomaly", BooleanType()),
        StructField("domain", StringType()),
        StructField("sensor_type", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
    ]
)

CONSUMPTION_PARTITIONS = ("use_case", "sensor_type", "year", "month")
CONSUMPTION_SCHEMA = StructType(
    [
        StructField("mean_value", DoubleType()),
        StructField("min_value", DoubleType()),
        StructField("max_value", DoubleType()),
        StructField("observation_count", LongType()),
        StructField("anomaly_count", LongType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("use_case", StringType()),
        StructField("sensor_type", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
    ]
)

QUARANTINE_PARTITIONS = ("reason", "year", "month", "day")
QUARANTINE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("message_key", StringType()),
        StructField("raw_json", StringType()),
        StructField("ingestion_time", TimestampType()),
        StructField("reason", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
    ]
)


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
