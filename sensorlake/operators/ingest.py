"""From log messages to raw, parsed, classified and curated rows.

Each function maps a log DataFrame (Kafka's six columns, batch or stream) to
another DataFrame without collecting anything, so the same code feeds the
streaming zones, the batch backfill and every analysis over curated readings.

Rejection reasons, in the order they are tested:

* ``malformed``      the payload is null, not strict JSON (bare ``NaN`` allowed) or not an object
* ``missing_field``  one of the six reading fields is absent, null or of the wrong JSON type
* ``invalid_sensor`` the sensor is not a configured type (exact, case-sensitive)
* ``invalid_value``  the value is NaN or outside the plausible range
* ``invalid_unit``   the unit is not the sensor's unit (exact)
* ``invalid_time``   the event time falls outside years 1 to 9999
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import payload as P
from sensorlake.functions.columns import with_evaluated
from sensorlake.functions.rules import SensorRules
from sensorlake.functions.text import binary_text
from sensorlake.functions.time import date_parts, event_time_from_ms
from sensorlake.schemas import column_names, CURATED_SCHEMA, QUARANTINE_SCHEMA, RAW_SCHEMA, READING_FIELDS

RAW_SOURCE_TAG = "kafka"
CURATED_DOMAIN = "iot"

REJECT_REASONS = (
    "malformed",
    "missing_field",
    "invalid_sensor",
    "invalid_value",
    "invalid_unit",
    "invalid_time",
)

# The fields of a reading and their types.
READING_TYPES = dict(zip(READING_FIELDS, ("string", "double", "string", "bigint", "string", "boolean"), strict=True))

PARSED_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "message_key",
    "sensor_type",
    "value",
    "unit",
    "event_timestamp_ms",
    "sensor_source",
    "producer_anomaly",
    "event_time",
)


def decode_envelope(log: DataFrame) -> DataFrame:
    """Key and payload as text, log coordinates kept, log time as ``ingestion_time``."""
    return log.select(
        binary_text(F.col("key")).alias("message_key"),
        binary_text(F.col("value")).alias("raw_json"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ingestion_time"),
    )


def raw_rows(log: DataFrame) -> DataFrame:
    """Every message, unparsed, tagged ``source='kafka'`` with UTC ingestion-hour parts."""
    env = decode_envelope(log)
    parts = date_parts(F.col("ingestion_time"), hour=True)
    return env.select(
        *[c for c in env.columns],
        F.lit(RAW_SOURCE_TAG).alias("source"),
        *[v.alias(k) for k, v in parts.items()],
    ).select(*column_names(RAW_SCHEMA))


def parsed_messages(log: DataFrame) -> DataFrame:
    """Envelope plus the six typed reading fields, ``event_time`` and ``malformed``."""
    env = decode_envelope(log)
    # Only payloads that are not plain readings are parsed into a Variant.
    flat = P.attach_flat(env, "raw_json", READING_TYPES)
    rest = flat.withColumn("_rest", F.when(F.col("_flat").isNull(), F.col("raw_json")))
    staged = P.attach_payload(rest, "_rest")
    obj = P.is_object(F.col("_payload"), F.col("_rest"))
    # Each field and its JSON type are read once.  Repeated in the expressions below, they would
    # make the generated code too long for the JVM to compile, and parsing several times slower.
    values = {f"_{name}": F.when(obj, P.field(F.col("_payload"), name)) for name in READING_FIELDS}
    malformed = F.col("_flat").isNull() & ~obj
    split = with_evaluated(staged, {"malformed": malformed} | values, keep=[*env.columns, "_flat", "_nan_patched"])
    typed = with_evaluated(split, {f"{name}_type": P.json_type(F.col(name)) for name in values})
    sensor, value, unit, timestamp, source, anomaly = ((F.col(name), F.col(f"{name}_type")) for name in values)
    patched = F.col("_nan_patched")
    fields = with_evaluated(
        typed,
        {
            "sensor_type": F.coalesce(P.flat_field(READING_TYPES, "sensor"), P.as_text(*sensor, patched)),
            "value": F.coalesce(P.flat_field(READING_TYPES, "value"), P.as_number(*value, patched)),
            "unit": F.coalesce(P.flat_field(READING_TYPES, "unit"), P.as_text(*unit, patched)),
            "event_timestamp_ms": F.coalesce(P.flat_field(READING_TYPES, "timestamp"), P.as_integer(*timestamp)),
            "sensor_source": F.coalesce(P.flat_field(READING_TYPES, "source"), P.as_text(*source, patched)),
            "producer_anomaly": F.coalesce(P.flat_field(READING_TYPES, "anomaly"), P.as_boolean(*anomaly)),
        },
        keep=[*env.columns, "malformed"],
    )
    return fields.withColumn("event_time", event_time_from_ms(F.col("event_timestamp_ms")))


def parse_readings(log: DataFrame) -> DataFrame:
    """One row per message with its six parsed fields (null where absent or mistyped)."""
    return parsed_messages(log).select(*PARSED_COLUMNS)


def rejection(rules: SensorRules) -> Column:
    """The first reason to reject a parsed message, or null when it is curated."""
    sensor, value = F.col("sensor_type"), F.col("value")
    fields = ["sensor_type", "value", "unit", "event_timestamp_ms", "sensor_source", "producer_anomaly"]
    any_missing = F.lit(False)
    for name in fields:
        any_missing = any_missing | F.col(name).isNull()
    return (
        F.when(F.col("malformed"), "malformed")
        .when(any_missing, "missing_field")
        .when(~rules.is_configured(sensor), "invalid_sensor")
        .when(~rules.is_plausible(sensor, value), "invalid_value")
        .when(~rules.has_unit(sensor, F.col("unit")), "invalid_unit")
        .when(F.col("event_time").isNull(), "invalid_time")
    )


def classify(log: DataFrame, rules: SensorRules) -> DataFrame:
    """Parsed messages with ``reason``: the first rejection reason, or null when curated."""
    return with_evaluated(parsed_messages(log), {"reason": rejection(rules)})


def archived_log(raw: DataFrame) -> DataFrame:
    """The messages of a raw zone as the log delivered them."""
    return raw.select(
        F.col("message_key").cast("binary").alias("key"),
        F.col("raw_json").cast("binary").alias("value"),
        "topic",
        "partition",
        "offset",
        F.col("ingestion_time").alias("timestamp"),
    )


def changed_outcomes(log: DataFrame, old: SensorRules, new: SensorRules) -> DataFrame:
    """Messages that the ``new`` rules treat differently from the ``old`` ones.

    ``change`` is ``added`` or ``removed`` where only one rule set curates the message, and
    ``reflagged`` where both do but its anomaly flag differs.  Payloads are parsed once.
    """
    sensor, value = F.col("sensor_type"), F.col("value")
    judged = parsed_messages(log)
    # One after another, so that the generated code stays short enough to be compiled.
    for judgement in (
        {"before": rejection(old).isNull()},
        {"after": rejection(new).isNull()},
        {"flag_before": old.is_anomalous(sensor, value), "flag_after": new.is_anomalous(sensor, value)},
    ):
        judged = with_evaluated(judged, judgement)
    change = (
        F.when(F.expr("after and not before"), "added")
        .when(F.expr("before and not after"), "removed")
        .when(F.expr("before and after and flag_before != flag_after"), "reflagged")
    )
    return judged.withColumn("change", change).where("change is not null").select(
        "topic", "partition", "offset", "change", "sensor_type", "value", "event_time",
        F.when(F.col("after"), F.col("flag_after")).alias("is_anomaly"),
    )


def reject_reasons(log: DataFrame, rules: SensorRules) -> DataFrame:
    return classify(log, rules).select("topic", "partition", "offset", "reason")


def curate(log: DataFrame, rules: SensorRules) -> DataFrame:
    """Valid readings with lineage, the rule-based ``is_anomaly`` and event-day parts."""
    classified = classify(log, rules).where(F.col("reason").isNull())
    parts = date_parts(F.col("event_time"))
    return classified.select(
        "*",
        rules.is_anomalous(F.col("sensor_type"), F.col("value")).alias("is_anomaly"),
        F.lit(CURATED_DOMAIN).alias("domain"),
        *[v.alias(k) for k, v in parts.items()],
    ).select(*column_names(CURATED_SCHEMA))


def first_deliveries(curated: DataFrame) -> DataFrame:
    """Each curated reading once: of equal payloads, the message that reached the log first.

    Ties go to the smaller topic, partition and offset.  Payloads are compared byte for
    byte, and repeats collapse before the shuffle.
    """
    order = ["ingestion_time", "topic", "partition", "offset"]
    others = [c for c in curated.columns if c not in (*order, "raw_json")]
    first = F.min(F.struct(*order, *others)).alias("first")
    return curated.groupBy("raw_json").agg(first).select("raw_json", "first.*").select(*curated.columns)


def quarantine_rows(log: DataFrame, rules: SensorRules) -> DataFrame:
    """Rejected messages with their reason and UTC ingestion-day parts."""
    rejected = classify(log, rules).where(F.col("reason").isNotNull())
    parts = date_parts(F.col("ingestion_time"))
    return rejected.select("*", *[v.alias(k) for k, v in parts.items()]).select(
        *column_names(QUARANTINE_SCHEMA)
    )
