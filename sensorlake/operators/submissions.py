"""Checking and normalising reading submissions received over HTTP.

Each request row carries ``request_id``, ``received_at``, ``content_type`` and
``body``.  The checks run in a fixed order and the first one that fails
decides the outcome; ``400`` always carries ``error_code='bad_request'``:

1.  media type (parameters and case ignored) is not ``application/json`` or ``*+json`` -> 400
2.  body is null, not JSON, or JSON ``null``                                         -> 400
3.  body is not a JSON object                                                        -> 400
4.  key ``sensor``, ``value`` or ``source`` is absent                                -> 400
5.  ``sensor`` is not a string                                                       -> 400
6.  ``sensor`` is not a configured type (exact)                                      -> 422 invalid_sensor
7.  ``value`` does not convert to a number                                           -> 400
8.  ``value`` is NaN or outside the plausible range                                  -> 422 invalid_value
9.  ``source`` is not a string, or is blank                                          -> 400
10. ``unit`` is present (``null`` included) and not the sensor's unit                -> 422 invalid_unit
11. ``timestamp`` is present and not a JSON integer                                  -> 400

Numbers, booleans (1 and 0) and strings holding a decimal number, ``nan`` or
``inf``/``infinity`` (any case, padded with white space or not) convert.  A key
given twice keeps its last value.  A request that passes gets 201.

These rules are looser than the log's: ``unit``, ``timestamp`` and
``anomaly`` are optional and any ``anomaly`` sent is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import payload as P
from sensorlake.functions.columns import with_evaluated
from sensorlake.functions.rules import SensorRules
from sensorlake.functions.text import is_blank, strip_unicode
from sensorlake.functions.time import epoch_ms, event_time_from_ms

# A string that converts to a number: decimal (with optional exponent), nan, inf or infinity.
NUMERIC_TEXT = r"(?i)^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$"

OUTCOME_COLUMNS = ("request_id", "status", "error_code")
NORMALIZED_COLUMNS = ("request_id", "sensor", "value", "unit", "timestamp", "source", "anomaly")


def _media_type_ok(content_type):
    media = F.lower(F.trim(F.substring_index(content_type, ";", 1)))
    return F.coalesce((media == "application/json") | media.endswith("+json"), F.lit(False))


def checked_submissions(submissions: DataFrame, rules: SensorRules) -> DataFrame:
    """Submissions with ``status``, ``error_code``, ``error_message`` and the
    converted fields used downstream."""
    staged = P.attach_payload(submissions, "body", allow_nan=False)
    v, np_ = F.col("_payload"), F.col("_nan_patched")

    sensor_v, value_v, source_v = P.field(v, "sensor"), P.field(v, "value"), P.field(v, "source")
    unit_v, ts_v = P.field(v, "unit"), P.field(v, "timestamp")
    value_type = P.json_type(value_v)
    value_text = F.when(value_type == "STRING", strip_unicode(F.try_variant_get(value_v, "$", "string")))
    converted = (
        F.when(P.is_number_type(value_type), P.number_field(v, "value", np_))
        .when(value_type == "BOOLEAN", F.try_variant_get(value_v, "$", "boolean").cast("double"))
        .when(value_text.rlike(NUMERIC_TEXT), value_text.try_cast("double"))
    )
    fields = with_evaluated(
        staged,
        {
            "_not_json": v.isNull() | F.is_variant_null(v),
            "_obj": P.is_object(v, F.col("body")),
            "_missing_keys": F.array(
                F.when(sensor_v.isNull(), F.lit("sensor")),
                F.when(value_v.isNull(), F.lit("value")),
                F.when(source_v.isNull(), F.lit("source")),
            ),
            "_sensor": P.string_only_field(v, "sensor"),
            "_value": converted,
            "_source": P.string_only_field(v, "source"),
            "_has_unit": unit_v.isNotNull(),
            "_unit": P.string_only_field(v, "unit"),
            "_has_ts": ts_v.isNotNull(),
            "_ts": P.integer_field(v, "timestamp"),
        },
        keep=submissions.columns,
    )
    sensor, value = F.col("_sensor"), F.col("_value")

    def bad(message):
        return F.struct(F.lit(400), F.lit("bad_request"), message)

    def unprocessable(code, message):
        return F.struct(F.lit(422), F.lit(code), message)

    missing = F.array_join(F.array_sort(F.array_compact(F.col("_missing_keys"))), ", ")
    outcome = (
        F.when(~_media_type_ok(F.col("content_type")), bad(F.lit("the body must be sent as JSON")))
        .when(F.col("_not_json"), bad(F.lit("the body is not valid JSON")))
        .when(~F.col("_obj"), bad(F.lit("the body must be a JSON object")))
        .when(F.size(F.array_compact(F.col("_missing_keys"))) > 0, bad(F.concat(F.lit("missing fields: "), missing)))
        .when(sensor.isNull(), bad(F.lit("sensor must be a string")))
        .when(
            ~rules.is_configured(sensor),
            unprocessable("invalid_sensor", F.concat(F.lit("unknown sensor type: "), sensor)),
        )
        .when(value.isNull(), bad(F.lit("value must be a number")))
        .when(
            ~rules.is_plausible(sensor, value),
            unprocessable("invalid_value", F.lit("value is outside the plausible range")),
        )
        .when(F.col("_source").isNull() | is_blank(F.col("_source")), bad(F.lit("source must be a non-blank string")))
        .when(
            F.col("_has_unit") & ~rules.has_unit(sensor, F.col("_unit")),
            unprocessable("invalid_unit", F.concat(F.lit("unit must be "), rules.unit_of(sensor))),
        )
        .when(F.col("_has_ts") & F.col("_ts").isNull(), bad(F.lit("timestamp must be an integer (epoch ms)")))
        .otherwise(F.struct(F.lit(201), F.lit(None).cast("string"), F.lit(None).cast("string")))
    )
    return with_evaluated(fields, {"_outcome": outcome}).select(
        *[c for c in fields.columns],
        F.col("_outcome.col1").cast("int").alias("status"),
        F.col("_outcome.col2").alias("error_code"),
        F.col("_outcome.col3").alias("error_message"),
    )


def validate_submissions(submissions: DataFrame, rules: SensorRules) -> DataFrame:
    """One row per request: ``request_id, status, error_code``."""
    return checked_submissions(submissions, rules).select(*OUTCOME_COLUMNS)


def _normalized_columns(rules: SensorRules):
    sensor, value = F.col("_sensor"), F.col("_value")
    return [
        F.col("request_id"),
        sensor.alias("sensor"),
        F.round(value, 2).alias("value"),
        rules.unit_of(sensor).alias("unit"),
        F.coalesce(F.col("_ts"), epoch_ms(F.col("received_at"))).alias("timestamp"),
        strip_unicode(F.col("_source")).alias("source"),
        rules.is_anomalous(sensor, value).alias("anomaly"),
    ]


def normalize_checked(checked: DataFrame, rules: SensorRules) -> DataFrame:
    """The reading each accepted request publishes: value rounded to 2 places (half
    away from zero on the shortest decimal form), the rule's unit, the submitted
    timestamp or the arrival time in epoch ms, the source stripped of Unicode
    white space, and the anomaly flag computed on the value before rounding."""
    return checked.where(F.col("status") == 201).select(*_normalized_columns(rules))


def normalize_submissions(submissions: DataFrame, rules: SensorRules) -> DataFrame:
    return normalize_checked(checked_submissions(submissions, rules), rules)


def submission_outcomes(submissions: DataFrame, rules: SensorRules) -> DataFrame:
    """Requests and distinct body texts per (status, error_code).

    Counted in two aggregation steps: first per body, which collapses retries
    where they are, then per outcome.  A null body counts as one text.
    """
    checked = checked_submissions(submissions, rules)
    per_body = checked.groupBy("status", "error_code", "body").agg(F.count(F.lit(1)).alias("_n"))
    return per_body.groupBy("status", "error_code").agg(
        F.sum("_n").cast("long").alias("requests"),
        F.count(F.lit(1)).alias("distinct_bodies"),
    )


def submitted_readings_curated(submissions: DataFrame, rules: SensorRules) -> DataFrame:
    """Accepted readings as the curated zone stores them once published.

    ``producer_anomaly`` is the flag computed before rounding; ``is_anomaly`` is
    recomputed from the rounded value, so the two can differ (35.004 becomes
    35.0: flagged by the producer, normal once curated).  Requests whose
    timestamp lies outside years 1 to 9999 are left out.
    """
    normalized = normalize_submissions(submissions, rules)
    event_time = event_time_from_ms(F.col("timestamp"))
    return normalized.select(
        "request_id",
        F.col("sensor").alias("sensor_type"),
        "value",
        event_time.alias("event_time"),
        F.col("anomaly").alias("producer_anomaly"),
        rules.is_anomalous(F.col("sensor"), F.col("value")).alias("is_anomaly"),
    ).where(F.col("event_time").isNotNull())
