"""Operators over raw log messages: tail and bounded scans, latest readings,
tallies, duplicate deliveries and key/payload mismatches.

None of them validates readings against the rules; they look at the log as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.errors import InvalidParameterError
from sensorlake.functions import payload as P
from sensorlake.functions.columns import with_evaluated
from sensorlake.functions.text import binary_text, key_text_or_null
from sensorlake.operators.ingest import parsed_messages
from sensorlake.session import reliable_checkpoint

DEFAULT_TAIL = 200
DEFAULT_SCAN = 20
# Partition-end tables larger than this are joined back with a shuffle instead of a broadcast.
BROADCAST_PARTITION_ENDS = 100_000

LATEST_COLUMNS = ("sensor_type", "event_json", "event_timestamp_ms", "topic", "partition", "offset", "key")


def partition_ends(log: DataFrame) -> DataFrame:
    """Greatest offset of every (topic, partition): one row per log partition."""
    return log.groupBy("topic", "partition").agg(F.max("offset").alias("end_offset"))


def _join_partition_ends(log: DataFrame, ends: DataFrame) -> DataFrame:
    """Attach each message's partition end.

    The ends table has one row per log partition; a broadcast avoids shuffling
    the log.  Its size is checked first, and an unusually wide log falls back to
    a shuffled join.
    """
    small = ends.limit(BROADCAST_PARTITION_ENDS + 1).count() <= BROADCAST_PARTITION_ENDS
    right = F.broadcast(ends) if small else ends
    return log.join(right, ["topic", "partition"])


def _offsets_after(log: DataFrame, n: int) -> DataFrame:
    """Messages whose offset exceeds their partition's greatest offset minus ``n``.

    The lowest bound of any partition is also a literal predicate, which lets the Parquet
    scan skip row groups that lie below all tails.
    """
    ends = reliable_checkpoint(partition_ends(log))
    lowest = ends.agg(F.min("end_offset")).first()[0]
    if lowest is None:
        return log.where(F.lit(False))
    joined = _join_partition_ends(log.where(F.col("offset") > lowest - n), ends)
    return joined.where(F.col("offset") > F.col("end_offset") - n).select(*log.columns)


def tail_messages(log: DataFrame, n: int = DEFAULT_TAIL) -> DataFrame:
    """Messages whose offset is greater than their partition's greatest offset minus ``n``."""
    if n < 1:
        raise InvalidParameterError(f"tail size must be positive, got {n}")
    return _offsets_after(log, n)


def log_tail_scan(log: DataFrame, n: int = DEFAULT_TAIL) -> DataFrame:
    """The last ``n`` offsets of every log partition, key and payload as text."""
    return tail_messages(log, n).select(
        key_text_or_null(F.col("key")).alias("key"),
        binary_text(F.col("value")).alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def console_view(log: DataFrame) -> DataFrame:
    """Messages as a console reader shows them, key and payload as text."""
    return log.select(
        key_text_or_null(F.col("key")).alias("key"),
        "partition",
        "offset",
        binary_text(F.col("value")).alias("value"),
    )


def log_bounded_scan(log: DataFrame, n: int = DEFAULT_SCAN, start_from: str = "end") -> DataFrame:
    """The first ``n`` messages in (partition, offset) order, as a console reader shows them.

    ``start_from='start'`` scans from the beginning of every partition.
    ``start_from='end'`` only counts messages appended after the scan began; on a
    bounded read the end is the current end of every partition, so nothing
    qualifies.  ``sensorlake.streaming.follow.NewMessages`` waits for new messages.
    """
    if n < 1:
        raise InvalidParameterError(f"n must be positive, got {n}")
    if start_from == "start":
        picked = log
    elif start_from == "end":
        picked = _offsets_after(log, 0)
    else:
        raise InvalidParameterError(f"start_from must be 'start' or 'end', got {start_from!r}")
    return console_view(picked).orderBy("partition", "offset").limit(n)


def _latest_candidates(log: DataFrame) -> DataFrame:
    """Messages whose payload is a JSON object with a sensor and a numeric or absent timestamp.

    No reading validation applies; an absent timestamp counts as 0 and
    unparseable payloads or other timestamp types are skipped.
    """
    staged = P.attach_payload(
        log.select("key", binary_text(F.col("value")).alias("event_json"), "topic", "partition", "offset"),
        "event_json",
    )
    v, patched = F.col("_payload"), F.col("_nan_patched")
    ts = P.field(v, "timestamp")
    ts_type = P.json_type(ts)
    fields = with_evaluated(
        staged,
        {
            "sensor_type": P.text_field(v, "sensor", patched),
            "_ts": F.when(ts.isNull(), F.lit(0.0)).otherwise(P.number_field(v, "timestamp", patched)),
            "event_timestamp_ms": F.when(ts.isNull(), F.lit(0).cast("long"))
            .when(P.is_integer_type(ts_type), F.try_variant_get(ts, "$", "bigint"))
            .otherwise(F.try_variant_get(ts, "$", "double").try_cast("long")),
            "key": key_text_or_null(F.col("key")),
            "_obj": P.is_object(v, F.col("event_json")),
        },
        keep=["event_json", "topic", "partition", "offset"],
    )
    return fields.where(
        F.col("_obj") & F.col("_ts").isNotNull() & ~F.isnan("_ts") & F.col("sensor_type").isNotNull()
    )


def latest_per_sensor(candidates: DataFrame) -> DataFrame:
    """Per sensor type, the candidate with the greatest timestamp, then partition, then offset.

    ``max_by`` keeps one running best row per group, so a hot sensor type is
    reduced on the map side before anything is shuffled.
    """
    # Whole milliseconds first: doubles cannot tell large neighbours apart.
    beyond = F.when(F.col("_ts") > 0, F.lit(2**63 - 1)).otherwise(F.lit(-(2**63)))
    whole = F.coalesce("event_timestamp_ms", beyond)
    ordering = F.struct(whole.alias("whole"), "_ts", "partition", "offset")
    best = F.struct(*[c for c in LATEST_COLUMNS if c != "sensor_type"])
    agg = candidates.groupBy("sensor_type").agg(F.max_by(best, ordering).alias("best"))
    return agg.select("sensor_type", *[F.col(f"best.{c}").alias(c) for c in LATEST_COLUMNS[1:]])


def latest_reading(log: DataFrame, sensor_type: str, n: int = DEFAULT_TAIL) -> DataFrame:
    """The most recent reading of ``sensor_type`` within the last ``n`` offsets of each partition."""
    candidates = _latest_candidates(tail_messages(log, n)).where(F.col("sensor_type") == sensor_type)
    return latest_per_sensor(candidates)


def latest_readings(log: DataFrame, sensor_types: tuple[str, ...]) -> DataFrame:
    """Over the whole log, the latest reading of every sensor type listed."""
    candidates = _latest_candidates(log).where(F.col("sensor_type").isin(*sensor_types))
    return latest_per_sensor(candidates)


def ingest_summary(log: DataFrame) -> DataFrame:
    """Messages and producer-flagged anomalies per payload sensor, plus a total row.

    ``rollup`` yields the parts and the total in one aggregation; ``grouping``
    tells the total apart from the group of payloads without a sensor.
    """
    parsed = parsed_messages(log).select(
        "sensor_type", F.coalesce(F.col("producer_anomaly"), F.lit(False)).alias("_flag")
    )
    agg = parsed.rollup("sensor_type").agg(
        F.grouping("sensor_type").alias("_g"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_flag")).alias("flagged_anomalies"),
    )
    return agg.select(
        F.col("sensor_type").alias("sensor"),
        (F.col("_g") == 1).alias("is_total"),
        "messages",
        "flagged_anomalies",
    )


def duplicate_payloads(log: DataFrame) -> DataFrame:
    """Groups of messages with byte-equal key and payload delivered more than once.
    """
    eligible = log.where(
        F.col("key").isNotNull()
        & F.col("value").isNotNull()
        & (F.length("value") > 0)
        & F.is_valid_utf8(binary_text(F.col("value")))
    ).select("key", "value", "timestamp")
    agg = eligible.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_ingestion_time"),
        F.max("timestamp").alias("last_ingestion_time"),
    )
    return agg.where(F.col("copies") > 1).select(
        binary_text(F.col("key")).alias("message_key"),
        binary_text(F.col("value")).alias("raw_json"),
        "copies",
        "first_ingestion_time",
        "last_ingestion_time",
    )


def key_payload_mismatch(log: DataFrame) -> DataFrame:
    """Messages whose key is null, empty or differs from the payload's sensor (exact)."""
    parsed = parsed_messages(log)
    return parsed.where(
        F.col("sensor_type").isNotNull()
        & (
            F.col("message_key").isNull()
            | (F.col("message_key") == "")
            | (F.col("message_key") != F.col("sensor_type"))
        )
    ).select("topic", "partition", "offset", "message_key", "sensor_type")
