"""Encoding readings as keyed log messages with their partitions and offsets.

A message's key is the sensor type as UTF-8 bytes and its value is compact
UTF-8 JSON of the six reading fields in publishing order, leaving out null
fields.  A key keeps the partition it already has on the log, so per-key order
holds across old and new messages; a key the log has not seen yet is placed by
a hash of its bytes.  In every partition the new offsets follow the current end
one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.errors import InvalidParameterError
from sensorlake.operators.numbering import consecutive_positions
from sensorlake.schemas import READING_FIELDS
from sensorlake.session import reliable_checkpoint

DEFAULT_TOPIC = "sensor-events"
# Tables of keys or partitions larger than this are joined with a shuffle.
BROADCAST_ROWS = 100_000


def reading_json() -> Column:
    """The reading fields as compact JSON, null fields left out.

    Spark writes a value that is not finite as text, which readers would take for a missing
    number.  Here it is the bare token ``NaN``, or a number too great for a double.
    """

    def fields(*names: str) -> Column:
        inner = F.regexp_extract(F.to_json(F.struct(*names)), r"(?s)^\{(.*)\}$", 1)
        return F.when(inner != "", inner)

    value, place = F.col("value"), READING_FIELDS.index("value")
    token = F.when(F.isnan(value), "NaN").when(value == float("inf"), "1e999").when(value == float("-inf"), "-1e999")
    before, after = READING_FIELDS[:place], READING_FIELDS[place + 1 :]
    around = F.concat_ws(",", fields(*before), F.concat(F.lit('"value":'), token), fields(*after))
    return F.when(token.isNotNull(), F.concat(F.lit("{"), around, F.lit("}"))).otherwise(F.to_json(F.struct(*READING_FIELDS)))


def encode_messages(readings: DataFrame, id_column: str) -> DataFrame:
    """``id, key, value`` with ``value`` the compact JSON bytes of the reading fields."""
    payload = reading_json()
    return readings.select(
        F.col(id_column),
        F.encode(F.col("sensor"), "UTF-8").alias("key"),
        F.encode(payload, "UTF-8").alias("value"),
    )


def assign_partitions_and_offsets(
    messages: DataFrame, log: DataFrame, id_column: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Place each message on a partition of ``topic`` and give it the next offset there.

    New offsets in a partition follow its greatest existing offset and are
    taken in ``id_column`` order.
    """
    # One pass over the log's key, partition and offset columns feeds both the
    # partition ends and the partition each known key already uses.
    per_key = reliable_checkpoint(
        log.where(F.col("topic") == topic).groupBy("key", "partition").agg(F.max("offset").alias("_end"))
    )
    place = Window.orderBy("partition")
    ends = reliable_checkpoint(
        per_key.groupBy("partition")
        .agg(F.max("_end").alias("end_offset"))
        .withColumn("_bucket", (F.row_number().over(place) - 1).cast("long"))
    )
    partitions = ends.count()
    if not partitions:
        raise InvalidParameterError("the log has no partitions to publish to")
    known = per_key.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("partition").alias("_known_partition"))
    small = known.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    if partitions <= BROADCAST_ROWS:
        ends = F.broadcast(ends)
    bucket = F.pmod(F.xxhash64(F.coalesce(F.col("key"), F.lit(b""))), F.lit(partitions))
    by_hash = ends.select("_bucket", F.col("partition").alias("_hashed_partition"))
    placed = (
        messages.join(F.broadcast(known) if small else known, "key", "left")
        .withColumn("_bucket", bucket)
        .join(F.broadcast(by_hash) if partitions <= BROADCAST_ROWS else by_hash, "_bucket")
        .withColumn("partition", F.coalesce("_known_partition", "_hashed_partition").cast("int"))
        .drop("_known_partition", "_hashed_partition", "_bucket")
    )
    numbered = consecutive_positions(placed, ["partition"], [id_column, "key", "value"], "_position")
    with_end = numbered.join(ends, "partition", "left")
    return with_end.select(
        id_column,
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (F.coalesce(F.col("end_offset"), F.lit(-1)) + 1 + F.col("_position")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def publish_readings(readings: DataFrame, log: DataFrame, id_column: str = "reading_id") -> DataFrame:
    """Messages for every reading row (copies included: delivery is at-least-once),
    with the partition and offset each gets when appended to ``log``."""
    return assign_partitions_and_offsets(encode_messages(readings, id_column), log, id_column)
