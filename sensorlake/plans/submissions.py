"""Submission jobs: check, normalise, publish and follow reading submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import publish, submissions
from sensorlake.plans.inputs import Inputs
from sensorlake.schemas import LOG_SCHEMA
from sensorlake.session import new_run_folder, reliable_checkpoint
from sensorlake.sources.paths import path_exists
from sensorlake.sources.log import LogSource


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return submissions.validate_submissions(inp.submissions(), inp.rules())


def normalize_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return submissions.normalize_submissions(inp.submissions(), inp.rules())


def submission_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return submissions.submission_outcomes(inp.submissions(), inp.rules())


def submitted_readings_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return submissions.submitted_readings_curated(inp.submissions(), inp.rules())


def append_to_log(spark: SparkSession, readings: DataFrame, inp: Inputs, log_folder: str | None, id_column: str) -> DataFrame:
    """Publish encoded ``readings`` to the file log in ``log_folder`` and return the messages with their ids.

    The log is the data folder's ``sensor_log`` and what was published to ``log_folder``
    before, so no offset is used twice.  The messages become files of the folder itself,
    where readers of the log find them.  Without a folder a fresh one is used.
    """
    log, folder = inp.log(), log_folder or f"{new_run_folder(spark, 'publish')}/log"
    if path_exists(spark, folder):
        log = log.unionByName(LogSource(path=folder).read(spark))
    messages = reliable_checkpoint(publish.assign_partitions_and_offsets(readings, log, id_column))
    messages.select(*LOG_SCHEMA.fieldNames()).write.mode("append").parquet(folder)
    return messages


# Producer settings for publishing: wait for all in-sync replicas, retry, keep
# per-key order with one request in flight, 20 ms linger, 32 KiB batches.
KAFKA_DELIVERY_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.max.in.flight.requests.per.connection": "1",
    "kafka.linger.ms": "20",
    "kafka.batch.size": "32768",
}


def publish_to_kafka(messages: DataFrame, kafka_options: dict[str, str]) -> None:
    """Send messages (``key, value, topic, partition``) to Kafka through Spark's connector.

    The broker assigns offsets; ``partition`` keeps each key on the partition
    chosen for it.  ``kafka_options`` must hold ``kafka.bootstrap.servers``.
    """
    writer = messages.select("key", "value", "topic", "partition").write.format("kafka")
    writer.options(**{**KAFKA_DELIVERY_OPTIONS, **kafka_options}).save()


def publish_readings(spark: SparkSession, data_dir: str, log_folder: str | None = None) -> DataFrame:
    """Publish the outbox to the log and return the appended messages with their reading ids.

    See :func:`append_to_log` for ``log_folder``.
    """
    inp = Inputs(spark, data_dir)
    messages = append_to_log(spark, publish.encode_messages(inp.outbox(), "reading_id"), inp, log_folder, "reading_id")
    return messages.select(
        "reading_id", "key", "value", "topic", "partition", "offset", "timestamp"
    )


def submit_readings(spark: SparkSession, data_dir: str, log_folder: str | None = None) -> DataFrame:
    """Check every request, publish accepted readings, and report each request's outcome.

    Accepted requests report the reading that was published (decoded from the
    written message) with the partition and offset it received; rejected
    requests publish nothing and carry nulls there.
    """
    inp = Inputs(spark, data_dir)
    rules = inp.rules()
    checked = submissions.checked_submissions(inp.submissions(), rules)
    accepted = submissions.normalize_checked(checked, rules)
    messages = append_to_log(spark, publish.encode_messages(accepted, "request_id"), inp, log_folder, "request_id")
    reading = F.from_json(F.col("value").cast("string"), READING_JSON_SCHEMA)
    accepted_rows = messages.select(
        "request_id",
        F.lit(201).alias("status"),
        F.lit(None).cast("string").alias("error_code"),
        *[reading.getField(c).alias(c) for c, _ in _READING_TYPES],
        "partition",
        "offset",
    )
    rejected = checked.where(F.col("status") != 201).select(
        "request_id",
        "status",
        "error_code",
        *[F.lit(None).cast(t).alias(c) for c, t in _READING_TYPES],
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
    )
    return accepted_rows.unionByName(rejected)


_READING_TYPES = (
    ("sensor", "string"),
    ("value", "double"),
    ("unit", "string"),
    ("timestamp", "bigint"),
    ("source", "string"),
    ("anomaly", "boolean"),
)

READING_JSON_SCHEMA = ", ".join(f"{c} {t}" for c, t in _READING_TYPES)
