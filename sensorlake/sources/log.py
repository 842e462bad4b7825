"""The message log as a batch or streaming DataFrame.

The log is any relation with Kafka's six columns ``key, value, topic,
partition, offset, timestamp``.  It can be a Kafka topic (through Spark's Kafka
connector) or a folder of Parquet segment files with the same columns, so
every operator works on either.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schemas import LOG_SCHEMA
from sensorlake.sources.tables import stream_source_options

DEFAULT_TOPIC = "sensor-events"

@dataclass(frozen=True)
class LogSource:
    """Where the log lives: a Parquet path (file or folder of segments) or Kafka.

    ``kafka_options`` holds ``kafka.bootstrap.servers`` and ``subscribe`` (or
    ``assign``); other keys are passed through to the connector.
    """

    path: str | None = None
    kafka_options: dict[str, str] = field(default_factory=dict)
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole log, bounded, for batch jobs."""
        if self.kafka_options:
            reader = spark.read.format("kafka").options(**self.kafka_options)
            return reader.option("startingOffsets", "earliest").load().select(*LOG_SCHEMA.fieldNames())
        return spark.read.schema(LOG_SCHEMA).parquet(self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The log as an unbounded stream from its earliest offsets,
        or from those that ``kafka_options`` name.

        Lost offsets (retention removed data before it was read) are tolerated
        instead of failing the query.
        """
        if self.kafka_options:
            return (
                spark.readStream.format("kafka")
                .option("startingOffsets", "earliest")
                .option("failOnDataLoss", "false")
                .options(**self.kafka_options)
                .load()
                .select(*LOG_SCHEMA.fieldNames())
            )
        folder, options = stream_source_options(spark, self.path)
        reader = spark.readStream.schema(LOG_SCHEMA).options(**options)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(folder)
