"""Waiting at the end of the log for the next messages."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.errors import InvalidParameterError
from sensorlake.operators.log_scans import console_view, partition_ends
from sensorlake.session import new_run_folder
from sensorlake.sources.log import LogSource

MESSAGE = "key string, partition int, offset bigint, value string"


class NewMessages:
    """The first ``n`` messages that reach the log after this object was made.

    A stream takes them in as they come, and stops by itself once it has ``n``.  On a file
    log it passes over what was there before, by the offsets at which each partition ended.
    """

    def __init__(self, spark: SparkSession, source: LogSource, n: int, *, trigger: str = "1 second"):
        if n < 1:
            raise InvalidParameterError(f"n must be positive, got {n}")
        self.spark, self.n, self.seen, self.batches = spark, n, 0, 0
        self.folder = new_run_folder(spark, "follow")
        if source.kafka_options:
            latest = LogSource(kafka_options={**source.kafka_options, "startingOffsets": "latest"})
            new = latest.read_stream(spark)
        else:
            ends = partition_ends(source.read(spark)).collect()
            old = F.lit(False)
            for end in ends:
                here = (F.col("topic") == end.topic) & (F.col("partition") == end.partition)
                old = old | (here & (F.col("offset") <= end.end_offset))
            new = source.read_stream(spark).where(~old)
        self.query = (
            console_view(new)
            .writeStream.foreachBatch(self._take)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(processingTime=trigger)
            .start()
        )

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        if self.seen >= self.n:
            return
        path = f"{self.folder}/messages/batch={batch_id}"
        batch.orderBy("partition", "offset").limit(self.n - self.seen).write.mode("overwrite").parquet(path)
        self.seen += self.spark.read.schema(MESSAGE).parquet(path).count()
        self.batches = batch_id + 1

    def wait(self, timeout_seconds: float | None = None) -> DataFrame:
        """The messages in order of arrival: all ``n``, or those that came before the time was up."""
        deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
        while self.seen < self.n and (deadline is None or time.monotonic() < deadline):
            self.query.awaitTermination(0.2)  # raises the stream's error if it failed
        self.query.stop()
        if not self.batches:
            return self.spark.createDataFrame([], MESSAGE)
        found = self.spark.read.schema(f"{MESSAGE}, batch bigint").parquet(f"{self.folder}/messages")
        return found.orderBy("batch", "partition", "offset").drop("batch")
