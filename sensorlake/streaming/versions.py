"""Tables that a stream keeps in versions, one for each micro-batch.

A micro-batch writes its parts of all tables and then publishes them with a single marker
file.  Readers take the parts of published versions only, so they see all of a micro-batch
or nothing, and a read that has begun is not disturbed by the next version.  A micro-batch
that failed half-way is written again in place; one that was published is left alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.sources.paths import path_exists
from sensorlake.sources.sinks import write_partitioned


@dataclass
class Versions:
    """The tables below ``root``."""

    spark: SparkSession
    root: str
    _newest: int | None = None

    def _marker(self, version: int):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/published/{version}")

    def newest(self) -> int:
        """The newest published version, -1 before the first."""
        if self._newest is None:
            folder = self._marker(0).getParent()
            fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            found = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
            self._newest = max((int(name) for name in found if name.isdigit()), default=-1)
        return self._newest

    def write(self, rows: DataFrame, table: str, version: int, partitions: Sequence[str] = ()) -> None:
        """Write a version's part of a table; readers don't see it yet."""
        path = f"{self.root}/{table}/version={version}"
        if partitions:
            write_partitioned(rows, path, partitions)
        else:
            rows.write.mode("overwrite").parquet(path)

    def publish(self, version: int) -> None:
        marker = self._marker(version)
        marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()
        self._newest = version

    def read(self, table: str, schema: StructType, *, since: int = 0, to: int | None = None) -> DataFrame:
        """The rows that the published versions from ``since`` up to ``to`` added to a table."""
        path, last = f"{self.root}/{table}", self.newest() if to is None else to
        if last < since or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(StructType([*schema.fields]).add("version", "long")).parquet(path)
        return rows.where(F.col("version").between(since, last)).drop("version")

    def follow(
        self, stream: DataFrame, add: Callable[[DataFrame, int], None], *, trigger: str | None = None
    ) -> Versions:
        """Run ``add(messages, version)`` for every micro-batch of ``stream`` and publish what it wrote.

        Without ``trigger`` this ends once the stream has nothing left, else when it is stopped.
        """

        def take(batch: DataFrame, version: int) -> None:
            if version > self.newest():
                add(batch, version)
                self.publish(version)

        writer = stream.writeStream.foreachBatch(take).option("checkpointLocation", f"{self.root}/checkpoint")
        writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
        self._newest = None
        writer.start().awaitTermination()
        return self
