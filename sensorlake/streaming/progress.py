"""How far a zone's stream has come, read from what it left in its checkpoint."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import reliable_checkpoint
from sensorlake.sources.log import LogSource
from sensorlake.streaming.zones import ZoneSink


def _file_names(spark: SparkSession, folder: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def finished_batch(spark: SparkSession, sink: ZoneSink) -> int:
    """The number of the last micro-batch whose rows readers of the zone see, -1 before the first.

    The zone's own log counts too: a stream stopped just after writing there has not noted
    the batch in its checkpoint yet, and won't write it again.
    """
    noted = _file_names(spark, f"{sink.checkpoint}/commits") + _file_names(spark, f"{sink.path}/_spark_metadata")
    return max((int(n) for n in (name.removesuffix(".compact") for name in noted) if n.isdigit()), default=-1)


def _plain(path: Column) -> Column:
    """File paths without the slashes that only some sources put before a local path."""
    return F.regexp_replace(path, "^file:/+", "/")


def before_offsets(log: DataFrame, offsets: str) -> DataFrame:
    """The messages before the next offset that ``offsets`` gives for their topic and partition.

    ``offsets`` is a Kafka source's JSON, ``{"topic": {"0": 12}}``.
    """
    reached = [(topic, int(p), end) for topic, ends in json.loads(offsets).items() for p, end in ends.items()]
    ends = log.sparkSession.createDataFrame(reached, "topic string, partition int, next_offset long")
    return log.join(F.broadcast(ends), ["topic", "partition"]).where("offset < next_offset").select(*log.columns)


def message_counts(log: DataFrame, *more: str) -> DataFrame:
    return log.groupBy("topic", "partition", *more).agg(F.count(F.lit(1)).alias("messages"))


def processed_counts(spark: SparkSession, source: LogSource, sink: ZoneSink, counts: DataFrame) -> DataFrame:
    """Per log partition the messages that the zone's stream has finished with, whether or not they gave a row.

    ``counts`` has the messages of each log partition, for a log in files by ``_file``.
    """
    batch = finished_batch(spark, sink)
    if batch < 0:
        return counts.where(F.lit(False))
    if source.kafka_options:
        lines = spark.read.option("wholetext", True).text(f"{sink.checkpoint}/offsets/{batch}").first()[0].splitlines()
        return message_counts(before_offsets(source.read(spark), lines[-1]))
    read = spark.read.text(f"{sink.checkpoint}/sources/0").select(F.from_json("value", "path string, batchId long").alias("file"))
    finished = read.where(F.col("file.batchId") <= batch).select(_plain(F.col("file.path")).alias("_file")).distinct()
    return counts.join(finished, "_file", "left_semi")


def zone_backlog(spark: SparkSession, source: LogSource, sinks: list[ZoneSink]) -> DataFrame:
    """Per zone and log partition: messages on the log, those its stream is done with, and the rest."""
    key, log = ["topic", "partition"], source.read(spark)
    if source.kafka_options:
        counts = message_counts(log)
    else:
        # A stream takes in whole files, so the log is counted by file, once for all zones.
        counts = reliable_checkpoint(message_counts(log.withColumn("_file", _plain(F.col("_metadata.file_path"))), "_file"))
    total = counts.groupBy(*key).agg(F.sum("messages").alias("log_messages"))
    backlog = None
    for sink in sinks:
        done = processed_counts(spark, source, sink, counts).groupBy(*key).agg(F.sum("messages").alias("done"))
        processed = F.coalesce("done", F.lit(0))
        rows = total.join(done, key, "left").select(
            F.lit(sink.name).alias("zone"), *key, "log_messages",
            processed.alias("processed_messages"), (F.col("log_messages") - processed).alias("waiting_messages"),
        )
        backlog = rows if backlog is None else backlog.unionByName(rows)
    return backlog
