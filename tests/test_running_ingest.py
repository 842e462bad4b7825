"""Stopping, killing and following a running ingest."""

import os
import signal
import subprocess
import sys
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import lake
from sensorlake.plans.inputs import Inputs
from sensorlake.plans.zones import zone_identity_report
from sensorlake.sources.lake import read_raw
from sensorlake.sources.log import LogSource
from sensorlake.streaming.follow import NewMessages
from sensorlake.streaming.progress import before_offsets, zone_backlog
from tests.conftest import data_dir


def log_pieces(spark, folder, pieces):
    """The log as so many files, each with every ``pieces``-th offset."""
    log = Inputs(spark, data_dir("sf0.001")).log()
    for i in range(pieces):
        log.where(F.col("offset") % pieces == i).coalesce(1).write.mode("append").parquet(folder)
    return log


def test_backlog_of_a_run_that_stopped_early(spark, scratch):
    log = log_pieces(spark, f"{scratch}/log", 6)
    source = LogSource(path=f"{scratch}/log", max_files_per_trigger=1)

    def run(duration=None):
        rows = lake.ingest_backlog(spark, data_dir("sf0.001"), duration, f"{scratch}/lake", source, "4 seconds").collect()
        assert {r.zone for r in rows} == {"raw", "curated", "consumption"} and len(rows) == 3 * log.select("partition").distinct().count()
        assert all(r.log_messages == r.processed_messages + r.waiting_messages for r in rows)
        assert sum(r.log_messages for r in rows) == 3 * log.count()
        stored = {r.partition: r["count"] for r in read_raw(spark, f"{scratch}/lake/raw", missing_ok=True).groupBy("partition").count().collect()}
        assert {r.partition: r.processed_messages for r in rows if r.zone == "raw" and r.processed_messages} == stored
        return sum(r.waiting_messages for r in rows)

    assert run(6) > 0
    assert run() == 0
    assert {r.duplicates for r in zone_identity_report(spark, f"{scratch}/lake").collect()} == {0}


def test_backlog_counts_the_log_once_for_all_zones(spark, scratch):
    folder = data_dir("sf0.001")
    layout, source = lake.run_ingest(spark, folder, ("raw", "curated"), scratch), Inputs(spark, folder).log_source
    backlog = zone_backlog(spark, source, [layout.sink("raw"), layout.sink("curated")])
    # The log's messages were counted before; what is left to read are the notes of each stream.
    assert "FileScan parquet" not in backlog._jdf.queryExecution().toString()
    assert sum(r.processed_messages for r in backlog.collect()) == 2 * source.read(spark).count()


def test_backlog_before_kafka_offsets(spark):
    rows = before_offsets(Inputs(spark, data_dir("odd")).log(), '{"sensor-events": {"0": 0, "1": 30}}').select("partition", "offset").collect()
    assert rows and all(r.partition == 1 and r.offset < 30 for r in rows)


INGEST = """
import sys
from pyspark.sql import SparkSession
from sensorlake.plans import lake
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate()
lake.run_ingest(spark, sys.argv[1], ("raw", "curated"), sys.argv[2])
"""


def test_killed_within_a_micro_batch(spark, scratch):
    """A kill after files were written, but before they were committed, loses and repeats nothing."""
    folder, zone = data_dir("sf0.01"), Path(scratch, "raw")
    run = subprocess.Popen([sys.executable, "-c", INGEST, folder, scratch], cwd=Path(__file__).parents[1], start_new_session=True)
    try:
        while not any(zone.glob("source=*/**/*.parquet")):
            assert run.poll() is None
            time.sleep(0.05)
    finally:
        os.killpg(run.pid, signal.SIGKILL)
        run.wait()
    assert not Path(zone, "_spark_metadata", "0").exists()
    left = set(zone.glob("source=*/**/*.parquet"))
    assert left
    lake.run_ingest(spark, folder, ("raw", "curated"), scratch)
    inp = Inputs(spark, folder)
    report = {r.zone: (r.rows, r.duplicates) for r in zone_identity_report(spark, scratch).collect()}
    assert report["raw"] == (inp.log().count(), 0)
    assert report["curated"] == (inp.curated().count(), 0)


def test_follows_the_log_until_it_has_enough(spark, scratch):
    log = log_pieces(spark, f"{scratch}/log", 2)
    waiting = NewMessages(spark, LogSource(path=f"{scratch}/log"), 5)
    end = log.agg(F.max("offset")).first()[0]

    def append(first, count):
        spark.range(count).select(
            F.lit(None).cast("binary").alias("key"), F.lit(b"{}").alias("value"), F.lit("sensor-events").alias("topic"),
            F.lit(1).alias("partition"), (F.col("id") + end + first).alias("offset"), F.current_timestamp().alias("timestamp"),
        ).coalesce(1).write.mode("append").parquet(f"{scratch}/log")

    append(1, 2)
    assert [r.offset for r in NewMessages(spark, LogSource(path=f"{scratch}/log"), 1).wait(3).collect()] == []
    append(3, 9)
    assert [r.offset - end for r in waiting.wait(60).collect()] == [1, 2, 3, 4, 5]
    assert not waiting.query.isActive


def test_follow_needs_a_positive_number(spark):
    with pytest.raises(ValueError):
        NewMessages(spark, LogSource(path="unused"), 0)
