"""The ingest job: raw, curated and consumption zones (and optionally a quarantine
zone) kept up to date from one log as independent streaming queries.

The queries share no transaction.  Each resumes from its own checkpoint after
a stop, and a failure of any one stops all of them, so the zones never drift
apart silently.  By default the job triggers every 20 seconds and runs until
stopped; ``available_now`` processes what the log holds and then stops, which
suits scheduled runs and tests.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.rules import SensorRules
from sensorlake.session import configure
from sensorlake.sources.log import LogSource
from sensorlake.streaming import zones as Z


@dataclass(frozen=True)
class LakeLayout:
    """Zone folders and one checkpoint folder per zone, below a lake root."""

    root: str
    checkpoint_root: str | None = None

    def sink(self, zone: str) -> Z.ZoneSink:
        checkpoints = self.checkpoint_root or f"{self.root}/_checkpoints"
        return Z.ZoneSink(zone, f"{self.root}/{zone}", f"{checkpoints}/{zone}", Z.ZONE_PARTITIONS[zone])

    def path(self, zone: str) -> str:
        return f"{self.root}/{zone}"


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """Streams that first start in this block keep their state in no more parts than the cluster has cores.

    Open windows are few, however many messages fill them, but each part of the state writes
    files of its own in every micro-batch.  A stream keeps the number that it first started with.
    """
    name = "spark.sql.shuffle.partitions"
    parts = spark.conf.get(name)
    spark.conf.set(name, str(min(int(parts), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, parts)


@dataclass
class IngestJob:
    spark: SparkSession
    source: LogSource
    rules: SensorRules
    layout: LakeLayout
    zones: tuple[str, ...] = ("raw", "curated", "consumption")
    trigger: str = Z.DEFAULT_TRIGGER
    watermark: str = Z.DEFAULT_WATERMARK
    window: str = Z.DEFAULT_WINDOW
    queries: list[StreamingQuery] = field(default_factory=list)

    def _stream(self, zone: str) -> DataFrame:
        log = self.source.read_stream(self.spark)
        if zone == "raw":
            return Z.raw_stream(log)
        if zone == "curated":
            return Z.curated_stream(log, self.rules)
        if zone == "consumption":
            return Z.consumption_stream(log, self.rules, self.watermark, self.window)
        if zone == "quarantine":
            return Z.quarantine_stream(log, self.rules)
        raise ValueError(f"unknown zone {zone!r}")

    def start(self, *, available_now: bool = False) -> list[StreamingQuery]:
        configure(self.spark)
        self.queries = []
        try:
            for zone in self.zones:
                writer = Z.parquet_sink(
                    self._stream(zone), self.layout.sink(zone), trigger=self.trigger, available_now=available_now
                )
                with small_state(self.spark):
                    self.queries.append(writer.start())
        except Exception:
            self.stop()
            raise
        return self.queries

    def stop(self) -> None:
        for q in self.queries:
            if q.isActive:
                q.stop()

    def await_all(self, timeout_seconds: float | None = None, poll_seconds: float = 0.5) -> bool:
        """Wait until every query ends; if one fails, stop the rest and raise its error.

        After ``timeout_seconds``, if given, the queries are stopped where they are; their
        checkpoints let a later run go on from there.  Returns whether they ended by themselves.
        """
        deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
        try:
            while True:
                for q in self.queries:
                    error = q.exception()
                    if error is not None:
                        raise error
                if not any(q.isActive for q in self.queries):
                    return True
                if deadline is not None and time.monotonic() > deadline:
                    self.stop()
                    return False
                time.sleep(poll_seconds)
        except BaseException:
            self.stop()
            raise

    def run_available(self) -> None:
        """Process everything the log holds now, then stop."""
        self.start(available_now=True)
        self.await_all()

    def run_for(self, seconds: float) -> None:
        """Keep the zones up to date for a set time, then stop."""
        self.start()
        self.await_all(seconds)


def zone_row_counts(spark: SparkSession, layout: LakeLayout, zones: tuple[str, ...]) -> DataFrame:
    """``zone, rows``: the rows each zone holds when read back."""
    from sensorlake.plans.zones import read_zone_by_name

    frames = [
        read_zone_by_name(spark, layout.path(z), z, missing_ok=True).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(z).alias("zone"), "rows"
        )
        for z in zones
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
