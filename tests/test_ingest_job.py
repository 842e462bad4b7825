"""The ingest job as a whole: one failing zone stops all of them, and its state stays small."""

import os

import pytest

from sensorlake.functions.rules import SensorRules
from sensorlake.plans.lake import run_ingest
from sensorlake.sources.log import LogSource
from sensorlake.sources.tables import table_path
from sensorlake.streaming.ingest_job import IngestJob, LakeLayout
from tests.conftest import data_dir


class BlockedConsumption(LakeLayout):
    """A layout whose consumption folder lies under a plain file, so that zone fails."""

    def sink(self, zone):
        s = super().sink(zone)
        if zone == "consumption":
            return s.__class__(s.name, f"{self.root}/blocker/consumption", s.checkpoint, s.partitions)
        return s


def test_failure_in_one_zone_stops_all(spark, scratch):
    layout = BlockedConsumption(f"{scratch}/lake")
    import os

    os.makedirs(layout.root, exist_ok=True)
    with open(f"{layout.root}/blocker", "w") as fh:
        fh.write("not a folder")
    job = IngestJob(
        spark,
        LogSource(path=table_path(data_dir("sf0.001"), "sensor_log")),
        SensorRules(),
        layout,
        zones=("raw", "curated", "consumption"),
        trigger="1 second",
    )
    with pytest.raises(Exception):
        job.start()
        job.await_all(timeout_seconds=120)
    assert job.queries and not any(q.isActive for q in job.queries)
    assert not any(q.isActive for q in spark.streams.active)


def test_window_state_has_no_more_parts_than_the_cluster_has_cores(spark, scratch):
    name, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(name)
    spark.conf.set(name, str(3 * cores))
    try:
        layout = run_ingest(spark, data_dir("sf0.001"), ("consumption",), scratch)
        assert spark.conf.get(name) == str(3 * cores)
    finally:
        spark.conf.set(name, before)
    parts = [part for part in os.listdir(f"{layout.sink('consumption').checkpoint}/state/0") if part.isdigit()]
    assert 0 < len(parts) <= cores
