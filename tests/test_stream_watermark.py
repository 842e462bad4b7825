"""Window closing, lateness and restarts of the consumption stream, step by step.

Each step adds one log file and runs the stream once over what is available,
on the same checkpoint.  Rows are (sensor type, seconds since the epoch).
"""

import datetime as dt
import json

from sensorlake.functions.rules import SensorRule, SensorRules
from sensorlake.schemas import LOG_SCHEMA
from sensorlake.sources import lake
from sensorlake.sources.log import LogSource
from sensorlake.streaming.ingest_job import IngestJob, LakeLayout

RULES = SensorRules([SensorRule("a", "u", -1e9, 1e9), SensorRule("b", "u", -1e9, 1e9)])

STEPS = [
    ([("a", 0), ("a", 299), ("a", 300), ("a", 419)], set()),
    ([("a", 10), ("b", 420)], {("a", 0, 3)}),
    ([("a", 20), ("a", 301)], set()),
    ([("b", 720)], {("a", 300, 3), ("b", 300, 1)}),
    ([], set()),
]


def _messages(rows, first_offset):
    out = []
    for i, (sensor, second) in enumerate(rows):
        payload = {"sensor": sensor, "value": 1.0, "unit": "u", "timestamp": second * 1000, "source": "s", "anomaly": False}
        out.append((sensor.encode(), json.dumps(payload).encode(), "t", 0, first_offset + i,
                    dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)))
    return out


def _written(spark, path):
    rows = lake.read_consumption(spark, path, missing_ok=True).collect()
    epoch = dt.datetime(1970, 1, 1)
    return {(r["sensor_type"], int((r["window_start"] - epoch).total_seconds()), r["observation_count"]) for r in rows}


def test_watermark_closes_windows_once_across_restarts(spark, scratch):
    source = f"{scratch}/log"
    layout = LakeLayout(f"{scratch}/lake")
    seen: set = set()
    offset = 0
    for rows, expected_new in STEPS:
        if rows:
            spark.createDataFrame(_messages(rows, offset), LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
            offset += len(rows)
        IngestJob(spark, LogSource(path=source), RULES, layout, zones=("consumption",)).run_available()
        now = _written(spark, layout.path("consumption"))
        assert now - seen == expected_new
        assert len(lake.read_consumption(spark, layout.path("consumption")).collect()) == len(now)
        seen = now


def test_pre_epoch_readings_are_not_dropped_in_the_first_batch(spark, scratch):
    source = f"{scratch}/log"
    rows = [("a", -86400 * 365 * 30), ("a", -86400 * 365 * 30 + 10), ("a", 1000)]
    spark.createDataFrame(_messages(rows, 0), LOG_SCHEMA).write.parquet(source)
    layout = LakeLayout(f"{scratch}/lake")
    IngestJob(spark, LogSource(path=source), RULES, layout, zones=("consumption",)).run_available()
    written = _written(spark, layout.path("consumption"))
    assert ("a", -86400 * 365 * 30, 2) in written
