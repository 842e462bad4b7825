"""The live latest-reading stream records a change only when a later reading replaces the current one."""

import datetime as dt
import json

from sensorlake.schemas import LOG_SCHEMA
from sensorlake.sources.log import LogSource
from sensorlake.streaming.latest import start_latest_readings

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _msg(sensor, ts, partition, offset):
    payload = {"sensor": sensor, "value": 1.0, "unit": "u", "timestamp": ts, "source": "s", "anomaly": False}
    return (sensor.encode(), json.dumps(payload).encode(), "t", partition, offset, T0)


STEPS = [
    [_msg("temperature", 1000, 0, 0), _msg("humidity", 500, 0, 1), (None, b"not json", "t", 0, 2, T0)],
    [_msg("temperature", 900, 0, 3), _msg("humidity", 600, 0, 4)],
    [_msg("temperature", 1000, 1, 0)],
    [],
]
EXPECTED_CHANGES = [
    {("temperature", 0, 0), ("humidity", 0, 1)},
    {("humidity", 0, 4)},
    {("temperature", 1, 0)},
    set(),
]


def test_changes_only_on_replacement_across_restarts(spark, scratch):
    source = f"{scratch}/log"
    root = f"{scratch}/latest"
    seen = set()
    for rows, expected in zip(STEPS, EXPECTED_CHANGES):
        if rows:
            spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query, sink = start_latest_readings(
            LogSource(path=source).read_stream(spark), ("temperature", "humidity", "pressure"), root,
            available_now=True,
        )
        query.awaitTermination(300)
        assert query.exception() is None
        changes = {(r["sensor_type"], r["partition"], r["offset"]) for r in sink.changes(spark).collect()}
        assert changes - seen == expected
        seen = changes
    latest = {r["sensor_type"]: (r["partition"], r["offset"]) for r in sink.current(spark).collect()}
    assert latest == {"temperature": (1, 0), "humidity": (0, 4)}
