"""Incidents and outages over rows built here, and the zone that holds each reading once."""

import datetime as dt
import os

from sensorlake.operators.devices import anomaly_incidents, device_outages
from sensorlake.plans import lake
from tests.conftest import data_dir

BASE = dt.datetime(2026, 2, 1)


def readings(spark, spec):
    """Rows ``(device, event second, is_anomaly, value)``, arriving in the order given."""
    rows = [
        (d, "temperature", "t", 0, i, int((BASE - dt.datetime(1970, 1, 1)).total_seconds() + s) * 1000,
         BASE + dt.timedelta(seconds=s), BASE + dt.timedelta(seconds=s), float(v), a)
        for i, (d, s, a, v) in enumerate(spec)
    ]
    return spark.createDataFrame(
        rows,
        "sensor_source string, sensor_type string, topic string, partition int, offset long, event_timestamp_ms long, "
        "event_time timestamp, ingestion_time timestamp, value double, is_anomaly boolean",
    )


def test_incidents_cross_minutes_and_stay_apart(spark):
    spec = [
        ("a", 50, True, 40), ("a", 55, True, 50), ("a", 61, True, 45), ("a", 200, True, 41), ("a", 210, False, 20),
        ("a", 215, True, 60), ("a", 220, False, 20), ("a", 239, True, 36), ("a", 300, False, 20), ("a", 400, True, 37),
        ("", 5, True, 99), ("A", 5, False, 1),
    ]
    found = anomaly_incidents(readings(spark, spec[::-1])).collect()
    at = {s: BASE + dt.timedelta(seconds=s) for s in range(500)}
    assert {(r.sensor_source, r.started_at, r.last_anomaly_at, r.resolved_at, r.readings, r.min_value, r.max_value) for r in found} == {
        ("a", at[50], at[200], at[210], 4, 40, 50),
        ("a", at[215], at[215], at[220], 1, 60, 60),
        ("a", at[239], at[239], at[300], 1, 36, 36),
        ("a", at[400], at[400], None, 1, 37, 37),
        ("", at[5], at[5], None, 1, 99, 99),
    }
    assert len(found) == 5


def test_outages_longer_than_the_limit_alone(spark):
    spec = [("a", 0, False, 1), ("a", 60, False, 1), ("a", 121, False, 1), ("b", 100, False, 1), ("c", 140, False, 1)]
    log = spark.createDataFrame([(BASE + dt.timedelta(seconds=170),)], "timestamp timestamp")
    found = device_outages(readings(spark, spec), log, "1 minute").collect()
    assert {(r.sensor_source, (r.silent_from - BASE).seconds, r.silent_until, r.silent_seconds) for r in found} == {
        ("a", 60, BASE + dt.timedelta(seconds=121), 61.0),
        ("b", 100, None, 70.0),
    }


def test_no_readings(spark):
    none = readings(spark, [("a", 0, True, 1)]).where("false")
    assert anomaly_incidents(none).count() == 0
    assert device_outages(none, spark.createDataFrame([], "timestamp timestamp")).count() == 0


def test_rerun_adds_no_reading_twice(spark, scratch):
    first = sorted(lake.deduplicated_zone(spark, data_dir("odd"), scratch).collect())
    assert len({r.raw_json for r in first}) == len(first)
    assert sorted(lake.deduplicated_zone(spark, data_dir("odd"), scratch).collect()) == first


def test_counts_leave_no_zone_behind(spark, monkeypatch, scratch):
    monkeypatch.setattr("sensorlake.session.shared_root", lambda spark: scratch)
    assert lake.partition_slice_counts(spark, data_dir("sf0.001")).first().unfiltered_count > 0
    assert os.listdir(f"{scratch}/sensorlake") == []
