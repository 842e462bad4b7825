"""Pairing, holding times, levels, usual ranges and site outages over rows built here."""

import datetime as dt
import random

import pytest

from sensorlake.operators.levels import device_baselines, level_shifts
from sensorlake.operators.maintenance import site_outage_groups
from sensorlake.operators.timelines import paired_readings, time_weighted_means
from sensorlake.plans import batch
from tests.conftest import data_dir

BASE = dt.datetime(2026, 2, 1)
BASE_MS = 1_769_904_000_000


def readings(spark, spec):
    """Rows ``(device, sensor type, event second, value)``, arriving in the order given."""
    rows = [
        (d, t, "t", 0, i, int(BASE_MS + s * 1000), BASE + dt.timedelta(seconds=int(s)), BASE + dt.timedelta(seconds=s), float(v), False)
        for i, (d, t, s, v) in enumerate(spec)
    ]
    return spark.createDataFrame(
        rows,
        "sensor_source string, sensor_type string, topic string, partition int, offset long, event_timestamp_ms long, "
        "event_time timestamp, ingestion_time timestamp, value double, is_anomaly boolean",
    )


def log_until(spark, second):
    return spark.createDataFrame([(BASE + dt.timedelta(seconds=second),)], "timestamp timestamp")


def test_partner_is_the_latest_one_not_too_old(spark):
    # Values equal the humidity's second.  600 s is the greatest age, and also the length of a span.
    h, t = "humidity", "temperature"
    spec = [("a", h, s, s) for s in (-5, 0, 590, 599, 600, 601)] + [("b", h, 1199, 1199), ("", h, 5, 5)]
    asked = [("a", t, s, 0) for s in (-6, -5, 0, 595, 600, 1200, 1201, 1202)] + [("A", t, 600, 0), ("", t, 5, 0)]
    found = {(r.sensor_source, (r.event_time - BASE).total_seconds()): (r.humidity, r.humidity_age_seconds)
             for r in paired_readings(readings(spark, spec + asked)).collect()}
    assert found == {
        ("a", -6): (None, None), ("a", -5): (-5, 0), ("a", 0): (0, 0), ("a", 595): (590, 5), ("a", 600): (600, 0),
        ("a", 1200): (601, 599), ("a", 1201): (601, 600), ("a", 1202): (None, None), ("A", 600): (None, None), ("", 5): (5, 0),
    }


def test_equal_times_pair_with_the_last_offset(spark):
    spec = [("a", "temperature", 7, 0), ("a", "humidity", 7, 1), ("a", "humidity", 7, 2)]
    assert [r.humidity for r in paired_readings(readings(spark, spec)).collect()] == [2]


def test_covered_hours_weigh_3600_seconds_a_device(spark):
    spec = [("a", "humidity", 0, 10), ("a", "humidity", 1800, 20), ("a", "humidity", 9000, 40), ("b", "humidity", 3600, 0)]
    found = {(r.hour_start - BASE).seconds // 3600: (r.mean_value, r.device_seconds, r.devices)
             for r in time_weighted_means(readings(spark, spec), log_until(spark, 14400), "2 hours").collect()}
    assert found == {0: (15, 3600, 1), 1: (10, 7200, 2), 2: (15, 7200, 2), 3: (40, 3600, 1)}


def test_values_hold_for_a_while_and_not_past_the_log(spark):
    spec = [("a", "humidity", 0, 10), ("a", "humidity", 900, 20), ("a", "humidity", 3000, 30), ("a", "humidity", 5000, 9)]
    rows = time_weighted_means(readings(spark, spec), log_until(spark, 3010), "10 minutes").collect()
    assert [(r.mean_value, r.device_seconds) for r in rows] == [(pytest.approx((600 * 10 + 600 * 20 + 10 * 30) / 1210), 1210)]


def test_shift_found_and_spike_not(spark):
    random.seed(3)
    moved = [("moved", "humidity", 60 * i, 40 + 8 * (i >= 200) + random.gauss(0, 1)) for i in range(300)]
    spiked = [("spiked", "humidity", 60 * i, 40 + 50 * (i == 200) + (-1) ** i) for i in range(300)]
    still = [("still", "humidity", 60 * i, 0.1) for i in range(50)]
    rows = level_shifts(readings(spark, moved + spiked + still)).collect()
    assert [(r.sensor_source, r.shifted_at, r.observation_count) for r in rows] == [("moved", BASE + dt.timedelta(minutes=200), 300)]
    assert rows[0].mean_before == pytest.approx(40, abs=0.3) and rows[0].mean_after == pytest.approx(48, abs=0.3)


def test_unusual_for_the_device_alone(spark):
    cold = [("cold", "temperature", i, 3 + i % 3) for i in range(40)] + [("cold", "temperature", 99, 20)]
    warm = [("warm", "temperature", i, 20 + i % 3) for i in range(40)]
    few = [("few", "temperature", i, 10**i) for i in range(3)]
    rows = device_baselines(readings(spark, cold + warm + few)).collect()
    assert [(r.sensor_source, r.value, r.usual_min, r.usual_max) for r in rows] == [("cold", 20, 0, 8)]


def test_site_outage_needs_two_devices_and_half_of_those_known(spark):
    day, minute = 86400, 60
    arrivals = [(d, "humidity", s, 1) for d, times in {
        "gw-1-a": (0, 5.2 * day), "gw-1-b": (day, 6 * day), "gw-1-c": (2 * day,), "gw-2-a": (0, 6 * day), "lone": (0,),
        "gw-1-d": (3 * day, 3.5 * day, 4 * day, 4.5 * day, 5 * day, 5.5 * day, 6 * day), "gw-1": (5.5 * day, 6 * day),
    }.items() for s in times]
    found = site_outage_groups(readings(spark, arrivals), log_until(spark, 6 * day + minute)).collect()
    days = [(r.site, (r.started_at - BASE).total_seconds() / day, r.ended_at and (r.ended_at - BASE).total_seconds() / day, r.silent_devices)
            for r in found]
    # Of five devices known at 5.5 days only two are silent.
    assert sorted(days) == [("gw-1", 1, 5.5, 3)]


def test_no_readings_give_no_rows(spark):
    none, log = readings(spark, [("a", "humidity", 0, 1)]).where("false"), log_until(spark, 0)
    for result in (paired_readings(none), time_weighted_means(none, log), level_shifts(none), device_baselines(none), site_outage_groups(none, log)):
        assert result.count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_worklist_agrees_with_the_single_reports(spark, dataset):
    folder = data_dir(dataset)
    rows = batch.maintenance_worklist(spark, folder).collect()
    by_device = {r.sensor_source: r for r in rows}
    assert len(by_device) == len(rows)
    silent = {r.sensor_source: r.silent_from for r in batch.device_outages(spark, folder).where("silent_until is null").collect()}
    stuck = [r.sensor_source for r in batch.anomaly_incidents(spark, folder).where("resolved_at is null").collect()]
    shifted = [r.sensor_source for r in batch.level_shifts(spark, folder).collect()]
    parsed, reasons = batch.parse_readings(spark, folder), batch.reject_reasons(spark, folder)
    accepted, rejected = {}, {}
    for r in parsed.join(reasons, ["topic", "partition", "offset"]).where("sensor_source is not null").collect():
        counts = accepted if r.reason is None else rejected
        counts[r.sensor_source] = counts.get(r.sensor_source, 0) + 1
    unusable = set(rejected) - set(accepted)
    assert set(by_device) == set(silent) | set(stuck) | set(shifted) | unusable
    for device, r in by_device.items():
        assert (r.silent_since, r.open_incidents, r.shifted_sensors) == (silent.get(device), stuck.count(device), shifted.count(device))
        if dataset != "odd":  # Its repeated messages meet each other in the join above.
            assert (r.accepted_messages, r.rejected_messages) == (accepted.get(device, 0), rejected.get(device, 0))
