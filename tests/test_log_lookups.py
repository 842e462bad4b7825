"""Latest readings, tail scans and lateness against brute-force Python versions."""

import datetime as dt
import json
import math

import pytest

from sensorlake.errors import InvalidParameterError
from sensorlake.operators import lateness, log_scans
from sensorlake.plans import batch, lake
from sensorlake.plans.inputs import Inputs
from tests.conftest import data_dir


def _payload(raw):
    if raw is None:
        return None
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text, parse_constant=lambda c: float("nan") if c == "NaN" else (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _brute_latest(messages, sensor_type):
    best = None
    for m in messages:
        obj = _payload(m["value"])
        if obj is None or obj.get("sensor") != sensor_type:
            continue
        ts = obj.get("timestamp", 0) if "timestamp" in obj else 0
        if isinstance(ts, bool) or not isinstance(ts, (int, float)) or (isinstance(ts, float) and math.isnan(ts)):
            continue
        rank = (ts, m["partition"], m["offset"])
        if best is None or rank > best[0]:
            best = (rank, m)
    return best


def _tail(messages, n):
    ends = {}
    for m in messages:
        k = (m["topic"], m["partition"])
        ends[k] = max(ends.get(k, m["offset"]), m["offset"])
    return [m for m in messages if m["offset"] > ends[(m["topic"], m["partition"])] - n]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_latest_reading_matches_brute_force(spark, dataset):
    folder = data_dir(dataset)
    messages = Inputs(spark, folder).log().collect()
    for sensor in ("temperature", "humidity", "pressure"):
        for n in (1, 50, 200):
            got = batch.latest_reading(spark, folder, sensor, n).collect()
            best = _brute_latest(_tail(messages, n), sensor)
            if best is None:
                assert got == []
                continue
            (ts, part, off), m = best
            assert len(got) == 1
            assert (got[0]["partition"], got[0]["offset"]) == (part, off)
            assert got[0]["event_timestamp_ms"] == int(ts)
            key = None if m["key"] in (None, b"", bytearray()) else bytes(m["key"]).decode()
            assert got[0]["key"] == key


def test_latest_reading_rejects_unknown_sensor(spark):
    with pytest.raises(InvalidParameterError):
        batch.latest_reading(spark, data_dir("sf0.001"), "noise")


def test_stream_latest_equals_batch_over_whole_log(spark, scratch):
    folder = data_dir("odd")
    streamed = lake.stream_latest_reading(spark, folder, scratch)
    inp = Inputs(spark, folder)
    expected = log_scans.latest_readings(inp.log(), inp.rules().sensor_types)
    assert streamed.exceptAll(expected).count() == 0 and expected.exceptAll(streamed).count() == 0
    # A restart on the same checkpoint keeps the latest rows and records no change.
    again = lake.stream_latest_reading(spark, folder, scratch)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_tail_scan_keys_and_counts(spark):
    folder = data_dir("odd")
    messages = Inputs(spark, folder).log().collect()
    got = batch.log_tail_scan(spark, folder, 37).collect()
    assert len(got) == len(_tail(messages, 37))
    assert all(r["key"] != "" for r in got)


def test_bounded_scan_from_start_and_end(spark):
    folder = data_dir("odd")
    messages = sorted(Inputs(spark, folder).log().collect(), key=lambda m: (m["partition"], m["offset"]))
    got = batch.log_bounded_scan(spark, folder, 10, "start").collect()
    assert [(r["partition"], r["offset"]) for r in got] == [(m["partition"], m["offset"]) for m in messages[:10]]
    assert batch.log_bounded_scan(spark, folder).count() == 0
    with pytest.raises(InvalidParameterError):
        batch.log_bounded_scan(spark, folder, 5, "middle")


def _brute_lateness(rows):
    out = {}
    for r in rows:
        earlier = [x["event_time"] for x in rows if x["ingestion_time"] < r["ingestion_time"]]
        late = False
        if earlier:
            watermark = max(earlier) - dt.timedelta(minutes=2)
            epoch = dt.datetime(1970, 1, 1)
            start = (r["event_time"] - epoch) // dt.timedelta(minutes=5) * dt.timedelta(minutes=5) + epoch
            late = start + dt.timedelta(minutes=5) <= watermark
        delay = (r["ingestion_time"] - r["event_time"]).total_seconds()
        agg = out.setdefault(r["sensor_type"], [0, 0, None])
        agg[0] += 1
        agg[1] += int(late)
        agg[2] = delay if agg[2] is None else max(agg[2], delay)
    return out


def test_watermark_late_rows_matches_brute_force_on_built_rows(spark):
    base = dt.datetime(2026, 2, 1, 12, 0, 0)
    # (sensor, event seconds after base, ingestion seconds after base); ties in ingestion time included.
    spec = [("a", 0, 1), ("a", 400, 2), ("a", 10, 3), ("b", 290, 3), ("b", 700, 3), ("a", 299, 4),
            ("b", 100, 86400 + 5), ("a", 86400 + 50, 86400 + 1), ("a", 86400 + 400, 86400 + 1.5),
            ("b", -5, 0.25), ("a", 86400 + 10, 86400 + 2)]
    rows = [
        {"sensor_type": s, "event_time": base + dt.timedelta(seconds=e), "ingestion_time": base + dt.timedelta(seconds=i)}
        for s, e, i in spec
    ]
    df = spark.createDataFrame(rows, "sensor_type string, event_time timestamp, ingestion_time timestamp")
    got = {r["sensor_type"]: (r["observation_count"], r["late_count"], r["max_delay_seconds"])
           for r in lateness.watermark_late_rows(df).collect()}
    expected = {k: tuple(v) for k, v in _brute_lateness(rows).items()}
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][:2] == expected[k][:2], k
        assert math.isclose(got[k][2], expected[k][2])


def test_watermark_late_rows_matches_brute_force_on_log(spark):
    folder = data_dir("sf0.001")
    rows = [r.asDict() for r in Inputs(spark, folder).curated().select("sensor_type", "event_time", "ingestion_time").collect()]
    got = {r["sensor_type"]: (r["observation_count"], r["late_count"]) for r in batch.watermark_late_rows(spark, folder).collect()}
    expected = {k: (v[0], v[1]) for k, v in _brute_lateness(rows).items()}
    assert got == expected



@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_arrival_delay_profile_within_rank_error(spark, dataset):
    folder = data_dir(dataset)
    rows = Inputs(spark, folder).curated().select("sensor_type", "event_time", "ingestion_time").collect()
    by_sensor = {}
    for r in rows:
        by_sensor.setdefault(r["sensor_type"], []).append((r["ingestion_time"] - r["event_time"]).total_seconds())
    got = {r["sensor_type"]: r for r in batch.arrival_delay_profile(spark, folder).collect()}
    assert got.keys() == by_sensor.keys()
    for sensor, delays in by_sensor.items():
        delays.sort()
        n = len(delays)
        row = got[sensor]
        assert row["observation_count"] == n
        assert math.isclose(row["max_delay_seconds"], delays[-1])
        assert row["beyond_watermark_count"] == sum(1 for d in delays if d > 120)
        assert row["clock_ahead_count"] == sum(1 for d in delays if d < 0)
        for q, col in [(0.5, "p50_delay_seconds"), (0.9, "p90_delay_seconds"), (0.99, "p99_delay_seconds")]:
            value = row[col]
            rank_low = sum(1 for d in delays if d < value - 1e-9)
            rank_high = sum(1 for d in delays if d <= value + 1e-9)
            target = q * n
            slack = n / 10_000 + 1
            assert rank_low - slack <= target <= rank_high + slack, (sensor, col)
