"""Lookups over curated readings: brute-force results, parameter checks and plans."""

import datetime as dt

import pytest

from sensorlake.errors import InvalidParameterError, ZoneNotFoundError
from sensorlake.operators import lookups
from sensorlake.plans import batch, lake
from sensorlake.plans import zones as Zn
from sensorlake.plans.inputs import Inputs
from sensorlake.sources import lake as L
from tests.conftest import data_dir
from tests.helpers import plan_text

AS_OF = "2026-02-25T00:00:00Z"


def _curated_rows(spark, folder):
    return Inputs(spark, folder).curated().collect()


def test_daily_stats_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    rows = _curated_rows(spark, folder)
    as_of = dt.datetime(2026, 2, 25)
    for sensor, days in [("temperature", 7), ("pressure", 1), ("humidity", 90)]:
        cutoff = as_of - dt.timedelta(days=days)
        groups = {}
        for r in rows:
            if r["sensor_type"] == sensor and r["event_time"] >= cutoff:
                groups.setdefault(r["event_time"].date(), []).append(r)
        expected = [
            (d, sum(x["value"] for x in g) / len(g), min(x["value"] for x in g), max(x["value"] for x in g),
             len(g), sum(1 for x in g if x["is_anomaly"]))
            for d, g in sorted(groups.items())
        ]
        got = batch.daily_stats(spark, folder, sensor, days, AS_OF).collect()
        assert len(got) == len(expected)
        for g, e in zip(got, expected):
            assert (g["day"], g["observation_count"], g["anomaly_count"]) == (e[0], e[4], e[5])
            assert g["min_value"] == e[2] and g["max_value"] == e[3]
            assert abs(g["mean_value"] - e[1]) < 1e-9 * max(1.0, abs(e[1]))


def test_daily_stats_equals_all_sensor_days_inside_the_lookback(spark):
    folder = data_dir("sf0.001")
    lookback = batch.daily_stats(spark, folder, "temperature", 7, AS_OF).where("day > DATE'2026-02-18'")
    all_days = batch.daily_stats_all_sensors(spark, folder).where(
        "sensor_type = 'temperature' AND day > DATE'2026-02-18'"
    ).drop("sensor_type")
    assert lookback.exceptAll(all_days).count() == 0 and all_days.exceptAll(lookback).count() == 0


@pytest.mark.parametrize("kwargs", [{"days": 0}, {"days": 91}, {"sensor_type": "noise"}, {"sensor_type": "Temperature"}])
def test_daily_stats_rejects_bad_parameters(spark, kwargs):
    with pytest.raises(InvalidParameterError):
        batch.daily_stats(spark, data_dir("sf0.001"), as_of=AS_OF, **kwargs)


@pytest.mark.parametrize("kwargs", [{"limit": 0}, {"limit": 1001}, {"sensor_type": "noise"}])
def test_recent_anomalies_rejects_bad_parameters(spark, kwargs):
    with pytest.raises(InvalidParameterError):
        batch.recent_anomalies(spark, data_dir("sf0.001"), **kwargs)


def test_recent_anomalies_one_sensor_and_records(spark):
    folder = data_dir("odd")
    rows = [r for r in _curated_rows(spark, folder) if r["is_anomaly"] and r["sensor_type"] == "pressure"]
    rows.sort(key=lambda r: (r["event_time"], r["event_timestamp_ms"], r["partition"], r["offset"]), reverse=True)
    got = batch.recent_anomalies(spark, folder, "pressure", 7).collect()
    assert [(g["event_time"], g["value"]) for g in got] == [(r["event_time"], r["value"]) for r in rows[:7]]
    import json

    records = [json.loads(r["record"]) for r in batch.anomaly_records_json(spark, folder, "pressure", 7).collect()]
    assert [rec["event_time"] for rec in records] == [r["event_time"].strftime("%Y-%m-%dT%H:%M:%S+00:00") for r in rows[:7]]
    assert set(records[0]) == set(lookups.ANOMALY_COLUMNS)
    assert all(rec["is_anomaly"] is True and isinstance(rec["day"], int) for rec in records)


def test_lookback_prunes_date_folders(spark, scratch):
    folder = data_dir("sf0.001")
    inp = Inputs(spark, folder)
    Zn.write_curated_zone(inp.log(), inp.rules(), f"{scratch}/curated")
    curated = L.read_curated(spark, f"{scratch}/curated")
    df = lookups.daily_stats(curated, inp.rules(), "temperature", 7, AS_OF)
    pruning = [line for line in plan_text(df).splitlines() if line.startswith("PartitionFilters")]
    assert pruning and "make_date" in pruning[0] and "(sensor_type" in pruning[0]


def test_missing_zone_raises_or_gives_empty(spark, scratch):
    with pytest.raises(ZoneNotFoundError):
        L.read_curated(spark, f"{scratch}/nothing")
    assert L.read_curated(spark, f"{scratch}/nothing", missing_ok=True).count() == 0
    with pytest.raises(ZoneNotFoundError):
        lake.analytics_report(spark, data_dir("sf0.001"), curated_path=f"{scratch}/nothing")
    report = lake.analytics_report(
        spark, data_dir("sf0.001"), curated_path=f"{scratch}/nothing", output_dir=f"{scratch}/out", missing_ok=True
    )
    counts = {r["result_name"]: r["row_count"] for r in report.collect()}
    assert counts == {"top_anomaly_hours": 0, "sensor_statistics": 0, "temperature_daily_evolution": 0,
                      "partition_slice_counts": 1}


def test_analytics_report_writes_csv_folders(spark, scratch):
    folder = data_dir("sf0.001")
    report = {r["result_name"]: r["row_count"] for r in lake.analytics_report(spark, folder, output_dir=scratch).collect()}
    hours = batch.hourly_anomaly_counts(spark, folder).count()
    assert report["top_anomaly_hours"] == min(5, hours)
    assert report["sensor_statistics"] == batch.sensor_statistics(spark, folder).count()
    assert report["temperature_daily_evolution"] == batch.temperature_daily_evolution(spark, folder).count()
    assert report["partition_slice_counts"] == 1
    csv = spark.read.option("header", True).csv(f"{scratch}/sensor_statistics")
    assert csv.columns == batch.sensor_statistics(spark, folder).columns
    # A rerun replaces the folders.
    lake.analytics_report(spark, folder, output_dir=scratch)
    assert spark.read.option("header", True).csv(f"{scratch}/sensor_statistics").count() == report["sensor_statistics"]


def test_partition_slice_reads_only_its_folders(spark, scratch):
    folder = data_dir("sf0.001")
    inp = Inputs(spark, folder)
    Zn.write_curated_zone(inp.log(), inp.rules(), f"{scratch}/curated")
    curated = L.read_curated(spark, f"{scratch}/curated")
    from pyspark.sql import functions as F

    sliced = curated.where((F.col("sensor_type") == "pressure") & (F.col("year") == 2026) & (F.col("month") == 2))
    pruning = [line for line in plan_text(sliced.groupBy().count()).splitlines() if line.startswith("PartitionFilters")]
    assert pruning and "(sensor_type" in pruning[0] and "(month" in pruning[0]
    row = lake.partition_slice_counts(spark, folder, f"{scratch}/curated").first()
    assert row["filter_description"].startswith("sensor_type=")
