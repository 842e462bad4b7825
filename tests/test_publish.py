"""Publishing readings as log messages: encoding, placement and offsets."""

import datetime as dt
import json

from pyspark.sql import functions as F

from sensorlake.functions.rules import SensorRules
from sensorlake.operators import ingest, publish
from sensorlake.plans import submissions
from sensorlake.schemas import LOG_SCHEMA
from tests.conftest import data_dir

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _log(spark):
    rows = [
        (b"temperature", b"{}", "sensor-events", 1, 10, T0),
        (b"temperature", b"{}", "sensor-events", 1, 12, T0),
        (b"humidity", b"{}", "sensor-events", 2, 4, T0),
        (None, b"{}", "sensor-events", 0, 7, T0),
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_offsets_follow_each_partition_end(spark):
    outbox = spark.createDataFrame(
        [
            (1, "temperature", 21.5, "C", 1771000000000, "a", False),
            (2, "humidity", 50.0, "%", 1771000000001, "b", False),
            (3, "temperature", 22.5, "C", 1771000000002, "c", False),
            (3, "temperature", 22.5, "C", 1771000000002, "c", False),
            (4, None, 1.0, None, None, "d", None),
            (5, "pressure", 1000.0, "hPa", 1771000000003, "e", False),
        ],
        "reading_id long, sensor string, value double, unit string, timestamp long, source string, anomaly boolean",
    )
    rows = publish.publish_readings(outbox, _log(spark)).collect()
    assert len(rows) == 6
    by_partition = {}
    for r in rows:
        by_partition.setdefault(r["partition"], []).append((r["reading_id"], r["offset"]))
    # Known keys keep their partitions; offsets continue consecutively in id order.
    temps = sorted(o for rid, o in by_partition[1] if rid in (1, 3))
    assert temps == [13, 14, 15]
    assert [o for rid, o in by_partition[2] if rid == 2] == [5]
    for part, items in by_partition.items():
        offsets = sorted(o for _, o in items)
        assert offsets == list(range(offsets[0], offsets[0] + len(offsets)))
    null_key = [r for r in rows if r["reading_id"] == 4][0]
    assert null_key["key"] is None
    assert json.loads(null_key["value"]) == {"value": 1.0, "source": "d"}
    first = [r for r in rows if r["reading_id"] == 1][0]
    assert first["value"] == b'{"sensor":"temperature","value":21.5,"unit":"C","timestamp":1771000000000,"source":"a","anomaly":false}'


def test_published_outbox_round_trips_through_parsing(spark, scratch):
    folder = data_dir("odd")
    published = submissions.publish_readings(spark, folder, scratch)
    outbox = spark.read.parquet(f"{folder}/outbox_readings.parquet")
    assert published.count() == outbox.count()
    parsed = ingest.parse_readings(published.select(*LOG_SCHEMA.fieldNames()))
    joined = parsed.join(published.select("partition", "offset", "reading_id"), ["partition", "offset"])
    back = joined.select(
        "reading_id",
        F.col("sensor_type").alias("sensor"),
        "value",
        "unit",
        F.col("event_timestamp_ms").alias("timestamp"),
        F.col("sensor_source").alias("source"),
        F.col("producer_anomaly").alias("anomaly"),
    )
    assert back.exceptAll(outbox).count() == 0 and outbox.exceptAll(back).count() == 0


def test_submit_readings_reports_every_request(spark, scratch):
    folder = data_dir("sf0.001")
    result = submissions.submit_readings(spark, folder, scratch)
    subs = spark.read.parquet(f"{folder}/submissions.parquet")
    assert result.count() == subs.count()
    checked = submissions.validate_submissions(spark, folder)
    assert result.select("request_id", "status", "error_code").exceptAll(checked).count() == 0
    accepted = result.where("status = 201")
    normalized = submissions.normalize_submissions(spark, folder)
    assert accepted.select(*normalized.columns).exceptAll(normalized).count() == 0
    # Offsets follow the log end in request_id order within each partition.
    log = spark.read.parquet(f"{folder}/sensor_log.parquet")
    ends = {r["partition"]: r["m"] for r in log.groupBy("partition").agg(F.max("offset").alias("m")).collect()}
    per_part = {}
    for r in accepted.orderBy("request_id").collect():
        per_part.setdefault(r["partition"], []).append(r["offset"])
    for part, offsets in per_part.items():
        assert offsets == list(range(ends[part] + 1, ends[part] + 1 + len(offsets)))
    assert result.where("status <> 201 AND (partition IS NOT NULL OR offset IS NOT NULL)").count() == 0


def test_values_that_are_not_finite_are_rejected_as_values(spark):
    outbox = spark.createDataFrame(
        [(i, sensor, value, "C", 1771000000000, "a}", False)
         for i, (sensor, value) in enumerate([("temperature", float("nan")), ("temperature", float("inf")), ("temperature", float("-inf")), (None, float("nan"))])],
        "reading_id long, sensor string, value double, unit string, timestamp long, source string, anomaly boolean",
    )
    rows = publish.publish_readings(outbox, _log(spark))
    reasons = ingest.reject_reasons(rows, SensorRules()).collect()
    assert sorted(r.reason for r in reasons) == ["invalid_value"] * 3 + ["missing_field"]
    values = {r.reading_id: r["value"] for r in rows.collect()}
    assert values[0] == b'{"sensor":"temperature","value":NaN,"unit":"C","timestamp":1771000000000,"source":"a}","anomaly":false}'
    assert values[3].startswith(b'{"value":NaN,"unit":"C"')
