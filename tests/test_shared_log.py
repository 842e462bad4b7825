"""Logs on shared stores: streams by URI, publishing that readers see, text around payloads."""

import pytest
from pyspark.sql import functions as F

from sensorlake.errors import ZoneNotFoundError
from sensorlake.operators import log_scans
from sensorlake.operators.ingest import parsed_messages
from sensorlake.operators.numbering import consecutive_positions
from sensorlake.operators.submissions import validate_submissions
from sensorlake.plans import batch, lake, submissions
from sensorlake.schemas import LOG_SCHEMA
from sensorlake.sources.log import LogSource
from sensorlake.sources.tables import read_rules
from sensorlake.streaming.ingest_job import IngestJob, LakeLayout
from tests.conftest import data_dir

GOOD = '{"sensor":"humidity","value":5,"unit":"%","timestamp":1769999999999,"source":"k:NaN,z","anomaly":false}'


def streamed(spark, path, scratch):
    writer = LogSource(path=path).read_stream(spark).writeStream.option("checkpointLocation", f"{scratch}/c")
    writer.trigger(availableNow=True).start(f"{scratch}/out", format="parquet").awaitTermination()
    return spark.read.parquet(f"{scratch}/out").count()


def log_of(spark, values):
    rows = [(b"humidity", bytearray(v.encode()), "sensor-events", 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_SCHEMA).withColumn("timestamp", F.current_timestamp())


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_folder_logs_stream_by_path_and_uri(spark, scratch, prefix):
    folder = f"{scratch}/sensor_log.parquet"
    log = spark.read.parquet(f"{data_dir('sf0.001')}/sensor_log.parquet")
    log.repartition(3).write.parquet(folder)
    assert streamed(spark, prefix + folder, scratch) == log.count()


def test_published_messages_are_on_the_log(spark, scratch):
    folder, source = f"{scratch}/log", data_dir("sf0.001")
    sent = [submissions.publish_readings(spark, source, folder).count() for _ in range(2)]
    submissions.submit_readings(spark, source, folder).count()
    log = LogSource(path=folder).read(spark)
    assert log.count() > sum(sent) > 0
    assert log.select("partition", "offset").distinct().count() == log.count() == streamed(spark, folder, scratch)


def test_text_around_a_payload_makes_it_malformed(spark):
    bad = [GOOD + GOOD, f"{GOOD}\n{GOOD}", GOOD + ',"x":1}', GOOD + "]", GOOD.replace("5,", "NaN5,"), "NaN" + GOOD]
    texts = [GOOD, f" {GOOD}\n", GOOD.replace(":5,", ":NaN,"), *bad]
    rows = {r.offset: r for r in parsed_messages(log_of(spark, texts)).collect()}
    assert [rows[i].sensor_source for i in range(len(texts))] == ["k:NaN,z"] * 3 + [None] * len(bad)
    assert rows[0].value == 5 and rows[2].value != rows[2].value


def test_submissions_are_strict_json(spark):
    body = '{"sensor":"humidity","value":5,"source":"a"}'
    rows = [(i, None, "application/json", b) for i, b in enumerate([body, body + '{"a":1}', body.replace("5", "NaN"), body.replace("5", '"NaN"')])]
    table = spark.createDataFrame(rows, "request_id long, received_at timestamp, content_type string, body string")
    found = validate_submissions(table, read_rules(spark, data_dir("sf0.001"))).collect()
    assert [r.status for r in sorted(found)] == [201, 400, 400, 422]


def test_latest_reading_compares_exact_timestamps(spark):
    texts = [GOOD.replace("1769999999999", t) for t in ("9000000000000000001", "9000000000000000000", "5")]
    assert log_scans.latest_reading(log_of(spark, texts), "humidity").first().event_timestamp_ms == 9000000000000000001


def test_positions_with_other_columns(spark):
    rows = spark.range(400_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("o"), F.rand(1).alias("other"))
    found = consecutive_positions(rows, ["g"], ["o"]).groupBy("g").agg(F.count("*").alias("n"), F.min("position"), F.max("position"), F.countDistinct("position"))
    assert all((low, high, distinct) == (0, n - 1, n) for _, n, low, high, distinct in found.collect())


def test_ingest_for_a_set_time_and_lookups_on_its_zone(spark, scratch):
    source = data_dir("sf0.001")
    job = IngestJob(spark, LogSource(path=f"{source}/sensor_log.parquet"), read_rules(spark, source), LakeLayout(scratch), zones=("curated",), trigger="1 second")
    job.run_for(12)
    assert not any(q.isActive for q in job.queries)
    lake.run_ingest(spark, source, ("curated",), scratch)
    zone = f"{scratch}/curated"
    stats = {"as_of": "2026-02-25T00:00:00Z", "days": 30}
    assert batch.daily_stats(spark, source, **stats, zone=zone).collect() == batch.daily_stats(spark, source, **stats).collect()
    for lookup in (batch.daily_stats, batch.anomaly_filter, batch.recent_anomalies, batch.anomaly_records_json):
        assert lookup(spark, source, zone=f"{scratch}/none", missing_ok=True).count() == 0
        with pytest.raises(ZoneNotFoundError):
            lookup(spark, source, zone=f"{scratch}/none")


def test_quarantine_counts_add_up(spark, scratch):
    source = data_dir("sf0.001")
    expected = {r.reason: r.messages for r in batch.reject_counts(spark, source).collect() if r.reason != "accepted"}
    found = {}
    for _ in range(2):  # the second run has nothing new to count
        rows = lake.stream_quarantine_counts(spark, source, scratch).collect()
        found = {reason: sum(r.messages for r in rows if r.reason == reason) for reason in {r.reason for r in rows}}
    assert found == expected
