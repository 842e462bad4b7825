"""Physical plans: no Python evaluation, one JSON parse per message, pruned scans, top-k."""

import re

import pytest

from sensorlake.plans import batch, submissions
from tests.conftest import data_dir
from tests.helpers import plan_text

JOBS = {
    "parse_readings": batch.parse_readings,
    "reject_counts": batch.reject_counts,
    "sensor_statistics": batch.sensor_statistics,
    "hourly_anomaly_counts": batch.hourly_anomaly_counts,
    "window_statistics": batch.window_statistics,
    "daily_stats_all_sensors": batch.daily_stats_all_sensors,
    "source_statistics": batch.source_statistics,
    "recent_anomalies": batch.recent_anomalies,
    "top_anomaly_hours": batch.top_anomaly_hours,
    "ingest_summary": batch.ingest_summary,
    "key_payload_mismatch": batch.key_payload_mismatch,
    "latest_reading": batch.latest_reading,
    "validate_submissions": submissions.validate_submissions,
    "submission_outcomes": submissions.submission_outcomes,
}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_in_the_jvm_and_parses_once(spark, name):
    text = plan_text(JOBS[name](spark, data_dir("sf0.01")))
    assert not any(node in text for node in PYTHON_NODES)
    # One parse of the text, plus the fallback parse for NaN tokens.
    assert text.count("parseJson") <= 2


@pytest.mark.parametrize("name", ["top_anomaly_hours", "recent_anomalies"])
def test_top_k_is_not_a_full_sort(spark, name):
    text = plan_text(JOBS[name](spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize(
    "name,columns",
    [
        ("sensor_statistics", {"value"}),
        ("hourly_anomaly_counts", {"value"}),
        ("reject_counts", {"value"}),
        ("raw_partition_counts", {"topic", "timestamp"}),
    ],
)
def test_scans_read_only_needed_columns(spark, name, columns):
    job = getattr(batch, name)
    text = plan_text(job(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^\n]*)>", text)
    assert schemas
    for schema in schemas:
        read = {field.split(":")[0] for field in schema.split(",")}
        assert read == columns, (name, read)


def test_tail_bounds_reach_the_scan(spark):
    text = plan_text(batch.log_tail_scan(spark, data_dir("sf0.01"), 50))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and any("GreaterThan(offset," in line for line in pushed)
    assert "SortMergeJoin" not in text
