"""Submission checks and normalisation on the given tables against a Python version."""

import json
import math
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from sensorlake.plans import submissions
from tests.conftest import data_dir

NUMERIC_STRINGS = ("nan", "inf", "infinity")


def _to_float(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        text = v.strip()
        if "_" in text:
            raise ValueError(v)
        return float(text)
    raise TypeError(v)


def _expected(row, rules):
    ct = row["content_type"]
    media = None if ct is None else ct.split(";")[0].strip().lower()
    if media is None or not (media == "application/json" or media.endswith("+json")):
        return (400, "bad_request"), None
    body = row["body"]
    if body is None:
        return (400, "bad_request"), None
    try:
        obj = json.loads(body)
    except ValueError:
        return (400, "bad_request"), None
    if not isinstance(obj, dict):
        return (400, "bad_request"), None
    if any(k not in obj for k in ("sensor", "value", "source")):
        return (400, "bad_request"), None
    if not isinstance(obj["sensor"], str):
        return (400, "bad_request"), None
    rule = rules.get(obj["sensor"])
    if rule is None:
        return (422, "invalid_sensor"), None
    try:
        value = _to_float(obj["value"])
    except (TypeError, ValueError):
        return (400, "bad_request"), None
    if math.isnan(value) or not rule["plausible_min"] <= value <= rule["plausible_max"]:
        return (422, "invalid_value"), None
    source = obj["source"]
    if not isinstance(source, str) or not source.strip():
        return (400, "bad_request"), None
    if "unit" in obj and obj["unit"] != rule["unit"]:
        return (422, "invalid_unit"), None
    ts = obj.get("timestamp")
    if "timestamp" in obj and (isinstance(ts, bool) or not isinstance(ts, int)):
        return (400, "bad_request"), None
    if ts is None:
        ts = int(row["received_at"].timestamp() * 1000)
    anomalous = (rule["anomaly_below"] is not None and value < rule["anomaly_below"]) or (
        rule["anomaly_above"] is not None and value > rule["anomaly_above"]
    )
    rounded = float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))
    return (201, None), (obj["sensor"], rounded, rule["unit"], ts, source.strip(), anomalous)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_checks_and_normalisation_match_python(spark, dataset):
    folder = data_dir(dataset)
    rules = {r["sensor_type"]: r for r in pq.read_table(f"{folder}/sensor_rules.parquet").to_pylist()}
    outcomes = {r["request_id"]: (r["status"], r["error_code"]) for r in submissions.validate_submissions(spark, folder).collect()}
    normalized = {r["request_id"]: r for r in submissions.normalize_submissions(spark, folder).collect()}
    for row in pq.read_table(f"{folder}/submissions.parquet").to_pylist():
        outcome, reading = _expected(row, rules)
        assert outcomes[row["request_id"]] == outcome, row
        if reading is not None:
            got = normalized[row["request_id"]]
            assert (got["sensor"], got["value"], got["unit"], got["timestamp"], got["source"], got["anomaly"]) == reading, row
    assert len(normalized) == sum(1 for o in outcomes.values() if o[0] == 201)


def test_error_messages_list_missing_fields_sorted(spark):
    import datetime as dt

    from sensorlake.functions.rules import SensorRules
    from sensorlake.operators.submissions import checked_submissions

    # Made-up request bodies for the test.
    rows = [(1, dt.datetime(2026, 2, 1), "application/json", '{"sensor":"temperature"}'),
            (2, dt.datetime(2026, 2, 1), "application/json", '{"sensor":"noise","value":1,"source":"x"}')]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, content_type string, body string")
    got = {r["request_id"]: r["error_message"] for r in checked_submissions(df, SensorRules()).collect()}
    assert got[1] == "missing fields: source, value"
    assert got[2] == "unknown sensor type: noise"


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_outcome_counts_and_curated_follow_up_match_python(spark, dataset):
    import datetime as dt

    folder = data_dir(dataset)
    rules = {r["sensor_type"]: r for r in pq.read_table(f"{folder}/sensor_rules.parquet").to_pylist()}
    requests = pq.read_table(f"{folder}/submissions.parquet").to_pylist()
    counts, bodies, curated = {}, {}, {}
    for row in requests:
        outcome, reading = _expected(row, rules)
        counts[outcome] = counts.get(outcome, 0) + 1
        bodies.setdefault(outcome, set()).add(row["body"])
        if reading is not None:
            sensor, rounded, _, ts, _, anomaly = reading
            seconds = int(ts / 1000) if abs(ts) < 2**52 else (abs(ts) // 1000) * (1 if ts >= 0 else -1)
            if -62135596800 <= seconds <= 253402300799:
                rule = rules[sensor]
                rounded_anomaly = (rule["anomaly_below"] is not None and rounded < rule["anomaly_below"]) or (
                    rule["anomaly_above"] is not None and rounded > rule["anomaly_above"]
                )
                curated[row["request_id"]] = (
                    sensor, rounded, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds), anomaly, rounded_anomaly
                )
    got = {(r["status"], r["error_code"]): (r["requests"], r["distinct_bodies"])
           for r in submissions.submission_outcomes(spark, folder).collect()}
    assert got == {k: (counts[k], len(bodies[k])) for k in counts}
    rows = {r["request_id"]: (r["sensor_type"], r["value"], r["event_time"], r["producer_anomaly"], r["is_anomaly"])
            for r in submissions.submitted_readings_curated(spark, folder).collect()}
    assert rows == curated
