"""Submission checks and normalisation on request bodies built here (made up for the test)."""

import datetime as dt
import json

import pytest

from sensorlake.functions.rules import SensorRules
from sensorlake.operators import submissions as S

VALID = {"sensor": "temperature", "value": 36.8, "unit": "C", "source": "site-A-rack-12"}
RECEIVED = dt.datetime(2026, 2, 10, 8, 0, 0, 250000, tzinfo=dt.timezone.utc)
RECEIVED_MS = 1770710400250


def _body(**changes):
    body = dict(VALID)
    for k, v in changes.items():
        if v is ...:
            body.pop(k, None)
        else:
            body[k] = v
    return json.dumps(body)


CASES = [
    (_body(), "application/json", (201, None)),
    ('{"sensor":', "application/json", (400, "bad_request")),
    (_body(value=500), "application/json", (422, "invalid_value")),
    (_body(value=..., source=...), "application/json", (400, "bad_request")),
    (_body(sensor=5), "application/json", (400, "bad_request")),
    (_body(sensor="noise"), "application/json", (422, "invalid_sensor")),
    (_body(sensor="Temperature"), "application/json", (422, "invalid_sensor")),
    (_body(value="21.5"), "application/json", (201, None)),
    (_body(value=" 21.5\t"), "application/json", (201, None)),
    (_body(value=True), "application/json", (201, None)),
    (_body(value="abc"), "application/json", (400, "bad_request")),
    (_body(value=None), "application/json", (400, "bad_request")),
    (_body(value={}), "application/json", (400, "bad_request")),
    (_body(value="NaN"), "application/json", (422, "invalid_value")),
    (_body(value="inf"), "application/json", (422, "invalid_value")),
    (_body(value="-Infinity"), "application/json", (422, "invalid_value")),
    (_body(value=500, unit="F"), "application/json", (422, "invalid_value")),
    (_body(source="   "), "application/json", (400, "bad_request")),
    (_body(source=" \t"), "application/json", (400, "bad_request")),
    (_body(source=7), "application/json", (400, "bad_request")),
    (_body(source="\ta "), "application/json", (201, None)),
    (_body(unit=...), "application/json", (201, None)),
    (_body(unit="F"), "application/json", (422, "invalid_unit")),
    (_body(unit=None), "application/json", (422, "invalid_unit")),
    (_body(timestamp=1.5), "application/json", (400, "bad_request")),
    (_body(timestamp="7"), "application/json", (400, "bad_request")),
    (_body(timestamp=None), "application/json", (400, "bad_request")),
    (_body(timestamp=True), "application/json", (400, "bad_request")),
    (_body(timestamp=1771000000000), "application/json", (201, None)),
    (_body(value=35.004), "application/json", (201, None)),
    (_body(anomaly=False), "application/json", (201, None)),
    (_body(), "text/plain", (400, "bad_request")),
    (_body(), None, (400, "bad_request")),
    (_body(), "Application/JSON; charset=utf-8", (201, None)),
    (_body(), "application/merge-patch+json", (201, None)),
    (None, "application/json", (400, "bad_request")),
    ("null", "application/json", (400, "bad_request")),
    ("42", "application/json", (400, "bad_request")),
    ('"text"', "application/json", (400, "bad_request")),
    ("[1,2]", "application/json", (400, "bad_request")),
    ('{"sensor":"noise","sensor":"temperature","value":20,"source":"x"}', "application/json", (201, None)),
]


@pytest.fixture
def requests(spark):
    rows = [(i, RECEIVED, ct, body) for i, (body, ct, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, content_type string, body string")


def test_first_failing_check_decides(requests):
    got = {r["request_id"]: (r["status"], r["error_code"]) for r in S.validate_submissions(requests, SensorRules()).collect()}
    for i, (body, ct, expected) in enumerate(CASES):
        assert got[i] == expected, f"case {i}: {ct!r} {body!r}: {got[i]} != {expected}"


def test_normalised_readings(requests):
    rows = {r["request_id"]: r for r in S.normalize_submissions(requests, SensorRules()).collect()}
    assert rows[0]["anomaly"] is True and rows[0]["timestamp"] == RECEIVED_MS and rows[0]["unit"] == "C"
    assert rows[7]["value"] == 21.5 and rows[8]["value"] == 21.5
    assert rows[9]["value"] == 1.0
    assert rows[20]["source"] == "a"
    assert rows[21]["unit"] == "C"
    assert rows[28]["timestamp"] == 1771000000000
    assert rows[29]["value"] == 35.0 and rows[29]["anomaly"] is True
    assert rows[30]["anomaly"] is True
    assert rows[40]["sensor"] == "temperature"
    assert set(rows) == {i for i, c in enumerate(CASES) if c[2][0] == 201}


def test_rounding_changes_the_curated_flag(requests):
    rows = {r["request_id"]: r for r in S.submitted_readings_curated(requests, SensorRules()).collect()}
    assert rows[29]["producer_anomaly"] is True and rows[29]["is_anomaly"] is False
    assert rows[0]["producer_anomaly"] is True and rows[0]["is_anomaly"] is True


def test_rounding_is_half_away_from_zero_on_shortest_decimal(spark):
    df = spark.createDataFrame(
        [(1, RECEIVED, "application/json", json.dumps({"sensor": "temperature", "value": 2.675, "source": "x"})),
         (2, RECEIVED, "application/json", json.dumps({"sensor": "temperature", "value": -2.675, "source": "x"}))],
        "request_id long, received_at timestamp, content_type string, body string",
    )
    rows = {r["request_id"]: r["value"] for r in S.normalize_submissions(df, SensorRules()).collect()}
    assert rows == {1: 2.68, 2: -2.68}


def test_outcome_counts(requests):
    rows = S.submission_outcomes(requests, SensorRules()).collect()
    assert sum(r["requests"] for r in rows) == len(CASES)
    by = {(r["status"], r["error_code"]): r for r in rows}
    # The valid body appears with three accepted media types: one text.
    assert by[(201, None)]["distinct_bodies"] < by[(201, None)]["requests"]
