"""Generated payloads parsed by Spark against Python's strict JSON reader.

Every payload is made up by the test: random field types, big integers,
Unicode text, extra fields, odd spacing, truncation and bare NaN tokens.
"""

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorlake.functions.rules import SensorRules
from sensorlake.operators import ingest
from sensorlake.schemas import LOG_SCHEMA

FIELDS = ("sensor", "value", "unit", "timestamp", "source", "anomaly")
T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=12),
    st.sampled_from(["temperature", "humidity", "pressure", "C", "%", "hPa", "12.5", "NaN", " humidity"]),
)
values = st.one_of(scalars, st.lists(scalars, max_size=2), st.dictionaries(st.text(max_size=3), scalars, max_size=2))
payload_dicts = st.dictionaries(
    st.one_of(st.sampled_from(FIELDS), st.text(max_size=6)), values, max_size=8
)


@st.composite
def payloads(draw):
    obj = draw(payload_dicts)
    separators = draw(st.sampled_from([(",", ":"), (", ", ": "), (" , ", " : ")]))
    text = json.dumps(obj, separators=separators, ensure_ascii=draw(st.booleans()))
    mode = draw(st.sampled_from(["plain", "plain", "truncate", "nan", "array", "padded"]))
    if mode == "truncate" and len(text) > 1:
        text = text[: draw(st.integers(min_value=0, max_value=len(text) - 1))]
    elif mode == "nan" and obj:
        key = draw(st.sampled_from(sorted(obj)))
        text = json.dumps({**obj, key: 0.25}, separators=(",", ":")).replace(":0.25", ":NaN", 1)
    elif mode == "array":
        text = "[" + text + "]"
    elif mode == "padded":
        text = " \n" + text + "\t "
    return text


def _strict(text):
    def constant(token):
        if token == "NaN":
            return float("nan")
        raise ValueError(token)

    try:
        obj = json.loads(text, parse_constant=constant)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _expected(obj):
    if obj is None:
        return {f: None for f in ("sensor_type", "value", "unit", "event_timestamp_ms", "sensor_source", "producer_anomaly")}

    def text(x):
        if isinstance(x, str):
            return x
        if isinstance(x, int) and not isinstance(x, bool):
            return str(x)
        return "skip" if isinstance(x, float) else None

    def number(x):
        if isinstance(x, bool) or not isinstance(x, (int, float)):
            return None
        return float(x)

    ts = obj.get("timestamp")
    return {
        "sensor_type": text(obj.get("sensor")),
        "value": number(obj.get("value")),
        "unit": text(obj.get("unit")),
        "event_timestamp_ms": ts if isinstance(ts, int) and not isinstance(ts, bool) and -(2**63) <= ts < 2**63 else None,
        "sensor_source": text(obj.get("source")),
        "producer_anomaly": obj.get("anomaly") if isinstance(obj.get("anomaly"), bool) else None,
    }


def _same(got, exp):
    if exp == "skip":
        return True  # the text of a fractional number is left open
    if isinstance(exp, float) and isinstance(got, float):
        return (math.isnan(exp) and math.isnan(got)) or math.isclose(got, exp, rel_tol=1e-15, abs_tol=0.0)
    return got == exp


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payloads(), min_size=30, max_size=30))
def test_generated_payloads_parse_like_strict_json(spark, texts):
    rows = [(b"k", t.encode("utf-8"), "t", 0, i, T0) for i, t in enumerate(texts)]
    parsed = {r["offset"]: r for r in ingest.parse_readings(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    reasons = {r["offset"]: r["reason"] for r in ingest.reject_reasons(spark.createDataFrame(rows, LOG_SCHEMA), SensorRules()).collect()}
    for i, text in enumerate(texts):
        obj = _strict(text)
        for name, exp in _expected(obj).items():
            assert _same(parsed[i][name], exp), (text, name, parsed[i][name], exp)
        assert (reasons[i] == "malformed") == (obj is None), (text, reasons[i])
