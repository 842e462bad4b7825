"""Parsing and rejection of single log messages, on rows built here.

The payloads below are made up for the test; some are deliberately corrupted.
"""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.rules import SensorRule, SensorRules
from sensorlake.operators import ingest
from sensorlake.schemas import LOG_SCHEMA

BASE = '{"sensor":"temperature","value":21.5,"unit":"C","timestamp":1771000000123,"source":"site-a","anomaly":false}'
T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _log(spark, payloads):
    rows = [
        (b"temperature", None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8")), "sensor-events", 0, i, T0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _reading(**fields):
    base = {"sensor": '"temperature"', "value": "21.5", "unit": '"C"', "timestamp": "1771000000123",
            "source": '"site-a"', "anomaly": "false"}
    base.update(fields)
    return "{" + ",".join(f'"{k}":{v}' for k, v in base.items() if v is not None) + "}"


CASES = [
    # payload, expected reason
    (BASE, None),
    (_reading(value="-40"), None),
    (_reading(value="35"), None),
    (_reading(sensor='"humidity"', unit='"%"', value="0"), None),
    (_reading(sensor='"humidity"', unit='"%"', value="90"), None),
    (_reading(sensor='"pressure"', unit='"hPa"', value="990"), None),
    (_reading(sensor='"pressure"', unit='"hPa"', value="1030"), None),
    (_reading(value="-40.01"), "invalid_value"),
    (_reading(value="85.01"), "invalid_value"),
    (_reading(sensor='"humidity"', unit='"%"', value="-0.01"), "invalid_value"),
    (_reading(sensor='"humidity"', unit='"%"', value="100.01"), "invalid_value"),
    (_reading(sensor='"pressure"', unit='"hPa"', value="869.99"), "invalid_value"),
    (_reading(sensor='"pressure"', unit='"hPa"', value="1100.01"), "invalid_value"),
    (_reading(value="NaN"), "invalid_value"),
    (_reading(value='"NaN"'), "missing_field"),
    (_reading(value='"12.5"'), "missing_field"),
    (_reading(timestamp="1.5"), "missing_field"),
    (_reading(timestamp="1769999999999.0"), "missing_field"),
    (_reading(anomaly='"true"'), "missing_field"),
    (_reading(unit=None), "missing_field"),
    (_reading(source="null"), "missing_field"),
    (_reading(unit='"F"'), "invalid_unit"),
    (_reading(unit='"c"'), "invalid_unit"),
    (_reading(sensor='"Temperature"'), "invalid_sensor"),
    (_reading(sensor='" humidity"', unit='"%"'), "invalid_sensor"),
    (_reading(sensor='"noise"'), "invalid_sensor"),
    (BASE[:40], "malformed"),
    (BASE[:-1], "malformed"),
    ("", "malformed"),
    (None, "malformed"),
    ("[1,2]", "malformed"),
    ("null", "malformed"),
    (b"\xff\xfe{\x00bad", "malformed"),
    (BASE + "xx", "malformed"),
    ("{'sensor':'temperature'}", "malformed"),
    (_reading(value="Infinity"), "malformed"),
    (_reading(firmware='"1.2"', note='"free text"'), None),
    (_reading(source='""'), None),
    (_reading(source="5"), None),
    (_reading(timestamp="1999"), None),
    (_reading(timestamp="9000000000000000000"), "invalid_time"),
    (_reading(timestamp="-1500"), None),
    (' { "sensor" : "temperature" , "value" : 21.5 , "unit" : "C" , "timestamp" : 1 , "source" : "x" , "anomaly" : true } ', None),
    ('{"sensor":"temperature","sensor":"pressure","value":1000,"unit":"hPa","timestamp":1,"source":"x","anomaly":false}', None),
    (_reading(source='"na\\u00efve \\"q\\""'), None),
    (_reading(note='"ratio:NaN, fine"', value="NaN"), "invalid_value"),
]


def test_reasons(spark):
    rules = SensorRules()
    df = ingest.reject_reasons(_log(spark, [c[0] for c in CASES]), rules)
    got = {r["offset"]: r["reason"] for r in df.collect()}
    for i, (payload, expected) in enumerate(CASES):
        assert got[i] == expected, f"case {i}: {payload!r}: {got[i]!r} != {expected!r}"


def test_parsed_fields(spark):
    payloads = [
        BASE,
        _reading(value="NaN"),
        _reading(source="5"),
        _reading(timestamp="1999"),
        _reading(timestamp="-1500"),
        '{"sensor":"temperature","sensor":"pressure","value":1000,"unit":"hPa","timestamp":1,"source":"x","anomaly":false}',
        _reading(source='"na\\u00efve \\"q\\""'),
        _reading(value='"12.5"', anomaly='"true"'),
    ]
    rows = {r["offset"]: r for r in ingest.parse_readings(_log(spark, payloads)).collect()}
    assert rows[0]["value"] == 21.5 and rows[0]["event_timestamp_ms"] == 1771000000123
    assert rows[0]["event_time"] == dt.datetime(2026, 2, 13, 16, 26, 40)
    assert math.isnan(rows[1]["value"])
    assert rows[2]["sensor_source"] == "5"
    assert rows[3]["event_time"] == dt.datetime(1970, 1, 1, 0, 0, 1)
    # -1500 ms truncates toward zero: -1 s.
    assert rows[4]["event_time"] == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert rows[5]["sensor_type"] == "pressure"
    assert rows[6]["sensor_source"] == 'naïve "q"'
    assert rows[7]["value"] is None and rows[7]["producer_anomaly"] is None
    assert rows[7]["sensor_type"] == "temperature"


def test_anomaly_flags_ignore_producer(spark):
    payloads = [
        _reading(value="40", anomaly="false"),
        _reading(value="35.01"),
        _reading(value="35"),
        _reading(sensor='"pressure"', unit='"hPa"', value="989.99"),
        _reading(sensor='"pressure"', unit='"hPa"', value="1030.01"),
        _reading(sensor='"humidity"', unit='"%"', value="90.01", anomaly="true"),
        _reading(sensor='"humidity"', unit='"%"', value="100"),
    ]
    rows = {r["offset"]: r for r in ingest.curate(_log(spark, payloads), SensorRules()).collect()}
    assert [rows[i]["is_anomaly"] for i in range(7)] == [True, True, False, True, True, True, True]
    assert rows[0]["producer_anomaly"] is False


@pytest.mark.parametrize("count", [2])
def test_repeated_messages_stay_separate(spark, count):
    df = _log(spark, [BASE] * count)
    assert ingest.curate(df, SensorRules()).count() == count


def test_custom_rule_without_thresholds(spark):
    from sensorlake.functions.rules import SensorRule

    rules = SensorRules([SensorRule("co2", "ppm", 0.0, 5000.0)])
    payloads = [
        '{"sensor":"co2","value":4000,"unit":"ppm","timestamp":1,"source":"x","anomaly":false}',
        '{"sensor":"temperature","value":20,"unit":"C","timestamp":1,"source":"x","anomaly":false}',
    ]
    rows = ingest.classify(_log(spark, payloads), rules).orderBy("offset").collect()
    assert rows[0]["reason"] is None
    assert rows[1]["reason"] == "invalid_sensor"
    curated = ingest.curate(_log(spark, payloads), rules).collect()
    assert curated[0]["is_anomaly"] is False


def test_text_fields_take_strings_and_numbers_only(spark):
    payloads = [
        _reading(sensor="true"),
        _reading(sensor='"true"'),
        _reading(source='{"a":1}'),
        _reading(source='"{not json"'),
        _reading(unit="[1]"),
        _reading(source="12"),
    ]
    rows = {r["offset"]: r for r in ingest.parse_readings(_log(spark, payloads)).collect()}
    assert rows[0]["sensor_type"] is None
    assert rows[1]["sensor_type"] == "true"
    assert rows[2]["sensor_source"] is None
    assert rows[3]["sensor_source"] == "{not json"
    assert rows[4]["unit"] is None
    assert rows[5]["sensor_source"] == "12"


def test_code_generated_for_parsing_is_short_enough_to_be_compiled(spark, capsys):
    """The JVM never compiles methods beyond 8,000 bytes, and interpreted parsing takes several times as long."""
    log = spark.createDataFrame([], LOG_SCHEMA)
    old = SensorRules([SensorRule(name, "C", -40.0, 85.0, 0.0, 35.0) for name in ("temperature", "humidity", "pressure")])
    new = SensorRules([*old.rules, SensorRule("temp", "C", -40.0, 85.0, None, 35.0)])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for rows in (ingest.curate(log, old), ingest.quarantine_rows(log, old), ingest.changed_outcomes(log, old, new)):
            rows.explain("codegen")
            sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
            assert sizes and max(map(int, sizes)) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_plain_readings_give_what_a_full_parse_gives(spark, monkeypatch):
    """Flat objects are read without a Variant; whatever else comes must not pass for one."""
    repeated = '{"value":2,"value":1.5,"sensor":"humidity",' + BASE[1:]
    reversed_fields = "{" + ",".join(reversed(BASE[1:-1].split(","))) + "}"
    plain = [BASE, repeated, reversed_fields, BASE[:-1] + ',"more":"","value":1.5}', BASE.replace(',"unit"', ',"more":1,"unit"'), _reading(note='"{"', more="null"), _reading(value="1e3"), _reading(value="-0.05"), f" {BASE} \n"]
    others = [
        _reading(value="-0.0"), _reading(value="01"), _reading(value="1."), _reading(value="NaN"), _reading(value='"1"'),
        _reading(timestamp="9999999999999999999"), _reading(timestamp="5.0"), _reading(timestamp="-0"), _reading(timestamp="1e3"),
        _reading(source='"a\tb"'), _reading(source='"a\\tb"'), _reading(source="5"), _reading(source="null"), _reading(note="[1]"),
        BASE[:-1] + ',"value":"x"}', BASE[:-1] + ",}", "{," + BASE[1:], BASE + BASE, BASE + "}", BASE.replace(",", ";"), "{}", "", None, "\x01" * 7,
        BASE.encode().replace(b"site", b"\xff"),
    ]
    log = _log(spark, plain + others)
    flat = ingest.P.attach_flat(ingest.decode_envelope(log), "raw_json", ingest.READING_TYPES)
    assert sorted(r.offset for r in flat.where("_flat is not null").collect()) == list(range(len(plain)))
    got = ingest.parsed_messages(log).orderBy("offset").collect()
    monkeypatch.setattr(ingest.P, "attach_flat", lambda df, *_: df.withColumn("_flat", F.lit(None).cast("array<string>")))
    assert list(map(repr, got)) == list(map(repr, ingest.parsed_messages(log).orderBy("offset").collect()))
