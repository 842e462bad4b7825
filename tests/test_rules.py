"""Rule lookups with more sensor types than anyone writes by hand."""

from pyspark.sql import functions as F

from sensorlake.functions.rules import SensorRule, SensorRules


def test_thousand_rules(spark):
    rules = SensorRules([SensorRule(f"s{i}", f"u{i}", i, i + 10, None if i % 2 else i + 1, i + 9) for i in range(1000)])
    rows = [("s700", "u700", 705.0), ("s700", "u7", 700.0), ("s701", "u701", 701.0), ("s999", "u999", 1010.0), ("S1", "u1", 2.0), (None, None, None)]
    sensor, unit, value = F.col("sensor"), F.col("unit"), F.col("value")
    found = spark.createDataFrame(rows, "sensor string, unit string, value double").select(
        rules.is_configured(sensor), rules.has_unit(sensor, unit), rules.is_plausible(sensor, value), rules.is_anomalous(sensor, value)
    )
    assert [tuple(r) for r in found.collect()] == [
        (True, True, True, False),
        (True, False, True, True),
        (True, True, True, False),
        (True, True, False, True),
        (False, False, False, False),
        (False, False, False, False),
    ]
