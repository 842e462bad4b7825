"""Judging archived messages by changed rules."""

from dataclasses import replace

from sensorlake.functions.rules import SensorRule, SensorRules
from sensorlake.operators import ingest
from sensorlake.plans import lake
from sensorlake.plans.inputs import Inputs
from sensorlake.sources.lake import read_curated
from tests.conftest import data_dir


def test_changes_explain_the_difference_between_the_zones(spark, scratch):
    folder = data_dir("sf0.01")
    inp = Inputs(spark, folder)
    rules = [replace(r, anomaly_above=85.0) if r.sensor_type == "humidity" else r for r in inp.rules().rules]
    new = SensorRules([r for r in rules if r.sensor_type != "pressure"] + [SensorRule("temp", "C", -40.0, 85.0)])
    changes = lake.reprocess_with_rules(spark, folder, new, curated_path=f"{scratch}/curated").collect()

    def outcomes(readings):
        return {(r.topic, r.partition, r.offset): r.is_anomaly for r in readings.select("topic", "partition", "offset", "is_anomaly").collect()}

    before, after = outcomes(inp.curated()), outcomes(read_curated(spark, f"{scratch}/curated"))
    expected = {k: "added" if k not in before else "removed" if k not in after else "reflagged"
                for k in before | after if before.get(k) != after.get(k)}
    assert {(c.topic, c.partition, c.offset): c.change for c in changes} == expected
    assert all(c.is_anomaly == after.get((c.topic, c.partition, c.offset)) for c in changes)
    assert "removed" in expected.values() and "reflagged" in expected.values()


def test_equal_rules_change_nothing(spark):
    inp = Inputs(spark, data_dir("sf0.001"))
    assert ingest.changed_outcomes(inp.log(), inp.rules(), inp.rules()).isEmpty()
