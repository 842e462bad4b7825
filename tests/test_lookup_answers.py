"""Prepared lookup answers agree with the lookups themselves, also where the zone is missing."""

import json

import pytest

from sensorlake.errors import ZoneNotFoundError
from sensorlake.operators import lookups
from sensorlake.plans import lake
from sensorlake.plans.inputs import Inputs
from tests.conftest import data_dir

AS_OF = "2026-02-20T12:00:00Z"


def test_answers_equal_single_lookups(spark, scratch):
    folder = data_dir("sf0.001")
    found = {r.sensor_type: r for r in lake.lookup_answers(spark, folder, output_dir=f"{scratch}/answers", as_of=AS_OF, limit=7).collect()}
    inp = Inputs(spark, folder)
    curated, rules = inp.curated().cache(), inp.rules()
    written = {r["sensor_type"]: r for r in map(json.loads, (r.value for r in spark.read.text(f"{scratch}/answers").collect()))}
    assert set(found) == set(written) == set(rules.sensor_types)
    for sensor, row in found.items():
        days = lookups.daily_stats(curated, rules, sensor, as_of=AS_OF).collect()
        anomalies = lookups.recent_anomalies(curated, rules, sensor, 7).collect()
        assert (row.stats_status, row.stats_days) == (200, len(days))
        assert row.observation_count == sum(d.observation_count for d in days)
        assert row.anomaly_count == sum(d.anomaly_count for d in days)
        assert (row.anomalies_listed, row.newest_anomaly_time) == (len(anomalies), anomalies[0].event_time)
        assert [d["day"] for d in written[sensor]["daily_stats"]] == [str(d.day) for d in days]
        assert [a["value"] for a in written[sensor]["recent_anomalies"]] == [a.value for a in anomalies]
        assert all(a["event_time"].endswith("Z") for a in written[sensor]["recent_anomalies"])
    curated.unpersist()


def test_missing_zone(spark, scratch):
    folder, nowhere = data_dir("sf0.001"), f"{scratch}/nowhere"
    with pytest.raises(ZoneNotFoundError):
        lake.lookup_answers(spark, folder, nowhere)
    rows = lake.lookup_answers(spark, folder, nowhere, missing_ok=True).collect()
    assert [tuple(r)[1:] for r in rows] == [(404, 0, 0, 0, 0, None)] * 3
