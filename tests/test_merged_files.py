"""Merging a zone's files: every row once before, during and after, while the ingest goes on."""

import pytest

from sensorlake.errors import InvalidParameterError
from sensorlake.plans import lake
from sensorlake.plans.inputs import Inputs
from sensorlake.plans.zones import read_zone_by_name, write_raw_zone
from sensorlake.schemas import CONSUMPTION_PARTITIONS, CONSUMPTION_SCHEMA, CURATED_SCHEMA, RAW_PARTITIONS, RAW_SCHEMA
from sensorlake.sources.merged import MergedFiles
from sensorlake.streaming.versions import Versions
from tests.conftest import data_dir
from tests.test_versions import in_steps

ZONES = ("raw", "curated", "consumption")


def contents(spark, root):
    return {z: sorted(map(str, read_zone_by_name(spark, f"{root}/{z}", z).collect())) for z in ZONES}


def test_zones_keep_their_rows_while_files_are_merged(spark, scratch, monkeypatch):
    folder, show = data_dir("sf0.001"), in_steps(spark, f"{scratch}/log", 6)
    root, plain = f"{scratch}/lake", f"{scratch}/plain"
    lake.run_ingest(spark, folder, ZONES, root, show(0, 1, 2))
    streamed = contents(spark, root)
    first = {r.zone: r for r in lake.compact_zones(spark, root).collect()}
    assert contents(spark, root) == streamed
    for zone in ZONES:
        assert first[zone].rows == len(streamed[zone])
        assert first[zone].files_after < first[zone].files_before
    folders = read_zone_by_name(spark, f"{root}/raw", "raw").select(*RAW_PARTITIONS).distinct().count()
    assert first["raw"].files_after == folders

    again = {r.zone: r for r in lake.compact_zones(spark, root).collect()}
    assert all(again[z].files_before == again[z].files_after == first[z].files_after for z in ZONES)

    # The ingest goes on; a merge then fails before it is published, and a last one succeeds.
    lake.run_ingest(spark, folder, ZONES, root, show(3, 4, 5))
    later = contents(spark, root)
    assert len(later["raw"]) == Inputs(spark, folder).log().count()
    with monkeypatch.context() as broken:
        broken.setattr(Versions, "publish", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            lake.compact_zones(spark, root)
    assert contents(spark, root) == later
    last = {r.zone: r for r in lake.compact_zones(spark, root).collect()}
    assert contents(spark, root) == later
    folders = read_zone_by_name(spark, f"{root}/raw", "raw").select(*RAW_PARTITIONS).distinct().count()
    assert last["raw"].files_after == folders

    lake.run_ingest(spark, folder, ZONES, plain, show())
    assert later == contents(spark, plain)


def test_a_zone_that_cannot_be_merged_does_not_hold_up_the_others(spark, scratch):
    folder, show = data_dir("sf0.001"), in_steps(spark, f"{scratch}/log", 2)
    lake.run_ingest(spark, folder, ZONES[1:], f"{scratch}/lake", show(0, 1))
    streamed = sorted(map(str, read_zone_by_name(spark, f"{scratch}/lake/curated", "curated").collect()))
    with pytest.raises(InvalidParameterError):
        lake.compact_zones(spark, f"{scratch}/lake")
    curated = MergedFiles(spark, f"{scratch}/lake/curated", CURATED_SCHEMA)
    assert curated.state().chunks
    assert sorted(map(str, curated.read().collect())) == streamed


def test_folders_above_the_target_size_keep_several_files(spark, scratch):
    folder, show = data_dir("sf0.001"), in_steps(spark, f"{scratch}/log", 3)
    lake.run_ingest(spark, folder, ("consumption",), scratch, show(0, 1, 2))
    streamed = sorted(map(str, read_zone_by_name(spark, f"{scratch}/consumption", "consumption").collect()))
    zone = MergedFiles(spark, f"{scratch}/consumption", CONSUMPTION_SCHEMA)
    before, after = zone.merge(CONSUMPTION_PARTITIONS, 16_000)
    chunks = zone.state().chunks
    assert after == sum(c.files for c in chunks) and max(c.files for c in chunks) > 1
    assert all(c.files == 1 or c.bytes > 16_000 for c in chunks)
    assert sorted(map(str, zone.read().collect())) == streamed


def test_only_zones_of_a_stream_are_merged(spark, scratch):
    write_raw_zone(Inputs(spark, data_dir("odd")).log(), f"{scratch}/raw")
    with pytest.raises(InvalidParameterError):
        MergedFiles(spark, f"{scratch}/raw", RAW_SCHEMA).merge(RAW_PARTITIONS)
