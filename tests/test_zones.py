"""Streaming and batch zone writers against reference SQL, plus rerun behaviour."""

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import lake
from sensorlake.plans import reference_sql as R
from sensorlake.plans import zones as Zn
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duckdb_on, duckdb_rows


def _utf8_only(df):
    """Payloads that are not UTF-8 are archived as they are; SQL cannot state them as text."""
    return df.withColumn("raw_json", F.when(F.is_valid_utf8("raw_json"), F.col("raw_json")))


def _check(df, sql, folder, label):
    names, expected = duckdb_rows(duckdb_on(folder), sql)
    assert df.columns == names, f"{label}: {df.columns} != {names}"
    assert_same_rows(df.collect(), df.columns, expected, label=label)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_stream_zones_hold_reference_rows(spark, dataset, scratch):
    folder = data_dir(dataset)
    root = f"{scratch}/lake"
    counts = lake.stream_three_zones(spark, folder, root)
    _check(counts, R.THREE_ZONE_ROWS_SQL, folder, "stream_three_zones")
    from sensorlake.sources import lake as L

    _check(_utf8_only(L.read_raw(spark, f"{root}/raw")), R.RAW_ROWS_SQL, folder, "raw_zone")
    _check(L.read_curated(spark, f"{root}/curated"), R.CURATED_READINGS_SQL, folder, "curated_zone")
    _check(L.read_consumption(spark, f"{root}/consumption"), R.CONSUMPTION_WINDOWS_SQL, folder, "consumption_zone")
    # A rerun on the same checkpoints with no new log data adds nothing.
    again = lake.stream_three_zones(spark, folder, root)
    report = {r["zone"]: (r["rows"], r["duplicates"]) for r in Zn.zone_identity_report(spark, root).collect()}
    assert {r["zone"]: r["rows"] for r in again.collect()} == {z: v[0] for z, v in report.items()}
    assert all(v[1] == 0 for v in report.values())


def test_quarantine_zone_holds_rejected_messages(spark, scratch):
    folder = data_dir("odd")
    df = lake.quarantine_zone(spark, folder, f"{scratch}/lake")
    _check(_utf8_only(df), R.QUARANTINE_ROWS_SQL, folder, "quarantine_zone")


def test_batch_backfill_replaces_on_rerun(spark, scratch):
    folder = data_dir("sf0.001")
    first = {r["zone"]: r["rows"] for r in lake.batch_zone_backfill(spark, folder, scratch).collect()}
    second = lake.batch_zone_backfill(spark, folder, scratch)
    _check(second, R.BACKFILL_ZONE_ROWS_SQL, folder, "batch_zone_backfill")
    assert {r["zone"]: r["rows"] for r in second.collect()} == first


def test_stream_raw_equals_curated_plus_rejected(spark, scratch):
    folder = data_dir("odd")
    root = f"{scratch}/lake"
    lake.run_ingest(spark, folder, ("raw", "curated", "quarantine"), root)
    from sensorlake.sources import lake as L

    raw = L.read_raw(spark, f"{root}/raw").count()
    curated = L.read_curated(spark, f"{root}/curated").count()
    rejected = L.read_quarantine(spark, f"{root}/quarantine").count()
    assert raw == curated + rejected


def test_zone_timestamps_are_int64_micros_with_statistics(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    from sensorlake.plans.inputs import Inputs

    inp = Inputs(spark, data_dir("sf0.001"))
    Zn.write_curated_zone(inp.log(), inp.rules(), f"{scratch}/curated")
    files = glob.glob(f"{scratch}/curated/**/*.parquet", recursive=True)
    meta = pq.ParquetFile(files[0])
    column = meta.schema_arrow.field("event_time")
    assert str(column.type).startswith("timestamp[us")
    stats = meta.metadata.row_group(0).column(meta.schema_arrow.get_field_index("event_time")).statistics
    assert stats is not None and stats.has_min_max
