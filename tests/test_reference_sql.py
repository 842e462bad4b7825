"""Every batch job against its reference SQL, evaluated by DuckDB on the same tables."""

import pytest

from sensorlake.plans import batch, lake
from sensorlake.plans import reference_sql as R
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duckdb_on, duckdb_rows

CASES = [
    ("parse_readings", batch.parse_readings, R.PARSED_READINGS_SQL, False),
    ("reject_reasons", batch.reject_reasons, R.REJECT_REASONS_SQL, False),
    ("reject_counts", batch.reject_counts, R.REJECT_COUNTS_SQL, False),
    ("zone_reconciliation", batch.zone_reconciliation, R.ZONE_RECONCILIATION_SQL, False),
    ("sensor_statistics", batch.sensor_statistics, R.SENSOR_STATISTICS_SQL, True),
    ("hourly_anomaly_counts", batch.hourly_anomaly_counts, R.HOURLY_ANOMALY_COUNTS_SQL, False),
    ("top_anomaly_hours", batch.top_anomaly_hours, R.TOP_ANOMALY_HOURS_SQL, True),
    ("window_statistics", batch.window_statistics, R.WINDOW_STATISTICS_SQL, False),
    ("temperature_daily_evolution", batch.temperature_daily_evolution, R.TEMPERATURE_DAILY_EVOLUTION_SQL, True),
    ("daily_stats_all_sensors", batch.daily_stats_all_sensors, R.DAILY_STATISTICS_SQL, True),
    ("source_statistics", batch.source_statistics, R.SOURCE_STATISTICS_SQL, False),
    ("flag_disagreement", batch.flag_disagreement, R.FLAG_DISAGREEMENT_SQL, False),
    ("curated_partition_counts", batch.curated_partition_counts, R.CURATED_PARTITION_COUNTS_SQL, False),
    ("anomaly_filter", batch.anomaly_filter, R.ANOMALY_FILTER_SQL, False),
    ("recent_anomalies", batch.recent_anomalies, R.RECENT_ANOMALIES_SQL, True),
    ("raw_partition_counts", batch.raw_partition_counts, R.RAW_PARTITION_COUNTS_SQL, False),
    ("key_payload_mismatch", batch.key_payload_mismatch, R.KEY_PAYLOAD_MISMATCH_SQL, False),
    ("duplicate_payloads", batch.duplicate_payloads, R.DUPLICATE_PAYLOADS_SQL, False),
    ("ingest_summary", batch.ingest_summary, R.INGEST_SUMMARY_SQL, False),
    ("log_tail_scan", batch.log_tail_scan, R.LOG_TAIL_SQL, False),
    ("sensor_catalog", batch.sensor_catalog, R.SENSOR_CATALOG_SQL, False),
    ("device_daily_statistics", batch.device_daily_statistics, R.DEVICE_DAILY_STATISTICS_SQL, False),
    ("anomaly_incidents", batch.anomaly_incidents, R.ANOMALY_INCIDENTS_SQL, False),
    ("device_outages", batch.device_outages, R.DEVICE_OUTAGES_SQL, False),
    ("paired_readings", batch.paired_readings, R.PAIRED_READINGS_SQL, False),
    ("time_weighted_means", batch.time_weighted_means, R.TIME_WEIGHTED_MEANS_SQL, False),
    ("level_shifts", batch.level_shifts, R.LEVEL_SHIFTS_SQL, False),
    ("device_baselines", batch.device_baselines, R.DEVICE_BASELINES_SQL, False),
    ("site_outage_groups", batch.site_outage_groups, R.SITE_OUTAGE_GROUPS_SQL, False),
    ("deduplicated_zone", lake.deduplicated_zone, R.DEDUPLICATED_READINGS_SQL, False),
]

DATASETS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, dataset, name, job, sql, ordered):
    folder = data_dir(dataset)
    df = job(spark, folder)
    names, expected = duckdb_rows(duckdb_on(folder), sql)
    assert df.columns == names, f"{name}: columns {df.columns} != {names}"
    assert_same_rows(df.collect(), df.columns, expected, ordered=ordered, label=f"{name}@{dataset}")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_partition_slice_counts_matches_reference_sql(spark, dataset):
    folder = data_dir(dataset)
    df = lake.partition_slice_counts(spark, folder)
    names, expected = duckdb_rows(duckdb_on(folder), R.PARTITION_SLICE_COUNTS_SQL)
    assert_same_rows(df.collect(), df.columns, expected, label="partition_slice_counts")
