"""Streams that keep versioned tables: cut into micro-batches, restarted, and failing half-way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from sensorlake.plans import batch, lake
from sensorlake.plans import reference_sql as R
from sensorlake.plans.inputs import Inputs
from sensorlake.schemas import CURATED_SCHEMA
from sensorlake.sources.log import LogSource
from sensorlake.streaming import corrections
from sensorlake.streaming.versions import Versions
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duckdb_on, duckdb_rows


def in_steps(spark, folder, pieces, dataset="sf0.001"):
    """The log as ``pieces`` files, by ingestion time; returns a function that shows a run the next ones."""
    log = Inputs(spark, data_dir(dataset)).log()
    cuts = log.agg(F.percentile_approx(F.unix_micros("timestamp"), [i / pieces for i in range(1, pieces)])).first()[0]
    number = sum((F.when(F.unix_micros("timestamp") > c, 1).otherwise(0) for c in cuts), F.lit(0))

    def show(*numbers):
        for i in numbers:
            log.where(number == i).coalesce(1).write.mode("append").parquet(folder)
        return LogSource(path=folder, max_files_per_trigger=1)

    return show


def test_late_readings_correct_their_windows(spark, scratch, monkeypatch):
    monkeypatch.setattr(corrections, "MERGE_EVERY", 2)
    folder, show = data_dir("sf0.001"), in_steps(spark, f"{scratch}/log", 5)
    lake.corrected_windows(spark, folder, scratch, show(0, 1))
    found = lake.corrected_windows(spark, folder, scratch, show(2, 3, 4))
    newest = batch.parse_readings(spark, folder).join(
        batch.reject_reasons(spark, folder).where("reason is null"), ["topic", "partition", "offset"]
    ).agg(F.max("event_time")).first()[0]
    names, expected = duckdb_rows(duckdb_on(folder), R.WINDOW_STATISTICS_SQL)
    end = names.index("window_end")
    expected = [row for row in expected if row[end] <= newest - dt.timedelta(minutes=2)]
    assert_same_rows(found.collect(), names, expected)


def test_quarantine_counts_grow_with_the_log(spark, scratch):
    folder, show = data_dir("odd"), in_steps(spark, f"{scratch}/log", 3, "odd")
    first = lake.stream_quarantine_counts(spark, folder, scratch, show(0)).agg(F.sum("messages")).first()[0]
    found = lake.stream_quarantine_counts(spark, folder, scratch, show(1, 2)).collect()
    expected = batch.reject_counts(spark, folder).where("reason != 'accepted'").collect()
    by_reason = {}
    for r in found:
        by_reason[r.reason] = by_reason.get(r.reason, 0) + r.messages
    assert by_reason == {r.reason: r.messages for r in expected}
    assert 0 < first < sum(by_reason.values())


def test_common_state_survives_a_failed_step(spark, scratch, monkeypatch):
    folder, show = data_dir("sf0.001"), in_steps(spark, f"{scratch}/log", 3)
    before = {r.zone: r.rows for r in lake.transactional_ingest(spark, folder, scratch, show(0)).collect()}
    with monkeypatch.context() as broken:
        broken.setattr(corrections.MergedParts, "add", lambda *args: 1 / 0)  # after raw and curated rows were written
        with pytest.raises(Exception, match="ZeroDivisionError"):
            lake.transactional_ingest(spark, folder, scratch, show(1))
    state = lake.read_common_state(Versions(spark, f"{scratch}/common"))
    assert {zone: rows.count() for zone, rows in state.items()} == before
    found = {r.zone: r for r in lake.transactional_ingest(spark, folder, scratch, show(2)).collect()}
    inp = Inputs(spark, folder)
    messages = inp.log().count()
    assert {r.log_messages for r in found.values()} == {messages}
    assert (found["raw"].rows, found["curated"].rows) == (messages, inp.curated().count())
    assert found["consumption"].rows == lake.corrected_windows(spark, folder).count()


def test_one_batch_keeps_what_the_rule_says(spark):
    """Over the whole log in one micro-batch, against a plain pass over each payload's deliveries."""
    for dataset in ("odd", "sf0.001"):
        found = lake.live_deduplication(spark, data_dir(dataset))
        assert found.columns == CURATED_SCHEMA.names
        last, kept = {}, []
        for r in Inputs(spark, data_dir(dataset)).curated().orderBy("ingestion_time", "topic", "partition", "offset").collect():
            if r.raw_json not in last or r.ingestion_time - last[r.raw_json] > dt.timedelta(hours=1):
                kept.append(r)
            last[r.raw_json] = r.ingestion_time
        assert sorted(map(str, found.collect())) == sorted(map(str, kept))
