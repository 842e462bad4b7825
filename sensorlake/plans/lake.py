"""Jobs that write the lake: streaming zones, batch backfill, reports over the curated zone.

Without an explicit ``root`` each run writes below a fresh folder under the
shared checkpoint folder and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.rules import SensorRules
from sensorlake.operators import aggregates, ingest, lookups
from sensorlake.plans import zones as Zn
from sensorlake.plans.inputs import Inputs
from sensorlake.plans.submissions import publish_readings
from sensorlake.schemas import CONSUMPTION_SCHEMA, CURATED_PARTITIONS, CURATED_SCHEMA, RAW_PARTITIONS, RAW_SCHEMA
from sensorlake.session import new_run_folder, reliable_checkpoint, temporary_run_folder
from sensorlake.sources import lake
from sensorlake.sources.log import LogSource
from sensorlake.sources.merged import DEFAULT_TARGET_SIZE, MergedFiles
from sensorlake.sources.sinks import write_csv, write_partitioned
from sensorlake.streaming.corrections import (
    REJECT_PARTS,
    WINDOW_PARTS,
    MergedParts,
    closed_windows,
    merged_rejects,
    merged_windows,
    reject_parts,
    window_parts,
)
from sensorlake.streaming.deliveries import FirstDeliveries
from sensorlake.streaming.ingest_job import IngestJob, LakeLayout, zone_row_counts
from sensorlake.streaming.latest import start_latest_readings
from sensorlake.streaming.progress import zone_backlog
from sensorlake.streaming.versions import Versions
from sensorlake.streaming.zones import DEFAULT_TRIGGER, DEFAULT_WATERMARK, DEFAULT_WINDOW


def run_ingest(
    spark: SparkSession,
    data_dir: str,
    zones: tuple[str, ...],
    root: str | None = None,
    source: LogSource | None = None,
) -> LakeLayout:
    """Run the streaming ingest over everything the log holds now, then stop."""
    inp = Inputs(spark, data_dir)
    layout = LakeLayout(root or new_run_folder(spark, "lake"))
    job = IngestJob(spark, source or inp.log_source, inp.rules(), layout, zones=zones)
    job.run_available()
    return layout


def raw_zone(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the log into the raw zone and return the zone read back."""
    layout = run_ingest(spark, data_dir, ("raw",), root)
    return lake.read_raw(spark, layout.path("raw"))


def curated_zone(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the log into the curated zone and return the zone read back."""
    layout = run_ingest(spark, data_dir, ("curated",), root)
    return lake.read_curated(spark, layout.path("curated"))


def consumption_zone(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream five-minute statistics into the consumption zone and return it read back."""
    layout = run_ingest(spark, data_dir, ("consumption",), root)
    return lake.read_consumption(spark, layout.path("consumption"), missing_ok=True)


def quarantine_zone(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream rejected messages with their reason into the quarantine zone; return it read back."""
    layout = run_ingest(spark, data_dir, ("quarantine",), root)
    return lake.read_quarantine(spark, layout.path("quarantine"), missing_ok=True)


def _versions(spark: SparkSession, root: str | None, name: str) -> Versions:
    return Versions(spark, f"{root or new_run_folder(spark, 'lake')}/{name}")


def stream_quarantine_counts(
    spark: SparkSession, data_dir: str, root: str | None = None, source: LogSource | None = None
) -> DataFrame:
    """Rejected messages per reason and ingestion day, kept up to date while the log streams in.

    Each micro-batch adds its own counts, once, also after a restart with the same ``root``.
    """
    inp, versions = Inputs(spark, data_dir), _versions(spark, root, "quarantine_counts")
    counts = MergedParts(versions, "counts", REJECT_PARTS, merged_rejects)

    def add(log: DataFrame, version: int) -> None:
        counts.add(reject_parts(ingest.quarantine_rows(log, inp.rules())), version)

    versions.follow((source or inp.log_source).read_stream(spark), add)
    return counts.read()


def corrected_windows(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    source: LogSource | None = None,
    *,
    window: str = DEFAULT_WINDOW,
    watermark: str = DEFAULT_WATERMARK,
) -> DataFrame:
    """Window statistics that late readings still correct, for every window the watermark has closed.

    The statistics are those of ``window_statistics``, however the log is cut into
    micro-batches and runs.
    """
    inp, versions = Inputs(spark, data_dir), _versions(spark, root, "corrected")
    windows = MergedParts(versions, "windows", WINDOW_PARTS, merged_windows)

    def add(log: DataFrame, version: int) -> None:
        windows.add(window_parts(ingest.curate(log, inp.rules()), window), version)

    versions.follow((source or inp.log_source).read_stream(spark), add)
    return closed_windows(windows.read(), watermark)


def live_deduplication(
    spark: SparkSession, data_dir: str, root: str | None = None, source: LogSource | None = None, horizon: str = "1 hour"
) -> DataFrame:
    """Stream curated readings into a zone that leaves out repeated deliveries; the zone read back.

    A delivery is a repeat when the same payload arrived at most ``horizon`` before it.
    Payloads are forgotten once the horizon has passed.
    """
    inp, versions = Inputs(spark, data_dir), _versions(spark, root, "first_deliveries")
    zone = FirstDeliveries(versions, horizon)
    versions.follow(
        (source or inp.log_source).read_stream(spark), lambda log, version: zone.add(ingest.curate(log, inp.rules()), version)
    )
    return zone.read()


def transactional_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None, source: LogSource | None = None
) -> DataFrame:
    """Ingest the log so that raw, curated and consumption zones always show the same messages.

    Returns, for each zone's newest version, its rows and the log messages it accounts for.
    ``read_common_state`` gives the zones themselves.
    """
    inp, versions = Inputs(spark, data_dir), _versions(spark, root, "common")
    windows = MergedParts(versions, "windows", WINDOW_PARTS, merged_windows)

    def add(log: DataFrame, version: int) -> None:
        versions.write(ingest.raw_rows(log), "raw", version, RAW_PARTITIONS)
        versions.write(ingest.curate(log, inp.rules()), "curated", version, CURATED_PARTITIONS)
        # Computed from the rows just written, so payloads are parsed once.
        written = versions.read("curated", CURATED_SCHEMA, since=version, to=version)
        windows.add(window_parts(written, DEFAULT_WINDOW), version)

    versions.follow((source or inp.log_source).read_stream(spark), add)
    zones = read_common_state(versions)
    accounted = zones["raw"].agg(F.count(F.lit(1)).alias("log_messages"))
    rows = [zones[z].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(z).alias("zone"), "rows") for z in zones]
    return rows[0].union(rows[1]).union(rows[2]).crossJoin(F.broadcast(accounted))


def read_common_state(versions: Versions) -> dict[str, DataFrame]:
    """The raw, curated and consumption zones as of the newest version that all three have."""
    last = versions.newest()
    windows = MergedParts(versions, "windows", WINDOW_PARTS, merged_windows)
    return {
        "raw": versions.read("raw", RAW_SCHEMA, to=last),
        "curated": versions.read("curated", CURATED_SCHEMA, to=last),
        "consumption": closed_windows(windows.read(), DEFAULT_WATERMARK),
    }


def stream_three_zones(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the three-zone ingest over the whole log; ``zone, rows`` afterwards."""
    zones = ("raw", "curated", "consumption")
    layout = run_ingest(spark, data_dir, zones, root)
    return zone_row_counts(spark, layout, zones)


def ingest_backlog(
    spark: SparkSession,
    data_dir: str,
    duration: float | None = None,
    root: str | None = None,
    source: LogSource | None = None,
    trigger: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Run the three-zone ingest for ``duration`` seconds and report what each zone still has to process.

    Without a duration the run ends once the whole log is processed.  A later run with the
    same ``root`` goes on from there.
    """
    inp, layout = Inputs(spark, data_dir), LakeLayout(root or new_run_folder(spark, "lake"))
    job = IngestJob(spark, source or inp.log_source, inp.rules(), layout, trigger=trigger)
    if duration is None:
        job.run_available()
    else:
        job.run_for(duration)
    return reliable_checkpoint(zone_backlog(spark, job.source, [layout.sink(zone) for zone in job.zones]))


def compact_zones(spark: SparkSession, root: str, target_size: int = DEFAULT_TARGET_SIZE) -> DataFrame:
    """Merge the small files that the three-zone ingest left in the lake at ``root``.

    Returns ``zone, rows, files_before, files_after``: the rows a reader finds afterwards and
    the data files it uses before and after.  The ingest may go on at any time.

    The zones are merged side by side, so that one's tasks run while another lists or commits files.
    """
    layout, schemas = LakeLayout(root), {"raw": RAW_SCHEMA, "curated": CURATED_SCHEMA, "consumption": CONSUMPTION_SCHEMA}

    def merged(zone: str) -> tuple[str, int, int, int]:
        files = MergedFiles(spark, layout.path(zone), schemas[zone])
        before, after = files.merge(layout.sink(zone).partitions, target_size)
        return zone, files.read().count(), before, after

    with ThreadPoolExecutor(len(schemas)) as pool:
        # Each thread needs job properties of its own.
        running = [pool.submit(inheritable_thread_target(spark)(merged), zone) for zone in schemas]
        counts = [zone.result() for zone in running]
    return spark.createDataFrame(counts, "zone string, rows bigint, files_before bigint, files_after bigint")


def batch_zone_backfill(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild raw, curated and consumption zones from the whole log in batch; ``zone, rows``."""
    inp = Inputs(spark, data_dir)
    target = root or new_run_folder(spark, "backfill")
    return Zn.backfill_zones(spark, inp.log(), inp.rules(), target)


def deduplicated_zone(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store each curated reading once, in the curated layout, and return the zone read back.

    The log may deliver a message repeatedly; its first delivery is kept.  A run with the
    same ``root`` adds only readings that the zone does not hold yet.
    """
    inp = Inputs(spark, data_dir)
    path = f"{root or new_run_folder(spark, 'lake')}/deduplicated"
    stored = lake.read_curated(spark, path, missing_ok=True).select("raw_json")
    new = ingest.first_deliveries(inp.curated()).join(stored, "raw_json", "left_anti")
    write_partitioned(new, path, CURATED_PARTITIONS, mode="append")
    return lake.read_curated(spark, path)


@contextmanager
def _curated_zone_at(spark: SparkSession, data_dir: str, path: str | None) -> Iterator[str]:
    """``path``, or else a curated zone written from the log that lasts as long as the block."""
    if path is not None:
        yield path
        return
    inp = Inputs(spark, data_dir)
    with temporary_run_folder(spark, "curated") as folder:
        Zn.write_curated_zone(inp.log(), inp.rules(), f"{folder}/curated")
        yield f"{folder}/curated"


def slice_counts(curated: DataFrame) -> DataFrame:
    """Count all readings and those of the smallest (sensor_type, year, month) slice.

    The slice is found from the partition columns alone and then counted with
    literal partition predicates, so the second count lists and reads only that
    slice's folders.
    """
    spark = curated.sparkSession
    smallest = curated.agg(F.min(F.struct("sensor_type", "year", "month")).alias("s")).first()["s"]
    total = curated.agg(F.count(F.lit(1)).alias("unfiltered_count"))
    if smallest is None:
        return spark.createDataFrame(
            [("no-data", 0, 0)], "filter_description string, unfiltered_count bigint, filtered_count bigint"
        )
    sensor, year, month = smallest["sensor_type"], smallest["year"], smallest["month"]
    in_slice = curated.where(
        (F.col("sensor_type") == F.lit(sensor)) & (F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month))
    ).agg(F.count(F.lit(1)).alias("filtered_count"))
    return total.crossJoin(in_slice).select(
        F.lit(f"sensor_type={sensor}, year={year}, month={month}").alias("filter_description"),
        "unfiltered_count",
        "filtered_count",
    )


def partition_slice_counts(spark: SparkSession, data_dir: str, curated_path: str | None = None) -> DataFrame:
    """Slice counts over the curated zone (written from the log first unless a zone is given)."""
    with _curated_zone_at(spark, data_dir, curated_path) as path:
        counts = slice_counts(lake.read_curated(spark, path, missing_ok=True))
        if curated_path is not None:
            return counts
        # The zone goes when the block ends, so its one row of counts is taken now.
        return spark.createDataFrame(counts.collect(), counts.schema)


REPORT_RESULTS = (
    "top_anomaly_hours",
    "sensor_statistics",
    "temperature_daily_evolution",
    "partition_slice_counts",
)


def analytics_report(
    spark: SparkSession,
    data_dir: str,
    curated_path: str | None = None,
    output_dir: str | None = None,
    *,
    missing_ok: bool = False,
) -> DataFrame:
    """The batch analytics report over the curated zone, one CSV folder per result.

    Reads the zone with its partition columns and exposes it to SQL as the
    view ``curated_readings``.  Without ``curated_path`` the zone is written from
    the log for this report alone, and zone and view are gone afterwards.  A
    missing zone raises ``ZoneNotFoundError`` unless ``missing_ok``, which gives
    empty results.  Returns ``result_name, row_count`` for the folders written.
    """
    out = output_dir or f"{new_run_folder(spark, 'report')}/results"
    with _curated_zone_at(spark, data_dir, curated_path) as path:
        lake.read_curated(spark, path, missing_ok=missing_ok).createOrReplaceTempView("curated_readings")
        readings = spark.table("curated_readings")
        results = {
            "top_anomaly_hours": aggregates.top_anomaly_hours(aggregates.hourly_anomaly_counts(readings)),
            "sensor_statistics": aggregates.sensor_statistics(readings),
            "temperature_daily_evolution": aggregates.temperature_daily_evolution(readings),
            "partition_slice_counts": slice_counts(readings),
        }
        counts = [(name, write_csv(results[name], f"{out}/{name}")) for name in REPORT_RESULTS]
    if curated_path is None:
        spark.catalog.dropTempView("curated_readings")
    return spark.createDataFrame(counts, "result_name string, row_count bigint")


def lookup_answers(
    spark: SparkSession,
    data_dir: str,
    curated_path: str | None = None,
    output_dir: str | None = None,
    *,
    as_of: dt.datetime | str | None = "2026-03-01T00:00:00Z",
    days: int = lookups.DEFAULT_DAYS,
    limit: int = lookups.DEFAULT_LIMIT,
    missing_ok: bool = False,
) -> DataFrame:
    """Write the lookup service's answers for every configured sensor type as JSON; a summary of each.

    A service run passes ``as_of=None`` for the current time; the default gives repeatable
    results over recorded data.  Without ``curated_path`` the zone is written from the log
    for this run alone.  A missing zone raises ``ZoneNotFoundError`` unless ``missing_ok``.
    """
    rules = Inputs(spark, data_dir).rules()
    with _curated_zone_at(spark, data_dir, curated_path) as path:
        readings = lake.read_curated(spark, path, missing_ok=missing_ok)
        answers = reliable_checkpoint(lookups.prepared_answers(readings, rules, days, limit, as_of))
    out = output_dir or f"{new_run_folder(spark, 'lookups')}/answers"
    answers.write.mode("overwrite").option("ignoreNullFields", "false").json(out)
    return lookups.answer_summary(answers)


def reprocess_with_rules(
    spark: SparkSession,
    data_dir: str,
    new_rules: SensorRules,
    raw_path: str | None = None,
    curated_path: str | None = None,
) -> DataFrame:
    """Judge the archived messages by ``new_rules`` and return those whose outcome changes.

    Reads the raw zone at ``raw_path``, by default one archived from the log first, and
    writes the curated zone by the new rules to ``curated_path``, by default a fresh
    folder.  The zone that the stream keeps stays as it is.
    """
    inp, fresh = Inputs(spark, data_dir), new_run_folder(spark, "reprocess")
    if raw_path is None:
        raw_path = f"{fresh}/raw"
        Zn.write_raw_zone(inp.log(), raw_path)
    archive = ingest.archived_log(lake.read_raw(spark, raw_path))
    Zn.write_curated_zone(archive, new_rules, curated_path or f"{fresh}/curated")
    return ingest.changed_outcomes(archive, inp.rules(), new_rules)


def publish_and_ingest(spark: SparkSession, data_dir: str, log_folder: str, root: str | None = None) -> DataFrame:
    """Publish the outbox to the log in ``log_folder``, resume the ingest, and follow each reading.

    The ingest first catches up with the log, so afterwards it takes in only the new
    messages.  Returns one row per ``reading_id``: messages published, their rows in the raw
    and curated zones, the reason when rejected and the anomaly flag when curated.
    """
    source, zones = LogSource(path=log_folder), ("raw", "curated", "consumption")
    layout = run_ingest(spark, data_dir, zones, root, source)
    messages = publish_readings(spark, data_dir, log_folder)
    run_ingest(spark, data_dir, zones, layout.root, source)
    key = ["topic", "partition", "offset"]
    sent = messages.select("reading_id", *key)
    reasons = ingest.reject_reasons(messages, Inputs(spark, data_dir).rules())
    raw = lake.read_raw(spark, layout.path("raw")).join(sent, key, "left_semi").groupBy(*key).agg(F.count("*").alias("raw"))
    curated = lake.read_curated(spark, layout.path("curated")).join(sent, key, "left_semi")
    curated = curated.groupBy(*key).agg(F.count("*").alias("curated"), F.bool_or("is_anomaly").alias("is_anomaly"))
    followed = sent.join(reasons, key).join(raw, key, "left").join(curated, key, "left")
    return followed.groupBy("reading_id").agg(
        F.count("*").alias("published"),
        F.coalesce(F.sum("raw"), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.sum("curated"), F.lit(0)).alias("curated_rows"),
        F.min("reason").alias("reason"),
        F.bool_or("is_anomaly").alias("is_anomaly"),
    )


def stream_latest_reading(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the whole log through the live latest-reading query; the final latest table."""
    inp = Inputs(spark, data_dir)
    target = root or new_run_folder(spark, "latest")
    query, sink = start_latest_readings(
        inp.log_source.read_stream(spark), inp.rules().sensor_types, target, available_now=True
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sink.current(spark)


__all__ = [
    "raw_zone",
    "curated_zone",
    "consumption_zone",
    "quarantine_zone",
    "stream_quarantine_counts",
    "corrected_windows",
    "live_deduplication",
    "transactional_ingest",
    "read_common_state",
    "stream_three_zones",
    "ingest_backlog",
    "compact_zones",
    "batch_zone_backfill",
    "deduplicated_zone",
    "partition_slice_counts",
    "analytics_report",
    "lookup_answers",
    "reprocess_with_rules",
    "publish_and_ingest",
    "stream_latest_reading",
]
