"""Parameterised lookups over the curated zone, as a lookup service answers them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.errors import InvalidParameterError
from sensorlake.functions.rules import SensorRules
from sensorlake.functions.time import iso_utc

ANOMALY_COLUMNS = (
    "sensor_type",
    "value",
    "unit",
    "event_time",
    "sensor_source",
    "producer_anomaly",
    "is_anomaly",
    "year",
    "month",
    "day",
)

# Columns that order anomalies, all descending.
NEWEST_FIRST = ("event_time", "event_timestamp_ms", "partition", "offset")

MIN_DAYS, MAX_DAYS, DEFAULT_DAYS = 1, 90, 7
MIN_LIMIT, MAX_LIMIT, DEFAULT_LIMIT = 1, 1000, 50


def _check_int(name: str, value: int, low: int, high: int) -> int:
    if isinstance(value, bool) or not isinstance(value, int) or not low <= value <= high:
        raise InvalidParameterError(f"{name} must be an integer from {low} to {high}, got {value!r}")
    return value


def _as_of(as_of: dt.datetime | str | None) -> dt.datetime:
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc)
    if isinstance(as_of, str):
        try:
            as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
        except ValueError as exc:
            raise InvalidParameterError(f"as_of is not an ISO-8601 instant: {as_of!r}") from exc
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def _since(curated: DataFrame, days: int, as_of: dt.datetime | str | None) -> DataFrame:
    """Readings from ``days`` x 24 hours before ``as_of`` on.

    Besides the exact ``event_time`` filter, the date-folder columns get a coarser one that
    Spark turns into partition pruning, so only folders from the cutoff day on are listed
    and read.
    """
    _check_int("days", days, MIN_DAYS, MAX_DAYS)
    cutoff = _as_of(as_of) - dt.timedelta(days=days)
    cutoff_micros = (cutoff - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    rows = curated
    if {"year", "month", "day"} <= set(curated.columns):
        rows = rows.where(F.make_date("year", "month", "day") >= F.lit(cutoff.date()))
    return rows.where(F.col("event_time") >= F.timestamp_micros(F.lit(cutoff_micros)))


def _by_day(readings: DataFrame, *keys: str) -> DataFrame:
    return readings.groupBy(*keys, F.to_date("event_time").alias("day")).agg(
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("observation_count"),
        F.count_if(F.col("is_anomaly")).alias("anomaly_count"),
    )


def daily_stats(
    curated: DataFrame,
    rules: SensorRules,
    sensor_type: str = "temperature",
    days: int = DEFAULT_DAYS,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Daily statistics of one sensor over a rolling lookback of ``days`` x 24 hours.

    The cutoff is ``as_of - days``; there is no upper bound, so the first day is
    partial and later readings count.
    """
    rules.require(sensor_type)
    return _by_day(_since(curated.where(F.col("sensor_type") == sensor_type), days, as_of)).orderBy("day")


def anomaly_filter(
    curated: DataFrame, rules: SensorRules, sensor_type: str | None = None
) -> DataFrame:
    """Every anomalous reading, optionally of one configured sensor type, in no order."""
    rows = curated.where(F.col("is_anomaly"))
    if sensor_type is not None:
        rules.require(sensor_type)
        rows = rows.where(F.col("sensor_type") == sensor_type)
    return rows.select(*ANOMALY_COLUMNS)


def recent_anomalies(
    curated: DataFrame,
    rules: SensorRules,
    sensor_type: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """The newest anomalous readings, newest first; ties broken by event milliseconds,
    log partition and offset, all descending.  Planned as a top-k, not a full sort."""
    _check_int("limit", limit, MIN_LIMIT, MAX_LIMIT)
    rows = curated.where(F.col("is_anomaly"))
    if sensor_type is not None:
        rules.require(sensor_type)
        rows = rows.where(F.col("sensor_type") == sensor_type)
    return rows.orderBy(*map(F.desc, NEWEST_FIRST)).limit(limit).select(*ANOMALY_COLUMNS)


def anomaly_records_json(anomalies: DataFrame) -> DataFrame:
    """Each row as one JSON object; ``event_time`` as ISO-8601 with ``+00:00``.

    Formatting happens inside Spark in UTC, so no machine's local zone shifts
    the times.  Row order is kept.
    """
    fields = [
        iso_utc(F.col(c)).alias(c) if c == "event_time" else F.col(c) for c in ANOMALY_COLUMNS
    ]
    return anomalies.select(
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("record")
    )


def prepared_answers(
    curated: DataFrame,
    rules: SensorRules,
    days: int = DEFAULT_DAYS,
    limit: int = DEFAULT_LIMIT,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """``sensor_type, daily_stats, recent_anomalies`` for every configured sensor type.

    The arrays hold the rows that ``daily_stats`` and ``recent_anomalies`` give for it, in
    their order; both are empty for a sensor type without readings.
    """
    _check_int("limit", limit, MIN_LIMIT, MAX_LIMIT)
    daily = _by_day(_since(curated, days, as_of), "sensor_type")
    rows = F.struct(*[c for c in daily.columns if c != "sensor_type"])
    stats = daily.groupBy("sensor_type").agg(F.sort_array(F.collect_list(rows)).alias("daily_stats"))
    newest = Window.partitionBy("sensor_type").orderBy(*map(F.desc, NEWEST_FIRST))
    listed = curated.where("is_anomaly").withColumn("place", F.row_number().over(newest)).where(F.col("place") <= limit)
    placed = F.sort_array(F.collect_list(F.struct("place", F.struct(*ANOMALY_COLUMNS).alias("row"))))
    anomalies = listed.groupBy("sensor_type").agg(placed.getField("row").alias("recent_anomalies"))
    answers = rules.to_dataframe(curated.sparkSession).select("sensor_type")
    for part in (stats, anomalies):
        name = part.columns[1]
        filled = F.coalesce(name, F.array().cast(part.schema[name].dataType))
        answers = answers.join(part, "sensor_type", "left").withColumn(name, filled)
    return answers


def answer_summary(answers: DataFrame) -> DataFrame:
    """Per sensor type, the status a lookup gets and what ``prepared_answers`` holds for it."""

    def total(name: str) -> Column:
        return F.aggregate(F.col("daily_stats").getField(name), F.lit(0).cast("long"), lambda a, n: a + n).alias(name)

    return answers.select(
        "sensor_type",
        F.when(F.size("daily_stats") > 0, 200).otherwise(404).alias("stats_status"),
        F.size("daily_stats").cast("long").alias("stats_days"),
        total("observation_count"),
        total("anomaly_count"),
        F.size("recent_anomalies").cast("long").alias("anomalies_listed"),
        F.array_max(F.col("recent_anomalies").getField("event_time")).alias("newest_anomaly_time"),
    )
