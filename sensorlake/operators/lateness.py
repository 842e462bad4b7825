"""How late readings arrive relative to a streaming watermark.

For a curated reading r, the watermark it meets is the greatest event time
among readings that reached the log strictly before r, minus the watermark
delay.  r is late when the end of its tumbling window is at or before that
watermark: a stream that had already seen those earlier readings would drop it.

Few readings need that maximum exactly.  The greatest event time before a second of
ingestion and the one after it decide nearly all readings of the second together, so
readings are counted per second first.  Only seconds in which the watermark passes the
end of a reading's window are looked at instant by instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import duration_micros
from sensorlake.session import reliable_checkpoint


def watermark_late_rows(
    curated: DataFrame, delay: str = "2 minutes", window: str = "5 minutes"
) -> DataFrame:
    """Per sensor type: readings, late readings and the greatest arrival delay in seconds."""
    # The narrow columns are read several times below; a reliable checkpoint keeps the
    # payloads from being parsed more than once.
    micros = F.unix_micros("ingestion_time")
    rows = reliable_checkpoint(
        curated.select(
            "sensor_type",
            "event_time",
            F.window("event_time", window).end.alias("window_end"),
            micros.alias("_ingest_us"),
            F.floor(micros / F.lit(1_000_000)).alias("_second"),
        )
    )
    behind = F.expr(f"INTERVAL {delay}")
    late_at_start = F.coalesce(F.col("window_end") <= F.col("_before") - behind, F.lit(False))
    late_at_end = F.coalesce(F.col("window_end") <= F.greatest("_before", "_second_max") - behind, F.lit(False))
    delay_seconds = (F.col("_ingest_us") - F.unix_micros("event_time")) / F.lit(1_000_000.0)

    per_group = rows.groupBy("sensor_type", "_second", "window_end").agg(
        F.count(F.lit(1)).alias("n"), F.max(delay_seconds).alias("max_delay")
    )
    judged = per_group.join(_greatest_before(rows), "_second")
    totals = judged.select(
        "sensor_type", "n", F.when(late_at_start, F.col("n")).otherwise(0).alias("late"), "max_delay"
    )
    # Seconds within which some window's lateness changes.
    changing = judged.where(late_at_end & ~late_at_start).select("_second", "_before").distinct()
    instants = (
        rows.join(changing, "_second")
        .groupBy("_second", "_before", "_ingest_us", "sensor_type", "window_end")
        .agg(F.count(F.lit(1)).alias("n"), F.max("event_time").alias("_greatest"))
    )
    # Readings that share an instant see the same watermark: ties are not "strictly earlier".
    earlier = Window.partitionBy("_second").orderBy("_ingest_us").rangeBetween(Window.unboundedPreceding, -1)
    seen = F.greatest("_before", F.max("_greatest").over(earlier))
    became_late = (
        instants.withColumn("_seen", seen)
        .where(~late_at_start & (F.col("window_end") <= F.col("_seen") - behind))
        .select("sensor_type", F.lit(0).cast("long").alias("n"), F.col("n").alias("late"), F.lit(None).cast("double").alias("max_delay"))
    )
    return totals.unionByName(became_late).groupBy("sensor_type").agg(
        F.sum("n").alias("observation_count"),
        F.sum("late").alias("late_count"),
        F.max("max_delay").alias("max_delay_seconds"),
    )


def _greatest_before(rows: DataFrame) -> DataFrame:
    """Per second of ingestion its greatest event time, and the greatest before it.

    Seconds are compared within their day and days with one another, so no window holds
    more than one day of seconds or the list of days.
    """
    per_second = rows.groupBy("_second").agg(F.max("event_time").alias("_second_max"))
    per_second = per_second.withColumn("_day", F.floor(F.col("_second") / F.lit(86_400)))
    in_day = Window.partitionBy("_day").orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_second.groupBy("_day").agg(F.max("_second_max").alias("_day_max"))
    days_before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = per_day.select("_day", F.max("_day_max").over(days_before).alias("_before_day"))
    return (
        per_second.withColumn("_before_in_day", F.max("_second_max").over(in_day))
        .join(earlier_days, "_day")
        .select("_second", "_second_max", F.greatest("_before_in_day", "_before_day").alias("_before"))
    )


def dropped_late_readings(
    curated: DataFrame, consumption: DataFrame, delay: str = "2 minutes", window: str = "5 minutes"
) -> DataFrame:
    """Closed windows whose consumption row counts fewer readings than the curated zone holds.

    The difference is the readings the stream dropped because they arrived
    after the watermark had closed their window; they are still in the raw and
    curated zones.  Only windows the final watermark (greatest curated event
    time minus ``delay``) has closed are compared, since open windows are not
    written yet.  A closed window with no consumption row lost all its readings.
    """
    final_watermark = curated.agg((F.max("event_time") - F.expr(f"INTERVAL {delay}")).alias("_wm"))
    batch = (
        curated.groupBy(F.window("event_time", window).alias("w"), "sensor_type")
        .agg(F.count(F.lit(1)).alias("curated_count"))
        .select("sensor_type", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "curated_count")
    )
    streamed = consumption.select(
        "sensor_type", "window_start", F.col("observation_count").alias("consumption_count")
    )
    closed = batch.crossJoin(F.broadcast(final_watermark)).where(F.col("window_end") <= F.col("_wm")).drop("_wm")
    compared = closed.join(streamed, ["sensor_type", "window_start"], "left")
    return compared.select(
        "sensor_type",
        "window_start",
        "window_end",
        "curated_count",
        F.coalesce(F.col("consumption_count"), F.lit(0)).alias("consumption_count"),
        (F.col("curated_count") - F.coalesce(F.col("consumption_count"), F.lit(0))).alias("dropped_count"),
    ).where(F.col("dropped_count") > 0)


DELAY_PERCENTILES = (0.5, 0.9, 0.99)


def arrival_delay_profile(
    curated: DataFrame, delay: str = "2 minutes", accuracy: int = 10_000
) -> DataFrame:
    """Per sensor type, how long readings take from event to log, for tuning the watermark.

    Delay is ``ingestion_time - event_time`` in seconds (negative when the
    device clock runs ahead).  Percentiles come from ``percentile_approx``,
    whose sketches merge across tasks, so a busy sensor type is summarised
    without gathering its readings; the rank error is at most 1/``accuracy``.
    ``beyond_watermark_count`` counts readings delayed by more than ``delay``,
    which a stream with that watermark may drop.
    """
    seconds = (F.unix_micros("ingestion_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    limit_seconds = F.lit(duration_micros(delay) / 1_000_000.0)
    quantiles = F.percentile_approx(seconds, list(DELAY_PERCENTILES), accuracy)
    agg = curated.groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("observation_count"),
        quantiles.alias("_q"),
        F.max(seconds).alias("max_delay_seconds"),
        F.count_if(seconds > limit_seconds).alias("beyond_watermark_count"),
        F.count_if(seconds < 0).alias("clock_ahead_count"),
    )
    return agg.select(
        "sensor_type",
        "observation_count",
        F.col("_q")[0].alias("p50_delay_seconds"),
        F.col("_q")[1].alias("p90_delay_seconds"),
        F.col("_q")[2].alias("p99_delay_seconds"),
        "max_delay_seconds",
        "beyond_watermark_count",
        "clock_ahead_count",
    )
