"""What is normal for a device: lasting moves of its level, and readings outside its usual range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.running import join_by_size, running_totals, span_start
from sensorlake.session import reliable_checkpoint

DEVICE = ("sensor_source", "sensor_type")
HOUR_MS = 3_600_000
# The Kolmogorov-Smirnov limit at 5 %: steady readings exceed it once in twenty devices.
DEFAULT_THRESHOLD = 1.36


def level_shifts(curated: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Devices whose readings of a sensor type moved to another level, with the likeliest moment.

    Readings count in the order of their event time, then topic, partition and offset.  The
    sum of their deviations from the device's mean runs furthest from zero where the level
    moved.  ``score`` is that distance in standard deviations over the square root of the
    number of readings; rows have a score above ``threshold``.  A device whose readings are
    all equal has no row.
    """
    order = ["event_timestamp_ms", "topic", "partition", "offset"]
    readings = reliable_checkpoint(curated.select(*DEVICE, *order, "event_time", "value"))
    devices = readings.groupBy(*DEVICE).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("deviation"),
        (F.min("value") < F.max("value")).alias("varies"),
    )
    centred = join_by_size(readings, devices.where("varies"), DEVICE).withColumn("span", span_start(F.col("event_timestamp_ms"), HOUR_MS))
    off = F.col("value") - F.col("mean")
    summed = running_totals(centred, DEVICE, "span", order, {"k": F.lit(1), "cusum": off})
    # Both totals as they were before this reading, where a new level would begin.
    before = summed.withColumns({"k": F.col("k") - 1, "cusum": F.col("cusum") - off}).where("k > 0")
    furthest = before.groupBy(*DEVICE, "n", "mean", "deviation").agg(
        F.max_by(F.struct("k", "cusum", "event_time"), F.struct(F.abs("cusum"), -F.col("k"))).alias("at")
    )
    return (
        furthest.withColumn("score", F.abs("at.cusum") / (F.col("deviation") * F.sqrt("n")))
        .where(F.col("score") > threshold)
        .select(
            *DEVICE,
            F.col("at.event_time").alias("shifted_at"),
            (F.col("mean") + F.col("at.cusum") / F.col("at.k")).alias("mean_before"),
            (F.col("mean") - F.col("at.cusum") / (F.col("n") - F.col("at.k"))).alias("mean_after"),
            "score",
            F.col("n").alias("observation_count"),
        )
    )


def usual_ranges(readings: DataFrame) -> DataFrame:
    """``usual_min, usual_max`` of every device and sensor type: its quartiles and 1.5 times their distance.

    The quartiles are exact.  Equal values are counted first, then whole units of value, so
    only the units that hold a quartile are looked at value by value.
    """
    counts = readings.groupBy(*DEVICE, "value").agg(F.count(F.lit(1)).alias("copies"))
    units = counts.groupBy(*DEVICE, F.floor("value").alias("unit")).agg(F.sum("copies").alias("copies"))
    over_units = Window.partitionBy(*DEVICE).orderBy("unit")
    total = F.sum("copies").over(Window.partitionBy(*DEVICE))
    placed = units.select(
        *DEVICE, "unit", F.col("copies").alias("in_unit"),
        (F.sum("copies").over(over_units) - F.col("copies")).alias("below"),
        F.ceil(total / 4).alias("first"),
        F.ceil(total * 3 / 4).alias("third"),
    )

    def holds(position: str):
        return (F.col(position) > F.col("below")) & (F.col(position) <= F.col("below") + F.col("in_unit"))

    up_to = F.col("below") + F.sum("copies").over(Window.partitionBy(*DEVICE, "unit").orderBy("value"))
    reached = (
        counts.withColumn("unit", F.floor("value"))
        .join(placed.where(holds("first") | holds("third")), [*DEVICE, "unit"])
        .withColumn("up_to", up_to)
    )

    def value_at(position: str):
        found = (F.col(position) <= F.col("up_to")) & (F.col(position) > F.col("up_to") - F.col("copies"))
        return F.max(F.when(found, F.col("value"))).alias(position)

    reach = 1.5 * (F.col("third") - F.col("first"))
    return reached.groupBy(*DEVICE).agg(value_at("first"), value_at("third")).select(
        *DEVICE,
        F.round(F.col("first") - reach, 6).alias("usual_min"),
        F.round(F.col("third") + reach, 6).alias("usual_max"),
    )


def device_baselines(curated: DataFrame) -> DataFrame:
    """Readings outside the usual range of their own device, whatever the limits of the sensor type."""
    readings = reliable_checkpoint(
        curated.select("topic", "partition", "offset", *DEVICE, "event_time", "value", "is_anomaly")
    )
    ranges = reliable_checkpoint(usual_ranges(readings))
    rounded = F.round("value", 6)
    return join_by_size(readings, ranges, DEVICE).where(
        (rounded < F.col("usual_min")) | (rounded > F.col("usual_max"))
    ).select(*readings.columns, "usual_min", "usual_max")
