"""Consecutive numbering within groups, without sending a group to one task.

Publishing to a log must give each partition's new messages the offsets that
follow its current end, one after another.  A window ``row_number()`` over the
log partition would put every new message of a busy partition into a single
task.  Instead rows are range-partitioned on (group, order) so a busy group is
split across many tasks, each task numbers its own sorted rows, and a small
table of per-task counts turns those local numbers into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import reliable_checkpoint

# A table of per-task group counts larger than this is joined with a shuffle.
BROADCAST_LIMIT = 200_000
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def consecutive_positions(
    df: DataFrame,
    group_columns: Sequence[str],
    order_columns: Sequence[str],
    name: str = "position",
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group, in ``order_columns`` order.

    Rows that tie on all ordering columns are interchangeable only if they are
    identical; include a unique column in ``order_columns`` otherwise.
    """
    spark = df.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in [*group_columns, *order_columns]]
    ranged = df.repartitionByRange(width, *keys).sortWithinPartitions(*keys)
    # Ranges are sampled anew in each run, so the numbered rows are kept and read twice.
    numbered = reliable_checkpoint(
        ranged.select(
            "*",
            F.shiftright(F.monotonically_increasing_id(), _LOCAL_BITS).alias("_task"),
            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
        )
    )
    counts = numbered.groupBy("_task", *group_columns).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_local").alias("_first_local")
    )
    before = Window.partitionBy(*group_columns).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = counts.select(
        "_task",
        *group_columns,
        "_first_local",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
    )
    small = starts.limit(BROADCAST_LIMIT + 1).count() <= BROADCAST_LIMIT
    joined = numbered.join(F.broadcast(starts) if small else starts, ["_task", *group_columns])
    return joined.withColumn(
        name, (F.col("_start") + F.col("_local") - F.col("_first_local")).cast("long")
    ).drop("_task", "_local", "_first_local", "_start")
