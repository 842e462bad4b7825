"""Batch sinks: partitioned Parquet zones and CSV result folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` instrumented to count its rows while an action (such as a write) runs."""
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def write_partitioned(
    df: DataFrame, path: str, partition_columns: Sequence[str], *, mode: str = "overwrite"
) -> int:
    """Write Snappy Parquet partitioned by ``partition_columns``.

    A ``rebalance`` on the partition columns lets adaptive execution cluster
    each folder's rows into few tasks, coalescing small folders and splitting
    a hot folder (one busy sensor type or hour) into several files of the
    advisory size, so neither tiny files nor one oversized task appear.
    ``overwrite`` replaces the folder's contents.  Returns the rows written,
    counted during the write itself.
    """
    # Counting behind the shuffle counts no row twice when a lost map task runs again.
    observed, observation = counted(df.hint("rebalance", *partition_columns), "written")
    (
        observed.write.mode(mode)
        .option("compression", "snappy")
        .partitionBy(*partition_columns)
        .parquet(path)
    )
    return int(observation.get["rows"])


def write_csv(df: DataFrame, folder: str, *, single_file: bool = True) -> int:
    """Replace ``folder`` with the result as CSV with a header row; returns the data rows written.

    Reports are small aggregates, so by default they are written as one part
    file; pass ``single_file=False`` for large results.
    """
    observed, observation = counted(df, "csv")
    out = observed.coalesce(1) if single_file else observed
    out.write.mode("overwrite").option("header", True).csv(folder)
    return int(observation.get["rows"])
