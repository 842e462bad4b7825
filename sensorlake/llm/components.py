"""Connected components of a link table, wholly as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links`` (``a, b`` longs, either order).

    ``component_id`` is the smallest id that can be reached.  Each pass points every
    node's larger neighbours, then its smaller ones, at the smallest node it knows, until
    only stars around the smallest ids are left; the passes grow with the logarithm of
    the longest chain.  Each pass ends in a reliable checkpoint.  Self-links and repeated
    links do no harm; an empty table gives no rows.
    """
    # An edge points from the larger id u to the smaller id v.
    edges = reliable_checkpoint(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    )
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = edges.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u")
        stars = large.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        root = stars.groupBy("u").agg(F.min("v").alias("m"))
        small = stars.join(root, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        edges = reliable_checkpoint(small.union(root.select("u", F.col("m").alias("v"))).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
        edges.select("v", "v").distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """A row count and checksum that stay the same only when a pass changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
