"""Exact top-k search by inner product over a vector-approximation file.

Every vector is approximated by one byte per dimension.  Queries scan these cells alone,
which bound each score from below and above.  A query's k-th highest lower bound, over
the whole table, tells which vectors can still be among its k best; only those are read
exactly, so the result equals a full scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.batches import bounded_batches, slices
from sensorlake.llm.vectors import usable

# Vectors that share their cells' borders: an outlier coarsens the cells of so many only.
SHARED_CELLS = 1024
CELLS = "dims int, ids array<long>, cells binary, low array<double>, width array<double>"
BOUNDS = "query_id long, vec_id long, low double, high double"
SCORES = "query_id long, vec_id long, score long"
# A task scans about so many vectors for queries of about so many bytes, whatever the table's size.
SCANNED, QUERY_BYTES = 65_536, 16 * 1024 * 1024
# Queries compared at once within a task.
STEP = 64
# Doubles hold integers exactly up to here.
EXACT = 2.0**53
# Components are held to this range; scores reach the end of a 64-bit integer long before.
LARGEST = 1e300


def approximate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell numbers, and each dimension's lowest value and cell width."""
    low = vectors.min(axis=0)
    width = vectors.max(axis=0) / 255 - low / 255
    cells = np.rint((vectors - low) / np.where(width > 0, width, 1)).clip(0, 255).astype(np.uint8)
    return cells, low, width


def score_bounds(queries: np.ndarray, cells: np.ndarray, low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every query and vector, a value that its inner product is not below, and one it is not above."""
    steps, reach = queries * width, np.abs(queries) @ (np.abs(low) + 255 * width)
    precision = np.float32 if reach.max(initial=0) < 1e30 else np.float64
    middle = steps.astype(precision) @ cells.astype(precision).T + (queries @ low)[:, None]
    # A value is half a cell from its cell's centre at most; the rest covers rounding.
    off = np.abs(steps).sum(axis=1) / 2 + (len(low) + 8) * 2 * np.finfo(precision).eps * reach
    lower, upper = middle - off[:, None], middle + off[:, None]
    return np.where(np.isfinite(lower), lower, -np.inf), np.where(np.isfinite(upper), upper, np.inf)


def exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products row by row; beyond the range of a 64-bit integer they stay at its end."""
    safe = np.abs(queries).max(axis=1, initial=0) * np.abs(vectors).max(axis=1, initial=0) * max(queries.shape[1], 1) < EXACT
    scores = np.zeros(len(queries), np.int64)
    scores[safe] = np.einsum("ij,ij->i", queries[safe], vectors[safe]).astype(np.int64)
    for i in np.flatnonzero(~safe):
        total = sum(int(a) * int(b) for a, b in zip(queries[i], vectors[i], strict=True))
        scores[i] = min(max(total, -(2**63)), 2**63 - 1)
    return scores


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _by_dims(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows in batches of at most ``rows`` vectors of equal length."""
    for batch in slices(batches, rows):
        lengths = batch.column("dims").to_numpy()
        for dims in np.unique(lengths):
            yield int(dims), batch.filter(pa.array(lengths == dims))


def approximation_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of ``vec_id, dims, v``, one row for all vectors that share their borders."""
    for dims, batch in _by_dims(batches, SHARED_CELLS):
        cells, low, width = approximate(_matrix(batch.column("v"), dims))
        row = {"dims": dims, "ids": batch.column("vec_id").to_pylist(), "cells": cells.tobytes(), "low": low.tolist(), "width": width.tolist()}
        types = [pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], names=list(row))


def scan(k: int, queries: pa.Table, blocks: pa.Table) -> pa.Table:
    """The vectors of ``blocks`` that may be among a query's ``k`` best of these blocks, with their bounds."""
    found: list[list[np.ndarray]] = [[np.empty(0, t)] for t in (np.int64, np.int64, np.float64, np.float64)]
    if queries.num_rows and blocks.num_rows:
        rows, ids = blocks.to_pylist(), np.concatenate(blocks.column("ids").combine_chunks().to_numpy(zero_copy_only=False))
        dims, query_ids = rows[0]["dims"], queries.column("query_id").to_numpy()
        asked = _matrix(queries.column("q"), dims)
        grids = [(np.frombuffer(r["cells"], np.uint8).reshape(-1, dims), np.array(r["low"]), np.array(r["width"])) for r in rows]
        for start in range(0, len(asked), STEP):
            some = query_ids[start : start + STEP]
            bounds = [score_bounds(asked[start : start + STEP], *grid) for grid in grids]
            low, high = (np.concatenate(side, axis=1) for side in zip(*bounds, strict=True))
            own = some[:, None] == ids
            low[own] = -np.inf
            sure = len(ids) - min(k, len(ids))
            at, which = np.nonzero((high >= np.partition(low, sure, axis=1)[:, sure, None]) & ~own)
            for column, values in zip(found, (some[at], ids[which], low[at, which], high[at, which]), strict=True):
                column.append(values)
    return pa.table({n: np.concatenate(c) for n, c in zip(("query_id", "vec_id", "low", "high"), found, strict=True)})


def read_exactly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores of pairs ``query_id, vec_id, dims, q, v``."""
    for dims, batch in _by_dims(batches, 4096):
        scores = exact_scores(_matrix(batch.column("q"), dims), _matrix(batch.column("v"), dims))
        yield pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("vec_id"), pa.array(scores)], names=["query_id", "vec_id", "score"])


def top_k(embeddings: DataFrame, queries: DataFrame, *, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` highest inner products of every query with all ``embeddings``.

    Both tables have ``vec_id, embedding``; each component x counts as ``floor(scale * x)``.
    Returns ``query_id, rank, vec_id, score``, ranks from 1, ties to the smaller ``vec_id``,
    never the query itself, and fewer ranks where there are fewer vectors.  Vectors that are
    null or empty or hold a null or a non-finite component take no part, and vectors of different
    length are not compared.  No queries or no vectors give no rows.  Of queries that share
    an id the least vector asks; vectors that share one are ranked row by row.
    """

    def whole_number(x: Column) -> Column:
        scaled = F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))
        # Doubles beyond that are whole already, and too large for the result of floor.
        return F.when(F.abs(scaled) < EXACT, F.floor(scaled).cast("double")).otherwise(scaled)

    def whole(table: DataFrame) -> DataFrame:
        return table.where(usable("embedding") & (F.size("embedding") > 0)).select(
            "vec_id", F.transform("embedding", whole_number).alias("v"), F.size("embedding").alias("dims")
        )

    every = whole(embeddings)
    asked = whole(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.min(F.struct("v", "dims")).alias("m"))
    asked = asked.select("query_id", F.col("m.v").alias("q"), F.col("m.dims").alias("dims"))
    size = every.agg(F.count("*").alias("rows")).first().rows
    asking = asked.agg(F.coalesce(F.sum(F.col("dims") * F.lit(8)), F.lit(0)).alias("bytes")).first().bytes
    # Every group of queries meets every part of the cells once, in a task of its own.
    parts = max(-(-size // SCANNED), 2 * embeddings.sparkSession.sparkContext.defaultParallelism)
    groups = -(-asking // QUERY_BYTES) or 1
    keys = ["dims", "part", "group"]

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    cells = bounded_batches(every).mapInArrow(approximation_file, CELLS)
    cells = cells.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")).withColumn("group", each(groups))
    asks = asked.withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int")).withColumn("part", each(parts))
    tasks = 2 * parts * groups
    bounds = (
        asks.repartition(tasks, *keys)
        .groupBy(*keys)
        .cogroup(cells.repartition(tasks, *keys).groupBy(*keys))
        .applyInArrow(lambda a, b: scan(k, a, b), BOUNDS)
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("low")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    near = bounds.withColumn("sure", F.nth_value("low", k).over(best_first)).where("sure is null or high >= sure")
    pairs = near.select("query_id", "vec_id").distinct().join(every, "vec_id").join(asked, ["query_id", "dims"])
    scored = bounded_batches(pairs.select("query_id", "vec_id", "dims", "q", "v")).mapInArrow(read_exactly, SCORES)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
