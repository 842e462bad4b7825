"""Near-duplicate vectors through spherical-cap filters.

A filter is a direction made of one random codeword for each half of the rotated
vector, and takes every vector in the cap around it.  Because the directions form a
product, the caps a vector lies in are found from its best codewords alone, without
trying all directions.  Close vectors share caps, so joining on them finds the pairs to
verify; vectors further apart almost never meet.  Equal vectors are compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.batches import bounded_batches, group_ends, roots, whole_groups
from sensorlake.llm.components import connected_components
from sensorlake.llm.vectors import usable
from sensorlake.session import reliable_checkpoint

# Caps per vector: on average, and at least.  Directions per vector in the table.
CAPS, LEAST_CAPS, DIRECTIONS = 32, 16, 16
# Members of a group that one task compares with one another.
BLOCK = 1024
# Groups below this size are compared by shifting rows instead of by matrix products.
SMALL_GROUP = 24
# Rows of a table that may be broadcast; each is two longs.
BROADCAST_ROWS = 1_000_000
# At most so many vectors can each be more than this part of all rows.
COMMON = 1000


@cache
def codebooks(dimensions: int, codewords: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A rotation and the codewords of both halves, the same on every worker."""
    random = np.random.default_rng(20_011)
    rotation = np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
    half = dimensions // 2
    return rotation, random.standard_normal((half, codewords)), random.standard_normal((dimensions - half, codewords))


def caps_of(units: np.ndarray, codewords: int) -> list[np.ndarray]:
    """The filter numbers of each unit vector: all caps it lies in, and its nearest ones if these are few."""
    rotation, first, second = codebooks(units.shape[1], codewords)
    height = NormalDist().inv_cdf(1 - min(0.5, CAPS / codewords**2))
    turned = units @ rotation
    least = min(LEAST_CAPS, codewords)
    found = []
    for a, b in zip(turned[:, : len(first)] @ first, turned[:, len(first) :] @ second, strict=True):
        # The nearest directions combine the best codewords of both halves.
        best = (np.partition(a, -least)[-least:, None] + np.partition(b, -least)[-least:]).ravel()
        limit = min(height, np.partition(best, -least)[-least])
        # A codeword matters if the best one of the other half can lift it over the limit.
        i, j = np.flatnonzero(a + b.max() >= limit), np.flatnonzero(b + a.max() >= limit)
        at, to = np.nonzero(a[i, None] + b[j] >= limit)
        found.append(i[at] * codewords + j[to])
    return found


def close_pairs(groups: np.ndarray, blocks: np.ndarray, units: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of one group whose cosine reaches the threshold.

    ``groups`` is sorted.  ``blocks`` has each row's own block and the two that its
    group compares; rows of one block are compared only where both are the same.
    """
    own, low, high = blocks.T
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for shift in range(1, SMALL_GROUP):
        at = np.flatnonzero(small[:-shift] & (groups[:-shift] == groups[shift:]))
        if not len(at):
            break
        at = at[np.einsum("ij,ij->i", units[at], units[at + shift]) >= cosine]
        found.append((at, at + shift))
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        rows = units[start : start + size]
        a, b = np.nonzero(np.triu(rows @ rows.T >= cosine, 1))
        found.append((a + start, b + start))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    compared = (low[a] == high[a]) | (own[a] != own[b])
    return a[compared], b[compared]


def compare_groups(members: DataFrame, cosine: float) -> DataFrame:
    """Compare the members (``grp, node, copies, v``, unit vectors) of each group with one another.

    Returns ``node, links, root``: how many copies of close vectors a task found for a vector,
    and one vector it is connected to.  A group of any size is split into blocks, and every two
    blocks meet in one task.
    """
    large = reliable_checkpoint(
        members.groupBy("grp").count().where(F.col("count") > BLOCK).select("grp", F.ceil(F.col("count") / BLOCK).alias("n"))
    )
    if large.count() <= BROADCAST_ROWS:
        large = F.broadcast(large)
    own = F.pmod(F.xxhash64("node"), F.coalesce("n", F.lit(1)))
    dealt = (
        members.join(large, "grp", "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("n", F.lit(1)) - 1)))
        .select("grp", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "copies", "v")
        .repartition("grp", "low", "high")
        .sortWithinPartitions("grp", "low", "high", "node")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ("grp", "low", "high")):
            ends = group_ends(table, ("grp", "low", "high"))
            groups = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends]))
            ids, values = table.column("node").to_numpy(), table.column("v").combine_chunks()
            width = np.diff(values.offsets.to_numpy())
            units = np.zeros((len(ids), width.max()))
            units[np.arange(width.max()) < width[:, None]] = values.flatten().to_numpy()
            blocks = np.stack([table.column(name).to_numpy() for name in ("own", "low", "high")], axis=1)
            a, b = close_pairs(groups, blocks, units, cosine)
            root = roots(len(ids), a, b)
            copies = table.column("copies").to_numpy()
            links = np.bincount(np.r_[a, b], weights=np.r_[copies[b], copies[a]], minlength=len(ids)).astype(np.int64)
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(links[some]), pa.array(ids[root[some]])], names=["node", "links", "root"]
            )

    return bounded_batches(dealt).mapInArrow(compare, "node long, links long, root long")


def near_duplicate_vectors(embeddings: DataFrame, *, cosine: float = 0.95) -> DataFrame:
    """Link all vectors of ``embeddings`` (``vec_id, embedding``) whose cosine reaches ``cosine``.

    Returns one row per input row: ``vec_id``, the number of other vectors linked to it,
    the smallest ``vec_id`` its links reach, and whether that is itself.  Cosines are taken
    in double precision.  Vectors that are null, empty or zero, or that hold a null or a
    non-finite component, link with nothing; nor do vectors of different length.  Rows that
    repeat an id count as vectors of their own.  Caps find the groups; links are then counted
    between all members of a group.
    """
    v = F.transform("embedding", lambda x: x.cast("double"))
    linkable = usable("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", F.when(linkable, v).alias("v"))
    rows = rows.select("vec_id", "v", F.xxhash64("v").alias("h1"), F.xxhash64("v", F.lit(1)).alias("h2"))
    equal = rows.where("v is not null").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v")
    )
    vectors = reliable_checkpoint(equal.withColumn("node", F.monotonically_increasing_id()))
    codewords = max(64, ceil(sqrt(DIRECTIONS * vectors.count())))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                values = batch.column("v")
                widths, offsets = np.diff(values.offsets.to_numpy()), values.offsets.to_numpy()
                flat = values.values.to_numpy()
                caps: list = [None] * batch.num_rows
                scaled: list = [None] * batch.num_rows
                for width in np.unique(widths):
                    rows = np.flatnonzero(widths == width)
                    units = np.stack([flat[offsets[r] : offsets[r] + width] for r in rows])
                    # Scaling by the largest component first keeps very large and small vectors in range.
                    units /= np.abs(units).max(axis=1, keepdims=True)
                    units /= np.linalg.norm(units, axis=1, keepdims=True)
                    for row, unit, found in zip(rows, units, caps_of(units, codewords), strict=True):
                        # Vectors of different length get different caps.
                        caps[row], scaled[row] = found * 65_536 + width % 65_536, unit
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), batch.column("copies"), pa.array(scaled), pa.array(caps)],
                    names=["node", "copies", "v", "caps"],
                )

    decoded = reliable_checkpoint(
        bounded_batches(vectors.select("node", "copies", "v")).mapInArrow(decode, "node long, copies long, v array<double>, caps array<long>")
    )
    by_cap = decoded.select(F.explode("caps").alias("grp"), "node", "copies", "v")
    links = compare_groups(by_cap, cosine).select(F.col("node").alias("a"), F.col("root").alias("b"))
    components = reliable_checkpoint(connected_components(links)).select(F.col("id").alias("node"), F.col("component_id").alias("grp"))
    counted = compare_groups(decoded.join(components, "node").select("grp", "node", "copies", "v"), cosine)
    placed = (
        vectors.select("h1", "h2", "node", "least", "copies")
        .join(components, "node", "left")
        .join(counted.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("grp", F.coalesce("grp", "node"))
    )
    smallest = placed.groupBy("grp").agg(F.min("least").alias("component_id"))
    found = reliable_checkpoint(
        placed.join(smallest, "grp").select(
            "h1", "h2", "copies", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        )
    )
    # Few vectors can each make up a large share of all rows; these are looked up in every task.
    common = F.col("copies") > rows.count() / COMMON
    linked, frequent = rows.where("v is not null").drop("v"), F.broadcast(found.where(common))
    seldom = linked.join(frequent, ["h1", "h2"], "left_anti").join(found.where(~common), ["h1", "h2"])
    result = linked.join(frequent, ["h1", "h2"]).unionByName(seldom).select("vec_id", "n_links", "component_id")
    alone = rows.where("v is null").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return result.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
