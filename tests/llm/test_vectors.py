import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm.vector_duplicates import CAPS, LEAST_CAPS, caps_of, codebooks, near_duplicate_vectors
from sensorlake.llm.vector_search import approximate, score_bounds, top_k

SCHEMA = "vec_id long, embedding array<double>, label int, score double, grp long, n long, block int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, None, 0.0, 1, 2, 3) for i, v in enumerate(vectors)], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Random directions, two groups of close ones with copies, and vectors that take no part."""
    rng = np.random.default_rng(3)
    rows = [list(map(float, x)) for x in rng.standard_normal((300, 16)) * 0.3]
    for size, noise in ((60, 0.04), (30, 0.055)):
        centre = rng.standard_normal(16)
        rows += [list(map(float, centre + rng.standard_normal(16) * noise * np.linalg.norm(centre) / 1.5)) for _ in range(size)]
    rows += [rows[5], [3 * x for x in rows[5]], None, [], [0.0] * 16, [1.0] * 15 + [None], [math.nan] + [1.0] * 15, [math.inf] * 16, [1.0, 2.0], [1.0, 2.0]]
    return rows


def usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def test_top_k_equals_a_full_scan(spark, vectors):
    data = table(spark, vectors)
    found = {}
    for row in top_k(data, data.where("vec_id % 20 = 0"), k=7).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = (row.vec_id, row.score)
    whole = {i: [math.floor(64 * x) for x in v] for i, v in enumerate(vectors) if usable(v)}
    for q in range(0, len(vectors), 20):
        if q not in whole:
            assert q not in found
            continue
        scores = [(-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        assert found.get(q, {}) == {r: (i, -s) for r, (s, i) in enumerate(sorted(scores)[:7], 1)}


def test_top_k_of_huge_components_and_ties(spark):
    data = table(spark, [[1e9, 1.0], [1e9, 2.0], [1e9, 2.0], [-1e9, 0.0]])
    rows = top_k(data, data.where("vec_id = 0"), k=2).collect()
    first = int(64e9) ** 2 + 64 * 128
    assert sorted((r["rank"], r.vec_id, r.score) for r in rows) == [(1, 1, min(first, 2**63 - 1)), (2, 2, min(first, 2**63 - 1))]


def test_bounds_hold_every_score():
    rng = np.random.default_rng(5)
    vectors = np.floor(64 * rng.standard_normal((500, 24)) * np.r_[[1e7], np.ones(23)])
    queries = np.floor(64 * rng.standard_normal((40, 24)))
    low, high = score_bounds(queries, *approximate(vectors))
    scores = queries @ vectors.T
    assert (low <= scores).all() and (scores <= high).all()


def test_top_k_over_many_parts_and_groups(spark, monkeypatch):
    import sensorlake.llm.vector_search as module

    monkeypatch.setattr(module, "SCANNED", 100)
    monkeypatch.setattr(module, "QUERY_BYTES", 2000)
    vectors = np.random.default_rng(6).integers(-3, 4, (900, 6)).astype(float)
    data = table(spark, vectors.tolist())
    found = {}
    for row in top_k(data, data.where("vec_id % 20 = 0"), k=5, scale=1).collect():
        found.setdefault(row.query_id, []).append((row["rank"], -row.score, row.vec_id))
    for q in range(0, 900, 20):
        scores = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert sorted(found[q]) == [(r, *s) for r, s in enumerate(scores, 1)]


def test_top_k_of_shared_ids(spark):
    data = spark.createDataFrame([(1, [1.0]), (1, [2.0]), (2, [3.0]), (2, [3.0]), (4, [1e308])], "vec_id long, embedding array<double>")
    rows = top_k(data, data.where("vec_id = 1"), k=3, scale=1).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in rows) == [(1, 4, 2**63 - 1), (2, 2, 3), (3, 2, 3)]


def test_vector_groups_equal_brute_force(spark, vectors):
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors) if usable(v) and any(v or [])}
    near = {i: {j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.95} for i in unit}
    rows = near_duplicate_vectors(table(spark, vectors)).collect()
    assert sorted(r.vec_id for r in rows) == list(range(len(vectors)))
    for row in rows:
        seen, todo = {row.vec_id}, [row.vec_id]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        assert (row.n_links, row.component_id, row.kept) == (len(near.get(row.vec_id, ())), min(seen), min(seen) == row.vec_id)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    import sensorlake.llm.vector_duplicates as module

    monkeypatch.setattr(module, "BLOCK", 20)
    data = spark.range(150).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.lit(2.0), F.col("id") / 1000).alias("embedding"))
    rows = near_duplicate_vectors(data).collect()
    assert {(r.n_links, r.component_id) for r in rows} == {(149, 0)}


def test_no_vectors(spark):
    empty = table(spark, [[1.0]]).where("false")
    assert top_k(empty, empty).count() == near_duplicate_vectors(empty).count() == 0


@pytest.mark.parametrize("codewords", [8, 64, 4000])
def test_all_caps_are_found(codewords):
    units = np.random.default_rng(8).standard_normal((12, 20))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    rotation, first, second = codebooks(20, codewords)
    height = NormalDist().inv_cdf(1 - min(0.5, CAPS / codewords**2))
    for unit, caps in zip(units, caps_of(units, codewords), strict=True):
        turned = unit @ rotation
        scores = ((turned[:10] @ first)[:, None] + turned[10:] @ second).ravel()
        limit = min(height, np.partition(scores, -min(LEAST_CAPS, codewords))[-min(LEAST_CAPS, codewords)])
        assert abs(len(caps) - (scores >= limit).sum()) <= 1 and (scores[caps] >= limit - 1e-9).all()


def test_copies_count_as_links_without_being_compared(spark):
    one = [0.5, -1.0, 2.0, 0.25]
    near, other = [0.5, -1.0, 2.0, 0.3], [-1.0, 0.0, 0.0, 0.0]
    copies = spark.range(5, 100_005).select(F.col("id").alias("vec_id"), F.array(*map(F.lit, one)).alias("embedding"))
    few = spark.createDataFrame([(3, near), (3, near), (4, other), (2, None), (2, [0.0] * 4)], "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(copies.union(few)).groupBy("n_links", "component_id", "kept").count().collect()
    assert {tuple(r) for r in found} == {(100_001, 3, False, 100_000), (100_001, 3, True, 2), (0, 4, True, 1), (0, 2, True, 2)}
