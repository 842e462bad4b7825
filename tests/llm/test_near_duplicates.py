import random
import re

import numpy as np
import pytest

import sensorlake.llm.near_duplicates as module
from sensorlake.llm.components import connected_components
from sensorlake.llm.near_duplicates import _WordHashes, drop_near_duplicates, near_duplicates, shingles, signatures
from tests.llm.samples import CLASHING, ODD, documents, prose


def plain_shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def edited(text, edits, seed):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Odd texts, chains of edits, a group of near copies, and texts that share half their words."""
    base, rows = prose(7, 200), list(ODD)
    chain = base
    for i in range(12):
        chain = edited(chain, 4, i)
        rows.append(chain)
    hub = prose(8, 300)
    rows += [edited(hub, i % 14, 100 + i) for i in range(80)]
    shared = prose(9, 150)
    rows += [f"{shared} {prose(50 + i, 60)}" for i in range(25)]
    return rows + [hub.upper(), hub.replace(" ", "\n\t")]


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, texts, size, percent):
    sets = [plain_shingles(t, size) for t in texts]
    label = list(range(len(texts)))

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                label[y] = x
    found = near_duplicates(documents(spark, texts, **CLASHING).repartition(3), words=size, percent=percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == [
        (i, len(s), find(i), find(i) == i) for i, s in enumerate(sets)
    ]


def test_small_blocks_give_the_same_groups(spark, texts, monkeypatch):
    rows = documents(spark, texts)
    whole = sorted(near_duplicates(rows, words=3, percent=85).collect())
    monkeypatch.setattr(module, "BLOCK", 8)
    assert sorted(near_duplicates(rows, words=3, percent=85).collect()) == whole


def test_every_two_unconnected_members_of_a_large_group_meet_once(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 8)
    members = spark.range(100).selectExpr("1L AS grp", "id")
    component = spark.range(40).selectExpr("id", "0L AS component_id")
    dealt = module.deal_unconnected(members, component, spark.range(100), 2).collect()
    cells = {}
    for r in dealt:
        cells.setdefault((r.low, r.high), []).append((r.own, r.id, r.c))
    met = [
        (a[1], b[1])
        for (low, high), rows in cells.items()
        for i, a in enumerate(rows)
        for b in rows[i + 1 :]
        if a[2] != b[2] and (low == high or a[0] != b[0])
    ]
    assert sorted(met) == [(a, b) for a in range(100) for b in range(a + 1, 100) if b >= 40]
    assert max(map(len, cells.values())) <= 40  # two blocks of about 8


def test_signatures_estimate_similarity():
    hashes = _WordHashes()
    a, b = (shingles(t, 3, hashes) for t in (prose(1, 900), prose(1, 900)[:3000] + prose(2, 300)))
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    low = signatures([a, b, a[:1], a[:0]])
    assert abs((low[0] == low[1]).mean() - true) < 0.1
    assert len(np.unique(low[2] >> 24)) == module.SLOTS


def test_one_document_of_each_group_stays(spark, texts):
    rows = documents(spark, texts, **CLASHING)
    kept = drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in near_duplicates(rows).collect() if r.kept}
    assert kept.where("doc_id < 10").count() == 9  # "one two" is there in two spellings


def test_components_of_long_chains_and_repeats(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 5), (9, 3), (3, 9), (3, 12)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 3: 3, 9: 3, 12: 3}


def test_no_documents(spark):
    assert near_duplicates(documents(spark, ["x"]).where("false")).count() == 0
