from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.llm.mixing import inclusion, mix_sources, mixed_documents
from tests.llm.samples import CLASHING, ODD, documents, prose


def plain_targets(sizes):
    """Share by weight, then share again what full sources leave, until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while True:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        if not full:
            return {**target, **share}
        target |= {s: 3.0 * sizes[s] for s in full}
        free -= full
        left -= sum(target[s] for s in full)


@pytest.fixture(scope="module")
def rows(spark):
    return documents(spark, [*ODD, *(prose(i, i % 90 * (8 if i % 5 == 1 else 1)) for i in range(600))], **CLASHING)


def test_targets_and_taken_words(rows):
    found = mix_sources(rows).collect()
    assert len(found) == rows.count()
    source = {r.doc_id: r.source for r in rows.collect()}
    sizes, taken, target = {}, {}, {}
    for row in found:
        name = source[row.doc_id]
        sizes[name] = sizes.get(name, 0) + row["size"]
        taken[name] = taken.get(name, 0) + row.taken
        target[name] = row.target
        assert 0 <= row.taken <= 3 * row["size"]
    assert target == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert sorted(mix_sources(rows.repartition(7)).collect()) == sorted(found)


def test_mixed_texts_hold_the_taken_words(rows):
    taken = {r.doc_id: r.taken for r in mix_sources(rows).collect() if r.taken}
    mixed = mixed_documents(rows)
    assert mixed.columns == rows.columns
    words = {}
    for row in mixed.collect():
        words[row.doc_id] = words.get(row.doc_id, 0) + len(row.text.encode().split())
    assert words == taken


def test_whole_documents_land_nearest_to_the_targets(rows):
    mix = {r.doc_id: r for r in mix_sources(rows).collect()}
    original = {r.doc_id: r for r in rows.collect()}
    copies = Counter()
    for row in mixed_documents(rows, whole=True).collect():
        assert row.text == original[row.doc_id].text
        copies[row.doc_id] += 1
    cut = [r for r in mix.values() if r["size"] and r.taken % r["size"]]
    assert cut
    for row in mix.values():
        assert abs(copies[row.doc_id] * row["size"] - row.taken) <= row["size"] / 2


def test_sources_without_words_and_no_documents(spark):
    rows = documents(spark, [None, "", " "])
    assert [(r["size"], r.target, r.taken) for r in mix_sources(rows).collect()] == [(0, 0.0, 0)] * 3
    assert mix_sources(rows.where("false")).count() == mixed_documents(rows).count() == 0


def test_documents_are_included_with_their_probabilities(spark):
    """400 sources with the same documents, due half of their words or one and a half times as many."""
    sizes = [5, 50, 500, 1500]
    texts = [(n, " ".join(["word"] * size), f"s{n // 40:03d}") for n in range(16_000) for size in [sizes[n % 4]]]
    rows = spark.createDataFrame(texts, "doc_id long, text string, source string")
    taken = {size: 0.0 for size in sizes}
    for row in mix_sources(rows, weights=(1, 3)).collect():
        taken[row["size"]] += (row.taken / row["size"]) % 1 or float(row.taken / row["size"] == (2 if row.target > row.source_size else 1))
    length = {size: size / (size + 500) for size in sizes}
    mean = sum(size * length[size] for size in sizes) / sum(sizes)
    for size in sizes:
        assert taken[size] / 4000 == pytest.approx(0.5 + 0.25 * (mean - length[size]), abs=0.03)
    assert taken[5] > 1.2 * taken[1500]


def test_shares_next_to_the_ends_have_odds(spark):
    shares = spark.createDataFrame([(1e-16,), (1e-9,), (1 - 1e-9,), (1 - 1e-16,)], "share double")
    found = shares.select(inclusion(F.col("share"), F.lit(0.01), F.lit(0.99)).alias("p"), inclusion(F.col("share"), F.lit(0.99), F.lit(0.01)).alias("q"))
    assert all(0 < p < 1 and 0 < q < 1 for p, q in found.collect())
