"""Distributed consecutive numbering against a brute-force numbering."""

from collections import defaultdict

from sensorlake.operators.numbering import consecutive_positions


def test_positions_are_consecutive_in_order_with_a_hot_group(spark):
    # One group holds most rows, as a busy log partition would.
    rows = [(0 if i % 10 else 1 + i % 3, (i * 7919) % 5003, f"v{i}") for i in range(5000)]
    df = spark.createDataFrame(rows, "g int, ordering int, payload string").repartition(13)
    got = consecutive_positions(df, ["g"], ["ordering", "payload"], "pos").collect()
    expected = {}
    groups = defaultdict(list)
    for g, o, p in rows:
        groups[g].append((o, p))
    for g, items in groups.items():
        for pos, item in enumerate(sorted(items)):
            expected[(g, *item)] = pos
    assert len(got) == len(rows)
    assert {(r["g"], r["ordering"], r["payload"]): r["pos"] for r in got} == expected


def test_identical_rows_get_distinct_positions(spark):
    df = spark.createDataFrame([(1, 5)] * 7 + [(2, 1)], "g int, o int")
    got = sorted(r["pos"] for r in consecutive_positions(df, ["g"], ["o"], "pos").where("g = 1").collect())
    assert got == list(range(7))
