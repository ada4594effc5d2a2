from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from viewtide.llm.mixing import mix, mix_documents, sainte_lague


def test_sainte_lague_by_hand(spark):
    votes = {"a": 53000.0, "b": 24000.0, "c": 23000.0, "d": 0.0, "e": 310.0}
    for seats in (0, 1, 2, 7, 50, 1001):
        rows = [("g", p, v, seats) for p, v in votes.items()] + [("h", "x", 5.0, 3), ("h", "y", 5.0, 3)]
        got = sainte_lague(spark.createDataFrame(rows, "g string, p string, v double, s long"), ["g"], "v", "s", ["p"])
        found = {(r.g, r.p): r.quota for r in got.collect()}
        quotients = sorted(((-v / (2 * k + 1), p, k) for p, v in votes.items() for k in range(seats)))[:seats]
        expected = defaultdict(int)
        for _, p, _ in quotients:
            expected[p] += 1
        assert {p: found["g", p] for p in votes} == {p: expected[p] for p in votes}
        assert (found["h", "x"], found["h", "y"]) == (2, 1)


def expected_targets(sizes, weights=(5, 2, 1)):
    """Share by weight again and again until no source is above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        rest = {s: left * weight[s] / sum(weight[x] for x in order if x not in full) for s in order if s not in full}
        over = [s for s, t in rest.items() if t > 3 * sizes[s]]
        if not over:
            return {**rest, **full}
        for s in over:
            full[s] = 3.0 * sizes[s]
            left -= full[s]


def test_targets_and_takings(spark):
    rows = [(i, ["a", "b", "c", "é", None, "", "z"][i * i % 7 if i % 3 else 0], 1 + i * 37 % 400) for i in range(900)]
    rows += [(2000, "tiny", 30), (2001, "none", 0), (2002, "none", None), (2003, "a", 20_000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size int")
    found = mix(sized).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix(sized.repartition(5)).collect()), key=str)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    assert len(found) == len(rows)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert target == pytest.approx(expected_targets(sizes))
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 33


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, size int")
    assert mix(empty).count() == 0
    blank = spark.createDataFrame([(1, None, 0), (None, None, None)], "doc_id long, source string, size int")
    assert [(r.taken, r.target) for r in mix(blank).collect()] == [(0, 0.0), (0, 0.0)]
    docs = spark.createDataFrame([(1, "a b c", "s", "x"), (None, "d e", "s", "y"), (3, None, None, "z")], "doc_id long, text string, source string, quota string")
    kept = mix_documents(spark, docs, "")
    assert kept.columns == [*docs.columns, "taken_words"]
    assert kept.agg(F.sum("taken_words")).first()[0] == 5
