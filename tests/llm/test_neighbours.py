"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np

from ledgerlens.llm import neighbours
from ledgerlens.llm.neighbours import nearest


def test_recall_order_and_odd_vectors(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 16))
    vectors[100:160] = vectors[7]  # copies, whose ties go to the smaller id
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)]
    rows += [(3001, None), (3002, [0.0] * 16), (3003, [float("nan")] * 16), (3004, [None] * 16), (3005, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for row in nearest(table, table.where("vec_id % 20 = 0 OR vec_id > 3000")).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for query, found in got.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort([np.arange(3000), -scores])[:20]
        hits += len({x for x, _ in found} & set(best.tolist()))
        assert len(found) == 20 and found == sorted(found, key=lambda x: (-x[1], x[0]))
    assert hits >= 0.9 * 20 * len(got)
    copies = [x for x, _ in got[100] if x == 7 or 100 <= x < 160]
    assert copies == [7, *range(101, 160)][: len(copies)] and len(copies) > 10
    assert nearest(table.limit(0), table).count() == 0


def test_large_leaves_and_many_queries_are_split(spark, monkeypatch):
    vectors = np.random.default_rng(6).normal(size=(1500, 8))
    vectors[200:900] = vectors[3] + 1e-6 * vectors[200:900]  # one large group
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = nearest(table, table.where("vec_id % 20 = 0"), 5).collect()
    for name, most in (("CELL", 40), ("ASKING", 30), ("HELD", 50)):
        monkeypatch.setattr(neighbours, name, most)
    assert sorted(nearest(table, table.where("vec_id % 20 = 0"), 5).collect()) == sorted(whole)


def test_small_leaves_share_a_cell():
    assert neighbours.gather_leaves({5: 30, 2: 60, 7: 20, 9: 250, 11: 1}, 100) == [(2, 0, 1), (5, 0, 1), (7, 1, 1), (9, 2, 3), (11, 5, 1)]
