"""Graph jobs against plain-Python solutions on small made-up graphs and the smallest tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pyspark.sql.functions as F
import pytest

from ledgerlens.operators import graph
from ledgerlens.plans import models
from ledgerlens.sources.tables import read_transactions
from tests.helpers import assert_same_rows


def _edges_df(spark, edges):
    rows = [(f"0x{i:04x}", s, d, 1, t, Decimal(1)) for i, (s, d, t) in enumerate(edges)]
    return spark.createDataFrame(
        rows, "hash string, from_address string, to_address string, receipt_status bigint, "
              "block_timestamp timestamp, value decimal(38,0)")


def brute_pagerank(edges, damping=0.85):
    nodes = sorted({a for e in edges for a in e[:2]})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for s, _d, *_ in edges:
        out[s] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, (1 - damping) / n)
        dangling = sum(r[idx[a]] for a in nodes if out[a] == 0)
        new += damping * dangling / n
        for s, d, *_ in edges:
            new[idx[d]] += damping * r[idx[s]] / out[s]
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    return {a: r[idx[a]] for a in nodes}


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, *_ in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    return {x: min(group) for group in members.values() for x in group}


def random_graph(seed, n_nodes=40, n_edges=120):
    rng = random.Random(seed)
    base = dt.datetime(2021, 8, 1)
    names = [f"0x{i:02d}" for i in range(n_nodes)]
    return [(rng.choice(names[:5]) if rng.random() < 0.3 else rng.choice(names), rng.choice(names),
             base + dt.timedelta(minutes=rng.randint(0, 500))) for _ in range(n_edges)]


def test_pagerank_matches_power_iteration(spark):
    edges = random_graph(11) + [("0xsink_src", "0xsink", dt.datetime(2021, 8, 1))]
    got = {r.address: r.rank for r in graph.pagerank(_edges_df(spark, edges)).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)
    for a, v in want.items():
        assert got[a] == pytest.approx(v, rel=1e-6)


def test_components_match_union_find(spark):
    edges = random_graph(13, n_nodes=60, n_edges=40)
    edges += [(f"0xc{i}", f"0xc{i + 1}", dt.datetime(2021, 8, 1)) for i in range(30)]  # a long path
    got = {r.address: r.component for r in graph.connected_components(_edges_df(spark, edges)).collect()}
    assert got == brute_components(edges)


def brute_trace(edges, seed, max_hops):
    best = {}
    frontier = {seed: None}
    for hop in range(1, max_hops + 1):
        nxt = {}
        for s, d, t in edges:
            if s in frontier and (frontier[s] is None or t >= frontier[s]):
                if d not in nxt or t < nxt[d]:
                    nxt[d] = t
        for a, t in nxt.items():
            if a == seed:
                continue
            h, first = best.get(a, (hop, t))
            best[a] = (min(h, hop), min(first, t))
        frontier = nxt
    return best


def test_fund_trace_matches_path_search(spark):
    edges = random_graph(17, n_nodes=30, n_edges=150)
    got = {r.address: (r.hops, r.first_arrival) for r in graph.fund_trace(_edges_df(spark, edges), seed="0x00").collect()}
    assert got == brute_trace(edges, "0x00", 3)


def test_graph_jobs_on_tables(spark, small):
    tx = read_transactions(spark, small)
    ranks = graph.pagerank(tx)
    assert ranks.agg(F.sum("rank")).first()[0] == pytest.approx(1.0, rel=1e-9)
    comps = graph.connected_components(tx)
    roots = comps.where(F.col("address") == F.col("component")).select("address")
    assert comps.select("component").distinct().subtract(roots).count() == 0


def test_fund_trace_matches_reference_sql(spark, odd):
    assert_same_rows(models.fund_trace(spark, odd), graph.FUND_TRACE_SQL, odd)


def test_components_match_reference_sql(spark, odd):
    assert_same_rows(models.address_components(spark, odd), graph.ADDRESS_COMPONENTS_SQL, odd)


def test_components_of_a_long_chain_with_random_names(spark):
    names = [f"{x:06d}" for x in random.Random(5).sample(range(10**6), 2000)]
    links = spark.createDataFrame([*zip(names, names[1:], strict=False), ("x", "x")], "a string, b string")
    got = {r.node: r.component for r in graph.link_components(links).collect()}
    assert got == {x: min(names) for x in names} | {"x": "x"}
