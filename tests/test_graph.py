"""Graph queries against brute-force versions on collected edge lists."""

import heapq

import numpy as np
from pyspark.sql import functions as F

from meterflow.operators.graph import connected_components, pagerank, shortest_paths
from meterflow.plans import catalog, reports
from tests.support import data_dir


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_small_graph(spark):
    edges = spark.createDataFrame([(1, 2), (3, 2), (5, 6), (7, 7), (9, None)], "src int, dst int")
    got = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 5, 6: 5, 7: 7}


def test_components_match_union_find(spark):
    folder = data_dir("sf0.001")
    silver = catalog.silver(spark, folder)
    pairs = [(r[0], r[1]) for r in silver.select("PULocationID", "DOLocationID").collect()]
    want = _components(pairs)
    got = {r[0]: r[1] for r in catalog.zone_connected_components(spark, folder).collect()}
    assert got == want


def _pagerank(nodes, weights, d=0.85):
    idx = {v: i for i, v in enumerate(sorted(nodes))}
    n = len(idx)
    m = np.zeros((n, n))
    for (u, v), w in weights.items():
        m[idx[u], idx[v]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * m[i] / out[i]
        dangling = r[out == 0].sum()
        nxt = (1 - d) / n + d * (flow + dangling / n)
        if np.abs(nxt - r).max() <= 1e-13:
            r = nxt
            break
        r = nxt
    return {v: r[i] for v, i in idx.items()}


def test_pagerank_matches_power_iteration(spark):
    folder = data_dir("sf0.001")
    silver = catalog.silver(spark, folder)
    counts = {}
    nodes = set()
    for r in silver.select("PULocationID", "DOLocationID").collect():
        nodes.update([r[0], r[1]])
        if r[0] != r[1]:
            counts[(r[0], r[1])] = counts.get((r[0], r[1]), 0) + 1
    want = _pagerank(nodes, counts)
    got = {r[0]: r[1] for r in catalog.zone_flow_pagerank(spark, folder).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-8


def test_pagerank_dangling_node(spark):
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 2), (2, 1, 1), (3, None, 0)], "src int, dst int, weight int")
    got = {r["id"]: r["rank"] for r in pagerank(edges).collect()}
    want = _pagerank({1, 2, 3}, {(1, 2): 1, (2, 3): 2, (2, 1): 1})
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def _dijkstra(edges, source):
    adj = {}
    for u, v, w in edges:
        adj.setdefault(u, []).append((v, w))
    best = {source: (0.0, 0)}
    heap = [(0.0, 0, source)]
    while heap:
        d, h, u = heapq.heappop(heap)
        if (d, h) > best.get(u, (float("inf"), 0)):
            continue
        for v, w in adj.get(u, []):
            cand = (d + w, h + 1)
            if cand < best.get(v, (float("inf"), 0)):
                best[v] = cand
                heapq.heappush(heap, (cand[0], cand[1], v))
    return best


def test_shortest_paths_small_graph(spark):
    edges = spark.createDataFrame(
        [(1, 2, 1.0), (2, 3, 1.0), (1, 3, 2.0), (3, 4, 5.0), (5, 1, 1.0)], "src int, dst int, weight double"
    )
    source = spark.createDataFrame([(1,)], "id int")
    got = {r["id"]: (r["dist"], r["hops"]) for r in shortest_paths(edges, source).collect()}
    assert got == {1: (0.0, 0), 2: (1.0, 1), 3: (2.0, 1), 4: (7.0, 2)}


def test_travel_time_paths_match_dijkstra(spark):
    folder = data_dir("sf0.001")
    silver = catalog.silver(spark, folder)
    minutes = reports.duration_minutes()
    timed = silver.where((minutes >= 1) & (minutes <= 180) & (F.col("PULocationID") != F.col("DOLocationID")))
    edges = [
        (r[0], r[1], r[2])
        for r in timed.groupBy("PULocationID", "DOLocationID").agg(F.avg(minutes)).collect()
    ]
    counts = silver.groupBy("PULocationID").count().collect()
    source = sorted(counts, key=lambda r: (-r[1], r[0]))[0][0]
    want = _dijkstra(edges, source)
    got = {r[0]: (r[1], r[2]) for r in catalog.zone_travel_time_paths(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (d, h) in want.items():
        assert abs(got[k][0] - d) < 1e-9
        assert got[k][1] == h
