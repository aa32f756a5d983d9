"""Graph jobs on small hand-made networks and on the sample data, against direct computation."""

import heapq

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightline.operators import network as NET
from flightline.plans import network, tables

# A made-up network: two components, a dangling node and parallel routes.
ROUTES = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("B", "D", 5), ("E", "F", 1), ("A", "C", 1)]
LENGTHS = [("A", "B", 4.0), ("B", "C", 1.0), ("A", "C", 7.0), ("C", "D", 2.0), ("B", "D", 9.0), ("E", "F", 1.0)]


@pytest.fixture
def routes(spark):
    return spark.createDataFrame(ROUTES, "src string, dst string, flights bigint")


def test_components(spark, routes):
    got = {r.airport: (r.component_id, r.component_size) for r in NET.connected_components(spark, routes).collect()}
    assert got == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "D": ("A", 4), "E": ("E", 2), "F": ("E", 2)}


def test_hops(spark, routes):
    src = spark.range(1).select(F.lit("A").alias("source"))
    got = dict(tuple(r) for r in NET.hop_distances(spark, routes.select("src", "dst"), src).collect())
    assert got == {"A": 0, "B": 1, "C": 1, "D": 2}


def test_shortest(spark):
    edges = spark.createDataFrame(LENGTHS, "src string, dst string, length double")
    src = spark.range(1).select(F.lit("A").alias("source"))
    got = dict(tuple(r) for r in NET.shortest_distances(spark, edges, src).collect())
    assert got == {"A": 0.0, "B": 4.0, "C": 5.0, "D": 7.0}


def _exact_pagerank(routes, d=0.85):
    nodes = sorted({s for s, _, _ in routes} | {t for _, t, _ in routes})
    idx = {n: i for i, n in enumerate(nodes)}
    m = len(nodes)
    w = np.zeros((m, m))
    for s, t, c in routes:
        w[idx[s], idx[t]] += c
    p = np.array([w[i] / w[i].sum() if w[i].sum() > 0 else np.full(m, 1.0 / m) for i in range(m)])
    r = np.linalg.solve(np.eye(m) - d * p.T, np.full(m, (1 - d) / m))
    return {n: r[idx[n]] for n in nodes}


def test_pagerank_small(spark, routes):
    got = dict(tuple(r) for r in NET.pagerank(spark, routes).collect())
    want = _exact_pagerank(ROUTES)
    assert set(got) == set(want)
    assert all(abs(got[n] - want[n]) <= 1e-6 * want[n] for n in want)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_pagerank_sample(spark, sf_small):
    enriched = tables.enrich_flights(spark, sf_small)
    counts = [tuple(r) for r in NET.route_counts(enriched).collect()]
    want = _exact_pagerank(counts)
    got = dict(tuple(r) for r in network.airport_pagerank(spark, sf_small).collect())
    assert all(abs(got[n] - want[n]) <= 1e-6 * want[n] for n in want)


def test_shortest_sample(spark, sf_small):
    enriched = tables.enrich_flights(spark, sf_small).toPandas()
    counts = enriched.groupby("ORIGIN_AIRPORT").size()
    source = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    flown = enriched[(enriched.CANCELLED == 0) & (enriched.DISTANCE > 0)]
    adj = {}
    for (a, b), w in flown.groupby(["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]).DISTANCE.min().items():
        adj.setdefault(a, []).append((b, w))
    dist, heap = {source: 0.0}, [(0.0, source)]
    while heap:
        du, u = heapq.heappop(heap)
        if du > dist[u]:
            continue
        for v, w in adj.get(u, []):
            if du + w < dist.get(v, float("inf")):
                dist[v] = du + w
                heapq.heappush(heap, (du + w, v))
    got = dict(tuple(r) for r in network.shortest_route_miles(spark, sf_small).collect())
    assert set(got) == set(dist) and all(abs(got[k] - dist[k]) < 1e-6 for k in dist)


def test_heavy_hitters(spark, sf_small):
    enriched = tables.enrich_flights(spark, sf_small).toPandas()
    n, s = len(enriched), 0.003
    exact = enriched.groupby(["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]).size()
    got = {(r[0], r[1]): r[2] for r in network.route_heavy_hitters_approx(spark, sf_small).collect()}
    assert {k for k, v in exact.items() if v >= s * n} <= set(got)
    assert not {k for k, v in exact.items() if v < 0.8 * s * n} & set(got)
    assert all(abs(got[k] - exact[k]) <= 0.1 * s * n for k in got)


@pytest.mark.parametrize("job", [NET.connected_components, NET.pagerank])
def test_routes_are_computed_once(spark, routes, job):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    job(spark, routes.mapInPandas(count, routes.schema)).collect()
    assert read.value == len(ROUTES)
