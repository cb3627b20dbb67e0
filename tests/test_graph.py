"""Graph jobs against brute-force versions on built and real edge lists."""

import numpy as np
from pyspark.sql import functions as F

from forumlens.operators import graph
from forumlens.plans import graphs
from forumlens.plans.inputs import answers, questions


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_on_built_graph(spark):
    # A long chain, a star around a hot node, a cycle, self-loops and repeats.
    edges = [(i, i + 1) for i in range(100, 140)]
    edges += [(7, 1000 + i) for i in range(200)]
    edges += [(50, 51), (51, 52), (52, 50), (60, 60), (61, 62), (62, 61), (61, 62)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.user_id: r.component_id for r in graph.connected_components(df).collect()}
    want = _union_find([(a, b) for a, b in edges if a != b])
    assert got == want


def test_components_match_union_find(spark, small):
    edges = graph.interaction_edges(questions(spark, small), answers(spark, small)).collect()
    want = _union_find([(r.src, r.dst) for r in edges])
    got = {r.user_id: r.component_id for r in graphs.user_interaction_components(spark, small).collect()}
    assert got == want


def _power_iteration(edges, damping=0.85):
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _, w in edges:
        out[index[s]] += w
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        received = np.zeros(n)
        for s, t, w in edges:
            received[index[t]] += rank[index[s]] * w / out[index[s]]
        fresh = (1 - damping) / n + damping * (received + rank[out == 0].sum() / n)
        if np.max(np.abs(fresh - rank)) < 1e-16:
            rank = fresh
            break
        rank = fresh
    return {node: rank[index[node]] for node in nodes}


def test_page_rank_on_built_graph(spark):
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 1), (3, 4, 2), (5, 4, 1), (4, 6, 1)]
    df = spark.createDataFrame(edges, "src long, dst long, weight long")
    got = {r.user_id: r.rank for r in graph.page_rank(df).collect()}
    want = _power_iteration(edges)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 1e-7 * want[k] for k in want)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_page_rank_matches_power_iteration(spark, small):
    weighted = graph.interaction_edges(questions(spark, small), answers(spark, small))
    edges = [(r.src, r.dst, r.weight) for r in weighted.collect()]
    got = {r.user_id: r.rank for r in graphs.user_influence_rank(spark, small).collect()}
    want = _power_iteration(edges)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 1e-6 * want[k] for k in want)


def test_edges_skip_self_answers_and_unknown_users(spark, small):
    edges = graph.interaction_edges(questions(spark, small), answers(spark, small))
    assert edges.where((F.col("src") == F.col("dst")) | F.col("src").isNull() | F.col("dst").isNull()).isEmpty()
