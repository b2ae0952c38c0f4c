"""Connected components against a brute-force union-find, and the
approximate operators against their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from neighbourly.operators import approx, graph
from neighbourly.plans import feed_jobs
from neighbourly.sources import feed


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
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_match_union_find(spark):
    # a chain that needs several rounds, a star, a pair and a self loop
    edges = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(12)] + [("s", f"t{i}") for i in range(4)]
    edges += [("p", "q"), ("z", "z")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: (r.component, r.component_size) for r in graph.connected_components(df).collect()}
    expected = _union_find([e for e in edges if e[0] != e[1]])
    assert got == expected


def test_feed_components_match_union_find(spark, small_dir):
    top = feed_jobs.top_neighbours(spark, small_dir).select("user_id", "neighbour_id").collect()
    expected = _union_find([(r.user_id, r.neighbour_id) for r in top])
    got = {r.user_id: (r.component_id, r.component_size) for r in feed_jobs.neighbour_graph_components(spark, small_dir).collect()}
    assert got == expected


def test_approx_raters_within_bounds(spark, small_dir):
    events = feed_jobs.events(spark, small_dir)
    valid = feed.valid_submissions(events)
    exact = {r.item_id: r.n for r in valid.groupBy("item_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.item_id: r.n_raters for r in approx.approx_item_raters(valid).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[i] - exact[i]) / exact[i] for i in exact]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)
