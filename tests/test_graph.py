"""Connected components against a plain union-find."""

import random

from parklens.operators.graph import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in list(parent)}


def components(spark, edges, kind="long"):
    frame = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    rows = [(r.id, r.component) for r in connected_components(frame).collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_random_graph(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges = [e for e in edges if e[0] != e[1]]
    assert components(spark, edges) == union_find(edges)


def test_long_shuffled_chain_and_star(spark):
    order = list(range(200))
    random.Random(3).shuffle(order)
    edges = list(zip(order, order[1:], strict=False)) + [(1000, n) for n in range(1001, 1300)]
    assert components(spark, edges) == union_find(edges)


def test_text_ids_nulls_loops_and_no_edges(spark):
    assert components(spark, [("b", "a"), ("b", "b"), (None, "a"), ("c", None)], "string") == {"a": "a", "b": "a"}
    assert components(spark, []) == {}
