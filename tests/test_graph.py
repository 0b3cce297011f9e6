"""Connected components against a plain union-find, on graphs built by the test."""

import random
from viewscope.operators.graph import connected_components


def union_find(edges):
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


def test_components_match_union_find_with_hub_and_long_chain(spark):
    rnd = random.Random(4)
    edges = [(f"n{rnd.randint(0, 300):03d}", f"n{rnd.randint(0, 300):03d}") for _ in range(200)]
    edges += [("hub", f"h{i:03d}") for i in range(150)]            # one very shared node
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(120)]   # a long path
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = union_find(edges)
    assert got == {k: v for k, v in want.items()}
