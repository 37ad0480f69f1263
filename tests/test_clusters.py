"""Connected components checked against a brute-force union-find."""

import random

from ledgerlink.operators.clusters import connected_components, pair_clusters


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), set()).add(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_random_graphs_match_brute_force(spark):
    rng = random.Random(7)
    edges = []
    for _ in range(120):
        a, b = rng.randrange(60), rng.randrange(60)
        edges.append((f"n{a:02d}", f"n{b:02d}"))
    edges.extend((f"c{i:03d}", f"c{i + 1:03d}") for i in range(40))  # a long chain
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "u string, v string")).collect()}
    want = brute_components([e for e in edges if e[0] != e[1]])
    assert got == {n: c for n, c in want.items() if n in got}
    assert set(got) == {n for e in edges if e[0] != e[1] for n in e}


def test_pair_clusters_keep_sides_apart(spark):
    # Left "1" and right "1" are different nodes; (1,1),(1,2),(3,2) is one cluster, (5,5) stays alone.
    pairs = spark.createDataFrame([("1", "1"), ("1", "2"), ("3", "2"), ("5", "5"), ("4", "4")],
                                  "left_id string, right_id string")
    out = sorted(tuple(r) for r in pair_clusters(pairs).collect())
    assert out == [("1", "1", "1", 3, 4), ("1", "2", "1", 3, 4), ("3", "2", "1", 3, 4)]
