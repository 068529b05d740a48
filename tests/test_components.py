"""Connected components against a union-find over the same links."""

import random

from lendlake.functions.components import connected_components


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_random_links_and_a_long_chain(spark):
    rnd = random.Random(3)
    links = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(180)]
    chain = list(range(1000, 2000))
    rnd.shuffle(chain)
    links += list(zip(chain, chain[1:], strict=False)) + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a int, b int"), "a", "b").collect()
    want = union_find([x for x in links if x[0] != x[1]])
    assert len(found) == len(want) and {r.node: r.component for r in found} == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(1, None)], "a int, b int"), "a", "b").count() == 0
