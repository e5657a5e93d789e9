"""Connected components through shared parcels equal a union-find over the same links."""

import random

from parcelspark.operators.components import components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ref = {}
    for p, r in edges:
        find(p)
        by_ref.setdefault(r, []).append(p)
    for ps in by_ref.values():
        for q in ps[1:]:
            a, b = find(ps[0]), find(q)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    return {p: (min(g), len(g)) for g in groups.values() for p in g}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randint(0, 80), f"R{rnd.randint(0, 60)}") for _ in range(120)]
    edges += [(200 + i, f"C{i}") for i in range(10)] + [(200 + i, f"C{i + 1}") for i in range(10)]
    edges += [(500, "HOT")] + [(p, "HOT") for p in range(300, 340)]
    df = spark.createDataFrame(edges, "permit_id long, parcel_ref string")
    got = {r["permit_id"]: (r["component"], r["size"]) for r in components(df).collect()}
    assert got == union_find(edges)


def test_long_chains_keep_the_size_estimate_small(spark):
    order = list(range(400))
    random.Random(5).shuffle(order)
    edges = [(p, ref) for ref, p in enumerate(order)] + [(p, ref + 1) for ref, p in enumerate(order)]
    found = components(spark.createDataFrame(edges, "permit_id long, parcel_ref long"))
    assert {tuple(r) for r in found.collect()} == {(p, 0, 400) for p in order}
    assert int(str(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1 << 64
