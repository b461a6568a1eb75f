"""Clusters against brute force, with ties, copies, huge components and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsift.llm import vantage_clusters as vc

SCHEMA = "id long, vector array<long>, cluster string"


def brute(rows, k, rounds):
    centroids = [v for _, v in sorted(rows)[:k]]

    def pick(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        own = [[v for _, v in rows if pick(v)[1] == i] for i in range(len(centroids))]
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    return sorted((i, pick(v)[1], pick(v)[0]) for i, v in rows), centroids


@pytest.mark.parametrize("spread", [2, 50, 2 ** 35])
def test_matches_brute_force(spark, spread):
    rng = np.random.default_rng(7)
    rows = [(i, v) for i, v in enumerate(rng.integers(-spread, spread, (400, 3)).tolist())]
    rows += [(i, rows[0][1]) for i in range(400, 600)]  # one very common vector
    found = vc.cluster(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), 3, 23, 3, F.col("id"))
    members, centroids = brute(rows, 23, 3)
    held = [(i, c, min(d, vc.LARGEST)) for i, c, d in members]
    assert sorted(tuple(r) for r in found.members.collect()) == held
    places = {r["cluster"]: r for r in found.centroids.collect()}
    assert [places[i]["centroid"] for i in range(23)] == centroids
    for i, r in places.items():
        own = [d for _, c, d in members if c == i]
        assert (r["size"], r["inertia"]) == (len(own), min(sum(own), vc.LARGEST))


def test_ties_go_to_the_smaller_number():
    centroids = np.array([[100 * i, 0] for i in range(64)] + [[100 * i, 0] for i in range(64)])
    tree = vc.build_tree(centroids[::-1].copy())
    rows = np.array([[100 * i + 50, 0] for i in range(63)])
    best, distance = vc.nearest(rows, centroids[::-1].copy(), tree)
    expected = [int(np.argmin(((centroids[::-1] - r) ** 2).sum(1))) for r in rows]
    assert best.tolist() == expected and set(distance) == {2500}


def test_odd_rows(spark):
    rows = [(1, [0, 0], None), (1, [0, 0], None), (2, None, "x"), (3, [1, None], "x"), (4, [1], "x"), (None, [8, 8], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = vc.cluster(table, 2, 5, 2, F.col("id"))
    assert sorted((r["id"] or 0, r["distance"]) for r in found.members.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert found.centroids.count() == 3
    empty = vc.cluster(table.limit(0), 2, 5, 2, F.col("id"))
    assert empty.members.count() == 0 and empty.centroids.count() == 0
