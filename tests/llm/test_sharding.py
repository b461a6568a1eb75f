"""K-d tree shards: near-equal bytes, groups together, odd rows."""

from collections import defaultdict

import numpy as np

from postsift.llm import sharding

SCHEMA = "id long, size long, a double, b double, same string, node int"


def shards_of(spark, rows, n):
    out = sharding.kd_shards(spark.createDataFrame(rows, SCHEMA), "size", ["a", "b"], "same", "id", n)
    assert out.count() == len(rows)
    return out.collect()


def test_bytes_are_nearly_equal_and_small_groups_stay_whole(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(1, 100)), float(rng.normal()), float(i % 3), f"g{i}", 0) for i in range(6000)]
    rows += [(10_000 + i, 5, 0.5, 1.0, f"pair{i // 2}", 0) for i in range(400)]
    got = shards_of(spark, rows, 7)
    held, groups = defaultdict(int), defaultdict(set)
    for r in got:
        held[r.shard] += r.size
        groups[r.same].add(r.shard)
    mean = sum(held.values()) / 7
    assert set(held) == set(range(7)) and all(abs(v / mean - 1) < 0.04 for v in held.values())
    assert all(len(s) == 1 for s in groups.values())


def test_a_group_larger_than_a_shard_is_divided(spark):
    rows = [(i, 10, None, 2.0, "copy" if i % 2 else None, None) for i in range(4000)]
    held = defaultdict(int)
    for r in shards_of(spark, rows, 5):
        held[r.shard] += r.size
    assert all(abs(v / 8000 - 1) < 0.05 for v in held.values()) and len(held) == 5


def test_widest_dimension_is_split(spark):
    rows = [(i, 1, float(i), 0.0, str(i), 0) for i in range(1000)]
    sides = {r.id: r.shard for r in shards_of(spark, rows, 2)}
    cut = [i for i in range(999) if sides[i] != sides[i + 1]]
    assert len(cut) == 1 and abs(cut[0] - 500) < 12


def test_few_rows_and_none(spark):
    assert {r.shard for r in shards_of(spark, [(1, 5, 1.0, 1.0, "x", 0)], 4)} <= set(range(4))
    assert shards_of(spark, [(1, 5, 1.0, 1.0, "x", 0)][:0], 4) == []
