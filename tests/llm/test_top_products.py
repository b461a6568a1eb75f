"""Top-k inner products against brute force, with ties, copies and odd rows."""

import numpy as np
import pytest

from postsift.llm import top_products as tp

SCHEMA = "id long, vector array<long>, shard string"


def brute(queries, rows, k):
    out = set()
    for q, v in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows.items()
                        if i != q and len(w) == len(v))
        out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])}
    return out


def frame(spark, rows):
    return spark.createDataFrame([(i, [int(x) for x in v], "other") for i, v in rows.items()], SCHEMA)


@pytest.mark.parametrize("spread", [3, 40])
def test_matches_brute_force_over_several_shards(spark, monkeypatch, spread):
    monkeypatch.setattr(tp, "SHARD_ROWS", 150)
    monkeypatch.setattr(tp, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(spread)
    rows = dict(enumerate(rng.integers(-spread, spread, (700, 5)).tolist()))
    rows |= {i: rows[0] for i in range(100, 350)}  # one very common vector
    rows |= {900: [1, 2], 905: [3, 4], 910: [5, 6]}
    queries = {i: v for i, v in rows.items() if i % 10 == 0}
    got = tp.top_products(frame(spark, queries), frame(spark, rows), 7)
    assert {tuple(r) for r in got.collect()} == brute(queries, rows, 7)


def test_tree_prunes_and_stays_exact():
    rng = np.random.default_rng(1)
    centers = rng.integers(-60, 60, (8, 6))
    vectors = np.vstack([c + rng.integers(-2, 3, (400, 6)) for c in centers])
    tree = tp.build_tree(np.arange(len(vectors)), vectors)
    seen = []
    search = tp.Search(np.array([-1]), vectors[:1], 5)
    scan = search._scan
    search._scan = lambda tree, node, who: (seen.append(node), scan(tree, node, who))
    search.run(tree)
    assert len(seen) < sum(2 * i + 1 not in tree.spans for i in tree.spans) / 2
    assert search.scores[0].tolist() == sorted((vectors @ vectors[0]).tolist(), reverse=True)[:5]


def test_odd_rows_take_no_part(spark):
    rows = [(1, [1, 2], "x"), (1, [1, 2], "x"), (2, None, "x"), (None, [1, 1], "x"), (3, [1, None], "x"),
            (4, [2, 2], None), (5, [2 ** 62, 2 ** 62], "x"), (6, [], "x")]
    all_rows = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in tp.top_products(all_rows.where("id in (1, 5)"), all_rows, 3).collect()}
    top = 2 ** 63 - 1  # larger scores are held there
    assert got == {(1, 1, 5, top), (1, 2, 4, 6), (5, 1, 1, top), (5, 2, 4, top)}
    empty = all_rows.limit(0)
    assert tp.top_products(empty, empty, 3).count() == 0
