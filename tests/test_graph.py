"""Mention network: PageRank and components against brute force."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from postsift.operators import graph


def edges_df(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


def brute_pagerank(edges, d=0.85):
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    out = defaultdict(list)
    for s, t in set(edges):
        out[idx[s]].append(idx[t])
    n = len(nodes)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        new = np.zeros(n)
        for s, ts in out.items():
            for t in ts:
                new[t] += r[s] / len(ts)
        dangling = sum(r[i] for i in range(n) if not out[i])
        new = (1 - d) / n + d * (new + dangling / n)
        if np.abs(new - r).max() < 1e-16:
            break
        r = new
    return {nodes[i]: r[i] for i in range(n)}


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("a", "e"), ("f", "e"), ("a", "b")]
    got = {r.user_id: r.rank for r in graph.pagerank(edges_df(spark, edges)).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) / v < 1e-6


def test_components_smallest_member_and_size(spark):
    edges = [("b", "a"), ("c", "b"), ("x", "y"), ("z", "y"), ("m", "n")]
    got = {r.user_id: (r.component, r.size) for r in graph.connected_components(edges_df(spark, edges)).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "x": ("x", 3), "y": ("x", 3),
                   "z": ("x", 3), "m": ("m", 2), "n": ("m", 2)}


def test_long_chain_component(spark):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    got = graph.connected_components(edges_df(spark, edges)).collect()
    assert {r.component for r in got} == {"n000"} and {r.size for r in got} == {61}


def test_shuffled_path_of_ten_thousand_nodes_is_one_component(spark):
    ids = [f"n{i:05d}" for i in np.random.default_rng(5).permutation(10_000)]
    pairs = pd.DataFrame({"src": ids[:-1], "dst": ids[1:]})
    got = graph.connected_components(spark.createDataFrame(pairs)).agg(
        F.count("user_id"), F.min("component"), F.max("component"), F.max("size")).first()
    assert tuple(got) == (10_000, "n00000", "n00000", 10_000)


def test_components_ignore_loops_repeats_and_nulls(spark):
    edges = [("a", "a"), ("b", None), ("c", "d"), ("d", "c"), ("c", "d")]
    got = {tuple(r) for r in graph.connected_components(edges_df(spark, edges)).collect()}
    assert got == {("c", "c", 2), ("d", "c", 2)}
    assert graph.connected_components(edges_df(spark, edges[:2])).count() == 0


def test_pagerank_reports_ranks_that_did_not_settle(spark):
    with pytest.raises(RuntimeError):
        graph.pagerank(edges_df(spark, [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")]), max_iter=2)


def test_mention_edges_drop_self_loops_and_use_smallest_author(spark):
    posts = spark.createDataFrame([("t1", "u2"), ("t1", "u1"), ("t2", None), ("t3", "u5")],
                                  "tweet_id string, user_id string")
    mentions = spark.createDataFrame([("t1", "u9"), ("t1", "u1"), ("t2", "u9"), ("t3", "u9")],
                                     "tweet_id string, user_id string")
    got = sorted((r.src, r.dst) for r in graph.mention_edges(posts, mentions).collect())
    assert got == [("u1", "u9"), ("u5", "u9")]
