"""Prefix nodes against brute force, over one range and many, with copies and odd rows."""

import hashlib
import random

import pytest

from postsift.llm import turn_trie as tt

SCHEMA = "conv_id long, turn long, role string, text string, turns string"


def brute(conversations):
    """conversations: {conv_id: [(role, text), ...]}"""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = [n for n in below if not any(len(m) > len(n) and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children),
                 len(leaves), saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def frame(spark, conversations):
    return spark.createDataFrame([(c, i, role, text, "other") for c, turns in conversations.items()
                                  for i, (role, text) in enumerate(turns)], SCHEMA)


@pytest.mark.parametrize("shard", [7, 10 ** 6])
def test_matches_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(tt, "SHARD_TURNS", shard * 10)
    rng = random.Random(shard)
    turns = [("user", "a b"), ("user", "c"), ("assistant", "a b"), ("user", "")]
    rows = {c: [rng.choice(turns) for _ in range(rng.randint(1, 6))] for c in range(-5, 90)}
    rows |= {c: [("user", "hello there"), ("assistant", "hi")] for c in range(200, 900)}  # one common conversation
    rows[1000] = [("user", f"turn {i}") for i in range(150)]
    got = tt.prefix_nodes(tt.encode_turns(frame(spark, rows))).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == brute(rows)


def test_odd_rows(spark):
    rows = [(1, None, None, "b", ""), (1, 0, "", None, ""), (1, 0, "", None, ""), (2, 5, "", "b", None),
            (2, 9, None, "", None), (2, 9, None, "", None), (None, 1, "user", "x", "")]
    encoded = tt.encode_turns(spark.createDataFrame(rows, SCHEMA))
    same = [("", "b"), ("", ""), ("", "")]
    assert {tuple(r) for r in tt.prefix_nodes(encoded).collect()} == brute({1: same, 2: same})
    bare = spark.createDataFrame([(3, None), (4, [])], "conv_id long, turns array<struct<id:long,words:long>>")
    assert {tuple(r) for r in tt.prefix_nodes(bare).collect()} == brute({3: [], 4: []})
    assert tt.prefix_nodes(encoded.limit(0)).count() == 0


def test_a_word_is_a_run_without_ascii_white_space(spark):
    row = [(1, 0, "user", "one word\x0btwo\n three ", "")]
    assert tt.encode_turns(spark.createDataFrame(row, SCHEMA)).first()["turns"][0]["words"] == 3
