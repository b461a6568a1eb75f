"""Repeat removal against brute force over all passages."""

import random

import pandas as pd
import pytest

from postsift.llm import repeats

SCHEMA = "doc_id long, text string, context string"


def brute(docs):
    seen, out = {}, {}
    texts = {i: (t or "").encode() for i, t in docs}
    for i in sorted(texts, key=lambda x: (x is None, x)):
        for s in range(len(texts[i]) - 99):
            seen.setdefault(texts[i][s:s + 100], (i, s))
    for i, text in texts.items():
        gone = [False] * len(text)
        for s in range(len(text) - 99):
            if seen[text[s:s + 100]] != (i, s):
                gone[s:s + 100] = [True] * 100
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i] = (bytes(c for c, g in zip(text, gone) if not g), len(text), sum(gone), spans)
    return out


def corpus():
    rng = random.Random(3)
    words = ["the", "of", "stone", "river", "ñandú", "light", "a", "über"]
    base = [" ".join(rng.choices(words, k=60)) for _ in range(6)]
    docs = []
    for i in range(60):
        parts = rng.choices(base, k=rng.randrange(1, 4)) + [" ".join(rng.choices(words, k=rng.randrange(30)))]
        rng.shuffle(parts)
        text = " ".join(parts)
        at = rng.randrange(len(text))
        docs.append((i, text[:at] + rng.choice(["", "X", "\0"]) + text[at + 1:]))
    return docs + [(70, "ab" * 300), (71, "z" * 99), (72, "z" * 250), (73, None), (74, ""), (None, base[0])]


@pytest.mark.parametrize("hot", [1000, 2])
def test_matches_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT", hot)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 5000)
    docs = corpus()
    got = repeats.remove_repeats(spark.createDataFrame([(*d, "x") for d in docs], SCHEMA)).collect()
    assert {r.id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == brute(docs)


def test_only_contexts_that_can_share_a_passage_are_indexed(monkeypatch):
    anchor, rng = b"<an anchor of twenty", random.Random(5)

    def noise(n):
        return bytes(rng.choices(range(97, 123), k=n))
    left, right = noise(50), noise(30)
    contexts = [noise(50) + anchor + noise(30) for _ in range(50)] + [
        noise(9) + left + anchor + right, left + anchor + right + noise(7)]
    frame = pd.DataFrame({"deal": 1, "context": contexts, "id": range(52), "low": 0,
                          "anchor_at": [c.index(anchor) for c in contexts]})
    indexed = []

    class Counted(repeats.RunIndex):
        def __init__(self, chosen):
            indexed.extend(chosen)
            super().__init__(chosen)
    monkeypatch.setattr(repeats, "RunIndex", Counted)
    found = repeats._index(frame).set_index("id")
    assert indexed == contexts[50:]
    assert [(i, list(found.begin[i]), list(found.end[i])) for i in range(52) if len(found.begin[i])] == [(51, [0], [1])]


def test_repeated_ids_and_empty_table(spark):
    text = " ".join(map(str, range(100)))
    frame = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, text, "x")], SCHEMA)
    assert sorted((r.id, r.n_removed > 0) for r in repeats.remove_repeats(frame).collect()) == [
        (1, False), (1, False), (2, True)]
    assert repeats.remove_repeats(frame.limit(0)).count() == 0
