"""The class language model: exact counts, a proper distribution, held-out gain."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from postsift.llm import class_lm
from postsift.llm.texts import blocks

SCHEMA = "doc_id long, text string, n string"


def texts(n, seed):
    rng = random.Random(seed)
    names, verbs = [f"Name{i}" for i in range(30)], [f"verb{i}" for i in range(30)]
    return [" ".join(w for _ in range(12) for w in (rng.choice(names), rng.choice(verbs))) + f" new{seed}x{i}"
            for i in range(n)]


def hashed(word):
    return int(class_lm.tokens(next(blocks(pa.array([word.lower()]))))[0][0])


def test_counts_base_score_and_held_out_gain(spark):
    train = [(i, t, "x") for i, t in enumerate(texts(200, 1))] + [(900, None, "x"), (901, "\t ", "x")]
    test = [(i, t, "x") for i, t in enumerate(texts(50, 2))] + [(None, "", "x"), (7, None, "x")]
    model, counts = class_lm.train(spark.createDataFrame(train, SCHEMA), "text", clustered=60, classes=2, frequent=100)
    seen = Counter(w for _, t, _ in train for w in [*(t or "").lower().split(), None])
    total, types = sum(seen.values()), len(seen)
    got = class_lm.score(spark.createDataFrame(test, SCHEMA), "doc_id", "text", model, counts).collect()
    assert len(got) == len(test)
    want = Counter()
    for _, t, _ in test:
        words = [*(t or "").lower().split(), None]
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (types + 1))) for w in words)
        want[len(words), sum(seen[w] > 0 for w in words), total, round(base, 6)] += 1
    assert Counter((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert sum(r.score for r in got) > sum(r.base_score for r in got) + 50


def test_exchange_finds_alternating_classes():
    bigrams = np.zeros((22, 22))
    bigrams[:10, 10:20] = bigrams[10:20, :10] = 5
    of = class_lm.exchange_classes(bigrams, 2, fixed=2)
    assert len(set(of[:10])) == len(set(of[10:20])) == 1 and of[0] != of[10] and of[20] != of[21]


def test_probabilities_sum_to_one(spark):
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts(60, 3))], SCHEMA)
    known = sorted({w for t in texts(60, 3) for w in t.lower().split()})
    for frequent in (250_000, 45):
        model, counts = class_lm.train(frame, "text", clustered=40, classes=4, frequent=frequent)
        classes = {r.word: r["class"] for r in counts.collect()}
        for before in ("Name3", "new3x5", "never seen"):
            rows = [(i, f"{before} {w}", "x") for i, w in enumerate(("", *known, "unseen"))]
            scores = {r.id: r.score for r in class_lm.score(
                spark.createDataFrame(rows, SCHEMA), "doc_id", "text", model, counts).collect()}
            end = [model.step[classes.get(hashed(text.split()[-1]), len(model.sizes)), -2] for _, text, _ in rows]
            chance = sum(10 ** (scores[i] - end[i] - scores[0] + end[0]) for i in range(1, len(rows)))
            assert abs(chance + 10 ** end[0] - 1) < 1e-6


def test_every_word_has_the_class_of_its_neighbours(spark):
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts(200, 1))], SCHEMA)
    model, counts = class_lm.train(frame, "text", clustered=10, classes=2, frequent=20)
    classes = {r.word: r["class"] for r in counts.collect()}
    named = [{classes[hashed(f"{kind}{i}")] for i in range(30)} for kind in ("name", "verb")]
    assert len(named[0]) == len(named[1]) == 1 and named[0] != named[1]
    assert len(classes) == 60 + 200 + 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model, counts = class_lm.train(empty, "text")
    assert class_lm.score(empty, "doc_id", "text", model, counts).count() == 0
    row = class_lm.score(spark.createDataFrame([(1, "a b", "x")], SCHEMA), "doc_id", "text", model, counts).first()
    assert row.n_known == 0 and row.score < 0
