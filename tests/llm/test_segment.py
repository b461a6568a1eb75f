"""Sampled tokenizations: exact round trips, distinct samples, right frequencies."""

import os
from collections import Counter
from math import exp

import numpy as np
import pyarrow as pa
import pytest

from postsift.llm import queries, segment
from postsift.llm.texts import blocks

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    return segment.Vocabulary(MODEL)


def samples(vocabulary, texts, k, keys=None):
    block = next(blocks(pa.array(texts)))
    return segment.sample(segment.Lattice(vocabulary, block), np.arange(len(texts)) if keys is None else keys, k)


def test_frequencies_follow_the_lattice(vocabulary):
    found = samples(vocabulary, ["ion"] * 20_000, 3)
    chance = {tuple(s[0].tolist()): exp(s[1]) for own in found for s in own}
    first = Counter(tuple(own[0][0].tolist()) for own in found)
    second = Counter(tuple(own[1][0].tolist()) for own in found)
    for path, p in chance.items():
        assert abs(first[path] / 20_000 - p) < 0.012
        after = sum(q * p / (1 - q) for other, q in chance.items() if other != path)
        assert abs(second[path] / 20_000 - after) < 0.012


def test_round_trip_and_distinct_samples(spark, vocabulary):
    texts = ["Hello  wörld\n\n x ▁ 日本語 \t", "", None, "a", "no" * 3000, "end ", "\0\x7f", "Hello again, world"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[7], "x"), (None, "key of its own", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, sample string")
    out = segment.sampled_pieces(frame, "doc_id", "text", MODEL, 4).collect()
    for i, text in enumerate(texts):
        own = [r for r in out if r.id == i]
        assert {vocabulary.decode(r.ids) for r in own} == {text or ""}
        assert len({tuple(r.ids) for r in own}) == (len(own) if i != 7 else len(own) // 2)
        assert all(r.log_prob <= 1e-9 and r.log_inclusion <= 0 for r in own)
    assert sum(r.id == 7 for r in out) == 8 and sum(r.id is None for r in out) == 4
    assert segment.sampled_pieces(frame.limit(0), "doc_id", "text", MODEL).count() == 0


def test_every_sample_of_a_table_decodes_to_its_text(spark, small_dir):
    out = queries.sampled_tokens(spark, small_dir)
    assert out.where("exact").count() == out.count() > 0
    odd = spark.createDataFrame([(1, None), (2, [])], "id int, ids array<int>")
    assert [r.text for r in segment.with_decoded(odd, "ids", MODEL, "text").orderBy("id").collect()] == [None, ""]
