"""Multiset hashes: sums of paragraphs, edits and likeness."""

import hashlib
import random

from postsift.llm import multiset_hash as mh


def test_order_insertion_and_deletion():
    parts = ["one two three four", "", "five six", "one two three four", "ünï cödé wörds hère"]
    whole = mh.fingerprint("\n".join(parts))
    assert str(whole) == str(mh.fingerprint("\n".join(reversed(parts))))
    total = mh.Fingerprint()
    for p in parts:
        total = total + mh.fingerprint(p)
    assert str(total) == str(whole)
    assert str(whole - mh.fingerprint("five six")) == str(mh.fingerprint("\n".join(p for p in parts if p != "five six")))
    assert str(whole) != str(mh.fingerprint("\n".join(parts[:4])))


def test_every_document_is_compared_with_the_next(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    texts = {3 * i: " ".join(rng.choices(words, k=200)) for i in range(40)} | {200: None, 201: "", 202: "é"}
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, part string")
    got = {r.doc_id: r for r in mh.compare_with_next(frame, part_rows=7).collect()}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        text, following = texts[i] or "", texts[after] or ""
        changed = text[:len(text) - len(text) // 3] + following[:len(text) // 3]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert got[i].fingerprint == str(mh.fingerprint(text))
        assert got[i].edited_fingerprint == str(mh.fingerprint(changed))
        if i < 200:
            assert got[i].near_edited > 0.4 > got[i].near_next >= 0


def test_one_row_repeated_ids_nulls_and_none(spark):
    rows = [(None, "a", "x"), (2 ** 60 + 1, "b", "x"), (2 ** 60 + 1, "b", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, id string")
    got = sorted((r.doc_id or 0, r.n_chars) for r in mh.compare_with_next(frame).collect())
    assert got == [(0, 1), (2 ** 60 + 1, 1), (2 ** 60 + 1, 1)]
    assert mh.compare_with_next(frame.limit(1)).count() == 1
    assert mh.compare_with_next(frame.limit(0)).count() == 0
