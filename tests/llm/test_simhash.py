"""SimHash groups against brute force over all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from postsift.llm import simhash

DOCS = "doc_id long, text string, print string, id string"


def brute_print(text, width=3):
    words = (text or "").lower().split()
    parts = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, bits):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and group[b] > group[a]:
                    group[b], changed = group[a], True
    return group


def test_hash_is_that_of_the_engine(spark):
    text = "Some WORDS of Überlänge here"
    engine = spark.sql("select xxhash64('some words of')").first()[0]
    assert xxhash.xxh64_intdigest(b"some words of", simhash.SEED) == engine % 2 ** 64
    assert simhash.fingerprint(text.encode(), 9) % 2 ** 64 == xxhash.xxh64_intdigest(
        "some words of Überlänge here".encode(), 42)


def test_groups_match_brute_force(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(20)]
    docs = {}
    for i in range(120):
        text = texts[i % 20].split()
        for _ in range(rng.randrange(3)):
            text[rng.randrange(60)] = "New"
        docs[i] = " ".join(text)
    docs |= {200: None, 201: "", 202: " \t\n", 203: "one", 204: "One", 205: "a b"}
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in docs.items()], DOCS)
    want = brute_groups({i: brute_print(t) for i, t in docs.items()}, 3)
    got = simhash.near_duplicate_groups(frame, "doc_id", "text", 3, 3).collect()
    assert {r.id: r.component for r in got} == want
    assert {r.id: r.print % 2 ** 64 for r in got} == {i: brute_print(t) for i, t in docs.items()}
    kept = simhash.one_per_group(frame, "doc_id", "text", 3, 3)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_every_distance_is_found(spark):
    base = 0x0123456789ABCDEF
    flips = [0, 1, 1 << 40, 0b11, (1 << 33) | 1, 0b111, (0b11 << 60) | 1, 0b1111, (0b11 << 40) | 0b11]
    frame = spark.createDataFrame([(base ^ f if base ^ f < 2 ** 63 else (base ^ f) - 2 ** 64,) for f in flips],
                                  "print long")
    prints = [r[0] for r in frame.collect()]
    want = {(a, b) for a in prints for b in prints if a < b and (a ^ b) % 2 ** 64 in range(2 ** 64)
            and ((a ^ b) % 2 ** 64).bit_count() <= 3}
    assert {tuple(r) for r in simhash.near_pairs(frame, 3).collect()} == want


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d", "x", "y"), (1, "a b c d", "x", "y"), (None, "a b c d", "x", "y"), (2, "a b c d", "x", "y")]
    frame = spark.createDataFrame(rows, DOCS)
    assert sorted(simhash.one_per_group(frame, "doc_id", "text", 3, 3).select(
        F.coalesce("doc_id", F.lit(-1))).toPandas().iloc[:, 0]) == [-1, 1]
    assert simhash.one_per_group(frame.limit(0), "doc_id", "text", 3, 3).count() == 0
