"""Proportionate-fair mixing: every source stays within a block of its share."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from postsift.llm import mixing
from postsift.llm.numbering import numbered


@pytest.mark.parametrize("shares", [[1], [1, 1], [5, 3, 2], [97, 1, 1, 1], [13, 11, 7, 5, 3, 2, 2]])
def test_lag_is_below_one_block_in_every_slot(shares):
    slots = mixing.schedule(shares)
    total = sum(shares)
    assert sorted(s for own in slots for s in own) == list(range(total))
    for share, own in zip(shares, slots):
        for now in range(total + 1):
            placed = sum(s < now for s in own)
            assert abs(placed - Fraction(share * now, total)) < 1


def test_mix_keeps_all_rows_and_columns(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, f"t{i}", "old") for i in range(700)] + [(5, "c", "t5", "old")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, g string, slot string")
    got = mixing.mix(docs, "source", "doc_id", {"a": 3, "b": 2}, block_rows=10).collect()
    assert Counter((r.doc_id, r.source, r.g) for r in got) == Counter(r[:3] for r in rows)
    blocks = defaultdict(Counter)
    for r in got:
        blocks[r.source][r.slot] += 1
    assert all(n <= 10 for own in blocks.values() for n in own.values())
    assert not set(blocks["a"]) & set(blocks["b"])
    first = [s for s in range(35) for source in blocks if s in blocks[source] and source == "a"]
    assert abs(len(first) - 35 * 3 / 7) < 1


def test_a_large_source_keeps_its_share_beside_thousands_of_small_ones():
    shares = mixing.tempered_shares({"large": 333_333} | {i: 133 for i in range(5000)}, 0.5, 1000)
    assert abs(shares["large"] / shares[0] - (333_333 / 133) ** 0.5) < 1


def test_order_and_empty_table(spark):
    docs = spark.range(1000).selectExpr("id as doc_id", "'s' as source")
    mixed = mixing.in_mix_order(mixing.mix(docs, "source", "doc_id"), rows_per_part=300)
    slots = [r.slot for r in mixed.collect()]
    assert slots == sorted(slots) and mixed.rdd.getNumPartitions() == 4
    assert mixing.in_mix_order(mixing.mix(docs.limit(0), "source", "doc_id")).count() == 0


def test_numbers_are_gapless_in_each_group(spark):
    rows = [(i % 500, None if i % 3 else "g") for i in range(1500)]
    got = numbered(spark.createDataFrame(rows, "k int, grp string"), "grp", F.col("k"), "n", buckets=16).collect()
    for group in (None, "g"):
        own = sorted(r.n for r in got if r.grp == group)
        assert own == list(range(len(own))) and own
