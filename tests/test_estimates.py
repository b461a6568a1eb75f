"""Sketch estimates and near duplicates against exact answers."""

import re
from itertools import combinations

from pyspark.sql import functions as F

from postsift.functions.timeparse import parse_created_at
from postsift.operators import neardup
from postsift.plans import adhoc, sketches
from postsift.plans.corpus import Corpus


def test_distinct_authors_within_five_percent(spark, medium_dir):
    est = {r.day: r.authors_estimate for r in sketches.approx_distinct_authors_by_day(spark, medium_dir).collect()}
    rows = spark.read.parquet(f"{medium_dir}/export_rows.parquet")
    exact = {r.day: r.n for r in rows.select(F.to_date(parse_created_at("created_at")).alias("day"), "user_id")
             .where("day IS NOT NULL").groupBy("day").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_like_quantiles_rank_within_one_percent(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/export_rows.parquet")
    posts = (rows.groupBy("status_id").agg(F.max("favorite_count").alias("likes"),
                                           F.min(parse_created_at("created_at")).alias("t"))
             .where("likes IS NOT NULL AND t IS NOT NULL").select(F.to_date("t").alias("day"), "likes"))
    by_day = {}
    for r in posts.collect():
        by_day.setdefault(r.day, []).append(r.likes)
    for r in sketches.approx_like_quantiles(spark, medium_dir).collect():
        values = sorted(by_day[r.day])
        n = len(values)
        assert r.posts == n
        for q, got in ((0.5, r.median_likes), (0.9, r.p90_likes)):
            exact_rank = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(0.01 * n, 1)


def test_top_hashtags_estimates(spark, medium_dir):
    tags = Corpus(spark, medium_dir).flat_hashtags.where("tag <> ''")
    exact = {r.tag: r.n for r in tags.groupBy("tag").agg(F.count_distinct("tweet_id").alias("n")).collect()}
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    got = sketches.approx_top_hashtags(spark, medium_dir).collect()
    assert len(got) == min(20, len(exact))
    for r in got:
        assert exact[r.tag] >= 0.95 * twentieth
        assert abs(r.posts_estimate - exact[r.tag]) <= 0.05 * exact[r.tag]


def shingles(text):
    words = re.sub(r"\s+", " ", text.lower()).strip().split(" ")
    return {" ".join(words[i:i + 3]) for i in range(max(len(words) - 3, 0) + 1)}


def test_near_duplicates_match_brute_force(spark):
    # Made-up texts: edited versions, exact copies and unrelated posts.
    base = "the finale of the season was honestly the best episode we have seen in years"
    texts = {
        "1": base, "2": base + " wow", "3": base.upper(), "4": "  " + base.replace(" ", "   "),
        "5": "completely different words about cooking pasta at home tonight with friends",
        "6": "completely different words about cooking pasta at home tonight with family",
        "7": "short", "8": "short", "9": "", "10": base.replace("best", "worst"),
    }
    df = spark.createDataFrame(list(texts.items()), "id string, text string")
    got = {(r.id_a, r.id_b): r.similarity for r in neardup.similar_pairs(df).collect()}
    sets = {k: shingles(v) for k, v in texts.items()}
    want = {}
    for a, b in combinations(sorted(texts), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[(a, b)] = j
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_near_duplicates_broadcast_nothing(spark, small_dir, capsys):
    # Shingles look small by the size of their file but not in memory.
    adhoc.near_duplicate_records(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicate_query_recall(spark, medium_dir):
    recs = {}
    for r in spark.read.parquet(f"{medium_dir}/search_records.parquet").collect():
        recs[r.id] = min(recs.get(r.id, r.text), r.text)
    sets = {k: shingles(v) for k, v in recs.items()}
    want = set()
    for a, b in combinations(sorted(sets), 2):
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
            want.add((a, b))
    got = {(r.id_a, r.id_b) for r in adhoc.near_duplicate_records(spark, medium_dir).collect()}
    assert len(got & want) >= 0.9 * len(want) and got <= want
