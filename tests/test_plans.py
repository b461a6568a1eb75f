"""Physical plans: no row-at-a-time Python, no cartesian joins, pruning reaches the scan."""

import random
import re

import pytest

from postsift.operators import runs
from postsift.operators.classify import classify_with
from postsift.operators.keywords import with_keywords
from postsift.plans import clean, reports
from postsift.plans.warehouse import warehouse

CHECKED = [
    clean.flat_clean_posts, clean.flat_clean_users, clean.flat_split_mentions, clean.api_clean_posts,
    clean.api_clean_users, clean.keyword_partitions, clean.slice_star, clean.latest_post_versions,
    reports.sentiment_by_keyword, reports.sentiment_timeline, reports.top_posts, reports.top_hashtags,
    reports.mention_graph_edges, reports.user_stats_by_sentiment, reports.annotation_hierarchy,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", CHECKED, ids=lambda q: q.__name__)
def test_no_python_udf_or_cartesian(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_run_table_is_broadcast_not_shuffled(spark, small_dir):
    text = plan_text(clean.flat_clean_posts(spark, small_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = clean.flat_clean_urls(spark, small_dir)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan parquet" in line and "export_rows" in line]
    assert scans
    assert all("favourites_count" not in s and "text" not in s.split("ReadSchema")[-1] for s in scans)


def test_run_selection_prunes_partitions(spark, small_dir, tmp_dir):
    wh = warehouse(spark, f"{tmp_dir}/wh")
    text = plan_text(runs.select_run(wh.table("tweets"), "dataset", "maelis"))
    assert "PartitionFilters: [isnotnull(source" in text


def test_author_join_and_custom_models_shuffle_no_text(spark, small_dir):
    plan = plan_text(clean.star_join_authors(spark, small_dir))
    exchanged = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanged
    for line in plan.splitlines():
        if "HashAggregate" in line or "Sort [" in line:
            assert not re.search(r"[ ,(]text#", line)
    texts = spark.read.parquet(f"{small_dir}/export_rows.parquet").select("text")
    assert "Exchange" not in plan_text(classify_with(texts, {"size": lambda: lambda found: ["x"] * len(found)}))


def test_many_keywords_match_as_one_by_one(spark, small_dir):
    texts = spark.read.parquet(f"{small_dir}/export_rows.parquet").select("status_id", "text").distinct()
    rows = [r for r in texts.collect() if r.text]
    rng = random.Random(5)
    words = {"", "x", "no such keyword anywhere", "Ironcrest"}
    while len(words) < 10_000:
        text = rng.choice(rows).text
        at = rng.randrange(len(text))
        words.add(text[at:at + rng.randint(1, 12)] + rng.choice(["", "", "q"]))
    known = spark.createDataFrame([(w,) for w in words], "keyword string")
    some = texts.where("status_id LIKE '%7'")
    found = with_keywords(some, known)
    assert len(plan_text(found)) < 20_000
    want = {(r.status_id, w) for r in rows if r.status_id.endswith("7") for w in words if w in r.text}
    assert {(r.status_id, r.keyword) for r in found.collect()} == want
