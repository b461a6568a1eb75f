"""Erasing people for good, and finding planted faults between stored tables."""

from collections import Counter

from pyspark.sql import functions as F

from postsift.operators import runs
from postsift.plans import audit, erasure, jobs
from postsift.plans.erasure import BlockList
from postsift.plans.warehouse import clean_zone, scan_clean, warehouse
from tests.builders import export_rows, keyword_runs
from tests.helpers import bag

ROWS = [
    {"status_id": "1", "user_id": "10", "statuses_count": 1, "hashtags": "a b"},
    {"status_id": "1", "user_id": "20", "statuses_count": 1, "stream": "s_b", "urls_url": "x"},
    {"status_id": "2", "user_id": "20", "statuses_count": 1, "mentions_user_id": "30 10", "mentions_screen_name": "c a"},
    {"status_id": "3", "user_id": "20", "statuses_count": 2, "mentions_user_id": "100", "mentions_screen_name": "d", "hashtags": "b"},
    {"status_id": "4", "user_id": None, "stream": "s_b", "hashtags": "z"},
]
RUNS = [("dataset", "alpha"), ("dataset", "beta")]


def test_erased_people_stay_away(spark, tmp_dir):
    rows, known = export_rows(spark, ROWS), keyword_runs(spark)
    zone, block = clean_zone(spark, f"{tmp_dir}/clean"), BlockList(spark, f"{tmp_dir}/blocked")
    store = erasure.landed_store(spark, f"{tmp_dir}/landed", rows)
    erasure.land(store, rows)
    jobs.normalize_flat(zone, runs.flat_run_rows(rows, known), RUNS)
    report = {r.table: (r.removed, r.kept) for r in erasure.erase(zone, block, ["10", "3"]).collect()}
    assert report == {"posts": (2, 3), "users": (1, 1 + 1), "mentions": (1, 1), "urls": (1, 0), "hashtags": (2, 2)}
    left = {t: bag(scan_clean(zone, t).collect()) for t in report}
    again = erasure.erase(zone, block, ["10"])
    assert {r.table: r.removed for r in again.collect()} == dict.fromkeys(report, 0)
    allowed = block.screened(rows).drop("blocked_part")
    jobs.normalize_flat(zone, runs.flat_run_rows(allowed, known), RUNS)
    assert all(not bag(scan_clean(zone, t).collect()) - left[t] for t in report)
    erasure.erase_landed(store, block)
    landed = {(r.status_id, r.mentions_user_id) for r in store.current("export_rows").collect()}
    assert landed == {("2", None), ("3", "100"), ("4", None)}


def test_posts_without_mentions_are_screened_in_many_tasks(spark, tmp_dir):
    block = BlockList(spark, f"{tmp_dir}/blocked")
    block.add("users", spark.createDataFrame([("10",)], "user_id string"))
    rows = export_rows(spark, [{"status_id": str(i), "user_id": "20"} for i in range(200)])
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        found = block.screened(rows).select("blocked_part", F.spark_partition_id().alias("part")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) == 200 and max(Counter(r.part for r in found).values()) < 150


def test_audit_finds_exactly_the_planted_faults(spark, tmp_dir):
    wh = warehouse(spark, f"{tmp_dir}/wh")

    def load(table, columns, rows):
        wh.load(table, spark.createDataFrame(rows, f"{columns}, source string, search_query string"), RUNS)
    a, b = RUNS
    load("tweets", "tweet_id string, user_id string, created_at string", [
        ("1", "u", "2019-04-01", *a), ("1", "u", "2019-04-01", *a), ("1", "u", "2019-04-02", *a), ("2", None, "2019-04-01", *a),
        ("3", "gone", None, *a), ("4", "v", "2019-04-01", *b)])
    load("users", "user_id string", [("u", *a), ("v", *a), ("v", *b)])
    load("hashtags", "tweet_id string, tag string", [("1", "x", *a), ("4", "x", *a), (None, "x", *b)])
    load("annotations", "tweet_id string", [("9", *a), ("4", *b)])
    found = Counter({(r.search_query, r.check): r.rows for r in audit.audit(wh, RUNS).collect()})
    assert len(found) == 10 and +found == {
        ("alpha", "repeated_post"): 2, ("alpha", "post_without_author"): 2, ("alpha", "user_without_post"): 1,
        ("alpha", "child_without_post"): 2, ("alpha", "post_without_time"): 1, ("beta", "child_without_post"): 1}
