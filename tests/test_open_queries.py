"""Queries without an exact statement, checked against brute-force versions
of what they promise."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from postsift.functions.timeparse import parse_created_at
from postsift.operators import flat, measures
from postsift.plans import adhoc, clean, data_flows, jobs, reports
from postsift.plans.corpus import Corpus
from postsift.operators.dimension import UserDimension
from postsift.schemas import LABEL_SETS, USER_COLUMNS, ddl


def test_one_child_per_post_picks_a_real_row_per_key(spark, small_dir):
    c = Corpus(spark, small_dir)
    kids = {tuple(r) for r in flat.children(c.flat_mentions, c.flat_urls, c.flat_hashtags)
            .select("kind", "source", "search_query", "tweet_id", "value", "username").collect()}
    got = clean.one_child_per_post(spark, small_dir).collect()
    keys = [tuple(r)[:4] for r in got]
    assert len(keys) == len(set(keys))
    assert set(keys) == {k[:4] for k in kids}
    assert all(tuple(r) in kids for r in got)


def _check_loaded_posts(rows, expected_posts):
    assert rows.count() == expected_posts.count()
    for task, labels in LABEL_SETS.items():
        assert rows.where(F.col("text").isNull() != F.col(task).isNull()).count() == 0
        assert rows.where(F.col(task).isNotNull() & ~F.col(task).isin(labels)).count() == 0
    by_text = rows.where(F.col("text").isNotNull()).groupBy("text").agg(
        *[F.count_distinct(t).alias(t) for t in LABEL_SETS])
    assert by_text.where(" OR ".join(f"{t} > 1" for t in LABEL_SETS)).count() == 0


def test_load_export_run_rows(spark, small_dir, tmp_dir):
    c = Corpus(spark, small_dir)
    run_posts = c.run_posts("dataset", "maelis")
    rows = jobs.load_export_run(spark, small_dir, warehouse_dir=f"{tmp_dir}/wh").cache()
    _check_loaded_posts(rows, run_posts)
    assert rows.where(F.col("reply_count").isNotNull() | F.col("quote_count").isNotNull()).count() == 0
    want = run_posts.select("tweet_id", "like_count", parse_created_at("created_at").alias("t"))
    got = rows.select("tweet_id", "like_count", F.col("created_at").alias("t"))
    assert sorted(want.collect()) == sorted(got.collect())


def test_load_api_run_rows(spark, small_dir, tmp_dir):
    c = Corpus(spark, small_dir)
    rows = jobs.load_api_run(spark, small_dir, warehouse_dir=f"{tmp_dir}/wh").cache()
    _check_loaded_posts(rows, c.api_posts_in_languages)
    assert rows.where(F.col("language") != "en").count() == 0


def test_discover_schema_lists_every_leaf(spark, small_dir):
    rows = clean.discover_schema(spark, small_dir).collect()
    export = {r.path: r.type for r in rows if r.table == "export_rows"}
    assert export["payload_hash"] == "string" and export["retweet_count"] == "int"
    assert export["is_retweet"] == "boolean" and export["emitted_at"] == "timestamp"
    assert len(export) == len(spark.read.parquet(f"{small_dir}/export_rows.parquet").columns)
    pages = {r.path for r in rows if r.table == "api_pages"}
    assert "payload.includes.users[].public_metrics.tweet_count" in pages
    assert "payload.meta.next_token" in pages


def test_validation_splits_every_row_once(spark, small_dir):
    from postsift.operators import validate

    rows = spark.read.parquet(f"{small_dir}/export_rows.parquet")
    checked = validate.check_rules(rows, validate.export_rules())
    valid, quarantine = validate.split_valid(checked)
    assert valid.count() + quarantine.count() == rows.count()
    assert valid.columns == rows.columns
    assert quarantine.where(F.size("failed_rules") == 0).count() == 0


def test_valid_records_are_stored_unchanged(spark, small_dir, tmp_dir):
    data_flows.validate_export_records(spark, small_dir, f"{tmp_dir}/checked")
    valid = spark.read.parquet(f"{tmp_dir}/checked/valid")
    landed = spark.read.parquet(f"{small_dir}/export_rows.parquet")
    assert valid.columns == landed.columns and 0 < valid.count() < landed.count()
    assert valid.exceptAll(landed).count() == 0


def test_hierarchy_of_nothing_has_its_total(spark):
    empty = spark.createDataFrame([], "type string, annotation string")
    assert [tuple(r) for r in measures.hierarchy(empty, "type", "annotation").collect()] == [(None, None, 2, 0)]


def test_users_ask_their_own_sql(spark, small_dir):
    assert adhoc.sql_over_star(spark, small_dir, "SELECT count(*) AS n FROM users").first().n > 0


def test_unparsed_times_are_counted(spark, small_dir):
    seen = Observation()
    rows = clean.parse_created_at(spark, small_dir, seen).collect()
    assert seen.get["unparsed"] == sum(r.parsed_at is None for r in rows) > 0


def test_merge_replaces_only_touched_parts(spark, tmp_dir):
    users = UserDimension(spark, f"{tmp_dir}/users", parts=8)
    rows = [(str(i), f"n{i}", None, None, 1, 1, 5, 1) for i in range(40)]
    shape = ddl(USER_COLUMNS)
    users.merge(spark.createDataFrame(rows, shape))
    files = set(users.read().inputFiles())
    new = [("3", "new", None, None, 1, 1, 6, 1), ("3", "old", None, None, 1, 1, 4, 1), (None, "x", None, None, 1, 1, 1, 1)]
    for _ in range(2):
        users.merge(spark.createDataFrame(new, shape))
        assert {r.user_id: r.name for r in users.read().collect()} == {r[0]: r[1] for r in rows} | {"3": "new"}
        assert len(files - set(users.read().inputFiles())) == 1


def test_run_overlap_without_keyword_runs(spark, small_dir, tmp_dir):
    spark.read.parquet(f"{small_dir}/export_rows.parquet").limit(5).write.parquet(f"{tmp_dir}/export_rows.parquet")
    spark.read.parquet(f"{small_dir}/keyword_runs.parquet").where("keyword IS NULL").write.parquet(f"{tmp_dir}/keyword_runs.parquet")
    assert reports.run_overlap(spark, tmp_dir).count() == 0
