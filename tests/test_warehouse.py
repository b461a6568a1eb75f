"""Loading runs: partition overwrite, idempotent reloads, append mode."""

from pyspark.sql import functions as F

from postsift.plans import jobs
from postsift.plans.corpus import Corpus
from postsift.plans.labelling import label_model
from postsift.plans.warehouse import TableSet, warehouse
from postsift.session import PARTITION_ROWS, spread


def counts(wh, runs):
    return {(r.source, r.search_query, r.table): r.rows for r in wh.partition_counts(runs).collect()}


def test_reload_is_idempotent_and_isolated(spark, small_dir, tmp_dir):
    c = Corpus(spark, small_dir)
    wh = warehouse(spark, f"{tmp_dir}/wh")
    model = label_model(c)
    maelis, oren = ("dataset", "maelis"), ("dataset", "oren")
    jobs.load_flat_run(wh, c, maelis, model)
    once = counts(wh, [maelis])
    jobs.load_flat_run(wh, c, oren, model)
    oren_files = sorted(r[0] for r in spark.sql(
        f"SELECT DISTINCT input_file_name() FROM {wh.name('tweets')} WHERE search_query = 'oren'").collect())
    jobs.load_flat_run(wh, c, maelis, model)
    assert counts(wh, [maelis]) == once
    assert once[("dataset", "maelis", "tweets")] == c.run_posts(*maelis).count()
    again = sorted(r[0] for r in spark.sql(
        f"SELECT DISTINCT input_file_name() FROM {wh.name('tweets')} WHERE search_query = 'oren'").collect())
    assert again == oren_files
    jobs.load_flat_run(wh, c, maelis, model, mode="append")
    doubled = counts(wh, [maelis])
    assert all(doubled[k] == 2 * v for k, v in once.items())


def test_empty_run_clears_its_partition(spark, tmp_dir):
    ts = TableSet(spark, f"{tmp_dir}/t", {"urls": [("tweet_id", "string"), ("display_url", "string")]}).create()
    rows = spark.createDataFrame([("1", "x", "s", "a"), ("2", "y", "s", "b")],
                                 "tweet_id string, display_url string, source string, search_query string")
    assert ts.load("urls", rows, [("s", "a"), ("s", "b")]) == {("s", "a"): 1, ("s", "b"): 1}
    assert ts.load("urls", rows.where(F.col("search_query") == "b"), [("s", "a")]) == {("s", "a"): 0}
    left = sorted((r.search_query, r.tweet_id) for r in ts.table("urls").collect())
    assert left == [("b", "2")]
    reopened = TableSet(spark, f"{tmp_dir}/t", ts.tables, database="reopened_later").create()
    assert [r.tweet_id for r in reopened.table("urls").collect()] == ["2"]


def test_normalize_job_rerun_changes_nothing(spark, small_dir, tmp_dir):
    first = sorted(jobs.normalize_flat_export(spark, small_dir, f"{tmp_dir}/clean").collect())
    second = sorted(jobs.normalize_flat_export(spark, small_dir, f"{tmp_dir}/clean").collect())
    assert first == second


def test_scan_clean_reads_back_one_run(spark, small_dir, tmp_dir):
    from postsift.plans.corpus import Corpus
    from postsift.plans.warehouse import clean_zone, scan_clean

    zone_dir = f"{tmp_dir}/clean"
    jobs.normalize_flat_export(spark, small_dir, zone_dir)
    zone = clean_zone(spark, zone_dir)
    got = scan_clean(zone, "hashtags", [("dataset", "oren")])
    want = Corpus(spark, small_dir).flat_hashtags.where(F.col("search_query") == "oren")
    assert sorted(got.select("tweet_id", "tag").collect()) == sorted(want.select("tweet_id", "tag").collect())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_each_text_is_labelled_once(spark):
    scored = []

    class Model:
        labels = {"entity": ["person"]}

        def transform(self, rows, text_col="text", tasks=None, score_tasks=()):
            scored.append(rows.where(f"{text_col} = 'a b'").count())
            return rows.select("*", *(F.when(F.col(text_col).isNotNull(), F.lit("person")).alias(t) for t in tasks),
                               *(F.lit(0.9).alias(f"{t}_score") for t in score_tasks))
    posts = spark.createDataFrame([(i, "a b" if i else None, None) for i in range(5)],
                                  "tweet_id int, text string, created_at string")
    got = jobs.labelled_posts(posts, Model()).collect()
    assert scored == [1, 2]  # the text itself; then the text as a whole and as its only phrase
    assert sorted((r.tweet_id, r.topic, r.entity) for r in got) == [(0, None, None)] + [
        (i, "person", "person") for i in range(1, 5)]


def test_larger_inputs_are_dealt_over_more_partitions(spark):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(setting, None)
    with spread(spark, 50 * PARTITION_ROWS + 1):
        assert spark.conf.get(setting) == "51"
    with spread(spark, 1):
        assert spark.conf.get(setting) == spark.conf.get("spark.sql.shuffle.partitions")
    assert spark.conf.get(setting, None) == before
