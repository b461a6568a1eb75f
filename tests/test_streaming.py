"""Streaming jobs: restart from checkpoints, landings split over files."""

from pyspark.sql import functions as F

from postsift.plans import labelling
from postsift.plans.corpus import Corpus
from postsift.sources import sync
from postsift.streaming import landing_streams as ls
from postsift.streaming.slices import SliceLog
from tests.helpers import bag


def land_in_parts(spark, src, folder, parts):
    """Split landed rows by emission time into ``parts`` files, landed in order."""
    rows = spark.read.parquet(src)
    bounds = rows.select(F.percentile_approx(F.unix_micros("emitted_at"),
                                             [i / parts for i in range(1, parts)])).first()[0]
    edges = [None] + list(bounds) + [None]
    out = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.unix_micros("emitted_at") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.unix_micros("emitted_at") <= edges[i + 1])
        out.append(rows.where(cond))
    return out


def test_incremental_sync_restarts_and_halves(spark, small_dir, tmp_dir):
    src = f"{small_dir}/export_rows.parquet"
    first, second = land_in_parts(spark, src, tmp_dir, 2)
    landing = f"{tmp_dir}/landing"
    first.coalesce(1).write.mode("append").parquet(landing)
    sync.incremental_sync(spark, landing, f"{tmp_dir}/dest", f"{tmp_dir}/ck", files_per_batch=1)
    after_first = spark.read.parquet(f"{tmp_dir}/dest").count()
    second.coalesce(1).write.mode("append").parquet(landing)
    sync.incremental_sync(spark, landing, f"{tmp_dir}/dest", f"{tmp_dir}/ck", files_per_batch=1)
    sync.incremental_sync(spark, landing, f"{tmp_dir}/dest", f"{tmp_dir}/ck", files_per_batch=1)
    full = spark.read.parquet(src)
    assert after_first == first.count()
    assert bag(spark.read.parquet(f"{tmp_dir}/dest").collect()) == bag(full.collect())


def test_running_counts_survive_restart(spark, small_dir, tmp_dir):
    src = f"{small_dir}/export_rows.parquet"
    parts = land_in_parts(spark, src, tmp_dir, 3)
    landing = f"{tmp_dir}/landing"
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(landing)
        stream = ls.read_landing_stream(spark, landing, files_per_batch=1)
        ls.start_hourly_volume(stream, f"{tmp_dir}/hours", f"{tmp_dir}/ck_h").awaitTermination()
        stream = ls.read_landing_stream(spark, landing, files_per_batch=1)
        ls.start_hashtag_counts(stream, f"{tmp_dir}/tags", f"{tmp_dir}/ck_t").awaitTermination()
        stream = ls.read_landing_stream(spark, landing, files_per_batch=1)
        ls.start_dedup_records(stream, f"{tmp_dir}/passed", f"{tmp_dir}/stats",
                               f"{tmp_dir}/ck_d").awaitTermination()
    batch = spark.read.parquet(src)
    hours = ls.hourly_posts(batch)
    assert bag(ls.current_counts(spark, f"{tmp_dir}/hours", ["hour"], "posts")
               .select("hour", "posts").collect()) == bag(hours.collect())
    tags = ls.tag_posts(batch)
    assert bag(ls.current_counts(spark, f"{tmp_dir}/tags", ["tag"], "posts")
               .select("tag", "posts").collect()) == bag(tags.collect())
    passed = spark.read.parquet(f"{tmp_dir}/passed")
    assert passed.count() == batch.select("payload_hash").distinct().count()
    assert passed.select("payload_hash").distinct().count() == passed.count()
    stats = ls.dedup_result(spark, f"{tmp_dir}/stats")
    want = batch.groupBy("payload_hash").agg(F.min("status_id"), F.min("emitted_at"), F.count(F.lit(1)))
    assert bag(stats.collect()) == bag(want.collect())


def test_first_landing_passes_from_a_batch_of_several_files(spark, small_dir, tmp_dir):
    rows = spark.read.parquet(f"{small_dir}/export_rows.parquet")
    landing = f"{tmp_dir}/landing"
    rows.repartition(8).write.parquet(landing)
    ls.start_dedup_records(ls.read_landing_stream(spark, landing), f"{tmp_dir}/passed",
                           f"{tmp_dir}/stats", f"{tmp_dir}/ck").awaitTermination()
    passed = spark.read.parquet(f"{tmp_dir}/passed").select("payload_hash", "emitted_at")
    want = rows.groupBy("payload_hash").agg(F.min("emitted_at"))
    assert bag(passed.collect()) == bag(want.collect())


def test_hourly_view_shows_every_batch(spark, small_dir, tmp_dir):
    first, second = land_in_parts(spark, f"{small_dir}/export_rows.parquet", tmp_dir, 2)
    landing, totals = f"{tmp_dir}/landing", []
    for part in (first, second):
        part.coalesce(1).write.mode("append").parquet(landing)
        ls.start_hourly_volume(ls.read_landing_stream(spark, landing), f"{tmp_dir}/hours", f"{tmp_dir}/ck",
                               view="posts_by_hour").awaitTermination()
        totals.append(spark.sql("SELECT sum(posts) FROM posts_by_hour").first()[0])
    assert 0 < totals[0] < totals[1]


def test_view_is_there_after_a_restart_without_new_data(spark, small_dir, tmp_dir):
    landing = f"{tmp_dir}/landing"
    spark.read.parquet(f"{small_dir}/export_rows.parquet").coalesce(1).write.parquet(landing)
    for _ in range(2):
        spark.catalog.dropTempView("restarted_hours")
        ls.start_hourly_volume(ls.read_landing_stream(spark, landing), f"{tmp_dir}/hours", f"{tmp_dir}/ck",
                               view="restarted_hours").awaitTermination()
        assert spark.table("restarted_hours").count() > 0


def test_old_batches_are_merged_and_replays_change_nothing(spark, tmp_dir):
    log = SliceLog(spark, f"{tmp_dir}/log", "k long, n long", lambda rows: rows.groupBy("k").agg(F.max("n").alias("n")), every=3)
    assert log.read().count() == 0
    for i in (0, 1, 1, 2, 2, 3):
        log.write(spark.createDataFrame([(0, i), (i, i)], "k long, n long"), i)
    assert bag(log.read().collect()) == bag([(0, 2), (1, 1), (2, 2), (0, 3), (3, 3)])


def test_hourly_sentiment_takes_back_labels_of_later_texts(spark, small_dir, tmp_dir):
    model = labelling.label_model(Corpus(spark, small_dir), ["sentiment"])
    rows = spark.read.parquet(f"{small_dir}/export_rows.parquet")
    early, late = land_in_parts(spark, f"{small_dir}/export_rows.parquet", tmp_dir, 2)
    want = ls.sentiment_by_hour(ls.first_texts(model.transform(rows, tasks=["sentiment"])))
    for name, parts in (("once", [rows]), ("late-first", [late, early])):
        for part in parts:
            part.coalesce(1).write.mode("append").parquet(f"{tmp_dir}/{name}")
            ls.start_hourly_sentiment(ls.read_landing_stream(spark, f"{tmp_dir}/{name}"), model, f"{tmp_dir}/{name}-log",
                                      f"{tmp_dir}/{name}-ck", view="hours").awaitTermination()
        assert bag(spark.table("hours").collect()) == bag(want.collect())
