"""Queries that copy, validate, export, merge and stream landed data.

Each writes into a fresh folder under the session's shared checkpoint
folder and returns what it wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators import flat, validate
from postsift.operators.dimension import UserDimension
from postsift.plans.corpus import Corpus
from postsift.plans.jobs import POST_OUTPUT
from postsift.plans.labelling import label_model
from postsift.session import scratch_dir, stored
from postsift.sources import csv_files, sync
from postsift.sources.landing import Landing
from postsift.streaming import landing_streams as ls
from postsift.streaming.warehouse_stream import StreamedWarehouse, start_warehouse_load

log = logging.getLogger(__name__)


def full_refresh_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination after append, overwrite, append onto an empty destination."""
    land = Landing(spark, data_dir)
    dest = f"{scratch_dir(spark, 'sync')}/export_rows"
    for mode in ("append", "overwrite", "append"):
        sync.sync_full_refresh(land.export_rows, dest, mode)
    return spark.read.parquet(dest)


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination after the whole landing table has streamed across."""
    land = Landing(spark, data_dir)
    work = scratch_dir(spark, "incremental")
    sync.incremental_sync(spark, land.path("export_rows"), f"{work}/dest", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/dest")


def validate_export_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failures per rule.

    Valid records are stored unchanged; the others go to quarantine with the
    names of the rules they fail.
    """
    rules = validate.export_rules()
    valid, quarantine = validate.split_valid(validate.check_rules(Landing(spark, data_dir).export_rows, rules))
    path = out_dir or scratch_dir(spark, "validated")
    valid.write.parquet(f"{path}/valid")
    quarantine.write.parquet(f"{path}/quarantine")
    log.info("valid rows: %s/valid", path)
    counts = (spark.read.schema(quarantine.schema).parquet(f"{path}/quarantine")
              .select(F.explode("failed_rules").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("rows")))
    names = spark.createDataFrame([(r,) for r in rules], "rule string")
    return names.join(counts, "rule", "left").select(
        "rule", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"))


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean posts written as CSV with a header, read back with their schema."""
    posts = Corpus(spark, data_dir).flat_posts
    path = f"{scratch_dir(spark, 'csv')}/posts"
    csv_files.write_csv(posts, path)
    return csv_files.read_csv(spark, path, posts.schema)


# Emission time splitting the stored dimension from the newly landed batch.
MERGE_CUTOFF = "2019-05-01 00:00:00"


def merge_user_snapshots(spark: SparkSession, data_dir: str, cutoff: str = MERGE_CUTOFF,
                         dimension_dir: str | None = None) -> DataFrame:
    """Build the stored user dimension from earlier landings, then upsert the rest in place."""
    rows = Corpus(spark, data_dir).flat_stream_rows
    users = UserDimension(spark, dimension_dir or scratch_dir(spark, "users"))
    for landed in (F.col("emitted_at") < F.lit(cutoff).cast("timestamp"), F.col("emitted_at") >= F.lit(cutoff).cast("timestamp")):
        users.merge(flat.user_snapshots(rows.where(landed)))
    return users.read().drop("part").fillna("", ["description"])


def streaming_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    work = scratch_dir(spark, "dedup")
    stream = ls.read_landing_stream(spark, land.path("export_rows"))
    ls.start_dedup_records(stream, f"{work}/passed", f"{work}/stats",
                           f"{work}/checkpoint").awaitTermination()
    return ls.dedup_result(spark, f"{work}/stats").select(
        "payload_hash", "status_id", "first_emitted_at", "landings")


def streaming_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    work = scratch_dir(spark, "hourly")
    stream = ls.read_landing_stream(spark, land.path("export_rows"))
    ls.start_hourly_volume(stream, f"{work}/log", f"{work}/checkpoint",
                           view="hourly_post_volume").awaitTermination()
    return spark.table("hourly_post_volume").select("hour", "posts")


def hourly_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and their sentiment by hour of post time, after the landing table has streamed past a saved model."""
    c = Corpus(spark, data_dir)
    work = scratch_dir(spark, "hourly-sentiment")
    model = label_model(c, ["sentiment"])
    ls.start_hourly_sentiment(ls.read_landing_stream(spark, c.landing.path("export_rows")), model, f"{work}/log",
                              f"{work}/checkpoint", view="hourly_sentiment").awaitTermination()
    return spark.table("hourly_sentiment")


def streaming_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    work = scratch_dir(spark, "hashtags")
    stream = ls.read_landing_stream(spark, land.path("export_rows"))
    ls.start_hashtag_counts(stream, f"{work}/log", f"{work}/checkpoint").awaitTermination()
    return ls.current_counts(spark, f"{work}/log", ["tag"], "posts").select("tag", "posts")


def streaming_warehouse_load(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Stream the landing table into a labelled warehouse; its post rows of every flat run."""
    c = Corpus(spark, data_dir)
    work = location or scratch_dir(spark, "streamed-warehouse")
    loaded = StreamedWarehouse(spark, work)
    start_warehouse_load(ls.read_landing_stream(spark, c.landing.path("export_rows")), c.keyword_runs, loaded,
                         label_model(c), f"{work}/checkpoint").awaitTermination()
    log.info("post times that could not be parsed: %d", loaded.unparsed_times())
    return loaded.table("tweets").select(*POST_OUTPUT)
