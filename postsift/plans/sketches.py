"""Estimates from mergeable sketches, for dashboards over very large data.

Distinct counts use DataSketches HLL (``hll_sketch_agg``), which stays
exact-size for small groups and caps at 2^lg_k registers for large ones,
so a skewed key set (one tag on a third of the posts, millions of rare
ones) costs memory in proportion to what each group holds. Sketches merge,
so daily sketches roll up without rescanning. Quantiles use
``percentile_approx`` (a mergeable quantile summary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.timeparse import parse_created_at
from postsift.plans.corpus import Corpus
from postsift.sources.landing import Landing

LG_K = 14  # relative standard error about 0.8%


def distinct_estimate(col: str, lg_k: int = LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_distinct_authors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = Landing(spark, data_dir).export_rows.select(
        F.to_date(parse_created_at("created_at")).alias("day"), "user_id")
    return (rows.where(F.col("day").isNotNull()).groupBy("day")
            .agg(distinct_estimate("user_id").alias("authors_estimate")))


def approx_like_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of likes per post, per day of the post."""
    rows = Landing(spark, data_dir).export_rows
    posts = (rows.groupBy("status_id")
             .agg(F.max("favorite_count").alias("likes"),
                  F.min(parse_created_at("created_at")).alias("post_time"))
             .where(F.col("likes").isNotNull() & F.col("post_time").isNotNull()))
    q = F.percentile_approx("likes", [0.5, 0.9], accuracy)
    per_day = posts.groupBy(F.to_date("post_time").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), q.alias("q"))
    return per_day.select("day", "posts", F.col("q")[0].cast("int").alias("median_likes"),
                          F.col("q")[1].cast("int").alias("p90_likes"))


def approx_top_hashtags(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    tags = Corpus(spark, data_dir).flat_hashtags.where(F.col("tag") != "")
    est = tags.groupBy("tag").agg(distinct_estimate("tweet_id").alias("posts_estimate"))
    return est.orderBy(F.col("posts_estimate").desc(), F.col("tag").asc()).limit(k)
