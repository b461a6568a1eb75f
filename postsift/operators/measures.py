"""Dashboard figures over the frames of any star.

``rows`` are post rows, each counting (a post landed twice with other counters
counts twice), with ``post_time``. ``labelled`` are post rows with the columns
sentiment, emotion, topic and entity; rows without a label don't count. Top-k
figures use a total order, so ranks are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.operators import graph, star
from postsift.operators.labels import LABEL_TASKS
from postsift.schemas import SENTIMENTS

GRAINS = ("day", "hour")


def summary(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("posts"), F.min("post_time").alias("first_at"),
                    F.max("post_time").alias("last_at"))


def volume(rows: DataFrame, grain: str) -> DataFrame:
    bucket = F.to_date("post_time") if grain == "day" else F.date_trunc(grain, "post_time")
    return rows.where(F.col("post_time").isNotNull()).groupBy(bucket.alias(grain)).agg(
        F.count(F.lit(1)).alias("posts"))


def sentiment_score(label: str = "sentiment") -> Column:
    c = F.col(label)
    return F.when(c == "positive", 1).when(c == "neutral", 0).when(c == "negative", -1)


def mean_score(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("sentiment").isNotNull()).agg(
        F.count(F.lit(1)).alias("posts"), F.avg(sentiment_score()).cast("double").alias("mean_score"))


def totals(labelled: DataFrame) -> DataFrame:
    return labelled.agg(*[F.count_if(F.col("sentiment") == s).alias(s) for s in SENTIMENTS])


def distribution(labelled: DataFrame) -> DataFrame:
    long = labelled.select(*LABEL_TASKS).unpivot([], LABEL_TASKS, "task", "label")
    return (long.where(F.col("label").isNotNull())
            .groupBy("task", "label").agg(F.count(F.lit(1)).alias("posts")))


def timeline(labelled: DataFrame, label: str) -> DataFrame:
    """Posts per label, by day and by hour, from one scan: each row is emitted once per grain."""
    rows = labelled.where(F.col("post_time").isNotNull() & F.col(label).isNotNull())
    grains = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.date_trunc(g, "post_time").alias("bucket"))
                                 for g in GRAINS]))
    return (rows.select(grains.alias("g"), label)
            .groupBy(F.col("g.grain").alias("grain"), F.col("g.bucket").alias("bucket"), label)
            .agg(F.count(F.lit(1)).alias("posts")))


def dominant_sentiment(labelled: DataFrame) -> DataFrame:
    """Most frequent sentiment per user; ties to the alphabetically first."""
    rows = labelled.where(F.col("user_id").isNotNull() & F.col("sentiment").isNotNull())
    counts = rows.groupBy("user_id", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("user_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("sentiment"))).alias("b"),
        F.sum("n").alias("posts"))
    return best.select("user_id", F.col("b.sentiment").alias("sentiment"), "posts")


def stats_by_sentiment(labelled: DataFrame, users: DataFrame) -> DataFrame:
    joined = dominant_sentiment(labelled).select("user_id", "sentiment").join(users.hint("merge"), "user_id")
    return joined.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("followers_count").alias("avg_followers"),
        F.avg("following_count").alias("avg_following"),
        F.avg("tweet_count").alias("avg_tweet_count"),
        F.avg("listed_count").alias("avg_listed"))


def ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Top ``k`` rows under a total order, with rank 1..k.

    The limit is planned as a per-partition top-k merged on one task, so
    only k rows per partition travel; the rank window then sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_followed(users: DataFrame, posts: DataFrame, k: int) -> DataFrame:
    top = ranked(star.authors_of(users, posts), [F.col("followers_count").desc_nulls_last(), F.col("user_id").asc()], k)
    return top.select("rank", "user_id", "username", "name", "followers_count", "following_count",
                      "tweet_count", "listed_count")


def most_liked(posts: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """The posts with most likes, then retweets; only the winners' texts are looked up in ``texts``."""
    top = ranked(star.post_facts(posts), [F.col("likes").desc(), F.col("retweets").desc(), F.col("tweet_id").asc()], k)
    return top.join(star.texts_of(texts, top, k), "tweet_id", "left").select(
        "rank", "tweet_id", "author", F.col("likes").alias("like_count"),
        F.col("retweets").alias("retweet_count"), "text").orderBy("rank")


def most_shared(children: DataFrame, value: str, k: int) -> DataFrame:
    """The values of a child relation that most posts carry."""
    counts = children.groupBy(value).agg(F.count_distinct("tweet_id").alias("posts"))
    return ranked(counts, [F.col("posts").desc(), F.col(value).asc()], k).select("rank", value, "posts")


def top_mention_edges(posts: DataFrame, split_mentions: DataFrame, k: int) -> DataFrame:
    edges = graph.weighted_mention_edges(posts, split_mentions)
    return edges.orderBy(F.col("likes").desc(), F.col("author").asc(), F.col("mentioned").asc()).limit(k).select(
        "author", "mentioned", "likes", "posts")


def hierarchy(rows: DataFrame, outer: str, inner: str) -> DataFrame:
    """Counts per pair (level 0), per ``outer`` value (1) and in total (2)."""
    grouped = rows.rollup(outer, inner).agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    parts = grouped.select(outer, inner, level.cast("int").alias("level"), "n").where("level < 2")
    # A rollup of no rows has no total, so the total is counted on its own.
    total = rows.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(None).cast("string").alias(outer), F.lit(None).cast("string").alias(inner),
        F.lit(2).alias("level"), "n")
    return parts.unionByName(total)
