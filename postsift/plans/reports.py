"""Dashboard reports over the landed posts of all flat runs.

Report posts are the clean post rows, each counting (a post landed under two
runs counts twice, as the dashboards always have). Labelled rows are report
rows whose post has a current human label. ``dashboard`` gives the same
reports for a loaded warehouse and its predicted labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators import graph, measures, runs
from postsift.plans.corpus import Corpus


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.summary(Corpus(spark, data_dir).report_rows)


def volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.volume(Corpus(spark, data_dir).report_rows, "day")


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.volume(Corpus(spark, data_dir).report_rows, "hour")


def mean_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.mean_score(Corpus(spark, data_dir).labelled_rows)


def sentiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.totals(Corpus(spark, data_dir).labelled_rows)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.distribution(Corpus(spark, data_dir).labelled_rows)


def sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.timeline(Corpus(spark, data_dir).labelled_rows, "sentiment")


def emotion_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.timeline(Corpus(spark, data_dir).labelled_rows, "emotion")


def sentiment_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment of the posts of each keyword run."""
    c = Corpus(spark, data_dir)
    wanted = c.keyword_runs.where((F.col("format") == "flat") & F.col("keyword").isNotNull()).select(
        "source", "search_query").distinct()
    rows = (c.labelled_rows.join(wanted, ["source", "search_query"], "left_semi")
            .where(F.col("post_time").isNotNull() & F.col("sentiment").isNotNull()))
    return (rows.groupBy("search_query", F.to_date("post_time").alias("day"), "sentiment")
            .agg(F.count(F.lit(1)).alias("posts")))


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    tags = c.flat_hashtags.where(F.col("tag") != "").select("tag", "tweet_id").distinct()
    labelled = c.current_labels.where(F.col("sentiment").isNotNull()).select("tweet_id", "sentiment")
    return (tags.join(labelled, "tweet_id")
            .groupBy("tag", "sentiment").agg(F.count(F.lit(1)).alias("posts")))


def user_dominant_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.dominant_sentiment(Corpus(spark, data_dir).labelled_rows)


def user_stats_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return measures.stats_by_sentiment(c.labelled_rows, c.users)


def top_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    c = Corpus(spark, data_dir)
    return measures.most_followed(c.users, c.flat_posts, k)


def top_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    posts = Corpus(spark, data_dir).flat_posts
    return measures.most_liked(posts, posts, k)


def top_hashtags(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return measures.most_shared(Corpus(spark, data_dir).flat_hashtags.where(F.col("tag") != ""), "tag", k)


def top_urls(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return measures.most_shared(Corpus(spark, data_dir).flat_urls, "display_url", k)


def mention_graph_edges(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    c = Corpus(spark, data_dir)
    return measures.top_mention_edges(c.flat_posts, c.flat_split_mentions, k)


def mention_graph_nodes(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return graph.edge_nodes(mention_graph_edges(spark, data_dir, k))


def annotation_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.hierarchy(Corpus(spark, data_dir).api_annotations, "type", "annotation")


def context_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.hierarchy(Corpus(spark, data_dir).api_context_annotations, "domain", "entity")


def run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and authors that each pair of keyword runs shares, to judge new runs before they are set up.

    A run holds every landed record that contains its keyword. Each record's
    list of runs is gathered per post and per author first, so a pair is counted
    once for each and no two records are ever joined.
    """
    c = Corpus(spark, data_dir)
    known = runs.keyword_runs_of(c.keyword_runs)
    named = F.array(*(F.struct(F.lit(r.stream).alias("stream"), F.lit(r.keyword).alias("keyword")) for r in known)
                    ).cast("array<struct<stream:string,keyword:string>>")
    held = F.transform(F.filter(named, lambda r: F.instr("text", r["keyword"]) > 0), lambda r: r["stream"])
    rows = c.landing.export_rows.select("status_id", "user_id", F.explode(held).alias("stream"))
    streams = spark.createDataFrame([(r.stream,) for r in known], "stream string").distinct()
    pairs = streams.select(F.col("stream").alias("stream_a")).join(
        streams.select(F.col("stream").alias("stream_b")), F.col("stream_a") < F.col("stream_b"))
    for name, key in (("posts", "status_id"), ("authors", "user_id")):
        member = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set("stream").alias("a"))
        both = (member.select(F.explode("a").alias("stream_a"), "a").select("stream_a", F.explode("a").alias("stream_b"))
                .groupBy("stream_a", "stream_b").agg(F.count(F.lit(1)).alias("n")))
        own = both.where(F.col("stream_a") == F.col("stream_b"))
        pairs = (pairs.join(own.select("stream_a", F.col("n").alias(f"{name}_a")), "stream_a", "left")
                 .join(own.select("stream_b", F.col("n").alias(f"{name}_b")), "stream_b", "left")
                 .join(both.withColumnRenamed("n", f"shared_{name}"), ["stream_a", "stream_b"], "left"))
    return pairs.fillna(0).select("stream_a", "stream_b", "posts_a", "posts_b", "shared_posts",
                                  "authors_a", "authors_b", "shared_authors")


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that carry each pair of different hashtags together, for related tags.

    A post's tags are gathered first and paired within the post, so a tag that
    most posts carry is no hot join key.
    """
    tags = Corpus(spark, data_dir).flat_hashtags.where(F.col("tag") != "")
    sets = tags.groupBy("tweet_id").agg(F.sort_array(F.collect_set("tag")).alias("tags"))
    pairs = sets.select(F.explode("tags").alias("tag_a"), "tags").select("tag_a", F.explode("tags").alias("tag_b"))
    return pairs.where(F.col("tag_a") < F.col("tag_b")).groupBy("tag_a", "tag_b").agg(
        F.count(F.lit(1)).alias("posts"))
