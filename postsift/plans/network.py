"""Network analytics: influence rank and communities of the mention network, and reply threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators import graph, threads
from postsift.plans.corpus import Corpus


def mention_network(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return graph.mention_edges(c.flat_posts, c.flat_split_mentions)


def user_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pagerank(mention_network(spark, data_dir))


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.connected_components(mention_network(spark, data_dir))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people answer each opening post, how deep, and with which sentiment."""
    c = Corpus(spark, data_dir)
    posts = c.landing.export_rows.select(
        F.col("status_id").alias("tweet_id"), "user_id", F.col("reply_to_status_id").alias("reply_to"))
    return threads.thread_report(posts, c.current_labels)
