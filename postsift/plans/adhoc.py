"""Ad-hoc SQL over the star, with saved queries as virtual datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postsift.operators import neardup
from postsift.plans.corpus import Corpus
from postsift.sources.landing import Landing
from pyspark.sql import functions as F


def register_star(spark: SparkSession, corpus: Corpus) -> list[str]:
    """Register the star's relations as temporary views; returns their names."""
    views = {
        "posts": corpus.report_posts,
        "users": corpus.users,
        "mentions": corpus.flat_mentions,
        "urls": corpus.flat_urls,
        "hashtags": corpus.flat_hashtags,
        "labels": corpus.current_labels,
        "api_posts": corpus.api_posts,
        "annotations": corpus.api_annotations,
        "context_annotations": corpus.api_context_annotations,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def save_virtual_dataset(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Save a query under a name so that later SQL can select from it."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {sql}")
    return spark.table(name)


# A saved dataset: labelled post rows per run and day.
DAILY_LABELLED_SQL = """
SELECT p.search_query, to_date(p.post_time) AS day, l.sentiment, count(*) AS posts
FROM posts p JOIN labels l ON p.tweet_id = l.tweet_id
WHERE p.post_time IS NOT NULL
GROUP BY p.search_query, to_date(p.post_time), l.sentiment
"""

# Ad-hoc question asked of the saved dataset: the positive share per run.
POSITIVE_SHARE_SQL = """
SELECT search_query, sum(posts) AS labelled_posts,
       sum(CASE WHEN sentiment = 'positive' THEN posts ELSE 0 END) / sum(posts) AS positive_share
FROM daily_labelled GROUP BY search_query
"""


def sql_over_star(spark: SparkSession, data_dir: str, sql: str = POSITIVE_SHARE_SQL) -> DataFrame:
    """The result of ``sql`` over the star's views and the saved dataset ``daily_labelled``."""
    register_star(spark, Corpus(spark, data_dir))
    save_virtual_dataset(spark, "daily_labelled", DAILY_LABELLED_SQL)
    return spark.sql(sql)


def near_duplicate_records(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of search records whose texts are nearly the same."""
    records = Landing(spark, data_dir).search_records
    texts = records.groupBy("id").agg(F.min("text").alias("text"))
    return neardup.similar_pairs(texts, threshold)
