"""Normalisation of nested search response pages into clean relations.

A page holds an array of posts (``payload.data``) and a side array of
users (``payload.includes.users``). Null or empty arrays yield no rows.
Only the fields used are selected before exploding, so the Parquet scan
reads just those nested columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.operators.flat import USER_FIELDS, USER_SNAPSHOT_ORDER, latest_snapshot

RUN = ["source", "search_query"]

API_USER_ORDER = USER_SNAPSHOT_ORDER[:5] + [("location", "asc")] + USER_SNAPSHOT_ORDER[5:]


def _run_columns(source: str, search_query: str):
    return [F.lit(source).alias("source"), F.lit(search_query).alias("search_query")]


# Fields of a post each relation needs, as paths under a post element.
POST_FIELDS = {
    "id": "id", "author_id": "author_id", "created_at": "created_at", "lang": "lang",
    "text": "text", "public_metrics": "public_metrics",
}


def page_posts(pages: DataFrame, source: str, search_query: str,
               fields: dict[str, str] | None = None) -> DataFrame:
    """One row per post element, as a struct column ``p``, with run columns.

    Only the requested fields are read: each is selected as an array over
    the page's posts (``payload.data.<path>``), which Parquet prunes to
    those nested columns, and the arrays are zipped back into posts.
    """
    fields = fields or POST_FIELDS
    zipped = F.arrays_zip(*[F.col(f"payload.data.{path}").alias(name) for name, path in fields.items()])
    return pages.select(*_run_columns(source, search_query), F.explode(zipped).alias("p"))


def api_posts(posts: DataFrame) -> DataFrame:
    """Clean posts with lifted counters, whole-row distinct."""
    return posts.select(
        F.col("p.id").alias("tweet_id"), *RUN, F.col("p.author_id").alias("user_id"),
        F.col("p.created_at").alias("created_at"), F.col("p.lang").alias("language"),
        F.col("p.text").alias("text"),
        F.col("p.public_metrics.retweet_count").alias("retweet_count"),
        F.col("p.public_metrics.reply_count").alias("reply_count"),
        F.col("p.public_metrics.like_count").alias("like_count"),
        F.col("p.public_metrics.quote_count").alias("quote_count"),
    ).distinct()


def api_users(pages: DataFrame, source: str, search_query: str) -> DataFrame:
    """One user per id: the snapshot with the highest post count."""
    needed = ["id", "name", "username", "description", "location", "public_metrics"]
    users = pages.select(F.explode(F.arrays_zip(
        *[F.col(f"payload.includes.users.{f}").alias(f) for f in needed])).alias("u"))
    snapshots = users.select(
        *_run_columns(source, search_query),
        F.col("u.id").alias("user_id"), F.col("u.name").alias("name"),
        F.col("u.username").alias("username"), F.col("u.description").alias("description"),
        F.col("u.location").alias("location"),
        F.col("u.public_metrics.followers_count").alias("followers_count"),
        F.col("u.public_metrics.following_count").alias("following_count"),
        F.col("u.public_metrics.tweet_count").alias("tweet_count"),
        F.col("u.public_metrics.listed_count").alias("listed_count"),
    )
    best = latest_snapshot(snapshots, RUN + ["user_id"], API_USER_ORDER)
    return best.select(*RUN, *USER_FIELDS, "location")


def _unnest(pages: DataFrame, source: str, search_query: str, array_field: str,
            alias: str = "e") -> DataFrame:
    """One row per element of a post's array field, with the post id."""
    posts = page_posts(pages, source, search_query, {"id": "id", "items": array_field})
    return posts.select(*RUN, F.col("p.id").alias("tweet_id"), F.explode("p.items").alias(alias))


def api_mentions(pages: DataFrame, source: str, search_query: str) -> DataFrame:
    return (_unnest(pages, source, search_query, "entities.mentions")
            .select(*RUN, "tweet_id", F.col("e.id").alias("user_id"),
                    F.col("e.username").alias("username"))
            .dropna("any").distinct())


def api_annotations(pages: DataFrame, source: str, search_query: str,
                    threshold: float = 0.9) -> DataFrame:
    """Entity annotations with probability strictly above ``threshold``."""
    return (_unnest(pages, source, search_query, "entities.annotations")
            .where(F.col("e.probability") > F.lit(threshold))
            .select(*RUN, "tweet_id", F.col("e.type").alias("type"),
                    F.col("e.normalized_text").alias("annotation"))
            .dropna("any").distinct())


def api_context_annotations(pages: DataFrame, source: str, search_query: str) -> DataFrame:
    return (_unnest(pages, source, search_query, "context_annotations")
            .select(*RUN, "tweet_id", F.col("e.domain.name").alias("domain"),
                    F.col("e.entity.name").alias("entity"))
            .dropna("any").distinct())


def api_urls(pages: DataFrame, source: str, search_query: str) -> DataFrame:
    """Links by display form; a null display form is kept."""
    return (_unnest(pages, source, search_query, "entities.urls")
            .select(*RUN, "tweet_id", F.col("e.display_url").alias("display_url"))
            .distinct())


def api_hashtags(pages: DataFrame, source: str, search_query: str) -> DataFrame:
    """Hashtags with case kept; a null tag is kept."""
    return (_unnest(pages, source, search_query, "entities.hashtags")
            .select(*RUN, "tweet_id", F.col("e.tag").alias("tag"))
            .distinct())


def filter_language(posts: DataFrame, languages) -> DataFrame:
    """Posts whose language is one of ``languages`` (exact); None keeps all."""
    if languages is None:
        return posts
    return posts.where(F.col("language").isin(list(languages)))
