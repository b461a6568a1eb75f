"""Star operations: semi-joins from posts to users and children, the
author join, dashboard slicing and the union of sources.

Posts repeat (re-landed with new counters, or under several runs), so
joins go through distinct keys: a semi-join never multiplies rows and the
author side is one row per user.

Both sides of these joins grow with the posts. They ask for merge joins, since
Spark judges a side by its compressed files and may otherwise gather ids of
all posts on the driver to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.schemas import CLEAN_POST_COLUMNS, conform


def authors_of(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Users who wrote at least one of ``posts`` (left semi-join).

    The author keys are made distinct first: partial aggregation collapses
    a very active account before the shuffle, so the join never sees it
    as a hot key.
    """
    keys = posts.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return users.join(keys.hint("merge"), "user_id", "left_semi")


def children_of(child: DataFrame, posts: DataFrame) -> DataFrame:
    """Rows of a child relation whose post is one of ``posts`` (distinct ids)."""
    return child.join(posts.select("tweet_id").distinct().hint("merge"), "tweet_id", "left_semi")


def attach_authors(posts: DataFrame, users: DataFrame, columns=("username", "followers_count")) -> DataFrame:
    """Every post row with its author's attributes; unmatched posts keep nulls.

    ``users`` must hold one row per ``user_id`` (as ``users_across_runs``
    does), so the left join keeps the row count of ``posts``.
    """
    return posts.join(users.select("user_id", *columns), "user_id", "left")


def slice_posts(posts: DataFrame, languages=None, start=None, end=None,
                time_col: str = "post_time") -> DataFrame:
    """Dashboard filter: language in a list and time in [start, end)."""
    cond = F.lit(True)
    if languages is not None:
        cond = cond & F.col("language").isin(list(languages))
    if start is not None:
        cond = cond & (F.col(time_col) >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col(time_col) < F.lit(end).cast("timestamp"))
    return posts.where(cond)


def union_sources(*post_frames: DataFrame) -> DataFrame:
    """Bag union of clean posts by column name, in the eleven-column shape."""
    frames = [conform(df, CLEAN_POST_COLUMNS) for df in post_frames]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def post_facts(posts: DataFrame) -> DataFrame:
    """One row per post id: likes and retweets (largest non-null, else 0)
    and author (smallest non-null id). Text is left out so that it is not
    shuffled; ``texts_of`` fetches it for the few posts that need it."""
    return posts.groupBy("tweet_id").agg(
        F.coalesce(F.max("like_count").cast("bigint"), F.lit(0).cast("bigint")).alias("likes"),
        F.coalesce(F.max("retweet_count").cast("bigint"), F.lit(0).cast("bigint")).alias("retweets"),
        F.min("user_id").alias("author"),
    )


def texts_of(posts: DataFrame, ids: DataFrame, max_ids: int) -> DataFrame:
    """One non-null text (the smallest) for each post in ``ids``.

    ``ids`` holds at most ``max_ids`` rows (a top-k result), so it is
    broadcast and only those posts' rows reach the aggregation.
    """
    small = F.broadcast(ids.select("tweet_id").limit(max_ids))
    return posts.join(small, "tweet_id", "left_semi").groupBy("tweet_id").agg(
        F.min("text").alias("text"))
