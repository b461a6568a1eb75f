"""Normalisation of flat export records into clean relations.

Input is run rows: export records tagged with the run's ``source`` and
``search_query`` (see ``runs``). Every relation carries the run columns,
so all runs are normalised in one pass and written partitioned by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.ordering import best_row

RUN = ["source", "search_query"]

# Order that picks a user's representative snapshot: the highest post
# count stands for the most recent; ties go to the most followers, then
# to the smallest remaining fields (nulls last, strings by code point).
USER_SNAPSHOT_ORDER = [
    ("tweet_count", "desc"), ("followers_count", "desc"), ("name", "asc"),
    ("username", "asc"), ("description", "asc"), ("following_count", "asc"),
    ("listed_count", "asc"),
]
USER_FIELDS = ["user_id", "name", "username", "description", "followers_count",
               "following_count", "tweet_count", "listed_count"]


def flat_posts(run_rows: DataFrame) -> DataFrame:
    """Clean posts: nine projected columns, whole-row distinct.

    A post landed again with new counters, or under two runs, stays
    several rows; exact re-landings collapse (combined before the shuffle).
    """
    return run_rows.select(
        F.col("status_id").alias("tweet_id"), "source", "search_query", "user_id",
        "created_at", F.col("lang").alias("language"), "text", "retweet_count",
        F.col("favorite_count").alias("like_count"),
    ).distinct()


def user_snapshots(rows: DataFrame) -> DataFrame:
    """Author fields of each export record, renamed to the user shape."""
    extra = [c for c in RUN if c in rows.columns]
    return rows.select(
        *extra, "user_id", "name", F.col("screen_name").alias("username"), "description",
        "followers_count", F.col("friends_count").alias("following_count"),
        F.col("statuses_count").alias("tweet_count"), "listed_count",
    )


def latest_snapshot(snapshots: DataFrame, keys: list[str],
                    order=USER_SNAPSHOT_ORDER) -> DataFrame:
    """One snapshot per key under ``order``; rows without id or post count drop."""
    usable = snapshots.where(F.col("user_id").isNotNull() & F.col("tweet_count").isNotNull())
    return best_row(usable, keys, order)


def flat_users(run_rows: DataFrame, fill_description: bool = True) -> DataFrame:
    """One user per run and id, then a null description becomes ''."""
    best = latest_snapshot(user_snapshots(run_rows), RUN + ["user_id"])
    if fill_description:
        best = best.fillna("", ["description"])
    return best.select(*RUN, *USER_FIELDS)


def users_across_runs(rows: DataFrame, fill_description: bool = True) -> DataFrame:
    """One user per id over the rows of all runs together."""
    best = latest_snapshot(user_snapshots(rows.drop(*[c for c in RUN if c in rows.columns])),
                           ["user_id"])
    if fill_description:
        best = best.fillna("", ["description"])
    return best.select(*USER_FIELDS)


def flat_mentions(run_rows: DataFrame) -> DataFrame:
    """Mention cells as they are (several ids stay one value); complete rows only."""
    return (run_rows.where(F.col("mentions_user_id").isNotNull())
            .select(*RUN, F.col("status_id").alias("tweet_id"),
                    F.col("mentions_user_id").alias("user_id"),
                    F.col("mentions_screen_name").alias("username"))
            .dropna("any").distinct())


def flat_split_mentions(run_rows: DataFrame) -> DataFrame:
    """One row per mentioned user: i-th id paired with i-th handle."""
    return split_mentions(run_rows.select(
        *RUN, F.col("status_id").alias("tweet_id"), F.col("mentions_user_id").alias("user_id"),
        F.col("mentions_screen_name").alias("username")))


def split_mentions(mentions: DataFrame) -> DataFrame:
    """Mention rows with their lists of ids and handles taken apart, pair by pair.

    Pairs missing a side (null cell, shorter list) or holding an empty
    piece are dropped.
    """
    pairs = F.arrays_zip(F.split(F.col("user_id"), " ").alias("id"), F.split(F.col("username"), " ").alias("name"))
    others = [c for c in mentions.columns if c not in ("user_id", "username")]
    exploded = (mentions.where(F.col("user_id").isNotNull() & F.col("username").isNotNull())
                .select(*others, F.explode(pairs).alias("pair")))
    return (exploded
            .select(*others, F.col("pair.id").alias("user_id"), F.col("pair.name").alias("username"))
            .where(F.col("user_id").isNotNull() & F.col("username").isNotNull()
                   & (F.col("user_id") != "") & (F.col("username") != ""))
            .distinct())


def flat_urls(run_rows: DataFrame) -> DataFrame:
    """Shared links (a cell with several links stays one value)."""
    return (run_rows.where(F.col("urls_url").isNotNull())
            .select(*RUN, F.col("status_id").alias("tweet_id"),
                    F.col("urls_url").alias("display_url"))
            .distinct())


def flat_hashtags(run_rows: DataFrame) -> DataFrame:
    """One row per piece of the hashtag cell split on single spaces.

    Doubled, leading or trailing spaces give empty tags, kept here; case is
    kept. Reports that weigh tags leave the empty tag out.
    """
    return (run_rows.where(F.col("hashtags").isNotNull())
            .select(*RUN, F.col("status_id").alias("tweet_id"),
                    F.explode(F.split(F.col("hashtags"), " ", -1)).alias("tag"))
            .distinct())


def children(mentions: DataFrame, urls: DataFrame, hashtags: DataFrame,
             keep_run: bool = True) -> DataFrame:
    """The three child relations in one shape: kind, tweet_id, value, username."""
    run = RUN if keep_run else []
    return (mentions.select(F.lit("mention").alias("kind"), *run, "tweet_id",
                            F.col("user_id").alias("value"), "username")
            .unionByName(urls.select(F.lit("url").alias("kind"), *run, "tweet_id",
                                     F.col("display_url").alias("value"),
                                     F.lit(None).cast("string").alias("username")))
            .unionByName(hashtags.select(F.lit("hashtag").alias("kind"), *run, "tweet_id",
                                         F.col("tag").alias("value"),
                                         F.lit(None).cast("string").alias("username"))))
