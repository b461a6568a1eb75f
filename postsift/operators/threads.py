"""Reply threads: the opening post above every reply, however long the chain between them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.session import stored

log = logging.getLogger(__name__)


def opening_posts(answers: DataFrame) -> DataFrame:
    """(id, root, depth) of every reply in ``answers``, which has one row (id, up) per reply.

    ``root`` is the post at the top of the chain, which answers nothing or is not
    known itself; ``depth`` is the number of links up to it. Replies whose links
    run in a circle, or lead into one, have no row.

    Every round doubles the distance that a reply looks up, so a chain of a
    million replies takes 20 rounds. A round in which no reply arrives leaves only
    circles: a reply further down would have one above it that arrives.
    """
    known = answers.select(F.col("id").alias("above"), F.lit(False).alias("arrived"))
    steps = stored(answers.join(known, answers["up"] == known["above"], "left").select(
        "id", F.col("up").alias("root"), F.lit(1).cast("bigint").alias("depth"),
        F.coalesce("arrived", F.lit(True)).alias("arrived")), "threads")
    done, waiting = steps.where("arrived"), steps.where("NOT arrived")
    arrived, left = _sizes(steps)
    while arrived and left:
        above = done.union(waiting).select(
            F.col("id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"),
            F.col("arrived").alias("at_top"))
        steps = stored(waiting.join(above, "root").select(
            "id", F.col("higher").alias("root"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("at_top").alias("arrived")), "threads")
        done, waiting = done.union(steps.where("arrived")), steps.where("NOT arrived")
        arrived, left = _sizes(steps)
        log.info("threads: %d replies found their opening post, %d are left", arrived, left)
    return done.drop("arrived")


def _sizes(steps: DataFrame) -> tuple[int, int]:
    return tuple(steps.agg(F.count_if("arrived"), F.count_if(~F.col("arrived"))).first())


def thread_report(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per opening post with a reply: size, depth, authors and sentiment of all replies below it.

    ``posts`` has (tweet_id, user_id, reply_to), one row per landing; where the
    landings of a post answer different posts, the smallest id counts. ``labels`` has
    one row (tweet_id, sentiment) per labelled post.
    """
    answers = posts.groupBy(F.col("tweet_id").alias("id")).agg(F.min("reply_to").alias("up")).where("up IS NOT NULL")
    replies = opening_posts(stored(answers, "answers"))
    tones = [F.count_if(F.col("sentiment") == s).alias(s) for s in ("positive", "neutral", "negative")]
    sizes = replies.join(labels.select(F.col("tweet_id").alias("id"), "sentiment"), "id", "left").groupBy("root").agg(
        F.count(F.lit(1)).alias("replies"), F.max("depth").cast("int").alias("depth"), *tones)
    writers = posts.where("user_id IS NOT NULL").select(F.col("tweet_id").alias("id"), "user_id").distinct()
    authors = replies.join(writers, "id").select("root", "user_id").distinct().groupBy("root").agg(
        F.count(F.lit(1)).alias("authors"))
    return sizes.join(authors, "root", "left").select(
        "root", "replies", "depth", F.coalesce("authors", F.lit(0).cast("bigint")).alias("authors"),
        "positive", "neutral", "negative")
