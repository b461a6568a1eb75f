"""Queries over the clean relations of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postsift.functions.ordering import best_row
from postsift.functions.timeparse import with_post_time
from postsift.operators import flat, runs, star
from postsift.operators.keywords import keywords_by_key, with_keywords
from postsift.plans.corpus import Corpus
from postsift.session import stored
from postsift.sources.landing import Landing
from postsift.sources.schema_catalog import discover_schema as _discover

# Run whose posts the single-run queries select, unless told otherwise.
DEFAULT_RUN = ("dataset", "maelis")


def flat_clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).flat_posts


def flat_clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).flat_users


def flat_clean_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).flat_mentions


def flat_split_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).flat_split_mentions


def flat_clean_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).flat_urls


def flat_clean_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).flat_hashtags


def users_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).users


def one_child_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mention, one link and one hashtag per post and run.

    This mirrors a loader that keys children by post id, where the last row
    read wins. Here the kept row is the smallest (value, username), so the
    choice is repeatable; value and username come from the same row.
    """
    c = Corpus(spark, data_dir)
    kids = flat.children(c.flat_mentions, c.flat_urls, c.flat_hashtags)
    best = best_row(kids, ["kind", "source", "search_query", "tweet_id"],
                    [("value", "asc"), ("username", "asc")])
    return best.select("kind", "source", "search_query", "tweet_id", "value", "username")


def post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts landed with differing engagement counters."""
    rows = Landing(spark, data_dir).export_rows
    out = rows.groupBy("status_id").agg(
        F.count_distinct(F.struct("retweet_count", "favorite_count")).alias("versions"),
        F.count(F.lit(1)).alias("landings"),
        F.min("favorite_count").alias("min_likes"),
        F.max("favorite_count").alias("max_likes"),
    )
    return out.where(F.col("versions") >= 2)


def api_clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).api_posts


def api_clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).api_users


def api_clean_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).api_mentions


def api_clean_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).api_annotations


def api_clean_context_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).api_context_annotations


def api_clean_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).api_urls


def api_clean_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).api_hashtags


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).api_posts_in_languages


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return star.union_sources(c.flat_posts, c.api_posts)


def parse_created_at(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """Every distinct raw post time of both landings with its parsed value.

    After an action on the result, ``observation.get["unparsed"]`` is the number
    of strings that fit neither accepted format.
    """
    land = Landing(spark, data_dir)
    raw = (land.export_rows.select(F.col("created_at").alias("raw"))
           .unionByName(land.api_pages.select(F.explode("payload.data.created_at").alias("raw")))
           .where(F.col("raw").isNotNull()).distinct())
    return with_post_time(raw, "raw", "parsed_at", observation or Observation("post_times"))


def discover_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return _discover(spark, {"export_rows": land.export_rows, "api_pages": land.api_pages})


def keyword_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts tagged with every dataset keyword their text contains."""
    c = Corpus(spark, data_dir)
    known = runs.keyword_table(spark, runs.keyword_runs_of(c.keyword_runs, source="dataset")).drop("source")
    texts = c.tagged_text_rows().select(F.col("status_id").alias("tweet_id"), "text")
    return with_keywords(texts, known).select("keyword", "search_query", "tweet_id").distinct()


def keyword_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per candidate keyword, zeros included."""
    c = Corpus(spark, data_dir)
    known = runs.keyword_table(spark, runs.keyword_runs_of(c.keyword_runs, source="dataset")).select("keyword").distinct()
    counts = with_keywords(c.tagged_text_rows().select("status_id", "text"), known).groupBy("keyword").agg(
        F.count_distinct("status_id").alias("posts"))
    return (known.join(counts, "keyword", "left")
            .select("keyword", F.coalesce("posts", F.lit(0).cast("bigint")).alias("posts")))


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag and mentioned handle as a possible keyword.

    ``posts`` contain it; ``new_posts`` of these contain no keyword that is configured yet.
    """
    c = Corpus(spark, data_dir)
    cells = F.array("hashtags", "mentions_screen_name")
    pieces = c.landing.export_rows.select(F.explode(cells).alias("cell")).select(
        F.explode(F.split("cell", " ")).alias("keyword"))
    candidates = stored(pieces.where("keyword != ''").distinct(), "candidates")
    configured = c.keyword_runs.where("source = 'dataset' AND keyword IS NOT NULL").select("keyword").distinct()
    texts = c.tagged_text_rows().select("status_id", "text")
    covered = with_keywords(texts, configured).select("status_id", F.lit(True).alias("covered")).distinct()
    found = keywords_by_key(texts, "status_id", candidates)
    counts = found.join(covered.hint("merge"), "status_id", "left").groupBy("keyword").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("covered").isNull()).alias("new_posts"))
    none = F.lit(0).cast("bigint")
    return candidates.join(counts, "keyword", "left").select(
        "keyword", F.coalesce("posts", none).alias("posts"), F.coalesce("new_posts", none).alias("new_posts"))


def run_authors(spark: SparkSession, data_dir: str, run=DEFAULT_RUN) -> DataFrame:
    c = Corpus(spark, data_dir)
    return star.authors_of(c.users, c.run_posts(*run))


def run_children(spark: SparkSession, data_dir: str, run=DEFAULT_RUN) -> DataFrame:
    c = Corpus(spark, data_dir)
    kids = flat.children(c.flat_mentions, c.flat_urls, c.flat_hashtags, keep_run=False)
    return star.children_of(kids, c.run_posts(*run)).distinct().select(
        "kind", "tweet_id", "value", "username")


def star_join_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return star.attach_authors(c.report_rows, c.users).select(
        "tweet_id", "source", "search_query", "user_id", "username", "followers_count")


# Dashboard slice used by the sizing query: English posts of one week.
SLICE_LANGUAGES = ["en"]
SLICE_START = "2019-04-14 00:00:00"
SLICE_END = "2019-04-21 00:00:00"


def slice_star(spark: SparkSession, data_dir: str, languages=SLICE_LANGUAGES,
               start=SLICE_START, end=SLICE_END) -> DataFrame:
    """Sizes of the star after a language and time-range filter."""
    c = Corpus(spark, data_dir)
    posts = star.slice_posts(c.report_rows, languages, start, end)
    sizes = [
        posts.select(F.lit("posts").alias("table"), F.count(F.lit(1)).alias("rows")),
        star.authors_of(c.users, posts).select(F.lit("users").alias("table"),
                                               F.count(F.lit(1)).alias("rows")),
    ]
    for name, child in (("mentions", c.flat_mentions), ("urls", c.flat_urls),
                        ("hashtags", c.flat_hashtags)):
        rows = star.children_of(child.drop("source", "search_query"), posts).distinct()
        sizes.append(rows.select(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows")))
    out = sizes[0]
    for df in sizes[1:]:
        out = out.unionByName(df)
    return out


def latest_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each edited post (chain = first id of its history)."""
    records = Landing(spark, data_dir).search_records.select(
        F.element_at("edit_history_tweet_ids", 1).alias("chain_id"), "id", "text",
        F.size("edit_history_tweet_ids").alias("history"))
    best = best_row(records, ["chain_id"], [("history", "desc"), ("id", "asc"), ("text", "asc")],
                    carry=["id", "text"])
    versions = records.groupBy("chain_id").agg(F.count_distinct("id").alias("versions"))
    return best.join(versions, "chain_id").select("chain_id", "id", "text", "versions")
