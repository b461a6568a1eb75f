"""The clean relations of a landing folder, derived on demand.

``Corpus`` is the entry point of most queries: it reads the landed tables
under one folder and derives each clean relation lazily (plans only, no
data is touched until an action runs).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.timeparse import parse_created_at
from postsift.operators import flat, labels, nested, runs
from postsift.sources.landing import Landing


class Corpus:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.landing = Landing(spark, data_dir)

    # -- configuration --------------------------------------------------
    @cached_property
    def keyword_runs(self) -> DataFrame:
        return self.landing.keyword_runs

    @cached_property
    def api_run(self) -> runs.Run:
        return runs.nested_run(self.keyword_runs)

    # -- flat export ----------------------------------------------------
    @cached_property
    def flat_run_rows(self) -> DataFrame:
        return runs.flat_run_rows(self.landing.export_rows, self.keyword_runs)

    @cached_property
    def flat_stream_rows(self) -> DataFrame:
        return runs.flat_stream_rows(self.landing.export_rows, self.keyword_runs)

    @cached_property
    def flat_posts(self) -> DataFrame:
        return flat.flat_posts(self.flat_run_rows)

    @cached_property
    def post_texts(self) -> DataFrame:
        """Id and text of every record of the flat runs; a post can have several."""
        return self.flat_run_rows.select(F.col("status_id").alias("tweet_id"), "text")

    @cached_property
    def flat_users(self) -> DataFrame:
        return flat.flat_users(self.flat_run_rows)

    @cached_property
    def users(self) -> DataFrame:
        """Users of all flat runs together, one per id."""
        return flat.users_across_runs(self.flat_stream_rows)

    @cached_property
    def flat_mentions(self) -> DataFrame:
        return flat.flat_mentions(self.flat_run_rows)

    @cached_property
    def flat_split_mentions(self) -> DataFrame:
        return flat.flat_split_mentions(self.flat_run_rows)

    @cached_property
    def flat_urls(self) -> DataFrame:
        return flat.flat_urls(self.flat_run_rows)

    @cached_property
    def flat_hashtags(self) -> DataFrame:
        return flat.flat_hashtags(self.flat_run_rows)

    # -- reports ----------------------------------------------------------
    @cached_property
    def report_posts(self) -> DataFrame:
        """Clean posts of all flat runs with their parsed post time."""
        return self.flat_posts.withColumn("post_time", parse_created_at("created_at"))

    @cached_property
    def report_rows(self) -> DataFrame:
        """Report post rows for counting: the clean post rows of all flat
        runs (whole-row distinct, text compared by its SHA-256 digest so the
        text itself is not shuffled) with the parsed post time. Text is not
        carried; use ``report_posts`` where it is needed."""
        rows = self.flat_run_rows.select(
            F.col("status_id").alias("tweet_id"), "source", "search_query", "user_id",
            "created_at", F.col("lang").alias("language"),
            F.sha2(F.col("text"), 256).alias("text_digest"), "retweet_count",
            F.col("favorite_count").alias("like_count")).distinct()
        return rows.drop("text_digest").withColumn("post_time", parse_created_at("created_at"))

    @cached_property
    def current_labels(self) -> DataFrame:
        return labels.current_labels(self.landing.post_labels)

    @cached_property
    def labelled_rows(self) -> DataFrame:
        return labels.labelled_rows(self.report_rows, self.current_labels)

    # -- response pages ---------------------------------------------------
    @cached_property
    def api_page_posts(self) -> DataFrame:
        run = self.api_run
        return nested.page_posts(self.landing.api_pages, run.source, run.search_query)

    @cached_property
    def api_posts(self) -> DataFrame:
        return nested.api_posts(self.api_page_posts)

    @cached_property
    def api_users(self) -> DataFrame:
        run = self.api_run
        return nested.api_users(self.landing.api_pages, run.source, run.search_query)

    @cached_property
    def api_mentions(self) -> DataFrame:
        run = self.api_run
        return nested.api_mentions(self.landing.api_pages, run.source, run.search_query)

    @cached_property
    def api_annotations(self) -> DataFrame:
        run = self.api_run
        return nested.api_annotations(self.landing.api_pages, run.source, run.search_query)

    @cached_property
    def api_context_annotations(self) -> DataFrame:
        run = self.api_run
        return nested.api_context_annotations(self.landing.api_pages, run.source, run.search_query)

    @cached_property
    def api_urls(self) -> DataFrame:
        run = self.api_run
        return nested.api_urls(self.landing.api_pages, run.source, run.search_query)

    @cached_property
    def api_hashtags(self) -> DataFrame:
        run = self.api_run
        return nested.api_hashtags(self.landing.api_pages, run.source, run.search_query)

    @cached_property
    def api_posts_in_languages(self) -> DataFrame:
        return nested.filter_language(self.api_posts, self.api_run.languages)

    # -- helpers ----------------------------------------------------------
    def run_posts(self, source: str, search_query: str) -> DataFrame:
        return runs.select_run(self.flat_posts, source, search_query)

    def tagged_text_rows(self) -> DataFrame:
        """Export rows with a text, for keyword matching."""
        return self.landing.export_rows.where(F.col("text").isNotNull())
