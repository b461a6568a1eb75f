"""The dashboard's reports over a loaded warehouse, under a viewer's filters.

A refresh reads only stored tables. It selects the posts that pass the filters,
with their authors, mentions, links, hashtags and annotations, stores that part
of the star once, and computes every report from it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.ordering import best_row
from postsift.operators import flat, graph, measures, star
from postsift.plans import jobs
from postsift.plans.warehouse import Run, TableSet, scan_clean, warehouse
from postsift.schemas import RUN_COLUMNS, SENTIMENTS
from postsift.session import scratch_dir, stored

TOP_USERS, TOP_POSTS, TOP_VALUES, TOP_EDGES = 10, 10, 50, 100


@dataclass(frozen=True)
class Filters:
    """What a viewer chose. A filter left at None passes every row; a null value passes none that is set.

    ``start`` is inclusive and ``end`` exclusive, both in UTC.
    """

    runs: Sequence[Run] | None = None
    languages: Sequence[str] | None = None
    start: str | None = None
    end: str | None = None


@dataclass(frozen=True)
class Star:
    """Filtered posts, one row per author, and the children of these posts over all chosen runs."""

    posts: DataFrame
    texts: DataFrame
    users: DataFrame
    mentions: DataFrame
    urls: DataFrame
    hashtags: DataFrame
    annotations: DataFrame
    context_annotations: DataFrame


def filtered_star(wh: TableSet, filters: Filters) -> Star:
    """The part of the warehouse that passes ``filters``, stored for several readers.

    Texts are not copied: ``texts`` reads them from the warehouse, for the few
    posts whose text a report shows.
    """
    passing = star.slice_posts(scan_clean(wh, "tweets", filters.runs), filters.languages, filters.start, filters.end,
                               "created_at").withColumnRenamed("created_at", "post_time")
    posts = stored(passing.drop("text"), "report-posts")
    users = best_row(scan_clean(wh, "users", filters.runs).drop(*RUN_COLUMNS), ["user_id"], flat.USER_SNAPSHOT_ORDER)

    def children(table: str) -> DataFrame:
        rows = star.children_of(scan_clean(wh, table, filters.runs).drop(*RUN_COLUMNS), posts).distinct()
        return stored(rows, f"report-{table.replace('_', '-')}")
    return Star(posts, passing.select("tweet_id", "text"), stored(star.authors_of(users, posts), "report-users"),
                children("mentions"), children("urls"), children("hashtags"), children("annotations"),
                children("context_annotations"))


def daily_overview(s: Star) -> DataFrame:
    """Posts, authors and sentiment of each UTC day."""
    return s.posts.where(F.col("post_time").isNotNull()).groupBy(F.to_date("post_time").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors"),
        *(F.count_if(F.col("sentiment") == label).alias(label) for label in SENTIMENTS))


def mention_edges(s: Star) -> DataFrame:
    return measures.top_mention_edges(s.posts, flat.split_mentions(s.mentions), TOP_EDGES)


REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "daily_overview": daily_overview,
    "corpus_summary": lambda s: measures.summary(s.posts),
    "volume_by_day": lambda s: measures.volume(s.posts, "day"),
    "volume_by_hour": lambda s: measures.volume(s.posts, "hour"),
    "mean_sentiment": lambda s: measures.mean_score(s.posts),
    "sentiment_totals": lambda s: measures.totals(s.posts),
    "label_distribution": lambda s: measures.distribution(s.posts),
    "sentiment_timeline": lambda s: measures.timeline(s.posts, "sentiment"),
    "emotion_timeline": lambda s: measures.timeline(s.posts, "emotion"),
    "user_stats_by_sentiment": lambda s: measures.stats_by_sentiment(s.posts, s.users),
    "mention_graph_edges": mention_edges,
    "mention_graph_nodes": lambda s: graph.edge_nodes(mention_edges(s)),
    "top_users": lambda s: measures.most_followed(s.users, s.posts, TOP_USERS),
    "top_posts": lambda s: measures.most_liked(s.posts, s.texts, TOP_POSTS),
    "top_hashtags": lambda s: measures.most_shared(s.hashtags.where(F.col("tag") != ""), "tag", TOP_VALUES),
    "top_urls": lambda s: measures.most_shared(s.urls, "display_url", TOP_VALUES),
    "annotation_hierarchy": lambda s: measures.hierarchy(s.annotations, "type", "annotation"),
    "context_hierarchy": lambda s: measures.hierarchy(s.context_annotations, "domain", "entity"),
}


def refresh(wh: TableSet, filters: Filters, out_dir: str, at_once: int = 4) -> None:
    """Store every report as Parquet under ``out_dir/<report>``; the folder must be new.

    Reports are small beside the star, so ``at_once`` of them run side by side.
    """
    chosen = filtered_star(wh, filters)
    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(lambda name: REPORTS[name](chosen).write.parquet(f"{out_dir}/{name}"), REPORTS))


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/{name}")


def refresh_dashboard(spark: SparkSession, data_dir: str, filters: Filters = Filters(
        [("dataset", "maelis")], ["en"], "2019-04-14 00:00:00", "2019-04-21 00:00:00"),
        warehouse_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Load a keyword run, refresh all reports for one week of its English posts and return the daily overview."""
    where = warehouse_dir or scratch_dir(spark, "warehouse")
    jobs.load_export_run(spark, data_dir, warehouse_dir=where)
    reports = out_dir or scratch_dir(spark, "dashboard")
    refresh(warehouse(spark, where), filters, reports)
    return read_report(spark, reports, "daily_overview")
