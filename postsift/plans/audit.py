"""Checks of what the warehouse's tables promise each other but no stored key enforces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators import runs
from postsift.plans import jobs
from postsift.plans.corpus import Corpus
from postsift.plans.warehouse import TableSet, scan_clean, warehouse
from postsift.schemas import RUN_COLUMNS, ddl
from postsift.session import scratch_dir

CHILD_TABLES = ("mentions", "annotations", "context_annotations", "urls", "hashtags")
CHECKS = ("repeated_post", "post_without_author", "user_without_post", "child_without_post", "post_without_time")


def _per_key(*tables: tuple[DataFrame, str, str]) -> DataFrame:
    """Rows of each table per run and key: the tables' rows are counted together, never joined."""
    counted = [df.select(*RUN_COLUMNS, F.col(key).alias("key"), F.lit(name).alias("table")) for df, key, name in tables]
    both = counted[0]
    for df in counted[1:]:
        both = both.unionByName(df)
    names = sorted({name for _, _, name in tables})
    return both.groupBy(*RUN_COLUMNS, "key").agg(*(F.count_if(F.col("table") == n).alias(n) for n in names))


def audit(wh: TableSet, run_list: list[tuple[str, str]]) -> DataFrame:
    """Rows at fault for each run and check, zeros included; the warehouse stays as it is.

    * repeated_post: rows beyond the first of a post id;
    * post_without_author: the author is null or has no users row;
    * user_without_post: no post is by the user;
    * child_without_post: a mention, annotation, link or hashtag of no stored post;
    * post_without_time: the post time is null.

    Each run's tables are compared with each other only. Every comparison is one
    aggregate over the keys of both sides, so a very active author is counted
    where the rows lie and is no hot key.
    """
    tweets = scan_clean(wh, "tweets", run_list)
    authors = _per_key((tweets, "user_id", "posts"), (scan_clean(wh, "users", run_list), "user_id", "users"))
    ids = _per_key((tweets, "tweet_id", "posts"), *((scan_clean(wh, t, run_list), "tweet_id", "children") for t in CHILD_TABLES))

    def total(rows: str, other: str, name: str) -> Column:
        """``rows`` whose key is null or has no row in ``other``."""
        return F.sum(F.when(F.col("key").isNull() | (F.col(other) == 0), F.col(rows))).alias(name)
    found = [
        ids.groupBy(*RUN_COLUMNS).agg(
            F.sum(F.when(F.col("posts") > 1, F.col("posts") - 1)).alias("repeated_post"),
            total("children", "posts", "child_without_post")),
        authors.groupBy(*RUN_COLUMNS).agg(total("posts", "users", "post_without_author"),
                                          total("users", "posts", "user_without_post")),
        tweets.groupBy(*RUN_COLUMNS).agg(F.count_if(F.col("created_at").isNull()).alias("post_without_time"))]
    grid = wh.spark.createDataFrame(run_list, ddl([(c, "string") for c in RUN_COLUMNS]))
    for part in found:
        grid = grid.join(part, RUN_COLUMNS, "left")
    return grid.fillna(0).unpivot(RUN_COLUMNS, list(CHECKS), "check", "rows")


def audit_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every run, without labels, and audit the warehouse."""
    c = Corpus(spark, data_dir)
    wh = warehouse(spark, warehouse_dir or scratch_dir(spark, "warehouse"))
    flat = [(r.source, r.search_query) for r in runs.list_runs(c.keyword_runs, "flat")]
    for run in flat:
        jobs.load_flat_run(wh, c, run, None)
    jobs.load_nested_run(wh, c, None)
    return audit(wh, [*flat, (c.api_run.source, c.api_run.search_query)])
