"""The labelled warehouse, kept up to date from landed export records as they arrive.

Every record yields facts: its post row, its author's snapshot, its mentions,
links and hashtags. Streaming state holds a digest of each fact, so that only
new ones pass and are labelled and stored. Which mentions and users belong to a
run depends on posts that may come later; so these are joined when read.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsift.functions.ordering import best_row
from postsift.operators import flat, runs, star
from postsift.operators.classify import LabelModel
from postsift.plans.jobs import labelled_posts
from postsift.schemas import FLAT_POST_COLUMNS, RUN_COLUMNS, USER_COLUMNS, WAREHOUSE_TABLES, conform, struct_type
from postsift.streaming.slices import MERGE_EVERY, SliceLog

log = logging.getLogger(__name__)

CHILDREN = {"mentions": ["user_id", "username"], "urls": ["display_url"], "hashtags": ["tag"]}
RUN_TYPES = [(c, "string") for c in RUN_COLUMNS]
COUNTS = "posts long, unparsed_created_at long"


def facts(run_rows: DataFrame) -> DataFrame:
    """(kind, row) for everything that the warehouse keeps of each record; ``row`` is JSON.

    Children and snapshots are the same in every run, so they carry none.
    """
    child = {
        "mentions": F.when(F.col("mentions_user_id").isNotNull() & F.col("mentions_screen_name").isNotNull(), F.array(
            F.struct(F.col("status_id").alias("tweet_id"), F.col("mentions_user_id").alias("user_id"),
                     F.col("mentions_screen_name").alias("username")))),
        "urls": F.when(F.col("urls_url").isNotNull(), F.array(
            F.struct(F.col("status_id").alias("tweet_id"), F.col("urls_url").alias("display_url")))),
        "hashtags": F.transform(F.split("hashtags", " ", -1), lambda tag: F.struct(
            F.col("status_id").alias("tweet_id"), tag.alias("tag"))),
    }
    post = F.struct(F.col("status_id").alias("tweet_id"), *RUN_COLUMNS, "user_id", "created_at",
                    F.col("lang").alias("language"), "text", "retweet_count", F.col("favorite_count").alias("like_count"))
    user = F.struct("user_id", "name", F.col("screen_name").alias("username"), "description", "followers_count",
                    F.col("friends_count").alias("following_count"), F.col("statuses_count").alias("tweet_count"), "listed_count")
    known = F.col("user_id").isNotNull() & F.col("statuses_count").isNotNull()

    def named(kind: str, rows: Column) -> Column:
        return F.transform(F.coalesce(rows, F.array().cast("array<string>")), lambda r: F.struct(
            F.lit(kind).alias("kind"), r.alias("row")))
    parts = [named("tweets", F.array(F.to_json(post))), named("users", F.when(known, F.array(F.to_json(user))))]
    parts += [named(kind, F.transform(rows, lambda r: F.to_json(r))) for kind, rows in child.items()]
    return run_rows.select(F.inline(F.concat(*parts)))


class StreamedWarehouse:
    """Warehouse tables that a stream fills. They can be read at any time, also while it runs.

    ``table`` gives what loading every flat run in one batch would store.
    """

    tables = WAREHOUSE_TABLES

    def __init__(self, spark: SparkSession, location: str, merge_every: int = MERGE_EVERY):
        self.spark = spark

        def slices(name: str, columns: list, fold=lambda rows: rows) -> SliceLog:
            return SliceLog(spark, f"{location}/{name}", struct_type(columns), fold, merge_every)
        self.logs = {"tweets": slices("tweets", WAREHOUSE_TABLES["tweets"] + RUN_TYPES),
                     "users": slices("users", USER_COLUMNS, self._latest)}
        self.logs |= {kind: slices(kind, WAREHOUSE_TABLES[kind]) for kind in CHILDREN}
        self.counts = SliceLog(spark, f"{location}/counts", COUNTS, every=merge_every)

    @staticmethod
    def _latest(snapshots: DataFrame) -> DataFrame:
        return best_row(snapshots, ["user_id"], flat.USER_SNAPSHOT_ORDER)

    def merge(self, new: DataFrame, batch_id: int, model: LabelModel) -> None:
        """Store one batch of new facts; doing it again changes nothing."""
        new = new.persist(StorageLevel.DISK_ONLY)

        def rows(kind: str, columns: list) -> DataFrame:
            return new.where(F.col("kind") == kind).select(F.from_json("row", struct_type(columns)).alias("r")).select("r.*")
        seen = Observation()
        posts = labelled_posts(rows("tweets", FLAT_POST_COLUMNS), model, seen)
        self.logs["tweets"].write(conform(posts, WAREHOUSE_TABLES["tweets"] + RUN_TYPES), batch_id)
        self.logs["users"].write(self._latest(rows("users", USER_COLUMNS)), batch_id)
        for kind in CHILDREN:
            self.logs[kind].write(rows(kind, WAREHOUSE_TABLES[kind]), batch_id)
        found = seen.get
        self.counts.write(self.spark.createDataFrame([(found["posts"], found["unparsed_created_at"])], COUNTS), batch_id)
        log.info("batch %d: %s", batch_id, found)
        new.unpersist()

    def table(self, name: str) -> DataFrame:
        posts = self.logs["tweets"].read()
        if name == "tweets":
            return posts
        columns = [c for c, _ in self.tables[name]]
        if name == "users":
            authors = posts.where("user_id IS NOT NULL").select("user_id", *RUN_COLUMNS).distinct()
            latest = self._latest(self.logs["users"].read()).fillna("", ["description"])
            return latest.join(authors, "user_id").select(*columns, *RUN_COLUMNS)
        if name not in CHILDREN:
            return self.spark.createDataFrame([], struct_type(self.tables[name] + RUN_TYPES))
        return self.logs[name].read().join(posts.select("tweet_id", *RUN_COLUMNS).distinct(), "tweet_id").select(
            *columns, *RUN_COLUMNS)

    def current(self, name: str) -> DataFrame:
        return self.table(name)

    def unparsed_times(self) -> int:
        """Stored post rows whose raw time could not be parsed."""
        return self.counts.read().agg(F.sum("unparsed_created_at")).first()[0] or 0


def start_warehouse_load(stream: DataFrame, keyword_runs: DataFrame, warehouse: StreamedWarehouse, model: LabelModel,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge landed records into ``warehouse``, labelled by a saved ``model``.

    A record landed again unchanged adds nothing, however late. After a stop,
    start again with the same checkpoint, warehouse and model. State grows by
    one digest for each distinct fact, and lives on disk.
    """
    rows = facts(runs.flat_run_rows(stream, keyword_runs))
    new = rows.withColumn("digest", F.unhex(F.sha2("row", 256))).dropDuplicates(["kind", "digest"]).drop("digest")
    writer = (new.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: warehouse.merge(batch, batch_id, model)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
