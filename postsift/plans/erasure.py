"""Erasing people on request: their posts, profiles and mentions, in every run, for good.

A block list names the erased users and posts. It is written first, so an
erasure that was stopped can simply run again, and later loads pass their landed
records through it, so that nothing comes back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators import runs
from postsift.plans.corpus import Corpus
from postsift.plans.jobs import FLAT_TABLES, normalize_flat
from postsift.plans.warehouse import TableSet, clean_zone, scan_clean
from postsift.schemas import RUN_COLUMNS
from postsift.session import found_paths, scratch_dir, stored

KEYS = {"users": "user_id", "posts": "tweet_id"}


def landed_store(spark: SparkSession, location: str, export_rows: DataFrame) -> TableSet:
    """A store of landed export records, one partition a stream. The posting client's column is ``client``."""
    columns = [("client" if c == "source" else c, kind) for c, kind in export_rows.dtypes]
    return TableSet(spark, location, {"export_rows": columns}).create()


def land(store: TableSet, export_rows: DataFrame) -> None:
    streams = [("export", r["stream"]) for r in export_rows.select("stream").distinct().collect()]
    store.load("export_rows", export_rows.withColumnRenamed("source", "client").withColumns(
        {"source": F.lit("export"), "search_query": F.col("stream")}), streams)


class BlockList:
    """Erased users and posts, stored under ``path``. It only grows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def blocked(self, kind: str) -> DataFrame:
        """One row for each blocked key of ``users`` or ``posts``."""
        if not found_paths(self.spark, f"{self.path}/{kind}/_SUCCESS"):
            return self.spark.createDataFrame([], f"{KEYS[kind]} string")
        return self.spark.read.parquet(f"{self.path}/{kind}").distinct()

    def add(self, kind: str, keys: DataFrame) -> None:
        keys.select(KEYS[kind]).write.mode("append").parquet(f"{self.path}/{kind}")

    def marked(self, rows: DataFrame, key: str, kind: str, name: str) -> DataFrame:
        """``rows`` with a column ``name`` that is true where ``key`` is blocked, else false."""
        keys = self.blocked(kind).withColumnRenamed(KEYS[kind], "blocked_key")
        return rows.join(keys, F.col(key) == F.col("blocked_key"), "left").withColumn(
            name, F.col("blocked_key").isNotNull()).drop("blocked_key")

    def naming(self, rows: DataFrame, post: str, cell: str, name: str) -> DataFrame:
        """``rows`` with a column ``name``: whether ``cell``, a list of ids between spaces, holds a blocked user.

        Rows are matched by their ``post`` too. Many have no mentions or the same
        popular ones, and by ``cell`` alone all of these would meet in one task.
        """
        named = rows.select(F.col(post).alias("blocked_post"), F.col(cell).alias("blocked_key")).select(
            "*", F.explode(F.split("blocked_key", " ")).alias("user_id"))
        found = named.join(self.blocked("users"), "user_id").select("blocked_post", "blocked_key").distinct()
        return rows.join(found, (F.col(post) == F.col("blocked_post")) & (F.col(cell) == F.col("blocked_key")), "left").withColumn(
            name, F.col("blocked_key").isNotNull()).drop("blocked_post", "blocked_key")

    def screened(self, export_rows: DataFrame) -> DataFrame:
        """Landed records without those of blocked posts and users; mention lists that name a blocked user are null.

        ``blocked_part`` says which rows lost their mentions.
        """
        posts = self.marked(export_rows.select("status_id", "user_id"), "user_id", "users", "gone").where("gone")
        own = posts.select("status_id").union(self.blocked("posts")).distinct()
        rows = self.naming(export_rows.join(own, "status_id", "left_anti"), "status_id", "mentions_user_id", "blocked_part")
        kept = {c: F.when(~F.col("blocked_part"), F.col(c)) for c in ("mentions_user_id", "mentions_screen_name")}
        return rows.withColumns(kept).select(*export_rows.columns, "blocked_part")


def _marked(block: BlockList, table: str, rows: DataFrame) -> DataFrame:
    """Stored clean rows with a column ``gone``."""
    if table == "users":
        return block.marked(rows, "user_id", "users", "gone")
    rows = block.marked(rows, "tweet_id", "posts", "gone")
    if table == "mentions":
        rows = block.naming(rows, "tweet_id", "user_id", "named").withColumn("gone", F.col("gone") | F.col("named")).drop("named")
    return rows


def erase(zone: TableSet, block: BlockList, user_ids: Sequence[str]) -> DataFrame:
    """Erase people from the clean tables of all runs; rows removed and kept, per table.

    A post goes if any of its rows, in any run, is by one of them; so do its
    mentions, links and hashtags, and mentions of these people by others. Only
    runs that lose rows are written anew.
    """
    spark = zone.spark
    users = spark.createDataFrame([(u,) for u in user_ids], "user_id string")
    block.add("users", users)
    block.add("posts", block.marked(scan_clean(zone, "posts"), "user_id", "users", "gone").where("gone").select(
        "tweet_id").distinct())
    report = []
    for table in FLAT_TABLES:
        found = _marked(block, table, scan_clean(zone, table)).groupBy(*RUN_COLUMNS).agg(
            F.count_if("gone").alias("removed"), F.count_if(~F.col("gone")).alias("kept")).collect()
        touched = [(r["source"], r["search_query"]) for r in found if r["removed"]]
        if touched:
            kept = _marked(block, table, scan_clean(zone, table, touched)).where("NOT gone").drop("gone")
            zone.load(table, stored(kept, "kept-rows"), touched)
        report.append((table, sum(r["removed"] for r in found), sum(r["kept"] for r in found)))
    return spark.createDataFrame(report, "table string, removed bigint, kept bigint")


def erase_landed(store: TableSet, block: BlockList) -> None:
    """Erase everyone on the block list from the landed records; only streams that hold them are written anew."""
    rows = store.current("export_rows").withColumnRenamed("source", "run_source")
    kept = block.screened(rows)
    before = {r["search_query"]: r["count"] for r in rows.groupBy("search_query").count().collect()}
    after = {r["search_query"]: r for r in kept.groupBy("search_query").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("blocked_part").alias("cut")).collect()}
    touched = [s for s, n in before.items() if s not in after or after[s]["cut"] or after[s]["rows"] < n]
    if touched:
        part = stored(kept.where(F.col("search_query").isin(touched)).withColumnRenamed("run_source", "source"), "kept-records")
        store.load("export_rows", part, [("export", s) for s in touched])


def erase_users(spark: SparkSession, data_dir: str, user_ids: Sequence[str] = ("1900000001", "1900000004"),
                work_dir: str | None = None) -> DataFrame:
    """Normalise every flat run, then erase people from the clean tables and the landed records."""
    c = Corpus(spark, data_dir)
    work = work_dir or scratch_dir(spark, "erasure")
    zone, block = clean_zone(spark, f"{work}/clean"), BlockList(spark, f"{work}/blocked")
    run_list = [(r.source, r.search_query) for r in runs.list_runs(c.keyword_runs, "flat")]
    allowed = block.screened(c.landing.export_rows).drop("blocked_part")
    normalize_flat(zone, runs.flat_run_rows(allowed, c.keyword_runs), run_list)
    store = landed_store(spark, f"{work}/landed", c.landing.export_rows)
    land(store, allowed)
    report = erase(zone, block, user_ids)
    erase_landed(store, block)
    return report
