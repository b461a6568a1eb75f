"""Virtual datasets: analysts' SQL over stored tables, saved by name for any later session.

A dataset keeps its query, not its rows, so it always shows what is stored now.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.plans.corpus import Corpus
from postsift.plans.jobs import normalize_flat
from postsift.plans.warehouse import TableSet, clean_zone
from postsift.session import found_paths, scratch_dir

ENTRY = "name string, sql string, at timestamp"


class SavedDatasets:
    """SQL over the tables of ``zone`` and over datasets saved beside them.

    Queries name stored tables and datasets plainly (``posts``, ``author_reach``).
    They run in a session of their own, so that no name reaches the caller's.
    """

    def __init__(self, zone: TableSet):
        self.zone = zone
        self.session = zone.spark.newSession()
        self.session.conf.set("spark.sql.session.timeZone", "UTC")
        self.session.sql(f"USE `{zone.database}`")

    def save(self, name: str, sql: str) -> None:
        """Save a query as dataset ``name``, or change it.

        It may build on datasets that were first saved before ``name``, so no two
        can build on each other. SQL that does not fit the tables raises an error.
        """
        if name.lower() in self.zone.tables or not name.isidentifier():
            raise ValueError(f"{name!r} can't name a dataset")
        known = self._definitions()
        earlier = list(known)[:list(known).index(name.lower())] if name.lower() in known else list(known)
        self._show({n: known[n] for n in earlier})
        self.session.sql(sql).schema
        self._append("datasets", name.lower(), sql)

    def ask(self, sql: str) -> DataFrame:
        """The result of ``sql``, which also enters the history."""
        self._show(self._definitions())
        result = self.session.sql(sql)
        self._append("history", None, sql)
        return result

    def history(self) -> DataFrame:
        """Queries asked so far (sql, at); ``ask`` runs any of them again."""
        return self._entries("history").select("sql", "at")

    def _definitions(self) -> dict[str, str]:
        """The newest query of each dataset, in the order in which they were first saved."""
        newest = self._entries("datasets").groupBy("name").agg(F.min("at").alias("first"), F.max_by("sql", "at").alias("sql"))
        return {r["name"]: r["sql"] for r in newest.orderBy("first", "name").collect()}

    def _show(self, definitions: dict[str, str]) -> None:
        """Make exactly these datasets visible, over the tables as they are now."""
        for view in self.session.catalog.listTables():
            if view.isTemporary:
                self.session.catalog.dropTempView(view.name)
        for table in self.zone.tables:
            self.session.catalog.refreshTable(self.zone.name(table))
        for name, sql in definitions.items():
            self.session.sql(f"CREATE TEMPORARY VIEW `{name}` AS {sql}")

    def _path(self, kind: str) -> str:
        return f"{self.zone.location}/saved_{kind}"

    def _entries(self, kind: str) -> DataFrame:
        if not found_paths(self.session, f"{self._path(kind)}/_SUCCESS"):
            return self.session.createDataFrame([], ENTRY)
        return self.session.read.schema(ENTRY).parquet(self._path(kind))

    def _append(self, kind: str, name: str | None, sql: str) -> None:
        row = self.session.createDataFrame([(name, sql, datetime.now(timezone.utc))], ENTRY)
        row.coalesce(1).write.mode("append").parquet(self._path(kind))


# A saved dataset: every stored author of a run with the post rows they wrote there.
AUTHOR_REACH_SQL = """
SELECT u.source, u.search_query, u.user_id, u.followers_count, coalesce(p.posts, 0) AS posts
FROM users u LEFT JOIN (
  SELECT source, search_query, user_id, count(*) AS posts FROM posts GROUP BY source, search_query, user_id) p
ON u.source = p.source AND u.search_query = p.search_query AND u.user_id = p.user_id
"""

RUN_REACH_SQL = """
SELECT source, search_query, count(*) AS authors, sum(posts) AS posts, coalesce(sum(followers_count), 0) AS followers
FROM author_reach GROUP BY source, search_query
"""


def query_saved_dataset(spark: SparkSession, data_dir: str, zone_dir: str | None = None) -> DataFrame:
    """The reach of each stored run, asked of a dataset that was saved before the second run was stored."""
    location = zone_dir or scratch_dir(spark, "clean")
    rows, zone = Corpus(spark, data_dir).flat_run_rows, clean_zone(spark, location)
    normalize_flat(zone, rows, [("dataset", "maelis")])
    SavedDatasets(zone).save("author_reach", AUTHOR_REACH_SQL)
    normalize_flat(zone, rows, [("dataset", "oren")])
    return SavedDatasets(clean_zone(spark.newSession(), location)).ask(RUN_REACH_SQL)
